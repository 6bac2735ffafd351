"""Schemas and readers for the Parquet tables of a ratings site."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starweigh.functions.ratings import is_complete

_RATING_FIELDS = "user_id bigint, movie_id bigint, rating double, ts bigint"
_MOVIE_FIELDS = "movie_id bigint, title string, genres string"

SCHEMAS = {
    "ratings": f"rating_id bigint, {_RATING_FIELDS}",
    "movies": _MOVIE_FIELDS,
    "probe_ratings": f"probe_id bigint, {_RATING_FIELDS}",
    "rating_feed": f"event_id bigint, {_RATING_FIELDS}, received_at timestamp",
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, ts bigint",
    "movie_updates": f"update_id bigint, {_MOVIE_FIELDS}, changed_at timestamp",
    "rating_lines": "line_id bigint, file_name string, line string",
    "movie_lines": "line_id bigint, line string",
    "rating_archives": "archive_id bigint, file_name string, content binary",
}


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Drop incomplete and duplicate events. Redelivered events are identical in every column."""
    return feed.filter(is_complete()).distinct()


@dataclass(frozen=True)
class Dataset:
    """A folder containing each table in ``SCHEMAS`` as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        """Read a raw table, including any invalid rows."""
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def ratings(self) -> DataFrame:
        """Return the complete rating rows, including duplicates and out-of-range ratings."""
        return self.read("ratings").filter(is_complete())

    def probe(self) -> DataFrame:
        """Return the complete rows of the probe set, collected separately for model evaluation."""
        return self.read("probe_ratings").filter(is_complete())

    def events(self) -> DataFrame:
        """Return the complete, deduplicated events from the live feed."""
        return deduplicate_events(self.read("rating_feed"))

    def movies(self) -> DataFrame:
        """Return the movie catalog, with one row per movie."""
        return self.read("movies")

    def genres(self) -> DataFrame:
        """Return the catalog columns used by the models: (movie_id, genres)."""
        return self.movies().select("movie_id", "genres")
