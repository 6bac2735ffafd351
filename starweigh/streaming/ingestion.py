"""Streaming jobs that ingest files and events into cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from starweigh.functions.dates import (
    SECONDS_PER_DAY,
    round_to_nearest_day,
    seconds_ceil,
)
from starweigh.functions.ratings import is_complete
from starweigh.operators.catalog import with_movies
from starweigh.operators.upserts import KeyedTable
from starweigh.sources.lines import parse_ratings
from starweigh.streaming.job import StreamJob, batch_label

LATE_AFTER_SECONDS = SECONDS_PER_DAY


class _QuarantiningJob(StreamJob):
    """Appends each batch's valid and rejected rows in a single commit."""

    def read(self) -> DataFrame:
        """Return all ratings ingested so far."""
        return self._folder().read_all("ratings")

    def quarantine(self) -> DataFrame:
        """Return the rejected input rows."""
        return self._folder().read_all("quarantine")

    def _append(self, ratings: DataFrame, rejected: DataFrame, batch_id: int) -> None:
        self._folder().commit(
            {"ratings": ratings, "quarantine": rejected}, batch_label(batch_id)
        )


class RatingFileIngestionJob(_QuarantiningJob):
    """Parses incoming rating lines and appends them to a typed table."""

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start or resume the query on a (file_name, line) stream. Duplicates are retained."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            ratings, rejected = parse_ratings(batch_df)
            self._append(
                ratings.withColumn("rated_day", round_to_nearest_day("ts")),
                rejected,
                batch_id,
            )

        return self._each_batch(lines, process_batch)


class FeedCleaningJob(_QuarantiningJob):
    """Appends deduplicated events with movie data and rated_day, flagging any over a day late."""

    def start(self, feed: DataFrame, movies: DataFrame) -> StreamingQuery:
        """Start or resume the query on a streaming feed and a static movie catalog."""
        derived_columns = {
            "rated_day": round_to_nearest_day("ts"),
            "is_late": seconds_ceil("received_at") > col("ts") + LATE_AFTER_SECONDS,
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            events = with_movies(batch_df.filter(is_complete()), movies).withColumns(
                derived_columns
            )
            self._append(
                events.drop("received_at"), batch_df.filter(~is_complete()), batch_id
            )

        return self._each_batch(feed.dropDuplicates(["event_id"]), process_batch)


class RatingUpsertJob(StreamJob):
    """Upserts live events to maintain the latest rating per user and movie.

    The row with the highest ts is kept, with ties broken by the highest event_id. Redeliveries
    do not change the result, so the query is stateless.
    """

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start or resume the query on a streaming feed."""
        events = feed.filter(is_complete()).select(
            "user_id", "movie_id", "rating", "ts", "event_id"
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table().merge(batch_df, batch_label(batch_id))

        return self._each_batch(events, process_batch)

    def read(self) -> DataFrame:
        """Return the latest ratings as (user_id, movie_id, rating, ts, event_id)."""
        return self._table().read()

    def _table(self) -> KeyedTable:
        return KeyedTable(self._folder(), ["user_id", "movie_id"], ["ts", "event_id"])
