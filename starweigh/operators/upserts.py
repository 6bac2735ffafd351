"""Merge-on-read tables whose upsert cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, lit, struct

from starweigh.functions.ratings import is_complete
from starweigh.operators.catalog import IS_VALID_UPDATE
from starweigh.operators.joins import can_broadcast, filter_by_keys, lookup
from starweigh.operators.ranking import latest_per_key
from starweigh.storage.scratch import materialize
from starweigh.storage.versions import Version, VersionedFolder, read_across_versions


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table exposing the latest row per key, ordered by the ``recency`` columns.

    A merge commits only the incoming rows, and readers deduplicate by key. The result does not
    depend on merge order, so replayed and late-arriving batches are safe. After
    ``compact_after`` merges, the table is compacted into a new snapshot.
    """

    folder: VersionedFolder
    keys: Sequence[str]
    recency: Sequence[str]
    compact_after: int = 50

    def merge(self, batch: DataFrame, label: str | None = None) -> None:
        """Upsert a batch atomically. Readers see the previous state until the commit completes."""
        self.folder.commit(
            {"rows": self._winners(batch)}, label, snapshot=self.folder.is_empty()
        )
        if len(self._live_versions()) > self.compact_after:
            self.compact()

    def insert_new(self, batch: DataFrame) -> None:
        """Insert the rows of a materialized batch that have new keys. No-op if all keys exist."""
        if not self.folder.is_empty():
            batch = filter_by_keys(
                self._winners(batch), self.read(only=batch), self.keys, present=False
            )
            if batch.isEmpty():
                return
        self.merge(batch)

    def compact(self) -> None:
        """Write a full snapshot so that readers no longer need earlier versions."""
        self.folder.commit({"rows": self.read()}, snapshot=True)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return current rows, optionally limited to the keys in the materialized batch ``only``."""
        *delta_versions, base_version = self._live_versions()
        snapshot = base_version.read("rows")
        if only is not None:
            snapshot = filter_by_keys(snapshot, only, self.keys)
        if not delta_versions:
            return snapshot
        changes = read_across_versions(delta_versions, "rows")
        if only is not None:
            return self._winners(
                snapshot.unionByName(filter_by_keys(changes, only, self.keys))
            )
        if not can_broadcast(changes):
            return self._winners(snapshot.unionByName(changes))
        unchanged_rows = filter_by_keys(snapshot, changes, self.keys, present=False)
        rows_to_merge = filter_by_keys(snapshot, changes, self.keys).unionByName(
            changes
        )
        return unchanged_rows.unionByName(self._winners(rows_to_merge))

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.recency)

    def _live_versions(self) -> list[Version]:
        """Return the latest snapshot and all subsequent versions, newest first."""
        versions = []
        for version in self.folder.history():
            versions.append(version)
            if version.details["snapshot"]:
                return versions
        raise FileNotFoundError(f"Nothing has been merged into {self.folder.path}")


def _open_insert_only_table(spark: SparkSession, path: str, id_col: str) -> KeyedTable:
    """Open a table of immutable rows, deduplicated by ``id_col``."""
    return KeyedTable(VersionedFolder(spark, path), [id_col], [id_col])


class CurrentRatings:
    """Each user's current rating of each movie.

    The latest ``ts`` wins. Ties are broken by source (feed over log), then by highest ID. The
    ``outcome`` column records how a row compares to the log: 'kept', 'updated' or 'inserted'.
    """

    _PAIR = ("user_id", "movie_id")
    _RECENCY = ("ts", "from_feed", "source_id")

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        current_folder = VersionedFolder(spark, f"{base_path}/current")
        self.table = KeyedTable(current_folder, self._PAIR, self._RECENCY)
        self.quarantine = _open_insert_only_table(
            spark, f"{base_path}/quarantine", "event_id"
        )

    def load(self, raw_ratings: DataFrame) -> None:
        """Initialize the table from the complete rows of the rating log, unless already loaded."""
        ratings = self._candidates(raw_ratings, "rating_id", from_feed=False)
        self.table.merge(ratings.withColumn("outcome", lit("kept")), "log")

    def merge(self, feed: DataFrame) -> None:
        """Upsert events that are new or supersede the stored rating. Quarantine incomplete ones."""
        self.quarantine.insert_new(feed.filter(~is_complete()))
        events = self._candidates(feed, "event_id", from_feed=True)
        latest_events = materialize(latest_per_key(events, self._PAIR, self._RECENCY))
        recency = struct(*self._RECENCY)
        matched_rows = self.table.read(only=latest_events)
        existing = matched_rows.select(*self._PAIR, recency.alias("stored"), "outcome")
        upserts = materialize(
            latest_events.join(existing, list(self._PAIR), "left")
            .filter(isnull("stored") | (recency > col("stored")))
            .withColumn(
                "outcome", expr("IF(outcome != 'inserted', 'updated', 'inserted')")
            )
            .drop("stored")
        )
        if not upserts.isEmpty():
            self.table.merge(upserts)

    def read(self) -> DataFrame:
        """Return the current ratings as (user_id, movie_id, rating, ts, outcome)."""
        return self.table.read().select(*self._PAIR, "rating", "ts", "outcome")

    def _candidates(self, df: DataFrame, id_col: str, *, from_feed: bool) -> DataFrame:
        source_cols = (
            lit(from_feed).alias("from_feed"),
            col(id_col).alias("source_id"),
        )
        return df.filter(is_complete()).select(
            *self._PAIR, "rating", "ts", *source_cols
        )


class CurrentCatalog:
    """The movie catalog with updates applied. The latest ``changed_at`` wins, then the highest ID.

    Updates are stored in a history table, from which a movie's row is rebuilt on each update.
    Merges are therefore idempotent: an update counts once, regardless of redelivery or batching.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        current_folder = VersionedFolder(spark, f"{base_path}/current")
        self.table = KeyedTable(current_folder, ["movie_id"], ["n_updates"])
        self.history = _open_insert_only_table(
            spark, f"{base_path}/history", "update_id"
        )
        self.quarantine = _open_insert_only_table(
            spark, f"{base_path}/quarantine", "update_id"
        )

    def load(self, movies: DataFrame) -> None:
        """Initialize the table from the original catalog, unless already loaded."""
        columns = ("movie_id", "title", "genres", "0L AS n_updates", "false AS is_new")
        self.table.merge(movies.selectExpr(*columns), "catalog")

    def merge(self, updates: DataFrame) -> None:
        """Apply valid updates and quarantine those missing a movie ID or timestamp."""
        self.quarantine.insert_new(updates.filter(f"NOT ({IS_VALID_UPDATE})"))
        valid_updates = updates.filter(IS_VALID_UPDATE)
        self.history.insert_new(valid_updates)

        affected_movies = materialize(
            valid_updates.selectExpr("movie_id", "true AS touched").distinct()
        )
        history = lookup(self.history.read(), affected_movies, on="movie_id").filter(
            "touched"
        )
        update_counts = history.groupBy("movie_id").agg(count("*").alias("n_updates"))
        matched_rows = self.table.read(only=valid_updates)
        existing = matched_rows.selectExpr(
            "movie_id", "n_updates AS n_applied", "is_new"
        )
        upserts = materialize(
            latest_per_key(history, ["movie_id"], ["changed_at", "update_id"])
            .join(update_counts, "movie_id")
            .join(existing, "movie_id", "left")
            .filter("n_updates > coalesce(n_applied, 0)")
            .fillna(True, "is_new")
            .select("movie_id", "title", "genres", "n_updates", "is_new")
        )
        if not upserts.isEmpty():
            self.table.merge(upserts)

    def read(self) -> DataFrame:
        """Return the current catalog as (movie_id, title, genres, n_updates, is_new)."""
        return self.table.read()
