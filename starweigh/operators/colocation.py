"""Bucket rows by a key once, so that later aggregations and joins on that key avoid a shuffle.

Model fitting sums ratings by user, then joins the user effects back. Without bucketing, both steps
shuffle every rating. With bucketing, only one row per user is shuffled. Hot keys are *salted*
across buckets, so no single task processes all of their rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct

from starweigh.operators import joins
from starweigh.operators.joins import SLICE
from starweigh.storage.buckets import BucketSpec
from starweigh.storage.scratch import is_small, materialize
from starweigh.storage.versions import Version, VersionedFolder


def exceeds_broadcast_limit(rows: DataFrame, key: str, n_values: int = 1) -> bool:
    """Return whether a table of ``n_values`` numbers per distinct key is too large to broadcast."""
    max_keys = joins.max_broadcast_rows(rows.sparkSession, n_values)
    if max_keys and is_small(rows):
        return False
    return not max_keys or rows.agg(approx_count_distinct(key)).first()[0] > max_keys


@dataclass(frozen=True)
class BucketedRows:
    """A materialized DataFrame bucketed by a key.

    Attributes:
        slices: SQL expression for a key's salt count, or None if there are no hot keys. When set,
            the rows include the salt column, ``SLICE``.
    """

    rows: DataFrame
    key: str
    slices: str | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        like: DataFrame | None = None,
        *,
        needs_ids: bool = True,
    ) -> BucketedRows:
        """Materialize the rows as a bucketed intermediate table. See ``joins.lookup`` for ``like``.

        If ``needs_ids`` is false, row ids are kept only when salting, to spread duplicate rows.
        """
        like = rows if like is None else like
        salted = cls._sliced(rows, key, like)
        projected = (
            salted.rows
            if needs_ids or salted.slices
            else salted.rows.drop(*joins.ROW_IDS)
        )
        return salted.with_rows(materialize(projected, salted._bucketing(like)))

    @classmethod
    def commit(
        cls,
        rows: DataFrame,
        key: str,
        folder: VersionedFolder,
        label: str | None = None,
    ) -> Version:
        """Write the rows as the folder's next version, for later applications to ``load``."""
        salted = cls._sliced(rows, key, rows)
        with folder.draft(label) as draft:
            draft.details.update(key=key, slices=salted.slices)
            draft.write_buckets("rows", salted.rows, salted._bucketing(rows))
        return folder.latest()

    @classmethod
    def load(cls, version: Version) -> BucketedRows:
        """Load rows written by ``commit``, preserving their bucketing metadata."""
        return cls(version.read("rows"), **version.details)

    def with_rows(self, rows: DataFrame) -> BucketedRows:
        """Reuse this bucketing for rows derived without a shuffle, such as by a projection."""
        return replace(self, rows=rows)

    def aggregate(
        self, partial_aggs: Sequence[Column], merge_aggs: Sequence[Column]
    ) -> DataFrame:
        """Aggregate by key. ``merge_aggs`` must combine ``partial_aggs`` under the same names."""
        partial = self.rows.groupBy(*self._keys).agg(*partial_aggs)
        return partial.groupBy(self.key).agg(*merge_aggs) if self.slices else partial

    def sums(self, **values: Column) -> DataFrame:
        """Sum each expression by key, using its keyword as the output column name."""
        partial_aggs = [F.sum(value).alias(name) for name, value in values.items()]
        return self.aggregate(
            partial_aggs, [F.sum(name).alias(name) for name in values]
        )

    def lookup(self, table: DataFrame) -> BucketedRows:
        """Left-join a table on the key. Only the table is shuffled, with hot keys replicated."""
        joined = joins.salted_join(
            self.rows, table, [self.key], self.slices, null_safe=False
        )
        return self.with_rows(joined)

    @classmethod
    def _sliced(cls, rows: DataFrame, key: str, like: DataFrame) -> BucketedRows:
        salt_count = joins.salt_count_sql(like, key)
        return cls(joins.with_salt(rows, like, salt_count), key, salt_count)

    @property
    def _keys(self) -> tuple[str, ...]:
        return (self.key, SLICE) if self.slices else (self.key,)

    def _bucketing(self, like: DataFrame) -> BucketSpec:
        n_partitions = joins.estimate_num_partitions(like, self.key)
        return BucketSpec.like_a_shuffle(
            self.rows.sparkSession, *self._keys, at_least=n_partitions
        )
