"""Skew-aware joins of a large table to lookup tables, where one key may hold a third of the rows.

Movies and users both grow with the data, so no lookup table is assumed to be small: the join
strategy is chosen from its size.
"""

from __future__ import annotations

import math
import operator
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import lru_cache, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    xxhash64,
)

from starweigh.functions.columns import ColumnOrName
from starweigh.storage.scratch import (
    is_small,
    materialize,
    estimate_size_in_bytes,
    get_small_table_threshold,
)

# Name of the salt column that splits a hot key across partitions.
SLICE = "_salt"
ROW_IDS = ("rating_id", "probe_id", "event_id")
# Approximate number of narrow rows that a task can sort or group without spilling.
ROWS_PER_TASK = 2_000_000

# Approximate minimum size of a row with a unique key.
_ROW_BYTES_ON_DISK = 4
_ROW_BYTES_IN_MEMORY = 32
# Sample fraction for detecting hot keys. The sample affects only partitioning, not results.
_SAMPLED_SHARE = 0.01
# Sample fraction for choosing which keys to broadcast.
_COMMON_KEYS_SHARE = 0.1
# Maximum number of keys to salt. Remaining skew is left to adaptive query execution.
_MAX_HOT_KEYS = 1024
# Hot keys are salted into groups sized so that this many fill an average shuffle partition.
_SLICES_PER_PARTITION = 4
# A lookup table this many times larger than the left side is first filtered to the matching keys.
_NARROWING_RATIO = 10
_EXACT_TYPES = ("bigint", "int", "boolean", "date", "timestamp", "string")


def can_broadcast(df: DataFrame) -> bool:
    """Return whether broadcasts are enabled and ``df`` is small enough on disk and in memory.

    Small files can hold many rows, so the row count is also checked near the limit.
    """
    size_bytes = estimate_size_in_bytes(df)
    max_rows = max_broadcast_rows(df.sparkSession)
    if size_bytes >= get_small_table_threshold(df.sparkSession) or not max_rows:
        return False
    return size_bytes // _ROW_BYTES_ON_DISK <= max_rows or df.count() <= max_rows


def max_broadcast_rows(spark: SparkSession, n_values: int = 1) -> int:
    """Return the session's broadcast row limit for a key plus ``n_values`` numeric columns."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return get_small_table_threshold(spark) // (
        _ROW_BYTES_IN_MEMORY + 8 * (n_values - 1)
    )


def lookup(
    rows: DataFrame,
    *tables: DataFrame,
    on: str | Sequence[str],
    null_safe: bool = False,
    like: DataFrame | None = None,
    reused: bool = False,
) -> DataFrame:
    """Left-join ``rows`` to materialized tables that share a join key. No rows are dropped.

    Small tables are broadcast. Large ones are joined to each other first, so that ``rows`` is
    shuffled only once, with its hot keys salted across tasks.

    Args:
        on: The join key columns, with the same names on both sides.
        null_safe: Treat null keys as equal.
        like: A DataFrame with the same keys as ``rows`` that is cheaper to scan for hot keys,
            typically ``rows`` before earlier lookups.
        reused: The result will be read repeatedly, so materialize it if it required a shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    small_tables, large_table = _split_broadcastable(tables, keys)
    if large_table is not None:
        rows = _join_large(
            rows, large_table, keys, null_safe, rows if like is None else like
        )
        if reused:
            rows = materialize(rows)
    for table in small_tables:
        rows = _join(rows, broadcast(table), keys, "left", null_safe)
    return rows


class TwoPhaseLookup:
    """A ``lookup`` split around a shuffle on another key, to keep the shuffled rows narrow.

    Small tables and the most frequent keys of large tables are broadcast-joined ``after`` that
    shuffle. Only rows with less frequent keys are joined ``before`` it.

    Args:
        like: The input rows, or a DataFrame with the same keys that is cheaper to scan.
        picks: Expressions that replace lookup columns immediately after they are joined.
    """

    def __init__(
        self,
        like: DataFrame,
        *tables: DataFrame,
        on: str,
        null_safe: bool = False,
        picks: Mapping[str, Column] | None = None,
    ) -> None:
        self._like = like
        self._keys = [on]
        self._null_safe = null_safe
        self._picks = picks or {}
        self._small, self._large = _split_broadcastable(tables, self._keys)
        self._common = None
        if (
            self._large is not None
            and max_broadcast_rows(like.sparkSession)
            and not is_small(like)
        ):
            if len(tables) - len(self._small) > 1:
                self._large = materialize(self._large)
            self._common = _get_hot_key_subset(self._large, like, on)

    def before(self, rows: DataFrame) -> DataFrame:
        """Add the large tables' columns, leaving them null for rows deferred to ``after``."""
        keys, null_safe = self._keys, self._null_safe
        if self._large is None:
            return rows
        if self._common is None:
            joined = _join_large(rows, self._large, keys, null_safe, self._like)
            return self._picked(joined, self._large)
        hot_keys = broadcast(self._common.select(*keys))
        cold_rows, table, like = (
            _join(df, hot_keys, keys, "left_anti", null_safe)
            for df in (rows, self._large, self._like)
        )
        joined = shuffled_lookup(cold_rows, table, keys, null_safe=null_safe, like=like)
        hot_rows = _join(rows, hot_keys, keys, "left_semi", null_safe)
        return hot_rows.unionByName(
            self._picked(joined, table), allowMissingColumns=True
        )

    def after(self, rows: DataFrame) -> DataFrame:
        """Apply the remaining broadcast joins to the output of ``before``, without a shuffle."""
        if self._common is not None:
            aliases = {
                name: f"_rare_{name}" for name in self._common.drop(*self._keys).columns
            }
            rows = self._broadcast(rows.withColumnsRenamed(aliases), self._common)
            coalesced = {name: coalesce(alias, name) for name, alias in aliases.items()}
            rows = rows.withColumns(coalesced).drop(*aliases.values())
        return reduce(self._broadcast, self._small, rows)

    def _broadcast(self, rows: DataFrame, table: DataFrame) -> DataFrame:
        joined = _join(rows, broadcast(table), self._keys, "left", self._null_safe)
        return self._picked(joined, table)

    def _picked(self, rows: DataFrame, table: DataFrame) -> DataFrame:
        picks = {
            name: expr for name, expr in self._picks.items() if name in table.columns
        }
        return rows.withColumns(picks) if picks else rows


def select_with_row_id(rows: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select columns plus any row id before a lookup, so salting can spread identical ratings.

    If no key is salted, Spark prunes the id column.
    """
    return rows.select(*columns, *(name for name in ROW_IDS if name in rows.columns))


def shuffled_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup`` that treats the table as large, regardless of its size on disk."""
    like = rows if like is None else like
    salt_count = salt_count_sql(like, *keys)
    salted = with_salt(rows, like, salt_count)
    n_partitions = estimate_num_partitions(like, *keys)
    # A null-safe join partitions by its own expressions, so it would shuffle the rows again.
    if n_partitions > _get_shuffle_partitions(rows) and not null_safe:
        salted = salted.repartition(
            n_partitions, *keys, *([SLICE] if salt_count else [])
        )
    joined = salted_join(salted, table, keys, salt_count, null_safe)
    return joined.drop(SLICE) if salt_count else joined


def with_salt(rows: DataFrame, like: DataFrame, slices: str | None) -> DataFrame:
    """Add the salt column if there are hot keys. ``slices`` is the result of ``salt_count_sql``."""
    return rows.withColumn(SLICE, _compute_salt(rows, like, slices)) if slices else rows


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    slices: str | None,
    null_safe: bool,
) -> DataFrame:
    """Left-join the output of ``with_salt`` to a table, replicating table rows per salt value."""
    if slices is None:
        return _join(rows, table, keys, "left", null_safe)
    replicated = table.withColumn(SLICE, F.expr(f"explode(sequence(0, {slices} - 1))"))
    return _join(rows, replicated, [*keys, SLICE], "left", null_safe)


def filter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str], *, present: bool = True
) -> DataFrame:
    """Semi-join a table with unique keys to ``keys_df``, or anti-join if ``present`` is false.

    The table is only scanned, not shuffled, when ``keys_df`` is small. Null keys match.
    """
    distinct_keys = keys_df.select(*keys).distinct()
    if can_broadcast(keys_df):
        distinct_keys = broadcast(distinct_keys)
    return _join(
        table,
        distinct_keys,
        keys,
        "left_semi" if present else "left_anti",
        null_safe=True,
    )


def repartition_for_aggregation(
    rows: DataFrame, key: str, *, like: DataFrame, fan_out: int = 1
) -> DataFrame:
    """Repartition by ``key`` before an aggregation whose buffers are much wider than a row.

    In a large table, a map task sees too few rows per user or movie for partial aggregation to
    help, and would shuffle a wide buffer for nearly every row. The narrow rows are shuffled first
    instead, with hot keys salted. See ``lookup`` for ``like``; if it is small, this is a no-op.
    ``fan_out`` is the approximate number of rows each row explodes into before the aggregation.
    """
    if is_small(like):
        return rows
    salt_count = salt_count_sql(like, key)
    n_partitions = estimate_num_partitions(like, key, fan_out=fan_out)
    if salt_count is None:
        return rows.repartition(n_partitions, key)
    return rows.repartition(n_partitions, key, _compute_salt(rows, like, salt_count))


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition a small table across all cores for expensive per-row work.

    Spark would otherwise scan it in only one or two tasks.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores, _content_hash(rows, rows)) if is_small(rows) else rows
    )


@contextmanager
def kept_at_hand(rows: DataFrame) -> Iterator[DataFrame]:
    """Repartition and temporarily cache a small table for reuse. Yield a large table unchanged."""
    if not is_small(rows):
        yield rows
        return
    cached = repartition_across_cores(rows).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    aliases = {key: f"_table_{key}" for key in keys}
    eq_op = "<=>" if null_safe else "="
    conditions = (
        F.expr(f"`{key}` {eq_op} `{alias}`") for key, alias in aliases.items()
    )
    joined = rows.join(
        table.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def _split_broadcastable(
    tables: Sequence[DataFrame], keys: list[str]
) -> tuple[list[DataFrame], DataFrame | None]:
    """Return the broadcastable tables, and a full outer join of the rest (or None)."""
    small, large = [], []
    for table in tables:
        (small if can_broadcast(table) else large).append(table)
    if not large:
        return small, None
    return small, reduce(lambda left, right: left.join(right, keys, "full"), large)


def _get_hot_key_subset(
    table: DataFrame, rows: DataFrame, key: str
) -> DataFrame | None:
    """Filter a materialized table to the most frequent keys in ``rows`` that fit in a broadcast."""
    spark = table.sparkSession
    sample = rows.select(key).sample(_COMMON_KEYS_SHARE, seed=0)
    counts = materialize(sample.groupBy(key).agg(count("*").alias("n_rows")))
    histogram = sorted(counts.groupBy("n_rows").count().collect(), reverse=True)
    cumulative_keys = list(accumulate(n for _, n in histogram))
    row_limit = (
        table.count()
        * get_small_table_threshold(spark)
        // max(estimate_size_in_bytes(table), 1)
    )
    max_keys = min(max_broadcast_rows(spark), row_limit)
    while n_bins := bisect_right(cumulative_keys, max_keys):
        hot_keys = counts.filter(col("n_rows") >= histogram[n_bins - 1].n_rows).select(
            key
        )
        subset = materialize(
            _join(table, broadcast(hot_keys), [key], "left_semi", null_safe=False)
        )
        if can_broadcast(subset):
            return subset
        max_keys = cumulative_keys[n_bins - 1] * 2 // 3
    return None


def _join_large(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    null_safe: bool,
    like: DataFrame,
) -> DataFrame:
    if estimate_size_in_bytes(like) * _NARROWING_RATIO < estimate_size_in_bytes(
        table
    ) and can_broadcast(like):
        return _join(rows, filter_by_keys(table, like, keys), keys, "left", null_safe)
    return shuffled_lookup(rows, table, keys, null_safe=null_safe, like=like)


def estimate_num_partitions(rows: DataFrame, *keys: str, fan_out: int = 1) -> int:
    """Estimate the shuffle partition count: the session setting, or more for large inputs."""
    n_rows = _sample_key_frequencies(rows, *keys)[0] / _SAMPLED_SHARE
    return max(
        _get_shuffle_partitions(rows), math.ceil(n_rows * fan_out / ROWS_PER_TASK)
    )


def salt_count_sql(rows: DataFrame, *keys: str) -> str | None:
    """Return a SQL expression for each key's salt count, or None if there are no hot keys.

    Keys are cast to their types in ``rows``, so the result is the same on both sides of a join.
    """
    key_hash, (n_sampled, counts) = _key_hash_sql(rows, keys), _sample_key_frequencies(
        rows, *keys
    )
    rows_per_salt = max(
        1.0, n_sampled / (estimate_num_partitions(rows, *keys) * _SLICES_PER_PARTITION)
    )
    hot_keys = {
        key: math.ceil(n / rows_per_salt)
        for key, n in counts.items()
        if n > rows_per_salt
    }
    if not hot_keys:
        return None
    hashes = ", ".join(f"{key}L" for key in hot_keys)
    map_entries = ", ".join(f"{key}L, {n_salts}" for key, n_salts in hot_keys.items())
    return f"IF({key_hash} IN ({hashes}), map({map_entries})[{key_hash}], 1)"


@lru_cache(maxsize=16)
def _sample_key_frequencies(rows: DataFrame, *keys: str) -> tuple[int, dict[int, int]]:
    """Sample the rows and return the sample size and the counts of the most frequent key hashes.

    The result is cached because iterative fits call this repeatedly on the same DataFrame.
    """
    sample = rows.selectExpr(f"{_key_hash_sql(rows, keys)} AS key_hash").sample(
        _SAMPLED_SHARE, seed=0
    )
    counts = sample.rollup("key_hash").count().orderBy(desc("count"), "key_hash")
    frequencies = dict(counts.limit(_MAX_HOT_KEYS + 1).collect())
    return frequencies.pop(None, 0), frequencies


def _key_hash_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    dtypes = dict(rows.dtypes)
    typed_keys = (f"try_cast(`{key}` AS {dtypes[key]})" for key in keys)
    return f"xxhash64({', '.join(typed_keys)})"


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_salt(rows: DataFrame, like: DataFrame, slices: str) -> Column:
    return pmod(_content_hash(rows, like), F.expr(slices)).cast("int")


def _content_hash(rows: DataFrame, like: DataFrame) -> Column:
    """Hash row content in place of a random number, so partitioning is stable across task retries.

    Floating-point columns are excluded, since a recomputed sum may differ in its last digit.
    """
    cols = [
        name
        for name, dtype in like.dtypes
        if dtype in _EXACT_TYPES and name in rows.columns
    ]
    return xxhash64(lit(0), *cols)
