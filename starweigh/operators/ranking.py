"""Ranking operators that avoid sorting a large table or group in a single task."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, spark_partition_id

from starweigh.functions.columns import ColumnOrName, sql_array
from starweigh.storage.scratch import is_small, materialize

# Frequency tables with at most this many rows are collected and searched on the driver.
MAX_VALUES_IN_MEMORY = 50_000
_RANGE = "_range"


def with_running_total(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    value_col: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value_col``, including the current row, to a materialized table.

    Large tables are range-partitioned by ``order_by``. Each partition computes its own running
    total, offset by the sum of the preceding partitions. The ordering must have no ties.
    """
    partition_window = Window.partitionBy()
    offset = lit(0)
    if not is_small(df):
        partitioned = df.repartitionByRange(*order_by).withColumn(
            _RANGE, spark_partition_id()
        )
        df = materialize(partitioned)
        totals = dict(df.groupBy(_RANGE).agg(F.sum(value_col)).collect())
        ordered_totals = (
            totals.get(index, 0) for index in range(max(totals, default=0))
        )
        offsets = expr(sql_array(accumulate(ordered_totals, initial=0)))
        partition_window = Window.partitionBy(_RANGE)
        offset = offsets[col(_RANGE)]
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumn(
        output_col, offset + F.sum(value_col).over(running_window)
    ).drop(_RANGE)


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number to a materialized table. The ordering must have no ties."""
    return with_running_total(df, order_by, lit(1), output_col)


def count_by_value(rows: DataFrame) -> DataFrame:
    """Count each distinct row as ``n_rows``. Collect small results and materialize large ones."""
    counts = rows.groupBy(*rows.columns).agg(count("*").alias("n_rows"))
    collected_counts = counts.limit(MAX_VALUES_IN_MEMORY + 1).toArrow()
    if len(collected_counts) > MAX_VALUES_IN_MEMORY:
        return materialize(counts)
    return rows.sparkSession.createDataFrame(collected_counts, counts.schema).coalesce(
        1
    )


class RankedValue(NamedTuple):
    """A value with the ranks of its first and last occurrences."""

    value: Row
    first_rank: int
    last_rank: int


class OrderStatistics:
    """Exact lookup of the k-th value in a DataFrame sorted by all its columns.

    Duplicates are aggregated before sorting, so even a very frequent value takes only one row.
    An optional ``n_rows`` column, as produced by ``count_by_value``, gives each row's frequency.
    """

    def __init__(self, rows: DataFrame) -> None:
        order_by = rows.drop("n_rows").columns
        frequency = F.sum("n_rows") if "n_rows" in rows.columns else count("*")
        counts = rows.groupBy(*order_by).agg(frequency.alias("n_rows"))
        # Limit before sorting to avoid fetching the top rows of every partition of a large table.
        self._values = (
            counts.limit(MAX_VALUES_IN_MEMORY + 1).orderBy(*order_by).collect()
        )
        self._last_ranks = list(accumulate(value.n_rows for value in self._values))
        self._table = None
        self.n_rows: int = max(self._last_ranks, default=0)
        if len(self._values) > MAX_VALUES_IN_MEMORY:
            self._table = materialize(
                with_running_total(materialize(counts), order_by, "n_rows", "last")
            )
            self.n_rows = self._table.agg(F.max("last")).first()[0]

    def at(self, rank: int) -> RankedValue:
        """Return the value at ``rank``, which must be between 1 and ``n_rows``."""
        if not 1 <= rank <= self.n_rows:
            raise IndexError(f"There is no rank {rank} among {self.n_rows} rows")
        if self._table is None:
            index = bisect_left(self._last_ranks, rank)
            value = self._values[index]
            last_rank = self._last_ranks[index]
        else:
            (value,) = self._table.filter(
                f"last >= {rank} AND last - n_rows < {rank}"
            ).collect()
            last_rank = value.last
        return RankedValue(value, last_rank - value.n_rows + 1, last_rank)


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their 1-based rank in ``place``.

    Spark applies the limit in each map task before the shuffle, which mitigates skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``recency_cols``."""
    return top_per_group(rows, keys, [desc(column) for column in recency_cols], 1).drop(
        "place"
    )
