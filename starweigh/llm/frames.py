"""DataFrame utilities shared by the text operators."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from starweigh.functions.columns import sql_array
from starweigh.operators.joins import can_broadcast, lookup
from starweigh.storage.scratch import is_small, materialize

KEY = ("id", "tie")

_LAST_ID = 2**63 - 1
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33
_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active store() calls, and the config value from before the first one.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def store(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and immediately clean up its upstream shuffle files."""
    with _shuffle_cleanup_enabled(frame.sparkSession):
        return materialize(frame)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. The config is session-wide, so the last thread to exit restores it."""
    with _shuffle_cleanup_lock:
        ref_count, original = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_FREE_SHUFFLE_FILES),
        )
        spark.conf.set(_FREE_SHUFFLE_FILES, "true")
        _shuffle_cleanup_state[spark] = ref_count + 1, original
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original
            else:
                spark.conf.set(_FREE_SHUFFLE_FILES, original)


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def evaluate_once(column: Column) -> Column:
    """Wrap a column in an optimizer barrier so Spark cannot inline it into filters and lambdas."""
    return explode(array(column))


def spread(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small table across all cores if Spark would scan it in only a few tasks."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if is_small(rows) and len(rows.inputFiles()) < parallelism:
        return rows.repartition(parallelism, *partition_cols)
    return rows


def with_row_index(
    table: DataFrame, order: Sequence[str | Column], name: str
) -> DataFrame:
    """Add a zero-based row index to a materialized table. The sort order must have no ties.

    Each range partition is sorted by its own task, and the driver collects only partition sizes.
    """
    sorted_df = table.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = store(sorted_df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = expr(sql_array(f"{offset}L" for offset in offsets))[partition_id]
    return with_ids.withColumn(name, offset + col(name) % 2**_ROW_BITS)


def join_results(
    rows: DataFrame,
    results: DataFrame,
    key: Mapping[str, Column],
    salt: Column,
    join: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Left-join a materialized results table to ``rows``, replacing columns of the same name.

    ``key`` maps each join key column of ``results`` to an expression over ``rows``. Skewed keys are
    salted with ``salt``, which should vary among the rows that share a key.
    """
    value_cols = results.drop(*key).columns
    key_cols = (value.alias(name) for name, value in key.items())
    wrapped = rows.drop(*value_cols).select(
        *key_cols, xxhash64(salt).alias("salt"), struct("*").alias("row")
    )
    return join(wrapped, results, on=list(key)).select("row.*", *value_cols)


class Corpus:
    """Documents with a non-null composite key of two integers, ``id`` and ``tie``.

    Operators process only the key and the text, then join their results back to the full rows.
    Keys sort in ``doc_id`` order, with nulls last. ``tie`` is a tiebreaker for texts that share an
    id. When ids are unique it is a constant, which adds no storage or shuffle cost.
    """

    def __init__(self, docs: DataFrame) -> None:
        self.docs = docs
        doc_id = coalesce(col("doc_id").cast("bigint"), lit(_LAST_ID))
        text_hash = lit(0).cast("bigint")
        self._ids_repeat = bool(
            docs.groupBy(doc_id).count().filter("count > 1").count()
        )
        if self._ids_repeat:
            text_hash = shiftrightunsigned(xxhash64("text", isnull("text")), 1)
        tiebreaker = when(isnull("doc_id"), text_hash).otherwise(bitwise_not(text_hash))
        self._key = {"id": doc_id, "tie": tiebreaker}

    @staticmethod
    def doc_id(key: Column) -> Column:
        """Recover the ``doc_id`` from a key struct. Only non-null ids have a negative ``tie``."""
        return when(key["tie"] < 0, key["id"])

    def texts(self) -> DataFrame:
        """Return (id, tie, text) per row, partitioned for expensive work. Null texts become empty."""
        key_cols = (value.alias(name) for name, value in self._key.items())
        return spread(
            self.docs.select(*key_cols, coalesce("text", lit("")).alias("text")), *KEY
        )

    def distinct_texts(self) -> DataFrame:
        """Return ``texts`` with duplicate rows removed."""
        return self.texts().distinct() if self._ids_repeat else self.texts()

    def texts_with(self, results: DataFrame) -> DataFrame:
        """Inner-join the texts to a materialized results table on the key."""
        return self.texts().join(_broadcast_if_small(results), list(KEY))

    def with_results(self, results: DataFrame) -> DataFrame:
        """Left-join results to the documents on the key, replacing columns of the same name."""
        temp_names = {name: temp_column_name() for name in KEY}
        keyed = self.docs.withColumns(
            {temp_names[name]: value for name, value in self._key.items()}
        )
        keyed = keyed.drop(*results.drop(*KEY).columns)
        join_keys = list(temp_names.values())
        return keyed.join(
            results.withColumnsRenamed(temp_names), join_keys, "left"
        ).drop(*join_keys)

    def with_findings(self, results: DataFrame) -> DataFrame:
        """Left-join sparse, materialized results, broadcast if small to avoid shuffling the text."""
        return self.with_results(_broadcast_if_small(results))


def _broadcast_if_small(table: DataFrame) -> DataFrame:
    return broadcast(table) if can_broadcast(table) else table


def find_oversized_cells(rows: DataFrame, cell: Sequence[str], size: int) -> DataFrame:
    """Return the cells with more than ``size`` rows, and how many ``parts`` to split each into."""
    n_parts = ceil(count("*") / size).cast("int").alias("parts")
    return store(rows.groupBy(*cell).agg(n_parts).filter("parts > 1"))


def with_cell_salt(
    rows: DataFrame, oversized_cells: DataFrame, row_id: str
) -> DataFrame:
    """Add a ``part`` salt column that splits oversized cells. It is 0 for all other cells."""
    with_parts = lookup(rows, oversized_cells, on=oversized_cells.drop("parts").columns)
    salt = pmod(xxhash64(row_id), coalesce("parts", lit(1))).cast("int")
    return with_parts.withColumn("part", salt).drop("parts")
