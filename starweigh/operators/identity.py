"""Deterministic ids for rows without a primary key.

File position is not stable: it changes whenever files are merged, split or read by different tasks.
Ids are built from row content plus an occurrence number instead. Duplicates are interchangeable,
so they need no sorting or co-location: they are counted, and the count is exploded back into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
)

# Duplicates of a row are numbered in chunks of this size, which can run in separate tasks.
COPIES_PER_RUN = 2**16

_SEPARATOR = ":"


def with_occurrence_number(rows: DataFrame) -> DataFrame:
    """Add ``occurrence``, which numbers each group of n identical rows from 1 to n.

    Nulls compare equal, as do 0.0 and -0.0, which are both normalized to 0.0.
    """
    counts = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    first_chunks = counts.withColumn("_first", lit(1).cast("bigint"))
    starts = sequence(lit(COPIES_PER_RUN + 1), "_copies", lit(COPIES_PER_RUN))
    skewed = counts.filter(col("_copies") > COPIES_PER_RUN).withColumn(
        "_first", explode(starts)
    )
    # Chunks are tiny until they are exploded, so Spark must not coalesce their partitions.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = first_chunks.union(skewed.repartition(n_partitions, *skewed.columns))
    occurrences = sequence(
        "_first", least("_copies", col("_first") + (COPIES_PER_RUN - 1))
    )
    return chunks.select(*rows.columns, explode(occurrences).alias("occurrence"))


def with_content_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add ``occurrence`` to numeric rows, and prepend an id column such as ``7:31:4.5:86400:2``.

    The id concatenates the row's values and occurrence number, with nulls as empty strings. It is
    unique, and is unaffected by the input layout or by adding rows.
    """
    numbered = with_occurrence_number(rows)
    parts = (
        coalesce(col(column).cast("string"), lit("")) for column in numbered.columns
    )
    return numbered.select(concat_ws(_SEPARATOR, *parts).alias(name), "*")


def validate_unique_ids(table: DataFrame, name: str) -> None:
    """Raise ``ValueError`` if any id is null or duplicated."""
    counts = table.groupBy(name).count()
    if invalid := counts.filter(isnull(name) | (col("count") > 1)).first():
        raise ValueError(
            f"The {name} {invalid[name]!r} stands for {invalid['count']} rows"
        )
