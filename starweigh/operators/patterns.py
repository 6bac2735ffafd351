"""Join a text column to a table of regular expressions without a nested loop join.

In a join condition, Spark would recompile the pattern for every pair of rows. Instead, a bounded
batch of patterns is inlined in the query plan, compiled once per task, and matched in one scan.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    try_reflect,
    when,
)

from starweigh.operators.ranking import with_row_number
from starweigh.storage.scratch import materialize

# Maximum number of patterns collected to the driver and inlined in a query plan at a time.
PATTERNS_PER_SCAN = 256

_SPECIAL_CHARACTER = r"[\\^$.|?*+()\[\]{}]"
# UNIX_LINES mode: only a line feed terminates a line, as in most non-Java regex dialects.
_FLAGS = "(?d)"


def is_regex_pattern(column: str) -> Column:
    """Check whether the value is a valid regular expression with at least one metacharacter."""
    result = try_reflect(
        lit("java.util.regex.Pattern"), lit("matches"), column, lit("")
    )
    return col(column).rlike(_SPECIAL_CHARACTER) & result.isNotNull()


def regex_join(texts: DataFrame, column: str, patterns: DataFrame) -> DataFrame:
    """Join each row of ``texts`` to every pattern that matches anywhere in ``column``.

    ``patterns`` must be a materialized single-column table of distinct, valid patterns. Null text
    never matches. Each batch requires a scan, so deduplicate ``texts`` and join the result back.
    """
    (name,), n_batches = patterns.columns, math.ceil(
        patterns.count() / PATTERNS_PER_SCAN
    )
    if n_batches <= 1:
        return _match_pattern_batch(texts, column, patterns)
    numbered = materialize(with_row_number(patterns, [name], "_place"))
    batches = (
        numbered.filter(col("_place") % n_batches == i) for i in range(n_batches)
    )
    matches = (
        materialize(_match_pattern_batch(texts, column, batch.select(name)))
        for batch in batches
    )
    return reduce(DataFrame.union, matches)


def _match_pattern_batch(texts: DataFrame, column: str, batch: DataFrame) -> DataFrame:
    exprs = (
        when(col(column).rlike(_FLAGS + regex), regex) for (regex,) in batch.collect()
    )
    matched_patterns = array_compact(array(*exprs).cast("array<string>"))
    return texts.withColumn(batch.columns[0], explode(matched_patterns))
