"""Exact semi and anti joins that shuffle only candidate matches.

A key set that is too large to broadcast is summarized in a Bloom filter of bounded size. The filter
has no false negatives, so the rows it rejects need no shuffle. The remaining candidates go through
an exact join. Null keys match, and duplicate rows are preserved.
"""

from __future__ import annotations

import math
import operator
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, get, isnotnull, lit

from starweigh.operators.joins import can_broadcast, lookup
from starweigh.storage.scratch import materialize, release

# Gives a false positive rate of about 1 in 200. Beyond 33 million keys the filter size is capped
# and the rate rises, reaching 1 in 30 at twice as many keys.
BITS_PER_KEY = 16
MAX_FILTER_BYTES = 64 * 2**20

# Number of bits set per key, all in one 64-bit word (Putze, Sanders and Singler 2007).
_BITS_SET = 5
_WORDS_PER_ROW = 64


class BloomFilter:
    """A blocked Bloom filter for approximate membership tests against a materialized key table."""

    def __init__(self, keys: DataFrame) -> None:
        self._types = keys.dtypes
        required_words = math.ceil(keys.count() * BITS_PER_KEY / 64)
        self.n_words = max(1, min(required_words, MAX_FILTER_BYTES // 8))
        keys_by_word = keys.groupBy(
            self._row().alias("_row"), self._place().alias("place")
        )
        words = keys_by_word.agg(bit_or(self._mask()).alias("bits")).groupBy("_row")
        sparse = words.agg(
            expr("map_from_entries(collect_list(struct(place, bits))) AS bits")
        )
        dense_sql = f"transform(sequence(0, {_WORDS_PER_ROW - 1}), at -> coalesce(bits[at], 0L))"
        self._table = materialize(sparse.selectExpr("_row", f"{dense_sql} AS _words"))

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a membership flag without a shuffle. The flag may include false positives."""
        joined = rows.withColumn("_row", self._row()).join(
            broadcast(self._table), "_row", "left"
        )
        set_bits = get("_words", self._place()).bitwiseAND(self._mask())
        return joined.withColumn(name, set_bits.eqNullSafe(self._mask())).drop(
            "_row", "_words"
        )

    def _hash(self) -> str:
        """Build the key hash SQL, casting to the key table's types and hashing nulls explicitly."""
        parts = (
            f"try_cast(`{key}` AS {dtype}), isnull(`{key}`)"
            for key, dtype in self._types
        )
        return f"xxhash64({', '.join(parts)})"

    def _row(self) -> Column:
        return expr(f"pmod({self._hash()}, {self.n_words}) DIV {_WORDS_PER_ROW}")

    def _place(self) -> Column:
        return expr(f"int(pmod({self._hash()}, {self.n_words}) % {_WORDS_PER_ROW})")

    def _mask(self) -> Column:
        offsets = (
            f"shiftright({self._hash()}, {58 - 6 * i}) & 63" for i in range(_BITS_SET)
        )
        return expr(" | ".join(f"shiftleft(1L, int({offset}))" for offset in offsets))


class KeySet:
    """A materialized set of distinct keys for membership tests."""

    def __init__(
        self, keys: DataFrame, *, is_stored_and_distinct: bool = False
    ) -> None:
        self.keys = keys if is_stored_and_distinct else materialize(keys.distinct())

    @cached_property
    def bloom_filter(self) -> BloomFilter | None:
        """The Bloom filter for the keys, or None if they can be broadcast directly."""
        return None if can_broadcast(self.keys) else BloomFilter(self.keys)

    def semi_join(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        candidates = self.suspect(rows, "_member").filter("_member")
        exact = (
            self.confirm(candidates, "_member", like=rows)
            if self.bloom_filter
            else candidates
        )
        return exact.filter("_member").drop("_member")

    def anti_join(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return (
            flag_members(rows, self, name="_member")
            .filter("NOT _member")
            .drop("_member")
        )

    def suspect(self, rows: DataFrame, name: str) -> DataFrame:
        """Flag candidate members without a shuffle. The flag may include false positives."""
        return (
            self.bloom_filter.mark(rows, name)
            if self.bloom_filter
            else self.confirm(rows, name)
        )

    def confirm(
        self, rows: DataFrame, name: str, like: DataFrame | None = None
    ) -> DataFrame:
        """Add an exact membership flag, salting hot keys where needed."""
        table = self.keys.withColumn("_found", lit(True))
        joined = lookup(rows, table, on=self.keys.columns, null_safe=True, like=like)
        return joined.withColumn(name, isnotnull("_found")).drop("_found")


def flag_members(
    rows: DataFrame, *key_sets: KeySet, name: str, condition: Column | None = None
) -> DataFrame:
    """Flag rows whose key is in any of the sets and that satisfy the optional ``condition``.

    If a shuffle is required, only the candidate rows are shuffled and materialized.
    """
    flags = [f"_in_{index}" for index in range(len(key_sets))]
    is_member = reduce(operator.or_, map(col, flags))
    is_member = (
        is_member if condition is None else condition.eqNullSafe(True) & is_member
    )
    flagged = rows
    for key_set, flag in zip(key_sets, flags, strict=True):
        flagged = key_set.suspect(flagged, flag)
    flagged = flagged.withColumn(name, is_member)
    if not any(key_set.bloom_filter for key_set in key_sets):
        return flagged.drop(*flags)
    exact = candidates = materialize(flagged.filter(name))
    for key_set, flag in zip(key_sets, flags, strict=True):
        exact = (
            key_set.confirm(exact, flag, like=candidates)
            if key_set.bloom_filter
            else exact
        )
    exact = materialize(exact.withColumn(name, is_member).drop(*flags))
    release(candidates)
    return flagged.filter(~col(name)).drop(*flags).unionByName(exact)


def semi_join(rows: DataFrame, other: DataFrame, *on: str) -> DataFrame:
    """Return the rows with a match in ``other``, joining on all shared columns by default."""
    return KeySet(other.select(*(on or _shared_columns(rows, other)))).semi_join(rows)


def anti_join(rows: DataFrame, other: DataFrame, *on: str) -> DataFrame:
    """Return the rows with no match in ``other``, joining on all shared columns by default."""
    return KeySet(other.select(*(on or _shared_columns(rows, other)))).anti_join(rows)


def _shared_columns(rows: DataFrame, other: DataFrame) -> list[str]:
    if shared := [column for column in rows.columns if column in other.columns]:
        return shared
    raise ValueError(f"No column is both in {rows.columns} and in {other.columns}")
