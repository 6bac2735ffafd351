"""Tests for semi and anti joins that prefilter rows with a Bloom filter."""

import math

import pytest

from starweigh.operators import membership
from starweigh.operators.membership import BloomFilter, anti_join, semi_join
from starweigh.session import create_small_dataframe
from starweigh.storage.scratch import materialize
from tests.compare import assert_same_rows, get_physical_plan


def test_joins_are_null_safe_and_preserve_duplicates(any_spark):
    matched = [
        (1, None, "x"),
        (None, None, "x"),
        (2, math.nan, "x"),
        (3, -0.0, "x"),
    ] * 2
    unmatched = [(None, 1.0, "y"), (1, 1.0, "y"), (3, None, "y")] * 2
    left_df = create_small_dataframe(
        any_spark, matched + unmatched, "a int, b double, own string"
    )
    right_rows = [
        (1, None, 0),
        (1, None, 1),
        (None, None, 2),
        (2, math.nan, 3),
        (3, 0.0, 4),
    ]
    right_df = create_small_dataframe(
        any_spark, right_rows, "a bigint, b double, other int"
    )
    assert_same_rows(semi_join(left_df, right_df), matched)
    assert_same_rows(anti_join(left_df, right_df), unmatched)
    assert_same_rows(anti_join(left_df, right_df.limit(0), "a"), matched + unmatched)
    with pytest.raises(ValueError, match="No column"):
        semi_join(left_df.select("own"), right_df)


@pytest.mark.parametrize(
    ("max_bytes", "most_passing"), [(2**20, 0.01), (20_000, 0.05), (8, 1)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_bytes, most_passing
):
    monkeypatch.setattr(membership, "MAX_FILTER_BYTES", max_bytes)
    bloom = BloomFilter(materialize(spark.range(20_000)))
    flagged_df = bloom.mark(spark.range(120_000), "passes")
    assert (
        bloom.n_words * 8 <= max_bytes
        and "hashpartitioning" not in get_physical_plan(flagged_df)
    )
    assert flagged_df.filter("passes AND id < 20000").count() == 20_000
    assert flagged_df.filter("passes AND id >= 20000").count() <= most_passing * 100_000
