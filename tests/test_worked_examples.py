"""Tests for recommenders, repeated evaluation and the drift report, using hand-computed examples."""

import math

from pyspark.sql.functions import col
from starweigh.operators.drift import drift_by_period
from starweigh.session import create_small_dataframe
from tests.compare import assert_same_rows


def test_drift_metrics_for_identical_subset_and_disjoint_distributions(spark):
    baseline_df = create_small_dataframe(
        spark, zip(["a", "a", "b", None]), "value string"
    )
    values_by_week = {1: ["a", "a", "b", None], 2: ["b", None], 3: ["c"]}
    rows = [
        (week, value) for week, values in values_by_week.items() for value in values
    ]
    live_df = create_small_dataframe(spark, rows, "week int, value string")
    subset_js_divergence = (0.5 + 0.5 * math.log2(2 / 3) + math.log2(4 / 3)) / 2
    assert_same_rows(
        drift_by_period(baseline_df, live_df, "week", {"letter": col("value")}).drop(
            "feature"
        ),
        [
            (1, 4, 3, 0.0, 0.0, 0.0),
            (2, 2, 2, 0.0, 0.5, subset_js_divergence),
            (3, 1, 1, 1.0, 1.0, 1.0),
        ],
    )
