"""Measure feature drift between each period of live data and a model's training baseline.

The metrics cover all values on either side, without cross-joining periods to the baseline's users
or movies. Values missing from a period contribute in closed form. The most frequent missing value
is found from the distinct frequencies, of which n rows have fewer than sqrt(2n).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, greatest, row_number

from starweigh.operators.joins import lookup
from starweigh.storage.scratch import materialize


def drift_by_period(
    baseline: DataFrame,
    live: DataFrame,
    period_col: str,
    features: Mapping[str, Column],
) -> DataFrame:
    """Compute drift metrics per period and feature. Null is treated as a regular value.

    Let p and q be a value's relative frequencies in the baseline and the period. ``n_values``
    counts values with q > 0, ``unseen_share`` sums q where p = 0, ``max_gap`` is the largest
    |q - p|, and ``divergence`` is the Jensen-Shannon divergence in bits. The last two are null if
    the baseline is empty.
    """
    keys = [period_col, "feature"]
    base_counts = materialize(_value_counts(baseline, features, "n_known"))
    ranks = materialize(_rank_distinct_counts(base_counts))
    live_counts = materialize(_value_counts(live, features, "n_seen", period_col))
    joined = materialize(
        lookup(live_counts, base_counts, on=["feature", "value"], null_safe=True)
    )

    n_events = materialize(
        live_counts.groupBy(*keys).agg(F.sum("n_seen").alias("n_events"))
    )
    n_baseline = ranks.filter("level = 1").select("feature", "n_baseline")
    shares = lookup(
        lookup(joined, n_events, on=keys), n_baseline, on="feature"
    ).withColumns(
        {"p": expr("coalesce(n_known, 0) / n_baseline"), "q": expr("n_seen / n_events")}
    )
    js_terms = "IF(p = 0, 0, p * log2(2 * p / (p + q))) + q * log2(2 * q / (p + q))"
    metrics = shares.groupBy(*keys, "n_events").agg(
        count("*").alias("n_values"),
        expr("sum(IF(n_known IS NULL, q, 0D)) AS unseen_share"),
        expr("max(abs(q - p)) AS max_gap"),
        expr(f"(sum({js_terms}) + 1 - sum(p)) / 2 AS divergence"),
    )
    report = metrics.join(_max_missing_share(joined, ranks, keys), keys, "left")
    return report.withColumn("max_gap", greatest("max_gap", "absent")).drop("absent")


def _value_counts(
    rows: DataFrame, features: Mapping[str, Column], name: str, *by: str
) -> DataFrame:
    wide = rows.select(
        *by, *(value.cast("string").alias(key) for key, value in features.items())
    )
    unpivoted = wide.unpivot(list(by), list(features), "feature", "value")
    return unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias(name))


def _rank_distinct_counts(counts: DataFrame) -> DataFrame:
    """Rank each feature's distinct counts in descending order, as ``level`` 1, 2, ..."""
    feature_window = Window.partitionBy("feature")
    return (
        counts.groupBy("feature", "n_known")
        .agg(count("*").alias("n_at_level"))
        .withColumns(
            {
                "level": row_number().over(feature_window.orderBy(desc("n_known"))),
                "n_baseline": F.sum(expr("n_known * n_at_level")).over(feature_window),
            }
        )
    )


def _max_missing_share(
    joined: DataFrame, ranks: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the largest baseline share of any value missing from a period, as ``absent``."""
    observed = (
        joined.groupBy(*keys, "n_known")
        .count()
        .join(ranks, ["feature", "n_known"], "left")
    )
    rank_window = Window.partitionBy(*keys).orderBy(desc("n_known"))
    n_complete = count_if(expr("count = n_at_level")).over(rank_window)
    flagged = observed.withColumn("unbroken", col("level") == n_complete)
    first_incomplete = flagged.groupBy(*keys).agg(
        (count_if("unbroken") + 1).alias("level")
    )
    return first_incomplete.join(ranks, ["feature", "level"]).selectExpr(
        *keys, "n_known / n_baseline AS absent"
    )
