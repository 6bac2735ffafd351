"""Point-in-time effects, computed from strictly earlier ratings to prevent target leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, shiftright

from starweigh.functions.columns import sql_double
from starweigh.models.effects import DEFAULT_PENALTY
from starweigh.operators.joins import lookup, salt_count_sql, estimate_num_partitions
from starweigh.storage.scratch import materialize

# Timestamps are bucketed into spans of 2^16 seconds, so the 32-bit ``ts`` range has 2^16 spans.
_SPAN_BITS = 16


def compute_prior_totals(
    df: DataFrame, keys: Sequence[str], value_col: str, aliases: tuple[str, str]
) -> DataFrame:
    """Compute the count and sum of strictly earlier rows for each key and ``ts``.

    The result is materialized, with the two columns named by ``aliases``. Rows are aggregated per
    second and then per span, so window partitions stay within about 65,536 rows even if one key
    has all the ratings.
    """
    aggregates = (count("*").alias(aliases[0]), F.sum(value_col).alias(aliases[1]))
    by_second = materialize(df.groupBy(*keys, "ts").agg(*aggregates))
    by_second = by_second.withColumn("span", shiftright("ts", _SPAN_BITS))

    def sum_preceding(
        name: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        running_total = F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(running_total, lit(0))

    spans = by_second.groupBy(*keys, "span").agg(
        *(F.sum(name).alias(name) for name in aliases)
    )
    offsets = (sum_preceding(name, keys, "span").alias(name) for name in aliases)
    # Seed each span with a row holding the totals of all earlier spans. Its null ts sorts first.
    seeded = by_second.unionByName(
        spans.select(*keys, "span", *offsets), allowMissingColumns=True
    )
    totals = (
        sum_preceding(name, [*keys, "span"], "ts").alias(name) for name in aliases
    )
    return materialize(seeded.select(*keys, "ts", *totals).filter("ts IS NOT NULL"))


def with_prior_totals(
    df: DataFrame, key: str, value: str, aliases: tuple[str, str], like: DataFrame
) -> DataFrame:
    """Add the count and sum defined by ``compute_prior_totals`` to every row.

    Non-skewed keys use a window, which takes one shuffle. Only hot keys are aggregated per second
    and joined back. ``value`` is a SQL expression. See ``lookup`` for ``like``.
    """
    salt_count = salt_count_sql(like, key)
    if salt_count and df is not like:
        df = materialize(df)
    is_hot = expr(f"{salt_count or 1} > 1")
    window = (
        Window.partitionBy(key)
        .orderBy("ts")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    totals = (
        count("*").over(window),
        coalesce(F.sum(expr(value)).over(window), lit(0)),
    )
    non_skewed = df.filter(~is_hot).repartition(estimate_num_partitions(like, key), key)
    non_skewed = non_skewed.withColumns(dict(zip(aliases, totals, strict=True)))
    if not salt_count:
        return non_skewed
    skewed = df.filter(is_hot)
    by_second = compute_prior_totals(
        skewed.withColumn("_value", expr(value)), [key], "_value", aliases
    )
    return non_skewed.unionByName(lookup(skewed, by_second, on=[key, "ts"]))


def compute_point_in_time_effects(
    ratings: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Add point-in-time ``mu``, ``n_movie``, ``n_user``, ``b_i``, ``b_u`` and ``prediction``.

    Each row uses only rows with a smaller ``ts``. A user's effect sums the residuals of their
    earlier ratings as of when each was predicted. Rows at the earliest timestamp have a null mean
    and prediction, and contribute a zero residual.
    """
    shrinkage = sql_double(penalty)
    source = ratings.withColumn("_span", shiftright("ts", _SPAN_BITS))
    spans = source.select(col("_span").alias("ts"), "rating")
    offsets = compute_prior_totals(spans, [], "rating", ("n_start", "start_total"))
    enriched = with_prior_totals(
        source, "movie_id", "rating", ("n_movie", "movie_total"), source
    )
    enriched = with_prior_totals(
        enriched, "_span", "rating", ("n_span", "span_total"), source
    )
    enriched = lookup(
        enriched, offsets.withColumnRenamed("ts", "_span"), on="_span", like=source
    )
    with_movie = enriched.selectExpr(
        *ratings.columns,
        "try_divide(start_total + span_total, n_start + n_span) AS mu",
        "n_movie",
        f"coalesce(try_divide(movie_total - n_movie * mu, n_movie + {shrinkage}), 0D) AS b_i",
    )
    residual = "coalesce(rating - mu - b_i, 0D)"
    with_user = with_prior_totals(
        with_movie, "user_id", residual, ("n_user", "user_total"), source
    )
    return with_user.selectExpr(
        *ratings.columns,
        *("mu", "n_movie", "n_user", "b_i"),
        f"coalesce(try_divide(user_total, n_user + {shrinkage}), 0D) AS b_u",
        "mu + b_i + b_u AS prediction",
    )
