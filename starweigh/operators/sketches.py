"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    try_divide,
)

from starweigh.functions.catalog import parse_genres
from starweigh.functions.dates import period_start
from starweigh.operators.joins import lookup, select_with_row_id
from starweigh.operators.profile import rating_stats
from starweigh.operators.ranking import with_row_number
from starweigh.session import create_small_dataframe
from starweigh.storage.scratch import materialize

# HyperLogLog with 2^15 registers: 16 KB per sketch, and a standard error of 0.6%.
_LOG_REGISTERS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Frequent-item sketches are merged in this many groups before the final merge.
_MERGE_GROUPS = 256

DEFAULT_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
HEAVY_HITTER_MIN_SHARE = 0.001


def monthly_summaries(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings by month into a count, a sum, and HLL sketches of users and movies."""
    return ratings.groupBy(period_start("ts", "month").alias("month")).agg(
        count("*").alias("n_ratings"),
        F.sum("rating").alias("total"),
        hll_sketch_agg("user_id", _LOG_REGISTERS).alias("users"),
        hll_sketch_agg("movie_id", _LOG_REGISTERS).alias("movies"),
    )


def roll_up_monthly_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up monthly summaries into monthly, yearly and overall ('all') statistics.

    A month may have several summaries, so incremental loads can be append-only.
    """
    periods = expr(
        "explode(array(left(string(month), 7), left(string(month), 4), 'all'))"
    )
    placeholder = create_small_dataframe(
        summaries.sparkSession, [("all", 0)], "period string, n_ratings bigint"
    )
    return (
        summaries.withColumn("period", periods)
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            try_divide(F.sum("total"), F.sum("n_ratings")).alias("avg_rating"),
            hll_sketch_estimate(hll_union_agg("users")).alias("n_users"),
            hll_sketch_estimate(hll_union_agg("movies")).alias("n_movies"),
        )
    )


def estimate_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Estimate quantiles of the rating count and mean rating per user and per movie.

    For empty input, every measure is still returned, with zero ``n_values`` and null estimates.
    """

    def compute_measures(entity: str) -> DataFrame:
        placeholder = create_small_dataframe(
            ratings.sparkSession, [(None, None)], "n bigint, mean double"
        )
        stats = rating_stats(ratings, f"{entity}_id").select("n_ratings", "avg_rating")
        return stats.union(placeholder).selectExpr(
            f"stack(2, 'ratings_per_{entity}', double(n_ratings), '{entity}_mean', avg_rating)"
            " AS (measure, value)"
        )

    estimates = percentile_approx(
        "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        compute_measures("user")
        .unionByName(compute_measures("movie"))
        .groupBy("measure")
        .agg(count("value").alias("n_values"), estimates.alias("estimates"))
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percent"))
        .selectExpr("measure", "percent", "n_values", "estimates[index] AS estimate")
    )


def estimate_audience_overlap(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """For each pair of genres, estimate how many users rated either and how many rated both.

    Ratings are aggregated to one sketch per genre before the pairwise join. The intersection
    size is derived by inclusion-exclusion.
    """
    movie_genres = movies.select("movie_id", parse_genres("genres").alias("labels"))
    sketches = materialize(
        lookup(
            select_with_row_id(ratings, "user_id", "movie_id"),
            movie_genres,
            on="movie_id",
        )
        .withColumn("genre", explode("labels"))
        .groupBy("genre")
        .agg(hll_sketch_agg("user_id", _LOG_REGISTERS).alias("users"))
    )
    indexed_sketches = with_row_number(sketches, ["genre"], "position")
    exploded_sketches = indexed_sketches.selectExpr(
        "genre AS genre_b",
        "users AS users_b",
        "explode(sequence(1, position)) AS position",
    )
    pairs = exploded_sketches.join(indexed_sketches, "position").selectExpr(
        "genre AS genre_a",
        "genre_b",
        "hll_sketch_estimate(hll_union(users, users_b)) AS n_either",
        "hll_sketch_estimate(users) + hll_sketch_estimate(users_b) AS n_each",
    )
    n_both = "IF(genre_a = genre_b, n_either, least(greatest(n_each - n_either, 0), n_either))"
    return pairs.selectExpr("genre_a", "genre_b", "n_either", f"{n_both} AS n_both")


def find_heavy_hitters(
    ratings: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find all movies with at least ``min_share`` of the ratings.

    Scans the ratings once without shuffling them. The sketch never undercounts, and overcounts by
    less than ``min_share / 2`` of all ratings, so movies down to half the threshold may be included.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(8 / min_share)
    partial_sketches = ratings.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(movie_id, {max_items_tracked}) AS sketch"),
        count("*").alias("n_total"),
    )
    # Spark cannot combine zero sketches. Group by a constant so empty input yields no groups.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n_total").alias("n_total"),
    )
    candidates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (movie_id, n_ratings)",
        "n_total",
    )
    return candidates.filter(f"n_ratings >= {min_share} * n_total")
