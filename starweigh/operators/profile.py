"""Descriptive statistics for a ratings table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    nullif,
    struct,
)

from starweigh.functions.catalog import primary_genre
from starweigh.functions.columns import ColumnOrName
from starweigh.functions.dates import round_to_nearest_day
from starweigh.functions.ratings import is_complete, is_finite, is_on_scale
from starweigh.functions.statistics import round_for_comparison
from starweigh.operators.colocation import BucketedRows
from starweigh.storage.scratch import materialize

HISTOGRAM_BINS = 50
# Values within this tolerance (in bin widths) of a bin's upper edge are assigned to that bin.
_EDGE_TOLERANCE = 1e-8


def rating_stats(
    ratings: DataFrame, *keys: ColumnOrName, **distinct_cols: str
) -> DataFrame:
    """Compute ``n_ratings``, exact distinct counts and ``avg_rating`` for each group.

    Keywords map aliases to columns, e.g. ``rating_stats(ratings, "movie_id", n_users="user_id")``.
    """
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n_ratings"),
        *(count_distinct(column).alias(name) for name, column in distinct_cols.items()),
        avg("rating").alias("avg_rating"),
    )


def rating_totals(ratings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Pre-aggregate ``n_ratings`` and ``total`` per group, for use in ``roll_up`` after a join."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("total")
    )


def roll_up(totals: DataFrame, *keys: ColumnOrName, **distinct_cols: str) -> DataFrame:
    """Aggregate finer-grained ``rating_totals`` into the same output as ``rating_stats``."""
    return totals.groupBy(*keys).agg(
        expr("coalesce(sum(n_ratings), 0) AS n_ratings"),
        *(count_distinct(column).alias(name) for name, column in distinct_cols.items()),
        (F.sum("total") / F.sum("n_ratings")).alias("avg_rating"),
    )


def daily_stats(ratings: DataFrame, **distinct_cols: str) -> DataFrame:
    """Compute ``rating_stats`` by nearest day. Days without ratings are omitted."""
    return rating_stats(
        ratings, round_to_nearest_day("ts").alias("rated_day"), **distinct_cols
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type and null count in a single scan."""
    non_null_counts = (
        F.count(f"`{name}`").alias(f"filled_{i}") for i, name in enumerate(df.columns)
    )
    column_profiles = (
        struct(
            lit(name).alias("column_name"),
            lit(index + 1).alias("ordinal"),
            lit(data_type).alias("data_type"),
            "n_rows",
            expr(f"n_rows - filled_{index}").alias("n_null"),
        )
        for index, (name, data_type) in enumerate(df.dtypes)
    )
    return df.agg(F.count("*").alias("n_rows"), *non_null_counts).select(
        inline(array(*column_profiles))
    )


def summarise(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with the rating, movie, user and primary genre counts and the mean rating."""
    genres = movies.select(
        "movie_id", nullif(primary_genre("genres"), lit("")).alias("genre")
    )
    movie_totals = rating_totals(ratings, "movie_id").join(genres, "movie_id", "left")
    n_users = ratings.agg(count_distinct("user_id")).scalar().alias("n_users")
    summary = roll_up(movie_totals, n_movies="movie_id", n_genres="genre")
    return summary.select("n_ratings", "n_movies", n_users, "n_genres", "avg_rating")


def mean_distribution(user_stats: DataFrame) -> DataFrame:
    """Count users per distinct ``avg_rating``, without rounding or binning."""
    return user_stats.groupBy("avg_rating").agg(F.count("*").alias("n_users"))


def log_histogram(
    stats: DataFrame, count_col: str, n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Build a log-scale histogram of ``n_ratings``, with the group counts in ``count_col``.

    The log range spans ``n_bins - 1`` bin widths. Bins are right-closed and centred on multiples
    of the width. Empty bins are included. If all values are equal, only bin 0 is returned.
    """
    frequencies = materialize(
        stats.groupBy("n_ratings").agg(F.count("*").alias(count_col))
    )
    min_count, max_count = frequencies.agg(
        F.min("n_ratings"), F.max("n_ratings")
    ).first()
    if min_count == max_count:
        edges = (
            f"double(n_ratings) AS {edge}" for edge in ("lower_edge", "upper_edge")
        )
        return frequencies.selectExpr("0 AS bin", *edges, count_col)

    bin_width = (math.log10(max_count) - math.log10(min_count)) / (n_bins - 1)

    def build_bin_expr(count: int | str) -> str:
        return f"int(ceil(log10({count}) / {bin_width!r}D - 0.5D - {_EDGE_TOLERANCE}D))"

    binned = frequencies.selectExpr(f"{build_bin_expr('n_ratings')} AS bin", count_col)
    all_bins_expr = f"explode(sequence({build_bin_expr(min_count)}, {build_bin_expr(max_count)})) AS bin"
    empty_bins = stats.sparkSession.range(1, numPartitions=1).selectExpr(
        all_bins_expr, f"0L AS {count_col}"
    )
    bin_counts = (
        binned.unionByName(empty_bins)
        .groupBy("bin")
        .agg(F.sum(count_col).alias(count_col))
    )
    return bin_counts.selectExpr(
        "bin",
        f"pow(10, (bin - 0.5D) * {bin_width!r}D) AS lower_edge",
        f"pow(10, (bin + 0.5D) * {bin_width!r}D) AS upper_edge",
        count_col,
    )


def audit_data_quality(raw_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rows of a raw rating log that fail each data quality check."""
    row_checks = {
        "null_user": isnull("user_id"),
        "null_movie": isnull("movie_id"),
        "null_rating": isnull("rating"),
        "null_ts": isnull("ts"),
        "not_finite": ~is_finite("rating"),
        "off_scale": is_finite("rating") & ~is_on_scale("rating"),
    }
    count_conditions = {**row_checks, "n_complete": is_complete(), "n_total": lit(True)}
    movie_counts = (
        raw_ratings.groupBy("movie_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .join(movies.selectExpr("movie_id", "true AS listed"), "movie_id", "left")
        .withColumn(
            "unlisted_movie", expr("IF(movie_id IS NULL OR listed, 0, n_total)")
        )
    )
    sum_exprs = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in [*count_conditions, "unlisted_movie"]
    )

    complete_ratings = raw_ratings.filter(is_complete())
    distinct_rows = complete_ratings.select(
        "user_id", "movie_id", "rating", "ts"
    ).distinct()
    pair_counts = distinct_rows.groupBy("user_id", "movie_id").count()
    distinct_counts = pair_counts.selectExpr(
        "named_struct('rows', coalesce(sum(count), 0), 'pairs', count(*))"
    )
    duplicate_checks = {
        "repeated_row": expr("n_complete - unique.rows"),
        "repeated_pair": expr("n_complete - unique.pairs"),
    }
    totals = (
        movie_counts.selectExpr(*sum_exprs)
        .withColumn("unique", distinct_counts.scalar())
        .withColumns(duplicate_checks)
    )
    check_names = [*row_checks, "unlisted_movie", *duplicate_checks]
    unpivoted = totals.unpivot("n_total", check_names, "check_name", "n_rows")
    return unpivoted.select("check_name", "n_rows", "n_total")


def find_outliers_by_key(ratings: BucketedRows, z_threshold: float) -> DataFrame:
    """Return the ratings whose absolute ``z_score`` within their key exceeds ``z_threshold``.

    The mean and standard deviation each take one aggregation and one join, none of which shuffles
    the ratings. Keys with zero variance have no outliers.
    """
    key = ratings.key
    deviation = expr("rating - avg_rating")
    sums = ratings.sums(n_ratings=lit(1), total=col("rating"))
    with_mean = ratings.lookup(
        materialize(sums.selectExpr(key, "total / n_ratings AS avg_rating"))
    )
    sums_of_squares = with_mean.sums(n_ratings=lit(1), total=deviation * deviation)
    stddevs = sums_of_squares.selectExpr(key, "sqrt(total / n_ratings) AS spread")
    with_stddev = with_mean.lookup(
        materialize(stddevs.filter(round_for_comparison("spread") > 0))
    ).rows
    z_score = (deviation / col("spread")).alias("z_score")
    scored = with_stddev.select("rating_id", key, "rating", "avg_rating", z_score)
    return scored.filter(round_for_comparison(F.abs("z_score")) > z_threshold)
