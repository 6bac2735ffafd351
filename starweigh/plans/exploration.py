"""Exploratory analysis of the rating log: profiling, data quality, distributions and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweigh.functions.dates import format_utc_timestamp
from starweigh.operators import catalog, profile, trend
from starweigh.operators.components import find_connected_components
from starweigh.sources.tables import Dataset

PREVIEW_ROWS = 6


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every rating row with its title, genres, primary genre, timestamp and nearest day."""
    dataset = Dataset(spark, data_dir)
    return catalog.enrich_with_catalog(dataset.read("ratings"), dataset.movies())


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column types and null counts for the ratings joined to the catalog."""
    dataset = Dataset(spark, data_dir)
    return profile.profile_columns(
        catalog.with_movies(dataset.read("ratings"), dataset.movies())
    )


def preview_ratings(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ratings by rating_id, with title, genres and a formatted timestamp."""
    dataset = Dataset(spark, data_dir)
    preview = dataset.read("ratings").orderBy("rating_id").limit(rows)
    return catalog.with_movies(preview, dataset.movies()).withColumn(
        "rated_text", format_utc_timestamp("ts")
    )


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating rows that fail each of nine data quality checks."""
    dataset = Dataset(spark, data_dir)
    return profile.audit_data_quality(dataset.read("ratings"), dataset.movies())


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the rating, movie, user and genre counts and the mean rating."""
    dataset = Dataset(spark, data_dir)
    return profile.summarise(dataset.ratings(), dataset.movies())


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, distinct user count and mean rating per movie."""
    return profile.rating_stats(
        Dataset(spark, data_dir).ratings(), "movie_id", n_users="user_id"
    )


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per user."""
    return profile.rating_stats(Dataset(spark, data_dir).ratings(), "user_id")


def movie_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of movies by rating count, using 50 logarithmic bins."""
    movie_stats = profile.rating_stats(Dataset(spark, data_dir).ratings(), "movie_id")
    return profile.log_histogram(movie_stats, "n_movies")


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of users by rating count, using 50 logarithmic bins."""
    return profile.log_histogram(user_rating_stats(spark, data_dir), "n_users")


def user_mean_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users with each distinct mean rating."""
    return profile.mean_distribution(user_rating_stats(spark, data_dir))


def daily_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rating count and mean, rounding timestamps to the nearest day."""
    return profile.daily_stats(Dataset(spark, data_dir).ratings())


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a local linear regression to the daily means, with a 95% confidence band."""
    return trend.local_linear_trend(daily_mean_rating(spark, data_dir))


def daily_trend_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a penalized spline to the daily means, with a 95% confidence band.

    The smoothing parameter is selected automatically.
    """
    return trend.spline_trend(daily_mean_rating(spark, data_dir))


def rating_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by the movie's age in years at the time of rating."""
    dataset = Dataset(spark, data_dir)
    return catalog.stats_by_movie_age(dataset.ratings(), dataset.movies())


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie rating graph.

    Effects are not comparable across components.
    """
    return find_connected_components(Dataset(spark, data_dir).ratings())
