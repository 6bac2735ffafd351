"""Jobs that approximate statistics that are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweigh.operators import sketches
from starweigh.plans.output import publish
from starweigh.sources.tables import Dataset


def approx_dataset_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly summaries and roll them up into monthly, yearly and overall statistics."""
    summaries = sketches.monthly_summaries(Dataset(spark, data_dir).ratings())
    return sketches.roll_up_monthly_summaries(
        publish(summaries, "monthly_summaries", output)
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the rating count and mean rating per user and per movie."""
    return sketches.estimate_activity_quantiles(Dataset(spark, data_dir).ratings())


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's audience size and the overlap between each pair of genres."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_audience_overlap(dataset.ratings(), dataset.movies())


def heavy_hitter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with an estimated share of at least 0.1% of all ratings."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).ratings())
