"""Streaming jobs that read files arriving in an ``inbox`` folder.

Without an ``interval``, a job processes the available files, stops, and returns its table. With a
trigger interval such as '30 seconds', it keeps running. Either way, the next run resumes from
``output``. For other sources, such as Kafka, start the classes in ``starweigh.streaming`` on any
streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweigh.models.effects import EffectsModel, fit_effects
from starweigh.models.factors import FactorModel, fit_residual_factors
from starweigh.sources.tables import Dataset
from starweigh.storage.versions import VersionedFolder
from starweigh.streaming.ingestion import (
    FeedCleaningJob,
    RatingUpsertJob,
    RatingFileIngestionJob,
)
from starweigh.streaming.job import MAX_BYTES_PER_BATCH, stream_lines, stream_table
from starweigh.streaming.online import OnlineLearner
from starweigh.streaming.scoring import (
    ErrorMonitor,
    RequestOutcomeJoiner,
    RequestScorer,
)
from starweigh.streaming.statistics import DailyMeansJob, MovieEffectsJob


def stream_rating_files(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Append valid lines from incoming rating files to a typed table; quarantine invalid ones."""
    job = RatingFileIngestionJob(spark, output, interval)
    job.start(stream_lines(spark, inbox)).awaitTermination()
    return job.read()


def stream_feed_ingest(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the feed, enrich it with the catalog, and flag late events."""
    job = FeedCleaningJob(spark, output, interval)
    movies = Dataset(spark, data_dir).movies()
    job.start(stream_table(spark, inbox, "rating_feed"), movies).awaitTermination()
    return job.read()


def stream_latest_ratings(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Upsert the feed into a table of each user's current rating per movie."""
    job = RatingUpsertJob(spark, output, interval)
    job.start(stream_table(spark, inbox, "rating_feed")).awaitTermination()
    return job.read()


def stream_daily_mean(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update the daily rating count and mean from the feed."""
    job = DailyMeansJob(spark, output, interval)
    job.start(stream_table(spark, inbox, "rating_feed")).awaitTermination()
    return job.read()


def stream_movie_effects(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update each movie's regularized effect from the feed."""
    job = MovieEffectsJob(spark, output, interval)
    job.start(stream_table(spark, inbox, "rating_feed")).awaitTermination()
    return job.read()


def stream_score_requests(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    model_folder: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming requests with a saved model, breaking each prediction down by effect."""
    model = EffectsModel.load(VersionedFolder(spark, model_folder).latest())
    job = RequestScorer(spark, output, interval)
    catalog = Dataset(spark, data_dir).genres()
    job.start(
        stream_table(spark, inbox, "score_requests"), model, catalog
    ).awaitTermination()
    return job.read()


def stream_error_monitor(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    model_folder: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Track a saved model's daily error on the feed, and flag days that breach the threshold."""
    model = EffectsModel.load(VersionedFolder(spark, model_folder).latest())
    job = ErrorMonitor(spark, output, interval)
    catalog = Dataset(spark, data_dir).genres()
    job.start(
        stream_table(spark, inbox, "rating_feed"), model, catalog
    ).awaitTermination()
    return job.read()


def stream_request_outcomes(
    spark: SparkSession,
    request_inbox: str,
    feed_inbox: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Join score requests to the actual ratings that followed within a week."""
    job = RequestOutcomeJoiner(spark, output, interval)
    requests = stream_table(spark, request_inbox, "score_requests")
    job.start(
        requests, stream_table(spark, feed_inbox, "rating_feed")
    ).awaitTermination()
    return job.read()


def stream_online_learning(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output: str,
    interval: str | None = None,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Score each micro-batch of the feed, then use it to update the effects and latent factors.

    The first run fits the initial model on the rating log and saves it in ``<output>/start``.
    The model updates once per batch, so ``batch_bytes`` sets the update frequency on a backlog.
    """
    dataset = Dataset(spark, data_dir)
    initial_folder = VersionedFolder(spark, f"{output}/start")
    if initial_folder.is_empty():
        effects = fit_effects(dataset.ratings(), dataset.genres())
        fit_residual_factors(effects, dataset.ratings(), dataset.genres()).save_with(
            effects, initial_folder
        )
    version = initial_folder.latest()
    job = OnlineLearner(spark, output, interval)
    models = (EffectsModel.load(version), FactorModel.load(version))
    feed = stream_table(spark, inbox, "rating_feed", batch_bytes)
    job.start(feed, *models, dataset.genres()).awaitTermination()
    return job.read()
