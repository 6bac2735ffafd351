"""Maintenance jobs that update stored ratings, the catalog and saved models with new data."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweigh.functions.dates import period_start, seconds_floor
from starweigh.models.effects import MOVIE, fit_effects
from starweigh.models.erasure import UserDataStore
from starweigh.models.promotion import ModelRegistry
from starweigh.models.refresh import ModelLineage, compare_models, fold_in_users
from starweigh.operators.catalog import genres_as_of
from starweigh.operators.drift import drift_by_period
from starweigh.operators.joins import lookup
from starweigh.operators.upserts import CurrentCatalog, CurrentRatings
from starweigh.plans.output import resolve_output_folder, publish
from starweigh.sources.tables import Dataset

_USER_LOGS = ("ratings", "probe_ratings", "rating_feed", "score_requests")


def upsert_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the latest rating per user and movie from the log, then upsert the feed."""
    dataset = Dataset(spark, data_dir)
    table = CurrentRatings(spark, resolve_output_folder(spark, output).path)
    table.load(dataset.read("ratings"))
    table.merge(dataset.read("rating_feed"))
    return table.read()


def upsert_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the catalog, then upsert corrections and new movies."""
    dataset = Dataset(spark, data_dir)
    table = CurrentCatalog(spark, resolve_output_folder(spark, output).path)
    table.load(dataset.movies())
    table.merge(dataset.read("movie_updates"))
    return table.read()


def genres_as_of_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to its movie's genres as of event time, to avoid leakage into training."""
    dataset = Dataset(spark, data_dir)
    events = dataset.events().select("event_id", "movie_id", "ts")
    return genres_as_of(events, dataset.movies(), dataset.read("movie_updates"))


def incremental_model_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a model of the log, refresh it from the feed as a new version, and compare effects."""
    dataset = Dataset(spark, data_dir)
    lineage = ModelLineage(resolve_output_folder(spark, output))
    base_model = lineage.start(dataset.ratings(), dataset.genres())
    return compare_models(
        lineage.refresh(dataset.events(), dataset.genres()), base_model
    )


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate effects for users who first appear in the feed, using the log's movie effects."""
    dataset = Dataset(spark, data_dir)
    return fold_in_users(
        fit_effects(dataset.ratings(), terms=[MOVIE]),
        dataset.events(),
        dataset.ratings(),
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """Retrain for each new week of the feed, and promote candidates that beat the serving model.

    Each week is evaluated only once, so while the feed is live, pass the Monday of the incomplete
    week as ``before``. Returns the promotion decisions of all runs so far.
    """
    dataset = Dataset(spark, data_dir)
    registry = ModelRegistry(spark, resolve_output_folder(spark, output).path)
    end_date = date.fromisoformat(before) if before else date.max
    registry.decide(dataset.ratings(), dataset.events(), dataset.genres(), end_date)
    return registry.decisions()


def feed_drift_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feed's weekly distribution drift from the log, by rating, movie, user and genres.

    Rising divergence, or a rising share of values unseen in training, signals a need to retrain.
    """
    dataset = Dataset(spark, data_dir)
    week_start = period_start(seconds_floor("received_at"), "week")
    weekly_events = dataset.events().withColumn("week_start", week_start)
    baseline, live = (
        lookup(df, dataset.genres(), on="movie_id")
        for df in (dataset.ratings(), weekly_events)
    )
    # Adding zero normalizes -0.0 to 0.0.
    feature_exprs = {
        "rating": "rating + 0D",
        "movie": "movie_id",
        "user": "user_id",
        "genres": "genres",
    }
    features = {name: F.expr(expr) for name, expr in feature_exprs.items()}
    return publish(
        drift_by_period(baseline, live, "week_start", features), "drift", output
    )


def erase_inactive_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: str = "2021-01-01",
) -> DataFrame:
    """Erase users last active before the cutoff (UTC) from the stored logs and model.

    The first run copies the four logs into ``output`` and fits the model; the input is not
    modified. Returns each stored table's row counts before and after, and the change in effects.
    """
    dataset = Dataset(spark, data_dir)
    cutoff_time = datetime.fromisoformat(cut_off)
    store = UserDataStore(resolve_output_folder(spark, output), dataset.genres())
    store.load({name: dataset.read(name) for name in _USER_LOGS})
    return store.erase_inactive(
        int(cutoff_time.replace(tzinfo=cutoff_time.tzinfo or UTC).timestamp())
    )
