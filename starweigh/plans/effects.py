"""Jobs that fit the effects model on the full log and return effects, residuals and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starweigh.functions.statistics import root_mean_square
from starweigh.models.effects import (
    DAY,
    DEFAULT_PENALTY,
    GENRES,
    MOVIE,
    TERMS,
    USER,
    EffectsModel,
    Term,
    fit_effects,
    fit_with_rows,
)
from starweigh.operators.colocation import BucketedRows
from starweigh.operators.profile import find_outliers_by_key
from starweigh.plans.output import resolve_output_folder, publish
from starweigh.sources.folders import FileListing, fingerprint
from starweigh.sources.tables import Dataset
from starweigh.storage.versions import Version, VersionedFolder


def mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the global mean baseline on the probe set."""
    dataset = Dataset(spark, data_dir)
    n_train, mean = dataset.ratings().selectExpr("count(*)", "avg(rating)").first()
    mu = lit(mean).cast("double")
    return dataset.probe().agg(
        mu.alias("mu"),
        lit(n_train).cast("bigint").alias("n_train"),
        count("*").alias("n_probe"),
        root_mean_square(mu - col("rating")).alias("rmse"),
    )


def _fit_unregularized_effect(dataset: Dataset, term: Term) -> DataFrame:
    terms = TERMS[: TERMS.index(term) + 1]
    catalog = dataset.genres() if GENRES in terms else None
    return fit_effects(dataset.ratings(), catalog, terms=terms, penalty=0.0).effects[
        term
    ]


def movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's effect as its mean deviation from the global mean rating."""
    return _fit_unregularized_effect(Dataset(spark, data_dir), MOVIE)


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating bias after removing movie effects."""
    return _fit_unregularized_effect(Dataset(spark, data_dir), USER)


def genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of each full genre string after removing movie and user effects."""
    return _fit_unregularized_effect(Dataset(spark, data_dir), GENRES)


def day_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of each day after removing movie, user and genre effects."""
    return _fit_unregularized_effect(Dataset(spark, data_dir), DAY)


def regularized_effects(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return the global mean and all four effects, regularized with a shared penalty."""
    dataset = Dataset(spark, data_dir)
    return fit_effects(dataset.ratings(), dataset.genres(), penalty=penalty).describe()


def residuals_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training residuals after removing the mean and each unregularized effect in turn."""
    dataset = Dataset(spark, data_dir)
    model, ratings = fit_with_rows(
        dataset.ratings(), dataset.genres(), penalty=0.0, keep=["rating_id"]
    )
    stage_names = ["centered", *(f"after_{term.name}" for term in model.terms)]
    residual_cols = (
        (col("rating") - model.prediction(n)).alias(name)
        for n, name in enumerate(stage_names)
    )
    return model.with_effects(ratings, dataset.genres()).select(
        "rating_id", *residual_cols
    )


def bucket_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> Version:
    """Write the complete ratings bucketed by user, so downstream jobs can avoid a shuffle.

    If the log has not changed since an earlier run, that run's version is returned.
    """
    folder = resolve_output_folder(spark, output)
    label = fingerprint([FileListing.of(spark, f"{data_dir}/ratings.parquet")])
    ratings = Dataset(spark, data_dir).ratings()
    return folder.find(label) or BucketedRows.commit(ratings, USER.key, folder, label)


def join_effects(
    spark: SparkSession, data_dir: str, buckets: str | None = None
) -> DataFrame:
    """Join ratings to their four regularized effects. ``buckets`` is the bucket-ratings output."""
    dataset = Dataset(spark, data_dir)
    bucketed_ratings = BucketedRows.load(bucket_ratings(spark, data_dir, buckets))
    model = fit_effects(dataset.ratings(), dataset.genres())
    joined = model.with_effects(bucketed_ratings, dataset.genres())
    return joined.select("rating_id", "rating", *(term.effect for term in model.terms))


def outlying_ratings(
    spark: SparkSession,
    data_dir: str,
    buckets: str | None = None,
    deviations: float = 2.5,
) -> DataFrame:
    """Return ratings more than ``deviations`` per-user standard deviations from the user's mean."""
    return find_outliers_by_key(
        BucketedRows.load(bucket_ratings(spark, data_dir, buckets)), deviations
    )


def predict_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each probe rating using the first one to four unregularized effects.

    A prediction is null if any of its effects has a level that was not seen in training.
    """
    dataset = Dataset(spark, data_dir)
    model = fit_effects(dataset.ratings(), dataset.genres(), penalty=0.0)
    prediction_cols = (
        model.prediction(n_effects, strict=True).alias(f"pred_{term.name}")
        for n_effects, term in enumerate(model.terms, start=1)
    )
    return model.with_effects(dataset.probe(), dataset.genres()).select(
        "probe_id", "rating", *prediction_cols
    )


def train_model(
    spark: SparkSession, data_dir: str, output: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit the model on the log, save it as a new version in ``output``, and return its effects."""
    dataset = Dataset(spark, data_dir)
    model = fit_effects(dataset.ratings(), dataset.genres(), penalty=penalty)
    return EffectsModel.load(model.save(VersionedFolder(spark, output))).describe()


def score_requests(
    spark: SparkSession, data_dir: str, model_folder: str, output: str | None = None
) -> DataFrame:
    """Score each request with a saved model, and write its prediction and unseen effect count.

    The rating log is not read. Reruns write a new version instead of appending rows.
    """
    dataset = Dataset(spark, data_dir)
    model = EffectsModel.load(VersionedFolder(spark, model_folder).latest())
    n_unseen = " + ".join(f"int({term.effect} IS NULL)" for term in model.terms)
    predictions = model.predict(
        dataset.read("score_requests").distinct(), dataset.genres()
    ).selectExpr(
        "request_id", "user_id", "movie_id", "prediction", f"{n_unseen} AS n_unseen"
    )
    return publish(predictions, "predictions", output)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model, save it to ``<output>/model``, then score the requests with the saved model."""
    output_path = resolve_output_folder(spark, output).path
    train_model(spark, data_dir, f"{output_path}/model")
    return score_requests(
        spark, data_dir, f"{output_path}/model", f"{output_path}/predictions"
    )
