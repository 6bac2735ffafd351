"""Training jobs for models beyond the single-pass effects model. Each job saves its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweigh.models.blend import BlendedModel, fit_blend
from starweigh.models.cold_start import fit_cold_start
from starweigh.models.effects import MOVIE, USER, EffectsModel, fit_with_rows
from starweigh.models.factors import FactorModel, fit_residual_factors
from starweigh.models.joint import fit_jointly
from starweigh.models.tastes import segment_users
from starweigh.operators.profile import rating_totals
from starweigh.plans.output import resolve_output_folder
from starweigh.sources.tables import Dataset
from starweigh.storage.scratch import materialize


def joint_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the four effects jointly and save them with the iteration count and convergence gap."""
    dataset = Dataset(spark, data_dir)
    fit = fit_jointly(dataset.ratings(), dataset.genres())
    version = fit.model.save(
        resolve_output_folder(spark, output), iterations=fit.iterations, gap=fit.gap
    )
    return EffectsModel.load(version).effect_rows()


def latent_factor_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict probe ratings from movie and user effects, with and without latent factors."""
    dataset = Dataset(spark, data_dir)
    effects, ratings = fit_with_rows(dataset.ratings(), terms=(MOVIE, USER))
    factors = fit_residual_factors(effects, ratings)
    probe = dataset.probe()
    version = factors.save_with(effects, resolve_output_folder(spark, output))
    return (
        FactorModel.load(version)
        .with_taste(effects.predict(probe), like=probe)
        .selectExpr(
            "probe_id",
            "rating",
            "prediction AS baseline",
            "prediction + taste AS prediction",
        )
    )


def blended_rating_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict probe ratings with both the additive effects baseline and the blended regression."""
    dataset = Dataset(spark, data_dir)
    version = fit_blend(dataset.ratings(), dataset.movies()).save(
        resolve_output_folder(spark, output)
    )
    predictions = BlendedModel.load(version).predict(dataset.probe(), dataset.movies())
    return predictions.select("probe_id", "rating", "baseline", "prediction")


def cold_start_movie_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each catalog movie's rating from its genres and release year alone."""
    dataset = Dataset(spark, data_dir)
    totals = rating_totals(dataset.ratings(), "movie_id")
    movies = materialize(
        dataset.movies().join(totals, "movie_id", "left").fillna(0, "n_ratings")
    )
    model = fit_cold_start(movies.filter("n_ratings > 0"))
    model.save(resolve_output_folder(spark, output))
    return model.predict(movies).select(
        "movie_id", "release_year", "n_ratings", "prediction"
    )


def user_taste_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into eight segments by rated genres; write assignments and mean profiles."""
    dataset = Dataset(spark, data_dir)
    segmentation = segment_users(dataset.ratings(), dataset.movies())
    tables = {"users": segmentation.users, "segments": segmentation.segments}
    return resolve_output_folder(spark, output).commit(tables).read("users")
