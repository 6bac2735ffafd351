"""Tuning and evaluation jobs for the effects model.

The model is trained on the rating log and evaluated on the probe (holdout) set.
"""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from starweigh.models import diagnostics, experiments, tuning
from starweigh.models.effects import fit_effects, fit_with_rows
from starweigh.models.intervals import PredictionIntervalModel, fit_prediction_intervals
from starweigh.models.replay import compute_point_in_time_effects
from starweigh.operators.joins import kept_at_hand, lookup
from starweigh.plans.output import resolve_output_folder
from starweigh.plans.settings import StudySettings
from starweigh.session import create_small_dataframe
from starweigh.sources.tables import Dataset
from starweigh.storage.scratch import materialize


def _predict_probe(dataset: Dataset) -> DataFrame:
    return fit_effects(dataset.ratings(), dataset.genres()).predict(
        dataset.probe(), dataset.genres()
    )


def rmse_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and missing prediction counts with zero to four unregularized effects."""
    dataset = Dataset(spark, data_dir)
    model = fit_effects(dataset.ratings(), dataset.genres(), penalty=0.0)
    return diagnostics.strict_errors(model, dataset.probe(), dataset.genres())


def lambda_sweep(
    spark: SparkSession, data_dir: str, grid: str = StudySettings.grid
) -> DataFrame:
    """Compute RMSE for each penalty in a grid (41 values by default) and flag the best."""
    dataset = Dataset(spark, data_dir)
    penalties = StudySettings(grid=grid).penalties
    with kept_at_hand(dataset.ratings()) as ratings:
        errors = tuning.sweep(ratings, dataset.probe(), dataset.genres(), penalties)
    best_penalty = tuning.best_setting(errors)
    rows = [
        (penalty, rmse, penalty == best_penalty) for penalty, rmse in errors.items()
    ]
    return create_small_dataframe(
        spark, rows, "lam double, rmse double, is_best boolean"
    )


def fine_lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full RMSE curve over 401 penalties to reveal minima a search would miss."""
    return lambda_sweep(spark, data_dir, grid="0:10:0.025")


def refine_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best grid penalty and its local refinement to two decimal places."""
    dataset = Dataset(spark, data_dir)
    errors = tuning.refine(dataset.ratings(), dataset.probe(), dataset.genres())
    grid_penalty = tuning.best_setting(
        {penalty: errors[penalty] for penalty in tuning.PENALTY_GRID}
    )
    refined_penalty = tuning.best_setting(errors)
    row = (
        grid_penalty,
        errors.get(grid_penalty),
        refined_penalty,
        errors.get(refined_penalty),
    )
    return create_small_dataframe(
        spark, [row], "grid_lam double, grid_rmse double, lam double, rmse double"
    )


def kfold_lambda_search(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Evaluate penalties by k-fold cross-validation on the rating log instead of one holdout."""
    dataset = Dataset(spark, data_dir)
    fold_errors = tuning.cross_validate(dataset.ratings(), dataset.genres(), folds)
    means = {
        penalty: fmean(errors) if errors else None
        for penalty, errors in fold_errors.items()
    }
    best_penalty = tuning.best_setting(means)
    rows = [
        (
            lam,
            means[lam],
            min(errors, default=None),
            max(errors, default=None),
            lam == best_penalty,
        )
        for lam, errors in fold_errors.items()
    ]
    schema = "lam double, mean_rmse double, min_rmse double, max_rmse double, is_best boolean"
    return create_small_dataframe(spark, rows, schema)


def separate_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE for 36 movie/user penalty pairs to check if a shared penalty hurts accuracy."""
    dataset = Dataset(spark, data_dir)
    return experiments.evaluate_penalty_pairs(
        dataset.ratings(), dataset.probe(), dataset.genres()
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model on each quarter of the rating log, training on all earlier quarters."""
    dataset = Dataset(spark, data_dir)
    return experiments.backtest(dataset.ratings(), dataset.genres())


def effect_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the model without each effect in turn and return the error metrics."""
    dataset = Dataset(spark, data_dir)
    return experiments.run_ablation(
        dataset.ratings(), dataset.probe(), dataset.genres()
    )


def release_year_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit release year as a fifth effect and report each year's RMSE before and after."""
    dataset = Dataset(spark, data_dir)
    return experiments.evaluate_release_year_effect(
        dataset.ratings(), dataset.probe(), dataset.movies()
    )


def time_grain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE with the time effect at day, week, month and year granularity."""
    dataset = Dataset(spark, data_dir)
    return experiments.compare_time_grains(
        dataset.ratings(), dataset.probe(), dataset.genres()
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE with and without regularization, by user and movie training rating counts."""
    dataset = Dataset(spark, data_dir)
    return experiments.errors_by_support(
        dataset.ratings(), dataset.probe(), dataset.genres()
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings per bin, with RMSE before and after clipping."""
    return diagnostics.calibration(_predict_probe(Dataset(spark, data_dir)))


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 probe ratings with the largest absolute errors, including movie titles."""
    dataset = Dataset(spark, data_dir)
    largest_errors = materialize(
        diagnostics.largest_misses(_predict_probe(dataset), "probe_id")
    )
    with_titles = lookup(
        largest_errors, dataset.movies().select("movie_id", "title"), on="movie_id"
    )
    columns = (
        "probe_id",
        "place",
        "user_id",
        "movie_id",
        "title",
        "rating",
        "prediction",
    )
    return with_titles.select(*columns)


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hits@5 and NDCG@5 per user, treating the movies they liked as relevant."""
    return diagnostics.ranking_metrics(
        _predict_probe(Dataset(spark, data_dir)), "probe_id"
    )


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% RMSE interval for each number of effects to separate gains from noise."""
    dataset = Dataset(spark, data_dir)
    model = fit_effects(dataset.ratings(), dataset.genres())
    return diagnostics.bootstrap_intervals(
        model, dataset.probe(), dataset.genres(), "probe_id"
    )


def effect_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired significance test on each effect's MSE reduction on the probe set."""
    dataset = Dataset(spark, data_dir)
    model = fit_effects(dataset.ratings(), dataset.genres())
    return diagnostics.paired_gains(model, dataset.probe(), dataset.genres())


def estimated_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each effect's penalty from variance components, without a sweep or holdout set."""
    dataset = Dataset(spark, data_dir)
    model, ratings = fit_with_rows(dataset.ratings(), dataset.genres())
    return diagnostics.variance_components(model, ratings, dataset.genres())


def point_in_time_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each logged rating from movie and user effects based only on earlier ratings."""
    predictions = compute_point_in_time_effects(Dataset(spark, data_dir).ratings())
    return predictions.drop("user_id", "movie_id", "ts")


def prediction_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model with 90% prediction intervals, then apply it to the probe set."""
    dataset = Dataset(spark, data_dir)
    fitted = fit_prediction_intervals(
        *fit_with_rows(dataset.ratings(), dataset.genres()), dataset.genres()
    )
    model = PredictionIntervalModel.load(
        fitted.save(resolve_output_folder(spark, output))
    )
    predictions = model.predict(dataset.probe(), dataset.genres())
    return predictions.select(
        "probe_id", "rating", "prediction", "rating_low", "rating_high"
    )
