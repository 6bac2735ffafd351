"""Tests for the effects model and its tuning, including a hand-computed 11-rating example."""

import re
from datetime import date

import numpy as np
import pandas as pd
import pytest
from starweigh.models.effects import DAY, GENRES, MOVIE, USER, EffectsModel, fit_effects
from starweigh.models.joint import fit_jointly
from starweigh.models.refresh import ModelLineage
from starweigh.plans import effects, evaluation, evaluation_sql, learning
from starweigh.plans.common_sql import (
    RATED,
    REGULARIZED_MODEL,
    REGULARIZED_PROBE_PREDICTIONS,
    predictions_by_stage,
)
from starweigh.session import create_small_dataframe
from starweigh.sources.tables import Dataset
from starweigh.storage.versions import VersionedFolder
from tests.brute_force import run_sql_to_pandas
from tests.compare import assert_same_rows, get_physical_plan, to_sorted_rows
from tests.sites import edge_case_tables, write_dataset

MOVIES = [
    (10, "Alpha: Part II (1995)", "Action|Drama"),
    (20, '"Beta" Rising (1999)', "Drama"),
    (30, "Gamma, The (2000)", "Action|Drama"),
    (40, "Delta (1987)", "Comedy|3D"),
    (50, "Epsilon (1972)", None),
]
TRAIN = [
    (1, 10, 5.0, 946_684_800),
    (1, 20, 3.0, 946_727_999),
    (1, 40, 2.0, 946_728_000),
    (2, 10, 4.0, 946_771_200),
    (2, 30, 4.5, 946_688_400),
    (2, 50, 1.0, 946_774_800),
    (3, 20, 3.5, 946_857_600),
    (3, 30, 5.0, 946_814_400),
]
TEST = [(1, 30, 4.5, 946_692_000), (2, 20, 2.5, 946_778_400), (3, 10, 4.0, 946_861_200)]
LEVELS = {
    MOVIE: [10, 20, 30, 40, 50],
    USER: [1, 2, 3],
    GENRES: ["Action|Drama", "Drama", "Comedy|3D", None],
    DAY: [date(2000, 1, 1), date(2000, 1, 2), date(2000, 1, 3)],
}
EFFECTS = {
    0.0: {
        MOVIE: [1.0, -1 / 4, 5 / 4, -3 / 2, -5 / 2],
        USER: [1 / 12, -1 / 4, 1 / 4],
        GENRES: [1 / 24, -1 / 6, -1 / 12, 1 / 4],
        DAY: [1 / 18, -7 / 72, 1 / 16],
    },
    1.0: {
        MOVIE: [2 / 3, -1 / 6, 5 / 6, -3 / 4, -5 / 4],
        USER: [-1 / 16, -5 / 16, 5 / 18],
        GENRES: [55 / 144, -55 / 432, -11 / 32, -15 / 32],
        DAY: [101 / 864, -151 / 576, 5 / 648],
    },
}


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    ratings, probe = (
        [(n, *row) for n, row in enumerate(rows)] for rows in (TRAIN, TEST)
    )
    folder = tmp_path_factory.mktemp("tiny")
    return Dataset(
        spark,
        write_dataset(folder, movies=MOVIES, ratings=ratings, probe_ratings=probe),
    )


def test_unseen_levels_have_zero_effect_unless_strict_and_predictions_are_unclipped(
    spark, tiny
):
    model = fit_effects(tiny.ratings(), tiny.genres(), penalty=0.0)
    requests = [(3, 30, 0), (None, 99, None)]
    requests_df = create_small_dataframe(
        spark, requests, "user_id long, movie_id long, ts long"
    )
    actual_df = model.predict(requests_df, tiny.genres()).select(
        "prediction", model.prediction(strict=True)
    )
    assert_same_rows(
        actual_df, [(3.5 + 5 / 4 + 1 / 4 + 1 / 24, None), (3.5 + 1 / 4, None)]
    )


def test_scoring_runs_in_the_jvm_and_prunes_title_column(tiny):
    plan = get_physical_plan(
        fit_effects(tiny.ratings(), tiny.genres()).predict(tiny.probe(), tiny.genres())
    )
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "NestedLoop", "Cartesian", "title")
    )


def test_refined_penalty_is_locally_optimal_and_no_worse_than_grid_search(
    spark, small_site
):
    actual = evaluation.refine_lambda(spark, small_site).first()
    grid_best = (
        run_sql_to_pandas(evaluation_sql.LAMBDA_SWEEP, small_site)
        .query("is_best")
        .iloc[0]
    )
    assert (actual.grid_lam, actual.grid_rmse) == pytest.approx(
        (grid_best.lam, grid_best.rmse)
    )
    step = round(actual.lam * 100)
    neighbours_sql = f"unnest(range({max(step - 1, 0)}, {min(step + 2, 1001)})) / 100"
    local_best = (
        run_sql_to_pandas(evaluation_sql.errors_by_penalty(neighbours_sql), small_site)
        .query("is_best")
        .iloc[0]
    )
    assert (actual.lam, actual.rmse) == pytest.approx(
        (local_best.lam, local_best.rmse), abs=1e-9
    )
    assert actual.rmse <= actual.grid_rmse


def test_bootstrap_intervals_agree_with_the_normal_approximation(spark, medium_site):
    expected_pdf = run_sql_to_pandas(
        f"""WITH {REGULARIZED_MODEL}
        SELECT n_effects, count(*) AS n, sqrt(avg((rating - prediction) ** 2)) AS rmse,
               stddev((rating - prediction) ** 2) / (2 * rmse * sqrt(n)) AS se
        FROM {predictions_by_stage(REGULARIZED_PROBE_PREDICTIONS)} GROUP BY n_effects ORDER BY n_effects""",
        medium_site,
    )
    actual_rows = sorted(
        evaluation.rmse_bootstrap_interval(spark, medium_site).collect()
    )
    for row, expected in zip(actual_rows, expected_pdf.itertuples(), strict=True):
        assert (row.n_effects, row.n_probe, row.rmse) == pytest.approx(expected[1:4])
        assert row.rmse_low == pytest.approx(
            expected.rmse - 1.96 * expected.se, abs=expected.se
        )
        assert row.rmse_high == pytest.approx(
            expected.rmse + 1.96 * expected.se, abs=expected.se
        )


def test_joint_fit_converges_to_ridge_solution(tiny):
    ratings_pdf = run_sql_to_pandas(f"FROM {RATED}", tiny.folder).astype(
        {"genres": str}
    )
    design = pd.get_dummies(
        ratings_pdf[[term.key for term in LEVELS]].astype(str), dtype=float
    )
    ridge_matrix = design.T @ design + 5 * np.eye(design.shape[1])
    expected = pd.Series(
        np.linalg.solve(ridge_matrix, design.T @ (ratings_pdf.rating - 3.5)),
        design.columns,
    )
    fit = fit_jointly(tiny.ratings(), tiny.genres(), tolerance=1e-4)
    for term, effects_df in fit.model.effects.items():
        for level, _, effect in effects_df.collect():
            assert effect == pytest.approx(expected[f"{term.key}_{level}"], abs=1e-3)


def test_joint_fit_reports_correct_convergence_gap(any_spark, awkward_site, tmp_path):
    effects_pdf = learning.joint_effects(
        any_spark, awkward_site, str(tmp_path)
    ).toPandas()
    effects_pdf = effects_pdf.astype({"level": str}).set_index(["term", "level"])
    ratings_pdf = run_sql_to_pandas(f"FROM {RATED}", awkward_site)
    levels = {term.name: ratings_pdf[term.key].astype(str) for term in LEVELS}
    residual = ratings_pdf.rating - ratings_pdf.rating.mean()
    for name, level in levels.items():
        residual -= level.map(effects_pdf.effect[name])
    sums = pd.concat(
        {name: residual.groupby(level).sum() for name, level in levels.items()}
    )
    gaps = (
        sums.rename_axis(effects_pdf.index.names) - 5 * effects_pdf.effect
    ).abs() / (effects_pdf.n_ratings + 5)
    metadata = VersionedFolder(any_spark, str(tmp_path)).latest().details
    assert gaps.max(skipna=False) == pytest.approx(metadata["gap"])
    assert metadata["gap"] <= 0.01 < metadata["iterations"]


def test_scoring_needs_only_saved_model_and_is_idempotent(
    spark, awkward_site, tmp_path
):
    first_run_rows = to_sorted_rows(
        effects.score_with_saved_model(spark, awkward_site, str(tmp_path))
    )
    no_ratings_dir = write_dataset(
        tmp_path / "site", **{**edge_case_tables(), "ratings": []}
    )
    folders = (f"{tmp_path}/model", f"{tmp_path}/predictions")
    assert_same_rows(
        effects.score_requests(spark, no_ratings_dir, *folders), first_run_rows
    )


def test_incremental_refresh_with_overlapping_batches_matches_full_fit(
    spark, awkward_site, tmp_path
):
    dataset = Dataset(spark, awkward_site)
    lineage = ModelLineage(VersionedFolder(spark, str(tmp_path)))
    events_df = dataset.events()
    genres_df = dataset.genres()
    initial_rows = to_sorted_rows(
        lineage.start(dataset.ratings(), genres_df).describe()
    )
    for batch_df in (
        events_df.where("event_id < 200"),
        events_df.where("event_id > 100"),
        events_df,
    ):
        refreshed_model = lineage.refresh(batch_df, genres_df)
    all_ratings_df = dataset.ratings().unionByName(events_df, allowMissingColumns=True)
    assert_same_rows(
        refreshed_model.describe(), fit_effects(all_ratings_df, genres_df).describe()
    )
    *later_versions, first_version = lineage.folder.history()
    assert len(later_versions) == 2
    assert_same_rows(EffectsModel.load(first_version).describe(), initial_rows)
