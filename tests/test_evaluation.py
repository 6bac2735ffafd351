"""Tests for model evaluation, using hand-computed cases and synthetic data with known effects."""

import math
from datetime import date

import numpy as np
import pytest

from starweigh.functions.statistics import student_quantile
from starweigh.models.intervals import PredictionIntervalModel
from starweigh.plans import evaluation, evaluation_sql
from starweigh.plans.common_sql import REGULARIZED_MODEL, REGULARIZED_PROBE_PREDICTIONS
from starweigh.storage.versions import VersionedFolder
from tests.brute_force import rmse, run_sql_to_pandas
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.sites import DAY, NEW_YEAR_2021, write_dataset


def make_rating_rows(rows) -> list[tuple]:
    """Convert (user_id, movie_id, rating, days since 2021-01-01) tuples to ratings table rows."""
    return [
        (n, *row, NEW_YEAR_2021 + int(days * DAY))
        for n, (*row, days) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def planted_site(tmp_path_factory) -> str:
    """Generate ratings with only a movie effect, whose variance is 1/4 of the noise variance."""
    rng, n = np.random.default_rng(2), 30_000
    users, movies, days = rng.integers(0, [[300], [1500], [200]], (3, n))
    ratings = 3 + rng.normal(0, 0.5, 1500)[movies] + rng.normal(0, 1, n)
    rows = make_rating_rows(
        zip(*(column.tolist() for column in (users, movies, ratings, days)))
    )
    folder = tmp_path_factory.mktemp("planted")
    return write_dataset(folder, ratings=rows[3000:], probe_ratings=rows[:3000])


def test_student_quantiles_match_t_table():
    actual = [student_quantile(0.975, dof) for dof in (1, 2, 10, 10**7)]
    assert actual == pytest.approx([12.7062, 4.3027, 2.2281, 1.96], abs=2e-4)


def test_only_simulated_effect_is_significant(spark, planted_site):
    actual_rows = evaluation.effect_significance(spark, planted_site).collect()
    assert [row.term for row in actual_rows if row.is_significant] == ["movie"]


def test_significance_is_null_with_single_probe_user(spark, tmp_path):
    rows = make_rating_rows([(1, 1, 5.0, 0), (1, 2, 1.0, 0), (2, 1, 4.0, 1)])
    data_dir = write_dataset(tmp_path, ratings=rows, probe_ratings=rows[:2])
    actual_df = evaluation.effect_significance(spark, data_dir)
    assert to_sorted_rows(actual_df.drop("term", "mse_gain")) == [(2, None, None)] * 4


def test_estimated_penalty_matches_true_variance_ratio(spark, planted_site):
    estimates = {
        row.term: row
        for row in evaluation.estimated_penalties(spark, planted_site).collect()
    }
    assert estimates["movie"].noise_variance == pytest.approx(1, rel=0.03)
    assert estimates["movie"].lam == pytest.approx(4, rel=0.12)
    assert all(
        (estimates[term].lam or math.inf) > 200 for term in ("user", "genres", "day")
    )


def test_bootstrap_returns_five_rows_for_empty_probe(spark, empty_site):
    actual_df = evaluation.rmse_bootstrap_interval(spark, empty_site)
    assert to_sorted_rows(actual_df) == [
        (n_effects, 0, None, None, None) for n_effects in range(5)
    ]


def test_two_fold_cross_validation_matches_hand_computed_values(spark, tmp_path):
    # The folds share no users or movies, so each is predicted by the other fold's mean: 4 and 2.
    rows = make_rating_rows(
        [(1, 1, 1.0, 0), (2, 2, 4.0, 0), (3, 3, 3.0, 0), (4, 4, 4.0, 0)]
    )
    actual_df = evaluation.kfold_lambda_search(
        spark, write_dataset(tmp_path, ratings=rows), folds=2
    )
    rmse_stats = ((2 + math.sqrt(5)) / 2, 2.0, math.sqrt(5))
    assert_same_rows(
        actual_df, [(step / 4, *rmse_stats, step == 0) for step in range(41)]
    )


def test_backtest_matches_hand_computed_values(spark, tmp_path):
    # Global mean 3 + movie 1 effect 2/6 + user 1 effect (2 - 2/6)/6 predicts 3 + 11/18.
    rows = make_rating_rows(
        [(1, 1, 5.0, 0), (2, 2, 1.0, 0), (1, 1, 4.0, 90), (9, 9, 2.0, 180)]
    )
    actual_df = evaluation.rolling_backtest(
        spark, write_dataset(tmp_path, ratings=rows)
    )
    assert_same_rows(
        actual_df,
        [(date(2021, 4, 1), 2, 2, 1, math.sqrt(((7 / 18) ** 2 + 1) / 2), 1.0)],
    )


def test_backtest_over_56_quarters_matches_separate_fits(spark, tmp_path):
    rows = make_rating_rows(
        (n % 11, n % 7, 0.5 + n * n % 10 / 2, n * 18.25) for n in range(280)
    )
    data_dir = write_dataset(
        tmp_path, ratings=rows, movies=[(n, None, "ab"[n % 2]) for n in range(5)]
    )
    actual_df = evaluation.rolling_backtest(spark, data_dir)
    assert actual_df.count() == 55
    assert_matches_sql(actual_df, evaluation_sql.ROLLING_BACKTEST, data_dir)


def test_time_grain_comparison_matches_hand_computed_values(spark, tmp_path):
    # Only time effects apply: 2/6 for 4 January and its week, and zero for the month.
    ratings = make_rating_rows([(1, 1, 5.0, 3), (1, 1, 1.0, 20)])
    probe = make_rating_rows([(1, 1, 4.0, 4)])
    data_dir = write_dataset(tmp_path, ratings=ratings, probe_ratings=probe)
    expected = [("day", 2, 1, 1.0), ("week", 2, 0, 2 / 3)]
    expected += [("month", 1, 0, 1.0), ("year", 1, 0, 1.0)]
    assert_same_rows(evaluation.time_grain_comparison(spark, data_dir), expected)


def test_ranking_quality_matches_hand_computed_values(spark, tmp_path):
    # The model ranks the movies 1, 2, 3. User 7 likes the last two, and user 8 likes none.
    ratings = make_rating_rows([(1, 1, 5.0, 0), (1, 2, 3.0, 0), (1, 3, 1.0, 0)])
    probe = make_rating_rows(
        [(7, 1, 2.0, 0), (7, 2, 4.0, 0), (7, 3, 5.0, 0), (8, 1, 3.5, 0)]
    )
    data_dir = write_dataset(tmp_path, ratings=ratings, probe_ratings=probe)
    ndcg = (1 / math.log2(3) + 1 / 2) / (1 + 1 / math.log2(3))
    assert_same_rows(evaluation.ranking_quality(spark, data_dir), [(7, 3, 2, 2, ndcg)])


def test_point_in_time_effects_match_hand_computed_values(spark, tmp_path):
    rows = make_rating_rows(
        [(1, 1, 5.0, 0), (2, 2, 1.0, 0), (1, 1, 4.0, 0.25), (1, 2, 2.0, 400)]
    )
    assert_same_rows(
        evaluation.point_in_time_effects(spark, write_dataset(tmp_path, ratings=rows)),
        [
            (0, 5.0, None, 0, 0, 0.0, 0.0, None),
            (1, 1.0, None, 0, 0, 0.0, 0.0, None),
            (2, 4.0, 3.0, 1, 1, 1 / 3, 0.0, 10 / 3),
            (3, 2.0, 10 / 3, 1, 2, -7 / 18, 2 / 21, 10 / 3 - 7 / 18 + 2 / 21),
        ],
    )


def test_prediction_intervals_cover_90_percent_of_probe_ratings(
    spark, medium_site, tmp_path
):
    actual_pdf = evaluation.prediction_intervals(
        spark, medium_site, str(tmp_path)
    ).toPandas()
    actual_pdf = actual_pdf.sort_values("probe_id", ignore_index=True)
    probe_pdf = run_sql_to_pandas(
        f"WITH {REGULARIZED_MODEL} FROM {REGULARIZED_PROBE_PREDICTIONS} ORDER BY probe_id",
        medium_site,
    )
    assert actual_pdf.prediction.tolist() == pytest.approx(
        probe_pdf.prediction.tolist()
    )
    is_low_support = probe_pdf[["n_u", "n_i"]].fillna(0).min(axis=1) < 5
    is_covered = actual_pdf.rating.between(
        actual_pdf.rating_low, actual_pdf.rating_high
    )
    assert (
        0.88 <= is_covered.mean() <= 0.92
        and 0.85 <= is_covered[is_low_support].mean() <= 0.95
    )
    width = actual_pdf.rating_high - actual_pdf.rating_low
    assert width[is_low_support].mean() > width[~is_low_support].mean()
    assert width.mean() <= 3.5 * rmse(actual_pdf.prediction - actual_pdf.rating)
    assert (
        PredictionIntervalModel.load(
            VersionedFolder(spark, str(tmp_path)).latest()
        ).weights[0]
        > 0
    )


@pytest.mark.parametrize(
    ("n_ratings", "expected"), [(0, (None, 0.5, 5.0)), (1, (4.0, 4.0, 4.0))]
)
def test_prediction_intervals_are_finite_with_zero_or_one_rating(
    spark, tmp_path, n_ratings, expected
):
    rows = make_rating_rows([(1, 1, 4.0, 0)])
    data_dir = write_dataset(tmp_path, ratings=rows[:n_ratings], probe_ratings=rows)
    assert to_sorted_rows(evaluation.prediction_intervals(spark, data_dir)) == [
        (0, 4.0, *expected)
    ]
