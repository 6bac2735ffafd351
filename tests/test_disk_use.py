"""Tests for the number and size of shuffles and table writes on a large ratings log."""

import numpy as np
import pyarrow as pa
import pytest
from starweigh.models.effects import EffectsModel
from starweigh.models.erasure import UserDataStore
from starweigh.operators.joins import TwoPhaseLookup
from starweigh.plans import effects, evaluation, learning, maintenance
from starweigh.sources.tables import Dataset
from starweigh.storage.buckets import BucketSpec
from starweigh.storage.scratch import materialize, estimate_size_in_bytes
from starweigh.storage.versions import VersionedFolder
from tests.compare import assert_matches_sql, assert_same_rows
from tests.shuffles import (
    N_RATINGS,
    write_dense_dataset,
    moved_columns,
    get_shuffles,
    create_low_broadcast_session,
)
from tests.sites import DAY, NEW_YEAR_2021, write_dataset
from tests.test_jobs_against_sql import get_reference_sql


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> Dataset:
    return Dataset(
        create_low_broadcast_session(spark),
        write_dense_dataset(tmp_path_factory.mktemp("crowded")),
    )


@pytest.fixture(scope="module")
def long_tail(spark, tmp_path_factory) -> Dataset:
    """Generate a skewed dataset with too many movies to broadcast; 50 get 80% of the ratings."""
    samples = (
        np.random.default_rng(0)
        .integers(0, [3000, 3000, 10, 25], (N_RATINGS, 4))
        .tolist()
    )
    rows = [
        (
            n,
            user,
            movie % 50 if n % 5 else movie,
            (stars + 1) / 2,
            NEW_YEAR_2021 + 9 * day * DAY,
        )
        for n, (user, movie, stars, day) in enumerate(samples)
    ]
    probe = [(n, user + 9, movie + 9, *rest) for n, user, movie, *rest in rows[::3]]
    movies = [(n, None, f"Genre {n % 3}" if n % 7 else None) for n in range(5, 2900)]
    tables = {"ratings": rows, "probe_ratings": probe, "movies": movies}
    return Dataset(
        create_low_broadcast_session(spark),
        write_dataset(tmp_path_factory.mktemp("long_tail"), **tables),
    )


@pytest.fixture
def buckets(monkeypatch) -> list:
    """Capture the bucketed tables written during the test."""
    tables, original_write = [], BucketSpec.write

    def spy_write(*args):
        tables.append(original_write(*args))
        return tables[-1]

    monkeypatch.setattr(BucketSpec, "write", spy_write)
    return tables


def get_shuffled_columns(job, dataset: Dataset) -> list[set[str]]:
    """Run the job, check it against its reference SQL if any, and return each shuffle's columns."""
    with moved_columns() as shuffles:
        result_df = materialize(job(dataset.spark, dataset.folder))
    if reference_sql := get_reference_sql(job):
        assert_matches_sql(result_df, reference_sql, dataset.folder)
    return shuffles


@pytest.mark.parametrize("job", [evaluation.rolling_backtest, evaluation.rmse_by_stage])
def test_results_match_sql_when_only_popular_movies_can_be_broadcast(long_tail, job):
    assert get_shuffled_columns(job, long_tail)


def test_two_phase_lookup_matches_left_join_with_null_duplicate_and_missing_keys(site):
    key_expr = "nullif(IF(id % 2 = 0, id % 20, id), 4) AS key"
    df = materialize(site.spark.range(N_RATINGS).selectExpr("id", key_expr))
    lookup_df = site.spark.range(4000).selectExpr(
        "nullif(id % 3000, 6) AS key", "nullif(id, 8) AS a"
    )
    lookup = TwoPhaseLookup(df, materialize(lookup_df), on="key")
    joined_df = lookup.after(materialize(lookup.before(df)))
    assert not get_shuffles(joined_df)
    assert_same_rows(
        joined_df.select("key", "id", "a"), df.join(lookup_df, "key", "left")
    )


def count_genre_day_shuffles(shuffles: list[set[str]]) -> int:
    """Count the shuffles that aggregate ratings by genre string and day."""
    return sum(
        columns - {"count", "sum"} == {"genres", "rated_day"} for columns in shuffles
    )


def count_rating_shuffles(shuffles: list[set[str]]) -> int:
    """Count the shuffles of training ratings or their (user, movie) pairs."""
    return sum(
        {"user_id", "movie_id"} <= columns and "probe_id" not in columns
        for columns in shuffles
    )


def test_latent_factors_shuffle_once_into_buckets_and_once_into_blocks(site):
    assert (
        count_rating_shuffles(
            get_shuffled_columns(learning.latent_factor_predictions, site)
        )
        == 2
    )


def test_time_grain_comparison_shuffles_ratings_once(site):
    shuffles = get_shuffled_columns(evaluation.time_grain_comparison, site)
    train_columns, probe_columns = (
        columns for columns in shuffles if {"user_id", "movie_id"} <= columns
    )
    assert "remainder" in train_columns and "rating" in probe_columns


def test_incremental_refresh_avoids_genre_day_shuffle(site):
    assert (
        count_genre_day_shuffles(
            get_shuffled_columns(maintenance.incremental_model_refresh, site)
        )
        == 0
    )


def test_logs_rewritten_by_erasure_are_stored_compactly(site, tmp_path):
    store = UserDataStore(VersionedFolder(site.spark, str(tmp_path)), site.genres())
    store.load({"ratings": site.read("ratings")})
    store.erase_inactive(NEW_YEAR_2021 + 100 * DAY)
    remaining_df = store.logs()["ratings"]
    assert 0 < remaining_df.count() < N_RATINGS
    assert estimate_size_in_bytes(remaining_df) < 0.8 * estimate_size_in_bytes(
        materialize(remaining_df)
    )


def test_effect_ablation_avoids_genre_day_shuffle(site):
    assert (
        count_genre_day_shuffles(get_shuffled_columns(evaluation.effect_ablation, site))
        == 0
    )


def test_error_by_support_uses_compact_bucketed_table(long_tail, buckets):
    assert (
        count_genre_day_shuffles(
            get_shuffled_columns(evaluation.error_by_support, long_tail)
        )
        == 0
    )
    (bucketed_df,) = buckets
    assert estimate_size_in_bytes(bucketed_df) < 0.9 * estimate_size_in_bytes(
        materialize(bucketed_df)
    )


def test_variance_estimation_reuses_training_buckets(long_tail, monkeypatch):
    captured_dfs = []
    original_with_effects = EffectsModel.with_effects

    def spy_with_effects(*args):
        captured_dfs.append(original_with_effects(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(EffectsModel, "with_effects", spy_with_effects)
    get_shuffled_columns(evaluation.estimated_penalties, long_tail)
    (df,) = captured_dfs
    assert count_rating_shuffles([columns for _, columns in get_shuffles(df)]) == 0


def test_interval_calibration_reuses_training_buckets(site):
    assert (
        count_rating_shuffles(
            get_shuffled_columns(evaluation.prediction_intervals, site)
        )
        == 1
    )


def test_residuals_by_stage_reuses_training_buckets(site):
    assert (
        count_rating_shuffles(get_shuffled_columns(effects.residuals_by_stage, site))
        == 1
    )
