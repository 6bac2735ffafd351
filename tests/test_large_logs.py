"""Tests for shuffled columns and task sizes when the ratings log exceeds the small-table limit."""

import threading

import pyarrow as pa
import pytest

from starweigh.models import joint, rules
from starweigh.operators import joins
from starweigh.plans import evaluation, genres
from starweigh.sources.tables import Dataset
from starweigh.storage.scratch import materialize
from tests.compare import assert_matches_sql, assert_same_rows
from tests.shuffles import (
    N_RATINGS,
    write_dense_dataset,
    moved_columns,
    get_shuffles,
    create_low_broadcast_session,
)
from tests.test_jobs_against_sql import JOBS_WITH_SQL, get_reference_sql


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> Dataset:
    return Dataset(
        create_low_broadcast_session(spark),
        write_dense_dataset(tmp_path_factory.mktemp("crowded")),
    )


def assert_rating_shuffles_omit_wide_columns(shuffles: list[set[str]]) -> None:
    rating_shuffles = [
        columns for columns in shuffles if {"rating", "remainder"} & columns
    ]
    assert rating_shuffles and not any(
        {"genres", "movie_values", "b_i"} & columns for columns in rating_shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "retrain-and-promote",
        "rolling-backtest",
        "time-grain-comparison",
        "incremental-model-refresh",
        "erase-inactive-users",
        "effect-ablation",
        "error-by-support",
        "estimated-penalties",
        "residuals-by-stage",
    ],
)
def test_rating_shuffles_omit_broadcastable_columns(site, name):
    with moved_columns() as shuffles:
        result_df = materialize(JOBS_WITH_SQL[name](site.spark, site.folder))
    assert_rating_shuffles_omit_wide_columns(shuffles)
    assert_matches_sql(result_df, get_reference_sql(JOBS_WITH_SQL[name]), site.folder)


def test_point_in_time_effects_do_not_shuffle_totals_for_unskewed_users(site):
    effects_df = evaluation.point_in_time_effects(site.spark, site.folder)
    assert not any("user_total" in columns for _, columns in get_shuffles(effects_df))
    assert_matches_sql(
        effects_df, get_reference_sql(evaluation.point_in_time_effects), site.folder
    )


def test_frequent_itemsets_are_unchanged_when_baskets_are_shuffled_as_arrays(
    site, monkeypatch
):
    likes_df = rules.get_liked_movies(site.ratings())
    expected_df = rules.find_frequent_itemsets(likes_df, 6)
    monkeypatch.setattr(rules, "ROWS_PER_TASK", 1000)
    with moved_columns() as shuffles:
        actual_df = rules.find_frequent_itemsets(likes_df, 6)
    assert {"liked", "more", "weight"} in shuffles and not actual_df.filter(
        "size(liked) > 1"
    ).isEmpty()
    assert_same_rows(actual_df, expected_df)


def test_joint_fit_aggregates_by_user_within_buckets(site):
    with moved_columns() as shuffles:
        fit = joint.fit_jointly(site.ratings(), site.genres(), tolerance=0.5)
    assert shuffles and not any({"user_id", "sum"} <= columns for columns in shuffles)
    assert fit.gap == pytest.approx(
        joint.compute_convergence_gap(fit.model, site.ratings(), site.genres())
    )


def test_cube_counts_users_with_bounded_partition_size(site, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", N_RATINGS // 2)
    cube_df = genres.genre_year_cube(site.spark, site.folder)
    (n_tasks,) = (
        n_tasks for n_tasks, columns in get_shuffles(cube_df) if "user_id" in columns
    )
    assert n_tasks >= 8
    assert_matches_sql(cube_df, get_reference_sql(genres.genre_year_cube), site.folder)


def test_interval_calibration_shuffles_omit_wide_columns(site):
    with moved_columns() as shuffles:
        evaluation.prediction_intervals(site.spark, site.folder)
    assert_rating_shuffles_omit_wide_columns(shuffles)
