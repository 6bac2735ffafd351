"""Tests for recurring jobs: model tuning with custom settings, and weekly retraining."""

import pytest

from starweigh import cli
from starweigh.models.promotion import ModelRegistry
from starweigh.plans import maintenance, maintenance_sql
from starweigh.storage.versions import VersionedFolder
from tests.compare import assert_matches_sql, to_sorted_rows
from tests.faults import Stopped, stop_before_commit
from tests.sites import DAY, NEW_YEAR_2021, utc_datetime, write_dataset


def test_cli_sets_seed_holdout_percent_and_grid(spark, awkward_site, tmp_path):
    options = ["--seed", "5", "--holdout-percent", "30", "--grid", "7,70"]
    cli.main(["tuned-model", awkward_site, "--output", str(tmp_path), *options])
    saved = VersionedFolder(spark, str(tmp_path)).latest()
    assert saved.details["settings"] == {
        "seed": 5,
        "holdout_percent": 30,
        "grid": "7,70",
    }
    assert to_sorted_rows(saved.read("sweep").select("lam")) == [(7.0,), (70.0,)]
    assert saved.details["penalty"] in (7, 70)


def test_model_promotion_recovers_from_failure_and_is_idempotent(spark, tmp_path):
    # A movie absent from the historical ratings is rated 5.0 for three weeks, then 1.0.
    timestamps = [NEW_YEAR_2021 + (3 + n) * DAY for n in range(42)]
    feed = [
        (n, n % 5, 9, 5.0 if n < 21 else 1.0, ts, utc_datetime(ts))
        for n, ts in enumerate(timestamps)
    ]
    ratings = [(n, n % 5, n % 3, 2.0 + n % 3, NEW_YEAR_2021) for n in range(30)]
    site = write_dataset(tmp_path, ratings=ratings, rating_feed=feed + feed[:4])
    output_dir = tmp_path / "registry"
    registry = ModelRegistry(spark, str(output_dir))

    assert (
        maintenance.retrain_and_promote(
            spark, site, str(output_dir), "2021-01-11"
        ).count()
        == 1
    )
    with stop_before_commit("/decisions/"), pytest.raises(Stopped):
        maintenance.retrain_and_promote(spark, site, str(output_dir))
    assert (registry.model().n_ratings, registry.decisions().count()) == (30, 1)

    maintenance.retrain_and_promote(spark, site, str(output_dir))
    markers_before = set(output_dir.rglob("_COMMITTED"))
    decisions = maintenance.retrain_and_promote(spark, site, str(output_dir))
    assert set(output_dir.rglob("_COMMITTED")) == markers_before
    assert_matches_sql(decisions, maintenance_sql.RETRAIN_AND_PROMOTE, site)
    deployed_versions = to_sorted_rows(
        decisions.filter("promoted OR version = 1").select("version", "n_train")
    )
    assert 2 < len(deployed_versions) == len(list(output_dir.glob("models/v*"))) < 6
    assert all(
        registry.model(version).n_ratings == n_train
        for version, n_train in deployed_versions
    )
