"""Tests for erasing users from the stored logs and model."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starweigh.models.effects import EffectsModel
from starweigh.models.erasure import UserDataStore
from starweigh.plans import maintenance, maintenance_sql
from starweigh.storage import versions
from starweigh.storage.versions import VersionedFolder
from tests.compare import assert_matches_sql, to_sorted_rows
from tests.faults import Stopped, stop_before_commit
from tests.sites import NEW_YEAR_2021, utc_datetime, write_dataset

OLD, NEW = NEW_YEAR_2021 - 1, NEW_YEAR_2021
# Only users 1 and 5 are inactive. User 2 has a recent score request, and user 4 has no timestamp.
REMAINING_USER_IDS = {2, 3, 4, None}


@pytest.fixture
def site(tmp_path) -> str:
    ratings = [
        (1, 10, 5.0, OLD),
        (1, 11, 1.0, 0),
        (1, 10, 4.0, None),
        (2, 10, 2.0, OLD),
    ]
    ratings += [(3, 12, 3.0, NEW), (4, 10, 3.0, None), (None, 10, 3.0, OLD)]
    return write_dataset(
        tmp_path / "site",
        ratings=[(n, *row) for n, row in enumerate(ratings)],
        movies=[(10, "A", "Drama"), (11, "B", "Spy")],
        probe_ratings=[(0, 5, 10, 3.0, OLD)],
        rating_feed=[(0, 1, 10, 3.0, OLD, utc_datetime(NEW))] * 2,
        score_requests=[(0, 2, 10, NEW), (0, 2, 10, NEW), (1, None, 10, OLD)],
    )


def users_in_files(folder: Path) -> set:
    tables = map(pq.read_table, folder.rglob("*.parquet"))
    return {
        user_id for table in tables for user_id in table.to_pydict().get("user_id", [])
    }


def test_retry_after_interrupted_erasure_removes_users_from_all_files(
    spark, site, tmp_path
):
    output_dir = tmp_path / "out"
    folder = VersionedFolder(spark, str(output_dir))
    with stop_before_commit("erased-before"), pytest.raises(Stopped):
        maintenance.erase_inactive_users(spark, site, str(output_dir))
    assert folder.latest().read("ratings").count() == 7
    assert EffectsModel.load(folder.latest()).n_ratings == 4

    report_df = maintenance.erase_inactive_users(spark, site, str(output_dir))
    assert_matches_sql(report_df, maintenance_sql.ERASE_INACTIVE_USERS, site)
    assert {("ratings", 7, 4), ("rating_feed", 2, 0), ("user", 3, 2)} <= {
        row[:3] for row in to_sorted_rows(report_df)
    }
    assert users_in_files(output_dir) == REMAINING_USER_IDS

    files_before_rerun = set(output_dir.rglob("*"))
    assert to_sorted_rows(
        maintenance.erase_inactive_users(spark, site, str(output_dir))
    ) == to_sorted_rows(report_df)
    assert set(output_dir.rglob("*")) == files_before_rerun


def test_tables_from_previous_run_are_reported_but_not_deleted(
    spark, site, tmp_path, monkeypatch, caplog
):
    output_dir = str(tmp_path / "out")
    maintenance.erase_inactive_users(spark, site, output_dir, cut_off="1970-01-01")
    store = UserDataStore(VersionedFolder(spark, output_dir), None)
    previous_path = store.folder.latest().path
    monkeypatch.setattr(versions, "_own_tables", set())
    maintenance.erase_inactive_users(spark, site, output_dir)
    assert users_in_files(Path(store.folder.latest().path)) == REMAINING_USER_IDS
    assert (
        len(store.leftovers()) == 8 and f"{previous_path}/ratings" in store.leftovers()
    )
    assert f"{previous_path}/user_effects" in caplog.text
