"""Tests for scratch tables, versioned output and upserts."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from starweigh.operators.upserts import CurrentCatalog, CurrentRatings, KeyedTable
from starweigh.plans import maintenance_sql
from starweigh.session import run_concurrently, create_small_dataframe
from starweigh.sources.tables import Dataset
from starweigh.storage import files, versions
from starweigh.storage.scratch import (
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from starweigh.storage.versions import VersionedFolder
from starweigh.streaming.job import StreamJob, batch_label
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path / "out put"))


def find_commit_markers(path: Path) -> set[Path]:
    return set(path.rglob("_COMMITTED"))


def test_scratch_tables_are_written_to_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert to_sorted_rows(materialized_df) == [(n,) for n in range(5)]
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scope_deletes_its_tables_unless_retained(spark):
    def tables_exist(*dfs):
        return [files.exists(spark, df.inputFiles()[0]) for df in dfs]

    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        with scratch_scope(spark) as scope:
            (thread_df,) = run_concurrently(spark, materialize, [spark.range(2)])
            retained_df = scope.keep(thread_df.filter("id = 1"))
            retained_unscoped_df = scope.keep(unscoped_df)
        assert tables_exist(thread_df, retained_df) == [False, True]
    assert tables_exist(retained_df, retained_unscoped_df) == [False, True]
    release(unscoped_df.select("id"))
    assert tables_exist(unscoped_df) == [True]
    release(unscoped_df)
    assert tables_exist(unscoped_df) == [False]


def test_stream_cleans_up_scratch_tables_after_each_batch(spark, tmp_path):
    scratch_dir = Path(
        materialize(spark.range(1)).inputFiles()[0].removeprefix("file:")
    ).parents[1]
    job = StreamJob(spark, str(tmp_path / "out"))
    table_counts = []
    spark.range(6, numPartitions=6).write.parquet(f"{tmp_path}/in")

    def write_batch(batch_df, batch_id):
        job._folder().commit(
            {"rows": materialize(materialize(batch_df))}, batch_label(batch_id)
        )
        table_counts.append(len(list(scratch_dir.iterdir())))

    reader = spark.readStream.schema("id bigint").option("maxFilesPerTrigger", 1)
    job._each_batch(reader.parquet(f"{tmp_path}/in"), write_batch).awaitTermination()
    assert table_counts == [len(list(scratch_dir.iterdir())) + 2] * 6
    assert job._folder().read_all("rows").count() == 6


def test_filesystem_calls_per_commit_do_not_grow_with_history(folder, monkeypatch):
    monkeypatch.setattr(versions, "VERSIONS_PER_PAGE", 16)
    call_counts = []
    with patch.object(files, "_locate", wraps=files._locate) as locate_spy:
        for batch_id in range(50):
            folder.commit({}, batch_label(batch_id))
            call_counts.append(locate_spy.call_count)
            assert batch_id == 0 or folder.path not in [
                call.args[1] for call in locate_spy.mock_calls
            ]
            locate_spy.reset_mock()
        assert [version.number for version in folder.history()] == list(
            range(50, 0, -1)
        )
        assert max(call_counts[2:]) == call_counts[2] and locate_spy.call_count < 20
    monkeypatch.setattr(versions, "_last_seen", {})
    assert (folder.latest().label, folder.find("batch-7").number) == ("batch-49", 8)


def test_missing_index_is_rebuilt(spark, folder, tmp_path):
    for label in ("a", "b", None):
        folder.commit({}, label)
    shutil.copytree(
        folder.path, tmp_path / "copy", ignore=shutil.ignore_patterns("_index")
    )
    copy = VersionedFolder(spark, str(tmp_path / "copy"))
    assert (copy.find("b").number, copy.commit({}).number) == (2, 4)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_creating_temporary_folder_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_folder(spark, str(tmp_path), temporary=True)


def test_commit_adds_version_and_preserves_history(spark, folder):
    first_version = folder.commit({"rows": spark.range(2)}, note="first")
    folder.commit({"rows": spark.range(3)})
    assert [version.number for version in folder.history()] == [2, 1]
    assert (first_version.read("rows").count(), first_version.details) == (
        2,
        {"note": "first"},
    )
    assert folder.latest().read("rows").count() == 3
    assert folder.read_all("rows").count() == 5


def test_commit_is_idempotent_per_label(spark, folder):
    folder.commit({"rows": spark.range(2)}, "batch-1")
    assert folder.commit({"rows": spark.range(9)}, "batch-1").read("rows").count() == 2
    assert folder.find("batch-2") is None
    with pytest.raises(ValueError, match="label"):
        folder.commit({}, "../elsewhere")


def test_commit_is_atomic_on_write_failure(spark, folder):
    with pytest.raises(FileNotFoundError):
        folder.latest()
    folder.commit({"rows": spark.range(2)})
    failing_df = spark.range(3).filter(raise_error("stopped").cast("boolean"))
    with pytest.raises(PySparkException, match="stopped"):
        folder.commit({"rows": spark.range(7), "more": failing_df}, "second")
    assert folder.read_all("rows").count() == 2
    assert folder.commit({"rows": spark.range(7)}, "second").number == 2


def test_empty_partitioned_table_preserves_columns(spark, folder):
    with folder.draft() as draft:
        draft.write(
            "rows", create_small_dataframe(spark, [], "id bigint, part string"), "part"
        )
    assert folder.latest().read("rows").columns == ["id", "part"]


def test_keyed_table_keeps_latest_row_per_key_across_compaction(any_spark, tmp_path):
    table = KeyedTable(
        VersionedFolder(any_spark, str(tmp_path)), ["key"], ["at"], compact_after=3
    )
    batches = [
        [("a", 1), ("a", 5), (None, 1), ("b", 1)],
        [("a", 3), ("c", 2)],
        [(None, 4), ("c", 2)],
        [("b", 9)],
        [("b", 2), ("d", 0)],
    ]
    latest_by_key = {}
    for batch in batches:
        batch_df = create_small_dataframe(any_spark, batch, "key string, at int")
        table.merge(batch_df)
        for key, ts in batch:
            latest_by_key[key] = max(ts, latest_by_key.get(key, ts))
        assert_same_rows(table.read(), latest_by_key.items())
        assert_same_rows(
            table.read(only=batch_df), {(key, latest_by_key[key]) for key, _ in batch}
        )
    assert [version.details["snapshot"] for version in table.folder.history()][:2] == [
        False,
        True,
    ]


def test_ratings_upsert_is_idempotent_and_independent_of_batching(
    spark, awkward_site, tmp_path
):
    dataset = Dataset(spark, awkward_site)
    table = CurrentRatings(spark, str(tmp_path))
    feed = dataset.read("rating_feed")
    table.load(dataset.read("ratings"))
    table.merge(feed.filter("event_id >= 100"))
    table.merge(feed.filter("event_id < 150"))
    markers_before = find_commit_markers(tmp_path)
    table.load(dataset.read("ratings"))
    table.merge(feed)
    assert find_commit_markers(tmp_path) == markers_before
    assert_matches_sql(table.read(), maintenance_sql.UPSERT_RATINGS, awkward_site)
    assert (
        table.quarantine.read().count()
        == feed.distinct().count() - dataset.events().count()
    )


def test_catalog_updates_are_deduplicated_across_batches(spark, awkward_site, tmp_path):
    dataset = Dataset(spark, awkward_site)
    table = CurrentCatalog(spark, str(tmp_path))
    updates = dataset.read("movie_updates")
    table.load(dataset.movies())
    table.merge(updates.filter("update_id >= 30"))
    table.merge(updates.filter("update_id < 60"))
    markers_before = find_commit_markers(tmp_path)
    table.merge(updates)
    assert find_commit_markers(tmp_path) == markers_before
    assert_matches_sql(table.read(), maintenance_sql.UPSERT_CATALOG, awkward_site)
    invalid_updates = updates.filter(
        "movie_id IS NULL OR changed_at IS NULL"
    ).distinct()
    assert_same_rows(table.quarantine.read(), invalid_updates)
