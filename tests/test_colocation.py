"""Tests for bucketing ratings by user so that model fits shuffle them only once."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starweigh.models import effects
from starweigh.operators.colocation import BucketedRows, exceeds_broadcast_limit
from starweigh.operators.joins import SLICE
from starweigh.plans import effects as jobs
from starweigh.storage.scratch import SMALL_TABLE_BYTES_KEY, materialize
from starweigh.storage.versions import VersionedFolder
from tests.compare import assert_same_rows, get_physical_plan
from tests.skew import N_ROWS, PARTITIONS, max_partition_rows, skewed_rows


def get_shuffle_inputs(df) -> list[tuple[str, list[str]]]:
    """Return the output partitioning and column names of each shuffle in the physical plan."""
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            columns = re.findall(r"(\w+)#", node.output().toString())
            shuffles.append((node.outputPartitioning().toString(), columns))
    return shuffles


def test_bucketed_sums_and_joins_avoid_row_shuffle_and_skew(unaided):
    skewed_df = skewed_rows(unaided)
    bucketed = BucketedRows.of(skewed_df, "key")
    sums_df = bucketed.sums(n=lit(1), total=col("id"))
    joined_df = bucketed.lookup(materialize(sums_df)).rows
    assert all(
        "id" not in columns
        for _, columns in get_shuffle_inputs(sums_df) + get_shuffle_inputs(joined_df)
    )
    assert max_partition_rows(joined_df) < 3 * N_ROWS / PARTITIONS
    expected_sums_df = skewed_df.groupBy("key").agg(count("*"), F.sum("id"))
    assert_same_rows(sums_df, expected_sums_df)
    expected_df = skewed_df.join(expected_sums_df, "key", "left").select(
        "id", "key", *expected_sums_df.columns[1:]
    )
    assert (
        joined_df.count() == N_ROWS
        and joined_df.drop(SLICE).exceptAll(expected_df).isEmpty()
    )
    assert not unaided.catalog.listTables()


def test_committed_bucketing_is_preserved_in_new_session(unaided, tmp_path):
    folder = str(tmp_path / "it's here")
    BucketedRows.commit(skewed_rows(unaided), "key", VersionedFolder(unaided, folder))
    new_session = unaided.newSession()
    new_session.conf.set("spark.sql.adaptive.enabled", "false")
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    loaded = BucketedRows.load(VersionedFolder(new_session, folder).latest())
    joined_df = loaded.lookup(
        new_session.range(5000).selectExpr("id AS key", "-id AS value")
    ).rows
    assert all("id" not in columns for _, columns in get_shuffle_inputs(joined_df))
    assert joined_df.filter("value <=> -key").count() == N_ROWS


def test_broadcast_limit_depends_on_key_cardinality_and_value_count(spark):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES_KEY, "64000")
    df = materialize(session.range(N_ROWS).selectExpr("id", "id % 1000 AS key"))
    assert not exceeds_broadcast_limit(df, "key")
    assert exceeds_broadcast_limit(df, "key", n_values=41) and exceeds_broadcast_limit(
        df, "id"
    )


def test_jobs_reuse_buckets_when_ratings_are_unchanged(
    spark_at_scale, awkward_site, tmp_path
):
    first_version = jobs.bucket_ratings(spark_at_scale, awkward_site, str(tmp_path))
    outliers_df = jobs.outlying_ratings(spark_at_scale, awkward_site, str(tmp_path))
    assert (
        VersionedFolder(spark_at_scale, str(tmp_path)).latest().path
        == first_version.path
    )
    assert (
        "Bucketed: true" in get_physical_plan(outliers_df) and not outliers_df.isEmpty()
    )
