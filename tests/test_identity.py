"""Tests for deterministic IDs derived from row content."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, spark_partition_id

from starweigh.operators import identity
from starweigh.operators.catalog import build_listing_suffixes
from starweigh.operators.identity import (
    validate_unique_ids,
    with_content_ids,
    with_occurrence_number,
)
from starweigh.plans import ingestion, ingestion_sql
from starweigh.session import create_small_dataframe
from starweigh.storage.versions import VersionedFolder
from tests.compare import assert_matches_sql, to_sorted_rows
from tests.deliveries import MOVIE_LINES, RATING_LINES, write_files
from tests.skew import N_ROWS, PARTITIONS, max_partition_rows

# A third of the lines are duplicates of one record, with varying formatting.
LINES = RATING_LINES + ["5::8::4::60", " 05 ::8:: 4.00::060"] * (len(RATING_LINES) // 4)


def write_lines_across_files(folder, lines: list[str], n_files: int) -> str:
    shuffled_lines = random.Random(n_files).sample(lines, len(lines))
    return write_files(
        folder,
        {
            f"{n}": "\n".join(shuffled_lines[n::n_files]).encode()
            for n in range(n_files)
        },
    )


def test_ids_are_stable_across_file_layouts_and_appends(
    any_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(identity, "COPIES_PER_RUN", 100)

    def load_ratings(lines: list[str], n_files: int) -> list[tuple]:
        folder = write_lines_across_files(tmp_path / str(n_files), lines, n_files)
        version = ingestion.load_keyed_ratings(any_spark, folder, str(tmp_path / "out"))
        return to_sorted_rows(version.read("ratings"))

    baseline_rows = load_ratings(LINES, 1)
    assert load_ratings(LINES, 7) == baseline_rows
    assert set(baseline_rows) < set(
        load_ratings([*LINES, "5::8::4.0::60", "1::1::1::1"], 3)
    )
    occurrence_numbers = sorted(
        row[-1] for row in baseline_rows if row[1:5] == (5, 8, 4.0, 60)
    )
    assert occurrence_numbers == list(range(1, len(LINES) - len(RATING_LINES) + 1))


def test_keyed_ratings_match_reference_sql(spark, awkward_site, tmp_path):
    folder = write_lines_across_files(tmp_path / "in", RATING_LINES, 2)
    keyed_df = ingestion.load_keyed_ratings(spark, folder, str(tmp_path / "out")).read(
        "ratings"
    )
    assert_matches_sql(keyed_df, ingestion_sql.KEYED_RATINGS, awkward_site)


def test_joined_ids_are_stable_and_unique_with_duplicate_movie_listings(
    spark, tmp_path
):
    ratings_dfs = [
        ingestion.load_files(
            spark,
            write_lines_across_files(tmp_path / f"ratings{n_files}", LINES, n_files),
            write_lines_across_files(
                tmp_path / f"movies{n_files}", MOVIE_LINES, n_files
            ),
            str(tmp_path / "out"),
        ).read("ratings")
        for n_files in (1, 5)
    ]
    assert to_sorted_rows(ratings_dfs[0]) == to_sorted_rows(ratings_dfs[1])
    validate_unique_ids(ratings_dfs[0], "rating_id")


def test_content_ids_handle_nulls_and_signed_zeros(spark):
    rows = [(1, None), (None, 1.0), (1, None), (2, 0.0), (2, -0.0)]
    keyed_df = with_content_ids(
        create_small_dataframe(spark, rows, "a int, b double"), "id"
    )
    assert (
        sorted(row.id for row in keyed_df.collect())
        == "1::1 1::2 2:0.0:1 2:0.0:2 :1.0:1".split()
    )


def test_occurrence_numbering_spreads_duplicates_across_partitions(
    unaided, monkeypatch
):
    monkeypatch.setattr(identity, "COPIES_PER_RUN", 500)
    numbered_df = with_occurrence_number(
        unaided.range(N_ROWS).selectExpr("IF(id % 3 = 0, 0, id) AS value")
    )
    assert max_partition_rows(numbered_df) < 2 * N_ROWS / PARTITIONS
    assert numbered_df.distinct().count() == N_ROWS


def test_listing_suffixes_spread_skewed_movie_across_partitions(unaided):
    columns = (
        "IF(id % 3 = 0, 0, id) AS movie_id",
        "string(id DIV 6) AS title",
        "'' AS genres",
    )
    listings_df = build_listing_suffixes(unaided.range(N_ROWS).selectExpr(*columns))
    partition_sizes_df = listings_df.groupBy(spark_partition_id()).agg(
        count("suffix").alias("n")
    )
    assert partition_sizes_df.agg(F.max("n")).first()[0] < 2 * N_ROWS / PARTITIONS
    counts = listings_df.agg(
        count("*"), count("suffix"), count_distinct("suffix")
    ).first()
    assert tuple(counts) == (N_ROWS, N_ROWS // 3, N_ROWS // 3)


def test_table_with_duplicate_ids_is_not_committed(spark, tmp_path, monkeypatch):
    def with_constant_id(df, name):
        return df.withColumn(name, lit("x"))

    monkeypatch.setattr(ingestion, "with_content_ids", with_constant_id)
    folder = write_lines_across_files(tmp_path / "in", ["1::2::3::4"] * 2, 1)
    with pytest.raises(ValueError, match="stands for 2 rows"):
        ingestion.load_keyed_ratings(spark, folder, str(tmp_path / "out"))
    assert VersionedFolder(spark, str(tmp_path / "out")).is_empty()
