"""Tests for Merkle manifests and inclusion proofs against a list-based reference tree."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import count_distinct

from starweigh.llm import jobs
from starweigh.llm.merkle import build_manifest
from starweigh.storage.scratch import SMALL_TABLE_BYTES_KEY
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.plain import compute_root_from_proof, leaf_of, merkle_tree
from tests.llm.samples import (
    collect_checked,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def corpus(sizes: dict[str | None, int]) -> list[tuple]:
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    return [
        (7 * n % 701 - 40, "web", lang, n, generate_text(n, 3))
        for n, lang in enumerate(langs)
    ]


def as_pairs(proof: list[dict]) -> list[tuple]:
    return [(step["before"], step["after"]) for step in proof]


def assert_valid_proofs(spark, rows: list[tuple], fan_out: int = 8):
    docs = with_clashing_columns(
        documents(spark, rows, SCHEMA), "key", "digest", "leaf", "path"
    )
    manifest = build_manifest(docs, fan_out=fan_out)
    expected_root, expected_entries = merkle_tree(rows, fan_out)
    requests = with_clashing_columns(manifest.leaves, "way", "children", "Proof")
    actual = collect_checked(manifest.prove(requests))
    assert manifest.root == expected_root
    assert_same_rows(
        [
            (row["key"], row["leaf"], row["subroot"], as_pairs(row["proof"]))
            for row in actual
        ],
        [
            (row[0], leaf_of(row), subroot, proof)
            for row, subroot, proof in expected_entries
        ],
    )
    return manifest


def test_proofs_for_boundary_group_sizes_and_edge_case_rows(any_spark):
    sizes = {
        None: 3,
        "": 1,
        "de": 8,
        "en": 65,
        "fr": 9,
        "Z": 64,
        "é": 2,
        "😀": 1,
        "Ｇ": 17,
    }
    edge_cases = [
        (doc_id, None, "odd", None, text) for doc_id, text in edge_case_rows()
    ]
    assert_valid_proofs(any_spark, corpus(sizes) + edge_cases)


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 1, "en": 1}, {"en": 10}])
def test_proofs_for_single_leaf_or_single_group(spark, sizes):
    assert_valid_proofs(spark, corpus(sizes), fan_out=3)


def test_proofs_combine_broadcast_and_shuffled_levels(spark):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES_KEY, "4000")
    assert_valid_proofs(session, [(doc_id, None, "en", 1, "a") for doc_id in range(20)])


def test_deduplicates_identical_subtrees(spark):
    manifest = assert_valid_proofs(spark, corpus({"en": 1}) * 256, fan_out=16)
    assert manifest.records.count() == 2


def test_changed_moved_and_unknown_rows_fail_verification(spark):
    rows = [
        *corpus({"de": 5, "en": 20}),
        (5000, "a", "en", 1, "x"),
        (5000, "b", "en", 1, "y"),
    ]
    manifest = build_manifest(documents(spark, rows, SCHEMA))
    # These rows are corrupted on purpose.
    corrupted = [
        (*rows[0][:4], ""),
        (*rows[1][:2], "en", *rows[1][3:]),
        (9999, *rows[2][1:]),
    ]
    result_df = manifest.verify(
        documents(spark, corrupted + rows[3:] + rows[3:4], SCHEMA)
    )
    proofs = {row[0]: proof for row, _, proof in merkle_tree(rows)[1]}
    roots = [
        compute_root_from_proof(leaf_of(row), proofs[row[0]]) for row in corrupted[:2]
    ]
    failed_df = result_df.filter("NOT verified").select("doc_id", "folded_root")
    assert_same_rows(
        failed_df, zip([row[0] for row in corrupted], [*roots, None], strict=True)
    )
    assert result_df.filter("verified").count() == len(rows) - 2


def test_changes_since_reports_added_removed_and_changed_rows(any_spark):
    unchanged = [*corpus({"de": 3}), (1000, "web", "en", 1, "stays")]
    duplicate, removed, null_key_row = (
        (key, None, "en", None, None) for key in (1001, 1002, None)
    )
    before = [
        *unchanged,
        duplicate,
        duplicate,
        duplicate,
        removed,
        (1003, "a", "en", 1, "x"),
        (1004, "a", None, 1, "x"),
    ]
    after = [
        *unchanged,
        duplicate,
        null_key_row,
        (1003, "a", "en", 1, "X"),
        (1004, "a", "fr", 1, "x"),
    ]
    previous, current = (
        build_manifest(documents(any_spark, r, SCHEMA)) for r in (before, after)
    )
    expected = [(None, "added", 1, 0), (1001, "removed", 0, 2), (1002, "removed", 0, 1)]
    expected += [(1003, "changed", 1, 1), (1004, "changed", 1, 1)]
    assert_same_rows(current.changes_since(previous), expected)


def test_changes_since_accepts_empty_manifest_and_rejects_mismatched_fields(spark):
    empty, single_doc = (
        build_manifest(documents(spark, r, SCHEMA)) for r in ([], corpus({"en": 1}))
    )
    assert to_sorted_rows(single_doc.changes_since(empty)) == [(-40, "added", 1, 0)]
    with pytest.raises(ValueError, match="same fields"):
        single_doc.changes_since(replace(single_doc, fields=("text",)))


def test_empty_table_has_no_root_or_proofs(spark):
    manifest = build_manifest(documents(spark, [], SCHEMA))
    assert manifest.root is None and manifest.prove(manifest.leaves).isEmpty()
    result_df = manifest.verify(documents(spark, corpus({"en": 1}), SCHEMA))
    assert to_sorted_rows(result_df.select("proof", "verified")) == [(None, False)]


def test_saved_manifest_verifies_source_corpus(spark, small_site, tmp_path):
    root = jobs.write_manifest(spark, small_site, str(tmp_path)).details["root"]
    result_df = jobs.verify_documents(spark, small_site, str(tmp_path))
    summary_df = result_df.groupBy("folded_root", "verified").agg(
        count_distinct("doc_id")
    )
    n_docs = spark.read.parquet(f"{small_site}/documents.parquet").count()
    assert to_sorted_rows(summary_df) == [(root, True, n_docs)]
    assert jobs.report_changes(spark, small_site, str(tmp_path)).isEmpty()
