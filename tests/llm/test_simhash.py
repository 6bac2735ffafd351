"""Tests for SimHash fingerprints and near-duplicate groups, using an all-pairs reference."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from starweigh.llm import jobs, simhash
from starweigh.llm.kernels.hamming import compute_fingerprints
from tests.compare import assert_same_rows
from tests.llm.samples import (
    collect_checked,
    documents,
    components_by_node,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def reference_fingerprint(text: str | None, width: int = 3) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def near_duplicate_groups(fingerprints: list[int], radius: int) -> list[frozenset[int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return components_by_node(len(fingerprints), edges)


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    component_ids = [
        min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        for group in near_duplicate_groups(fingerprints, 2)
    ]
    return [
        (row[0], *fields)
        for row, *fields in zip(rows, fingerprints, component_ids, strict=True)
    ]


@pytest.fixture(scope="module")
def near_copies() -> list[tuple]:
    original = generate_text(1, 1500)
    edited = [
        (doc_id, f"{original} {generate_text(doc_id, doc_id // 4)}")
        for doc_id in range(30)
    ]
    return edge_case_rows() + edited + [(50, original.upper()), (None, original)]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abAÉ \t\n\x0b \x1f"), max_size=6), st.integers(1, 5)
)
def test_fingerprints_match_reference_implementation(texts, width):
    actual = compute_fingerprints(pa.array(texts, pa.string()), width, 42).to_pylist()
    assert [fp % 2**64 for fp in actual] == [
        reference_fingerprint(text, width) for text in texts
    ]


@pytest.mark.parametrize(
    ("radius", "n_segments", "tile_size"),
    [(0, 1, 64), (2, 1, 8), (2, 3, 4), (2, 16, 2), (3, 5, 4)],
)
def test_tile_pruning_preserves_connected_components(
    spark, monkeypatch, radius, n_segments, tile_size
):
    monkeypatch.setattr(simhash, "_choose_segments", lambda *_: n_segments)
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = [fp - 2**64 * (fp >> 63) for fp in set(fingerprints)]
    df = documents(spark, zip(fingerprints), "fingerprint bigint")
    edges = simhash.build_hamming_edges(df, radius, tile_size).collect()
    actual = components_by_node(
        len(fingerprints),
        [(fingerprints.index(a), fingerprints.index(b)) for a, b in edges],
    )
    assert actual == near_duplicate_groups(fingerprints, radius)


def test_segment_count_grows_with_corpus_size():
    counts = [simhash._choose_segments(10**power, 2, 1024) for power in (3, 6, 9, 11)]
    assert counts == sorted(set(counts)) and counts[0] == 1 and counts[-1] < 16


def test_edge_case_groups_match_all_pairs_reference(any_spark, near_copies):
    docs = with_clashing_columns(
        documents(any_spark, near_copies), "fingerprint", "KEPT"
    )
    rows = collect_checked(simhash.find_near_duplicate_groups(docs, tile_size=2))
    actual = [
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"]) for row in rows
    ]
    assert_same_rows(actual, expected_groups(near_copies))
    assert len({row["fingerprint"] for row in rows if row["component_id"] == 0}) > 1


def test_deduplication_keeps_one_row_per_group(spark, near_copies):
    docs = with_clashing_columns(documents(spark, near_copies), "kept")
    deduplicated_df = simhash.drop_near_duplicates(docs)
    groups = near_duplicate_groups(
        [reference_fingerprint(text) for _, text in near_copies], 2
    )
    expected = expected_groups(near_copies)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        [(row["doc_id"],) for row in collect_checked(deduplicated_df)],
        [(expected[min(group)][2],) for group in set(groups)],
    )


def test_empty_input_produces_empty_output(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_all_pairs_reference(spark, small_site):
    docs = pq.read_table(f"{small_site}/documents.parquet").to_pydict()
    expected = expected_groups(list(zip(docs["doc_id"], docs["text"], strict=True)))
    assert_same_rows(
        jobs.group_near_duplicates(spark, small_site),
        [
            (doc_id, f"{fp:016x}", component_id, doc_id == component_id)
            for doc_id, fp, component_id in expected
        ],
    )
