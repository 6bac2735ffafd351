"""Tests for suffix sorting and substring deduplication, checked against a brute-force reference."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starweigh.llm import jobs
from starweigh.llm.kernels.deep_shallow import suffix_array
from starweigh.llm.kernels.repeats import RepeatFinder
from starweigh.llm.substring_dedup import find_repeats, remove_repeats
from tests.compare import assert_same_rows
from tests.llm.samples import (
    collect_checked,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def removed_masks(texts: list[bytes], width: int) -> list[bytearray]:
    seen, masks = set(), []
    for text in texts:
        masks.append(bytearray(len(text)))
        for start in range(len(text) - width + 1):
            if (window := text[start : start + width]) in seen:
                masks[-1][start : start + width] = b"\1" * width
            seen.add(window)
    return masks


def expected_removals(rows: list[tuple], width: int = 100) -> list[tuple]:
    """Return the expected (doc_id, removed spans, retained bytes) for each row."""
    distinct = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    texts = [(text or "").encode() for _, text in distinct]
    results = {
        row: (
            [run.span() for run in re.finditer(b"\1+", mask)],
            (
                None
                if row[1] is None
                else bytes(b for b, removed in zip(text, mask) if not removed)
            ),
        )
        for row, text, mask in zip(
            distinct, texts, removed_masks(texts, width), strict=True
        )
    }
    return [(row[0], *results[row]) for row in rows]


def assert_matches_brute_force(
    spark, rows: list[tuple], width: int = 100, **options
) -> list[dict]:
    docs = with_clashing_columns(
        documents(spark, rows), "spans", "anchor", "N_Removed", "shared"
    )
    result_rows = collect_checked(find_repeats(docs, min_bytes=width, **options))
    actual = [
        (
            row["doc_id"],
            [tuple(span.values()) for span in row["spans"]],
            row["kept_bytes"],
        )
        for row in result_rows
    ]
    assert_same_rows(actual, expected_removals(rows, width))
    return result_rows


@settings(deadline=None)
@given(st.data(), st.sampled_from([0, 7, 14, 1000]))
def test_deep_shallow_sorting_orders_suffixes(data, shallow_depth):
    parts = st.sampled_from([b"\0", b"\xff", b"a", b"ab", b"a" * 20, b"\0" * 9])
    text = b"".join(data.draw(st.lists(parts, max_size=25)))
    bounds = st.tuples(*[st.integers(0, len(text))] * 2).map(sorted)
    spans = [(start, len(text)) for start in range(len(text))] + data.draw(
        st.lists(bounds)
    )
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    buckets = starts % data.draw(st.integers(1, 3))
    content = np.frombuffer(text, np.uint8)
    order, lcp = suffix_array(content, starts, ends, buckets, shallow_depth)
    suffixes = [bytes([buckets[i]]) + text[starts[i] : ends[i]] for i in order]
    assert sorted(order) == list(range(len(spans))) and suffixes == sorted(suffixes)
    adjacent_pairs = zip([b"", *suffixes], suffixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) - 1 for pair in adjacent_pairs
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", max_size=70), max_size=6), st.integers(1, 20), st.booleans()
)
def test_repeat_finder_matches_brute_force_across_batches(texts, width, all_hot):
    finder = RepeatFinder(width, max(1, width // 3))
    emitted = []
    for doc_id, text in reversed(list(enumerate(texts))):
        block = pa.record_batch({"id": [doc_id], "tie": [0], "text": [text]})
        (anchor_batch,) = finder.list_anchors([block])
        anchors = [item["anchor"] for item in anchor_batch["anchors"][0].as_py()]
        for name, values in (("shared", anchors), ("hot", anchors * all_hot)):
            block = block.append_column(name, pa.array([values], pa.list_(pa.int64())))
        emitted += finder.send_pieces([block])
    sorted_batches = (
        pa.Table.from_batches(emitted).sort_by("anchor").to_batches(5)
        if emitted
        else []
    )
    masks = [bytearray(len(text)) for text in texts]
    for batch in finder.find_spans(sorted_batches):
        for span in batch.to_pylist():
            masks[span["id"]][span["start"] : span["end"]] = b"\1" * (
                span["end"] - span["start"]
            )
    assert masks == removed_masks([text.encode() for text in texts], width)


def test_edge_cases_match_brute_force(any_spark):
    passage = generate_text(5, 80)
    random_text = "".join(random.Random(0).choices("abcdefgh", k=400))
    rows = [
        (7, f"{generate_text(1, 30)} {passage} {generate_text(2, 30)}"),
        (3, f"é{passage}é"),
        (4, f"ĩ{passage}è"),
        (5, passage),
        (None, passage),
        (10, random_text),
        (11, f"<{random_text[:99]}>{random_text[200:300]}<"),
        (12, random_text[:60]),
        (13, random_text[60:130]),
        (14, "z" * 5000),
        (15, "tick tock " * 300),
        (2000, generate_text(903, 60_000)[-300:]),
    ]
    by_id = {
        row["doc_id"]: row
        for row in assert_matches_brute_force(any_spark, rows + edge_case_rows())
    }
    assert [by_id[n]["n_removed"] for n in (3, 11, 12, 13, 14, 906)] == [
        0,
        100,
        0,
        0,
        4999,
        0,
    ]
    assert (by_id[4]["kept_bytes"], by_id[4]["kept_text"]) == (b"\xc4\xa8", "")


def test_handles_skew_from_common_phrase_and_large_duplicate_group(spark):
    phrase = generate_text(8, 16)
    duplicate_text = generate_text(9, 60)
    rows = [
        (n, f"{generate_text(n % 40, 12)} {phrase} {generate_text(n, 25)}")
        for n in range(300)
    ]
    assert_matches_brute_force(
        spark, rows + [(n, duplicate_text) for n in range(300, 500)], hot_anchor=20
    )


def test_remove_repeats_drops_only_fully_duplicated_rows(spark):
    passage = generate_text(5, 80)
    rows = [(1, passage), (2, passage), (3, f"[{passage}]"), (4, ""), (5, None)]
    docs = with_clashing_columns(documents(spark, rows), "spans")
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    texts = {row["doc_id"]: row["text"] for row in collect_checked(deduplicated_df)}
    assert texts == {1: passage, 3: "[]", 4: "", 5: None}


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, "short")]])
def test_handles_empty_input_and_texts_below_min_length(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_job_matches_brute_force(spark, medium_site):
    docs = pq.read_table(f"{medium_site}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in expected_removals(
            list(zip(docs["doc_id"], docs["text"]))
        )
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert_same_rows(jobs.report_repeats(spark, medium_site), expected)
