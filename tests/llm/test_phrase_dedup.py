"""Tests for recurring passage removal, checked against a brute-force count of all word windows."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starweigh.llm import jobs
from starweigh.llm.kernels import phrases
from starweigh.llm.phrase_dedup import (
    find_recurring_spans,
    extract_recurring_passages,
    remove_recurring_passages,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    collect_checked,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: list[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def brute_force(rows: list[tuple], size: int) -> list[tuple]:
    counts = Counter(
        window
        for _, text in set(rows)
        for window in sliding_windows(tokenize(text), size)
    )
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        repeat_starts = (
            i
            for i, window in enumerate(sliding_windows(words, size))
            if counts[window] > 1
        )
        removed = {i for start in repeat_starts for i in range(start, start + size)}
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        results.append((doc_id, len(words), len(removed), kept_text))
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], size: int = 35, **options
) -> list[dict]:
    docs = with_clashing_columns(
        documents(spark, rows), "anchor", "outlines", "Spans", "N_Words"
    )
    result_rows = collect_checked(
        find_recurring_spans(docs, window_words=size, **options)
    )
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            " ".join(tokenize(row["kept_text"])),
        )
        for row in result_rows
    ]
    assert_same_rows(actual, brute_force(rows, size))
    return result_rows


def test_removes_all_occurrences_with_edge_case_rows(any_spark):
    shared, rows = generate_text(1, 60), edge_case_rows()
    rows += [
        (1, f"{generate_text(2, 50)}\n{shared} {generate_text(3, 9)}"),
        (2, shared.replace(" ", "\t \r\n")),
        (3, " ".join(shared.split()[:34])),
        (4, " ".join(shared.split()[20:55])),
        (5, shared.upper()),
        (6, f"{generate_text(4, 40)} between {generate_text(4, 40)}"),
        *((7 + n, f"{word} " * n) for n, word in ((35, "ha"), (36, "ho"), (500, "hi"))),
        (8, "to and fro " * 13),
        (9, " ".join(generate_text(903, 60_000).split()[41_000:41_200])),
        (None, generate_text(904, 40)),
    ]
    by_id = {row["doc_id"]: row for row in assert_matches_brute_force(any_spark, rows)}
    assert (
        by_id[900]["kept_text"] is None
        and by_id[902]["kept_text"] == by_id[902]["text"]
    )
    assert by_id[1]["kept_text"] == f"{generate_text(2, 50)}\n {generate_text(3, 9)}"
    (span,) = by_id[1]["spans"]
    assert (span["first_word"], span["end_word"]) == (50, 110)
    assert by_id[1]["text"].encode()[span["start"] : span["end"]] == shared.encode()


@pytest.mark.parametrize(("size", "hot_anchor"), [(1, 1024), (12, 1024), (12, 2)])
def test_handles_tiny_vocabulary_across_many_small_shards(spark, size, hot_anchor):
    rng = random.Random(size)
    texts = (
        "".join(rng.choices(["a ", "b ", "b\n\n"], k=rng.randrange(90)))
        for _ in range(60)
    )
    assert_matches_brute_force(
        spark, list(enumerate(texts)), size, hot_anchor=hot_anchor, shard_words=100
    )


def test_handles_skew_from_duplicates_near_duplicates_and_shared_passages(
    spark_at_scale,
):
    words = generate_text(5, 120).split()
    rows = [(n, generate_text(6, 80)) for n in range(100)]
    rows += [
        (100 + n, " ".join([*words[:n], f"edit{n // 2}", *words[n + 1 :]]))
        for n in range(90)
    ]
    rows += [
        (
            200 + n,
            f"{generate_text(n // 2, 30)} {generate_text(7, 20)} {generate_text(-n, 9)}",
        )
        for n in range(100)
    ]
    assert_matches_brute_force(spark_at_scale, rows, hot_anchor=8)


def test_handles_empty_input_and_input_without_repeats(spark):
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, [(1, generate_text(1, 99)), (2, None)])


@settings(deadline=None, max_examples=200)
@given(st.text("ab é\n", max_size=300), st.integers(1, 9), st.integers(4, 64))
def test_segments_cover_each_window_once_for_any_block_size(text, size, block_bytes):
    batch = pa.record_batch({"id": [1], "tie": [0], "text": [text]})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(phrases, "_BLOCK_BYTES", block_bytes)
        output_batches = list(
            phrases.WindowMatcher(size, 1 + size // 4).outline([batch])
        )
    windows, anchors = [], {}
    for row in pa.Table.from_batches(output_batches).to_pylist():
        assert row["first_word"] == len(windows)
        segment = text.encode()[row["start"] :][: row["size"]].decode()
        for window in sliding_windows(tokenize(segment), size):
            assert anchors.setdefault(window, row["anchor"]) == row["anchor"]
            windows.append(window)
    assert windows == sliding_windows(tokenize(text), size)


def test_automaton_matches_whole_words_within_document_boundaries():
    automaton = phrases.PassageAutomaton(pa.array(["a b", "b\nc d", "b"]))
    matches = automaton.find(pa.array(["x a", "b c  d", "ab", "a b"]))
    assert sorted(zip(*matches)) == [(1, 2, 2), (1, 2, 4), (3, 6, 7), (3, 7, 7)]


def test_extracts_recurring_passages_and_drops_fully_duplicated_rows(spark):
    shared = generate_text(1, 50)
    docs = documents(
        spark, [(1, shared), (2, f"{shared} own"), (3, ""), (4, generate_text(2, 50))]
    )
    passages = [text for (text,) in extract_recurring_passages(docs).collect()]
    assert passages and all(
        text in shared and len(text.split()) >= 35 for text in passages
    )
    assert_same_rows(
        remove_recurring_passages(docs),
        [(2, " own"), (3, ""), (4, generate_text(2, 50))],
    )


def test_job_reports_sha256_of_retained_words(spark, medium_site):
    docs = pq.read_table(f"{medium_site}/documents.parquet").to_pydict()
    results = brute_force(list(zip(docs["doc_id"], docs["text"], strict=True)), 35)
    expected = [
        (*fields, hashlib.sha256(kept_text.encode()).hexdigest())
        for *fields, kept_text in results
    ]
    assert_same_rows(jobs.report_recurring_passages(spark, medium_site), expected)
