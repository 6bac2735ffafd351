"""Test benchmark contamination detection against a brute-force n-gram scan."""

import random
import re

import pytest

from starweigh.llm import decontamination, jobs, jobs_sql
from starweigh.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.samples import (
    collect_checked,
    run_corpus_sql,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text: str | None, items: list[tuple], width: int) -> tuple:
    ngram_index = {}
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for start in range(max(len(item_words) - width + 1, 1)) if item_words else []:
            ngram_index.setdefault(tuple(item_words[start : start + width]), set()).add(
                item_id
            )
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + size])):
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        bool(matched_positions),
    )


def assert_matches_brute_force(spark, rows, items, width=10):
    docs = with_clashing_columns(
        documents(spark, rows), "n_words", "N_HIT", "phrase", "size"
    )
    benchmark = with_clashing_columns(documents(spark, items, ITEMS_SCHEMA), "doc_id")
    actual = collect_checked(find_contamination(docs, benchmark, window_words=width))
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    expected = [
        (doc_id, *brute_force_overlap(text, items, width)) for doc_id, text in rows
    ]
    assert_same_rows([[row[name] for name in columns] for row in actual], expected)
    return expected


def test_handles_edge_case_documents_and_items(any_spark):
    passage = generate_text(77, 25).split()
    items = [
        (1, " ".join(passage)),
        (10, " ".join(passage[5:20])),
        (2, "Only, four WORDS here!"),
        (2, "solitary"),
        (3, "two words"),
        (3, "two words"),
        (None, generate_text(906, 12)),
        (4, None),
        (5, "?!"),
        (6, "àé"),
        (7, " ".join(generate_text(903, 60_000).split()[-10:])),
    ]
    rows = [
        (
            1,
            f"{generate_text(1, 30)} {'--'.join(passage).replace('a', 'A')}\n{generate_text(2, 30)}",
        ),
        (2, " ".join(passage[:9])),
        (3, " ".join(passage[:10])),
        (4, " ".join(reversed(passage))),
        (5, "only four words, here: two_words; Solitary"),
        (6, "words two solitary2 only four words"),
    ]
    expected = assert_matches_brute_force(any_spark, rows + edge_case_rows(), items)
    assert [doc_id for doc_id, *_, contaminated in expected if contaminated] == [
        1,
        3,
        5,
        903,
        906,
        906,
    ]


@pytest.mark.parametrize("width", [2, 6])
def test_finds_overlapping_matches_with_small_vocabulary(spark, width):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(80)]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(4, 9))))
        for item_id in range(6)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), items, width)


def test_handles_empty_corpus_or_benchmark(spark):
    assert_matches_brute_force(spark, [], [(1, "some words")])
    assert_matches_brute_force(spark, [(1, "some words")], [])


def test_selects_candidates_by_rarest_shingle_without_python_udfs(spark, monkeypatch):
    candidates = []
    plans = []
    original_store = decontamination.store

    def spy_store(df):
        plans.append(get_physical_plan(df))
        stored_df = original_store(df)
        candidates.extend(stored_df.collect() if "places" in stored_df.columns else [])
        return stored_df

    monkeypatch.setattr(decontamination, "store", spy_store)
    common = "one of the " * 3
    rows = [(doc_id, common * 9) for doc_id in range(50)] + [(50, f"{common} rarest")]
    docs = with_clashing_columns(documents(spark, rows), "contaminated")
    clean_df = drop_contaminated(
        docs, documents(spark, [(1, f"{common} rarest")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs.columns and len(collect_checked(clean_df)) == 50
    assert [candidate.id for candidate in candidates] == [50]
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_physical_plan(clean_df)])
    )


def test_verification_join_does_not_fan_out_on_shared_ngrams(spark, monkeypatch):
    row_counts = []
    original_lookup = decontamination.lookup

    def spy_lookup(df, lookup_df, on):
        joined = original_lookup(df, lookup_df, on=on)
        row_counts.append(joined.count() if "id" in df.columns else 0)
        return joined

    monkeypatch.setattr(decontamination, "lookup", spy_lookup)
    prompt = generate_text(1, 10)
    docs = documents(spark, [(doc_id, f"{doc_id} {prompt}") for doc_id in range(200)])
    items = documents(
        spark,
        [(item_id, f"{prompt} q{item_id}") for item_id in range(500)],
        ITEMS_SCHEMA,
    )
    actual = find_contamination(docs, items).select("n_hit", "item_ids").distinct()
    assert_same_rows(actual, [(10, list(range(500)))])
    assert max(row_counts) <= 200 * 8


def test_job_matches_reference_sql(spark, small_site):
    expected = run_corpus_sql(jobs_sql.CONTAMINATION_REPORT, small_site)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.report_contamination(spark, small_site), expected)
