"""Tests that a synthetic document of over 50 MB is processed without truncation."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from starweigh.llm import jobs, merkle, simhash, spelling
from starweigh.llm.decontamination import find_contamination
from starweigh.llm.html_extraction import extract_main_text
from starweigh.llm.katz import fit_katz
from starweigh.llm.licenses import scan_licenses
from starweigh.llm.phrase_dedup import find_recurring_spans
from starweigh.llm.substring_dedup import find_repeats
from starweigh.llm.tables import read_table

N_NUMBERS = 2_500_000
PASSAGE = " ".join(f"passage{number}" for number in range(40))


@pytest.fixture(scope="module")
def text() -> str:
    numbers = " ".join(f"{number:020}" for number in range(N_NUMBERS))
    return f"{PASSAGE} {numbers} {PASSAGE}"


def stored(spark, output_dir, text: str):
    path = str(output_dir / "documents.parquet")
    pq.write_table(pa.table({"doc_id": [1], "lang": ["en"], "text": [text]}), path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def docs(spark, text, tmp_path_factory):
    return stored(spark, tmp_path_factory.mktemp("huge"), text)


def test_phrase_dedup_finds_passage_at_both_ends(docs):
    actual = find_recurring_spans(docs).select("n_words", "n_removed").first()
    assert tuple(actual) == (N_NUMBERS + 80, 80)


def test_merkle_leaf_hashes_full_text(docs, text):
    expected = hashlib.sha256(f"{len(text)}:{text}".encode()).hexdigest()
    assert merkle.build_manifest(docs, fields=["text"]).root == expected


def test_counts_words_at_both_ends(docs):
    assert spelling.count_words(spelling.extract_words(docs)).collect() == [
        ("passage", 80)
    ]


def test_simhash_includes_every_shingle(docs, text):
    words = text.encode().split()
    shingles = map(b" ".join, zip(words, words[1:], words[2:]))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles), np.uint64
    )
    expected_bits = [
        2 * np.count_nonzero(hashes >> bit & 1) > len(hashes) for bit in range(64)
    ]
    actual = docs.select(simhash.fingerprint("text")).first()[0]
    assert [actual >> bit & 1 for bit in range(64)] == expected_bits


def test_shard_size_includes_all_bytes(spark, text, tmp_path):
    stored(spark, tmp_path, text)
    assert jobs.assign_shards(spark, str(tmp_path)).first()["size"] == len(text) + 16


def test_quality_score_is_a_probability(spark, docs, small_site):
    classifier = jobs.fit_quality_classifier(
        read_table(spark, small_site, "documents"), small_site
    )
    assert 0 <= classifier.score(docs).select("score").first()[0] <= 1


def test_packs_every_token(spark, text, tmp_path):
    n_repeats = len(text) // len(PASSAGE)
    stored(spark, tmp_path, f"{PASSAGE} " * n_repeats)
    tokenizer = Tokenizer.from_str(jobs.tokenizer_definition())
    n_tokens = n_repeats * len(tokenizer.encode(PASSAGE, add_special_tokens=False)) + 1
    chunks = jobs.pack_documents(spark, str(tmp_path))
    actual = chunks.selectExpr(
        "sum(length)", "max(start + length)", "max(offset + length) <= 4096"
    )
    assert tuple(actual.first()) == (n_tokens, n_tokens, True)


def test_extracts_full_article(docs, text):
    html_expr = "concat('<nav>Home</nav><article><p>', text, '</p></article>') AS html"
    pages = docs.selectExpr(
        "doc_id AS page_id", "'https://example.org/a' AS url", html_expr
    )
    actual = extract_main_text(pages).selectExpr("sha2(text, 256)").first()[0]
    assert actual == hashlib.sha256(text.encode()).hexdigest()


def test_detects_benchmark_contamination_at_both_ends(spark, docs):
    benchmark = spark.range(1).selectExpr("id AS item_id", f"'{PASSAGE}' AS text")
    actual = find_contamination(docs, benchmark).select("n_words", "n_hit").first()
    assert tuple(actual) == (N_NUMBERS + 80, 80)


def test_substring_dedup_finds_prefix_repeated_at_end(docs, text):
    (span,) = find_repeats(docs).select("spans").first()[0]
    assert tuple(span) == (len(text) - len(PASSAGE), len(text))


def test_katz_model_fits_and_scores_every_word(docs):
    actual = fit_katz(docs).score(docs).select("n_tokens", "n_known").first()
    assert tuple(actual) == (N_NUMBERS + 81, N_NUMBERS + 81)


def test_detects_license_notice_on_last_line(spark, text, tmp_path):
    docs = stored(spark, tmp_path, f"{text}\nSPDX-License-Identifier: MIT")
    assert scan_licenses(docs).select("license").first()[0] == "MIT"
