"""Tests for tokenization, Karmarkar-Karp differencing and sequence packing."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from starweigh.llm import jobs, packing
from starweigh.llm.kernels import token_ids
from starweigh.llm.kernels.differencing import pack_windows, partition
from tests.compare import assert_same_rows
from tests.llm.samples import (
    collect_checked,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"
SPELLED_OUT = (
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "J\u030c",
    "The",
    " Straße",
    ",",
    "?!",
    "</w>",
)


@pytest.fixture(scope="module")
def definition() -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def assert_gapless(chunks: list[dict], capacity: int) -> list[int]:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_differencing_matches_textbook_partitions():
    assert [total for total, _ in partition([8, 7, 6, 5, 4], 2)] == [16, 14]
    assert [total for total, _ in partition([8, 7, 6, 5, 4], 3)] == [11, 11, 8]


@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=40), st.integers(1, 7))
def test_differencing_matches_dense_reference_implementation(sizes, n_subsets):
    partials = {item: [size] + [0] * (n_subsets - 1) for item, size in enumerate(sizes)}
    while len(partials) > 1:
        first, second, *_ = sorted(
            partials, key=lambda i: (partials[i][-1] - partials[i][0], i)
        )
        paired_totals = zip(
            partials[first], reversed(partials.pop(second)), strict=True
        )
        partials[first] = sorted(map(sum, paired_totals), reverse=True)
    (totals,) = partials.values()
    assert [total for total, _ in partition(sizes, n_subsets)] == list(
        filter(None, totals)
    )


def test_window_count_increases_when_capacity_is_exceeded():
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3
    with pytest.raises(ValueError, match="must be cut"):
        pack_windows([17], 16)


@given(st.lists(st.integers(0, 50), max_size=60))
def test_packs_each_item_once_within_window_capacity(sizes):
    windows = pack_windows(sizes, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(
        window and sum(sizes[item] for item in window) <= 50 for window in windows
    )


def test_per_word_encoding_matches_full_text_encoding(definition, encode, monkeypatch):
    monkeypatch.setattr(token_ids, "_MAX_REMEMBERED", 200)
    encoder = token_ids.Encoder(definition)
    edge_case_texts = st.lists(st.sampled_from([*" \n ́eΣİ's1.", *SPELLED_OUT])).map(
        "".join
    )

    @settings(deadline=None, max_examples=1000)
    @given(st.lists(st.none() | st.text() | edge_case_texts, max_size=5), st.booleans())
    @example([" ".join(f"A{chr(code)}. {chr(code)}b," for code in range(0x500))], True)
    def assert_encodings_match(texts, by_word):
        batches = encoder.encode(pa.array(texts, pa.string()), 2, by_word)
        actual = [ids for batch in batches for ids in batch.to_pylist()]
        assert actual == [encode(text).tobytes() for text in texts]

    assert_encodings_match()


def test_sequences_contain_each_token_of_edge_case_documents_once(
    spark, definition, encode
):
    rows = edge_case_rows() + [(i, generate_text(i, 7 * i)) for i in range(40)]
    docs = with_clashing_columns(documents(spark, rows), "token_ids", "start", "length")
    chunks = packing.chunk_documents(
        packing.tokenize(docs, definition, by_word=True), 512
    )
    packed = packing.pack_chunks(
        with_clashing_columns(chunks, "Offset"), 512, group_size=100
    )
    packed_rows = collect_checked(packed)
    assert_gapless(packed_rows, 512)

    sequences = {
        row.sequence_id: row
        for row in packing.build_sequences(packed, 512, pad_id=7).collect()
    }
    for sequence in sequences.values():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 512 - sequence.n_tokens
        assert (
            np.frombuffer(sequence.token_ids, "<u4")[sequence.n_tokens :].tolist()
            == [7] * padding
        )
    actual = Counter(
        (
            chunk["doc_id"],
            chunk["start"],
            bytes(ids[4 * chunk["offset"] :][: 4 * chunk["length"]]),
        )
        for chunk in packed_rows
        for ids in [sequences[chunk["sequence_id"]].token_ids]
    )
    assert actual == Counter(
        (doc_id, start, ids[start : start + 512].tobytes())
        for doc_id, text in rows
        for ids in [encode(text)]
        for start in range(0, len(ids), 512)
    )


@pytest.mark.parametrize("n_others", [0, 400])
def test_splits_equal_length_documents_over_half_capacity_to_reduce_padding(
    spark, n_others
):
    lengths = [270] * 200 + [1 + i % 60 for i in range(n_others)] + [512, 1024, 1300]
    rows = [
        (i, np.arange(i, i + n, dtype="<u4").tobytes()) for i, n in enumerate(lengths)
    ]
    tokenized = documents(spark, rows, "doc_id bigint, token_ids binary")
    baseline = (
        packing.pack_chunks(packing.chunk_documents(tokenized, 512), 512)
        .toArrow()
        .to_pylist()
    )
    chunks = (
        packing.chunk_and_pack(tokenized, 512).toArrow().sort_by("start").to_pylist()
    )
    assert np.mean(assert_gapless(baseline, 512)) < 0.7 * 512
    assert np.mean(assert_gapless(chunks, 512)) > 0.95 * 512
    reconstructed = defaultdict(bytes)
    for chunk in chunks:
        assert 4 * chunk["start"] == len(reconstructed[chunk["doc_id"]])
        assert 4 * chunk["length"] == len(chunk["token_ids"]) > 0
        assert chunk["ids_crc32"] == zlib.crc32(chunk["token_ids"])
        reconstructed[chunk["doc_id"]] += chunk["token_ids"]
    assert reconstructed == dict(rows)


def test_rechunking_does_not_recompute_documents(spark):
    n_computed = spark.sparkContext.accumulator(0)

    @arrow_udf("binary")
    def fake_tokenize(doc_ids: pa.Array) -> pa.Array:
        n_computed.add(len(doc_ids))
        return pa.array([bytes(4 * 270)] * len(doc_ids))

    tokenized = spark.range(300).select(
        col("id").alias("doc_id"), fake_tokenize("id").alias("token_ids")
    )
    chunks = packing.chunk_and_pack(tokenized, 512, keep_ids=False).collect()
    assert len(chunks) > 300 == n_computed.value
    assert all(
        chunk.ids_crc32 == zlib.crc32(bytes(4 * chunk.length)) for chunk in chunks
    )


def test_chunking_params_avoid_splitting_mixed_lengths_and_enlarge_groups_for_short_documents():
    mixed_lengths = (
        np.random.default_rng(0).lognormal(6.3, 1, 50_000).astype(int) % 4096 + 1
    )
    assert packing.choose_chunking_params(
        np.bincount(mixed_lengths, minlength=4097), 0.04
    ) == (4096, 1000)
    assert packing.choose_chunking_params(
        np.bincount([32] * 50_000, minlength=4097), 0.04
    ) == (4096, 8192)


def test_packing_is_independent_of_input_partitioning(spark):
    chunks = documents(spark, [(i, 0, 1 + i % 7) for i in range(300)], PIECES_SCHEMA)
    assert_same_rows(
        packing.pack_chunks(chunks, 16, 100),
        packing.pack_chunks(chunks.repartition(7), 16, 100),
    )


def test_duplicate_chunks_are_spread_across_groups(spark):
    packed = packing.pack_chunks(
        documents(spark, [(None, 0, 1)] * 500, PIECES_SCHEMA), 4096, group_size=20
    )
    sequence_lengths = assert_gapless(packed.toArrow().to_pylist(), 4096)
    assert sum(sequence_lengths) == 500 and max(sequence_lengths) < 80


def test_empty_input_produces_no_sequences(spark, definition):
    tokenized = packing.tokenize(documents(spark, []), definition)
    assert (
        packing.build_sequences(
            packing.pack_chunks(packing.chunk_documents(tokenized))
        ).collect()
        == []
    )
    assert packing.chunk_and_pack(tokenized).collect() == []


def test_job_packs_efficiently_with_valid_checksums(spark, medium_site, encode):
    chunks = jobs.pack_documents(spark, medium_site).toArrow().to_pylist()
    docs = pq.read_table(f"{medium_site}/documents.parquet").to_pylist()
    tokens_by_doc = {doc["doc_id"]: encode(doc["text"]) for doc in docs}
    for chunk in chunks:
        assert chunk["doc_tokens"] == len(tokens_by_doc[chunk["doc_id"]])
        chunk_tokens = tokens_by_doc[chunk["doc_id"]][chunk["start"] :][
            : chunk["length"]
        ]
        assert chunk["ids_crc32"] == zlib.crc32(chunk_tokens.tobytes())
    sequence_lengths = assert_gapless(chunks, 4096)
    assert (
        sum(sequence_lengths)
        == sum(map(len, tokens_by_doc.values()))
        > 0.98 * 4096 * len(sequence_lengths)
    )
