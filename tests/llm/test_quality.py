"""Tests for the compression-based quality classifier."""

import math

import pyarrow.parquet as pq
import pytest
import zstandard

from starweigh.llm import jobs, quality
from starweigh.llm.quality import fit_classifier
from starweigh.llm.tables import in_fold, read_table
from tests.llm.samples import (
    collect_checked,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return generate_text(seed, 150).upper().replace(" ", "!!! $$$ ")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (doc_id, generate_text(doc_id, 150) if doc_id % 3 else junk(doc_id))
        for doc_id in range(150)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)]
    edge_case_labels = [
        (900, 1),
        (901, 0),
        (904, None),
        (906, 0),
        (906, 1),
        (None, 1),
        (5000, 0),
        (1, 1),
    ]
    docs = with_clashing_columns(
        documents(spark, rows + edge_case_rows()), "quality", "Score"
    )
    return docs, documents(spark, labels + edge_case_labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def classifier(labelled):
    return fit_classifier(*labelled)


def test_classifies_unseen_texts_correctly(spark, classifier):
    rows = [(n, generate_text(n, 150) if n % 2 else junk(n)) for n in range(1000, 1040)]
    scored = classifier.score(documents(spark, rows)).collect()
    assert all(row.predicted == row.doc_id % 2 for row in scored)


def test_scores_match_per_document_compression_reference(labelled, classifier):
    def compressed_size(chunks: list[bytes], dictionary: bytes) -> int:
        options = {"level": 3, "write_content_size": False, "write_dict_id": False}
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return sum(
            len(zstandard.ZstdCompressor(dict_data=zstd_dict, **options).compress(c))
            for c in chunks
        )

    for text, score in classifier.score(labelled[0]).select("text", "score").collect():
        data = (text or "").encode()
        n = 1 + len(data) // 1024
        chunks = [data[len(data) * i // n : len(data) * (i + 1) // n] for i in range(n)]
        good, bad, baseline = (
            compressed_size(chunks, d) for d in (classifier.good, classifier.bad, b"")
        )
        features = (
            1,
            (bad - good) / baseline,
            math.log((len(data) + 9 * n) / baseline),
        )
        logit = sum(
            weight * value
            for weight, value in zip(classifier.weights, features, strict=True)
        )
        assert score == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-9)


def test_edge_case_scores_are_probabilities_that_depend_only_on_text(
    labelled, classifier
):
    rows = collect_checked(classifier.score(labelled[0]))
    assert len(rows) == 150 + len(edge_case_rows())
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    assert len({row["score"] for row in rows if not row["text"]}) == 1


def test_scores_long_text_without_truncation(spark, classifier):
    prefix = generate_text(1, 20_000)
    rows = [(0, prefix), (1, prefix + " ".join(map(junk, range(2000, 3000))))]
    scored = classifier.score(documents(spark, rows)).orderBy("doc_id")
    assert [row.predicted for row in scored.select("predicted").collect()] == [1, 0]


def test_filtering_preserves_input_columns(labelled, classifier):
    filtered_df = classifier.keep_good(labelled[0])
    assert filtered_df.columns == labelled[0].columns
    ids = {
        row["doc_id"] for row in collect_checked(filtered_df) if row["Score"] == "Score"
    }
    assert ids & set(range(150)) == {doc_id for doc_id in range(150) if doc_id % 3}


def test_sampling_respects_row_and_size_limits(spark, labelled):
    docs, labels = labelled
    labels = labels.where("doc_id < 150").distinct()
    assert len(quality._sample_per_class(docs, labels, 10, 10**6)) == 20
    texts = quality._sample_per_class(docs, labels, 100, 6000)["text"].to_pylist()
    assert 8000 < sum(map(len, texts)) <= 12_000


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    docs = documents(spark, [(1, "one"), (2, "two"), (3, None)])
    scored = fit_classifier(docs, documents(spark, labels, LABELS_SCHEMA)).score(docs)
    assert [row.score for row in scored.collect()] == pytest.approx([expected] * 3)


def test_fits_on_minimal_and_empty_training_sets(spark):
    labels = documents(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "a"), (2, "b")])
    assert all(
        0 <= row.score <= 1
        for row in fit_classifier(docs, labels).score(docs).collect()
    )
    assert fit_classifier(empty_df, labels).score(empty_df).collect() == []


def test_held_out_documents_are_scored_accurately(spark, medium_site):
    labels = pq.read_table(f"{medium_site}/labels.parquet").to_pandas()
    scored = (
        jobs.score_quality(spark, medium_site)
        .toPandas()
        .merge(labels)
        .query("held_out")
    )
    assert (scored.predicted == scored.quality).mean() > 0.95
    assert ((scored.score - scored.quality) ** 2).mean() < 0.04


def test_held_out_labels_do_not_leak_into_training(spark, small_site, tmp_path):
    labels, docs = (
        read_table(spark, small_site, name) for name in ("labels", "documents")
    )
    flipped = labels.quality.bitwiseXOR(in_fold(*jobs.QUALITY_HOLD_OUT).cast("int"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    classifiers = (
        jobs.fit_quality_classifier(docs, folder) for folder in (small_site, tmp_path)
    )
    assert len(set(classifiers)) == 1
