"""Tests for the sharded Katz backoff model against a dictionary-based reference implementation."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest

from starweigh.llm import jobs, katz
from starweigh.llm.katz import KatzModel, fit_katz, good_turing_discounts
from starweigh.llm.kernels.ngrams import ShardRouter
from starweigh.storage.versions import VersionedFolder
from tests.compare import assert_same_rows
from tests.llm.samples import (
    collect_checked,
    documents,
    edge_case_rows,
    with_clashing_columns,
)

END, UNKNOWN = b"", b"never seen"
RESULT_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    tokens = [END] * (order - 1) + words + [END]
    return [tuple(tokens[start : start + order]) for start in range(len(words) + 1)]


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for *history, word in extract_ngrams(text, order):
                for start in range(order):
                    self.followers[tuple(history[start:])][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for history, counts in self.followers.items():
            counts_of_counts[len(history)].update(counts.values())
        self.shares = [
            dict(enumerate(good_turing_discounts(histogram), 1))
            for histogram in counts_of_counts
        ]
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def seen(self, history: tuple) -> dict[bytes, float]:
        counts = self.followers[history]
        discounted = {
            word: n * self.shares[len(history)].get(n, 1) for word, n in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: n / total for word, n in discounted.items()}

    def backoff(self, history: tuple) -> float:
        lower_order_mass = math.fsum(
            self.probability(history[1:], word) for word in self.seen(history)
        )
        return (1 - math.fsum(self.seen(history).values())) / (
            1 - lower_order_mass if history else 1
        )

    def probability(self, history: tuple, word: bytes) -> float:
        if word in self.seen(history):
            return self.seen(history)[word]
        return self.backoff(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def results(self, rows: list[tuple]) -> list[tuple]:
        unigrams = self.followers[()]
        total = unigrams.total() + len(unigrams) + 1
        return [
            (
                doc_id,
                len(ngrams := extract_ngrams(text, self.order)),
                sum(ngram[-1] in unigrams for ngram in ngrams),
                math.fsum(
                    math.log10((unigrams[ngram[-1]] + 1) / total) for ngram in ngrams
                ),
                math.fsum(
                    math.log10(self.probability(ngram[:-1], ngram[-1]))
                    for ngram in ngrams
                ),
            )
            for doc_id, text in rows
        ]


def chained_text(seed: int) -> str:
    """Generate Markov chain text in which each word strongly predicts the next."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(rng.randint(5, 60)):
        word_ids.append(
            word_ids[-1] + 1 if rng.random() < 0.6 else int(rng.paretovariate(0.5))
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def test_discounts_match_good_turing_formula():
    counts_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 45}
    discounts = good_turing_discounts(counts_of_counts)
    assert discounts[0] == pytest.approx((0.6 - 0.27) / (1 - 0.27))
    reserved_mass = sum(
        counts_of_counts[r] * r * (1 - discount)
        for r, discount in enumerate(discounts, 1)
    )
    assert len(discounts) == 5 and reserved_mass == pytest.approx(counts_of_counts[1])
    assert len(good_turing_discounts({**counts_of_counts, 6: 55})) == 4
    assert good_turing_discounts({1: 3}) == good_turing_discounts({}) == [0.5]


def test_smooths_irregular_counts_of_counts():
    # Averaged over the gaps between counts, these frequencies follow 1800 / count ** 2.
    discounts = good_turing_discounts({2: 900, 4: 225, 6: 100})
    assert discounts == pytest.approx(
        [(r / (r + 1) - 1 / 6) / (1 - 1 / 6) for r in range(1, 6)]
    )
    for counts_of_counts in ({1: 5, 2: 90}, {1: 10**9, 2: 1}, {1000: 50, 1001: 1}):
        assert all(
            0 < discount < 1 for discount in good_turing_discounts(counts_of_counts)
        )


def test_mostly_duplicated_corpus_gets_full_set_of_discounts(spark):
    rows = [(n, chained_text(n % 100)) for n in range(190)]
    docs = documents(spark, rows)
    reference = ReferenceKatzModel([text for _, text in rows], 2)
    model = fit_katz(docs)
    assert all(
        len(discounts) == 5 and max(discounts) < 1 for discounts in model.discounts
    )
    assert_same_rows(model.score(docs).select(*RESULT_COLUMNS), reference.results(rows))


@pytest.mark.parametrize(("order", "frequent_words"), [(2, 30), (3, 30), (2, 0)])
def test_scores_match_normalised_reference_model(spark, order, frequent_words):
    training = (
        edge_case_rows()
        + [(n, chained_text(n)) for n in range(200)]
        + [(7, "to and fro " * 9)]
    )
    rows = (
        training
        + [(n, chained_text(n)) for n in range(200, 260)]
        + [(8, "to fro zzz zzz")]
    )
    reference = ReferenceKatzModel([text for _, text in training], order)
    for history in [
        (),
        (b"w1",),
        (b"to",),
        (END,),
        (UNKNOWN,),
        (b"w1", b"w2"),
        (END, END),
    ]:
        vocabulary = [*reference.followers[()], UNKNOWN]
        probabilities = (
            reference.probability(history[: order - 1], word) for word in vocabulary
        )
        assert math.fsum(probabilities) == pytest.approx(1, abs=1e-12)

    train_df, eval_df = (
        with_clashing_columns(documents(spark, dataset), "word", "count", "Score")
        for dataset in (training, rows)
    )
    model = fit_katz(
        train_df, order=order, shard_tokens=4000, frequent_words=frequent_words
    )
    actual = [
        [row[name] for name in RESULT_COLUMNS]
        for row in collect_checked(model.score(eval_df))
    ]
    assert_same_rows(actual, reference.results(rows))


def test_skewed_bigram_is_spread_across_tasks(any_spark):
    rows = [(n, "ha " * 60 + chained_text(n)) for n in range(60)]
    docs = documents(any_spark, rows)
    model = fit_katz(docs, shard_tokens=300, frequent_words=20)
    assert max(n_replicas for _, n_replicas in model.lanes) > 5
    expected = ReferenceKatzModel([text for _, text in rows], 2).results(rows)
    assert_same_rows(model.score(docs).select(*RESULT_COLUMNS), expected)


def test_multi_stage_routing_preserves_scores(spark, monkeypatch):
    monkeypatch.setattr(katz, "_FAN_OUT", 3)
    rows = [(n, "ha " * 30 + chained_text(n)) for n in range(60)]
    model = fit_katz(documents(spark, rows), shard_tokens=200, frequent_words=20)
    assert model.n_shards > 9 and model.lanes
    expected = ReferenceKatzModel([text for _, text in rows], 2).results(rows)
    assert_same_rows(
        model.score(documents(spark, rows)).select(*RESULT_COLUMNS), expected
    )


@pytest.mark.parametrize("n_shards", [1, 1024, 1025, 1024**2, 20_000_000])
def test_router_fan_out_is_bounded_for_any_shard_count(n_shards):
    strides = np.array([n_shards, *ShardRouter(0, None, n_shards, 1024).strides])
    assert strides[-1] == 1 and max(strides[:-1] / strides[1:]) <= 1024


def test_saved_model_scores_unseen_text_higher_than_reversed_text(spark, tmp_path):
    fitted = fit_katz(documents(spark, [(n, chained_text(n)) for n in range(400)]))
    model = KatzModel.load(fitted.save(VersionedFolder(spark, str(tmp_path))))
    text = " ".join(map(chained_text, range(400, 420)))
    docs = documents(spark, [(0, text), (1, " ".join(reversed(text.split())))])
    original_row, reversed_row = model.score(docs).orderBy("doc_id").collect()
    assert (
        original_row.score
        > original_row.base_score
        == pytest.approx(reversed_row.base_score)
    )
    assert reversed_row.score < reversed_row.base_score


@pytest.mark.parametrize("training", [[], [(1, "a a"), (2, "a a")]])
def test_scores_are_finite_with_empty_or_tiny_training_set(spark, training):
    model = fit_katz(documents(spark, training))
    rows = [(1, "a b a"), (2, None)]
    expected = ReferenceKatzModel([text for _, text in training], 2).results(rows)
    assert_same_rows(
        model.score(documents(spark, rows)).select(*RESULT_COLUMNS), expected
    )
    assert model.score(documents(spark, [])).collect() == []


def test_job_holds_out_one_seventh_of_documents(spark, small_site):
    docs = pq.read_table(f"{small_site}/documents.parquet").to_pydict()
    rows = list(zip(docs["doc_id"], docs["text"], strict=True))
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id not in held_out], 2
    )
    expected = [
        (
            doc_id,
            doc_id in held_out,
            n_tokens,
            n_known,
            reference.followers[()].total(),
            *scores,
        )
        for doc_id, n_tokens, n_known, *scores in reference.results(rows)
    ]
    assert_same_rows(jobs.score_likelihood(spark, small_site), expected)
