"""A word n-gram language model with Good-Turing discounts and backoff (Katz 1987).

    P(w | h) = discounted count(h w) / count(h)     if "h w" was seen,
               backoff(h) * P(w | h without its oldest word)   otherwise.

Each backoff weight normalizes its context's probabilities to sum to 1. The probability mass
discounted from the unigrams is assigned to the unknown word. No word or n-gram is pruned.

The model is stored in shards of bounded size. During scoring, each token is routed to the single
shard that holds all of its backoff n-grams, and the partial sums are aggregated by document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starweigh.llm.frames import KEY, Corpus, get_shuffle_partitions, spread, store
from starweigh.llm.kernels import ngrams
from starweigh.llm.kernels.arrays import split_words, iter_text_blocks
from starweigh.operators.joins import lookup
from starweigh.session import create_small_dataframe
from starweigh.storage.scratch import scratch_scope
from starweigh.storage.versions import Version, VersionedFolder

ORDER = 2
# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED = 5
# Good-Turing reduces counts only if the counts of counts decay faster than 1 / count.
_FLATTEST_SLOPE = -1 - 1e-6
SHARD_TOKENS = 2**20
# Maximum number of words that get short ids and are broadcast. They are selected from a sample of
# the texts, which affects how words are stored and routed but not the counts or scores.
FREQUENT_WORDS = 2**19
_LAYOUT_SAMPLE = 1 / 8

# Maximum number of payloads a task emits per block. More shards require multi-stage routing.
_FAN_OUT = 1024
_TABLES = ("words", "frequent", "shards")
_WORD_COUNTS = "word_id bigint, count bigint"
_PARCEL = from_arrow_schema(ngrams.PAYLOAD_SCHEMA)
# Maximum fraction of a shard that a single frequent word may occupy.
_SHARE_OF_SHARD = 1 / 8

Batches = Iterable[pa.RecordBatch]


def good_turing_discounts(counts_of_counts: Mapping[int, int]) -> list[float]:
    """Return the discount ratios (fraction of count retained) for n-grams seen 1, 2, ... times.

    Katz's formula is applied up to the largest count for which all ratios lie in (0, 1]. If the
    counts of counts are too noisy for any cutoff, they are smoothed first. Only when all n-grams
    are equally frequent is no estimate possible; singletons then get a ratio of 0.5.
    """
    n = [counts_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED + 2)]
    for cutoff in range(MAX_DISCOUNTED, 1, -1):
        if (
            all(n[1 : cutoff + 1])
            and (correction := (cutoff + 1) * n[cutoff + 1] / n[1]) < 1
        ):
            turing_ratios = (
                (r + 1) * n[r + 1] / (r * n[r]) for r in range(1, cutoff + 1)
            )
            discounts = [
                (ratio - correction) / (1 - correction) for ratio in turing_ratios
            ]
            if all(0 < discount <= 1 for discount in discounts):
                return discounts
    spectrum = sorted(
        (count, n) for count, n in counts_of_counts.items() if count and n
    )
    return _smoothed_discounts(spectrum) if len(spectrum) > 1 else [0.5]


def _smoothed_discounts(spectrum: Sequence[tuple[int, int]]) -> list[float]:
    """Apply Katz's formula to the Simple Good-Turing power-law fit (Gale and Sampson 1995).

    Each count of counts is averaged over the gap around it, then a line is fitted in log-log space.
    """
    counts, n = np.array(spectrum, dtype=float).T
    edges = np.concatenate([[0], counts, [2 * counts[-1] - counts[-2]]])
    slope, _ = np.polyfit(np.log(counts), np.log(2 * n / (edges[2:] - edges[:-2])), 1)
    exponent = min(float(slope), _FLATTEST_SLOPE) + 1
    correction = (MAX_DISCOUNTED + 1) ** exponent
    turing_ratios = ((1 + 1 / r) ** exponent for r in range(1, MAX_DISCOUNTED + 1))
    return [(ratio - correction) / (1 - correction) for ratio in turing_ratios]


@dataclass(frozen=True)
class KatzModel:
    """The materialized tables and parameters of a fitted Katz backoff model.

    Attributes:
        words: (word_id, count) for every distinct token in the training texts.
        frequent: (word_id, hash, span, count) for the words in the ``Lexicon``.
        shards: Shard payloads containing n-gram counts and backoff weights.
        discounts: Ratios from ``good_turing_discounts`` for each order, starting at 1.
        denominator: The normalizing constant for discounted word counts.
        unknown: The count mass reserved for the unknown word.
        lanes: (shard, copies) for hot shards, whose requests are distributed across replicas.
    """

    words: DataFrame
    frequent: DataFrame
    shards: DataFrame
    n_tokens: int
    n_words: int
    discounts: Sequence[Sequence[float]]
    denominator: int
    unknown: float
    n_shards: int
    lanes: Sequence[Sequence[int]]

    def save(self, folder: VersionedFolder) -> Version:
        """Commit the model as the folder's next version."""
        fields = {name: getattr(self, name) for name in self.__dataclass_fields__}
        return folder.commit({name: fields.pop(name) for name in _TABLES}, **fields)

    @classmethod
    def load(cls, version: Version) -> KatzModel:
        """Load a model from a committed version."""
        return cls(*map(version.read, _TABLES), **version.details)

    @cached_property
    def _lexicon(self) -> Broadcast:
        return _broadcast_lexicon(self.frequent, self.n_shards)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, ``score`` and ``base_score`` to the documents.

        Text is split on ASCII whitespace, A-Z is lowercased, and an EOS token is appended. Null or
        blank text yields only the EOS token. ``n_known`` counts the tokens seen in training.
        ``score`` is the log10 probability of the full text and is always finite. ``base_score`` is
        the baseline log10 probability under a unigram model with add-one smoothing.

        ``doc_id`` is a nullable integer, and duplicate rows each get their score. Long texts are
        not truncated, so memory use grows with text length. Empty input yields an empty DataFrame.
        Other columns are preserved, but those named like an output column are overwritten.
        """
        corpus = Corpus(docs)
        with scratch_scope(docs.sparkSession) as scope:
            totals = scope.keep(
                store(self._add_up(store(self._ask_shards(corpus.texts()))))
            )
        return corpus.with_results(totals)

    def _ask_shards(self, texts: DataFrame) -> DataFrame:
        lexicon_bc = self._lexicon
        discounts = self.discounts
        replica_counts = dict(self.lanes)
        unknown_count = self.unknown
        denominator = self.denominator
        n_buckets = get_shuffle_partitions(texts)

        def build_requests(batches: Batches) -> Iterator[np.ndarray]:
            return ngrams.build_score_requests(
                batches, ngrams.Lexicon(*lexicon_bc.value), len(discounts)
            )

        def route_to_shards(requests: np.ndarray) -> tuple:
            return ngrams.Lexicon(*lexicon_bc.value).address_requests(
                requests, replica_counts
            )

        def score_requests(batches: Batches) -> Iterator[np.ndarray]:
            counts = ngrams.Lexicon(*lexicon_bc.value).counts
            discounted = np.where(
                counts > 0, ngrams.apply_discounts(counts, discounts[0]), unknown_count
            )
            base_model = ngrams.ShardModel(
                {}, discounts, *np.log10([discounted / denominator, counts + 1])
            )
            return ngrams.score_requests(batches, base_model)

        def route_by_document(responses: np.ndarray) -> tuple:
            return ngrams.document_hashes(responses) % n_buckets, None

        hot_shards = create_small_dataframe(
            texts.sparkSession, self.lanes, "shard int, copies int"
        )
        replica_id = explode(expr("sequence(0, coalesce(copies, 1) - 1)"))
        replicas = (
            lookup(self.shards, hot_shards, on="shard")
            .withColumn("lane", replica_id)
            .drop("copies")
        )
        requests = _build_shard_payloads(
            texts, build_requests, ngrams.REQUESTS, route_to_shards, self.n_shards
        )
        payloads = replicas.unionByName(requests).repartition("shard", "lane")
        sorted_payloads = payloads.sortWithinPartitions(
            "shard", "lane", "kind", "width"
        )
        responses = _build_shard_payloads(
            sorted_payloads,
            score_requests,
            ngrams.ANSWERS,
            route_by_document,
            n_buckets,
        )
        responses = responses.repartition("shard")
        terms_schema = from_arrow_schema(ngrams.TERMS_SCHEMA)
        return responses.sortWithinPartitions("shard").mapInArrow(
            ngrams.collect_answers, terms_schema
        )

    def _add_up(self, terms: DataFrame) -> DataFrame:
        """Look up rare-word counts and aggregate all score terms by document."""
        joined = lookup(
            terms.where("word_id < 0").drop("log_counts"), self.words, on="word_id"
        )
        discounted = coalesce(
            _discounted_count("count", self.discounts[0]), lit(self.unknown)
        )
        rare_terms = joined.select(
            *KEY,
            "n_tokens",
            lit(0).alias("copies"),
            expr("IF(count IS NULL, 0, n_tokens) AS n_known"),
            expr("n_tokens * log10(count + 1) AS log_counts"),
            (col("amount") * log10(discounted / self.denominator)).alias("score"),
        )
        n_known = col("n_tokens") if self.n_tokens else lit(0)
        frequent_terms = terms.where("word_id = 0").select(
            *KEY, "n_tokens", "n_ends", n_known, "log_counts", "amount"
        )
        agg_exprs = (F.sum(name).alias(name) for name in rare_terms.drop(*KEY).columns)
        sums = rare_terms.union(frequent_terms).groupBy(*KEY).agg(*agg_exprs)
        # Duplicate rows contribute their terms once per copy, so divide by the number of copies.
        log_total = math.log10(self.n_tokens + self.n_words + 1)
        base_score = col("log_counts") - col("n_tokens") * log_total
        return sums.select(
            *KEY,
            expr("n_tokens DIV copies").alias("n_tokens"),
            expr("n_known DIV copies").alias("n_known"),
            (col("score") / col("copies")).alias("score"),
            (base_score / col("copies")).alias("base_score"),
        )


def fit_katz(
    docs: DataFrame,
    *,
    order: int = ORDER,
    shard_tokens: int = SHARD_TOKENS,
    frequent_words: int = FREQUENT_WORDS,
) -> KatzModel:
    """Fit a Katz backoff model on the documents' n-grams of up to ``order`` words.

    Null text is treated as empty, and duplicate rows are counted each time. If all of a context's
    counts are too large to be discounted, its total is incremented by one so that no continuation
    has zero probability. With no training text, all probability mass goes to the unknown word.
    """
    if order < 2:
        raise ValueError("There is nothing to back off from below an order of 2")
    spark = docs.sparkSession
    texts = spread(docs, "doc_id").select("text")
    with scratch_scope(spark) as scope:
        frequent_df, n_shards = _plan_shard_layout(texts, frequent_words, shard_tokens)
        lexicon_bc = _broadcast_lexicon(frequent_df, n_shards)
        counts = store(_ngram_counts(texts, lexicon_bc, order, n_shards))
        lexicon_bc.destroy()
        counts, words = scope.keep(counts), scope.keep(store(_word_counts(counts)))
        frequent_counts = frequent_df.drop("count").join(
            words.where("word_id >= 0"), "word_id", "left"
        )
        frequent_df = scope.keep(store(frequent_counts.fillna(0, "count")))
        lexicon_bc = _broadcast_lexicon(frequent_df, n_shards)

        counts_of_counts = _counts_of_counts(words)
        n_tokens = sum(count * n for count, n in counts_of_counts.items())
        summary = store(_summarise_shards(counts))
        discounts = [
            good_turing_discounts(counts_of_counts),
            *_ngram_discounts(summary, order),
        ]
        reserved_mass = sum(
            counts_of_counts.get(count, 0) * count * (1 - discount)
            for count, discount in enumerate(discounts[0], start=1)
        )
        denominator, unknown_count = (
            (n_tokens, reserved_mass) if reserved_mass else (n_tokens + 1, 1.0)
        )

        shards, weights = counts, None
        for length in range(2, order + 1):
            sums = _context_sums(counts, lexicon_bc, discounts, length)
            if weights is None:
                sums = _with_rare_continuations(store(sums), words, discounts[0])
            weights = store(_backoff_weights(sums, length, weights, denominator))
            shards = shards.union(
                scope.keep(store(_build_weight_payloads(weights, lexicon_bc, n_shards)))
            )
        lexicon_bc.destroy()
        hot_shards = _find_hot_shards(summary, n_tokens / n_shards)
    n_words = sum(counts_of_counts.values())
    model_params = (
        n_tokens,
        n_words,
        discounts,
        denominator,
        unknown_count,
        n_shards,
        hot_shards,
    )
    return KatzModel(words, frequent_df, shards, *model_params)


def _plan_shard_layout(
    texts: DataFrame, n_frequent: int, shard_tokens: int
) -> tuple[DataFrame, int]:
    """Return a materialized table of frequent words with sampled counts, and the shard count."""

    def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, ngrams.BLOCK_BYTES):
            words, _ = split_words(block["text"], lower=True)
            yield pa.record_batch(
                pc.value_counts(words).flatten(), names=["word", "count"]
            )

    word_hash = xxhash64("word").bitwiseOR(lit(-(2**63))).alias("hash")
    sampled = texts.sample(_LAYOUT_SAMPLE, seed=0).mapInArrow(
        count_words, "word string, count bigint"
    )
    sampled = store(sampled.groupBy(word_hash).agg(F.sum("count").alias("count")))
    counts_of_counts = _counts_of_counts(sampled)
    n_sampled = max(1, sum(count * n for count, n in counts_of_counts.items()))
    n_shards = max(
        get_shuffle_partitions(texts),
        math.ceil(n_sampled / _LAYOUT_SAMPLE / shard_tokens),
    )

    top_words = sampled.where(
        col("count") >= _min_count_for_top_words(counts_of_counts, n_frequent)
    )
    sorted_words = top_words.repartition(1).sortWithinPartitions(desc("count"), "hash")
    ranked = sorted_words.withColumn("word_id", monotonically_increasing_id() + 1)
    # Distribute the EOS token across as many shards as the most frequent word.
    eos_row = (ngrams.END_HASH, max(counts_of_counts, default=1), ngrams.END_ID)
    frequent_df = ranked.union(
        create_small_dataframe(texts.sparkSession, [eos_row], ranked.schema.toDDL())
    )
    span = ceil(col("count") * (n_shards / n_sampled / _SHARE_OF_SHARD))
    return store(frequent_df.withColumn("span", least(span, lit(n_shards)))), n_shards


def _word_counts(counts: DataFrame) -> DataFrame:
    partial_counts = counts.where("width = 3").mapInArrow(
        ngrams.word_counts, _WORD_COUNTS
    )
    return partial_counts.groupBy("word_id").agg(F.sum("count").alias("count"))


def _counts_of_counts(words: DataFrame) -> dict[int, int]:
    """Collect the count histogram. It is small: distinct counts sum to at most the token count."""
    return dict(words.groupBy("count").agg(F.count("*")).collect())


def _min_count_for_top_words(counts_of_counts: Mapping[int, int], n_words: int) -> int:
    """Return the lowest count threshold that selects at most ``n_words`` words."""
    for count in sorted(counts_of_counts, reverse=True):
        n_words -= counts_of_counts[count]
        if n_words < 0:
            return count + 1
    return 1


def _broadcast_lexicon(frequent_df: DataFrame, n_shards: int) -> Broadcast:
    """Broadcast the fields needed to construct a ``Lexicon``."""
    table = frequent_df.toArrow().sort_by("word_id")
    hashes, counts, spans = (
        table[name].to_numpy() for name in ("hash", "count", "span")
    )
    fields = (np.sort(hashes), np.argsort(hashes), counts, spans, n_shards)
    return frequent_df.sparkSession.sparkContext.broadcast(fields)


def _discounted_count(count: str, discounts: Sequence[float]) -> Column:
    ratios = array(*map(lit, [*discounts, 1.0]))
    return col(count) * ratios[least(count, lit(len(discounts) + 1)).cast("int") - 1]


def _build_shard_payloads(
    rows: DataFrame, map_fn: Callable, kind: int, route_fn: Callable, n_shards: int
) -> DataFrame:
    """Apply ``map_fn`` to batches of rows and split the output matrices into per-shard payloads."""
    router = ngrams.ShardRouter(kind, route_fn, n_shards, _FAN_OUT)
    payloads = rows.mapInArrow(lambda batches: router.send(map_fn(batches)), _PARCEL)
    for stride in router.strides[1:]:
        shuffled = payloads.repartition("shard", "lane").sortWithinPartitions(
            "shard", "lane"
        )
        payloads = shuffled.mapInArrow(partial(router.relay, stride=stride), _PARCEL)
    return payloads


def _ngram_counts(
    texts: DataFrame, lexicon_bc: Broadcast, order: int, n_shards: int
) -> DataFrame:
    def count_ngrams(batches: Batches) -> Iterator[np.ndarray]:
        return ngrams.count_text_ngrams(
            batches, ngrams.Lexicon(*lexicon_bc.value), order
        )

    def route_to_shards(count_matrix: np.ndarray) -> tuple:
        return ngrams.Lexicon(*lexicon_bc.value).shards_of(count_matrix[:-1]), None

    payloads = _build_shard_payloads(
        texts, count_ngrams, ngrams.COUNTS, route_to_shards, n_shards
    )
    by_shard = payloads.repartition("shard").sortWithinPartitions("shard")
    return by_shard.mapInArrow(ngrams.merge_counts, _PARCEL)


def _summarise_shards(counts: DataFrame) -> DataFrame:
    """Compute the token total and counts of counts for each shard and n-gram length."""

    def summarise(batches: Batches) -> Iterator[pa.RecordBatch]:
        for (shard, _), _, matrix in ngrams.opened(batches):
            distinct_counts, n = np.unique(matrix[-1], return_counts=True)
            row = {
                "shard": shard,
                "length": len(matrix) - 1,
                "tokens": matrix[-1].sum(),
            }
            yield pa.RecordBatch.from_pylist(
                [{**row, "count": distinct_counts.astype(np.int64), "n": n}]
            )

    schema = "shard bigint, length bigint, tokens bigint, count array<bigint>, n array<bigint>"
    return counts.mapInArrow(summarise, schema)


def _ngram_discounts(summary: DataFrame, order: int) -> list[list[float]]:
    exploded = summary.select("length", inline(arrays_zip("count", "n")))
    totals = exploded.groupBy("length", "count").agg(F.sum("n")).collect()
    return [
        good_turing_discounts(
            {count: n for length, count, n in totals if length == target_length}
        )
        for target_length in range(2, order + 1)
    ]


def _find_hot_shards(summary: DataFrame, mean_tokens: float) -> list[list[int]]:
    """Find skewed shards to replicate, since a single hot n-gram cannot be split across shards."""
    n_replicas = floor(col("tokens") / max(mean_tokens, 1)).alias("copies")
    hot_shards = (
        summary.where("length = 2").select("shard", n_replicas).where("copies > 1")
    )
    return [list(row) for row in hot_shards.collect()]


def _context_columns(length: int) -> list[str]:
    """Return the column names of an n-gram's context, oldest word first."""
    return [f"back_{lag}" for lag in range(length - 1, 0, -1)]


def _context_sums(
    counts: DataFrame,
    lexicon_bc: Broadcast,
    discounts: Sequence[Sequence[float]],
    length: int,
) -> DataFrame:
    def aggregate_contexts(batches: Batches) -> Iterator[pa.RecordBatch]:
        compute_sums = partial(
            ngrams.context_sums, lexicon=ngrams.Lexicon(*lexicon_bc.value)
        )
        return (
            compute_sums(matrix, discounts=discounts)
            for *_, matrix in ngrams.opened(batches)
        )

    context_ddl = ", ".join(
        f"{name} bigint" for name in reversed(_context_columns(length))
    )
    schema = f"{context_ddl}, word_id bigint, total bigint, kept double, lower double"
    return counts.where(col("width") == length + 1).mapInArrow(
        aggregate_contexts, schema
    )


def _with_rare_continuations(
    sums: DataFrame, words: DataFrame, discounts: Sequence[float]
) -> DataFrame:
    joined = lookup(sums.where("word_id IS NOT NULL"), words, on="word_id")
    rare_sums = joined.withColumn("lower", _discounted_count("count", discounts)).drop(
        "count"
    )
    return sums.where("word_id IS NULL").unionByName(rare_sums)


def _backoff_weights(
    sums: DataFrame,
    length: int,
    lower_order_weights: DataFrame | None,
    unigram_denominator: int,
) -> DataFrame:
    """Compute (context, denominator, log_backoff) for n-grams of the given length.

    The weight is the probability mass discounted from a context, divided by the mass that the
    lower-order context assigns to words not seen in this context.
    """
    context_cols = _context_columns(length)
    sums = sums.groupBy(*context_cols).agg(
        *(F.sum(c).alias(c) for c in ("total", "kept", "lower"))
    )
    if lower_order_weights is None:
        sums = sums.withColumn("lower_total", lit(unigram_denominator))
    else:
        totals = lower_order_weights.select(
            *context_cols[1:], col("denominator").alias("lower_total")
        )
        sums = lookup(store(sums), totals, on=context_cols[1:])
    context_stats = sums.withColumn(
        "denominator", expr("total + IF(kept < total, 0, 1)")
    )
    backoff = (
        "((denominator - kept) / denominator) / ((lower_total - lower) / lower_total)"
    )
    return context_stats.selectExpr(
        *context_cols, "denominator", f"log10({backoff}) AS log_backoff"
    )


def _build_weight_payloads(
    weights: DataFrame, lexicon_bc: Broadcast, n_shards: int
) -> DataFrame:
    def encode_weights(batches: Batches) -> Iterator[np.ndarray]:
        return ngrams.weight_columns(batches, ngrams.Lexicon(*lexicon_bc.value))

    return _build_shard_payloads(
        weights,
        encode_weights,
        ngrams.WEIGHTS,
        lambda matrix: (matrix[-1], None),
        n_shards,
    )
