"""Kernels that count, weight and look up n-grams, one block of documents or one shard at a time.

N-grams are columns of a matrix of word ids, earliest word first. They are shuffled and stored as
*payloads*: compressed matrices that hold one task's output for one shard or a range of shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext

from starweigh.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    run_start_mask,
    split_words,
    iter_text_blocks,
)

# End-of-text token, also used as padding before the first word. No word has this hash.
END_HASH, END_ID = 0, 0
# Payload kinds: n-gram counts, context weights, tokens to score, and partial scores.
COUNTS, WEIGHTS, REQUESTS, ANSWERS = range(4)

PAYLOAD_SCHEMA = pa.schema(
    [(name, pa.int32()) for name in ("shard", "lane", "kind", "width")]
    + [("data", pa.binary())]
)
# A document's score terms: one row for all its frequent words, and one per rare word with its id.
# ``amount`` is a partial score in the former, and in the latter the number of times the word's
# unigram term must still be added. ``log_counts`` sums log10(count + 1) over the frequent words.
TERMS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("id", "tie", "word_id", "n_tokens", "n_ends")]
    + [(name, pa.float64()) for name in ("log_counts", "amount")]
)

# Tokenizing needs about 50x the text's size in memory, so limit how much is tokenized at once.
BLOCK_BYTES = 2**20

_HASH_SEED = 42
# Number of matrix columns to buffer before payloads are merged, scored or aggregated.
_NGRAM_BATCH_SIZE = 2**19
_REQUEST_BATCH_SIZE = 2**16
_TERM_BATCH_SIZE = 2**18
# Sentinel for a value that does not fit in three bytes and is stored in full later in the payload.
_ESCAPE = 2**24 - 1


def _compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix as three low byte planes, storing values that overflow them in full."""
    bases = np.sort(matrix[:, :9], axis=1)[:, -1:] & ~_ESCAPE
    residuals = np.minimum((matrix ^ bases).view(np.uint64), _ESCAPE).astype(np.uint32)
    planes = [(residuals >> shift).astype(np.uint8).tobytes() for shift in (0, 8, 16)]
    full_values = [bases.tobytes(), matrix[residuals == _ESCAPE].tobytes()]
    return zstandard.compress(
        b"".join([residuals.size.to_bytes(4), *planes, *full_values]), 1
    )


def _decompress_matrix(data: bytes, width: int) -> np.ndarray:
    data = zstandard.decompress(data)
    size = int.from_bytes(data[:4])
    low, middle, high = np.frombuffer(data, np.uint8, 3 * size, 4).reshape(3, width, -1)
    residuals = (high.astype(np.uint32) << 16) | (middle.astype(np.uint32) << 8) | low
    full_values = np.frombuffer(data, np.int64, offset=4 + 3 * size)
    matrix = residuals ^ full_values[:width, None]
    matrix[residuals == _ESCAPE] = full_values[width:]
    return matrix


def build_payloads(
    matrix: np.ndarray, kind: int, shards: np.ndarray, lanes: np.ndarray | None = None
) -> pa.RecordBatch:
    """Partition matrix columns into one ``PAYLOAD_SCHEMA`` row per non-empty (shard, lane)."""
    lanes = np.zeros_like(shards) if lanes is None else lanes
    keys = shards * (lanes.max(initial=0) + 1) + lanes
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(keys[order]))
    data = list(
        map(_compress_matrix, np.split(matrix.take(order, axis=1), starts, axis=1)[1:])
    )
    constants = ([value] * len(data) for value in (kind, len(matrix)))
    first_idx = order[starts]
    return pa.record_batch(
        [shards[first_idx], lanes[first_idx], *constants, data], schema=PAYLOAD_SCHEMA
    )


def opened(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], int, np.ndarray]]:
    """Decompress each payload and yield ((shard, lane), kind, matrix)."""
    return (
        (key, kind, _decompress_matrix(data, width))
        for key, kind, width, data in _iter_compressed_payloads(batches)
    )


def _iter_compressed_payloads(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], int, int, bytes]]:
    for batch in batches:
        fields = (
            batch[name].to_pylist() for name in ("shard", "lane", "kind", "width")
        )
        for shard, lane, kind, width, data in zip(*fields, batch["data"], strict=True):
            yield (shard, lane), kind, width, data.as_py()


@dataclass(frozen=True)
class ShardRouter:
    """Routes matrix columns to shards, keeping payloads large regardless of the shard count.

    A matrix is split into at most ``fan_out`` payloads. If there are more shards, it is shuffled to
    shard ranges first. Each range has as many relays as shards, which coalesce their input and
    forward it to narrower ranges. Routing never depends on arrival order.

    Attributes:
        address: Returns the shard of each column of a matrix, and its lane (salt) or None.
    """

    kind: int
    address: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray | None]]
    n_shards: int
    fan_out: int

    @property
    def strides(self) -> list[int]:
        """The number of shards a payload covers at each shuffle stage."""
        n_stages = next(n for n in range(1, 64) if self.fan_out**n >= self.n_shards)
        step = min(self.fan_out, math.ceil(self.n_shards ** (1 / n_stages)))
        return [step**stage for stage in reversed(range(n_stages))]

    def send(self, matrices: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Yield the payloads for the first shuffle stage."""
        partition = partial(
            self._cut, stride=self.strides[0], sender=TaskContext.get().partitionId()
        )
        yield from map(partition, matrices)
        # Workers outlive their tasks and would otherwise hold on to Arrow's memory while idle.
        pa.default_memory_pool().release_unused()

    def relay(
        self, batches: Iterable[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        """Repartition payloads for the next stage. Input must be sorted by shard and lane."""
        for (_, sender), payloads in groupby(opened(batches), itemgetter(0)):
            for matrix in _coalesce_matrices(
                (matrix for *_, matrix in payloads), _NGRAM_BATCH_SIZE
            ):
                yield self._cut(matrix, stride, sender)

    def _cut(self, matrix: np.ndarray, stride: int, sender: int) -> pa.RecordBatch:
        shards, lanes = self.address(matrix)
        if stride > 1:
            lanes = np.full_like(shards, sender % stride)
        return build_payloads(matrix, self.kind, shards // stride, lanes)


def _column_hashes(matrix: np.ndarray) -> np.ndarray:
    """Hash each column to 64 bits. As with words, equal hashes are treated as equal values."""
    return reduce(lambda acc, row: mix64(acc).view(np.int64) ^ row, matrix)


def factorize_columns(matrix: np.ndarray) -> tuple[np.ndarray, int]:
    """Return a code per column, from 0 in order of first appearance, and the distinct count."""
    codes, distinct = pd.factorize(_column_hashes(matrix))
    return codes, len(distinct)


def sum_by(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group by the columns of ``keys`` and return the distinct keys and the per-key value sums."""
    codes, n_distinct = factorize_columns(keys)
    distinct = np.empty((len(keys), n_distinct), np.int64)
    distinct[:, codes] = keys
    return distinct, *(np.bincount(codes, array, n_distinct) for array in values)


class IndexedTable:
    """A lookup table over a matrix whose leading rows form unique keys, hashed once for reuse."""

    def __init__(self, matrix: np.ndarray, n_values: int) -> None:
        self._index = pd.Index(_column_hashes(matrix[:-n_values]))
        self._values = matrix[-n_values:].copy()

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each column of ``keys`` and return a match mask and the matched values."""
        indices = self._index.get_indexer(_column_hashes(keys))
        found = indices >= 0
        return found, self._values[:, indices[found]]


def _sum_counts_by_key(counted: np.ndarray) -> np.ndarray:
    """Sum the counts in the last row of a matrix, grouping by the other rows."""
    distinct, counts = sum_by(counted[:-1], counted[-1])
    return np.vstack([distinct, counts.astype(np.int64)])


def _concat_and_clear(buffer: list[np.ndarray]) -> np.ndarray:
    """Concatenate matrices horizontally and clear the list to avoid keeping two copies."""
    matrix = buffer[0] if len(buffer) == 1 else np.hstack(buffer)
    buffer.clear()
    return matrix


def _coalesce_matrices(
    matrices: Iterable[np.ndarray], size: int
) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        n_buffered += matrix.shape[1]
        if n_buffered >= size:
            n_buffered = 0
            yield _concat_and_clear(buffer)
    if buffer:
        yield _concat_and_clear(buffer)


def apply_discounts(counts: np.ndarray, discounts: Sequence[float]) -> np.ndarray:
    """Return discounted counts. ``discounts[r - 1]`` is the multiplier for a count of r."""
    factors = np.array([1.0, *discounts, 1.0])
    return counts * factors[np.minimum(counts, len(factors) - 1)]


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words with their counts, and the shard layout.

    Words are identified by 63-bit hashes, made negative. Frequent words use their rank as an id
    instead, which compresses well. Counts of all other words are looked up in the full word table.

    N-grams are sharded by their penultimate word, which co-locates them with the lower-order
    n-grams they back off to. If that word is frequent, the last word salts them across shards.
    """

    sorted_hashes: np.ndarray
    ranks_of_hashes: np.ndarray
    counts: np.ndarray
    spans: np.ndarray
    n_shards: int

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all word ids, with an end token after each text, and the token count per text."""
        words, n_words = split_words(texts, lower=True)
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = map(xxhash.xxh64_intdigest, vocabulary, repeat(_HASH_SEED))
        ids = (
            np.fromiter(hashes, np.uint64, len(vocabulary)) | np.uint64(2**63)
        ).view(np.int64)
        order = np.argsort(ids)
        indices = np.searchsorted(self.sorted_hashes, ids[order]) % len(
            self.sorted_hashes
        )
        is_frequent = self.sorted_hashes[indices] == ids[order]
        ids[order[is_frequent]] = self.ranks_of_hashes[indices[is_frequent]]
        return (
            np.insert(ids[encoded.indices.to_numpy()], np.cumsum(n_words), END_ID),
            n_words + 1,
        )

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token, and the token count per text."""
        ids, n_tokens = self.tokens(texts)
        rows = [ids]
        for _ in range(order - 1):
            rows.insert(0, np.roll(rows[0], 1))
            rows[0][lengths_to_offsets(n_tokens)[:-1]] = END_ID
        return np.array(rows), n_tokens

    def counts_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the count of each frequent word, and 0 for rare words."""
        return np.where(ids < 0, 0, self.counts[np.maximum(ids, 0)])

    def spans_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the number of shards that each penultimate word's n-grams are spread across."""
        return np.where(ids < 0, 1, self.spans[np.maximum(ids, 0)])

    def shard(self, previous_ids: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the shard that each salt selects among its word's consecutive shards."""
        return (_hash_ids(previous_ids) + salts) % self.n_shards

    def shards_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard of each n-gram."""
        return self.shard(ngrams[-2], _hash_ids(ngrams[-1]) % self.spans_of(ngrams[-2]))

    def address_requests(
        self, requests: np.ndarray, n_lanes: dict[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard of each (id, tie, n-gram), and the lane (hot shard replica) to use."""
        shards = self.shards_of(requests)
        lanes = np.zeros_like(shards)
        if n_lanes:
            hot_shards, lane_counts = np.array(sorted(n_lanes.items())).T
            hot_idx = np.flatnonzero(np.isin(shards, hot_shards))
            n_replicas = lane_counts[np.searchsorted(hot_shards, shards[hot_idx])]
            lanes[hot_idx] = document_hashes(requests[:2, hot_idx]) % n_replicas
        return shards, lanes


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return (mix64(ids) >> 2).astype(np.int64)


def document_hashes(matrix: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each column's leading (id, tie) document key."""
    return _hash_ids(matrix[0] ^ matrix[1])


def count_text_ngrams(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon, order: int
) -> Iterator[np.ndarray]:
    """Yield the distinct n-grams and their partial counts for each chunk of texts."""

    def build_unit_counts(block: pa.RecordBatch) -> np.ndarray:
        ngrams, _ = lexicon.ngrams(block["text"], order)
        return np.vstack([ngrams, np.ones_like(ngrams[0])])

    blocks = map(build_unit_counts, iter_text_blocks(batches, BLOCK_BYTES))
    return map(_sum_counts_by_key, _coalesce_matrices(blocks, _NGRAM_BATCH_SIZE))


def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge count payloads, sorted by shard, into one per shard for each order from 2 up."""
    for (shard, _), payloads in groupby(opened(batches), itemgetter(0)):
        buffer = []
        for matrix in _coalesce_matrices(
            (matrix for *_, matrix in payloads), _NGRAM_BATCH_SIZE
        ):
            buffer.append(matrix)
            buffer.append(_sum_counts_by_key(_concat_and_clear(buffer)))
        counted = _concat_and_clear(buffer)
        counted = counted[:, np.argsort(counted[-3])]
        while True:
            yield build_payloads(counted, COUNTS, np.full(counted.shape[1], shard))
            if len(counted) == 3:
                break
            counted = _sum_counts_by_key(counted[1:])


def word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial (word_id, count) from bigram payloads. Each token starts exactly one bigram."""
    for *_, counted in opened(batches):
        (ids,), counts = sum_by(counted[:1], counted[-1])
        yield pa.record_batch({"word_id": ids, "count": counts.astype(np.int64)})


def context_sums(
    counted: np.ndarray, lexicon: Lexicon, discounts: Sequence[Sequence[float]]
) -> pa.RecordBatch:
    """Compute partial sums for the backoff weights from one shard's n-grams of one order.

    ``total`` sums their counts, ``kept`` their discounted counts, and ``lower`` the discounted
    counts of the same words in the next shorter context. The lower-order count is unavailable here
    for a bigram with a rare last word, so it gets a separate row with that ``word_id``.
    """
    ngrams = counted[:-1]
    counts = counted[-1]
    order = len(counted) - 1
    if order == 2:
        lower_counts = lexicon.counts_of(ngrams[-1])
        rare_ids = np.minimum(ngrams[-1], 0)
    else:
        suffix_codes, n_suffixes = factorize_columns(ngrams[1:])
        lower_counts = np.bincount(suffix_codes, counts, n_suffixes).astype(np.int64)[
            suffix_codes
        ]
        rare_ids = np.zeros_like(counts)
    keys, total, discounted, lower_counts = sum_by(
        np.vstack([ngrams[:-1], rare_ids]),
        counts,
        apply_discounts(counts, discounts[order - 1]),
        apply_discounts(lower_counts, discounts[order - 2]),
    )
    context = {f"back_{lag}": keys[-1 - lag] for lag in range(1, order)}
    word_id = pa.array(keys[-1], mask=keys[-1] == 0)
    sums = {"total": total.astype(np.int64), "kept": discounted, "lower": lower_counts}
    return pa.record_batch({**context, "word_id": word_id, **sums})


def weight_columns(
    weights: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[np.ndarray]:
    """Yield (context words, denominator, log_backoff, shard) for each shard that needs a weight."""
    matrices = (
        np.array([column.to_numpy().view(np.int64) for column in batch.columns])
        for batch in weights
    )
    for matrix in _coalesce_matrices(matrices, _NGRAM_BATCH_SIZE):
        spans = lexicon.spans_of(matrix[-3])
        salts = np.arange(spans.sum()) - np.repeat(
            lengths_to_offsets(spans)[:-1], spans
        )
        matrix = np.repeat(matrix, spans, axis=1)
        yield np.vstack([matrix, lexicon.shard(matrix[-3], salts)])


def build_score_requests(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon, order: int
) -> Iterator[np.ndarray]:
    """Yield matrices of (id, tie, n-gram) for every token of each (id, tie, text) row."""

    def build_block_requests(block: pa.RecordBatch) -> np.ndarray:
        ngrams, n_tokens = lexicon.ngrams(block["text"], order)
        keys = np.repeat(
            [block["id"].to_numpy(), block["tie"].to_numpy()], n_tokens, axis=1
        )
        return np.vstack([keys, ngrams])

    return _coalesce_matrices(
        map(build_block_requests, iter_text_blocks(batches, BLOCK_BYTES)),
        _NGRAM_BATCH_SIZE,
    )


@dataclass(frozen=True)
class ShardModel:
    """One shard of a model: its count and weight tables, keyed by kind and order."""

    tables: dict[tuple[int, int], IndexedTable]
    discounts: Sequence[Sequence[float]]
    log_unigrams: np.ndarray
    log_counts: np.ndarray

    def terms(self, requests: np.ndarray) -> np.ndarray:
        """Score (id, tie, n-gram) columns into ``TERMS_SCHEMA``, with floats bit-cast to int64."""
        scores, pending = self.log_probabilities(requests[2:])
        words = requests[-1]
        rare_idx = np.flatnonzero(requests[-1] < 0)
        log_counts = np.where(words < 0, 0, self.log_counts[np.maximum(words, 0)])
        starts = np.flatnonzero(run_start_mask(requests[0], requests[1]))
        counts = np.add.reduceat(
            [words >= 0, words == END_ID], starts, axis=1, dtype=np.int64
        )
        sums = np.add.reduceat([log_counts, scores], starts, axis=1).view(np.int64)
        frequent_terms = np.vstack(
            [requests[:2, starts], np.zeros_like(starts), counts, sums]
        )
        zeros = np.zeros_like(rare_idx)
        amounts = pending[rare_idx].astype(np.float64).view(np.int64)
        rare_terms = np.vstack(
            [requests[:2, rare_idx], words[rare_idx], zeros + 1, zeros, zeros, amounts]
        )
        return np.hstack([frequent_terms, rare_terms])

    def log_probabilities(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute log10 P(last word | preceding words) using Katz backoff.

        Also returns a mask of tokens that backed off to a rare unigram, whose term is added later.
        """
        order, n_tokens = ngrams.shape
        if order == 1:
            pending = ngrams[0] < 0
            return (
                np.where(pending, 0, self.log_unigrams[np.maximum(ngrams[0], 0)]),
                pending,
            )
        denominators = np.ones(n_tokens)
        result = np.zeros(n_tokens)
        seen = np.zeros(n_tokens, bool)
        if weight_table := self.tables.get((WEIGHTS, order)):
            has_context, (totals, log_backoffs, _) = weight_table.find(ngrams[:-1])
            denominators[has_context], result[has_context] = totals, log_backoffs.view(
                np.float64
            )
        if count_table := self.tables.get((COUNTS, order)):
            seen, (counts,) = count_table.find(ngrams)
            discounted = apply_discounts(counts, self.discounts[order - 1])
            result[seen] = np.log10(discounted / denominators[seen])
        pending = np.zeros(n_tokens, bool)
        lower_log_probs, pending[~seen] = self.log_probabilities(ngrams[1:, ~seen])
        result[~seen] += lower_log_probs
        return result, pending


def score_requests(
    batches: Iterable[pa.RecordBatch], base_model: ShardModel
) -> Iterator[np.ndarray]:
    """Score the requests in a stream of payloads sorted by shard, lane, kind and width.

    ``base_model`` is the model without any tables. Output columns follow ``TERMS_SCHEMA`` and are
    aggregated by document.
    """
    return map(
        _aggregate_terms,
        _coalesce_matrices(_iter_request_scores(batches, base_model), _TERM_BATCH_SIZE),
    )


def collect_answers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate payloads of partial scores into ``TERMS_SCHEMA`` rows."""
    matrices = (matrix for *_, matrix in opened(batches))
    for terms in map(_aggregate_terms, _coalesce_matrices(matrices, _TERM_BATCH_SIZE)):
        yield pa.record_batch([*terms[:-2], *terms[-2:].view(np.float64)], TERMS_SCHEMA)


def _iter_request_scores(
    batches: Iterable[pa.RecordBatch], base_model: ShardModel
) -> Iterator[np.ndarray]:
    """Score each shard, decompressing lazily so the previous shard's tables are freed first."""
    for _, payloads in groupby(_iter_compressed_payloads(batches), itemgetter(0)):
        model = replace(base_model, tables={})
        for (kind, width), group in groupby(payloads, itemgetter(1, 2)):
            matrices = (_decompress_matrix(data, width) for *_, width, data in group)
            if kind == REQUESTS:
                yield from map(
                    model.terms, _coalesce_matrices(matrices, _REQUEST_BATCH_SIZE)
                )
            else:
                n_values, order = (1, width - 1) if kind == COUNTS else (3, width - 2)
                model.tables[kind, order] = IndexedTable(
                    _concat_and_clear(list(matrices)), n_values
                )


def _aggregate_terms(terms: np.ndarray) -> np.ndarray:
    keys, *sums = sum_by(terms[:3], *terms[3:5], *terms[5:].view(np.float64))
    return np.vstack(
        [keys, np.array(sums[:2], np.int64), np.array(sums[2:]).view(np.int64)]
    )
