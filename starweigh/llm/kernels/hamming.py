"""SimHash fingerprints (Charikar 2002) and tiled Hamming distance comparison."""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starweigh.llm.kernels.arrays import (
    block_slices,
    flatten_text_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from starweigh.tasks.union_find import find_component_roots

_BLOCK_BYTES = 2**20
# Selects bits 0 and 32 so that a single sum counts two bit positions.
_BOTH_HALVES = np.uint64(2**32 + 1)
# Sized so that each batch of comparison results fits in the CPU cache.
_COMPARISONS_PER_BATCH = 2**16


def compute_fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    """Return the SimHash fingerprint of each text as a signed 64-bit integer."""
    result = np.zeros(len(texts), np.uint64)
    for rows in block_slices(texts, _BLOCK_BYTES):
        words, n_words = split_words(texts[rows], lower=True)
        non_empty = np.flatnonzero(n_words)
        if len(non_empty):
            hashes, n_shingles = _shingle_hashes(
                words, n_words[non_empty], shingle_words, seed
            )
            result[rows.start + non_empty] = _majority_bits(hashes, n_shingles)
    return pa.array(result.view(np.int64))


def _shingle_hashes(
    words: pa.Array, n_words: np.ndarray, shingle_words: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    text_bytes, word_starts = flatten_text_bytes(
        pc.binary_join_element_wise(words, "", " ")
    )
    widths = np.minimum(n_words, shingle_words)
    n_shingles = n_words - widths + 1
    first_words = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(widths, n_shingles)] - 1
    shingles = map(
        text_bytes.tobytes().__getitem__,
        map(slice, memoryview(starts), memoryview(ends)),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    return np.fromiter(hashes, np.uint64, len(starts)), n_shingles


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = lengths_to_offsets(counts)[:-1]
    thresholds = (counts // 2).astype(np.uint64)
    result = np.zeros(len(counts), np.uint64)
    for bit in range(32):
        votes = np.add.reduceat((hashes >> bit) & _BOTH_HALVES, starts)
        result |= ((votes & 0xFFFFFFFF) > thresholds).astype(np.uint64) << bit
        result |= ((votes >> 32) > thresholds).astype(np.uint64) << (bit + 32)
    return result


def link_tiles(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints in each row's ``tile`` and ``other_tile`` pairwise.

    Rather than every pair within Hamming distance ``radius``, yields spanning forests with the
    same connected components.
    """
    for batch in batches:
        left, right, n_buffered = [], [], 0
        for tile, other in zip(
            _unpack_tiles(batch["tile"]),
            _unpack_tiles(batch["other_tile"]),
            strict=True,
        ):
            step = max(1, _COMPARISONS_PER_BATCH // len(other))
            for start in range(0, len(tile), step):
                distances = np.bitwise_count(tile[start : start + step, None] ^ other)
                if distances.min() <= radius:
                    rows, columns = np.divmod(
                        np.flatnonzero(distances <= radius), len(other)
                    )
                    left.append(tile[start + rows])
                    right.append(other[columns])
                    n_buffered += len(rows)
                if n_buffered > 16 * _COMPARISONS_PER_BATCH:
                    yield _build_spanning_forest(left, right)
                    left, right, n_buffered = [], [], 0
        if left:
            yield _build_spanning_forest(left, right)


def _unpack_tiles(tiles: pa.Array) -> list[np.ndarray]:
    ends = np.cumsum(pc.list_value_length(tiles).to_numpy())
    return np.split(tiles.flatten().to_numpy().view(np.uint64), ends)[:-1]


def _build_spanning_forest(
    left: list[np.ndarray], right: list[np.ndarray]
) -> pa.RecordBatch:
    nodes, roots = find_component_roots(
        *(np.concatenate(side).view(np.int64) for side in (left, right))
    )
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
