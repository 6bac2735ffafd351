"""Utilities for converting between Arrow text columns and flat NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uint64 with the bijective SplitMix64 finaliser."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * _MIX_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def block_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(byte_lengths(texts))
    start = 0
    while start < len(texts):
        max_end = np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        end = max(start + 1, int(max_end))
        yield slice(start, end)
        start = end


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a contiguous buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array, *, lower: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text word counts.

    ``lower`` lowercases A-Z only and leaves all other letters unchanged.
    """
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))
    counts = pc.list_value_length(words).fill_null(0).to_numpy().astype(np.int64)
    return words.flatten().cast(pa.string()), counts
