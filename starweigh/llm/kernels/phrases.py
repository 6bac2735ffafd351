"""Kernels that segment texts by minimizer, verify duplicates, and locate them with Aho-Corasick.

A *window* is a fixed number of consecutive words. Its *anchor* (minimizer) is the smallest hash of
its shorter phrases, so equal windows have equal anchors regardless of position. A *stretch* is the
text of a run of windows with the same anchor. Every window belongs to exactly one stretch.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starweigh.llm.kernels.arrays import (
    block_slices,
    flatten_text_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
    iter_text_blocks,
)

Batches = Iterable[pa.RecordBatch]

_PLACE = "id bigint, tie bigint, anchor bigint, first_word int, start int"
# ``times`` is 2 if a stretch contains its anchor more than once, and so may have internal repeats.
OUTLINE_SCHEMA = f"{_PLACE}, size int, times int"
STRETCH_SCHEMA = f"{_PLACE}, is_hot boolean, text string"
PASSAGE_SCHEMA = "anchor bigint, text string"
SPAN_SCHEMA = "id bigint, tie bigint, first_word int, end_word int, start int, end int"
REMAINDER_SCHEMA = "n_words bigint, kept_text string"

_BLOCK_BYTES = 2**20
# The automaton scans a node's children linearly, so encode words as a few digits in a small base.
_DIGITS_PER_WORD = 3
_LOW_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in concatenated texts."""
    in_word = _is_word_byte(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    return (
        np.flatnonzero(in_word & is_boundary[:-1]),
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
    )


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word's length and first and last eight bytes. Only used to find candidates."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    masks = _LOW_BYTES[np.minimum(ends - starts, 8)]
    head = uint64_view[starts] & masks
    tail = uint64_view[np.maximum(ends - 8, starts)] & masks
    return mix64(head + (ends - starts).view(np.uint64)) ^ tail


def _rolling_reduce(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by combining pairs of smaller windows."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _split_batches_by_key(
    batches: Batches, *columns: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches wherever a key column changes, yielding (key, rows) pairs."""
    for batch in batches:
        keys = [batch[name].to_numpy(zero_copy_only=False) for name in columns]
        bounds = [*np.flatnonzero(run_start_mask(*keys)), len(batch)]
        for start, end in zip(bounds, bounds[1:]):
            yield tuple(key[start] for key in keys), batch[start:end]


def _rebatch_by_anchor(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor so that no anchor is split across batches."""
    buffer = []
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        anchors = block["anchor"].to_numpy()
        if last_group_start := np.searchsorted(anchors, anchors[-1]):
            yield pa.concat_batches([*buffer, block[:last_group_start]])
            buffer = []
        buffer.append(block[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


@dataclass(frozen=True)
class WindowMatcher:
    """Duplicate detection steps that depend on the window and anchor phrase lengths, in words."""

    n_words: int
    anchor_words: int

    @property
    def per_stretch(self) -> int:
        """The maximum windows per stretch, which ensures its first and last windows cover it."""
        return self.n_words - self.anchor_words + 1

    def outline(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the position of each stretch in (id, tie, text) rows as ``OUTLINE_SCHEMA``."""
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            data, offsets = flatten_text_bytes(block["text"])
            parts = (
                [self._stretches(data, offsets)]
                if len(block) > 1
                else self._in_sections(data)
            )
            for rows, anchors, *int_columns in parts:
                key = (block[name].take(rows) for name in ("id", "tie"))
                columns = [
                    *key,
                    anchors,
                    *(column.astype(np.int32) for column in int_columns),
                ]
                yield pa.record_batch(columns, _schema_field_names(OUTLINE_SCHEMA))

    def _in_sections(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the stretches of a single text of any length, one bounded chunk at a time."""
        byte_offset = 0
        word_offset = 0
        size = _BLOCK_BYTES
        while True:
            chunk = data[byte_offset : byte_offset + size]
            is_last = byte_offset + size >= len(data)
            if not is_last:
                starts, _ = word_bounds(chunk, np.array([0, size]))
                if len(starts) <= self.n_words:
                    size *= 2
                    continue
                chunk = chunk[: starts[-1]]
            rows, anchors, first_words, byte_starts, *rest = self._stretches(
                chunk, np.r_[0, len(chunk)]
            )
            yield rows, anchors, first_words + word_offset, byte_starts + byte_offset, *rest
            if is_last:
                return
            byte_offset += int(starts[-self.n_words])
            word_offset += len(starts) - self.n_words

    def _stretches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        starts, ends = word_bounds(data, offsets)
        hashes = _word_hashes(data, starts, ends)
        phrase_hashes = mix64(
            _rolling_reduce(hashes, self.anchor_words, lambda a, b: mix64(a) ^ b)
        ).view(np.int64)
        first_words = np.searchsorted(starts, offsets)
        rows, windows = self._windows(np.diff(first_words))
        anchors = _rolling_reduce(phrase_hashes, self.per_stretch, np.minimum)[windows]

        runs = np.flatnonzero(run_start_mask(rows, anchors))
        n_parts = -(-np.diff(runs, append=len(windows)) // self.per_stretch)
        start_idx = np.repeat(runs, n_parts) + self.per_stretch * concat_ranges(
            0 * runs, n_parts
        )
        rows = rows[start_idx]
        anchors = anchors[start_idx]
        first = windows[start_idx]
        n_words = np.diff(start_idx, append=len(windows)) + self.n_words - 1

        n_phrases = n_words - self.anchor_words + 1
        is_anchor = phrase_hashes[concat_ranges(first, n_phrases)] == np.repeat(
            anchors, n_phrases
        )
        anchor_counts = np.diff(
            np.searchsorted(np.flatnonzero(is_anchor), lengths_to_offsets(n_phrases))
        )
        start = starts[first]
        end = ends[first + n_words - 1]
        position = (first - first_words[rows], start - offsets[rows], end - start)
        return rows, anchors, *position, np.minimum(anchor_counts, 2)

    def _windows(self, words_per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index and its first word's index in the concatenated texts."""
        counts = np.maximum(words_per_text - self.n_words + 1, 0)
        rows = np.repeat(np.arange(len(counts)), counts)
        return rows, concat_ranges(lengths_to_offsets(words_per_text)[:-1], counts)

    def one_by_one(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Explode stretches into one row per window, adjusting any position columns."""
        for block in iter_text_blocks(batches, _BLOCK_BYTES // self.per_stretch):
            data, offsets = flatten_text_bytes(block["text"])
            starts, ends = word_bounds(data, offsets)
            first_words = np.searchsorted(starts, offsets)
            rows, windows = self._windows(np.diff(first_words))
            start = starts[windows]
            end = ends[windows + self.n_words - 1]
            metadata = block.drop_columns("text").take(rows)
            columns = dict(
                zip(metadata.column_names, metadata.columns),
                text=_extract_substrings(data, start, end),
            )
            shifts = {
                "first_word": windows - first_words[rows],
                "start": start - offsets[rows],
            }
            for name in shifts.keys() & columns.keys():
                columns[name] = pc.add(columns[name], shifts[name].astype(np.int32))
            yield pa.record_batch(columns).select(block.column_names)

    def confirm(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield duplicate passages covering every repeated window in stretches sorted by anchor.

        A duplicated stretch is emitted whole. For other stretches, the first and last window of
        each run of repeated windows are emitted. Windows are compared word for word, not by hash.
        """
        for block in _rebatch_by_anchor(batches):
            text_codes = _dictionary_encode(block["text"])
            _, first_idx, counts = np.unique(
                text_codes, return_index=True, return_counts=True
            )
            distinct = block.take(first_idx)
            words, words_per_text = split_words(distinct["text"], lower=False)
            rows, windows = self._windows(words_per_text)
            codes = _rolling_reduce(
                _dictionary_encode(words),
                self.n_words,
                lambda a, b: _dictionary_encode(pa.array(a << 32 | b)),
            )[windows]
            uncovered = (np.bincount(codes, counts[rows])[codes] > 1) & (
                counts[rows] == 1
            )
            is_run_start = run_start_mask(rows, uncovered)
            endpoints = np.flatnonzero(
                uncovered & (is_run_start | np.roll(is_run_start, -1))
            )
            endpoints = endpoints[np.unique(codes[endpoints], return_index=True)[1]]
            flat_words = words.take(
                concat_ranges(windows[endpoints], np.full(len(endpoints), self.n_words))
            )
            word_lists = pa.ListArray.from_arrays(
                np.arange(len(endpoints) + 1) * self.n_words, flat_words
            )
            anchors = distinct["anchor"].take(rows[endpoints])
            yield pa.record_batch(
                {"anchor": anchors, "text": pc.binary_join(word_lists, " ")}
            )
            yield distinct.filter(counts > 1)


def cut_stretches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Extract a ``STRETCH_SCHEMA`` row for each of an (id, tie, text) row's ``outlines``."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        data, offsets = flatten_text_bytes(block["text"])
        rows = pc.list_parent_indices(block["outlines"]).to_numpy()
        *fields, sizes = block["outlines"].flatten().flatten()
        outlines = pa.record_batch(
            [block["id"].take(rows), block["tie"].take(rows), *fields],
            _schema_field_names(STRETCH_SCHEMA)[:-1],
        )
        starts = offsets[rows] + outlines["start"].to_numpy()
        ends = starts + sizes.to_numpy()
        bounds = [*np.flatnonzero(run_start_mask(starts // _BLOCK_BYTES)), len(starts)]
        for part in map(slice, bounds, bounds[1:]):
            yield outlines[part].append_column(
                "text", _extract_substrings(data, starts[part], ends[part])
            )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    # Copy to bytes first: Arrow never releases a memoryview, which would leak the underlying batch.
    view = memoryview(data)
    bounds = zip(starts.tolist(), ends.tolist(), strict=True)
    parts = [bytes(view[start:end]) for start, end in bounds]
    return pa.array(parts, pa.binary()).view(pa.string())


def _schema_field_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


class PassageAutomaton:
    """An Aho-Corasick automaton over words, which finds all of a shard's passages in one scan.

    Each digit of a word's encoding uses a separate alphabet, so a match cannot start mid-word.
    """

    def __init__(self, passages: pa.Array) -> None:
        words, lengths = split_words(passages, lower=False)
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        # Reserve one extra code for out-of-vocabulary words and the separator between texts.
        codes = np.arange(len(encoded.dictionary) + 1)
        positions = np.arange(_DIGITS_PER_WORD)
        base = math.ceil(len(codes) ** (1 / _DIGITS_PER_WORD)) + 1
        self._digits = (
            codes[:, None] // base**positions % base + base * positions + 1
        ).astype("<u4")
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        patterns = self._spell(encoded.indices.to_numpy())
        bounds = (lengths_to_offsets(lengths) * _DIGITS_PER_WORD).tolist()
        for start, end in zip(bounds, bounds[1:]):
            self._automaton.add_word(patterns[start:end])
        self._automaton.make_automaton()

    def _spell(self, codes: np.ndarray) -> str:
        return self._digits.take(codes, axis=0).tobytes().decode("utf-32-le")

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's text index, and its first and last word indices across all texts."""
        words, lengths = split_words(texts, lower=False)
        oov_code = len(self._vocabulary)
        codes = pc.index_in(words, self._vocabulary).fill_null(oov_code).to_numpy()
        matches = self._automaton.iter(
            self._spell(np.insert(codes, np.cumsum(lengths), oov_code))
        )
        last, size = (
            np.array(list(matches), np.int64).reshape(-1, 2).T // _DIGITS_PER_WORD
        )
        rows = np.searchsorted(np.cumsum(lengths + 1), last, side="right")
        return rows, last - rows - size + 1, last - rows


def locate(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield a ``SPAN_SCHEMA`` row per match. Input must be sorted by (shard, part, is_stretch)."""
    runs = _split_batches_by_key(batches, "shard", "part", "is_stretch")
    for _, shard_runs in groupby(runs, lambda run: run[0][:2]):
        automaton = None
        for (*_, is_stretch), group in groupby(shard_runs, itemgetter(0)):
            if not is_stretch:
                automaton = PassageAutomaton(
                    pa.concat_arrays([rows["text"] for _, rows in group])
                )
            elif automaton:
                for block in iter_text_blocks(map(itemgetter(1), group), _BLOCK_BYTES):
                    yield _find_occurrences(block, automaton)


def _find_occurrences(
    stretches: pa.RecordBatch, automaton: PassageAutomaton
) -> pa.RecordBatch:
    rows, first, last = automaton.find(stretches["text"])
    data, offsets = flatten_text_bytes(stretches["text"])
    starts, ends = word_bounds(data, offsets)
    word_shift = (
        stretches["first_word"].to_numpy() - np.searchsorted(starts, offsets[:-1])
    )[rows]
    byte_shift = (stretches["start"].to_numpy() - offsets[:-1])[rows]
    word_range = (first + word_shift, last + 1 + word_shift)
    span = (*word_range, starts[first] + byte_shift, ends[last] + byte_shift)
    key = (stretches[name].take(rows) for name in ("id", "tie"))
    return pa.record_batch(
        [*key, *(column.astype(np.int32) for column in span)],
        _schema_field_names(SPAN_SCHEMA),
    )


def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Remove disjoint spans, returning ``REMAINDER_SCHEMA``. Texts without spans are not copied."""
    n_words = np.zeros(len(texts), np.int64)
    for block in block_slices(texts, _BLOCK_BYTES):
        data, offsets = flatten_text_bytes(texts[block])
        in_word = _is_word_byte(data)
        after_separator = np.concatenate([[True], ~in_word])
        after_separator[offsets] = True
        is_word_start = in_word & after_separator[:-1]
        n_words[block] = [
            np.count_nonzero(part) for part in np.split(is_word_start, offsets[1:-1])
        ]

    def strip_spans(text: pa.Scalar, text_spans: pa.Scalar) -> bytes:
        content, (*_, starts, ends) = (
            memoryview(text.as_buffer()),
            text_spans.values.flatten(),
        )
        retained_ranges = zip(
            [0, *ends.to_pylist()], [*starts.to_pylist(), len(content)], strict=True
        )
        return b"".join(content[start:end] for start, end in retained_ranges)

    remainders = (
        strip_spans(texts[row], text_spans) if text_spans.is_valid else None
        for row, text_spans in enumerate(spans)
    )
    kept_texts = pa.array(remainders, pa.binary(), size=len(texts)).view(pa.string())
    return pa.StructArray.from_arrays(
        [pa.array(n_words), kept_texts], _schema_field_names(REMAINDER_SCHEMA)
    )
