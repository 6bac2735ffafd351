"""Find duplicate fixed-length byte substrings using sparse suffix arrays.

A *window* is a substring of that length. Its *anchor* is its minimizer: the k-gram with the
smallest hash (Schleimer, Wilkerson and Aiken 2003). Equal windows therefore have equal anchors at
the same offset. A *piece* is a run of consecutive windows that share an anchor.

Only suffixes that start at an anchor are sorted, bucketed by anchor: once in the original text and
once in the reversed text. Two windows are equal if and only if the longest common prefix (LCP) is
long enough in both directions.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

from starweigh.llm.kernels.arrays import (
    binary_array,
    flatten_text_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_text_blocks,
)
from starweigh.llm.kernels.deep_shallow import suffix_array, uint64_sliding_view

ANCHOR_SCHEMA = (
    "id bigint, tie bigint, anchors array<struct<anchor: bigint, times: int>>"
)
PIECE_SCHEMA = "anchor bigint, id bigint, tie bigint, start int, n_windows int, lead int, bytes binary"
SPAN_SCHEMA = "id bigint, tie bigint, start int, end int"

_ROW_DTYPE = np.dtype(
    [(name, np.int64) for name in ("anchor", "id", "tie")]
    + [(name, np.int32) for name in ("start", "n_windows", "lead")]
)
_BLOCK_BYTES = 2**20
# Select anchors for this many windows at a time so the working set fits in the CPU cache.
_WINDOW_BATCH_SIZE = 2**15
_PIECE_BATCH_SIZE = 2**14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """``PIECE_SCHEMA`` rows whose bytes start at offsets ``origins`` in a shared text buffer.

    ``start`` is the offset of the first window in its document, and ``lead`` is the offset of the
    anchor within that window.
    """

    rows: np.ndarray
    text: np.ndarray
    origins: np.ndarray

    @classmethod
    def of_batch(cls, batch: pa.RecordBatch) -> Self:
        """Build pieces from a ``PIECE_SCHEMA`` record batch."""
        rows = np.empty(len(batch), _ROW_DTYPE)
        for name in _ROW_DTYPE.names:
            rows[name] = batch[name].to_numpy()
        text, offsets = flatten_text_bytes(batch["bytes"])
        return cls(rows, text, offsets[:-1])

    def take(self, selection: np.ndarray | slice) -> Self:
        """Select pieces by index array, boolean mask or slice."""
        return replace(self, rows=self.rows[selection], origins=self.origins[selection])

    def trim(
        self, indices: np.ndarray, n_skipped: np.ndarray, n_windows: np.ndarray | int
    ) -> Self:
        """Trim the selected pieces to ``n_windows`` windows, skipping the first ``n_skipped``."""
        rows = self.rows[indices]
        rows["start"] += n_skipped
        rows["lead"] -= n_skipped
        rows["n_windows"] = n_windows
        return replace(self, rows=rows, origins=self.origins[indices] + n_skipped)

    def in_chunks(self) -> Iterator[Self]:
        """Yield chunks of at most ``_PIECE_BATCH_SIZE`` pieces."""
        for start in range(0, len(self.rows), _PIECE_BATCH_SIZE):
            yield self.take(slice(start, start + _PIECE_BATCH_SIZE))


@dataclass(frozen=True)
class RepeatFinder:
    """The three executor-side steps of the duplicate search. Window and anchor sizes are in bytes."""

    window: int
    anchor: int

    def list_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the anchor hashes and their occurrence counts for each (id, tie, text) row."""
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            pieces, doc_indices = self._cut(block)
            order = np.lexsort((pieces.rows["anchor"], doc_indices))
            anchors = pieces.rows["anchor"][order]
            run_starts = np.flatnonzero(run_start_mask(doc_indices, anchors))
            counts = np.diff(run_starts, append=len(doc_indices)).astype(np.int32)
            items = pa.StructArray.from_arrays(
                [anchors[run_starts], counts], ["anchor", "times"]
            )
            offsets = lengths_to_offsets(
                np.bincount(doc_indices[run_starts], minlength=len(block))
            )
            anchor_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), items)
            yield block.select(["id", "tie"]).append_column("anchors", anchor_lists)

    def send_pieces(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """For each (id, tie, text) row, yield the pieces whose anchor is listed in ``shared``.

        Duplicates within a block are detected map-side and emitted with null bytes. The remaining
        pieces with a ``hot`` anchor are split into single windows keyed by their own hashes. This
        avoids partition skew from a common phrase that appears in many different contexts.
        """
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            shared, hot = (
                block[name].flatten().to_numpy() for name in ("shared", "hot")
            )
            pieces, _ = self._cut(block)
            for chunk in pieces.take(
                np.isin(pieces.rows["anchor"], shared)
            ).in_chunks():
                deduped, duplicates = self._separate(chunk)
                yield _to_record_batch(_merge_adjacent_runs(duplicates), None)
                is_hot = np.isin(deduped.rows["anchor"], hot)
                yield self._with_bytes(deduped.take(~is_hot))
                yield from map(
                    self._with_bytes, self._singly(deduped.take(is_hot)).in_chunks()
                )

    def find_spans(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the spans covered by duplicate windows. Input pieces must be sorted by anchor."""
        carryover = []
        for batch in batches:
            has_bytes = batch["bytes"].is_valid()
            known_dups = Pieces.of_batch(batch).rows[
                ~has_bytes.to_numpy(zero_copy_only=False)
            ]
            pieces = Pieces.of_batch(
                pa.concat_batches([*carryover, batch.filter(has_bytes)])
            )
            deduped, new_dups = self._separate(pieces)
            # The last anchor may continue in the next batch, which only needs its first occurrences.
            pending = deduped.take(
                deduped.rows["anchor"] == batch["anchor"][-1].as_py()
            )
            carryover = [self._with_bytes(pending).cast(batch.schema)]
            runs = _merge_adjacent_runs(np.concatenate([known_dups, new_dups]))
            spans = {
                name: np.ascontiguousarray(runs[name])
                for name in ("id", "tie", "start")
            }
            spans["end"] = runs["start"] + runs["n_windows"] + (self.window - 1)
            yield pa.record_batch(spans)

    def _cut(self, block: pa.RecordBatch) -> tuple[Pieces, np.ndarray]:
        """Split a block of documents into pieces and return them with their source row indices."""
        text, offsets = flatten_text_bytes(block["text"])
        words = uint64_sliding_view(text)
        run_starts, run_anchors = self._pick_anchors(words, len(text) - self.window + 1)
        # Also end a piece where its windows would cross a document boundary.
        stops = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        bounds = np.sort(np.concatenate([run_starts, offsets, stops]))
        bounds = bounds[run_start_mask(bounds)]
        doc_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        valid = bounds[:-1] < stops[doc_indices]
        origins, n_windows, doc_indices = (
            bounds[:-1][valid],
            np.diff(bounds)[valid],
            doc_indices[valid],
        )
        anchors = run_anchors[np.searchsorted(run_starts, origins, side="right") - 1]

        rows = np.empty(len(origins), _ROW_DTYPE)
        rows["anchor"] = _hash_at(words, anchors, self.anchor)
        rows["id"], rows["tie"] = (
            block[name].to_numpy()[doc_indices] for name in ("id", "tie")
        )
        rows["start"], rows["lead"] = origins - offsets[doc_indices], anchors - origins
        rows["n_windows"] = n_windows
        return Pieces(rows, text, origins), doc_indices

    def _pick_anchors(
        self, words: np.ndarray, n_windows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets where the anchor changes, and the offset of each new anchor."""
        n_candidates = self.window - self.anchor + 1
        positions = np.arange(_WINDOW_BATCH_SIZE + n_candidates, dtype=np.uint64)
        run_starts = [np.empty(0, np.int64)]
        run_anchors = [np.empty(0, np.int64)]
        for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            n_positions = min(_WINDOW_BATCH_SIZE, n_windows - start) + n_candidates - 1
            batch_words = words[start : start + n_positions + self.anchor].astype(
                np.uint64
            )
            hashes = np.zeros(n_positions, np.uint64)
            for offset, unused_bits in _word_offsets(self.anchor):
                hashes += batch_words[offset : offset + n_positions] >> unused_bits
                hashes *= _HASH_MULTIPLIER
            # Pack the position into the low bits so that hash ties resolve to the leftmost one.
            minima = (hashes & np.uint64(2**64 - 2**32)) | positions[:n_positions]
            covered = 1
            while covered < n_candidates:
                step = min(covered, n_candidates - covered)
                minima = np.minimum(minima[:-step], minima[step:])
                covered += step
            changed = np.flatnonzero(run_start_mask(minima))
            run_starts.append(start + changed)
            run_anchors.append(start + (minima[changed] & 0xFFFFFFFF).astype(np.int64))
        run_starts = np.concatenate(run_starts)
        run_anchors = np.concatenate(run_anchors)
        is_new = run_start_mask(run_anchors)
        return run_starts[is_new], run_anchors[is_new]

    def _separate(self, pieces: Pieces) -> tuple[Pieces, np.ndarray]:
        """Split pieces into runs of first occurrences and runs of duplicates within this input."""
        _, groups, counts = np.unique(
            pieces.rows["anchor"], return_inverse=True, return_counts=True
        )
        unique = np.flatnonzero(counts[groups] == 1)
        shared = np.flatnonzero(counts[groups] > 1)
        rows = pieces.rows[shared]
        shared = shared[
            np.lexsort((rows["start"] + rows["lead"], rows["tie"], rows["id"]))
        ]
        is_first, is_duplicate = self._judge_windows(pieces.take(shared))

        indices, n_skipped, n_windows = _find_runs(is_duplicate)
        duplicates = pieces.trim(shared[indices], n_skipped, n_windows).rows
        indices, n_skipped, n_windows = _find_runs(is_first)
        deduped = pieces.trim(
            np.concatenate([shared[indices], unique]),
            np.concatenate([n_skipped, np.zeros_like(unique)]),
            np.concatenate([n_windows, pieces.rows["n_windows"][unique]]),
        )
        return deduped, duplicates

    def _judge_windows(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of first-occurrence and duplicate windows for pieces in corpus order.

        If a repeated input row yields the same window at the same position twice, it is marked as
        a first occurrence only once and does not count as a duplicate of itself.
        """
        rows = pieces.rows
        text = pieces.text
        n = len(pieces.rows)
        leads = np.ascontiguousarray(rows["lead"])
        n_windows = rows["n_windows"]
        anchors = pieces.origins + leads
        ends = pieces.origins + n_windows + self.window - 1
        forward_order, forward_lcp = suffix_array(text, anchors, ends, rows["anchor"])
        reverse_order, reverse_lcp = suffix_array(
            text[::-1], len(text) - anchors, len(text) - pieces.origins, rows["anchor"]
        )
        forward_rank = np.argsort(forward_order)
        reverse_rank = np.argsort(reverse_order)
        position = np.cumsum(
            run_start_mask(rows["id"], rows["tie"], rows["start"] + leads)
        )
        min_leads = leads - n_windows + 1

        n_leads = self.window - self.anchor + 1
        is_first, is_duplicate = np.zeros((2, n, n_leads), bool)
        for lead in range(n_leads):
            idx = np.flatnonzero((min_leads <= lead) & (lead <= leads))
            forward_groups = np.cumsum(forward_lcp < self.window - lead)[
                forward_rank[idx]
            ]
            reverse_groups = np.cumsum(reverse_lcp < lead)[reverse_rank[idx]]
            groups = forward_groups * (n + 1) + reverse_groups
            groups, idx = np.divmod(np.sort(groups * n + idx), max(n, 1))
            is_start = run_start_mask(groups)
            windows = leads[idx] - lead
            is_first[idx, windows] = is_start
            is_duplicate[idx, windows] = (
                position[idx] > position[idx[is_start]][np.cumsum(is_start) - 1]
            )
        return is_first, is_duplicate

    def _singly(self, pieces: Pieces) -> Pieces:
        counts = pieces.rows["n_windows"]
        indices = np.repeat(np.arange(len(counts)), counts)
        exploded = pieces.trim(indices, concat_ranges(np.zeros_like(counts), counts), 1)
        words = uint64_sliding_view(exploded.text)
        exploded.rows["anchor"] = _hash_at(words, exploded.origins, self.window)
        return exploded

    def _with_bytes(self, pieces: Pieces) -> pa.RecordBatch:
        lengths = pieces.rows["n_windows"] + (self.window - 1)
        data = pieces.text[concat_ranges(pieces.origins, lengths)]
        return _to_record_batch(
            pieces.rows, binary_array(data, lengths_to_offsets(lengths))
        )


def _word_offsets(n_bytes: int) -> list[tuple[int, int]]:
    """Return (byte offset, unused bits) for each 64-bit word needed to cover ``n_bytes``."""
    return [
        (offset, 8 * max(0, offset + 8 - n_bytes)) for offset in range(0, n_bytes, 8)
    ]


def _hash_at(words: np.ndarray, positions: np.ndarray, n_bytes: int) -> np.ndarray:
    hashes = np.zeros(len(positions), np.uint64)
    for offset, unused_bits in _word_offsets(n_bytes):
        hashes = mix64(hashes + (words[positions + offset] >> unused_bits))
    return hashes.view(np.int64)


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start column and length of each run of True values in a 2D mask."""
    rows, columns = np.nonzero(np.diff(mask, axis=1, prepend=False, append=False))
    return rows[::2], columns[::2], columns[1::2] - columns[::2]


def _merge_adjacent_runs(rows: np.ndarray) -> np.ndarray:
    """Merge adjacent runs of windows in the same document into a single row."""
    rows = rows[np.lexsort((rows["start"], rows["tie"], rows["id"]))]
    offsets = lengths_to_offsets(rows["n_windows"])
    starts = np.flatnonzero(
        run_start_mask(rows["id"], rows["tie"], rows["start"] - offsets[:-1])
    )
    merged = rows[starts]
    merged["n_windows"] = np.diff(offsets[starts], append=offsets[-1])
    merged["anchor"] = merged["id"] ^ merged["tie"]
    return merged


def _to_record_batch(rows: np.ndarray, data: pa.Array | None) -> pa.RecordBatch:
    columns = {name: np.ascontiguousarray(rows[name]) for name in _ROW_DTYPE.names}
    columns["bytes"] = pa.nulls(len(rows), pa.binary()) if data is None else data
    return pa.record_batch(columns)


def remove_spans(texts: pa.Array, spans: pa.Array, *, as_text: bool) -> pa.Array:
    """Remove byte spans from each text. With ``as_text``, also drop partial UTF-8 characters."""

    def remove_from_text(
        text: bytes | None, row_spans: list[dict] | None
    ) -> bytes | None:
        if not row_spans:
            return text
        bounds = [
            0,
            *(span[key] for span in row_spans for key in ("start", "end")),
            len(text),
        ]
        parts = [
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        if as_text:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    rows = zip(texts, spans, strict=True)
    cleaned = (
        remove_from_text(text.as_py(), row_spans.as_py()) for text, row_spans in rows
    )
    return pa.array(cleaned, pa.binary(), size=len(texts))
