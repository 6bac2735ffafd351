"""Assign trie node ids from a block of sorted words without materializing the trie."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starweigh.llm.kernels.arrays import (
    flatten_text_bytes,
    lengths_to_offsets,
    concat_ranges,
)

PATH_SCHEMA = "rank bigint, word_id bigint, nodes array<bigint>"


def assign_block_node_ids(
    block: pa.Table, start_id: int, *, shared_only: bool
) -> pa.Table:
    """Map a (rank, word_id, spelling, nodes, is_own) block of a sorted list to ``PATH_SCHEMA``.

    ``nodes[i]`` is the id of the node for the first i + 1 code points of the spelling. Rows where
    ``is_own`` is false are *boundary words*, at or beyond the ends of the block. Ids already
    assigned to a boundary word's path are reused; other nodes get new ids from ``start_id`` up.
    With ``shared_only``, each path is truncated at the last node it shares with another word.
    """
    block = block.sort_by([("spelling", "ascending")]).combine_chunks()
    encoded = block["spelling"].chunk(0).dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    lengths = pc.utf8_length(encoded.dictionary).to_numpy().astype(np.int64)
    text = flatten_text_bytes(encoded.dictionary)[0].tobytes().decode()
    chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
    starts = lengths_to_offsets(lengths)[:-1]
    depths = concat_ranges(0 * starts, lengths)
    lcp = _common_prefix_lengths(chars, depths, lengths)

    # At each depth, a new node starts wherever a word's prefix differs from the previous word's.
    by_depth = np.argsort(depths, kind="stable")
    is_new = depths >= np.repeat(lcp, lengths)
    local_ids = np.empty(len(chars), np.int64)
    local_ids[by_depth] = np.cumsum(is_new[by_depth]) - 1
    node_ids = start_id + np.arange(np.count_nonzero(is_new))
    assigned = block["nodes"].chunk(0)
    boundaries = word_indices[assigned.is_valid().to_numpy(zero_copy_only=False)]
    node_ids[local_ids[concat_ranges(starts[boundaries], lengths[boundaries])]] = (
        assigned.flatten().to_numpy()
    )

    is_own = block["is_own"].to_numpy()
    words = word_indices[is_own]
    path_lengths = (np.maximum(lcp, np.append(lcp[1:], 0)) if shared_only else lengths)[
        words
    ]
    nodes = pa.ListArray.from_arrays(
        lengths_to_offsets(path_lengths),
        node_ids[local_ids[concat_ranges(starts[words], path_lengths)]],
    )
    return (
        block.filter(is_own).select(["rank", "word_id"]).append_column("nodes", nodes)
    )


def _common_prefix_lengths(
    chars: np.ndarray, depths: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each word and its predecessor."""
    prev_lengths = np.append(0, lengths[:-1])
    prev_chars = chars[np.arange(len(chars)) - np.repeat(prev_lengths, lengths)]
    lcp = np.minimum(lengths, prev_lengths)
    mismatches = np.flatnonzero(chars != prev_chars)
    np.minimum.at(
        lcp, np.repeat(np.arange(len(lengths)), lengths)[mismatches], depths[mismatches]
    )
    return lcp
