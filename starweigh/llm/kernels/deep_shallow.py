"""Deep-shallow suffix sorting (Manzini and Ferragina 2004).

The input suffixes are already bucketed. Multikey quicksort (Bentley and Sedgewick 1997) sorts each
bucket to a shallow depth, partitioning all unsorted groups at once. Groups still tied at that depth
share long prefixes that quicksort would scan repeatedly, so blind tries sort them instead.
"""

import numpy as np

from starweigh.llm.kernels.arrays import mix64, run_start_mask

SHALLOW_DEPTH = 14

# Number of text bytes per quicksort symbol. The eighth byte stores the count of valid bytes.
_SYMBOL_BYTES = 7
_SYMBOL_MASKS = np.array([2**64 - 2 ** (64 - 8 * n) for n in range(8)], np.uint64)
# Blind trie branch key for a suffix that ends at the node.
_END = -1


def uint64_sliding_view(text: np.ndarray) -> np.ndarray:
    """Return a zero-padded view of the big-endian 64-bit word at each byte offset."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text) + 1, ">u8", padded, strides=(1,))


def suffix_array(
    text: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    buckets: np.ndarray,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes delimited by ``starts`` and ``ends`` within each bucket.

    Returns the sort order and the length of each sorted suffix's longest common prefix (LCP) with
    its predecessor. The LCP is -1 for the first suffix in a bucket.
    """
    words = uint64_sliding_view(text)
    order, tied_ranges = _multikey_quicksort(
        words, starts, ends, buckets, shallow_depth
    )
    data = text.tobytes()
    sorted_starts = starts[order].tolist()
    sorted_ends = ends[order].tolist()
    members = order.tolist()
    for low, high in tied_ranges:
        suffixes = [
            data[sorted_starts[rank] : sorted_ends[rank]] for rank in range(low, high)
        ]
        members[low:high] = _blind_sort(suffixes, members[low:high])
    order = np.array(members, np.int64)
    lcp = _common_prefix_lengths(words, starts[order], ends[order])
    return order, np.where(run_start_mask(buckets[order]), -1, lcp)


def _read_symbols(
    words: np.ndarray, positions: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    n_bytes = np.minimum(ends - positions, _SYMBOL_BYTES)
    return (words[positions] & _SYMBOL_MASKS[n_bytes]) | n_bytes.astype(np.uint64)


def _multikey_quicksort(
    words: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    buckets: np.ndarray,
    max_depth: int,
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Sort suffixes up to ``max_depth`` and return the order and the ranges that are still tied."""
    order, ranks = np.argsort(buckets), np.arange(len(starts))
    depths, is_group_start, tied_ranges = (
        np.zeros_like(order),
        run_start_mask(buckets[order]),
        [],
    )
    while len(ranks):
        members = order[ranks]
        symbols = _read_symbols(words, starts[members] + depths, ends[members])
        group_starts = np.flatnonzero(is_group_start)
        sizes = np.diff(group_starts, append=len(ranks))
        pivot_offsets = (mix64(members[group_starts] + sizes) >> 1).astype(
            np.int64
        ) % sizes
        pivots = np.repeat(symbols[group_starts + pivot_offsets], sizes)
        partition_ids = (
            3 * np.cumsum(is_group_start) + (symbols >= pivots) + (symbols > pivots)
        )
        permutation = np.argsort(partition_ids, kind="stable")
        order[ranks] = members[permutation]

        # Only the partition equal to the pivot advances to the next symbol, if there is one.
        symbols, is_group_start = symbols[permutation], run_start_mask(
            partition_ids[permutation]
        )
        equals_pivot = symbols == pivots
        depths = depths + _SYMBOL_BYTES * equals_pivot
        is_group_end = np.append(is_group_start[1:], True)
        is_sorted = (is_group_start & is_group_end) | (
            equals_pivot & ((symbols & 7) < _SYMBOL_BYTES)
        )
        needs_deep_sort = ~is_sorted & (depths >= max_depth)
        lows = ranks[needs_deep_sort & is_group_start]
        highs = ranks[needs_deep_sort & is_group_end] + 1
        tied_ranges += zip(lows.tolist(), highs.tolist(), strict=True)
        is_active = ~(is_sorted | needs_deep_sort)
        ranks, depths, is_group_start = (
            arr[is_active] for arr in (ranks, depths, is_group_start)
        )
    return order, tied_ranges


def _blind_sort(suffixes: list[bytes], members: list[int]) -> list[int]:
    """Sort ``members`` by suffix using a blind trie, which stores only depths and branching bytes.

    Each suffix follows the branching bytes to a leaf and is compared with that leaf only. The
    first mismatch determines the insertion point. Internal nodes are (depth, branches) tuples and
    leaves are the suffixes themselves.
    """
    root = {_END: suffixes[0]}
    members_by_suffix = {}
    for suffix, member in zip(suffixes, members, strict=True):
        members_by_suffix.setdefault(suffix, []).append(member)
        leaf = root[_END]
        while isinstance(leaf, tuple):
            depth, branches = leaf
            branch = _byte_at(suffix, depth)
            leaf = branches[branch if branch in branches else next(iter(branches))]
        if leaf == suffix:
            continue
        split_depth = _first_mismatch_index(leaf, suffix)
        branches, branch = root, _END
        while (
            isinstance(node := branches.get(branch), tuple) and node[0] <= split_depth
        ):
            branches, branch = node[1], _byte_at(suffix, node[0])
        new_branches = {
            _byte_at(leaf, split_depth): node,
            _byte_at(suffix, split_depth): suffix,
        }
        branches[branch] = suffix if node is None else (split_depth, new_branches)

    sorted_members, stack = [], [root[_END]]
    while stack:
        if isinstance(node := stack.pop(), tuple):
            stack += (node[1][branch] for branch in sorted(node[1], reverse=True))
        else:
            sorted_members += members_by_suffix[node]
    return sorted_members


def _byte_at(suffix: bytes, depth: int) -> int:
    return suffix[depth] if depth < len(suffix) else _END


def _first_mismatch_index(a: bytes, b: bytes) -> int:
    min_length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:min_length]) ^ int.from_bytes(b[:min_length])
    return min_length - (diff_bits.bit_length() + 7) // 8


def _common_prefix_lengths(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(starts), np.int64)
    limits = np.minimum(ends - starts, np.roll(ends - starts, 1))
    ranks = np.arange(1, len(starts))
    while len(ranks):
        n_matched = lengths[ranks]
        diff_bits = (
            words[starts[ranks] + n_matched] ^ words[starts[ranks - 1] + n_matched]
        )
        n_equal = 8 - np.searchsorted(
            256 ** np.arange(8, dtype=np.uint64), diff_bits, "right"
        )
        lengths[ranks] = n_matched = np.minimum(n_matched + n_equal, limits[ranks])
        ranks = ranks[(n_equal == 8) & (n_matched < limits[ranks])]
    return lengths
