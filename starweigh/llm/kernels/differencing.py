"""Multiway number partitioning by largest differencing (Karmarkar and Karp 1982)."""

import heapq
import math
from collections.abc import Sequence

# (total size, item indices). Partial partitions omit their empty subsets.
Subset = tuple[int, tuple[int, ...]]


def partition(sizes: Sequence[int], n_subsets: int) -> list[Subset]:
    """Split items into at most ``n_subsets`` balanced subsets, sorted by descending total.

    Each item starts as its own partial partition. The two partitions with the largest spread are
    merged, pairing the largest subset of each with the smallest of the other, until one remains.
    """
    heap = [(-size, item, [(size, (item,))]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie_breaker, first = heapq.heappop(heap)
        merged = _merge_partitions(first, heap[0][2], n_subsets)
        min_total = merged[-1][0] if len(merged) == n_subsets else 0
        heapq.heapreplace(heap, (min_total - merged[0][0], tie_breaker, merged))
    return heap[0][2] if heap else []


def _merge_partitions(
    first: list[Subset], second: list[Subset], n_subsets: int
) -> list[Subset]:
    # The largest subsets on each side pair with the other side's empty subsets and are unchanged.
    n_first_unpaired = n_subsets - len(second)
    n_second_unpaired = n_subsets - len(first)
    pairs = zip(
        first[n_first_unpaired:], reversed(second[n_second_unpaired:]), strict=True
    )
    merged = [(a_total + b_total, a + b) for (a_total, a), (b_total, b) in pairs]
    return sorted(
        first[:n_first_unpaired] + second[:n_second_unpaired] + merged, reverse=True
    )


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into as few balanced windows as differencing allows.

    The window count starts at a lower bound. While any window exceeds ``capacity``, the count grows
    by the number of windows needed to hold the excess. Returns the item indices for each window.
    """
    if any(not 0 <= size <= capacity for size in sizes):
        raise ValueError(
            f"Pieces must be cut to at most {capacity} tokens before packing"
        )
    full_windows = [[item] for item, size in enumerate(sizes) if size == capacity]
    remaining = [item for item, size in enumerate(sizes) if size < capacity]
    remaining_sizes = [sizes[item] for item in remaining]
    n_large = sum(2 * size > capacity for size in remaining_sizes)
    n_windows = max(1, n_large, math.ceil(sum(remaining_sizes) / capacity))
    while True:
        subsets = partition(remaining_sizes, n_windows)
        excess = sum(max(0, total - capacity) for total, _ in subsets)
        if not excess:
            return full_windows + [
                [remaining[item] for item in sorted(items)] for _, items in subsets
            ]
        n_windows += math.ceil(excess / capacity)
