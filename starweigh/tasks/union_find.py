"""Compute connected components within a single partition of edges using union-find."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return nodes, nodes[parents]


def roots_of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a (node, root) batch for one partition of a two-column edge list."""
    if batches := list(batches):
        src, dst = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        yield pa.record_batch(
            list(find_component_roots(src, dst)), names=["node", "root"]
        )
