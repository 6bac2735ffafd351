"""Spherical k-means (Dhillon and Modha 2001) and blockwise cosine similarity."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starweigh.llm.kernels.arrays import lengths_to_offsets
from starweigh.tasks.union_find import find_component_roots

# Limits the number of dot products held in memory at once.
_MAX_PRODUCTS_PER_BATCH = 2**19
_ROUNDING_TOLERANCE = 1e-7
_MIN_SAMPLES_PER_CELL = 8
_K_MEANS_ITERATIONS = 10


def normalise_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalise non-zero vectors as float64, then truncate or zero-pad them to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(lengths)
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    values /= np.repeat(
        np.sqrt(np.add.reduceat(values * values, offsets[:-1])), lengths
    )
    if (lengths == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(vectors), width))
    columns = np.arange(len(values)) - np.repeat(offsets[:-1], lengths)
    matrix[np.arange(width) < lengths[:, None]] = values[columns < width]
    return matrix


def _batched_dot_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    step = max(1, _MAX_PRODUCTS_PER_BATCH // len(right))
    for start in range(0, len(left), step):
        yield slice(start, start + step), left[start : start + step] @ right.T


def spherical_k_means(
    sample: np.ndarray, n_cells: int, n_iterations: int
) -> np.ndarray:
    """Fit unit centroids to a shuffled sample of unit vectors, initialising from its first rows."""
    centroids = sample[:n_cells].copy()
    for _ in range(n_iterations):
        sums = np.zeros_like(centroids)
        for rows, cosines in _batched_dot_products(sample, centroids):
            np.add.at(sums, cosines.argmax(axis=1), sample[rows])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def fit_cell_centroids(sample: pa.ChunkedArray, n_cells: int) -> np.ndarray:
    """Fit ``n_cells`` centroids to a shuffled sample, or fewer if the sample is too small."""
    if not len(sample):
        return np.ones((1, 1))
    unit_vectors = normalise_vectors(
        sample.combine_chunks(), pc.max(pc.list_value_length(sample)).as_py()
    )
    n_cells = max(1, min(n_cells, len(unit_vectors) // _MIN_SAMPLES_PER_CELL))
    return spherical_k_means(unit_vectors, n_cells, _K_MEANS_ITERATIONS)


def assign_cells(vectors: pa.Array, centroids: np.ndarray, margin: float) -> pa.Array:
    """Assign each vector a primary cell (``home``) and secondary cells (``visits``).

    The primary cell has the nearest centroid. Secondary cells have a boundary within ``margin``.
    """
    primary_cells = []
    secondary_cells = []
    n_secondary = []
    squared_norms = (centroids * centroids).sum(axis=1)
    for _, cosines in _batched_dot_products(
        normalise_vectors(vectors, centroids.shape[1]), centroids
    ):
        primary = cosines.argmax(axis=1)
        squared_distances = (
            squared_norms[primary, None]
            + squared_norms
            - 2 * centroids[primary] @ centroids.T
        )
        cosine_gaps = cosines.max(axis=1, keepdims=True) - cosines
        in_margin = (
            cosine_gaps
            <= margin * np.sqrt(np.maximum(squared_distances, 0)) + _ROUNDING_TOLERANCE
        )
        in_margin[np.arange(len(primary)), primary] = False
        primary_cells.append(primary)
        secondary_cells.append(np.nonzero(in_margin)[1])
        n_secondary.append(in_margin.sum(axis=1))
    offsets = pa.array(lengths_to_offsets(np.concatenate(n_secondary)), pa.int32())
    secondary_lists = pa.ListArray.from_arrays(
        offsets, pa.array(np.concatenate(secondary_cells), pa.int32())
    )
    columns = [pa.array(np.concatenate(primary_cells), pa.int32()), secondary_lists]
    return pa.StructArray.from_arrays(columns, ["home", "visits"])


def _make_pair_ownership_check(
    rows: pa.Table, cell_col: str, primary_col: str, secondary_col: str
) -> Callable:
    """Return a predicate for whether this cell owns a pair of rows, at one partitioning level.

    Only the owner counts the pair's link. It must be the primary cell of one of the rows. If each
    row's primary cell is a secondary cell of the other, the lower cell ID owns the pair.
    """
    cell_id = rows[cell_col][0].as_py()
    primary_cells = rows[primary_col].to_numpy()
    secondary_lists = rows[secondary_col].combine_chunks()
    row_indices = pc.list_parent_indices(secondary_lists).to_numpy().astype(np.int64)
    row_cell_keys = (row_indices << 32) + secondary_lists.flatten().to_numpy()

    def owns_pair(row: np.ndarray, other: np.ndarray) -> np.ndarray:
        owned_by_lower_cell = (primary_cells[other] < cell_id) & np.isin(
            (row << 32) + primary_cells[other], row_cell_keys
        )
        return (primary_cells[row] == cell_id) & ~owned_by_lower_cell

    return lambda left, right: owns_pair(left, right) | owns_pair(right, left)


def link_blocks(rows: pa.Table, threshold: float) -> pa.Table:
    """Return (node, n_links, root) for each vector with a match in one block pair of a cell.

    Block ``low`` holds vectors whose primary cell is this one. Block ``high`` is the same block,
    another primary block, or a block of secondary assignments. Links are counted, but only a
    spanning forest of them is returned.
    """
    low, high, width = (rows[name][0].as_py() for name in ("low", "high", "width"))
    nodes, copies, blocks = (
        rows[name].to_numpy() for name in ("node", "copies", "block")
    )
    unit_vectors = normalise_vectors(rows["embedding"].combine_chunks(), width)
    left_rows = np.flatnonzero(blocks == low)
    right_rows = np.flatnonzero(blocks == high)
    region_owns_pair = _make_pair_ownership_check(
        rows, "region", "home_region", "visited_regions"
    )
    cell_owns_pair = _make_pair_ownership_check(rows, "cell", "home", "visits")

    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for chunk, cosines in (
        _batched_dot_products(unit_vectors[left_rows], unit_vectors[right_rows])
        if len(right_rows)
        else ()
    ):
        left_matches, right_matches = np.nonzero(cosines >= threshold)
        left = left_rows[chunk][left_matches]
        right = right_rows[right_matches]
        should_count = left < right if low == high else cell_owns_pair(left, right)
        should_count &= region_owns_pair(left, right)
        left = left[should_count]
        right = right[should_count]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        old_roots, new_roots = find_component_roots(roots[left], roots[right])
        root_mapping = np.arange(len(rows))
        root_mapping[old_roots] = new_roots
        roots = root_mapping[roots]
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )
