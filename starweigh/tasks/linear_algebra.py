"""Vectorized solver for batches of small systems of normal equations."""

import math

import numpy as np
import pyarrow as pa


def build_symmetric_matrices(packed_upper: np.ndarray) -> np.ndarray:
    """Build symmetric matrices from upper triangles packed row-major along the last axis."""
    size = math.isqrt(2 * packed_upper.shape[-1])
    rows, columns = np.triu_indices(size)
    matrices = np.empty((*packed_upper.shape[:-1], size, size))
    matrices[..., rows, columns] = packed_upper
    matrices[..., columns, rows] = packed_upper
    return matrices


def solve_ridge(gram: pa.Array, moment: pa.Array, penalty: pa.Array) -> pa.Array:
    """Solve (gram + penalty * I) x = moment for each row."""
    matrices = build_symmetric_matrices(
        gram.flatten().to_numpy().reshape(len(gram), -1)
    )
    size = matrices.shape[-1]
    matrices += penalty.to_numpy()[:, None, None] * np.eye(size)
    solutions = np.linalg.solve(
        matrices, moment.flatten().to_numpy().reshape(-1, size, 1)
    )
    offsets = np.arange(len(gram) + 1, dtype=np.int32) * size
    return pa.ListArray.from_arrays(offsets, solutions.ravel())
