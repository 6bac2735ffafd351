"""Tests for the n-gram kernels, run without Spark."""

import weakref
from collections import Counter

import numpy as np
import pytest

from starweigh.llm.kernels import ngrams


@pytest.mark.parametrize("n_columns", [0, 1, 500])
def test_sum_by_matches_counter(n_columns):
    ids = np.array([-(2**63), -1, 0, 1, 2**63 - 1])
    keys = np.random.default_rng(0).choice(ids, (2, n_columns))
    distinct_keys, sums = ngrams.sum_by(keys, np.ones(n_columns))
    assert dict(zip(map(tuple, distinct_keys.T), sums, strict=True)) == Counter(
        map(tuple, keys.T)
    )


def test_coalesce_releases_references_to_yielded_matrices():
    coalesced = ngrams._coalesce_matrices(
        (np.full((2, 3), n) for n in range(5)), size=6
    )
    first_ref = weakref.ref(next(coalesced))
    assert first_ref() is None
    assert [matrix[0].tolist() for matrix in coalesced] == [
        [2, 2, 2, 3, 3, 3],
        [4, 4, 4],
    ]
