"""Test embedding deduplication against a brute-force pairwise comparison."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starweigh.llm import embedding_dedup, jobs, jobs_sql
from starweigh.llm.embedding_dedup import (
    fit_centroids,
    find_near_duplicate_vectors,
    estimate_reach_for_recall,
)
from starweigh.llm.tables import SCHEMAS
from tests.compare import assert_same_rows
from tests.llm.samples import (
    collect_checked,
    run_corpus_sql,
    documents,
    components_by_node,
    with_clashing_columns,
)

EMBEDDINGS_SCHEMA = SCHEMAS["embeddings"]
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    unit_vectors = {}
    for index, (_, embedding, label) in enumerate(rows):
        vector = np.array(embedding or [], np.float32).astype(float)
        if label is not None and np.isfinite(vector).all() and vector.any():
            unit_vectors[index] = vector / np.linalg.norm(vector)
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if rows[a][2] == rows[b][2] and len(unit_vectors[a]) == len(unit_vectors[b])
        if unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    min_ids = [
        min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )
        for component in components_by_node(len(rows), edges)
    ]
    return [
        (row[0], n, min_id, row[0] == min_id)
        for row, n, min_id in zip(rows, degrees, min_ids)
    ]


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Low-dimensional vectors, so many similar pairs cross cell boundaries, plus one dense cluster."""
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(500, 4)) * rng.uniform(0.1, 9, (500, 1))
    cluster = 1 + 0.08 * rng.normal(size=(250, 4))
    rows = [
        (n, vector.tolist(), n % 2)
        for n, vector in enumerate(np.vstack([scattered, cluster]))
    ]
    invalid_vectors = [
        [1.0, 1.0, 1.0, value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    invalid_vectors += [None, [], [0.0] * 4]
    return [
        *rows,
        *((1000 + n, embedding, 0) for n, embedding in enumerate(invalid_vectors * 2)),
        *((1100 + n, [1.0] * 4, None) for n in range(2)),
        *((1200 + n, [1.0] * (3 + n // 2 * 3), 0) for n in range(4)),
        *[(1300, [2.0] * 4, 1)] * 3,
        *[(None, [1e30, -1e30, 1e-30, 0.0], 7)] * 2,
        (None, [3.0] * 4, 1),
    ]


def test_cell_and_block_partitioning_finds_all_similar_pairs(any_spark, vectors):
    df = with_clashing_columns(
        documents(any_spark, vectors, EMBEDDINGS_SCHEMA), "copies", "N_Links"
    )
    rows = collect_checked(find_near_duplicate_vectors(df, cell_size=40))
    assert_same_rows(
        [[row[name] for name in RESULT_COLUMNS] for row in rows],
        brute_force_dedup(vectors),
    )


def test_reduced_reach_retains_high_recall(spark, vectors):
    actual = find_near_duplicate_vectors(
        documents(spark, vectors, EMBEDDINGS_SCHEMA), cell_size=40, reach=0.5
    )
    n_found = sum(row.n_links for row in actual.collect())
    assert (
        0.9
        < n_found / sum(n_links for _, n_links, *_ in brute_force_dedup(vectors))
        < 1
    )


def test_two_level_partitioning_finds_all_similar_pairs(spark, vectors, monkeypatch):
    cell_counts = []
    original_links = embedding_dedup._links

    def spy_links(assignments, *args):
        cell_counts.append(assignments.select("region", "cell").distinct().count())
        return original_links(assignments, *args)

    monkeypatch.setattr(embedding_dedup, "_links", spy_links)
    df = documents(spark, vectors, EMBEDDINGS_SCHEMA)
    actual = find_near_duplicate_vectors(df, cell_size=20, sample_values=6 * 48)
    assert_same_rows(actual.select(*RESULT_COLUMNS), brute_force_dedup(vectors))
    assert cell_counts[0] > 3 * len(
        fit_centroids(df.filter("vec_id < 750"), 20, 4 * 48)
    )


def test_reduced_reach_limits_replication_in_high_dimensions(
    spark, tmp_path, monkeypatch
):
    assignment_counts = []
    original_links = embedding_dedup._links
    n_dims = 384

    def spy_links(assignments, *args):
        assignment_counts.append(assignments.count())
        return original_links(assignments, *args)

    def normalize(matrix):
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    monkeypatch.setattr(embedding_dedup, "_links", spy_links)
    rng = np.random.default_rng(2)
    for n_pairs in (1000, 10_000):
        base = normalize(rng.normal(size=(n_pairs, n_dims)))
        noise = rng.normal(size=(n_pairs, n_dims))
        noise = normalize(noise - base * (base * noise).sum(axis=1, keepdims=True))
        embeddings = np.vstack([base, 0.981 * base + math.sqrt(1 - 0.981**2) * noise])
        columns = {
            "vec_id": range(len(embeddings)),
            "embedding": list(embeddings),
            "label": [0] * len(embeddings),
        }
        pq.write_table(pa.table(columns), path := f"{tmp_path}/{n_pairs}.parquet")
        reach = estimate_reach_for_recall(0.95, n_dims)
        actual = find_near_duplicate_vectors(
            spark.read.parquet(path), cell_size=80, reach=reach
        )
        assert actual.filter("n_links = 1").count() >= 0.95 * len(embeddings)
    replication_2k = assignment_counts[0] / 2000
    replication_20k = assignment_counts[1] / 20_000
    assert replication_20k < min(1.6 * replication_2k, 3)


def test_centroids_are_normalized_and_fit_on_bounded_sample(spark, vectors):
    df = documents(spark, vectors[:750], EMBEDDINGS_SCHEMA)
    centroids = fit_centroids(df, cell_size=10, sample_values=4 * 80)
    assert centroids.shape == (10, 4)
    assert np.linalg.norm(centroids, axis=1) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, None, 0), (2, [1.0], None)]])
def test_handles_input_without_comparable_vectors(spark, rows):
    actual = find_near_duplicate_vectors(
        documents(spark, rows, EMBEDDINGS_SCHEMA)
    ).select(*RESULT_COLUMNS)
    assert_same_rows(actual, [(vec_id, 0, vec_id, True) for vec_id, *_ in rows])


def test_job_matches_reference_sql(spark, medium_site):
    expected = run_corpus_sql(jobs_sql.SIMILAR_EMBEDDING_GROUPS, medium_site)
    assert_same_rows(jobs.group_similar_embeddings(spark, medium_site), expected)
