"""Find near-duplicate embeddings by comparing vectors within spherical k-means cells.

Disjoint cells would miss links that cross a cell boundary. Two linked vectors on opposite sides of
a boundary are at most a known distance apart, so one of them is within half that distance of it.
Each vector is therefore replicated to every cell with a boundary that close, so no link is missed.

In hundreds of dimensions most boundaries are that close, but few links are perpendicular to one.
``estimate_reach_for_recall`` gives the much smaller margin needed for a target recall in that case.

If the sample size allows too few cells, each becomes a *region* with its own second-level k-means.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
)

from starweigh.llm.frames import join_results, store
from starweigh.llm.kernels import cosine
from starweigh.operators.components import find_roots
from starweigh.operators.joins import lookup
from starweigh.storage.scratch import scratch_scope

THRESHOLD = 0.98
CELL_SIZE = 2048
SAMPLE_VALUES = 2**23

_SAMPLED_PER_CELL = 64
_CELL = ("label", "width", "region", "cell")
_AS_REGIONS = {"cell": "region", "home": "home_region", "visits": "visited_regions"}


def find_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    threshold: float = THRESHOLD,
    cell_size: int = CELL_SIZE,
    sample_values: int = SAMPLE_VALUES,
    reach: float = 1.0,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to (vec_id, embedding, label) rows.

    Two rows are linked if they have the same non-null label and their cosine similarity is at least
    the threshold. Vectors of different dimensions are not compared. Null, empty and zero vectors,
    and those with a null or non-finite element, have no links. Duplicate rows link to each other.

    ``component_id`` is the smallest ``vec_id`` in the connected component, and ``kept`` marks the
    rows with that id. A component whose ids are all null has a null id and is kept. Empty input
    gives empty output. Other columns pass through; any named like a result column are replaced.

    Args:
        cell_size: Target number of distinct vectors per cell, and per block within a cell.
        sample_values: Maximum number of scalar values sampled to fit the centroids. The limit is
            approximate for per-region fits. All rows are assigned, whether sampled or not.
        reach: Fraction of the lossless margin within which a vector is replicated to other cells.
            1 is exact. Lower values are faster, especially in high dimensions, but may miss links.
    """
    key = {
        f"digest_{seed}": xxhash64(lit(seed), "label", "embedding") for seed in range(2)
    }
    key = {name: when(_is_valid_vector(), digest) for name, digest in key.items()}
    with scratch_scope(vectors.sparkSession) as scope:
        valid_vectors = vectors.select("vec_id", "label", "embedding").filter(
            _is_valid_vector()
        )
        grouped = valid_vectors.withColumns(key).groupBy(*key, "label", "embedding")
        distinct = grouped.agg(
            count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        nodes = store(distinct.withColumn("node", monotonically_increasing_id()))

        centroids = fit_centroids(nodes, cell_size, sample_values)
        margin = reach * math.sqrt(2 - 2 * threshold) / 2
        assignments = _assign_to_cells(nodes, centroids, margin)
        if 2 * len(centroids) * cell_size < nodes.count():
            sample_size = max(1, sample_values // centroids.shape[1])
            assignments = _subdivide_cells(assignments, cell_size, sample_size, margin)
        else:
            assignments = assignments.selectExpr(
                "*",
                "0 AS region",
                "0 AS home_region",
                "array_repeat(0, 0) AS visited_regions",
            )
        links = store(_links(assignments, threshold, cell_size))
        degrees = store(links.groupBy("node").agg(F.sum("n_links").alias("n_links")))
        roots = find_roots(links.select("node", "root"))

        linked = lookup(nodes.drop("label", "embedding"), degrees, roots, on="node")
        linked = linked.withColumns(
            {
                "root": coalesce("root", "node"),
                "n_links": coalesce("n_links", lit(0)) + col("copies") - 1,
            }
        )
        linked = store(linked.filter("n_links > 0"))
        component_ids = store(
            linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        results = lookup(linked, component_ids, on="root").select(
            *key, "n_links", "component_id"
        )
        results = scope.keep(store(results))
    annotated = join_results(vectors, results, key, salt=col("vec_id")).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", "vec_id"),
        }
    )
    return annotated.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def estimate_reach_for_recall(recall: float, n_dims: int) -> float:
    """Estimate the ``reach`` needed for about this recall or better, even on links at the threshold.

    Assumes that the difference between two linked vectors is isotropic. Its component across a
    boundary is then normally distributed, with a standard deviation of its norm / sqrt(``n_dims``).
    """
    if not 0 < recall <= 1:
        raise ValueError(f"Recall lies above 0 and at most at 1, not at {recall}")
    if recall == 1:
        return 1.0
    return min(1.0, NormalDist().inv_cdf((1 + recall) / 2) / math.sqrt(max(n_dims, 1)))


def fit_centroids(vectors: DataFrame, cell_size: int, sample_values: int) -> np.ndarray:
    """Fit spherical k-means on a bounded sample of a materialized table of distinct, valid vectors."""
    n_vectors, n_dims = vectors.agg(count("*"), F.max(size("embedding"))).first()
    if not n_vectors:
        return np.ones((1, 1))
    n_cells = math.ceil(n_vectors / cell_size)
    sample_size = max(1, min(_SAMPLED_PER_CELL * n_cells, sample_values // n_dims))
    sample = vectors.select("embedding", _uniform_hash("embedding").alias("draw"))
    sample = sample.filter(
        col("draw") * n_vectors < 2 * sample_size + _SAMPLED_PER_CELL
    )
    return cosine.fit_cell_centroids(
        sample.orderBy("draw").limit(sample_size).toArrow()["embedding"], n_cells
    )


def _uniform_hash(*columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(2**53)) / 2**53


def _is_valid_vector() -> Column:
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    # Spark sorts NaN above infinity, and array_contains returns null when the value is absent
    # from an array that contains nulls.
    all_finite = (max_value < math.inf) & ~array_contains("embedding", -math.inf)
    return col("label").isNotNull() & all_finite & ((min_value != 0) | (max_value != 0))


def _assign_to_cells(
    nodes: DataFrame, centroids: np.ndarray, margin: float
) -> DataFrame:
    """Return one row per vector for its home cell, plus a replica for each cell within the margin."""

    @arrow_udf("home int, visits array<int>")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return cosine.assign_cells(embeddings, centroids, margin)

    columns = ("node", "copies", "label", "embedding", size("embedding").alias("width"))
    return _explode_cell_assignments(
        nodes.withColumn("cells", assign_cells("embedding")).select(*columns, "cells.*")
    )


def _subdivide_cells(
    placed: DataFrame, cell_size: int, sample_size: int, margin: float
) -> DataFrame:
    """Turn each cell into a region, and assign its home vectors and replicas to cells within it.

    Each task fits one region's centroids or assigns part of its rows, so none holds a whole region.
    """

    def fit_region(sample: pa.Table) -> pa.Table:
        n_cells = math.ceil(sample["n_own"][0].as_py() / cell_size)
        centroids = cosine.fit_cell_centroids(
            sample.sort_by("draw")["embedding"], n_cells
        )
        centroid_array = pa.array([list(centroids)], pa.list_(pa.list_(pa.float64())))
        return sample.select(["region", "parts"])[:1].append_column(
            "centroids", centroid_array
        )

    def assign_cells(rows: pa.Table, model: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({})
        centroids = np.array(model["centroids"][0].as_py() if len(model) else [[1.0]])
        cells = cosine.assign_cells(
            rows["embedding"].combine_chunks(), centroids, margin
        )
        return rows.append_column("cells", cells)

    members = placed.withColumnsRenamed(_AS_REGIONS)
    region_sizes = members.groupBy("region").agg(
        expr("count_if(region = home_region) AS n_own"),
        ceil(count("*") / sample_size).alias("parts"),
    )
    with_sizes = lookup(members, store(region_sizes), on="region")
    home_vectors = with_sizes.filter("region = home_region").withColumn(
        "draw", _uniform_hash("label", "embedding")
    )
    sample = home_vectors.filter(col("draw") * col("n_own") < sample_size).groupBy(
        "region"
    )
    models = sample.applyInArrow(
        fit_region, "region int, parts bigint, centroids array<array<double>>"
    )
    replicated_models = store(models).withColumn(
        "part", expr("explode(sequence(0L, parts - 1))")
    )
    salted = with_sizes.select(
        *members.columns, expr("pmod(xxhash64(node), parts) AS part")
    )
    schema = f"{salted.schema.toNullable().toDDL()}, cells struct<home: int, visits: array<int>>"
    cogrouped = salted.groupBy("region", "part").cogroup(
        replicated_models.groupBy("region", "part")
    )
    return _explode_cell_assignments(
        cogrouped.applyInArrow(assign_cells, schema).select(*members.columns, "cells.*")
    )


def _explode_cell_assignments(assignments: DataFrame) -> DataFrame:
    exploded = store(assignments).withColumn(
        "cell", expr("explode(array_prepend(visits, home))")
    )
    return exploded.withColumn("visits", expr("IF(cell = home, visits, array())"))


def _links(placed: DataFrame, threshold: float, block_size: int) -> DataFrame:
    """Split each cell into blocks, and compare each home-vector block with all blocks in the cell."""
    block_counts = placed.groupBy(*_CELL).agg(
        ceil(expr("count_if(cell = home)") / block_size).alias("home_blocks"),
        ceil(expr("count_if(cell != home)") / block_size).alias("visitor_blocks"),
    )
    with_counts = lookup(placed, store(block_counts), on=_CELL).filter(
        "home_blocks > 0"
    )
    block_id = """IF(cell = home, pmod(xxhash64(node), home_blocks),
                  home_blocks + pmod(xxhash64(node), visitor_blocks))"""
    partner_ids = "sequence(0L, home_blocks + IF(cell = home, visitor_blocks, 0) - 1)"
    block_pairs = with_counts.selectExpr(
        "*", f"{block_id} AS block", f"explode({partner_ids}) AS partner"
    ).select(
        *placed.columns,
        "block",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    )

    def compare_blocks(rows: pa.Table) -> pa.Table:
        return cosine.link_blocks(rows, threshold)

    schema = "node bigint, n_links bigint, root bigint"
    return block_pairs.groupBy(*_CELL, "low", "high").applyInArrow(
        compare_blocks, schema
    )
