"""Connected components of the bipartite user-movie graph, where each rating is an edge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starweigh.operators.joins import lookup, select_with_row_id
from starweigh.storage.scratch import materialize, release, scratch_scope
from starweigh.tasks.union_find import roots_of_batches

# At or below this edge count, contraction stops: union-find in a single task is fast enough.
MAX_LOCAL_EDGES = 50_000


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return each user and movie with its component id (the smallest user id) and component size.

    Each user is first contracted into one of their movies, which leaves a movie-only graph.
    """
    edges = select_with_row_id(ratings, "user_id", "movie_id")
    user_nodes = materialize(
        edges.groupBy("user_id").agg(F.min("movie_id").alias("node"))
    )
    roots = find_roots(
        lookup(edges, user_nodes, on="user_id").select("node", "movie_id")
    )

    users = user_nodes.selectExpr("'user' AS node_type", "user_id AS node_id", "node")
    movies = (
        edges.select("movie_id")
        .distinct()
        .selectExpr("'movie'", "movie_id", "movie_id")
    )
    nodes = materialize(
        lookup(users.union(movies), roots, on="node").selectExpr(
            "node_type", "node_id", "coalesce(root, node) AS root"
        )
    )
    component_sizes = nodes.groupBy("root").agg(
        expr("min(node_id) FILTER (WHERE node_type = 'user') AS component"),
        expr("count_if(node_type = 'user') AS n_users"),
        expr("count_if(node_type = 'movie') AS n_movies"),
    )
    return lookup(nodes, materialize(component_sizes), on="root").drop("root")


def find_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root) for a two-column edge table. Nodes share a root iff they are connected.

    Uses randomised contraction (Bögeholz, Brand and Todor 2020): each node merges into whichever
    of itself and its neighbours has the smallest hash. Each iteration is expected to remove a
    constant fraction of the nodes, so even a long chain takes a logarithmic number of iterations.
    Nodes that have only self-loops are omitted.
    """
    with scratch_scope(edges.sparkSession) as scope:
        mappings = []
        edges = _deduplicate_edges(edges)
        while edges.count() > MAX_LOCAL_EDGES:
            neighbours = edges.selectExpr(
                "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
            )
            root_expr = expr(
                f"min_by(neighbour, xxhash64({len(mappings)}, neighbour)) AS root"
            )
            mapping = materialize(neighbours.groupBy("node").agg(root_expr))
            mappings.append(mapping)
            relabelled = lookup(edges, mapping.toDF("a", "new_a"), on="a")
            relabelled = lookup(
                relabelled, mapping.toDF("b", "new_b"), on="b", like=edges
            )
            contracted = _deduplicate_edges(relabelled.select("new_a", "new_b"))
            release(edges)
            edges = contracted

        local_roots = edges.coalesce(1).mapInArrow(
            roots_of_batches, "node bigint, root bigint"
        )
        roots = materialize(local_roots)
        for mapping in reversed(mappings):
            resolved = lookup(mapping, roots.toDF("root", "later_root"), on="root")
            roots = materialize(
                resolved.selectExpr("node", "coalesce(later_root, root) AS root")
            )
        return scope.keep(roots)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical = edges.toDF("x", "y").selectExpr(
        "least(x, y) AS a", "greatest(x, y) AS b"
    )
    return materialize(canonical.filter("a != b").distinct())
