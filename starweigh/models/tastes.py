"""What users like and what they watch, by genre."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from starweigh.functions.catalog import parse_genres
from starweigh.functions.statistics import shrunken_mean
from starweigh.models.effects import EffectsModel
from starweigh.operators.genres import with_primary_genre
from starweigh.operators.joins import (
    repartition_for_aggregation,
    lookup,
    select_with_row_id,
)
from starweigh.operators.ranking import with_row_number
from starweigh.storage.scratch import materialize

DEFAULT_NUM_SEGMENTS = 8


def compute_genre_affinities(
    model: EffectsModel, ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Per user and genre label: the ratings, their mean, and their shrunken mean residual."""
    return (
        repartition_for_aggregation(
            model.residuals(ratings, catalog), "user_id", like=ratings
        )
        .withColumn("genre", explode(parse_genres("genres")))
        .groupBy("user_id", "genre")
        .agg(
            count("*").alias("n_ratings"),
            avg("rating").alias("avg_rating"),
            shrunken_mean("residual", model.penalty).alias("affinity"),
        )
    )


@dataclass(frozen=True)
class Segmentation:
    """The outcome of ``segment_users``.

    Attributes:
        users: (user_id, n_ratings, segment, distance), the distance being to the mean profile.
        segments: (segment, n_users, genre, mean_share), the mean profiles.
    """

    users: DataFrame
    segments: DataFrame


def segment_users(
    ratings: DataFrame,
    movies: DataFrame,
    segments: int = DEFAULT_NUM_SEGMENTS,
    seed: int = 1,
) -> Segmentation:
    """Cluster users by their profile: each first genre's share of their ratings."""
    rated = with_primary_genre(
        select_with_row_id(ratings, "user_id", "movie_id"), movies
    )
    counts = materialize(rated.groupBy("user_id", "genre").count())
    genres = materialize(counts.select("genre").distinct())
    axes = materialize(with_row_number(genres, ["genre"], "axis"))
    as_shares = """transform(counts, it -> struct(
        int(it.axis - 1) AS axis, it.genre AS genre, it.count / n_ratings AS share))"""
    profiles = materialize(
        lookup(counts, axes, on="genre")
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("n_ratings"),
            expr("sort_array(collect_list(struct(axis, genre, count))) AS counts"),
        )
        .selectExpr("user_id", "n_ratings", f"{as_shares} AS shares")
    )
    assigned = materialize(_assign_clusters(profiles, axes.count(), segments, seed))

    shares = assigned.select("*", inline("shares")).drop("shares", "axis")
    means = materialize(
        shares.groupBy("segment", "genre")
        .agg(F.sum("share").alias("total"))
        .join(assigned.groupBy("segment").agg(count("*").alias("n_users")), "segment")
        .selectExpr("segment", "n_users", "genre", "total / n_users AS mean_share")
        .withColumn(
            "mean_norm", expr("sum(pow(mean_share, 2)) OVER (PARTITION BY segment)")
        )
    )
    # |p - m|^2 = |m|^2 + sum(p * (p - 2m)), and that sum needs only the genres the user has rated.
    squared = "max(mean_norm) + sum(share * (share - 2 * mean_share))"
    users = (
        lookup(shares, means, on=["segment", "genre"])
        .groupBy("user_id", "n_ratings", "segment")
        .agg(expr(f"sqrt(greatest({squared}, 0D)) AS distance"))
    )
    return Segmentation(users, means.drop("mean_norm"))


def _assign_clusters(
    profiles: DataFrame, n_genres: int, segments: int, seed: int
) -> DataFrame:
    """K-means on sparse vectors with a coordinate for every genre there is."""
    if not n_genres:
        return profiles.withColumn("segment", lit(0))
    vector = _sparse_vector(n_genres, col("shares.axis"), col("shares.share"))
    points = profiles.withColumn("features", vector)
    model = KMeans(k=segments, seed=seed, predictionCol="segment").fit(
        points.select("features")
    )
    return model.transform(points).drop("features")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """SQL has no constructor for MLlib's sparse vectors, but it reads their stored form as JSON."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    stored = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(
        to_json(struct(stored)), StructType().add("vector", VectorUDT())
    ).vector
