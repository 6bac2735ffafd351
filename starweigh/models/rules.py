"""Association rules: "users who like these movies also like that one" (Agrawal et al. 1993).

Frequent itemsets are mined one size at a time by pattern growth. A *basket* is a projected
transaction: a frequent prefix plus a user's movies that extend it to another frequent itemset.
Only these can be combined further, so baskets shrink quickly, and duplicates are merged. Movies
are ordered by ascending support, which keeps a universally liked movie from becoming a hot key.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from starweigh.models.diagnostics import LIKED_RATING
from starweigh.operators.joins import (
    ROWS_PER_TASK,
    lookup,
    salt_count_sql,
    estimate_num_partitions,
)
from starweigh.session import create_small_dataframe
from starweigh.storage.scratch import materialize, release

MIN_USERS = 25
MIN_CONFIDENCE = 0.5
# Users with more likes than this are heavy users. Up to min_users - 1 of them are tracked in a
# per-movie bitmask instead of baskets. They are too few to make an itemset frequent on their own,
# so they only add support to candidates generated by other users.
PROLIFIC_LIKES = 1000

_BITS = 63


def get_liked_movies(ratings: DataFrame) -> DataFrame:
    """Materialize the distinct (user_id, movie_id) pairs rated at least ``LIKED_RATING``."""
    liked = ratings.filter(col("rating") >= LIKED_RATING)
    return materialize(liked.select("user_id", "movie_id").distinct())


def find_frequent_itemsets(likes: DataFrame, min_users: int = MIN_USERS) -> DataFrame:
    """Return (liked, n_users) for every itemset liked by at least ``min_users`` users.

    The movie IDs in ``liked`` are sorted in ascending order.
    """
    if min_users < 1:
        raise ValueError(f"A set needs at least one user, not {min_users}")
    flagged = lookup(
        likes, _find_heavy_users(likes, min(min_users - 1, _BITS)), on="user_id"
    )
    support = flagged.groupBy("movie_id").agg(
        count("*").alias("n_users"), expr("coalesce(bit_or(bit), 0) AS bits")
    )
    movies = materialize(support.filter(col("n_users") >= min_users))
    regular = lookup(flagged.filter("bit IS NULL"), movies, on="movie_id", like=likes)
    sorted_movies = sort_array(collect_list(struct("n_users", "movie_id")))["movie_id"]
    by_user = (
        regular.filter("n_users IS NOT NULL")
        .groupBy("user_id")
        .agg(sorted_movies.alias("more"))
    )
    baskets = by_user.selectExpr(
        "CAST(array() AS array<bigint>) AS liked", "more", "1L AS weight"
    )

    levels = [movies.selectExpr("array(movie_id) AS liked", "n_users", "bits")]
    while n_pairs := _count_candidate_pairs(compacted := _compact_baskets(baskets)):
        projected = compacted.selectExpr(
            "*", "posexplode(slice(more, 1, size(more) - 1))"
        ).selectExpr(
            "array_append(liked, col) AS liked",
            "slice(more, pos + 2, size(more)) AS more",
            "weight",
        )
        support = _count_support(projected, n_pairs)
        frequent = materialize(
            _find_frequent_extensions(support, levels[-1], movies, min_users)
        )
        levels.append(
            frequent.selectExpr(
                "array_append(liked, movie_id) AS liked", "n_users", "bits"
            )
        )
        extensions = frequent.groupBy("liked").agg(
            collect_list("movie_id").alias("choices")
        )
        joined = lookup(
            projected, materialize(extensions.filter("size(choices) > 1")), on="liked"
        )
        baskets = joined.withColumn(
            "more", expr("explode(array(array_intersect(more, choices)))")
        )
    release(compacted)
    return reduce(DataFrame.union, levels).select(
        sort_array("liked").alias("liked"), "n_users"
    )


def mine_association_rules(
    likes: DataFrame, min_users: int = MIN_USERS, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return (liked, movie_id, n_users, confidence, lift) for rules that meet both thresholds.

    ``n_users`` counts the users who like both the antecedent (``liked``) and the consequent
    (``movie_id``). ``confidence`` is their fraction of the users who like the antecedent. ``lift``
    is the confidence divided by the consequent's frequency among users with at least one like.
    """
    itemsets = find_frequent_itemsets(likes, min_users)
    total_users = likes.select("user_id").distinct().count()
    rules = itemsets.filter("size(liked) > 1").withColumn("movie_id", explode("liked"))
    rules = rules.withColumn("liked", array_remove("liked", col("movie_id")))
    with_support = lookup(
        rules, itemsets.withColumnRenamed("n_users", "n_set"), on="liked"
    )
    scored = with_support.withColumn("confidence", expr("n_users / n_set"))
    movies = itemsets.filter("size(liked) = 1").selectExpr(
        "liked[0] AS movie_id", "n_users AS n_movie"
    )
    strong_rules = lookup(
        scored.filter(col("confidence") >= min_confidence), movies, on="movie_id"
    )
    lift = (col("confidence") * total_users / col("n_movie")).alias("lift")
    return strong_rules.select("liked", "movie_id", "n_users", "confidence", lift)


def _find_heavy_users(likes: DataFrame, max_users: int) -> DataFrame:
    """Return (user_id, bit) for the top ``max_users`` users with over ``PROLIFIC_LIKES`` likes."""
    heavy_users = likes.groupBy("user_id").count().filter(col("count") > PROLIFIC_LIKES)
    top_users = heavy_users.orderBy(desc("count"), "user_id").limit(max_users).collect()
    bits = ((user.user_id, 1 << index) for index, user in enumerate(top_users))
    return create_small_dataframe(
        likes.sparkSession, bits, "user_id bigint, bit bigint"
    )


def _compact_baskets(baskets: DataFrame) -> DataFrame:
    """Filter to extendable baskets, merge duplicates and materialize the result.

    Baskets are repartitioned evenly because each is expensive to process relative to its size.
    """
    n_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = baskets.filter("size(more) > 1").groupBy("liked", "more")
    merged = grouped.agg(F.sum("weight").alias("weight"))
    return materialize(merged.repartition(n_partitions, "liked", "more"))


def _count_candidate_pairs(baskets: DataFrame) -> int:
    """Count the pairs of extension movies, summed over all baskets."""
    pair_count_sql = "bigint(size(more)) * (size(more) - 1) div 2"
    return baskets.selectExpr(f"coalesce(sum({pair_count_sql}), 0)").first()[0]


def _count_support(baskets: DataFrame, n_pairs: int) -> DataFrame:
    """Return (liked, movie_id, n_users) for every prefix and extension movie in the baskets.

    Most combinations occur once, so map-side aggregation saves little. Large inputs are therefore
    repartitioned by prefix before the arrays are exploded. Hot prefixes skip this to avoid skew.
    """

    def sum_weights(df: DataFrame) -> DataFrame:
        grouped = df.withColumn("movie_id", explode("more")).groupBy(
            "liked", "movie_id"
        )
        return grouped.agg(F.sum("weight").alias("n_users"))

    if n_pairs <= ROWS_PER_TASK:
        return sum_weights(baskets)
    is_hot = expr(f"{salt_count_sql(baskets, 'liked') or 1} > 1")
    n_partitions = max(
        estimate_num_partitions(baskets, "liked"), math.ceil(n_pairs / ROWS_PER_TASK)
    )
    repartitioned = baskets.filter(~is_hot).repartition(n_partitions, "liked")
    return sum_weights(repartitioned).union(sum_weights(baskets.filter(is_hot)))


def _find_frequent_extensions(
    support: DataFrame, itemsets: DataFrame, movies: DataFrame, min_users: int
) -> DataFrame:
    """Return (liked, movie_id, n_users, bits) for each frequent one-movie itemset extension."""
    max_heavy_support = movies.selectExpr("coalesce(max(bit_count(bits)), 0)").first()[
        0
    ]
    candidates = support.filter(col("n_users") >= min_users - max_heavy_support)
    if not max_heavy_support:
        return candidates.withColumn("bits", lit(0).cast("bigint"))
    with_set_bits = lookup(
        materialize(candidates),
        itemsets.selectExpr("liked", "bits AS set_bits"),
        on="liked",
    )
    with_movie_bits = lookup(with_set_bits, movies.drop("n_users"), on="movie_id")
    intersected = with_movie_bits.withColumn("bits", expr("bits & set_bits")).drop(
        "set_bits"
    )
    total_support = intersected.withColumn("n_users", expr("n_users + bit_count(bits)"))
    return total_support.filter(col("n_users") >= min_users)
