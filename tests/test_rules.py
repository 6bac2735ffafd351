"""Tests for association rule mining, checked against brute-force counts of all liked itemsets."""

import random
from collections import Counter
from itertools import combinations

import pytest

from starweigh.models import rules
from starweigh.session import create_small_dataframe
from tests.compare import assert_same_rows

LIKES_SCHEMA = "user_id bigint, movie_id bigint"


def brute_force_rules(likes: dict[int, set[int]], min_users: int) -> list[tuple]:
    support = Counter(
        itemset
        for movies in likes.values()
        for size in range(1, len(movies) + 1)
        for itemset in combinations(sorted(movies), size)
    )
    return [
        (
            list(antecedent),
            consequent,
            n_users,
            confidence,
            confidence * len(likes) / support[consequent,],
        )
        for itemset, n_users in support.items()
        for consequent in itemset
        if (antecedent := tuple(movie for movie in itemset if movie != consequent))
        and n_users >= min_users
        and (confidence := n_users / support[antecedent]) >= 0.5
    ]


@pytest.mark.parametrize(
    ("session", "prolific"), [("spark", 4), ("spark_at_scale", 1000)]
)
def test_association_rules_match_brute_force(request, monkeypatch, session, prolific):
    monkeypatch.setattr(rules, "PROLIFIC_LIKES", prolific)
    rng = random.Random(1)
    movies = [-5, 2**40, *range(8)]
    likes = {
        user: set(rng.choices(movies, range(10, 0, -1), k=5)) for user in range(50)
    }
    likes |= {user: set(movies) for user in (100, 101)}
    pairs = [(user, movie) for user in likes for movie in likes[user]]
    likes_df = create_small_dataframe(
        request.getfixturevalue(session), pairs, LIKES_SCHEMA
    )
    assert_same_rows(
        rules.mine_association_rules(likes_df, min_users=5), brute_force_rules(likes, 5)
    )


def test_heavy_user_counts_toward_support_without_combinatorial_explosion(spark):
    heavy_user_likes = spark.range(200_000).selectExpr(
        "0L AS user_id", "id AS movie_id"
    )
    other_likes = create_small_dataframe(
        spark, [(user, movie) for user in (1, 2) for movie in (5, 6)], LIKES_SCHEMA
    )
    itemsets = rules.find_frequent_itemsets(
        heavy_user_likes.union(other_likes), min_users=3
    )
    assert_same_rows(itemsets, [([5], 3), ([6], 3), ([5, 6], 3)])
