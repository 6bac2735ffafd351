"""Tests for spelling variant grouping, checked against an all-pairs word comparison."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from starweigh.llm.spelling import (
    count_words,
    group_variants,
    extract_words,
    build_trie_paths,
)
from tests.compare import assert_same_rows
from tests.llm.plain import spelling_groups
from tests.llm.samples import documents, edge_case_rows, with_clashing_columns

WORDS_SCHEMA = "word string, n bigint"


def generate_dense_vocabulary(seed: int, size: int) -> dict[str, int]:
    """Generate word counts over a small alphabet, so most words have variants and many counts tie."""
    rng = random.Random(seed)
    words = ("".join(rng.choices("aaabé😀Ｇ", k=rng.randrange(8))) for _ in range(size))
    return {word: rng.choice([1, 2, 10, 20, 100, 1000, 10**4, 10**5]) for word in words}


@pytest.mark.parametrize("block_words", [9, 4096])
def test_groups_match_all_pairs_reference(any_spark, block_words):
    counts = generate_dense_vocabulary(block_words, 600)
    words = with_clashing_columns(
        documents(any_spark, counts.items(), WORDS_SCHEMA), "word_id", "form"
    )
    assert_same_rows(
        group_variants(words, block_words=block_words), spelling_groups(counts)
    )


def test_trie_nodes_map_one_to_one_to_shared_prefixes_across_blocks(spark):
    words = [f"same{word}" for word in generate_dense_vocabulary(1, 200)][:96]
    words_df = documents(spark, enumerate(words), "word_id bigint, word string")
    prefix_nodes = {
        (words[word_id][: depth + 1], node)
        for word_id, nodes in build_trie_paths(
            words_df, col("word"), block_words=4
        ).collect()
        for depth, node in enumerate(nodes)
    }
    prefixes = Counter(
        word[: depth + 1] for word in words for depth in range(len(word))
    )
    assert sorted(prefix for prefix, _ in prefix_nodes) == sorted(
        p for p in prefixes if prefixes[p] > 1
    )
    assert len({node for _, node in prefix_nodes}) == len(prefix_nodes)


def test_handles_long_chains_long_words_nulls_and_duplicate_rows(spark):
    long_word = "".join(random.Random(1).choices("xyz", k=50_000))
    counts = {"chain" + "s" * step: 10**step for step in range(12)}
    counts |= {
        long_word: 70,
        long_word[:30_000] + long_word[30_001:]: 7,
        "twice": 6,
        "twine": 59,
        "": 1,
        "a": 10,
    }
    rows = [
        *{**counts, "twice": 3}.items(),
        ("twice", 3),
        (None, 5),
        ("chains", None),
        ("b", 0),
    ]
    assert_same_rows(
        group_variants(documents(spark, rows, WORDS_SCHEMA)), spelling_groups(counts)
    )


def test_accepts_empty_vocabulary_and_rejects_ratio_that_allows_cycles(spark):
    assert group_variants(documents(spark, [], WORDS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="each other's form"):
        group_variants(documents(spark, [], WORDS_SCHEMA), min_ratio=1)


def test_counts_letter_sequences_meeting_min_length_and_frequency(spark):
    rows = [
        *edge_case_rows(),
        (1, "ÉLÉPHANT, Éléphant9Éléphant_ÉLÉphant Āabcdefg abcdefg×x abcdefg"),
    ]
    tokens = (
        token for _, text in rows for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    expected = [(word, n) for word, n in counts.items() if len(word) >= 7 and n >= 2]
    docs = with_clashing_columns(documents(spark, rows), "word", "n")
    assert_same_rows(count_words(extract_words(docs)), expected)
