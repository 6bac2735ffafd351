"""Group misspelled words under their canonical form, using a dictionary of trie node pairs.

Words are inserted into a forward trie and a reverse trie (Brodal and Gasieniec 1996). A forward
node identifies a prefix and a reverse node a suffix, so a pair of node IDs forms a wildcard key. A
word has a *skip* key for each character that can be omitted, and a *gap* key for each position
where one can be inserted. The following rules are exact:

- two words differ by one substitution if they share a skip key;
- two words differ by one deletion if a gap key of the shorter equals a skip key of the longer.

Keys are aggregated into a dictionary and joined back to it. This avoids pairwise comparisons and
key skew: each key has at most one word per letter of the alphabet, plus one.
"""

from __future__ import annotations

import math
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    reverse,
    sequence,
    translate,
    when,
)

from starweigh.llm.frames import with_row_index, spread, store
from starweigh.llm.kernels import tries
from starweigh.operators.joins import lookup
from starweigh.storage.scratch import scratch_scope

MIN_LENGTH = 7
MIN_COUNT = 2
MIN_RATIO = 10
# Number of consecutive words a task processes at a time when assigning trie node IDs.
BLOCK_WORDS = 2**12

# ASCII letters and the upper quarter of Latin-1.
_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
# A node ID packs the block index, the recursion level and a counter within the block.
_LEVEL_BITS, _COUNT_BITS = 5, 28
_ROOT_NODE_ID = "-1L"


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return (doc_id, word) for each maximal run of at least ``min_length`` letters.

    Only A-Z is lowercased. Null or empty text yields no words. Input rows are not deduplicated.
    """
    matches = regexp_extract_all("text", lit(f"{_LETTER_PATTERN}{{{min_length},}}"), 0)
    words = spread(docs, "doc_id").select("doc_id", explode(matches).alias("word"))
    translated = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(octet_length("word") == length("word"), lower("word"))
    return words.withColumn("word", lowercased.otherwise(translated))


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return (word, n) for non-null words that meet the length and count thresholds."""
    long_words = occurrences.filter(length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame,
    *,
    min_ratio: float = MIN_RATIO,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return a materialized (word, form, root, n, n_near, form_n) table from (word, n) counts.

    Two words are *neighbours* if they differ by exactly one inserted, deleted or substituted code
    point. A word's ``form`` is its most frequent neighbour, with ties broken by code-point order,
    or null unless that neighbour is at least ``min_ratio`` times as frequent. ``root`` is the end
    of the chain of forms, or the word itself if it has no form.

    Counts of duplicate words are summed. Rows with a null word or without a positive ``n`` are
    dropped. Words may be empty or of any length. Empty input returns an empty table, and other
    columns are ignored.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"With a ratio of {min_ratio}, two words could be each other's form"
        )
    valid = vocabulary.select("word", col("n").cast("bigint")).filter(
        "word IS NOT NULL AND n > 0"
    )
    with scratch_scope(vocabulary.sparkSession) as scope:
        word_counts = store(valid.groupBy("word").agg(F.sum("n").alias("n")))
        # IDs are assigned in priority order, so the best candidate has the smallest ID.
        words = with_row_index(word_counts, [desc("n"), "word"], "word_id")
        neighbours = store(
            _aggregate_neighbours(_build_wildcard_keys(words, block_words))
        )
        forms = words.selectExpr("word_id AS best", "word AS form", "n AS form_n")
        candidates = words.join(neighbours.join(forms, "best"), "word_id", "left")
        meets_ratio = col("form_n") >= col("n") * min_ratio
        word_forms = candidates.select(
            "word",
            when(meets_ratio, col("form")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(meets_ratio, col("form_n")).alias("form_n"),
        )
        resolved = _with_roots(store(word_forms), min_ratio)
        return scope.keep(
            store(resolved.select("word", "form", "root", "n", "n_near", "form_n"))
        )


def build_trie_paths(
    words: DataFrame, spelling: Column, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return (word_id, nodes) with the trie node IDs each distinct spelling shares with others."""
    if block_words < 2:
        raise ValueError(f"A block needs at least two words, not {block_words}")
    ranked = with_row_index(
        words.select("word_id", spelling.alias("spelling")), ["spelling"], "rank"
    )
    return _assign_node_ids(ranked, ranked.count(), block_words, level=0).drop("rank")


def _assign_node_ids(
    ranked: DataFrame, n_words: int, block_words: int, level: int
) -> DataFrame:
    """Assign trie node IDs to blocks of sorted words, keeping shared nodes consistent.

    A node shared by two blocks lies on the path of the first word of every block between them. The
    much smaller trie of first words is therefore processed recursively, and the blocks reuse its IDs.
    """

    def assign_ids(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        start_id = (key[0].as_py() << _LEVEL_BITS | level) << _COUNT_BITS
        return tries.assign_block_node_ids(block, start_id, shared_only=level == 0)

    rows = ranked.withColumns(
        {
            "block": expr(f"rank DIV {block_words}"),
            "nodes": lit(None).cast("array<bigint>"),
        }
    )
    offset = col("rank") % block_words
    n_blocks = math.ceil(n_words / block_words)
    members = rows.withColumn("is_own", lit(True))
    if n_blocks > 1:
        heads = store(
            rows.filter(offset == 0).selectExpr("block AS rank", "word_id", "spelling")
        )
        paths = _assign_node_ids(heads, n_blocks, block_words, level + 1).select(
            "rank", "nodes"
        )
        adjacent_blocks = explode(expr("sequence(greatest(rank - 1, 0), rank)"))
        first_words = store(heads.join(paths, "rank")).withColumn(
            "block", adjacent_blocks
        )
        # Copy each block's last word to the next block to find its first word's shared prefix.
        last_words = rows.filter(offset == block_words - 1).withColumn(
            "block", col("block") + 1
        )
        members = members.unionByName(
            first_words.unionByName(last_words).withColumn("is_own", lit(False))
        )
    return members.groupBy("block").applyInArrow(assign_ids, tries.PATH_SCHEMA)


def _build_wildcard_keys(words: DataFrame, block_words: int) -> DataFrame:
    """Return (prefix, suffix, word_id, skips, shortens) for keys that another word may share.

    Deleting any character in a run of identical characters gives the same shorter word. Only the
    first is flagged with ``shortens``, to avoid double counting.
    """
    forward, backward = (
        build_trie_paths(words, spelling, block_words).selectExpr(
            "word_id", f"array_prepend(nodes, {_ROOT_NODE_ID}) AS {name}"
        )
        for name, spelling in (("prefixes", col("word")), ("suffixes", reverse("word")))
    )
    paths = words.join(forward, "word_id").join(backward, "word_id")
    key_types = paths.selectExpr(
        "*", "length(word) AS length", "explode(array(0, 1)) AS skips"
    )
    # The wildcard position is bounded by the lengths of the shared prefix and suffix.
    min_pos = expr("greatest(length - skips - size(suffixes) + 1, 0)")
    max_pos = expr("least(size(prefixes) - 1, length - skips)")
    wildcards = key_types.filter(min_pos <= max_pos).withColumn(
        "at", explode(sequence(min_pos, max_pos))
    )
    return wildcards.selectExpr(
        "prefixes[at] AS prefix",
        "suffixes[length - skips - at] AS suffix",
        "word_id",
        "skips = 1 AS skips",
        "skips = 1 AND (at = 0 OR substr(word, at, 1) != substr(word, at + 1, 1)) AS shortens",
    )


def _aggregate_neighbours(wildcards: DataFrame) -> DataFrame:
    """Return (word_id, n_near, best) for words with neighbours. ``best`` may be the word itself."""
    join_keys = ["prefix", "suffix"]
    wildcards = wildcards.repartition(*join_keys)
    key_stats = wildcards.groupBy(*join_keys).agg(
        count_if("skips").alias("n_skipping"),
        count_if("shortens").alias("n_longer"),
        count_if(~col("skips")).alias("n_shorter"),
        F.min("word_id").alias("best"),
    )
    matches = wildcards.join(
        key_stats.filter("n_skipping + n_shorter > 1").hint("merge"), join_keys
    )
    count_sql = "IF(skips, n_skipping - 1 + IF(shortens, n_shorter, 0), n_longer)"
    return matches.groupBy("word_id").agg(
        expr(f"sum({count_sql}) AS n_near"), F.min("best").alias("best")
    )


def _with_roots(word_forms: DataFrame, min_ratio: float) -> DataFrame:
    """Add ``root`` by pointer doubling. Chains are short because ``n`` grows geometrically."""
    max_ratio = word_forms.selectExpr("coalesce(max(form_n) / min(form_n), 1)").first()[
        0
    ]
    forms = word_forms.select(col("form").alias("word")).distinct()
    ancestors = word_forms.filter("form IS NOT NULL").join(forms, "word", "left_semi")
    ancestors = store(ancestors.selectExpr("word AS form", "form AS root"))
    n_steps = 1
    while min_ratio ** (n_steps + 1) <= max_ratio:
        next_hop = lookup(ancestors, ancestors.toDF("root", "next"), on="root")
        ancestors = store(
            next_hop.select("form", coalesce("next", "root").alias("root"))
        )
        n_steps *= 2
    return lookup(word_forms, ancestors, on="form").withColumn(
        "root", coalesce("root", "form", "word")
    )
