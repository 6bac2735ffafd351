"""Detect near-duplicate documents using SimHash and an exact Hamming distance search.

Distinct fingerprints are grouped into tiles by population count (popcount), and tiles are compared
exhaustively using XOR and bit counts. Flipping a bit changes a popcount by one, so two tiles whose
popcounts differ by more than the radius cannot contain a matching pair and are skipped.

A single popcount over all 64 bits would prune only two thirds of the pairs, so popcounts are
computed per segment and their differences are summed. The number of segments grows with the corpus
to keep each tile and its neighbors small. It never affects the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    struct,
)

from starweigh.functions.columns import sql_array
from starweigh.llm.frames import (
    KEY,
    Corpus,
    find_oversized_cells,
    store,
    with_cell_salt,
)
from starweigh.llm.kernels import hamming
from starweigh.operators.components import find_roots
from starweigh.operators.joins import lookup
from starweigh.storage.scratch import scratch_scope

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE_SIZE = 1024

_BITS = 64
_MAX_SEGMENTS = 16
# More segments give smaller tiles but more neighbors per tile. Past this many, there is no net gain.
_MAX_PARTNERS = 600


def fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS, seed: int = SEED
) -> Column:
    """Compute the 64-bit SimHash of the full text.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the
    XXH64 of more than half the word shingles, including duplicates. Text shorter than a shingle
    counts as one shingle, and null or blank text has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return hamming.compute_fingerprints(texts, shingle_words, seed)

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add ``fingerprint``, ``component_id``, ``group_size`` and ``kept``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and each connected
    component is a group. Texts without words are grouped like any others. ``component_id`` is the
    group's smallest ``doc_id``, or null if it has none. ``kept`` flags the document with that id;
    if several texts share the id, the tie is broken by hash.

    ``doc_id`` must be an integer or null. Long texts are hashed in full, so memory use grows with
    text length. Empty input gives empty output. Other columns pass through unless they share a
    name with an output column.
    """
    corpus = Corpus(docs)
    with scratch_scope(docs.sparkSession) as scope:
        members = _assign_groups(corpus, shingle_words, radius, tile_size)
        return corpus.with_results(scope.keep(store(members.distinct())))


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return exactly one row per near-duplicate group, with its columns unchanged."""
    corpus = Corpus(docs.select("doc_id", "text", struct("*").alias("row")))
    with scratch_scope(docs.sparkSession) as scope:
        members = _assign_groups(corpus, shingle_words, radius, TILE_SIZE).filter(
            "group_size > 1"
        )
        # A kept document is included only if its own row has exact duplicates.
        duplicates = (
            members.groupBy(*KEY, "kept").count().filter("NOT kept OR count > 1")
        )
        flagged = corpus.with_findings(scope.keep(store(duplicates.drop("count"))))
    deduplicated = flagged.filter("kept").dropDuplicates(["doc_id", "text"])
    return flagged.filter("kept IS NULL").unionByName(deduplicated).select("row.*")


def _assign_groups(
    corpus: Corpus, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each row's key with the columns added by ``find_near_duplicate_groups``."""
    fingerprints = store(
        corpus.texts().select(*KEY, fingerprint("text", shingle_words).alias("node"))
    )
    roots = find_roots(
        build_hamming_edges(fingerprints.select("node"), radius, tile_size)
    )
    with_roots = lookup(fingerprints, roots, on="node", reused=True)
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    groups = with_roots.groupBy("root").agg(
        F.min(struct(*KEY)).alias("first"), count("*").alias("group_size")
    )
    canonical_key = coalesce("first", struct(*KEY))
    return lookup(with_roots, store(groups.filter("group_size > 1")), on="root").select(
        *KEY,
        col("node").alias("fingerprint"),
        corpus.doc_id(canonical_key).alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == struct(*KEY)).alias("kept"),
    )


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return edges with the same connected components as linking all pairs within ``radius``.

    ``fingerprints`` must have a single column. The edges are materialized immediately because a
    retried task may choose a different spanning forest.
    """
    nodes = store(fingerprints.toDF("node").distinct())
    n_segments = _choose_segments(nodes.count(), radius, tile_size)
    base = _packed_count_base(n_segments, radius)
    nodes = nodes.withColumn("cell", _population_counts("node", n_segments, base))
    oversized_cells = find_oversized_cells(nodes, ["cell"], tile_size)
    salted = with_cell_salt(nodes, oversized_cells, "node")
    tiles = store(
        salted.groupBy("cell", "part").agg(collect_list("node").alias("tile"))
    )

    deltas = [
        f"{delta}L"
        for delta in _packed_count_deltas(n_segments, radius, base)
        if delta >= 0
    ]
    probes = tiles.withColumn("step", explode(expr(sql_array(deltas))))
    probes = probes.withColumn("cell", col("cell") + col("step"))
    # Within a cell, compare each tile only with itself and later tiles.
    other_parts = expr("sequence(IF(step = 0, part, 0), coalesce(parts, 1) - 1)")
    probes = lookup(probes, oversized_cells, on="cell").withColumn(
        "part", explode(other_parts)
    )
    pairs = probes.join(tiles.withColumnRenamed("tile", "other_tile"), ["cell", "part"])
    compare_tiles = partial(hamming.link_tiles, radius=radius)
    return store(
        pairs.select("tile", "other_tile").mapInArrow(
            compare_tiles, "node bigint, root bigint"
        )
    )


def _segment_bounds(n_segments: int) -> list[tuple[int, int]]:
    return list(
        pairwise(_BITS * index // n_segments for index in range(n_segments + 1))
    )


def _packed_count_base(n_segments: int, radius: int) -> int:
    """Return the base for packing popcounts as digits, with headroom to avoid carries and borrows."""
    return math.ceil(_BITS / n_segments) + 2 * radius + 1


def _population_counts(column: str, n_segments: int, base: int) -> Column:
    digits = (
        f"bit_count(shiftleft(shiftrightunsigned({column}, {low}), {_BITS - (high - low)}))"
        f" * {base**index}L"
        for index, (low, high) in enumerate(_segment_bounds(n_segments))
    )
    return expr(" + ".join(digits))


def _packed_count_deltas(n_segments: int, radius: int, base: int) -> Iterator[int]:
    """Yield every delta in the packed popcounts that flipping at most ``radius`` bits can cause."""
    if not n_segments:
        yield 0
        return
    for delta in range(-radius, radius + 1):
        for remaining_delta in _packed_count_deltas(
            n_segments - 1, radius - abs(delta), base
        ):
            yield remaining_delta * base + delta


def _choose_segments(n_fingerprints: int, radius: int, tile_size: int) -> int:
    """Return the fewest segments for which each popcount cell is expected to fit in one tile."""
    for n_segments in range(1, _MAX_SEGMENTS):
        widths = [high - low for low, high in _segment_bounds(n_segments)]
        collision_probability = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        next_base = _packed_count_base(n_segments + 1, radius)
        next_deltas = islice(
            _packed_count_deltas(n_segments + 1, radius, next_base), _MAX_PARTNERS + 1
        )
        next_exceeds_limits = (
            len(list(next_deltas)) > _MAX_PARTNERS
            or next_base ** (n_segments + 1) > 2**62
        )
        if next_exceeds_limits or n_fingerprints * collision_probability <= tile_size:
            return n_segments
    return _MAX_SEGMENTS
