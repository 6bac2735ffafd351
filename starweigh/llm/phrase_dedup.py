"""Remove every occurrence of recurring passages using Aho-Corasick automata (1975).

1. *Generate candidates.* Split each document into spans of windows that share an anchor (see
   ``kernels.phrases``). An anchor that occurs only once cannot be part of a duplicate.
2. *Verify.* Group the candidate spans by anchor and compare them word for word. This produces a
   table of the passages that actually recur, without their positions.
3. *Locate.* Shard the passages by anchor and compile each shard into one automaton. Stream each
   candidate span through the one automaton that can match it.

No document has to be scanned by every automaton, so the work scales linearly with the corpus.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from starweigh.llm.frames import (
    KEY,
    Corpus,
    find_oversized_cells,
    get_shuffle_partitions,
    store,
    with_cell_salt,
)
from starweigh.llm.kernels import phrases
from starweigh.operators.joins import lookup
from starweigh.storage.scratch import release, scratch_scope

WINDOW_WORDS = 35
# An anchor with more spans than this is a hot key: its windows are counted and matched individually.
HOT_ANCHOR_THRESHOLD = 1024
# Approximate number of passage words per automaton. Each word takes about 250 bytes of memory.
SHARD_WORDS = 2**14

# Longer anchors repeat less often by chance, but increase the overlap between candidate spans.
_ANCHOR_LENGTH_RATIO = 1 / 4


def find_recurring_spans(
    docs: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``spans`` and ``kept_text`` to the documents.

    Words are split on ASCII whitespace and are not normalized. A word is removed if it lies in a
    run of ``window_words`` words that also starts at another position, in any document. All
    occurrences are removed, including the first, so no tie-breaking is needed. Runs are matched
    against the original input. ``spans`` holds the maximal removed runs, as (first_word, end_word)
    and as UTF-8 offsets (start, end). ``kept_text`` omits them and preserves all other whitespace.

    Null text stays null and, like empty text, has no words. Texts of any length are searched in
    full, one bounded section at a time. Distinct texts with a shared or null id are separate
    documents, but a duplicate row does not count as a recurrence. Empty input gives empty output.
    Other columns pass through, and are overwritten if they share a name with an output column.
    """

    @arrow_udf(phrases.REMAINDER_SCHEMA)
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return phrases.remove_spans(texts, spans)

    corpus = Corpus(docs)
    matcher = _windows(window_words)
    with scratch_scope(docs.sparkSession) as scope:
        candidates = _find_candidate_spans(corpus.distinct_texts(), matcher, hot_anchor)
        passages = store(_verify_candidates(candidates, matcher))
        matches = _locate(candidates, passages, matcher, hot_anchor, shard_words)
        spans = scope.keep(store(_merge_spans(matches)))
    remainder = remove_spans("text", "spans")
    return corpus.with_findings(spans).withColumns(
        {
            "n_words": remainder["n_words"],
            "n_removed": coalesce("n_removed", lit(0)),
            "spans": coalesce("spans", array()),
            "kept_text": coalesce(remainder["kept_text"], "text"),
        }
    )


def remove_recurring_passages(
    docs: DataFrame, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove recurring passages from ``text`` and drop rows that lose all their words."""
    wrapped = docs.select("doc_id", "text", struct("*").alias("row"))
    annotated = find_recurring_spans(wrapped, window_words=window_words)
    retained = annotated.filter("n_removed = 0 OR n_removed < n_words")
    cleaned = retained.select(
        col("row").withField("text", col("kept_text")).alias("row")
    )
    return cleaned.select("row.*")


def extract_recurring_passages(
    docs: DataFrame, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return a materialized table of recurring passages (``text``) covering all recurring content."""
    matcher = _windows(window_words)
    with scratch_scope(docs.sparkSession) as scope:
        candidates = _find_candidate_spans(
            Corpus(docs).distinct_texts(), matcher, HOT_ANCHOR_THRESHOLD
        )
        return scope.keep(store(_verify_candidates(candidates, matcher).select("text")))


def _windows(window_words: int) -> phrases.WindowMatcher:
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, not {window_words}")
    return phrases.WindowMatcher(
        window_words, max(1, int(window_words * _ANCHOR_LENGTH_RATIO))
    )


def _find_candidate_spans(
    texts: DataFrame, matcher: phrases.WindowMatcher, hot_anchor: int
) -> DataFrame:
    """Materialize and return the spans that may contain a duplicate, as ``phrases.STRETCH_SCHEMA``."""
    span_metadata = store(texts.mapInArrow(matcher.outline, phrases.OUTLINE_SCHEMA))
    anchor_counts = span_metadata.groupBy("anchor").agg(F.sum("times").alias("total"))
    repeated_anchors = store(anchor_counts.filter("total > 1"))
    is_hot = (col("total") > hot_anchor).alias("is_hot")
    span = struct("anchor", "first_word", "start", is_hot, "size")
    sorted_spans = sort_array(collect_list(struct("start", span.alias("outline"))))
    candidates = lookup(span_metadata, repeated_anchors, on="anchor").filter(
        "total IS NOT NULL"
    )
    candidates_by_doc = store(
        candidates.groupBy(*KEY).agg(sorted_spans["outline"].alias("outlines"))
    )
    release(span_metadata, repeated_anchors)
    candidate_docs = texts.join(candidates_by_doc, list(KEY))
    return store(
        candidate_docs.mapInArrow(phrases.cut_stretches, phrases.STRETCH_SCHEMA)
    )


def _verify_candidates(
    candidates: DataFrame, matcher: phrases.WindowMatcher
) -> DataFrame:
    """Return (anchor, text, is_hot) for recurring passages. Hot anchors yield single windows.

    A hot anchor's spans are never gathered in one task. Instead, identical spans are counted
    first, and those counts are then summed per window.
    """
    non_hot_spans = candidates.filter("NOT is_hot").select("anchor", "text")
    by_anchor = non_hot_spans.repartition("anchor").sortWithinPartitions("anchor")
    verified = by_anchor.mapInArrow(matcher.confirm, phrases.PASSAGE_SCHEMA)

    hot_span_counts = candidates.filter("is_hot").groupBy("anchor", "text").count()
    normalized_text = regexp_replace(
        "text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    ).alias("text")
    by_window = hot_span_counts.mapInArrow(
        matcher.one_by_one, hot_span_counts.schema
    ).groupBy("anchor", normalized_text)
    repeated_windows = (
        by_window.agg(F.sum("count").alias("count")).filter("count > 1").drop("count")
    )
    return verified.withColumn("is_hot", lit(False)).union(
        repeated_windows.selectExpr("*", "true")
    )


def _locate(
    candidates: DataFrame,
    passages: DataFrame,
    matcher: phrases.WindowMatcher,
    hot_anchor: int,
    shard_words: int,
) -> DataFrame:
    """Return every occurrence of the passages, as ``phrases.SPAN_SCHEMA``.

    An anchor with too many passages for one automaton is sharded by window. A shard probed by too
    many candidate spans is salted, and its automaton is compiled once per salt value.
    """
    n_shards = math.ceil(passages.count() * matcher.n_words / shard_words)
    n_shards = max(n_shards, 4 * get_shuffle_partitions(candidates))
    hot_anchor_counts = passages.filter("is_hot").groupBy("anchor").count()
    oversized_anchors = store(hot_anchor_counts.filter(col("count") > hot_anchor))

    def with_count(df: DataFrame) -> DataFrame:
        # Only hot anchors can be oversized, so all other rows skip the join.
        hot_rows = lookup(df.filter("is_hot"), oversized_anchors, on="anchor")
        return (
            df.filter("NOT is_hot")
            .unionByName(hot_rows, allowMissingColumns=True)
            .drop("is_hot")
        )

    def with_shard(df: DataFrame) -> DataFrame:
        window_key = when(isnotnull("count"), translate("text", " \t\n\v\f\r", ""))
        shard = pmod(xxhash64("anchor", window_key), lit(n_shards))
        return df.withColumn("shard", shard).drop("count")

    probes = with_count(candidates)
    if not oversized_anchors.isEmpty():
        window_probes = probes.filter("count IS NOT NULL").mapInArrow(
            matcher.one_by_one, probes.schema
        )
        probes = probes.filter("count IS NULL").union(window_probes)
    probes = with_shard(probes).withColumn("place", xxhash64(*KEY, "start"))
    skewed_shards = find_oversized_cells(probes, ["shard"], 2 * hot_anchor)
    probes = with_cell_salt(probes, skewed_shards, "place").drop("place")

    patterns = with_shard(with_count(passages))
    salt_values = explode(expr("sequence(0, coalesce(parts, 1) - 1)"))
    patterns = lookup(patterns, skewed_shards, on="shard").select(
        "shard", "text", salt_values.alias("part")
    )
    combined = probes.drop("anchor").unionByName(patterns, allowMissingColumns=True)
    partitioned = combined.repartition("shard", "part").withColumn(
        "is_stretch", isnotnull("id")
    )
    sorted_rows = partitioned.sortWithinPartitions("shard", "part", "is_stretch")
    return sorted_rows.mapInArrow(phrases.locate, phrases.SPAN_SCHEMA)


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into spans and return one row per document."""
    doc_window = Window.partitionBy(*KEY).orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = matches.withColumn("follows_gap", col("first_word") > prev_max_end)
    runs = with_gap_flag.withColumn(
        "run", count_if("follows_gap").over(doc_window)
    ).groupBy(*KEY, "run")
    span = struct(
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    return (
        runs.agg(span.alias("span"))
        .groupBy(*KEY)
        .agg(
            sort_array(collect_list("span")).alias("spans"),
            expr("sum(span.end_word - span.first_word) AS n_removed"),
        )
    )
