"""Exact substring deduplication with suffix arrays (Lee et al. 2022).

A full suffix array would be many times the size of the corpus, so this one is sparse and partitioned:

1. Each document emits the hashes of its anchors, about one in 30 positions, chosen so that equal
   strings always share an anchor. An anchor that occurs once cannot be part of a duplicate.
2. The text around the remaining anchors is shuffled by anchor. Each task sorts its suffixes with
   deep-shallow sorting and finds duplicates from their common prefixes.
3. The duplicates are merged into spans for each document.

Hashes only determine partitioning. Duplicates are found by comparing bytes, so the result is exact.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from starweigh.llm.frames import KEY, Corpus, get_shuffle_partitions, spread, store
from starweigh.llm.kernels import repeats
from starweigh.operators.joins import lookup
from starweigh.storage.scratch import release, scratch_scope

MIN_BYTES = 100
# An anchor is split across tasks if it occurs in more documents than one task should hold,
# or in enough documents to skew a shuffle partition.
HOT_ANCHOR_THRESHOLD = 2**15
_HOT_PARTITION_FRACTION = 1 / 16
# Splitting replicates an anchor's bytes, which is never worthwhile below this document count.
_MIN_HOT_THRESHOLD = 1024
# Expected occurrences of a hot anchor in the detection sample. Sampling only affects partitioning.
_HOT_SAMPLE_OCCURRENCES = 16

# Longer anchors repeat less often by chance, but more of them are needed.
_ANCHOR_LENGTH_RATIO = 0.4


def find_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Add ``spans``, ``n_removed``, ``kept_bytes`` and ``kept_text`` to the documents.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs
    earlier: in a document with a smaller ID, or at a lower offset in the same one. Substrings may
    overlap, never cross documents, and are matched against the original input. ``spans`` holds the
    maximal removed ranges as (start, end) byte offsets. ``kept_bytes`` holds exactly the remaining
    bytes. ``kept_text`` also drops partial characters at span boundaries.

    Null text stays null, with nothing removed. Null IDs sort last, and texts that share an ID are
    ordered by hash. Identical rows do not count as duplicates of each other. ``doc_id`` is an
    integer or null. Each text is processed whole, so memory use grows with its length. Empty input
    returns an empty table. Other columns pass through unless they share an output column's name.
    """
    finder = repeats.RepeatFinder(
        min_bytes, max(1, round(min_bytes * _ANCHOR_LENGTH_RATIO))
    )
    corpus = Corpus(docs)
    with scratch_scope(docs.sparkSession) as scope:
        shared_anchors = _find_shared_anchors(corpus.texts(), finder, hot_anchor)
        # Sort deterministically so that a retried task resolves the same duplicates locally.
        texts = (
            corpus.texts().join(shared_anchors, list(KEY)).sortWithinPartitions(*KEY)
        )
        segments = texts.mapInArrow(finder.send_pieces, repeats.PIECE_SCHEMA)
        by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
        raw_spans = by_anchor.mapInArrow(finder.find_spans, repeats.SPAN_SCHEMA)
        spans = scope.keep(store(_merge_spans(raw_spans)))
    return corpus.with_findings(spans).withColumns(
        {
            "spans": coalesce("spans", array()),
            "n_removed": coalesce("n_removed", lit(0)),
            "kept_bytes": _content_without_spans(as_text=False),
            "kept_text": _content_without_spans(as_text=True).cast("string"),
        }
    )


def remove_repeats(docs: DataFrame, *, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove duplicate substrings from ``text``, dropping rows whose text is entirely removed."""
    wrapped = docs.select("doc_id", "text", struct("*").alias("row"))
    annotated = find_repeats(wrapped, min_bytes=min_bytes)
    retained = annotated.filter("n_removed = 0 OR n_removed < octet_length(text)")
    rows = retained.select(col("row").withField("text", col("kept_text")).alias("row"))
    return rows.select("row.*")


def _find_shared_anchors(
    texts: DataFrame, finder: repeats.RepeatFinder, hot_anchor: int
) -> DataFrame:
    """Return the ``shared`` anchors and their ``hot`` subset for each document that has any.

    Hot anchors are known to be shared. The others are counted with a single shuffle.
    """
    doc_anchors = store(texts.mapInArrow(finder.list_anchors, repeats.ANCHOR_SCHEMA))
    anchors = spread(doc_anchors, *KEY).select(*KEY, inline("anchors"))
    flagged = lookup(anchors, _find_hot_anchors(doc_anchors, hot_anchor), on="anchor")
    total = F.sum("times").over(Window.partitionBy("anchor"))
    counted = flagged.filter("is_hot IS NULL").withColumn("times", total)
    repeated = counted.filter("times > 1").union(flagged.filter("is_hot"))
    shared_anchors = repeated.groupBy(*KEY).agg(
        collect_set("anchor").alias("shared"),
        collect_set(when(col("is_hot"), col("anchor"))).alias("hot"),
    )
    shared_anchors = store(shared_anchors)
    release(doc_anchors)
    return shared_anchors


def _find_hot_anchors(doc_anchors: DataFrame, hot_anchor: int) -> DataFrame:
    """Return materialized (anchor, is_hot) rows. Each anchor is known to occur in several rows."""
    n_anchors = doc_anchors.agg(F.sum(size("anchors.times"))).first()[0] or 0
    skew_threshold = (
        n_anchors / get_shuffle_partitions(doc_anchors) * _HOT_PARTITION_FRACTION
    )
    threshold = min(hot_anchor, max(skew_threshold, _MIN_HOT_THRESHOLD))
    sample = doc_anchors.sample(min(1.0, _HOT_SAMPLE_OCCURRENCES / threshold), seed=0)
    counts = sample.select(inline("anchors")).groupBy("anchor").count()
    hot_anchors = counts.filter(col("count") >= _HOT_SAMPLE_OCCURRENCES)
    return store(hot_anchors.selectExpr("anchor", "true AS is_hot"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent and overlapping spans, returning one row per document."""
    window = Window.partitionBy(*KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_run_start = coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    runs = spans.withColumn("opens", is_run_start).withColumn(
        "run", F.sum("opens").over(window)
    )
    merged = runs.groupBy(*KEY, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("n_removed"),
    )


def _content_without_spans(*, as_text: bool) -> Column:
    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return repeats.remove_spans(texts, spans, as_text=as_text)

    # Avoid serializing text to Python when it has no spans to remove.
    content = col("text").cast("binary")
    affected_content = when(col("spans").isNotNull(), content)
    return coalesce(remove_spans_udf(affected_content, "spans"), content)
