"""Predefined jobs that each apply one text operator to a full table in a corpus directory.

Jobs return checksums instead of token ids and text so that runs are cheap to audit.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    mode,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from starweigh.llm import packing, spelling
from starweigh.llm.decontamination import find_contamination
from starweigh.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    estimate_reach_for_recall,
)
from starweigh.llm.html_extraction import extract_main_text
from starweigh.llm.katz import fit_katz
from starweigh.llm.licenses import scan_licenses
from starweigh.llm.merkle import Manifest, build_manifest
from starweigh.llm.phrase_dedup import find_recurring_spans
from starweigh.llm.quality import CompressionClassifier, fit_classifier
from starweigh.llm.sharding import update_slot_map
from starweigh.llm.simhash import find_near_duplicate_groups
from starweigh.llm.substring_dedup import find_repeats
from starweigh.llm.tables import in_fold, read_table
from starweigh.plans.output import resolve_output_folder
from starweigh.storage.versions import Version, VersionedFolder

# This tokenizer case-folds and splits on whitespace and punctuation, so it can be applied per word.
TOKENIZER_FILE = "word_bpe_49k.json"
N_SHARDS = 40
# Holdout split for each model, as (fold, number of folds).
QUALITY_HOLD_OUT = (1, 3)
LANGUAGE_MODEL_HOLD_OUT = (2, 7)


def tokenizer_definition(tokenizer_dir: str | None = None) -> str:
    """Read the tokenizer's JSON definition. The directory defaults to $TOKENIZER_DIR."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    return path.read_text(encoding="utf-8")


def with_token_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents and add a ``token_ids`` column."""
    return packing.tokenize(docs, tokenizer_definition(tokenizer_dir), by_word=True)


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> CompressionClassifier:
    """Fit a classifier on the documents' labels in ``data_dir``, excluding the holdout fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_classifier(docs, labels.filter(~in_fold(*QUALITY_HOLD_OUT)))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each chunk's position."""
    tokenized = with_token_ids(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.chunk_and_pack(tokenized, keep_ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, and flag held-out rows."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_quality_classifier(docs, data_dir).score(docs)
    held_out = in_fold(*QUALITY_HOLD_OUT).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def assign_shards(
    spark: SparkSession,
    data_dir: str,
    maps: str | None = None,
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Assign documents to shards balanced by byte size. ``slot`` is the position in the shard.

    ``maps`` is the directory of versioned slot maps. If a map already exists, it is rebalanced.
    """
    docs = read_table(spark, data_dir, "documents")
    slot_map = update_slot_map(docs, resolve_output_folder(spark, maps), n_shards)
    checksummed = docs.withColumn("text_crc32", crc32(coalesce("text", lit(""))))
    return slot_map.lay_out(checksummed).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def group_similar_embeddings(
    spark: SparkSession, data_dir: str, recall: float = 1.0
) -> DataFrame:
    """Find connected components of same-label vectors linked by cosine similarity >= 0.98.

    A ``recall`` just below 1, such as 0.99, saves most of the work in hundreds of dimensions.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    reach = 1.0
    if recall != 1:
        reach = estimate_reach_for_recall(
            recall, vectors.agg(mode(size("embedding"))).first()[0] or 1
        )
    groups = find_near_duplicate_vectors(vectors, reach=reach)
    return groups.select("vec_id", "n_links", "component_id", "kept")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 2."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id", "kept")


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's best license match, its Dice score, and all licenses mentioned."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    licenses_csv = array_join("licenses", ",").alias("licenses")
    return scanned.select("doc_id", "license", "dice", licenses_csv)


def report_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that repeat an earlier 100-byte substring; hash the rest."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2(coalesce("kept_bytes", lit(b"")), 256).alias("kept_sha256"),
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars)


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_HOLD_OUT)
    model = fit_katz(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def report_recurring_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by duplicate 35-word spans; hash the rest."""
    kept_text = coalesce("kept_text", lit(""))
    normalized_text = trim(
        regexp_replace(kept_text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return find_recurring_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def write_manifest(spark: SparkSession, data_dir: str, output: str) -> Version:
    """Commit the documents' Merkle manifest. Its ``root`` is recorded in the version's details."""
    manifest = build_manifest(read_table(spark, data_dir, "documents"))
    return manifest.save(VersionedFolder(spark, output))


def verify_documents(spark: SparkSession, data_dir: str, manifests: str) -> DataFrame:
    """Verify each document against the latest manifest in ``manifests``."""
    manifest = Manifest.load(VersionedFolder(spark, manifests).latest())
    results = manifest.verify(read_table(spark, data_dir, "documents"))
    return results.select("doc_id", "leaf", "folded_root", "verified")


def report_changes(spark: SparkSession, data_dir: str, manifests: str) -> DataFrame:
    """Report documents added, removed or changed since the latest manifest in ``manifests``."""
    previous = Manifest.load(VersionedFolder(spark, manifests).latest())
    return build_manifest(read_table(spark, data_dir, "documents")).changes_since(
        previous
    )


def group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the documents to a much more frequent word at edit distance 1."""
    occurrences = spelling.extract_words(read_table(spark, data_dir, "documents"))
    return spelling.group_variants(spelling.count_words(occurrences))
