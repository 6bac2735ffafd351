"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus folder that also holds the
labels and the benchmark. Its output is written as Parquet and read back by the next stage.

In every stage, ``doc_id`` is a nullable integer, texts are never truncated, and empty input gives
empty output. The first four stages pass all other columns through, regardless of their names.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starweigh import cli
from starweigh.llm import decontamination, jobs, packing, simhash, substring_dedup
from starweigh.llm.tables import read_table
from starweigh.plans.output import resolve_output_folder
from starweigh.sources.folders import FileListing, fingerprint
from starweigh.storage.scratch import scratch_scope
from starweigh.storage.versions import Version, VersionedFolder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier rejects.

    Null text is treated as empty, a score of exactly 0.5 passes, and duplicate rows are kept or
    dropped together.
    """
    return jobs.fit_quality_classifier(docs, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group.

    Null and blank texts form one group, and duplicate rows are reduced to a single copy.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of substrings of 100 bytes or more, and recompute ``n_chars``.

    Documents that become empty are dropped; those that were already null or empty are kept.
    Duplicate rows are trimmed identically and do not count as repeats of each other.
    """
    trimmed = substring_dedup.remove_repeats(docs)
    return trimmed.withColumn("n_chars", length("text").cast("bigint"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that share ten consecutive words with the benchmark.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and position. Other document columns are dropped.

    A null or empty text becomes a single end token, and every copy of a duplicate row is packed.
    """
    return packing.chunk_and_pack(jobs.with_token_ids(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and return the packed chunks.

    Each stage commits its result to a subfolder of ``output``. A rerun on the same input files
    reuses committed results and resumes at the first missing stage. Changing the tokenizer
    invalidates only the packing stage.
    """
    return _run_stages(spark, sf_dir, resolve_output_folder(spark, output).path).read(
        "rows"
    )


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the stages and commit the padded training sequences to ``sequences`` in ``output``."""
    packed = _run_stages(spark, sf_dir, output)
    folder = VersionedFolder(spark, f"{output}/sequences")
    chunks = packed.read("rows")
    existing = folder.find(packed.label)
    return (
        existing
        or folder.commit({"rows": packing.build_sequences(chunks)}, packed.label)
    ).read("rows")


def _run_stages(spark: SparkSession, sf_dir: str, root: str) -> Version:
    input_paths = (
        f"{sf_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")
    )
    corpus_hash = fingerprint(FileListing.of(spark, path) for path in input_paths)
    tokenizer_hash = hashlib.sha256(jobs.tokenizer_definition().encode()).hexdigest()[
        :16
    ]
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = VersionedFolder(spark, f"{root}/{name}")
        label = f"{corpus_hash}-{tokenizer_hash}" if name == "packing" else corpus_hash
        with scratch_scope(spark):
            version = folder.find(label) or folder.commit(
                {"rows": stage(spark, docs, sf_dir)}, label
            )
        docs = version.read("rows")
    return version


if __name__ == "__main__":
    cli.main(available={"run": run, "write-sequences": write_sequences})
