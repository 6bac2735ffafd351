"""Read text lines from a folder of zip archives.

A compressed member can only be decompressed sequentially, so a single task handles each member.
That task streams the text into small blocks, which are then repartitioned across the cluster.
Line splitting and parsing are therefore fully parallel, even for the largest archive.

All I/O uses Spark's built-in readers: small archives are read as a single value, and large ones in
byte ranges. For a large archive, a task holds only the central directory and the current chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starweigh.operators.joins import lookup
from starweigh.sources import byte_ranges
from starweigh.sources.folders import FileListing
from starweigh.storage.scratch import materialize, scratch_scope
from starweigh.tasks import unzip

# Paths of the ratings and the catalog within an export archive.
RATINGS_MEMBER = "export/ratings.dat"
MOVIES_MEMBER = "export/movies.dat"

# Larger archives are read in chunks, with the same extraction code and validation result.
MAX_BYTES_IN_MEMORY = 64 * 2**20
# A large archive's members are distributed across tasks in sections of at least this size.
SECTION_BYTES = 64 * 2**20
# Trailing bytes initially searched for the central directory. A zip comment can take up half.
TAIL_BYTES = 2**17

LOADED = "loaded"
DUPLICATE = "duplicate"
DAMAGED = "damaged"

_TAIL = ("tail_start AS first_byte", "length AS end_byte")


@dataclass(frozen=True)
class ExtractedArchives:
    """Archives that have been read once, with the requested members materialized as text blocks."""

    blocks: DataFrame

    def _verdicts(self) -> DataFrame:
        return self.blocks.where("member IS NULL").select(
            "file_name", "digest", "damage"
        )

    def statuses(
        self, empty_files: DataFrame, earlier: DataFrame | None = None
    ) -> DataFrame:
        """Classify each archive as damaged, duplicate or loaded.

        Returns materialized (file_name, digest, damage, status) rows. ``damage`` is null for a
        complete zip whose members all pass their checksums. Among byte-identical archives, the
        first by name is loaded, unless its ``digest`` already appears in ``earlier``. File names
        already in ``earlier`` are excluded.
        """
        empty_results = empty_files.selectExpr(
            "file_name", "string(NULL)", "'The file is empty'"
        )
        results = self._verdicts().union(empty_results)
        digests = self._verdicts().select("digest", "file_name")
        if earlier is not None:
            results = materialize(results.join(earlier, "file_name", "left_anti"))
            seen_digests = earlier.select("digest", lit(""))
            digests = results.select("digest", "file_name").union(seen_digests)
        first_per_digest = materialize(
            digests.groupBy("digest").agg(F.min("file_name").alias("first_name"))
        )
        status = (
            when(isnotnull("damage"), DAMAGED)
            .when(expr("file_name = first_name"), LOADED)
            .otherwise(DUPLICATE)
        )
        joined = lookup(results, first_per_digest, on="digest")
        return materialize(
            joined.select("file_name", "digest", "damage", status.alias("status"))
        )

    def lines(self, member: str, archives: DataFrame | None = None) -> DataFrame:
        """Return (file_name, line_no, line) for a member of ``archives`` (default: all valid ones).

        Members are decoded as UTF-8, replacing invalid bytes with U+FFFD. Lines end at LF, CRLF
        or CR.
        """
        archives = (
            self._verdicts().where("damage IS NULL") if archives is None else archives
        )
        blocks = self.blocks.where(col("member") == member)
        blocks = blocks.select("file_name", "first_line", "text")
        return (
            lookup(
                blocks,
                archives.selectExpr("file_name", "true AS wanted"),
                on="file_name",
            )
            .where("wanted")
            .select("*", posexplode(split("text", "\n")).alias("offset", "line"))
            .selectExpr("file_name", "first_line + offset AS line_no", "line")
        )


def read_archive_contents(files: DataFrame) -> DataFrame:
    """Return (file_name, path, length, content) for listed or streamed files.

    ``content`` is null for large splittable files, which are read in chunks later.
    """
    needs_chunking = (col("length") > MAX_BYTES_IN_MEMORY) & byte_ranges.is_splittable()
    loaded = files.where(~needs_chunking).select(
        "file_name", "path", "length", "content"
    )
    deferred = files.where(needs_chunking).selectExpr(
        "file_name", "path", "length", "binary(NULL)"
    )
    return loaded.union(deferred)


def extract_archives(contents: DataFrame, members: Sequence[str]) -> ExtractedArchives:
    """Validate every archive from ``read_archive_contents``, and extract the named members."""
    blocks = _materialize_blocks(contents, unzip.unpack, members)
    large_archives = blocks.where("path IS NOT NULL").select(
        "file_name", "path", "length"
    )
    if large_archives.isEmpty():
        return ExtractedArchives(blocks)
    with scratch_scope(contents.sparkSession) as scope:
        chunks = byte_ranges.read_chunks(large_archives)
        section_chunks = _assign_chunks_to_sections(
            chunks, _plan_sections(large_archives, chunks)
        )
        section_blocks = scope.keep(
            _materialize_blocks(section_chunks, unzip.unpack_sections, members)
        )
    extracted = blocks.where("path IS NULL").union(
        section_blocks.where("member IS NOT NULL")
    )
    return ExtractedArchives(
        extracted.unionByName(
            _aggregate_archive_status(section_blocks), allowMissingColumns=True
        )
    )


def read_member(spark: SparkSession, folder: str, member: str) -> DataFrame:
    """Read one member from every valid archive in the folder as (file_name, line_no, line)."""
    contents = read_archive_contents(FileListing.of(spark, folder).files)
    return extract_archives(contents, [member]).lines(member)


def _materialize_blocks(
    rows: DataFrame, unpack_fn: Callable, members: Sequence[str]
) -> DataFrame:
    schema = from_arrow_schema(unzip.BLOCK_SCHEMA)
    blocks = rows.mapInArrow(partial(unpack_fn, members=tuple(members)), schema)
    return materialize(blocks.repartition("file_name", "member", "first_line"))


def _plan_sections(archives: DataFrame, chunks: DataFrame) -> DataFrame:
    """Split archives into sections, returned as materialized ``unzip.SECTION_SCHEMA`` rows.

    Retries with a longer tail if a central directory is larger than expected.
    """
    plan_fn = partial(unzip.plan_sections, section_bytes=SECTION_BYTES)
    sections = archives.withColumn(
        "tail_start", expr(f"greatest(length - {TAIL_BYTES}, 0)")
    )
    while True:
        tails = sections.selectExpr("file_name", "length", *_TAIL).distinct()
        tail_chunks = byte_ranges.join_overlapping_chunks(chunks, tails).repartition(
            "file_name"
        )
        sorted_chunks = tail_chunks.sortWithinPartitions("file_name", "offset")
        sections = materialize(
            sorted_chunks.mapInArrow(plan_fn, from_arrow_schema(unzip.SECTION_SCHEMA))
        )
        if sections.where("section IS NULL").isEmpty():
            return sections


def _assign_chunks_to_sections(chunks: DataFrame, sections: DataFrame) -> DataFrame:
    """Partition chunks by section: the archive's tail first, then the section's own, by offset."""
    section_extents = sections.selectExpr("*", "section", "section_end", "true")
    extents = sections.selectExpr("*", *_TAIL, "false AS is_own").union(section_extents)
    section_chunks = byte_ranges.join_overlapping_chunks(chunks, extents).repartition(
        "file_name", "section"
    )
    return section_chunks.sortWithinPartitions(
        "file_name", "section", "is_own", "offset"
    )


def _aggregate_archive_status(blocks: DataFrame) -> DataFrame:
    """Return one validation result per archive. Multiple section digests are hashed together."""
    sorted_sections = sort_array(collect_list(struct("section", "digest", "damage")))
    results = (
        blocks.where("member IS NULL")
        .groupBy("file_name")
        .agg(sorted_sections.alias("each"))
    )
    digest = "IF(size(each) = 1, each[0].digest, sha2(array_join(each.digest, ''), 256)) AS digest"
    damage = "get(array_compact(each.damage), 0) AS damage"
    return materialize(results.selectExpr("file_name", digest, damage))
