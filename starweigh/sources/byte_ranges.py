"""Read binary files of any size in parallel as rows of small chunks, using Spark's I/O layer.

Spark's binary reader loads a file as a single value. Its text reader, however, splits files into
byte ranges and returns the bytes between separators unchanged. Restoring the separators gives a
byte-range reader that works on any storage system Spark supports, using Spark's credentials.
"""

from __future__ import annotations

import re
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from starweigh.operators.joins import lookup
from starweigh.sources.folders import with_file_name
from starweigh.storage.scratch import materialize
from starweigh.tasks import pieces

PIECE_BYTES = 2**20
# The reader skips longer records. The incomplete file is then retried with the next separator.
MAX_RECORD_BYTES = 16 * 2**20
# Any byte value recurs every few hundred bytes in compressed data; text has line endings, and
# padding has zeros.
_SEPARATORS = ("\n", "\r", "\0")

_RECORD_LIMIT = "mapreduce.input.linerecordreader.line.maxlength"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# The text reader would try to decompress files with these extensions.
_COMPRESSED_NAME = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)$"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
# Bin size, in chunks, for the range join between chunks and extents.
_PIECES_PER_CELL = 16


def is_splittable(file_name: str = "file_name") -> Column:
    """Return whether ``read_chunks`` can read a file, based on its extension."""
    return ~col(file_name).rlike(_COMPRESSED_NAME)


def read_chunks(files: DataFrame) -> DataFrame:
    """Read each file in full as contiguous (file_name, offset, size, data) chunks.

    ``files`` must have at least one (file_name, path, length) row. Memory per record is capped at
    ``MAX_RECORD_BYTES``. The cap is lifted only for files that exceed it with every separator.
    """
    chunk_dfs = []
    for separator, max_record_bytes in [
        *((sep, MAX_RECORD_BYTES) for sep in _SEPARATORS),
        ("\n", None),
    ]:
        scanned = materialize(_scan(files, separator, max_record_bytes))
        ranges = materialize(_locate_ranges(scanned, files))
        chunk_dfs.append(_align_records(scanned, ranges))
        files = materialize(files.join(ranges, "file_name", "left_anti"))
        if files.isEmpty():
            return reduce(DataFrame.union, chunk_dfs)
    raise OSError(f"{files.first().path} changed while it was being read")


def join_overlapping_chunks(chunks: DataFrame, extents: DataFrame) -> DataFrame:
    """Join each (file_name, first_byte, end_byte, ...) extent to every chunk that overlaps it."""
    bin_bytes = PIECE_BYTES * _PIECES_PER_CELL
    min_offset = f"greatest(first_byte - {PIECE_BYTES}, 0)"
    bins = expr(
        f"explode(sequence({min_offset} DIV {bin_bytes}, end_byte DIV {bin_bytes}))"
    )
    binned_extents = materialize(extents.withColumn("cell", bins))
    binned_chunks = chunks.withColumn("cell", expr(f"offset DIV {bin_bytes}"))
    joined = lookup(
        binned_chunks,
        binned_extents,
        on=["file_name", "cell"],
        like=binned_chunks.drop("data"),
    )
    return joined.where("offset < end_byte AND offset + size > first_byte").drop(
        "cell", "size"
    )


def _scan(files: DataFrame, separator: str, max_record_bytes: int | None) -> DataFrame:
    """Scan files into chunks. As in any Spark scan, only the paths pass through the driver."""
    paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", path)
        for (path,) in files.select("path").collect()
    ]
    reader = files.sparkSession.read.options(
        **({_RECORD_LIMIT: max_record_bytes} if max_record_bytes else {})
    )
    records = with_file_name(reader.text(paths, lineSep=separator)).select(
        "file_name", "_metadata.file_block_start", col("value").cast("binary")
    )
    rejoin_fn = partial(
        pieces.rejoin, separator=separator.encode(), piece_bytes=PIECE_BYTES
    )
    return records.mapInArrow(rejoin_fn, from_arrow_schema(pieces.CHUNK_SCHEMA))


def _locate_ranges(scanned: DataFrame, files: DataFrame) -> DataFrame:
    """Return (file_name, range_start, length, base) for the files that were read completely.

    The scan adds a byte unless the file ends with the separator, and drops three if it starts with
    a byte order mark. ``base`` is the file offset of the range's first record.
    """
    file_window = Window.partitionBy("file_name")
    range_sizes = scanned.groupBy("file_name", "range_start").agg(
        F.sum("size").alias("size")
    )
    size_diff = F.sum("size").over(file_window) - col("length")
    bom_bytes = when(size_diff < 0, len(_BYTE_ORDER_MARK)).otherwise(0)
    preceding_bytes = F.sum("size").over(file_window.orderBy("range_start")) - col(
        "size"
    )
    ranges = range_sizes.join(files, "file_name").withColumns(
        {
            "base": preceding_bytes + bom_bytes,
            "is_whole": (size_diff + bom_bytes).between(0, 1),
        }
    )
    return ranges.where("is_whole").select("file_name", "range_start", "length", "base")


def _align_records(scanned: DataFrame, ranges: DataFrame) -> DataFrame:
    valid_chunks = lookup(scanned, ranges, on=["file_name", "range_start"]).where(
        "base + offset < length"
    )
    size = "least(size, length - base - offset)"
    trimmed = valid_chunks.selectExpr(
        "file_name",
        "base + offset AS offset",
        f"{size} AS size",
        f"left(data, {size}) AS data",
    )
    bom_ranges = ranges.where("range_start = 0 AND base > 0")
    return trimmed.union(
        bom_ranges.select("file_name", "range_start", "base", lit(_BYTE_ORDER_MARK))
    )
