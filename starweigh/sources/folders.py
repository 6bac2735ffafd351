"""List the files in an input folder without reading their contents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    replace,
    substring_index,
    url_decode,
)

from starweigh.storage.files import get_input_uris

# By default, a file stream ignores new files timestamped over a week before the newest one.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class FileListing:
    """A point-in-time listing of a folder.

    Attributes:
        files: (file_name, path, length, modificationTime, content) for each non-empty file.
            Content is read only by queries that use it.
    """

    files: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> FileListing:
        """List the folder, excluding files that Spark treats as hidden."""
        return cls(with_file_name(spark.read.format("binaryFile").load(folder)))

    def names(self) -> DataFrame:
        """Return the ``file_name`` of every file."""
        basename = substring_index("value", "/", -1)
        return get_input_uris(self.files).select(
            _decode_uri_component(basename).alias("file_name")
        )

    def empty_files(self) -> DataFrame:
        """Return the ``file_name`` of empty files, which produce no rows in a scan."""
        return self.names().join(
            self.files.select("file_name"), "file_name", "left_anti"
        )


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``FileListing.files`` as a stream. Files in the checkpoint are not reopened."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**NO_FILE_AGE_LIMIT)
    )
    return with_file_name(reader.load(folder))


def fingerprint(listings: Iterable[FileListing], *settings: str) -> str:
    """Return a short digest that changes with the settings or any added, removed or modified file."""
    listing_hashes = [
        listing.files.selectExpr(
            "xxhash64(file_name, length, modificationTime) AS stamp"
        )
        .union(listing.names().selectExpr("xxhash64(file_name)"))
        .agg(bit_xor("stamp"))
        .first()[0]
        for listing in listings
    ]
    return hashlib.sha256(repr((listing_hashes, settings)).encode()).hexdigest()[:16]


def with_file_name(files: DataFrame) -> DataFrame:
    """Add ``file_name`` to the rows of a file scan."""
    return files.withColumn(
        "file_name", _decode_uri_component(col("_metadata.file_name"))
    )


def _decode_uri_component(component: Column) -> Column:
    return url_decode(replace(component, lit("+"), lit("%2B")))
