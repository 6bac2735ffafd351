"""Read and write bucketed Parquet tables by path.

Spark avoids the shuffle in a join or aggregation if the table is bucketed by its keys, but only
reads bucketing metadata from its catalog. The path is therefore temporarily registered as an
external table with a unique name. The DataFrame retains the metadata after that table is dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starweigh.storage.files import COMPACT_CODEC


@dataclass(frozen=True)
class BucketSpec:
    """A bucketing scheme that hash-partitions rows by ``keys`` into ``n_buckets`` files."""

    keys: Sequence[str]
    n_buckets: int

    @classmethod
    def like_a_shuffle(
        cls, spark: SparkSession, *keys: str, at_least: int = 1
    ) -> BucketSpec:
        """Create a spec with max(at_least, shuffle partitions) buckets, capped at Spark's limit."""
        target_buckets = max(
            at_least, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return cls(
            keys,
            min(
                target_buckets,
                int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            ),
        )

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Repartition by the bucket keys, write to a new folder and read the table back."""
        repartitioned = df.repartition(self.n_buckets, *self.keys)
        writer = repartitioned.write.option("compression", COMPACT_CODEC)
        with _temp_catalog_table(df.sparkSession) as table_name:
            writer.bucketBy(self.n_buckets, *self.keys).saveAsTable(
                table_name, "parquet", path=path
            )
            return df.sparkSession.table(table_name)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed table created by ``write`` in this or an earlier application."""
        keys = ", ".join(f"`{key}`" for key in self.keys)
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({keys}) INTO {self.n_buckets} BUCKETS LOCATION '{escaped_path}'"
            )
            return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"starweigh_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
