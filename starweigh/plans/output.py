"""Helpers for resolving a job's output folder and publishing its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweigh.storage.scratch import new_folder_path
from starweigh.storage.versions import VersionedFolder


def resolve_output_folder(spark: SparkSession, output: str | None) -> VersionedFolder:
    """Return the given output folder, defaulting to a new one in the cluster's shared folder."""
    return VersionedFolder(spark, output or new_folder_path(spark, "output"))


def publish(df: DataFrame, table_name: str, output: str | None) -> DataFrame:
    """Commit a single table as a new version of the output folder, and read it back."""
    return (
        resolve_output_folder(df.sparkSession, output)
        .commit({table_name: df})
        .read(table_name)
    )
