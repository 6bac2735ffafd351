"""Shared streaming utilities: file sources, checkpointing and idempotent micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starweigh.functions.ratings import is_complete
from starweigh.sources.folders import NO_FILE_AGE_LIMIT
from starweigh.sources.lines import to_lines
from starweigh.sources.tables import SCHEMAS
from starweigh.storage.scratch import scratch_scope
from starweigh.storage.versions import VersionedFolder

# Limits the micro-batch size when processing a backlog.
MAX_BYTES_PER_BATCH = 8 * 2**30


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder using the given table's declared schema."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, **NO_FILE_AGE_LIMIT
    )
    return reader.schema(SCHEMAS[table_name]).parquet(folder)


def stream_lines(
    spark: SparkSession, folder: str, max_batch_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream text files from a folder as (file_name, line) rows."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, **NO_FILE_AGE_LIMIT
    )
    return to_lines(reader.text(folder))


def deduplicate_event_stream(feed: DataFrame) -> DataFrame:
    """Drop incomplete events and deduplicate by event_id, keeping the first arrival."""
    return feed.filter(is_complete()).dropDuplicates(["event_id"])


def batch_label(batch_id: int) -> str:
    """Return the batch's commit label, which serves as an idempotency key on replay."""
    return f"batch-{batch_id}"


@dataclass(frozen=True)
class StreamJob:
    """Base class for streaming jobs that store their tables and checkpoint under ``output``.

    Attributes:
        interval: Trigger interval, such as '30 seconds'. If None, the job processes all
            available input and then stops.
    """

    spark: SparkSession
    output: str
    interval: str | None = None

    def _folder(self, name: str = "tables") -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.output}/{name}")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)

    def _each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch``, which must be idempotent, with each micro-batch and its ID.

        Scratch tables are deleted after each batch.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Evaluate the batch exactly once, even if it was committed before a restart, because
            # evaluation updates the state store. Caching also provides accurate size statistics.
            batch_df.persist().count()
            try:
                with scratch_scope(self.spark):
                    process_batch(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        return (
            self._writer(stream).outputMode(output_mode).foreachBatch(run_batch).start()
        )
