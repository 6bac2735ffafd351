"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and has actual rather than
estimated size statistics. It is deleted when the enclosing ``scratch_scope`` exits, or on
application exit if there is no scope.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starweigh.session import Item, Result, run_concurrently
from starweigh.storage import files
from starweigh.storage.buckets import BucketSpec

SMALL_TABLE_BYTES_KEY = "spark.starweigh.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 32 * 2**20

_scratch_folders: dict[str, str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_active_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starweigh-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/starweigh-{purpose}-{uuid.uuid4().hex}"


def _get_scratch_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_folders:
        folder = new_folder_path(spark, "scratch")
        _scratch_folders[app_id] = files.create_folder(spark, folder, temporary=True)
    return _scratch_folders[app_id]


def materialize(frame: DataFrame, bucketing: BucketSpec | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, preserving any ``bucketing``."""
    spark = frame.sparkSession
    path = f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"
    if scope := _active_scope.get():
        scope.paths.add(path)
    if bucketing:
        materialized = bucketing.write(frame, path)
    else:
        frame.write.parquet(path)
        materialized = spark.read.schema(frame.schema).parquet(path)
    _table_paths[materialized] = path
    return materialized


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(frames[0].sparkSession, materialize, frames)


def run_jobs_on_table(
    frame: DataFrame, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one job per item, concurrently if the table is small and sequentially otherwise.

    A single job on a large table already saturates the cluster. Concurrent jobs would only use
    more driver memory for broadcasts and more disk space for intermediate tables.
    """
    if is_small(frame):
        return run_concurrently(frame.sparkSession, job, items)
    return [job(item) for item in items]


def release(*frames: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. Other DataFrames are ignored."""
    for frame in frames:
        if path := _table_paths.pop(frame, None):
            files.remove_folder(frame.sparkSession, path)


@dataclass
class ScratchScope:
    """Tracks the scratch tables materialized by one step of a job."""

    outer: ScratchScope | None
    paths: set[str] = field(default_factory=set)

    def keep(self, frame: DataFrame) -> DataFrame:
        """Transfer ownership of a result to the enclosing scope, materializing it if needed."""
        materialized = frame if frame in _table_paths else materialize(frame)
        path = _table_paths[materialized]
        if path in self.paths:
            self.paths.remove(path)
            if self.outer:
                self.outer.paths.add(path)
        return materialized


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """On exit, delete the tables materialized in the block, except those passed to ``keep``."""
    scope = ScratchScope(_active_scope.get())
    token = _active_scope.set(scope)
    try:
        yield scope
    finally:
        _active_scope.reset(token)
        for path in scope.paths:
            files.remove_folder(spark, path)


def estimate_size_in_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate: accurate for stored tables, inflated after joins."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_small_table_threshold(spark: SparkSession) -> int:
    """Return the size in bytes below which a table can be broadcast or processed by one task."""
    return int(spark.conf.get(SMALL_TABLE_BYTES_KEY, str(DEFAULT_SMALL_TABLE_BYTES)))


def is_small(frame: DataFrame) -> bool:
    """Return whether a stored table is below the small-table threshold."""
    return estimate_size_in_bytes(frame) < get_small_table_threshold(frame.sparkSession)
