"""Versioned job output with atomic commits.

Each write goes to a new subfolder, which is visible to readers only once it has a commit marker::

    output/v000002.<label>.<attempt>/<table>/part-*.parquet
    output/v000002.<label>.<attempt>/_manifest.json
    output/v000002.<label>.<attempt>/_COMMITTED

Commits never rename, overwrite or delete files, so an interrupted job cannot corrupt earlier
versions, even on object stores. A label identifies a write's input and acts as an idempotency key:
a job skips the write if its label is already committed. Concurrent writers to the same folder are
not supported.

Streaming jobs accumulate versions for months, so lookups use an index instead of listing the
output folder. Each attempt is indexed by version number and label with an empty file named after
it, and each manifest lists a page of preceding versions. A commit therefore takes a small,
constant number of file operations regardless of history length::

    output/_index/number/2/v000002.<label>.<attempt>
    output/_index/label/<label>/v000002.<label>.<attempt>
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starweigh.session import run_concurrently
from starweigh.storage import files
from starweigh.storage.buckets import BucketSpec

_log = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"
_MARKER = "_COMMITTED"
_LABEL = re.compile(r"[A-Za-z0-9_-]+")
_FOLDER_NAME = re.compile(rf"v([0-9]+)\.({_LABEL.pattern})\.[0-9a-f]+")
_NO_LABEL = "run"
# Each manifest lists the earlier versions on its page, so one read yields up to this many versions.
VERSIONS_PER_PAGE = 512

# Last known version number per folder. Used only as a search hint and always revalidated.
_last_seen: dict[str, int] = {}
# Paths of the tables written by this application.
_own_tables: set[str] = set()


@dataclass
class Version:
    """A committed set of tables and their metadata."""

    spark: SparkSession
    path: str
    number: int
    label: str

    @cached_property
    def _manifest(self) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, f"{self.path}/{_MANIFEST}"))

    @property
    def details(self) -> dict[str, Any]:
        """Custom metadata stored in the manifest."""
        return self._manifest["details"]

    @property
    def earlier_on_page(self) -> list[str]:
        """Folder names of the preceding versions on the same history page, oldest first."""
        return self._manifest.get("page", [])

    def schema(self, table: str) -> StructType:
        """Return the schema the table was written with."""
        return StructType.fromJson(self._manifest["schemas"][table])

    def read(self, table: str) -> DataFrame:
        """Read a table from this version, preserving any bucketing."""
        if bucket_metadata := self._manifest.get("buckets", {}).get(table):
            return BucketSpec(**bucket_metadata).read(
                self.spark, f"{self.path}/{table}", self.schema(table)
            )
        return read_across_versions([self], table)


def read_across_versions(versions: list[Version], table: str) -> DataFrame:
    """Read the union of a table's rows across the given versions in a single scan."""
    reader = versions[0].spark.read.schema(versions[0].schema(table))
    return reader.parquet(*(f"{version.path}/{table}" for version in versions))


@dataclass
class PendingVersion:
    """An uncommitted version that is not yet visible to readers."""

    spark: SparkSession
    path: str
    details: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, Any] = field(default_factory=dict)
    buckets: dict[str, Any] = field(default_factory=dict)

    def write(self, table: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a table and read it back."""
        path = self._new_table(table)
        writer = df.write.option("compression", files.COMPACT_CODEC)
        writer.parquet(path, partitionBy=list(partition_by) or None)
        self.schemas[table] = df.schema.jsonValue()
        return self.spark.read.schema(df.schema).parquet(path)

    def write_buckets(
        self, table: str, df: DataFrame, bucketing: BucketSpec
    ) -> DataFrame:
        """Write a bucketed table and read it back, recording its bucket spec for later readers."""
        written = bucketing.write(df, self._new_table(table))
        self.schemas[table], self.buckets[table] = written.schema.jsonValue(), asdict(
            bucketing
        )
        return written

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        written = run_concurrently(
            self.spark, lambda table: self.write(table, tables[table]), tables
        )
        return dict(zip(tables, written, strict=True))

    def _new_table(self, table: str) -> str:
        _own_tables.add(path := f"{self.path}/{table}")
        return path


@dataclass(frozen=True)
class VersionedFolder:
    """The versioned output folder of a single job."""

    spark: SparkSession
    path: str

    def _named(self, name: str) -> Version:
        number, label = _FOLDER_NAME.fullmatch(name).groups()
        return Version(self.spark, f"{self.path}/{name}", int(number), label)

    def _enter(self, name: str) -> None:
        version = self._named(name)
        label_keys = [] if version.label == _NO_LABEL else [f"label/{version.label}"]
        for index_key in (*label_keys, f"number/{version.number}"):
            if not files.exists(
                self.spark, path := f"{self.path}/_index/{index_key}/{name}"
            ):
                files.write_text(self.spark, path, "")

    def _look_up(self, index_key: str) -> Version | None:
        """Return the latest committed version under an index key, or None."""
        attempts = map(
            self._named,
            files.list_folder(self.spark, f"{self.path}/_index/{index_key}"),
        )
        for version in sorted(attempts, key=lambda attempt: -attempt.number):
            if files.exists(self.spark, f"{version.path}/{_MARKER}"):
                return version
        return None

    def _ensure_index(self) -> None:
        """Backfill a missing index from existing versions, indexing version 1 last."""
        if not files.exists(self.spark, f"{self.path}/_index/number/1"):
            names = filter(
                _FOLDER_NAME.fullmatch, files.list_folder(self.spark, self.path)
            )
            for name in sorted(names, reverse=True):
                self._enter(name)

    def _newest(self) -> Version | None:
        """Find the latest version by exponential search. Relies on contiguous version numbers."""
        self._ensure_index()
        latest = self._look_up(f"number/{_last_seen.get(self.path, 1)}")
        step = 1
        number = latest.number if latest else 0
        while step:
            if candidate := self._look_up(f"number/{number + step}"):
                latest = candidate
                number = candidate.number
                step = 2 * step
            else:
                step //= 2
        _last_seen[self.path] = number
        return latest

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        version = self._newest()
        while version:
            yield version
            yield from map(self._named, reversed(version.earlier_on_page))
            version = self._look_up(
                f"number/{version.number - len(version.earlier_on_page) - 1}"
            )

    def is_empty(self) -> bool:
        """Return True if no version has been committed."""
        return next(self.history(), None) is None

    def latest(self) -> Version:
        """Return the latest committed version."""
        for version in self.history():
            return version
        raise FileNotFoundError(f"Nothing has been committed to {self.path}")

    def find(self, label: str | None) -> Version | None:
        """Return the committed version with the given label, or None."""
        if label is None:
            return None
        self._ensure_index()
        return self._look_up(f"label/{label}")

    def read_all(self, table: str) -> DataFrame:
        """Read an append-only table across all committed versions."""
        return read_across_versions(list(self.history()) or [self.latest()], table)

    def stale_tables(self) -> list[str]:
        """List all table paths, committed or not, except those in the latest version."""
        names = filter(_FOLDER_NAME.fullmatch, files.list_folder(self.spark, self.path))
        attempt_paths = {f"{self.path}/{name}" for name in names} - {self.latest().path}
        return [
            f"{attempt_path}/{table}"
            for attempt_path in sorted(attempt_paths)
            for table in files.list_folder(self.spark, attempt_path)
            if table not in (_MANIFEST, _MARKER)
        ]

    def remove_own(self, table_path: str) -> bool:
        """Delete a table and return True if this application wrote it; otherwise return False."""
        if is_owned := table_path in _own_tables:
            files.remove_folder(self.spark, table_path)
        return is_owned

    @contextmanager
    def draft(self, label: str | None = None) -> Iterator[PendingVersion]:
        """Yield a new pending version and commit it if the block exits without an exception."""
        if label is not None and not _LABEL.fullmatch(label):
            raise ValueError(
                f"A label may hold letters, digits, '-' and '_', not {label!r}"
            )
        previous = self._newest()
        number = previous.number + 1 if previous else 1
        page = []
        if previous and previous.number % VERSIONS_PER_PAGE:
            page = [*previous.earlier_on_page, previous.path.rpartition("/")[2]]
        name = f"v{number:06d}.{label or _NO_LABEL}.{uuid.uuid4().hex[:8]}"
        pending = PendingVersion(self.spark, f"{self.path}/{name}")
        yield pending
        table_metadata = {"schemas": pending.schemas, "buckets": pending.buckets}
        manifest = json.dumps(
            {"details": pending.details, **table_metadata, "page": page}
        )
        files.write_text(self.spark, f"{pending.path}/{_MANIFEST}", manifest)
        self._enter(name)
        files.write_text(self.spark, f"{pending.path}/{_MARKER}", "")
        _log.info("Committed %s", pending.path)

    def commit(
        self, tables: Mapping[str, DataFrame], label: str | None = None, **details: Any
    ) -> Version:
        """Commit the tables as a new version, unless the label has already been committed."""
        if existing := self.find(label):
            return existing
        with self.draft(label) as pending:
            pending.details.update(details)
            pending.write_all(tables)
        return self.latest()
