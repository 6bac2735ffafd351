"""Fault injection that fails a job after its tables are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from starweigh.storage import files


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_commit(within: str = "") -> Iterator[None]:
    """Fail every commit whose marker path contains ``within``."""
    original_write_text = files.write_text

    def failing_write_text(spark, path: str, text: str) -> None:
        if path.endswith("_COMMITTED") and within in path:
            raise Stopped(path)
        original_write_text(spark, path, text)

    with patch.object(files, "write_text", failing_write_text):
        yield
