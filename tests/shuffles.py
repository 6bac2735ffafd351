"""Helpers to inspect shuffles on a dataset where movies can be broadcast but users cannot."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import numpy as np
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starweigh.storage.scratch import SMALL_TABLE_BYTES_KEY
from tests.sites import DAY, NEW_YEAR_2021, utc_datetime, write_dataset

N_RATINGS = 20_000


def create_low_broadcast_session(spark: SparkSession) -> SparkSession:
    """Create a session that broadcasts at most 1,000 rows, with AQE off so plans are static."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES_KEY, "32000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def write_dense_dataset(folder: Path) -> str:
    """Write random ratings of 60 movies by 3,000 users, on 25 days across three quarters."""
    rng = np.random.default_rng(0)
    samples = rng.integers(0, [3000, 60, 10, 25, 50], (N_RATINGS + 500, 5)).tolist()
    rows = [
        (n, user, movie, (half_stars + 1) / 2, NEW_YEAR_2021 + 9 * day * DAY + second)
        for n, (user, movie, half_stars, day, second) in enumerate(samples)
    ]
    held_out_rows = rows[N_RATINGS:]
    return write_dataset(
        folder,
        ratings=rows[:N_RATINGS],
        probe_ratings=held_out_rows,
        rating_feed=[
            (*row, utc_datetime(NEW_YEAR_2021 + row[0] % 7 * DAY))
            for row in held_out_rows
        ],
        movies=[(movie, None, f"Drama|Genre {movie % 3}") for movie in range(55)],
    )


def get_shuffles(df: DataFrame) -> list[tuple[int, set[str]]]:
    """Return the partition count and column names of each shuffle in the physical plan."""
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            columns = set(re.findall(r"(\w+)#", node.output().toString()))
            shuffles.append((node.outputPartitioning().numPartitions(), columns))
    return shuffles


@contextmanager
def moved_columns() -> Iterator[list[set[str]]]:
    """Record the columns of every shuffle in the plans of DataFrames written within the context."""
    shuffled_columns = []

    def patch_writer(method_name: str):
        original_write = getattr(DataFrameWriter, method_name)

        def record_and_write(writer, *args, **options):
            shuffled_columns.extend(columns for _, columns in get_shuffles(writer._df))
            return original_write(writer, *args, **options)

        return patch.object(DataFrameWriter, method_name, record_and_write)

    with patch_writer("parquet"), patch_writer("saveAsTable"):
        yield shuffled_columns
