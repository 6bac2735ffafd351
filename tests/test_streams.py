"""Tests for streaming jobs, including recovery from mid-batch failures."""

import math
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from starweigh.plans import streams
from starweigh.plans.effects import train_model
from starweigh.streaming.ingestion import FeedCleaningJob, RatingFileIngestionJob
from tests.compare import assert_same_rows, to_sorted_rows
from tests.faults import stop_before_commit
from tests.sites import DAY, arrow_table, utc_datetime, write_dataset

WEEK, NOON = 7 * DAY, DAY // 2
EARLY_EVENTS = [
    (1, 1, 10, 4.0, NOON - 1, utc_datetime(NOON)),
    (2, 2, 10, 2.0, NOON, utc_datetime(NOON + DAY)),
    (2, 2, 10, 2.0, NOON, utc_datetime(NOON + DAY)),
    (3, None, 10, 5.0, 0, utc_datetime(0)),
]
LATE_EVENTS = [
    EARLY_EVENTS[0],
    EARLY_EVENTS[3],
    (4, 1, 10, 1.0, -NOON - 1, utc_datetime(NOON - 0.5)),
    (5, 2, 10, 3.0, NOON, utc_datetime(NOON)),
    (6, 2, 99, 5.0, 0, utc_datetime(DAY)),
    (7, 2, 99, math.nan, 1, utc_datetime(1)),
]


def write_to_inbox(input_dir: Path, table: str, rows) -> str:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    return str(input_dir)


def interrupt_and_resume(run, path_filter=""):
    with stop_before_commit(path_filter), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run()
    return run()


def uncommit_last_batch(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
    commit = max((output_dir / "checkpoint" / "commits").glob("[0-9]*"))
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)
    commit.unlink()


@pytest.fixture
def replay(spark, tmp_path):
    """Return a two-batch job runner that fails the second batch before and after its output commit."""

    def run_job(job, *args, table="rating_feed", batches=(EARLY_EVENTS, LATE_EVENTS)):
        def run():
            return job(spark, str(tmp_path / "in"), *args, str(tmp_path / "out"))

        write_to_inbox(tmp_path / "in", table, batches[0])
        run()
        write_to_inbox(tmp_path / "in", table, batches[1])
        interrupt_and_resume(run)
        uncommit_last_batch(tmp_path / "out")
        return run()

    return run_job


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    """Write a dataset with global mean 3, an effect of 1 for movie 10, and 0 for the other effects tested."""
    ratings = [(1, 1, 10, 4.0, 0), (2, 1, 20, 2.0, 0)]
    movies = [(10, "Ten (2010)", "Drama")]
    return write_dataset(
        tmp_path_factory.mktemp("site"), ratings=ratings, movies=movies
    )


@pytest.fixture(scope="module")
def model_folder(spark, site, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    train_model(spark, site, folder, penalty=0.0)
    return folder


def test_rating_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "a.dat").write_text(
        "1::2::3::4\n1::2::3::4\nuser::movie::rating::time\n"
    )
    streams.stream_rating_files(spark, str(input_dir), output_dir)
    (input_dir / "b.dat").write_text("\n1::2::3::4\n")
    ratings = interrupt_and_resume(
        lambda: streams.stream_rating_files(spark, str(input_dir), output_dir)
    )
    assert to_sorted_rows(ratings) == [(1, 2, 3.0, 4, date(1970, 1, 1))] * 3
    rejected = [
        ("a.dat", "user::movie::rating::time", "user_id"),
        ("b.dat", "", "blank"),
    ]
    assert_same_rows(RatingFileIngestionJob(spark, output_dir).quarantine(), rejected)


def test_feed_ingestion_deduplicates_events(spark, replay, site, tmp_path):
    events = replay(streams.stream_feed_ingest, site).select(
        "event_id", "genres", "is_late"
    )
    expected = [
        (1, "Drama", False),
        (2, "Drama", False),
        (4, "Drama", True),
        (5, "Drama", False),
    ]
    assert_same_rows(events, [*expected, (6, None, False)])
    quarantine = FeedCleaningJob(spark, str(tmp_path / "out")).quarantine()
    assert to_sorted_rows(quarantine.select("event_id")) == [(3,), (7,)]


def test_late_event_does_not_overwrite_newer_rating(replay):
    expected = [(1, 10, 4.0, NOON - 1, 1), (2, 10, 3.0, NOON, 5), (2, 99, 5.0, 0, 6)]
    assert_same_rows(replay(streams.stream_latest_ratings), expected)


def test_daily_means_include_late_events_and_exclude_duplicates(replay):
    expected = [
        (date(1969, 12, 31), 1, 1.0),
        (date(1970, 1, 1), 2, 4.5),
        (date(1970, 1, 2), 2, 2.5),
    ]
    assert_same_rows(replay(streams.stream_daily_mean), expected)


def test_movie_effects_use_final_global_mean(replay):
    expected = [(10, 4, 2.5, -2 / 9), (99, 1, 5.0, 2 / 6)]
    assert_same_rows(replay(streams.stream_movie_effects), expected)


def test_requests_are_scored_exactly_once(replay, site, model_folder):
    batches = ([(1, 1, 10, 0), (1, 1, 10, 0)], [(1, 1, 10, 0), (2, None, None, None)])
    job = streams.stream_score_requests
    predictions = replay(
        job, site, model_folder, table="score_requests", batches=batches
    )
    assert_same_rows(
        predictions, [(1, 1.0, 0.0, 0.0, 0.0, 4.0), (2, 0.0, 0.0, 0.0, 0.0, 3.0)]
    )


def test_prediction_errors_are_aggregated_by_arrival_date(replay, site, model_folder):
    expected = [
        (date(1970, 1, 1), 3, 4 / 3, math.sqrt(10 / 3), True),
        (date(1970, 1, 2), 2, 0.0, 2.0, True),
    ]
    assert_same_rows(replay(streams.stream_error_monitor, site, model_folder), expected)


def test_requests_join_ratings_regardless_of_arrival_order(spark, tmp_path):
    def run(requests, events):
        input_dirs = (
            write_to_inbox(tmp_path / "requests", "score_requests", requests),
            write_to_inbox(tmp_path / "feed", "rating_feed", events),
        )
        return streams.stream_request_outcomes(
            spark, *input_dirs, str(tmp_path / "out")
        )

    run(
        [(1, 2, 10, NOON - WEEK), (2, 2, 10, NOON - WEEK - 1), (3, None, 10, 0)],
        EARLY_EVENTS,
    )
    run([(1, 2, 10, NOON - WEEK), (4, 1, 10, NOON - 1), (5, 1, 10, NOON)], LATE_EVENTS)
    uncommit_last_batch(tmp_path / "out")
    outcomes = run([], []).select("request_id", "event_id", "wait_seconds")
    assert_same_rows(outcomes, [(1, 2, WEEK), (1, 5, WEEK), (4, 1, 0)])
