"""Ingestion jobs that load raw files into typed tables and record all rejected input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starweigh.operators.catalog import find_duplicate_movie_keys, with_listings
from starweigh.operators.identity import validate_unique_ids, with_content_ids
from starweigh.plans.output import publish
from starweigh.sources.archives import (
    DAMAGED,
    LOADED,
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    ExtractedArchives,
    read_archive_contents,
    extract_archives,
)
from starweigh.sources.folders import FileListing, fingerprint, stream_files
from starweigh.sources.lines import to_lines, parse_movies, parse_ratings
from starweigh.sources.tables import Dataset
from starweigh.storage.scratch import materialize, scratch_scope
from starweigh.storage.versions import Version, VersionedFolder


def rejected_rating_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed raw rating lines with their source and rejection reason."""
    lines = Dataset(spark, data_dir).read("rating_lines")
    return publish(parse_ratings(lines).rejected, "rejected_rating_lines", output)


def catalog_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate movie keys in the raw catalog and the extra rows they would add to a join."""
    dataset = Dataset(spark, data_dir)
    ratings = parse_ratings(dataset.read("rating_lines"))
    movies = parse_movies(dataset.read("movie_lines"))
    return find_duplicate_movie_keys(ratings.rows, movies.rows)


def load_keyed_ratings(spark: SparkSession, rating_folder: str, output: str) -> Version:
    """Load ratings from a folder of text files and store them with a stable ``rating_id``.

    The ID is derived from the four parsed values, regardless of formatting, and the ``occurrence``
    index among duplicates, so it does not change when files are reorganized or lines are added.
    The version contains ``ratings`` and ``rejected_rating_lines`` and is committed only if all IDs
    are unique. If the input files are unchanged, the existing version is returned.
    """
    folder = VersionedFolder(spark, output)
    label = fingerprint([FileListing.of(spark, rating_folder)])
    if existing_version := folder.find(label):
        return existing_version
    parsed = parse_ratings(to_lines(spark.read.text(rating_folder)))
    keyed_ratings = with_content_ids(parsed.rows, "rating_id")
    with folder.draft(label) as draft:
        written = draft.write_all(
            {"ratings": keyed_ratings, "rejected_rating_lines": parsed.rejected}
        )
        validate_unique_ids(written["ratings"], "rating_id")
    return folder.latest()


def load_files(
    spark: SparkSession, rating_folder: str, movie_folder: str, output: str
) -> Version:
    """Load ratings from a folder of text files and store them with movie titles and genres.

    The version contains ``ratings``, ``rejected_rating_lines`` and ``rejected_movie_lines``. If the
    files have not changed since an earlier run, that run's version is returned.
    """
    folder = VersionedFolder(spark, output)
    label = fingerprint(
        [FileListing.of(spark, rating_folder), FileListing.of(spark, movie_folder)]
    )
    if existing_version := folder.find(label):
        return existing_version
    rating_lines = to_lines(spark.read.text(rating_folder))
    movie_lines = to_lines(spark.read.text(movie_folder))
    return folder.commit(_build_joined_tables(rating_lines, movie_lines), label)


def ingest_archives(
    spark: SparkSession,
    archive_folder: str,
    output: str,
    ratings_member: str = RATINGS_MEMBER,
    movies_member: str = MOVIES_MEMBER,
) -> Version:
    """Load the same tables as ``load_files`` from zip archives, joining movies across archives.

    Corrupt archives are skipped and duplicates are loaded once. Two extra tables are written:
    ``archives`` with each archive's status, and ``damaged_archives`` with each corrupt one's error.
    """
    listing = FileListing.of(spark, archive_folder)
    members = (ratings_member, movies_member)
    folder = VersionedFolder(spark, output)
    label = fingerprint([listing], *members)
    if existing_version := folder.find(label):
        return existing_version
    archives = extract_archives(read_archive_contents(listing.files), members)
    statuses = archives.statuses(listing.empty_files())
    loaded = statuses.filter(col("status") == LOADED)
    tables = _build_joined_tables(
        *(archives.lines(member, loaded) for member in members)
    )
    return folder.commit(
        {**tables, "archives": statuses, **_get_damaged_archives(statuses)}, label
    )


def load_new_archives(
    spark: SparkSession, archive_folder: str, output: str, member: str = RATINGS_MEMBER
) -> DataFrame:
    """Append ratings from archives not yet recorded in the ledger, and return the ledger.

    Each run atomically commits its ``ratings``, ``rejected_rating_lines``, ``damaged_archives`` and
    ``ledger`` rows as one version. An archive is therefore in the ledger if and only if its lines
    are stored, and an interrupted run is safe to retry. Use ``VersionedFolder.read_all`` to read
    the full tables. A file stream discovers new files, so processed archives are never reopened.
    """
    folder = VersionedFolder(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            empty_files = FileListing.of(spark, archive_folder).empty_files()
            _append_archives(
                extract_archives(batch_df, [member]), empty_files, member, folder
            )

    archive_stream = read_archive_contents(stream_files(spark, archive_folder))
    writer = archive_stream.writeStream.option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    writer.trigger(availableNow=True).foreachBatch(
        process_batch
    ).start().awaitTermination()
    if folder.is_empty():
        process_batch(spark.createDataFrame([], archive_stream.schema), 0)
    return folder.read_all("ledger")


def _append_archives(
    archives: ExtractedArchives,
    empty_files: DataFrame,
    member: str,
    folder: VersionedFolder,
) -> None:
    ledger = None if folder.is_empty() else folder.read_all("ledger")
    statuses = archives.statuses(empty_files, earlier=ledger)
    if ledger is not None and statuses.isEmpty():
        return
    lines = archives.lines(member, statuses.filter(col("status") == LOADED))
    parsed = parse_ratings(lines, keep=["file_name", "line_no"])
    with folder.draft() as draft:
        tables = {"ratings": parsed.rows, "rejected_rating_lines": parsed.rejected}
        written = draft.write_all({**tables, **_get_damaged_archives(statuses)})
        ledger_entries = statuses
        for count_col, table in zip(("n_loaded", "n_rejected"), tables, strict=True):
            counts = (
                written[table].groupBy("file_name").agg(count("*").alias(count_col))
            )
            ledger_entries = ledger_entries.join(counts, "file_name", "left").fillna(
                0, count_col
            )
        draft.write("ledger", ledger_entries)


def _build_joined_tables(
    rating_lines: DataFrame, movie_lines: DataFrame
) -> Mapping[str, DataFrame]:
    """Parse and join ratings and movies, and return the result with the rejected lines.

    The source files have no rating key, so ``rating_id`` is derived from each row's content.
    """
    ratings = parse_ratings(rating_lines)
    movies = parse_movies(movie_lines)
    keyed_ratings = with_content_ids(ratings.rows, "rating_id").drop("occurrence")
    return {
        "ratings": with_listings(keyed_ratings, movies.rows),
        "rejected_rating_lines": ratings.rejected,
        "rejected_movie_lines": movies.rejected,
    }


def _get_damaged_archives(statuses: DataFrame) -> Mapping[str, DataFrame]:
    return {
        "damaged_archives": statuses.filter(col("status") == DAMAGED).drop("status")
    }
