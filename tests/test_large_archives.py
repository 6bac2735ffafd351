"""Tests for reading files in byte ranges and unpacking archives from the resulting chunks."""

import hashlib
import io
import random
import tracemalloc
import zipfile

import pyarrow as pa
import pyarrow.fs
import pytest
from pyspark.sql.functions import col, expr

from starweigh.plans import ingestion
from starweigh.sources import archives, byte_ranges
from starweigh.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER, read_member
from starweigh.sources.folders import FileListing
from starweigh.tasks import unzip
from tests.brute_force import expected_ledger, left_join_lines
from tests.compare import assert_same_rows, to_sorted_rows
from tests.deliveries import ARCHIVES, write_files, loaded_lines
from tests.sites import zip_bytes


def unpack_whole_archive(content: bytes) -> list[dict]:
    batch = pa.record_batch({"file_name": ["a"], "content": [content]})
    return pa.Table.from_batches(unzip.unpack([batch], [RATINGS_MEMBER])).to_pylist()


def iter_chunks(content: bytes, start: int, end: int, size: int, **columns):
    for offset in range(start - start % size, end, size):
        chunk = {"offset": offset, "data": content[offset : offset + size]}
        yield pa.RecordBatch.from_pylist(
            [{**columns, "first_byte": start, "end_byte": end, **chunk}]
        )


def single_section_chunks(content: bytes, size: int = 16, tail_bytes: int = 42):
    """Yield the chunks of a single-section archive as Spark tasks receive them."""
    plan = {
        "file_name": "a",
        "length": len(content),
        "tail_start": len(content) - tail_bytes,
    }
    while plan.get("section") is None:
        tail_chunks = iter_chunks(
            content, plan["tail_start"], len(content), size, **plan
        )
        (plan,) = next(unzip.plan_sections(tail_chunks, len(content))).to_pylist()
    yield from iter_chunks(content, plan["tail_start"], len(content), size, **plan)
    yield from iter_chunks(content, plan["section"], plan["section_end"], size, **plan)


def unpack_chunks(chunks) -> list[dict]:
    return pa.Table.from_batches(
        unzip.unpack_sections(chunks, [RATINGS_MEMBER])
    ).to_pylist()


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_flipped_byte_never_crashes_unzip_or_silently_corrupts_lines(method):
    text = "1::2::3::4\n5::6::1::8"
    valid_zip = zip_bytes({RATINGS_MEMBER: text, "notes": "abc"}, method)
    for offset in range(len(valid_zip)):
        content = (
            valid_zip[:offset]
            + bytes([valid_zip[offset] ^ 0xFF])
            + valid_zip[offset + 1 :]
        )
        *blocks, status = unpack_whole_archive(content)
        *streamed_blocks, streamed_status = unpack_chunks(
            single_section_chunks(content)
        )
        assert (streamed_blocks, streamed_status["damage"]) == (
            blocks,
            status["damage"],
        )
        if status["damage"] is None:
            assert streamed_status == status
            assert zipfile.ZipFile(io.BytesIO(content)).testzip() is None
            assert [block["text"] for block in blocks] in ([text], [])


@pytest.mark.parametrize("good_pieces", [0, 3, 9, 40, 78])
def test_storage_error_is_raised_instead_of_reported_as_corruption(good_pieces):
    def yield_chunks_then_fail():
        valid_zip = zip_bytes(
            {RATINGS_MEMBER: "1::2::3::4\n" * 100}, zipfile.ZIP_STORED
        )
        yield from list(single_section_chunks(valid_zip))[:good_pieces]
        raise OSError("The connection was reset")

    with pytest.raises((unzip.StorageError, OSError)):
        unpack_chunks(yield_chunks_then_fail())


def test_chunked_unpacking_uses_bounded_memory():
    content = zip_bytes(
        {RATINGS_MEMBER: "1::2::3::4\n" * 3_000_000}, zipfile.ZIP_STORED
    )
    tracemalloc.start()
    for batch in unzip.unpack_sections(
        single_section_chunks(content, 2**18), [RATINGS_MEMBER]
    ):
        digest = batch["digest"][0].as_py()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        digest == hashlib.sha256(content).hexdigest() and peak_bytes < len(content) / 10
    )


def test_chunks_cover_files_without_gaps_or_overlaps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(byte_ranges, "PIECE_BYTES", 700)
    monkeypatch.setattr(byte_ranges, "MAX_RECORD_BYTES", 3000)
    session = spark.newSession()
    random_bytes = random.Random(1).randbytes(20_000)
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    files = {
        "noise [1]{a,b}*?.bin": random_bytes,
        "marked": b"\xef\xbb\xbf" + random_bytes + b"\n",
        "marked twice": b"\xef\xbb\xbf" * 2,
        "line feeds": b"\n" * 9000,
        "returns": b"abc\r" * 3000,
        "zeros": bytes(9000) + b"\n\r",
        "unbroken": b"x" * 9000,
    }
    files_df = FileListing.of(session, write_files(tmp_path, files)).files.drop(
        "content"
    )
    reassembled = dict.fromkeys(files, b"")
    for name, offset, size, data in sorted(byte_ranges.read_chunks(files_df).collect()):
        assert offset == len(reassembled[name]) and size == len(data) <= 700
        reassembled[name] += data
    assert reassembled == files


def test_ingesting_in_sections_produces_expected_tables_and_ledger(
    any_spark, tmp_path, monkeypatch
):
    for name, value in {
        "MAX_BYTES_IN_MEMORY": 30,
        "SECTION_BYTES": 40,
        "TAIL_BYTES": 50,
    }.items():
        monkeypatch.setattr(archives, name, value)
    monkeypatch.setattr(byte_ranges, "PIECE_BYTES", 100)
    input_files = ARCHIVES | {"99 misnamed.gz": zip_bytes({"notes": "abc"})}
    input_dir = write_files(tmp_path / "in", input_files)
    version = ingestion.ingest_archives(any_spark, input_dir, str(tmp_path / "out"))
    expected = left_join_lines(
        loaded_lines(RATINGS_MEMBER), loaded_lines(MOVIES_MEMBER)
    )
    assert_same_rows(version.read("ratings").drop("rating_id"), expected)
    ledger_df = ingestion.load_new_archives(
        any_spark, input_dir, str(tmp_path / "ledger")
    )
    entries_df = ledger_df.select("file_name", "status", "n_loaded", "n_rejected")
    assert_same_rows(entries_df, expected_ledger(input_files, RATINGS_MEMBER))


def test_large_archive_loads_from_filesystem_unsupported_by_pyarrow(spark, tmp_path):
    lines = [f"{n}::{n % 977}::4.5::{n * 31}" for n in range(200_000)]
    padding = random.Random(2).randbytes(archives.MAX_BYTES_IN_MEMORY + 2**20)
    members = {"posters": padding, RATINGS_MEMBER: "\r\n".join(lines)}
    input_dir = write_files(
        tmp_path / "in", {"big.zip": zip_bytes(members, zipfile.ZIP_STORED)}
    )
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.exports.link./in", f"file://{input_dir}")
    with pytest.raises((pa.ArrowInvalid, OSError)):
        pyarrow.fs.FileSystem.from_uri("viewfs://exports/in/big.zip")
    actual_df = read_member(session, "viewfs://exports/in", RATINGS_MEMBER)
    expected_line = expr(
        "concat_ws('::', line_no - 1, (line_no - 1) % 977, 4.5, (line_no - 1) * 31)"
    )
    matched_df = (
        actual_df.filter(col("line") == expected_line).select("line_no").distinct()
    )
    assert to_sorted_rows(actual_df.groupBy("file_name").count()) == [
        ("big.zip", len(lines))
    ]
    assert matched_df.count() == len(lines)
