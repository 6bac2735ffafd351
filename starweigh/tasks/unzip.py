"""Stream the text members of zip archives as blocks of complete lines.

An archive is passed either as a single value or in chunks. Zip stores its central directory at the
end of the file, so chunked input has two parts: the *tail* containing the directory, which is
buffered in memory, followed by a *section* of complete members, which is streamed.
"""

import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import attrgetter, itemgetter
from typing import BinaryIO

import pyarrow as pa

# Each row is a block of lines from one member or, if ``member`` is null, the status of the section
# starting at ``section``. A row with a ``path`` is a placeholder for an archive not yet read.
BLOCK_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("member", pa.string()),
        ("first_line", pa.int64()),
        ("text", pa.string()),
        ("section", pa.int64()),
        ("digest", pa.string()),
        ("damage", pa.string()),
        ("path", pa.string()),
        ("length", pa.int64()),
    ]
)
# A null ``section`` means the tail was too short: the directory extends back to ``tail_start``.
SECTION_SCHEMA = pa.schema(
    [("file_name", pa.string())]
    + [
        (name, pa.int64())
        for name in ("length", "tail_start", "section", "section_end")
    ]
)
BLOCK_CHARACTERS = 64 * 1024
# Raised by decoders on corrupt data. Includes OSError, so storage failures must use another type.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Batches = Iterable[pa.RecordBatch]


class StorageError(Exception):
    """A storage read failed. This does not imply a corrupt archive, so the task must fail."""


class _ByteUnavailableError(Exception):
    """The requested byte was already consumed or is not in the input. The argument is its offset."""


class _ArchiveReader(io.RawIOBase):
    """A file object with random access to its tail and forward-only access to one other byte range."""

    def __init__(
        self, length: int, tail: bytes, start: int = 0, body: Iterable[bytes] = ()
    ) -> None:
        self._length = length
        self._tail = memoryview(tail)
        self._position = 0
        self._body = iter(body)
        self._piece = b""
        self._piece_start = start
        self._digest = hashlib.sha256()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._length)[whence]
        if position < 0:
            raise OSError("An offset lies before the start of the file")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        end = self._length if size < 0 else min(self._length, self._position + size)
        parts = []
        while self._position < end:
            parts.append(self._from_position()[: end - self._position])
            self._position += len(parts[-1])
        return b"".join(parts)

    def digest(self) -> str:
        """Consume the remaining chunks and return the SHA-256 of the entire streamed range."""
        while self._advance():
            pass
        return self._digest.hexdigest()

    def _from_position(self) -> memoryview:
        if (tail_offset := self._position - self._length + len(self._tail)) >= 0:
            return self._tail[tail_offset:]
        while (
            self._position >= self._piece_start + len(self._piece) and self._advance()
        ):
            pass
        if not 0 <= self._position - self._piece_start < len(self._piece):
            raise _ByteUnavailableError(self._position)
        return memoryview(self._piece)[self._position - self._piece_start :]

    def _advance(self) -> bool:
        try:
            chunk = next(self._body, None)
        except Exception as error:
            raise StorageError(f"No bytes arrived after {self._piece_start}") from error
        if chunk is not None:
            self._piece_start, self._piece = self._piece_start + len(self._piece), chunk
            self._digest.update(chunk)
        return chunk is not None


def unpack(archives: Batches, members: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Extract (file_name, path, length, content) rows into ``BLOCK_SCHEMA`` batches.

    An archive with null content yields a placeholder row so that it can be read later.
    """
    for archive in _iter_records(archives):
        name = archive["file_name"]
        content = archive["content"]
        if content is None:
            yield _make_batch(name, path=archive["path"], length=archive["length"])
            continue
        reader = _ArchiveReader(len(content), content)
        error_message = yield from _extract(name, reader, members, range(len(content)))
        yield _make_batch(
            name,
            section=0,
            digest=hashlib.sha256(content).hexdigest(),
            damage=error_message,
        )


def plan_sections(tails: Batches, section_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split each archive into contiguous sections (``SECTION_SCHEMA``), given its sorted tail chunks.

    A section ends at the first member at least ``section_bytes`` past the section's start. An
    archive with a corrupt central directory gets one empty section, whose task reports the error.
    """
    for (name, length), chunks in groupby(
        _iter_records(tails), itemgetter("file_name", "length")
    ):
        tail, starts = b"".join(map(_slice_chunk, chunks)), [0]
        tail_start = length - len(tail)
        try:
            with zipfile.ZipFile(_ArchiveReader(length, tail)) as archive:
                for entry in _list_entries_by_offset(archive, length):
                    if entry.header_offset >= starts[-1] + section_bytes:
                        starts.append(entry.header_offset)
        except _ByteUnavailableError as error:
            (tail_start,), starts = error.args, [None]
        except _CORRUPT_ARCHIVE_ERRORS:
            starts = [length]
        constant_columns = (
            [value] * len(starts) for value in (name, length, tail_start)
        )
        yield pa.record_batch(
            [*constant_columns, starts, [*starts[1:], length]], SECTION_SCHEMA
        )


def unpack_sections(
    pieces: Batches, members: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield ``BLOCK_SCHEMA`` batches from chunks sorted by section, with tail chunks first in each."""
    section_key = itemgetter(
        "file_name", "length", "tail_start", "section", "section_end"
    )
    for (name, length, tail_start, start, end), chunks in groupby(
        _iter_records(pieces), section_key
    ):
        parts = map(_slice_chunk, chunks)
        tail = bytearray()
        while len(tail) < length - tail_start:
            tail += next(parts)
        reader = _ArchiveReader(length, tail, start, parts)
        error_message = yield from _extract(name, reader, members, range(start, end))
        yield _make_batch(
            name, section=start, digest=reader.digest(), damage=error_message
        )


def _iter_records(batches: Batches) -> Iterator[dict]:
    """Convert rows to dicts one at a time, since each row may be large."""
    rows = (
        batch[i : i + 1].to_pylist() for batch in batches for i in range(len(batch))
    )
    return chain.from_iterable(rows)


def _slice_chunk(piece: dict) -> bytes:
    start, end = (
        max(piece[bound] - piece["offset"], 0) for bound in ("first_byte", "end_byte")
    )
    return piece["data"][start:end]


def _make_batch(file_name: str, **values: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"file_name": file_name, **values}], BLOCK_SCHEMA
    )


def _list_entries_by_offset(
    archive: zipfile.ZipFile, length: int
) -> list[zipfile.ZipInfo]:
    entries = sorted(archive.infolist(), key=attrgetter("header_offset"))
    valid_offsets = {
        entry.header_offset for entry in entries if 0 <= entry.header_offset < length
    }
    if len(valid_offsets) < len(entries):
        raise zipfile.BadZipFile("Members share their place, or lie outside the file")
    return entries


def _extract(
    name: str, reader: _ArchiveReader, members: Sequence[str], section: range
) -> Iterator[pa.RecordBatch]:
    """Yield blocks for the requested members that start in the section.

    Return an error message if the archive is corrupt, otherwise None.
    """
    try:
        with zipfile.ZipFile(reader) as archive:
            for entry in _list_entries_by_offset(archive, reader.seek(0, io.SEEK_END)):
                if entry.header_offset not in section:
                    continue
                # Read every member in full, because its checksum is only verified at EOF.
                with archive.open(entry) as stream:
                    if entry.filename in members and entry is archive.getinfo(
                        entry.filename
                    ):
                        yield from _read_blocks(name, stream, entry.filename)
                    else:
                        while stream.read(BLOCK_CHARACTERS):
                            pass
    except _ByteUnavailableError:
        return "BadZipFile: Members overlap"
    except _CORRUPT_ARCHIVE_ERRORS as error:
        return f"{type(error).__name__}: {error}"
    return None


def _read_blocks(name: str, stream: BinaryIO, member: str) -> Iterator[pa.RecordBatch]:
    first_line = 1
    with io.TextIOWrapper(
        stream, encoding="utf-8", errors="replace", newline=None
    ) as text:
        while block := text.read(BLOCK_CHARACTERS) + text.readline():
            yield _make_batch(
                name,
                member=member,
                first_line=first_line,
                text=block.removesuffix("\n"),
            )
            first_line += block.count("\n")
