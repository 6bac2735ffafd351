"""Reassemble records from Spark's text reader into chunks of their source files."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# ``offset`` is relative to the first record of the file split that begins at ``range_start``.
CHUNK_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("range_start", pa.int64()),
        ("offset", pa.int64()),
        ("size", pa.int64()),
        ("data", pa.binary()),
    ]
)


def rejoin(
    batches: Iterable[pa.RecordBatch], separator: bytes, piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate (file_name, range_start, record) rows into ``CHUNK_SCHEMA`` batches.

    Rows must be in file order. The separator is appended to each record.
    """
    current_split, offset = None, 0
    for batch in batches:
        names, starts, records = batch.columns
        split_changed = pc.or_(
            pc.not_equal(names[1:], names[:-1]), pc.not_equal(starts[1:], starts[:-1])
        )
        boundaries = np.flatnonzero(split_changed.to_numpy(zero_copy_only=False)) + 1
        for first, end in pairwise([0, *boundaries, len(batch)]):
            if (
                split_key := (names[first].as_py(), starts[first].as_py())
            ) != current_split:
                current_split, offset = split_key, 0
            record_list = pa.ListArray.from_arrays([first, end], records)
            joined = pc.binary_join(record_list, separator)[0].as_py() + separator
            for start in range(0, len(joined), piece_bytes):
                data = joined[start : start + piece_bytes]
                yield pa.record_batch(
                    [[value] for value in (*split_key, offset, len(data), data)],
                    CHUNK_SCHEMA,
                )
                offset += len(data)
