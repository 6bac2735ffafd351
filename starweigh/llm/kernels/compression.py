"""Compression-based text features computed with a pair of Zstandard dictionaries."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import zstandard

_COMPRESSION_LEVEL = 3
# Maximum chunk size for compression. A dictionary helps only until the compressor has adapted to
# the text itself, so without chunking the start of a long text would determine its whole score.
_CHUNK_BYTES = 1024
# The trainer selects 200-byte segments by the frequency of their 8-byte substrings.
_TRAINER_PARAMS = {"k": 200, "d": 8, "level": _COMPRESSION_LEVEL}
# Frame overhead: the compressed size of an empty chunk.
_FRAME_BYTES = 9


def _split_into_chunks(text: bytes) -> list[bytes]:
    n_chunks = 1 + len(text) // _CHUNK_BYTES
    offsets = (len(text) * index // n_chunks for index in range(n_chunks + 1))
    return [text[start:end] for start, end in pairwise(offsets)]


def build_dictionary(texts: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``, using raw text if there are too few samples."""
    samples = [chunk for text in texts for chunk in _split_into_chunks(text)]
    try:
        return zstandard.train_dictionary(
            max_bytes, samples, **_TRAINER_PARAMS
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-max_bytes:]


def measure(texts: Iterable[bytes], good_dict: bytes, bad_dict: bytes) -> np.ndarray:
    """Compute two features from the compressed sizes of each full text.

    The first is the bytes saved by the good dictionary over the bad one, relative to the compressed
    size with no dictionary. The second is the log compression ratio with no dictionary. It matters
    for repetitive text, which compresses well regardless and so shows no difference between them.
    """
    compressors = [
        zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        )
        for dictionary in (good_dict, bad_dict, b"")
    ]
    sizes = [
        [sum(map(len, chunks)) + _FRAME_BYTES * len(chunks)]
        + [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in compressors
        ]
        for chunks in map(_split_into_chunks, texts)
    ]
    raw_size, good_size, bad_size, no_dict_size = (
        np.array(sizes, float).reshape(-1, 4).T
    )
    return np.column_stack(
        [(bad_size - good_size) / no_dict_size, np.log(raw_size / no_dict_size)]
    )


def logistic(features: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    """Return logistic regression probabilities given an intercept and one weight per feature."""
    return 0.5 + 0.5 * np.tanh(0.5 * (weights[0] + features @ np.asarray(weights[1:])))
