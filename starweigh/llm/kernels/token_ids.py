"""Encode texts as token ids, stored as little-endian unsigned 32-bit integers."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starweigh.llm.kernels.arrays import (
    binary_array,
    block_slices,
    byte_lengths,
    flatten_text_bytes,
    lengths_to_offsets,
    split_words,
)

ID_BYTES = 4

_BLOCK_BYTES = 2 * 2**20
_WORDS_PER_CALL = 128
# Once the cache is full, new words are re-tokenized each time. Common words are cached well before.
_MAX_REMEMBERED = 600_000
# A Latin, Greek or Cyrillic word is lowercased and looked up separately from its trailing
# punctuation, so "The", "the" and "the," are tokenized only once. The dotted capital I is excluded
# because its lowercase form ends in a combining mark that would merge with the punctuation.
_PUNCTUATION = '!"#$%&)*,.:;?'
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ωА-я]+[{_PUNCTUATION}]*$"


class Encoder:
    """A tokenizer wrapper that can cache token ids per word."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [n for token, n in vocabulary.items() if token.endswith(suffix)]
            ] = True

    def encode(self, texts: pa.Array, eos_id: int, by_word: bool) -> Iterator[pa.Array]:
        """Tokenize each text and append ``eos_id``, yielding one array per block of texts."""
        for rows in block_slices(texts, _BLOCK_BYTES):
            if by_word:
                words, counts = split_words(texts[rows], lower=False)
                data, offsets = flatten_text_bytes(self._of_words(words))
                offsets = offsets[lengths_to_offsets(counts)]
            else:
                tokenized = [
                    self._ids(text.as_py() or "").tobytes() for text in texts[rows]
                ]
                data, offsets = flatten_text_bytes(pa.array(tokenized, pa.binary()))
            ids = np.insert(data.view("<u4"), offsets[1:] // ID_BYTES, eos_id)
            yield binary_array(ids, offsets + ID_BYTES * np.arange(len(offsets)))

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _of_words(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        is_plain = pc.match_substring_regex(encoded.dictionary, _PLAIN_WORD)
        normalized = pc.if_else(
            is_plain, pc.ascii_lower(encoded.dictionary), encoded.dictionary
        )
        stripped = pc.if_else(
            is_plain, pc.ascii_rtrim(normalized, _PUNCTUATION), normalized
        )
        data, offsets = flatten_text_bytes(normalized)
        part_offsets = np.repeat(offsets, 2)[:-1]
        part_offsets[1::2] += byte_lengths(stripped)
        parts = binary_array(data, part_offsets).dictionary_encode()
        part_ids = self._recall(
            parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, offsets = flatten_text_bytes(
            pa.array(part_ids, pa.binary()).take(parts.indices)
        )
        return binary_array(ids, offsets[::2]).take(encoded.indices)

    def _recall(self, parts: list[bytes]) -> list[bytes]:
        part_ids = list(map(self._remembered.get, parts))
        cache_misses = (i for i, ids in enumerate(part_ids) if ids is None)
        uncached = {i: parts[i].decode(errors="replace") for i in cache_misses}
        alpha_indices = [i for i, word in uncached.items() if word.isalpha()]
        for start in range(0, len(alpha_indices), _WORDS_PER_CALL):
            batch = alpha_indices[start : start + _WORDS_PER_CALL]
            for i, ids in zip(
                batch, self._together([uncached[i] for i in batch]), strict=True
            ):
                part_ids[i] = ids
        for i, word in uncached.items():
            if part_ids[i] is None:
                part_ids[i] = self._ids(word).tobytes()
        if len(self._remembered) < _MAX_REMEMBERED:
            self._remembered.update((parts[i], part_ids[i]) for i in uncached)
        return part_ids

    def _together(self, words: list[str]) -> list[bytes]:
        """Tokenize words in one call, or individually if the end-of-word markers do not line up."""
        ids = self._ids(" ".join(words))
        ends = ID_BYTES * (np.flatnonzero(self._ends_word[ids]) + 1)
        if len(ends) != len(words):
            return [self._ids(word).tobytes() for word in words]
        data = ids.tobytes()
        return [data[start:end] for start, end in pairwise([0, *ends.tolist()])]
