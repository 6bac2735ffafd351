"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing.

Chain ``tokenize``, ``chunk_and_pack`` and ``build_sequences`` in that order. Token ids are stored
as binary values of little-endian unsigned 32-bit integers, the format training loaders read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from starweigh.llm.frames import (
    find_oversized_cells,
    spread,
    store,
    temp_column_name,
    with_cell_salt,
)
from starweigh.llm.kernels.arrays import lengths_to_offsets
from starweigh.llm.kernels.differencing import pack_windows
from starweigh.llm.kernels.token_ids import ID_BYTES, Encoder

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
GROUP_SIZE = 1000
# Documents that fit in one sequence are split only if the padding ratio would otherwise exceed this.
MAX_PADDING = 0.04

# Each group wastes part of one sequence, so groups of short chunks are sized to fill this many.
_SEQUENCES_PER_GROUP = 64
_MAX_GROUP_SIZE = 16_000


def tokenize(
    docs: DataFrame,
    tokenizer_json: str,
    *,
    end_id: int = EOS_TOKEN_ID,
    by_word: bool = False,
) -> DataFrame:
    """Add ``token_ids``: the ids of the full text followed by ``end_id``. Null text counts as empty.

    Args:
        tokenizer_json: A tokenizer definition, as serialized by the ``tokenizers`` library.
        by_word: Tokenize each distinct word once per worker, which is several times faster. This
            gives the same ids only if the tokenizer folds case, drops whitespace, and never merges
            across whitespace or between letters and punctuation.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    @arrow_udf("binary")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        state = tokenizer_broadcast.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        for texts in batches:
            yield from state["encoder"].encode(texts, end_id, by_word)

    return spread(docs, "doc_id").withColumn("token_ids", encode_batches("text"))


def chunk_and_pack(
    tokenized: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    *,
    max_padding: float = MAX_PADDING,
    keep_ids: bool = True,
) -> DataFrame:
    """Chunk and pack the documents, splitting only as finely as needed to keep padding low.

    Documents of mixed lengths pack well unsplit, but many copies of a text just over half a
    sequence long each leave a gap that nothing can fill. The chunk size is chosen from the length
    histogram and applied to the materialized ids, so the input is evaluated only once.

    ``max_padding`` is a target, not a guarantee. If ``keep_ids`` is false, chunks carry only the
    checksum of their ids. Empty input produces no chunks. Input columns other than ``doc_id`` and
    ``token_ids`` are dropped.
    """
    row_id_col = temp_column_name()
    chunks = store(
        chunk_documents(tokenized, capacity).withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    length_histogram = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy("length").count().collect():
        length_histogram[length] = count
    step, group_size = choose_chunking_params(length_histogram, max_padding)
    chunks = _split_remainders(chunks, capacity, step)
    return _place(
        chunks if keep_ids else chunks.drop("token_ids"),
        row_id_col,
        capacity,
        group_size,
    )


def choose_chunking_params(
    length_histogram: np.ndarray, max_padding: float
) -> tuple[int, int]:
    """Return the ``step`` for ``chunk_documents`` and the ``group_size`` for ``pack_chunks``.

    ``length_histogram`` counts the coarsest chunks by length, from 0 to the capacity. The step is
    halved until a group with the resulting length distribution packs within ``max_padding``.
    """
    step = capacity = len(length_histogram) - 1
    if not length_histogram[1:].any():
        return step, GROUP_SIZE
    lengths = np.arange(capacity + 1)
    while True:
        counts = np.bincount(lengths[:-1] % step, length_histogram[:-1], capacity + 1)
        counts[step] += length_histogram[:-1] @ (lengths[:-1] // step)
        counts[0], counts[capacity] = 0, length_histogram[capacity]
        target_group_size = (
            _SEQUENCES_PER_GROUP * capacity / np.average(lengths, weights=counts)
        )
        group_size = int(np.clip(target_group_size, GROUP_SIZE, _MAX_GROUP_SIZE))
        n_chunks = min(group_size, int(counts.sum()))
        ranks = (np.arange(n_chunks) + 0.5) * counts.sum() / n_chunks
        sample_lengths = np.searchsorted(np.cumsum(counts), ranks).tolist()
        max_sequences = math.ceil(sum(sample_lengths) / capacity / (1 - max_padding))
        if step == 1 or len(pack_windows(sample_lengths, capacity)) <= max_sequences:
            return step, group_size
        step //= 2


def chunk_documents(
    tokenized: DataFrame, capacity: int = SEQUENCE_LENGTH, step: int | None = None
) -> DataFrame:
    """Return one row per chunk: (doc_id, start, length, doc_tokens, token_ids, ids_crc32).

    Each document is split into full sequences and a remainder. If ``step`` is given, the remainder
    is split every ``step`` tokens. Rows are not deduplicated, so a duplicate is trained on twice.
    """
    n_tokens = (octet_length("token_ids") / ID_BYTES).cast("bigint")
    span_cols = (lit(0).cast("bigint").alias("start"), n_tokens.alias("length"))
    full_docs = tokenized.select(
        "doc_id", *span_cols, n_tokens.alias("doc_tokens"), "token_ids"
    )
    return _split_remainders(
        _split_by_length(full_docs, lit(capacity)), capacity, step or capacity
    )


def _split_remainders(chunks: DataFrame, capacity: int, step: int) -> DataFrame:
    if step >= capacity:
        return chunks
    return _split_by_length(
        chunks, when(col("length") == capacity, capacity).otherwise(step)
    )


def _split_by_length(chunks: DataFrame, step: Column) -> DataFrame:
    offset, end = col("skipped"), col("length")
    length = least(end - offset, step)
    first_byte = (offset * ID_BYTES + 1).cast("int")
    n_bytes = (length * ID_BYTES).cast("int")
    split_offsets = explode(array_remove(F.sequence(lit(0), end, step), end))
    split_chunks = chunks.withColumn("skipped", split_offsets).withColumns(
        {
            "start": col("start") + offset,
            "length": length,
            "token_ids": substring("token_ids", first_byte, n_bytes),
        }
    )
    return split_chunks.drop("skipped").withColumn("ids_crc32", crc32("token_ids"))


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``. Chunks are contiguous from offset 0.

    Chunks are hashed into groups of about ``group_size``, and one task partitions each group into
    sequences of near-equal length. Sequence ids are unique but not consecutive. The result is
    independent of input partitioning, unless so many chunks are identical that their group has to
    be salted. Ties in length are broken by hash.
    """
    row_id_col = temp_column_name()
    materialized = store(chunks.withColumn(row_id_col, monotonically_increasing_id()))
    return _place(
        materialized.drop("sequence_id", "offset"), row_id_col, capacity, group_size
    )


def _place(
    chunks: DataFrame, row_id_col: str, capacity: int, group_size: int
) -> DataFrame:
    """Assign chunks to sequences, using the materialized ``row_id_col`` to distinguish duplicates."""
    keyed_chunks = chunks.select(
        expr(f"struct(* EXCEPT ({row_id_col}))").alias("piece"),
        col("length").cast("bigint"),
        xxhash64("doc_id", "start", "length").alias("hash"),
        col(row_id_col).alias("row"),
    )
    n_groups = max(1, math.ceil(keyed_chunks.count() / group_size))
    keyed_chunks = keyed_chunks.withColumn("group", pmod("hash", lit(n_groups)))
    keyed_chunks = with_cell_salt(
        keyed_chunks,
        find_oversized_cells(keyed_chunks, ["group"], 2 * group_size),
        "row",
    )
    ids_per_group = 1024 * group_size

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("hash")
        lengths = group["length"].to_numpy()
        sequences = pack_windows(lengths.tolist(), capacity)
        order = np.concatenate(sequences)
        sizes = [len(sequence) for sequence in sequences]
        sequence_indices = np.repeat(np.arange(len(sequences)), sizes)
        starts = lengths_to_offsets(lengths[order])[:-1]
        first_id = (key[1].as_py() * n_groups + key[0].as_py()) * ids_per_group
        return pa.table(
            {
                "piece": group["piece"].take(order),
                "sequence_id": first_id + sequence_indices,
                "offset": starts - starts[lengths_to_offsets(sizes)[sequence_indices]],
            }
        )

    schema = (
        keyed_chunks.select("piece")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = (
        keyed_chunks.drop("row")
        .groupBy("group", "part")
        .applyInArrow(pack_group, schema)
    )
    return packed.select("piece.*", "sequence_id", "offset")


def build_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: (sequence_id, n_tokens, doc_ids, offsets, token_ids).

    Sequences are padded to ``capacity`` unless their token count is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    concatenated_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    pad_bytes = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(concatenated_ids, (padded_length * ID_BYTES).cast("int"), pad_bytes).alias(
            "token_ids"
        ),
    )
