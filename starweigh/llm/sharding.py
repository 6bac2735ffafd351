"""Shard records using a fixed number of virtual slots.

Each record is hashed to a slot. A small versioned map assigns slots to shards, so rebalancing
updates the map and moves only the records in reassigned slots.

Hashing cannot separate rows with the same id and text. If such duplicates would overload their
slot, the map marks the record as hot and they are distributed round-robin, starting at that slot.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from starweigh.llm.frames import store, temp_column_name
from starweigh.session import create_small_dataframe
from starweigh.storage.versions import Version, VersionedFolder

N_SLOTS = 8192
# Bytes per record in addition to its text.
RECORD_OVERHEAD = 16
# An existing map is rebalanced only if a shard deviates from the mean size by more than this fraction.
BALANCE_TOLERANCE = 0.01

_MAP_SCHEMA = "virtual_slot int, shard int, n_rows bigint, n_bytes bigint"
_UNASSIGNED = -1
# A record is hot if its duplicates would fill more than this many average slots, so few can be hot.
_HOT_SLOTS = 4
# Each task assigns row numbers to at most 2**_PART_BITS duplicates of a hot record.
_PART_BITS = 16


@dataclass(frozen=True, eq=False)
class SlotMap:
    """A slot-to-shard mapping, with the per-slot statistics and hot records at creation time."""

    version: int
    n_shards: int
    shards: np.ndarray
    n_rows: np.ndarray
    n_bytes: np.ndarray
    hot_records: Sequence[int] = ()

    @classmethod
    def load(cls, version: Version) -> SlotMap:
        """Load the slot map from a committed version."""
        slots = version.read("slots").toArrow().sort_by("virtual_slot")
        columns = (slots[name].to_numpy() for name in ("shard", "n_rows", "n_bytes"))
        details = version.details
        return cls(
            version.number,
            details["n_shards"],
            *columns,
            details.get("hot_records", ()),
        )

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots whose records must move because their shard changed since ``previous``.

        In addition, duplicates of a record that is hot in only one of the maps are redistributed.
        """
        return np.flatnonzero(self.shards != previous.shards).tolist()

    def route(self, docs: DataFrame) -> DataFrame:
        """Add each record's ``size``, ``virtual_slot`` and ``shard``. Only hot records are shuffled.

        Null text counts as zero bytes. The slot depends on both id and text, so duplicate texts
        and rows with a null id spread across slots. Rows that match on both share a slot unless hot.
        """
        n_slots = len(self.shards)
        slotted = docs.withColumns(
            {"size": _record_size(), "virtual_slot": _record_slot(n_slots)}
        )
        if self.hot_records:
            is_hot = _record_hash().isin(*self.hot_records)
            redistributed = _spread_duplicates_across_slots(
                slotted.filter(is_hot), n_slots
            )
            slotted = slotted.filter(~is_hot).unionByName(redistributed)
        return slotted.withColumn("shard", _lookup_by_slot(self.shards).cast("int"))

    def lay_out(self, docs: DataFrame) -> DataFrame:
        """Route the records this map was built from and add their ``position`` within the shard.

        Positions are contiguous from 0, in slot order. Each slot's start offset comes from the
        map, so a task only has to number the rows in its own slots.
        """
        slot_offsets = np.zeros_like(self.n_rows)
        for shard in range(self.n_shards):
            n_rows = self.n_rows[self.shards == shard]
            slot_offsets[self.shards == shard] = np.cumsum(n_rows) - n_rows
        tiebreaker_col = temp_column_name()
        slot_window = Window.partitionBy("virtual_slot").orderBy(
            "doc_id", tiebreaker_col
        )
        position = _lookup_by_slot(slot_offsets) + row_number().over(slot_window) - 1
        routed = self.route(docs).withColumn(tiebreaker_col, _record_hash())
        return routed.withColumn("position", position).drop(tiebreaker_col)


def update_slot_map(
    docs: DataFrame,
    map_store: VersionedFolder,
    n_shards: int,
    *,
    n_slots: int = N_SLOTS,
    tolerance: float = BALANCE_TOLERANCE,
) -> SlotMap:
    """Compute each slot's size in bytes and commit a new version of the map to ``map_store``.

    The first version assigns slots greedily, largest first. Later versions rebalance the latest
    map and keep its slot count. Shard sizes are equal to within about one slot. If there are no
    records, all shards are empty.
    """
    previous_shards = np.full(n_slots, _UNASSIGNED)
    if not map_store.is_empty():
        previous_shards = SlotMap.load(map_store.latest()).shards
    n_slots = len(previous_shards)
    if not 1 <= n_shards <= n_slots:
        raise ValueError(f"{n_slots} slots cannot fill {n_shards} shards")
    n_rows, n_bytes, hot_records = _compute_slot_stats(docs, n_slots)
    shards = rebalance_slots(previous_shards, n_bytes, n_shards, tolerance)
    rows = zip(
        range(n_slots), shards.tolist(), n_rows.tolist(), n_bytes.tolist(), strict=True
    )
    slot_table = create_small_dataframe(docs.sparkSession, rows, _MAP_SCHEMA).coalesce(
        1
    )
    version = map_store.commit(
        {"slots": slot_table}, n_shards=n_shards, hot_records=hot_records
    )
    return SlotMap(version.number, n_shards, shards, n_rows, n_bytes, hot_records)


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the records as Parquet, partitioned by shard. ``path`` must not already exist.

    Multiple tasks write to each shard, and each file holds a range of complete slots.
    """
    sort_cols = ("shard", "virtual_slot")
    partitioned = slot_map.route(docs).repartitionByRange(*sort_cols)
    partitioned.sortWithinPartitions(*sort_cols, "doc_id").write.partitionBy(
        "shard"
    ).parquet(path)


def rebalance_slots(
    previous_shards: np.ndarray, sizes: np.ndarray, n_shards: int, tolerance: float
) -> np.ndarray:
    """Reassign slots so that each of the ``n_shards`` shards holds about the same number of bytes."""
    shards = np.where(previous_shards < n_shards, previous_shards, _UNASSIGNED)
    is_assigned = shards != _UNASSIGNED
    loads = np.bincount(shards[is_assigned], sizes[is_assigned], n_shards)

    load_heap = sorted(zip(loads.tolist(), range(n_shards), strict=True))
    unassigned_slots = np.flatnonzero(~is_assigned & (sizes > 0))
    for slot in unassigned_slots[np.argsort(-sizes[unassigned_slots], kind="stable")]:
        shards[slot] = shard = load_heap[0][1]
        loads[shard] += sizes[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))
    empty_slots = np.flatnonzero(shards == _UNASSIGNED)
    shards[empty_slots] = np.arange(len(empty_slots)) % n_shards

    while np.abs(loads - loads.mean()).max() > tolerance * loads.mean():
        least_loaded = loads.argmin()
        load_diffs = loads[shards] - loads[least_loaded]
        # Half the reduction in the sum of squared shard sizes from moving each slot.
        gains = sizes * (load_diffs - sizes)
        slot = gains.argmax()
        if gains[slot] <= 0:
            break
        loads[shards[slot]] -= sizes[slot]
        loads[least_loaded] += sizes[slot]
        shards[slot] = least_loaded
    return shards


def _compute_slot_stats(
    docs: DataFrame, n_slots: int
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return per-slot row and byte counts after redistribution, and the hashes of the hot records.

    The table is scanned a second time only if a slot is large enough to contain a hot record.
    """
    slot_stats = (
        docs.groupBy(_record_slot(n_slots))
        .agg(count("*"), F.sum(_record_size()), F.max(_record_size()))
        .toArrow()
    )
    occupied_slots, *aggregates = (column.to_numpy() for column in slot_stats.columns)
    n_rows, n_bytes, max_record_bytes = np.zeros((3, n_slots), np.int64)
    (
        n_rows[occupied_slots],
        n_bytes[occupied_slots],
        max_record_bytes[occupied_slots],
    ) = aggregates
    hot_threshold = _HOT_SLOTS * float(n_bytes.mean())
    skewed_slots = np.flatnonzero(n_bytes - max_record_bytes > hot_threshold).tolist()
    if not skewed_slots:
        return n_rows, n_bytes, []

    candidates = docs.filter(_record_slot(n_slots).isin(skewed_slots))
    record_counts = candidates.groupBy(
        _record_hash().alias("record"), _record_size().alias("size")
    ).count()
    hot_records = sorted(
        record_counts.filter(expr("(count - 1) * size") > hot_threshold).collect()
    )
    for record_hash, size, n_copies in hot_records:
        copies_per_slot, remainder = divmod(n_copies, n_slots)
        row_deltas = copies_per_slot + (
            (np.arange(n_slots) - record_hash % n_slots) % n_slots < remainder
        )
        row_deltas[record_hash % n_slots] -= n_copies
        n_rows += row_deltas
        n_bytes += row_deltas * size
    return n_rows, n_bytes, [row.record for row in hot_records]


def _spread_duplicates_across_slots(duplicates: DataFrame, n_slots: int) -> DataFrame:
    """Shift the nth duplicate of each record by n slots, numbering buckets of rows in parallel."""
    hash_col, row_id_col, bucket_col, offset_col = (
        temp_column_name() for _ in range(4)
    )
    with_ids = duplicates.withColumns(
        {hash_col: _record_hash(), row_id_col: monotonically_increasing_id()}
    )
    bucketed = store(with_ids).withColumn(
        bucket_col, shiftright(row_id_col, _PART_BITS)
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy(hash_col).orderBy(bucket_col)
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy(hash_col, bucket_col)
        .count()
        .select(hash_col, bucket_col, n_preceding.alias(offset_col))
    )
    duplicate_index = (
        col(offset_col)
        + row_number().over(
            Window.partitionBy(hash_col, bucket_col).orderBy(row_id_col)
        )
        - 1
    )
    slot = ((col("virtual_slot") + duplicate_index) % n_slots).cast("int")
    redistributed = bucketed.join(bucket_offsets, [hash_col, bucket_col]).withColumn(
        "virtual_slot", slot
    )
    return redistributed.drop(hash_col, row_id_col, bucket_col, offset_col)


def _record_size() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + RECORD_OVERHEAD


def _record_hash() -> Column:
    return xxhash64(col("doc_id").cast("bigint"), "text")


def _record_slot(n_slots: int) -> Column:
    return pmod(_record_hash(), lit(n_slots)).cast("int")


def _lookup_by_slot(values: np.ndarray) -> Column:
    """Index ``values`` by each record's slot. The array is embedded in the plan as one literal."""
    return from_json(lit(str(values.tolist())), "array<bigint>")[col("virtual_slot")]
