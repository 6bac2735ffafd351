"""Tests for virtual slots and the versioned slot-to-shard map."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
import xxhash

from starweigh.llm import jobs
from starweigh.llm.sharding import (
    SlotMap,
    rebalance_slots,
    update_slot_map,
    write_shards,
)
from starweigh.storage.versions import VersionedFolder
from tests.compare import assert_same_rows
from tests.llm.samples import (
    collect_checked,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture
def maps(spark, tmp_path) -> VersionedFolder:
    return VersionedFolder(spark, f"{tmp_path}/maps")


def test_edge_case_rows_get_contiguous_positions_and_duplicates_span_shards(
    spark, maps
):
    rows = edge_case_rows() + [(doc_id, "the same text") for doc_id in range(300)]
    output_columns = ("size", "Shard", "virtual_slot", "position")
    docs = with_clashing_columns(documents(spark, rows), *output_columns)
    assignments = collect_checked(update_slot_map(docs, maps, 5).lay_out(docs))
    assert_same_rows([(row["doc_id"], row["text"]) for row in assignments], rows)
    assert all(
        row["size"] == len((row["text"] or "").encode()) + 16 for row in assignments
    )
    positions = defaultdict(list)
    for row in assignments:
        positions[row["shard"]].append(row["position"])
    assert sorted(positions) == list(range(5))
    assert all(
        sorted(indices) == list(range(len(indices))) for indices in positions.values()
    )


def test_slots_and_shards_match_reference_implementation(spark, maps):
    rows = edge_case_rows() + [(n, generate_text(n, 900 + n)) for n in range(300)]
    slots, sizes = [], Counter()
    for doc_id, text in rows:
        digest = 42
        if doc_id is not None:
            digest = xxhash.xxh64_intdigest(
                doc_id.to_bytes(8, "little", signed=True), digest
            )
        if text is not None:
            digest = xxhash.xxh64_intdigest(text.encode(), digest)
        slots.append(digest % 64)
        sizes[digest % 64] += len((text or "").encode()) + 16
    loads, shards = [0] * 5, {}
    for slot in sorted(sizes, key=lambda slot: (-sizes[slot], slot)):
        shards[slot] = loads.index(min(loads))
        loads[shards[slot]] += sizes[slot]
    docs = documents(spark, rows)
    routed_df = update_slot_map(docs, maps, 5, n_slots=64, tolerance=1).route(docs)
    expected = [
        (row[0], slot, shards[slot]) for row, slot in zip(rows, slots, strict=True)
    ]
    assert_same_rows(routed_df.select("doc_id", "virtual_slot", "shard"), expected)


def test_heavily_duplicated_records_are_distributed_across_slots(any_spark, maps):
    rows = [(doc_id, generate_text(doc_id, 9)) for doc_id in range(3000)]
    rows += [(7, generate_text(7, 9))] * 3000 + [(None, None)] * 3000
    docs = with_clashing_columns(documents(any_spark, rows), "count", "virtual_slot")
    slot_map = update_slot_map(docs, maps, 20, n_slots=1024)
    assignments = pd.DataFrame(
        collect_checked(SlotMap.load(maps.latest()).lay_out(docs.repartition(5)))
    )
    assert len(assignments) == len(rows) and (assignments.doc_id == 7).sum() == 3001
    loads = assignments.groupby("shard")["size"].sum()
    assert len(loads) == 20 and loads.max() < 1.02 * loads.min()
    assert np.bincount(assignments.virtual_slot).tolist() == slot_map.n_rows.tolist()
    assert slot_map.n_rows.max() < 30
    for _, positions in assignments.groupby("shard").position:
        assert sorted(positions) == list(range(len(positions)))


def test_rebalancing_updates_map_incrementally_and_keeps_version_history(spark, maps):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, doc_id % 50)) for doc_id in range(5000)]
    )
    initial, unchanged, grown, shrunk = (
        update_slot_map(docs, maps, n) for n in (8, 8, 9, 6)
    )
    assert [slot_map.version for slot_map in (initial, unchanged, grown, shrunk)] == [
        1,
        2,
        3,
        4,
    ]
    assert unchanged.moved_since(initial) == []
    moved_slots = grown.moved_since(unchanged)
    assert set(grown.shards[moved_slots]) == {8}
    assert grown.n_bytes[moved_slots].sum() == pytest.approx(
        grown.n_bytes.sum() / 9, rel=0.02
    )
    assert set(grown.shards[shrunk.moved_since(grown)]) == {6, 7, 8}
    oldest = SlotMap.load(list(maps.history())[-1])
    assert_same_rows(oldest.route(docs), initial.route(docs))


def test_rebalances_oversized_shard():
    sizes = np.random.default_rng(0).integers(1, 100, 4096)
    shards = rebalance_slots(np.full(4096, -1), sizes, 10, 0.01)
    sizes[shards == 3] *= 3
    rebalanced = rebalance_slots(shards, sizes, 10, 0.01)
    assert np.bincount(rebalanced, sizes) == pytest.approx(sizes.sum() / 10, rel=0.01)
    assert set(shards[rebalanced != shards]) == {3}


def test_shards_round_trip_through_parquet(spark, maps, tmp_path):
    docs = documents(
        spark,
        edge_case_rows()
        + [(doc_id, generate_text(doc_id, 9)) for doc_id in range(200)],
    )
    slot_map = update_slot_map(docs, maps, 4)
    write_shards(docs, slot_map, f"{tmp_path}/shards")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/shards"), slot_map.route(docs))


def test_empty_input_produces_valid_slot_map(spark, maps):
    docs = documents(spark, [])
    slot_map = update_slot_map(docs, maps, 4)
    assert np.bincount(slot_map.shards).tolist() == [2048] * 4
    assert slot_map.lay_out(docs).collect() == []
    with pytest.raises(ValueError, match="cannot fill"):
        update_slot_map(docs, maps, 10_000)


def test_job_produces_forty_balanced_shards(spark, medium_site):
    docs = pq.read_table(f"{medium_site}/documents.parquet").to_pandas()
    assignments = jobs.assign_shards(spark, medium_site).toPandas().merge(docs)
    assert len(assignments) == len(docs)
    assert assignments.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in assignments.text
    ]
    loads = assignments.groupby("shard")["size"].sum()
    assert loads.index.tolist() == list(range(40)) and loads.max() < 1.01 * loads.min()
