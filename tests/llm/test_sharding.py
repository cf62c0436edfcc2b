"""Tests that shards are balanced and that rebalancing the slot map moves little data."""

from collections import Counter

import pytest

from reelrank.llm.sharding import (
    assign_shards,
    balance_slots,
    load_slot_map,
    add_shard_positions,
    write_sharded,
)
from tests.comparing import to_dict_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents

TEXT_GENERATOR = TextGenerator(12)
TEXTS = [TEXT_GENERATOR.text(TEXT_GENERATOR.randrange(1, 100)) for _ in range(3000)]


def compute_shard_skew(docs, slot_map):
    sizes = to_dict_by_key(
        assign_shards(docs, slot_map).groupBy("shard").sum("size"), "shard", "sum(size)"
    )
    assert sorted(sizes) == list(range(slot_map.shards))
    return max(sizes.values()) / min(sizes.values()) - 1


def test_assigns_contiguous_positions_and_colocates_duplicates(
    spark, tmp_path, as_if_large
):
    rows = [
        *enumerate(TEXTS + TEXTS[:50] + EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "no id"),
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "'stale' AS shard", "'stale' AS position"
    )
    slot_map = balance_slots(docs, str(tmp_path), 8)
    sharded = add_shard_positions(assign_shards(docs, slot_map), slot_map).collect()

    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in sharded)
    assert len({(row.text, row.shard) for row in sharded}) == len(
        {row.text for row in sharded}
    )
    counts = Counter(row.shard for row in sharded)
    assert {(row.shard, row.position) for row in sharded} == {
        (key, n) for key in counts for n in range(counts[key])
    }
    assert compute_shard_skew(docs, slot_map) < 0.01


def test_spreads_hot_key_across_shards(spark, tmp_path):
    docs = documents(spark, TEXTS + [TEXT_GENERATOR.text(50)] * 1500)
    slot_map = balance_slots(docs, str(tmp_path), 8)
    assert len(slot_map.scattered) == 1
    assert compute_shard_skew(docs, slot_map) < 0.01


@pytest.mark.parametrize("shards", [7, 9])
def test_rebalancing_limits_data_movement_and_retains_previous_version(
    spark, tmp_path, shards
):
    docs = documents(spark, TEXTS)
    path = str(tmp_path)
    old_map = balance_slots(docs, path, 8)
    assert balance_slots(docs, path, 8) == old_map
    new_map = balance_slots(docs, path, shards)

    assert (
        load_slot_map(spark, path, 1),
        load_slot_map(spark, path),
        new_map.version,
    ) == (old_map, new_map, 2)
    before, after = (
        to_dict_by_key(assign_shards(docs, slot_map), "doc_id", "shard")
        for slot_map in (old_map, new_map)
    )
    moved_chars = sum(
        len(TEXTS[doc_id]) for doc_id in before if before[doc_id] != after[doc_id]
    )
    assert moved_chars / sum(map(len, TEXTS)) < 1.1 / max(shards, 8)
    assert compute_shard_skew(docs, new_map) < 0.011


def test_written_shards_match_assignment_with_oversized_document(spark, tmp_path):
    docs = documents(spark, [*TEXTS[:100], "long " * 200_000]).select("doc_id", "text")
    slot_map = balance_slots(docs, str(tmp_path / "map"), 4)
    write_sharded(docs, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_dict_by_key(written_df, "doc_id", "shard") == to_dict_by_key(
        assign_shards(docs, slot_map), "doc_id", "shard"
    )


def test_slot_map_is_balanced_for_empty_table(spark, tmp_path):
    docs = documents(spark, [])
    slot_map = balance_slots(docs, str(tmp_path), 8)
    assert set(Counter(slot_map.shard_of_slot).values()) == {512}
    assert add_shard_positions(assign_shards(docs, slot_map), slot_map).collect() == []
