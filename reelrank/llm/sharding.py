"""Partition documents into shards of near-equal size using a fixed set of virtual slots.

Each document is assigned to one of thousands of slots by a stable hash. Only the small slot-to-shard map
is managed: it is balanced by the bytes in each slot, versioned, and updated incrementally when the corpus
or the shard count changes, so most documents stay in the same shard.

The hash key is the text, which co-locates duplicates in one shard. A hot slot that exceeds the target shard
size is marked as ``scattered`` in the map, and its documents are rehashed with their ids as a salt.
"""

from __future__ import annotations

import heapq
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, octet_length, pmod, when, xxhash64

from reelrank.llm.frames import (
    array_literal,
    stage,
    text_or_empty,
    unpack_row,
    pack_row,
)
from reelrank.operators.ordering import add_global_row_number
from reelrank.sources.files import Location

NUM_SLOTS = 4096
TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    version: int
    shards: int
    shard_of_slot: list[int]
    scattered: list[int]


def load_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> SlotMap | None:
    """Load the given ``version`` of the slot map (the latest by default), or return None if it does not exist."""
    folder = Location(spark, path)
    file_names = folder.find(
        "slots-*.json" if version is None else _slot_map_file_name(version)
    )
    return SlotMap(**(folder / file_names[-1]).read_json()) if file_names else None


def balance_slots(
    docs: DataFrame,
    path: str,
    num_shards: int,
    num_slots: int = NUM_SLOTS,
    tolerance: float = TOLERANCE,
) -> SlotMap:
    """Balance slots across shards by size and write the next slot map version to the directory ``path``.

    An existing map keeps its slot count. Slots move only until the largest and smallest shards differ by at
    most ``tolerance`` of the mean, or no move improves the balance. An unchanged map is not written again.
    """
    previous = load_slot_map(docs.sparkSession, path)
    num_slots = len(previous.shard_of_slot) if previous else num_slots
    if not 1 <= num_shards <= num_slots:
        raise ValueError(f"shards must be from 1 to {num_slots}")

    salted_slots = previous.scattered if previous else []
    slot_sizes = _sum_bytes_by_slot(docs, num_slots, salted_slots)
    target_shard_size = sum(slot_sizes) / num_shards
    if hot_slots := [
        slot
        for slot, size in enumerate(slot_sizes)
        if size > target_shard_size and slot not in salted_slots
    ]:
        salted_slots = sorted(salted_slots + hot_slots)
        slot_sizes = _sum_bytes_by_slot(docs, num_slots, salted_slots)

    assignments = rebalance_slot_assignments(
        previous.shard_of_slot if previous else [num_shards] * num_slots,
        slot_sizes,
        num_shards,
        tolerance,
    )
    if previous and (previous.shards, previous.shard_of_slot, previous.scattered) == (
        num_shards,
        assignments,
        salted_slots,
    ):
        return previous
    slot_map = SlotMap(
        previous.version + 1 if previous else 1, num_shards, assignments, salted_slots
    )
    Location(docs.sparkSession, path).add_json(
        _slot_map_file_name(slot_map.version), asdict(slot_map)
    )
    return slot_map


def rebalance_slot_assignments(
    shard_of_slot: list[int], slot_sizes: list[int], num_shards: int, tolerance: float
) -> list[int]:
    """Assign slots without a valid shard, largest first, then move slots from the most to the least loaded shard."""
    slots_by_shard = [set() for _ in range(num_shards)]
    unassigned_slots = []
    for slot, shard in enumerate(shard_of_slot):
        if shard < num_shards or not slot_sizes[slot]:
            slots_by_shard[shard if shard < num_shards else slot % num_shards].add(slot)
        else:
            unassigned_slots.append(slot)

    load_heap = sorted(
        (sum(slot_sizes[slot] for slot in slots), shard)
        for shard, slots in enumerate(slots_by_shard)
    )
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_sizes[slot]):
        load, shard = load_heap[0]
        slots_by_shard[shard].add(slot)
        heapq.heapreplace(load_heap, (load + slot_sizes[slot], shard))

    loads = [sum(slot_sizes[slot] for slot in slots) for slots in slots_by_shard]
    while (imbalance := max(loads) - min(loads)) > tolerance * sum(loads) / num_shards:
        largest_shard = loads.index(max(loads))
        smallest_shard = loads.index(min(loads))
        slot = min(
            slots_by_shard[largest_shard],
            key=lambda slot: (abs(2 * slot_sizes[slot] - imbalance), slot),
        )
        if not 0 < slot_sizes[slot] < imbalance:
            break
        slots_by_shard[largest_shard].remove(slot)
        slots_by_shard[smallest_shard].add(slot)
        loads[largest_shard] -= slot_sizes[slot]
        loads[smallest_shard] += slot_sizes[slot]
    return [
        shard
        for _, shard in sorted(
            (slot, shard)
            for shard, slots in enumerate(slots_by_shard)
            for slot in slots
        )
    ]


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``size`` (UTF-8 byte length of the text plus one), ``virtual_slot`` and ``shard`` without a shuffle.

    Null text is treated as empty. Every row is assigned regardless of id or length, and duplicate rows share
    a shard. Existing columns with these names are overwritten, and empty input gives an empty result.
    """
    slot = _virtual_slot(len(slot_map.shard_of_slot), slot_map.scattered)
    shard = get(array_literal(slot_map.shard_of_slot, "int"), col("virtual_slot"))
    return docs.withColumns(
        {"size": _doc_size_bytes(), "virtual_slot": slot}
    ).withColumn("shard", shard)


def add_shard_positions(sharded_docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each row's zero-based ``position`` in its shard, ordered by slot and id. No task sorts a whole shard."""
    staged = stage(sharded_docs.select(pack_row(), "shard", "virtual_slot", "doc_id"))
    row_counts = dict(staged.groupBy("shard").count().collect())
    shard_starts = accumulate(
        (row_counts.get(shard, 0) for shard in range(slot_map.shards)), initial=1
    )
    position = col("place") - get(array_literal(shard_starts, "long"), col("shard"))
    numbered = add_global_row_number(staged, ["shard", "virtual_slot", "doc_id"])
    return unpack_row(numbered.withColumn("position", position), "position")


def write_sharded(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write documents as Parquet partitioned by shard. ``path`` must not already exist."""
    assign_shards(docs, slot_map).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _slot_map_file_name(version: int) -> str:
    return f"slots-{version:08d}.json"


def _doc_size_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long") + 1


def _virtual_slot(num_slots: int, salted_slots: list[int]) -> Column:
    text_slot = pmod(xxhash64(text_or_empty()), lit(num_slots)).cast("int")
    rehashed_slot = pmod(
        xxhash64(text_or_empty(), col("doc_id").cast("long")), lit(num_slots)
    ).cast("int")
    return (
        when(text_slot.isin(salted_slots), rehashed_slot).otherwise(text_slot)
        if salted_slots
        else text_slot
    )


def _sum_bytes_by_slot(
    docs: DataFrame, num_slots: int, salted_slots: list[int]
) -> list[int]:
    bytes_by_slot = dict(
        docs.groupBy(_virtual_slot(num_slots, salted_slots))
        .agg(F.sum(_doc_size_bytes()))
        .collect()
    )
    return [bytes_by_slot.get(slot, 0) for slot in range(num_slots)]
