"""Broadcast and salted joins for data with skewed join keys."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    desc,
    element_at,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.operators.sketches import frequent_items, sketch_merge_group
from reelrank.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 << 20
# The driver holds several copies of a broadcast while building it, so cap it at this fraction of the heap.
_HEAP_SHARE = 1 / 32
_ROW_OVERHEAD_BYTES = 100
_MAX_HOT_KEYS = 2_000
MAX_LISTED_KEYS = 2_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``facts``, which may be arbitrarily skewed on ``key``, to an unskewed ``lookup``.

    Broadcasts the lookup if its measured size is small enough, and otherwise uses :func:`salted_join`.
    ``how`` may be any join type that does not keep unmatched lookup rows. Both inputs may be read twice,
    so checkpoint any that is expensive to compute.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)
    return salted_join(facts, lookup, key, salt_by, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted by a hash of ``salt_by``, replicating only their lookup rows per salt value."""
    num_salts = lit(1)
    if hot_keys := _find_hot_keys(facts, key):
        num_salts_by_key = map_from_arrays(
            lit(list(hot_keys)), lit(list(hot_keys.values()))
        )
        num_salts = when(
            col(key).isin(*hot_keys), element_at(num_salts_by_key, col(key))
        ).otherwise(1)
    salted_facts = facts.withColumn("_lane", pmod(xxhash64(salt_by), num_salts))
    replicated_lookup = lookup.withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    # Force a sort-merge join: Spark's size estimates ignore rows added by explode, so it might broadcast them.
    return salted_facts.join(replicated_lookup.hint("merge"), [key, "_lane"], how).drop(
        "_lane"
    )


def collect_filter_keys(rows: DataFrame, key: str) -> list | None:
    """Collect the distinct non-null keys, or return ``None`` if there are too many for an ``isin`` filter."""
    key_rows = rows.select(key).dropna().distinct().take(MAX_LISTED_KEYS + 1)
    return (
        sorted(row[0] for row in key_rows) if len(key_rows) <= MAX_LISTED_KEYS else None
    )


def filter_by_keys(
    facts: DataFrame, keys_df: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Keep facts whose ``key`` is in ``keys_df``, using filter pushdown for small key sets, else a semi join."""
    if (keys := collect_filter_keys(keys_df, key)) is not None:
        return facts.filter(col(key).isin(keys))
    return lookup_join(facts, keys_df.select(key).distinct(), key, salt_by, "left_semi")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast, based on its measured rather than estimated size."""
    row_bytes = octet_length(struct(*rows.columns).cast("string")) + _ROW_OVERHEAD_BYTES
    driver_heap_bytes = (
        rows.sparkSession.sparkContext._jvm.Runtime.getRuntime().maxMemory()
    )
    return rows.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= min(
        MAX_BROADCAST_BYTES, driver_heap_bytes * _HEAP_SHARE
    )


def _find_hot_keys(facts: DataFrame, key: str) -> dict:
    """Map each key with more rows than an average shuffle partition to the number of partitions it needs.

    A frequent-items sketch finds them in one pass without shuffling the keys. Its approximation error
    affects only load balancing, not correctness.
    """
    top_items = frequent_items(key, _MAX_HOT_KEYS, 4 * _MAX_HOT_KEYS).alias("top")
    summaries = (
        facts.select(key, sketch_merge_group())
        .dropna()
        .groupBy("_lane")
        .agg(top_items, F.count("*").alias("count"))
    )
    # The null item is a sentinel holding the total row count, and is sorted first.
    partial_counts = summaries.select(
        inline(concat("top", array(struct(lit(None).alias("item"), "count"))))
    )
    totals = partial_counts.groupBy("item").agg(F.sum("count").alias("rows"))
    top_counts = totals.orderBy(isnotnull("item"), desc("rows")).take(_MAX_HOT_KEYS + 1)
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    return {
        item: ceil(count * num_partitions / top_counts[0].rows)
        for item, count in top_counts[1:]
        if count * num_partitions > top_counts[0].rows
    }
