"""Skew-resistant ordered operations that never process a whole group or table in a single task.

A window function sends each group to one task. These operators instead range-partition rows by the
sort order into evenly sized partitions (*slices*), so a skewed group can span several of them. Each
slice is processed independently and then adjusted using the other slices. Only a slice's first and last
group can cross a boundary, so the adjustments have at most two rows per slice and are broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from reelrank.session import get_shuffle_partitions
from reelrank.sources.scratch import checkpointed

_SLICE, _SEQUENCE = "_slice", "_sequence"
_TOP_K_SALT_BUCKETS = 256


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a slice id and a sequence number that increases with ``order_by`` and is consecutive within a slice.

    Range boundaries are sampled, so the result is checkpointed to keep them the same for every consumer.
    """
    # Break ties by source partition so that even duplicate rows can span slices. The partition count is
    # fixed because duplicates compress so well that adaptive query execution would coalesce them again.
    with_partition_id = df.withColumn(_SLICE, spark_partition_id())
    sorted_df = with_partition_id.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by, _SLICE
    ).sortWithinPartitions(*order_by)
    position_cols = {
        _SLICE: spark_partition_id(),
        _SEQUENCE: monotonically_increasing_id(),
    }
    return checkpointed(sorted_df.withColumns(position_cols))


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice id for a window. Hashing could send several slices of a skewed group to one task."""
    return sliced.repartitionById(get_shuffle_partitions(sliced.sparkSession), _SLICE)


def add_global_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``place``, the 1-based row number in the total order ``order_by``, and ``total``, the row count."""
    sliced = _range_partition_and_sort(df, order_by)
    slice_stats = sliced.groupBy(_SLICE).agg(count("*"), F.min(_SEQUENCE))
    total = 0
    offsets = [0] * get_shuffle_partitions(df.sparkSession)
    for slice_id, row_count, first_sequence in sorted(slice_stats.collect()):
        offsets[slice_id] = total + 1 - first_sequence
        total += row_count
    # Pass the offsets as one JSON string, since a list literal would need a JVM call per slice.
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), col(_SLICE))
    output_cols = {"place": col(_SEQUENCE) + offset, "total": lit(total).cast("bigint")}
    return sliced.withColumns(output_cols).drop(_SLICE, _SEQUENCE)


def rank_within_group(
    df: DataFrame, group_col: str, rank_col: str, tie_breakers: Sequence[Column | str]
) -> DataFrame:
    """Rank each group's rows by ``rank_col`` descending. ``group_col`` and ``rank_col`` must be non-null.

    Adds the 1-based ``place``, the group size ``group_rows``, and ``rows_below``, the number of rows in
    the group with a strictly lower ``rank_col``.
    """
    sliced = _range_partition_and_sort(df, [group_col, desc(rank_col), *tie_breakers])
    slice_window = Window.partitionBy(_SLICE, group_col)
    sequence = col(_SEQUENCE)
    with_local_bounds = _repartition_by_slice(sliced).withColumns(
        {
            "_first": F.min(sequence).over(slice_window),
            "_last": F.max(sequence).over(slice_window),
            "_last_tied": F.max(sequence).over(
                Window.partitionBy(_SLICE, group_col, rank_col)
            ),
        }
    )
    group_counts = _count_boundary_rows(sliced, [group_col])
    tie_counts = (
        _count_boundary_rows(sliced, [group_col, rank_col])
        .drop("_before")
        .withColumnRenamed("_after", "_tied")
    )
    with_boundary_counts = with_local_bounds.join(
        broadcast(group_counts), [_SLICE, group_col], "left"
    ).join(broadcast(tie_counts), [_SLICE, group_col, rank_col], "left")
    rows_before, rows_after, ties_after = (
        zeroifnull(name) for name in ("_before", "_after", "_tied")
    )
    first_sequence = col("_first")
    last_sequence = col("_last")
    return with_boundary_counts.select(
        *df.columns,
        (rows_before + sequence - first_sequence + 1).alias("place"),
        (rows_before + last_sequence - first_sequence + 1 + rows_after).alias(
            "group_rows"
        ),
        (last_sequence - col("_last_tied") + rows_after - ties_after).alias(
            "rows_below"
        ),
    )


def _count_boundary_rows(sliced: DataFrame, key_cols: list[str]) -> DataFrame:
    """For each slice's first and last key, count its rows in earlier (``_before``) and later (``_after``) slices."""
    key = struct(*key_cols)
    boundaries = sliced.groupBy(_SLICE).agg(
        min_by(key, _SEQUENCE).alias("_head"), max_by(key, _SEQUENCE).alias("_tail")
    )
    boundary_rows = sliced.join(broadcast(boundaries), _SLICE).filter(
        key.isin(col("_head"), col("_tail"))
    )
    cross_slice_window = Window.partitionBy(*key_cols).orderBy(_SLICE)
    return (
        boundary_rows.groupBy(_SLICE, *key_cols)
        .count()
        .select(
            _SLICE,
            *key_cols,
            F.sum("count")
            .over(cross_slice_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_before"),
            (
                F.sum("count").over(Window.partitionBy(*key_cols))
                - F.sum("count").over(cross_slice_window)
            ).alias("_after"),
        )
    )


def forward_fill(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add ``carried``, the last non-null ``value_col`` among the group's preceding rows.

    Equivalent to ``lag`` if ``value_col`` is never null. On a union of two tables where only one has
    values, it acts as an as-of join without generating row pairs. ``group_col`` must be non-null.
    """
    sliced = _range_partition_and_sort(df, [group_col, *order_by])
    boundaries = sliced.groupBy(_SLICE).agg(
        min_by(group_col, _SEQUENCE).alias("_head"),
        max_by(
            struct(group_col, value_col), when(isnotnull(value_col), col(_SEQUENCE))
        ).alias("_tail"),
    )
    # Each slice emits a null placeholder for its first group, and its last non-null value to fill later slices.
    head_placeholder = struct(col("_head").alias(group_col), lit(None).alias("_offer"))
    tail_value = struct(
        col("_tail")[group_col].alias(group_col),
        col("_tail")[value_col].alias("_offer"),
    )
    cross_slice_window = (
        Window.partitionBy(group_col)
        .orderBy(_SLICE)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    fill_values = (
        boundaries.select(_SLICE, inline(array(head_placeholder, tail_value)))
        .withColumn(
            "_inherited", last("_offer", ignorenulls=True).over(cross_slice_window)
        )
        .filter(isnull("_offer"))
        .select(_SLICE, group_col, "_inherited")
    )
    slice_window = (
        Window.partitionBy(_SLICE, group_col)
        .orderBy(_SEQUENCE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _repartition_by_slice(sliced)
        .withColumn("_local", last(value_col, ignorenulls=True).over(slice_window))
        .join(broadcast(fill_values), [_SLICE, group_col], "left")
        .select(*df.columns, coalesce("_local", "_inherited").alias("carried"))
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group in the total order ``order_by``, with their 1-based ``place``.

    Spark limits each input partition to ``k`` rows per group before the shuffle. With many partitions
    that can still overload a task, so a salted first pass limits each task to one salt bucket's share.
    """

    def take_top_k(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).filter(col("place") <= k)

    salted = df.withColumn("_lane", spark_partition_id() % _TOP_K_SALT_BUCKETS)
    return take_top_k(
        take_top_k(salted, *group_cols, "_lane").drop("_lane", "place"), *group_cols
    )


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key, along with any ``extra_aggs``."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    grouped = df.groupBy(*key_cols).agg(latest, *extra_aggs)
    return grouped.select(*key_cols, "_latest.*", *grouped.columns[len(key_cols) + 1 :])


def best_video_id(score_col: str = "score") -> Column:
    """Return an aggregate expression for the highest-scoring video's id, breaking ties by smallest id."""
    return F.min(struct(-col(score_col), "video_id"))["video_id"]
