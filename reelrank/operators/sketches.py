"""Approximate aggregations using mergeable sketches, so shuffle size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    desc,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.functions.dates import utc_day
from reelrank.functions.ranking import SHARD_COUNT, truncating_divide, rank_tier
from reelrank.functions.text import list_entries, extract_video_terms
from reelrank.session import tuned
from reelrank.sources.scratch import checkpointed

ALL_TIERS = -1

# 2**15 registers give a standard error of about 0.6% in 32 KB.
_DISTINCT_SKETCH_BITS = 15
# Tags are hashed into buckets, each with a frequent-items sketch whose error is below 0.007 of the bucket's
# occurrences, or about 0.00006 of all occurrences.
_TAG_HASH_BUCKETS = 127
_TAGS_PER_BUCKET = 384
_TASKS_PER_MERGE_GROUP = 1_024
_DAYS_PER_WEEK = 7


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would skip an empty string.
    """
    return hll_sketch_agg(
        when(isnotnull(column), xxhash64(column)), _DISTINCT_SKETCH_BITS
    )


def estimate_cardinality(sketch: Column | str) -> Column:
    return zeroifnull(hll_sketch_estimate(sketch))


def frequent_items(column: str, k: int, max_items_tracked: int) -> Column:
    """Aggregate into at most ``k`` structs, each with a frequent ``item`` and its estimated ``count``."""
    return call_function("approx_top_k", col(column), lit(k), lit(max_items_tracked))


def sketch_merge_group() -> Column:
    """Return ``_lane``, the first-stage key of a two-stage merge, so no single task merges every task's sketches."""
    return floor(spark_partition_id() / _TASKS_PER_MERGE_GROUP).alias("_lane")


def score_cutpoints(scored: DataFrame, num_shards: int = SHARD_COUNT) -> DataFrame:
    """Return the quantile boundaries (``cut``, ``cut_score``) that would split the videos into equal-sized shards.

    A histogram of scores serves as the sketch, since the 32-bit counters bound the score range.
    """
    histogram = checkpointed(scored.groupBy("score").count())
    video_count = histogram.agg(F.sum("count")).first()[0] or 1
    running_count = F.sum("count").over(Window.orderBy("score"))
    cut_ranges = histogram.select(
        col("score").alias("cut_score"),
        (
            truncating_divide(
                (running_count - col("count")) * num_shards, lit(video_count)
            )
            + 1
        )
        .cast("int")
        .alias("first"),
        least(
            truncating_divide(running_count * num_shards, lit(video_count)),
            lit(num_shards - 1),
        )
        .cast("int")
        .alias("last"),
    )
    cuts = explode(sequence("first", "last")).alias("cut")
    return cut_ranges.filter(col("first") <= col("last")).select(cuts, "cut_score")


def terms_per_tier(scored: DataFrame) -> DataFrame:
    """Count videos, term occurrences and approximate distinct terms per tier, with overall totals as tier -1.

    The text is scanned once; the overall distinct count comes from the union of the per-tier sketches.
    """
    occurrences = scored.select(
        rank_tier(col("score")).alias("tier"), "video_title", "video_text", "video_tags"
    ).select("tier", posexplode_outer(extract_video_terms()).alias("position", "term"))
    partial_sketches = (
        occurrences.select("*", sketch_merge_group())
        .groupBy("tier", "_lane")
        .agg(
            count_if(zeroifnull("position") == 0).alias("videos"),
            count("term").alias("occurrences"),
            distinct_sketch("term").alias("sketch"),
        )
    )
    merge_aggs = (
        zeroifnull(F.sum("videos")).alias("videos"),
        zeroifnull(F.sum("occurrences")).alias("occurrences"),
        hll_union_agg("sketch").alias("sketch"),
    )
    # By default Spark falls back to sort-based aggregation once a task holds 128 sketches.
    with tuned(
        scored.sparkSession,
        {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": SHARD_COUNT},
    ):
        tiers = checkpointed(partial_sketches.groupBy("tier").agg(*merge_aggs))
    overall = tiers.agg(lit(ALL_TIERS).alias("tier"), *merge_aggs)
    return (
        tiers.unionByName(overall)
        .withColumn("terms_estimate", estimate_cardinality("sketch"))
        .drop("sketch")
    )


def top_tags(videos: DataFrame, k: int = 100) -> DataFrame:
    """Estimate the top ``k`` tags with frequent-items sketches, returning ``place``, ``tag`` and ``videos_estimate``.

    A sketch reports only tags whose counts exceed its error bound. To avoid a short result when none do,
    each bucket also contributes one of its tags as a fallback. Within the error bound, any such tag is equivalent.
    """
    tags = videos.select(explode(list_entries("video_tags")).alias("item"))
    buckets = tags.groupBy(pmod(xxhash64("item"), lit(max(_TAG_HASH_BUCKETS, k)))).agg(
        frequent_items("item", k, max(_TAGS_PER_BUCKET, k)).alias("frequent"),
        struct(F.min("item").alias("item"), lit(1).cast("long").alias("count")).alias(
            "witness"
        ),
    )
    candidates = buckets.select(inline(concat("frequent", array("witness"))))
    top_k = (
        candidates.groupBy("item")
        .agg(F.max("count").alias("count"))
        .orderBy(desc("count"), "item")
        .limit(k)
    )
    collected = top_k.agg(collect_list(struct("item", "count")).alias("top"))
    sorted_tags = sort_array(
        transform("top", lambda tag: struct(-tag["count"], tag.alias("tag")))
    )
    return collected.select(posexplode(sorted_tags).alias("position", "entry")).select(
        (col("position") + 1).alias("place"),
        col("entry.tag.item").alias("tag"),
        col("entry.tag.count").alias("videos_estimate"),
    )


def polling_coverage(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct videos polled on each day and in the 7-day window ending on that day."""
    valid_readings = readings.dropna(subset=["video_id", "ts_stats_update"])
    polls = valid_readings.select(
        "video_id", utc_day("ts_stats_update").alias("day"), sketch_merge_group()
    )
    partial_sketches = polls.groupBy("day", "_lane").agg(
        distinct_sketch("video_id").alias("sketch")
    )
    daily = partial_sketches.groupBy("day").agg(hll_union_agg("sketch").alias("sketch"))
    with_offsets = daily.withColumn(
        "days_later", explode(sequence(lit(0), lit(_DAYS_PER_WEEK - 1)))
    )
    is_same_day = col("days_later") == 0
    weekly = with_offsets.groupBy(
        date_add("day", col("days_later")).alias("stats_day")
    ).agg(
        F.max(when(is_same_day, estimate_cardinality("sketch"))).alias("day_videos"),
        estimate_cardinality(hll_union_agg("sketch")).alias("week_videos"),
    )
    polled_days = weekly.filter(isnotnull("day_videos"))
    return polled_days.withColumn("week_videos", greatest("day_videos", "week_videos"))
