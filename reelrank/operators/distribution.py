"""Distribution of scored videos across tiers and shards, and what-if analyses of that distribution."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.functions.evaluation import with_pushdown_barrier
from reelrank.functions.ranking import (
    HIGHEST_DIRECT_SCORE,
    LOWEST_DIRECT_SCORE,
    SCATTER_WIDTH,
    SHARD_COUNT,
    TOP_TIER,
    is_untitled,
    truncating_divide,
    rank_tier,
)
from reelrank.functions.records import (
    RECORD_END,
    extract_record_age,
    record_bytes,
    record_size_bytes,
)
from reelrank.operators.ordering import add_global_row_number, top_k_per_group
from reelrank.operators.ranking import rankable_age, video_period_tags, video_score
from reelrank.operators.records import render_records

# Days per point that spread the 200 points over 1, 2, 3, 5 and 10 years, plus the current divisor.
CANDIDATE_AGE_DIVISORS = ("1.825", "3", "3.65", "5.475", "9.125", "18.25")


def _shards_with_tiers(
    spark: SparkSession, buckets: Iterable[int] = range(SHARD_COUNT)
) -> DataFrame:
    shards = spark.range(1, numPartitions=1).select(
        explode(lit(list(buckets))).alias("bucket")
    )
    return shards.withColumn("tier", rank_tier(col("bucket")))


def scatter_load(ranked: DataFrame) -> DataFrame:
    """Count the scattered videos in the ten lowest and ten highest shards, per shard and per side."""
    is_extreme = ~col("score").between(LOWEST_DIRECT_SCORE, HIGHEST_DIRECT_SCORE)
    scatter_counts = ranked.groupBy("bucket").agg(
        count_if(is_extreme & ~is_untitled("video_title")).alias("count")
    )
    scatter_shards = _shards_with_tiers(
        ranked.sparkSession, [*range(SCATTER_WIDTH), *range(TOP_TIER, SHARD_COUNT)]
    )
    video_count = zeroifnull("count")
    return scatter_shards.join(scatter_counts, "bucket", "left").select(
        "bucket",
        when(col("bucket") < SCATTER_WIDTH, "low").otherwise("high").alias("side"),
        F.sum(video_count).over(Window.partitionBy("tier")).alias("side_videos"),
        video_count.alias("videos"),
    )


def shard_load(ranked: DataFrame) -> DataFrame:
    """Return the projected record and byte counts per tier. A ``load_factor`` of 1 is the average shard load."""
    records = render_records(
        ranked.withColumn("untitled", is_untitled("video_title")), "untitled"
    )
    record_sizes = records.select(
        rank_tier(col("bucket")).alias("tier"),
        "untitled",
        record_bytes("record").alias("size"),
    )
    tier_stats = record_sizes.groupBy("tier").agg(
        count("*").alias("videos"),
        count_if("untitled").alias("untitled"),
        F.sum(col("size") + len(RECORD_END)).alias("bytes"),
        F.max("size").alias("longest_record"),
    )
    tiers = (
        _shards_with_tiers(ranked.sparkSession)
        .groupBy("tier")
        .agg(count("*").cast("int").alias("shards"))
    )
    avg_videos_per_shard = ranked.agg(count("*") / SHARD_COUNT).scalar()
    load_factor = zeroifnull(
        try_divide(col("videos") / col("shards"), avg_videos_per_shard)
    )
    return (
        tiers.join(tier_stats, "tier", "left")
        .fillna(0)
        .withColumn("load_factor", load_factor)
    )


def tier_contents(records: DataFrame) -> DataFrame:
    """Summarize a written export per tier. ``age_days_sum`` helps detect records from a different run day."""
    return records.groupBy(rank_tier(col("bucket")).alias("tier")).agg(
        count("*").alias("records"),
        F.sum(record_size_bytes("record")).alias("bytes"),
        F.sum(extract_record_age("record")).alias("age_days_sum"),
    )


def shard_contents(records: DataFrame) -> DataFrame:
    """Return the record and byte counts for each shard of a written export."""
    return records.groupBy("bucket").agg(
        count("*").alias("records"), F.sum(record_size_bytes("record")).alias("bytes")
    )


def assign_balanced_shards(
    scored: DataFrame, num_shards: int = SHARD_COUNT
) -> DataFrame:
    """Assign videos, in ascending score order, to shards whose sizes differ by at most one."""
    numbered = add_global_row_number(
        scored.select("video_id", "score"), ["score", "video_id"]
    )
    shard = truncating_divide((col("place") - 1) * num_shards, col("total"))
    return numbered.select(
        "video_id", "score", "place", shard.cast("int").alias("shard")
    )


def sweep_age_divisors(
    videos: DataFrame, as_of: date, divisors: Sequence[str] = CANDIDATE_AGE_DIVISORS
) -> DataFrame:
    """Count the videos per tier for each age ``divisor``, and how many ``moved`` from their current tier."""
    age = col("_age")
    trial_scores = (
        struct(
            lit(divisor).alias("divisor"),
            video_score(age, divisor).alias("trial_score"),
        )
        for divisor in divisors
    )
    scored = videos.withColumn("_age", rankable_age(as_of)).withColumn(
        "score", video_score(age)
    )
    trials = scored.select(
        rank_tier(col("score")).alias("present_tier"), inline(array(*trial_scores))
    )
    trial_tier = rank_tier(col("trial_score"))
    return trials.groupBy("divisor", trial_tier.alias("tier")).agg(
        count("*").alias("videos"),
        count_if(trial_tier != col("present_tier")).alias("moved"),
    )


def aging_changes(videos: DataFrame, as_of: date, days: int = 1) -> DataFrame:
    """Return the videos whose tier or period tags change after ``days`` days due to aging alone."""
    age = col("_age")

    def rank_at_age(age_days: Column) -> Column:
        return with_pushdown_barrier(
            struct(
                video_score(age_days).alias("score"),
                video_period_tags(age_days).alias("tags"),
            )
        )

    with_age = videos.withColumn("_age", rankable_age(as_of))
    comparison = with_age.select(
        "video_id", rank_at_age(age).alias("old"), rank_at_age(age + days).alias("new")
    ).select(
        "video_id",
        rank_tier(col("old.score")).alias("old_tier"),
        rank_tier(col("new.score")).alias("new_tier"),
        col("old.tags").alias("old_period_tags"),
        col("new.tags").alias("new_period_tags"),
    )
    tier_changed = col("old_tier") != col("new_tier")
    return comparison.filter(
        tier_changed | (col("old_period_tags") != col("new_period_tags"))
    )


def sample_per_tier(
    scored: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``sample_size`` videos per tier, with sampling weights.

    Videos are sampled uniformly by a seeded hash of their id, so the result does not depend on row order.
    """
    tiered = scored.select(
        rank_tier(col("score")).alias("tier"), "video_id", "video_title", "score"
    )
    hashed = tiered.withColumn("_lot", xxhash64(lit(seed), "video_id"))
    sampled = top_k_per_group(hashed, ["tier"], ["_lot", "video_id"], sample_size)
    # Safe to broadcast: there are never more tiers than shards.
    tier_counts = broadcast(tiered.groupBy("tier").agg(count("*").alias("tier_videos")))
    weight = col("tier_videos") / least("tier_videos", lit(sample_size))
    return sampled.join(tier_counts, "tier").select(
        "tier",
        col("place").alias("pick"),
        "video_id",
        "video_title",
        "score",
        "tier_videos",
        weight.alias("weight"),
    )
