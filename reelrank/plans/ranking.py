"""Queries for the individual ranking steps, the full ranking and the resulting shard distribution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelrank.functions import ranking as formula
from reelrank.operators import channels, distribution, ranking, sketches
from reelrank.plans import inputs
from reelrank.plans.inputs import RUN_DAY

_RANK_COLUMNS = ("age_days", "score", "absolute_rank", "period_tags", "bucket")


def _videos_with_age(spark: SparkSession, data_dir: str, run_day: date) -> DataFrame:
    return inputs.videos(spark, data_dir).withColumn(
        "age_days", formula.age_in_days("ts_video_published", run_day)
    )


def is_untitled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag videos with a null or empty title, which are routed to shard 0 unranked."""
    return inputs.videos(spark, data_dir).select(
        "video_id", formula.is_untitled("video_title").alias("untitled")
    )


def age_in_days(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return each video's age in calendar days, or null if it has no publication date."""
    return _videos_with_age(spark, data_dir, run_day).select("video_id", "age_days")


def age_band(spark: SparkSession, data_dir: str, run_day: date = RUN_DAY) -> DataFrame:
    """Derive each video's year-level search tags from its age alone."""
    return age_in_days(spark, data_dir, run_day).withColumn(
        "age_band", formula.age_band(col("age_days"))
    )


def freshness_tags(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Derive each video's month- and week-level search tags from its age alone."""
    tags = formula.freshness_tags(col("age_days"))
    return age_in_days(spark, data_dir, run_day).withColumn("freshness_tags", tags)


def recency_score(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Compute each video's recency score, which decays with age."""
    recency = formula.recency_score(col("age_days"))
    return age_in_days(spark, data_dir, run_day).withColumn("recency_score", recency)


def engagement_score(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Score each video on recency, views, likes and dislikes; null if any input is missing or invalid."""
    score = formula.engagement_score(
        formula.recency_score(col("age_days")), *ranking.counters()
    )
    return _videos_with_age(spark, data_dir, run_day).select(
        "video_id", score.alias("engagement_score")
    )


def rank_videos(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return each video's score, shard and search tags."""
    return inputs.ranked_videos(spark, data_dir, run_day).select(
        "video_id", *_RANK_COLUMNS, "hashtags"
    )


def rank_text_fields(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Rank each line of the untyped dump."""
    ranked = ranking.rank_text_fields(inputs.dump_lines(spark, data_dir), run_day)
    return ranked.select("line_id", "video_id", *_RANK_COLUMNS)


def score_fallback(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return videos that received a fallback score, with the cause and the score they would otherwise get."""
    return ranking.fallback_causes(inputs.videos(spark, data_dir), run_day)


def rank_bucket(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Report how evenly extreme scores are distributed across the ten lowest and ten highest shards."""
    return distribution.scatter_load(inputs.ranked_videos(spark, data_dir, run_day))


def shard_load_report(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Report an export's expected record and byte counts per tier, for indexer capacity planning."""
    return distribution.shard_load(inputs.ranked_videos(spark, data_dir, run_day))


def balanced_rank_shards(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Rank videos in exact score order and assign them to equal-sized shards."""
    return distribution.assign_balanced_shards(
        inputs.scored_videos(spark, data_dir, run_day)
    )


def approx_score_cutpoints(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Estimate the score quantiles that split the catalogue into equal-sized shards."""
    return sketches.score_cutpoints(inputs.scored_videos(spark, data_dir, run_day))


def rank_divisor_sweep(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Compare tier distributions across different age decay rates."""
    return distribution.sweep_age_divisors(inputs.videos(spark, data_dir), run_day)


def rank_aging_changes(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return videos that need reindexing the day after ``run_day`` due to aging alone."""
    return distribution.aging_changes(inputs.videos(spark, data_dir), run_day)


def sample_per_tier(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return a deterministic sample of five videos per tier for spot-checking the ranking."""
    return distribution.sample_per_tier(inputs.scored_videos(spark, data_dir, run_day))


def rank_within_channel(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Rank videos within each channel so that search results can be limited per channel."""
    return channels.rank_within_channel(inputs.scored_videos(spark, data_dir, run_day))


def channel_scorecard(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Summarize each channel's video count, views, freshness and scores."""
    return channels.channel_scorecard(inputs.ranked_videos(spark, data_dir, run_day))
