"""Per-channel rankings and statistics. The catalogue may be heavily skewed towards one channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from reelrank.functions.ranking import has_period_tag
from reelrank.operators.ordering import rank_within_group


def rank_within_channel(scored: DataFrame) -> DataFrame:
    """Return each video's rank (``place``) in its channel by descending score, and the fraction scoring lower."""
    channel_videos = scored.filter(isnotnull("channel_id")).select(
        "video_id", "channel_id", "score"
    )
    return rank_within_group(
        channel_videos, "channel_id", "score", ["video_id"]
    ).select(
        *channel_videos.columns,
        "place",
        col("group_rows").alias("channel_videos"),
        (col("rows_below") / col("group_rows")).alias("share_below"),
    )


def channel_scorecard(ranked: DataFrame) -> DataFrame:
    """Return each channel's latest title, video, view and recent video counts, mean and median score, and top video.

    Videos are pre-aggregated into a score histogram per channel. The exact median is computed from its
    cumulative counts, so task memory per channel is bounded by the score range rather than the video count.
    """
    updated_micros = unix_micros("ts_data_update")
    latest_title_key = struct(
        updated_micros.isNull(),
        bitwise_not(updated_micros),
        "video_id",
        "channel_title",
    )
    histogram = (
        ranked.filter(isnotnull("channel_id"))
        .groupBy("channel_id", "score")
        .agg(
            count("*").alias("videos"),
            F.sum(greatest("stats_views", lit(0)).cast("decimal(38,0)")).alias("views"),
            count_if(has_period_tag("period_tags", "up1month")).alias("fresh"),
            F.min("video_id").alias("first_video_id"),
            F.min(when(isnotnull("channel_title"), latest_title_key)).alias("naming"),
        )
    )
    channel_window = Window.partitionBy("channel_id").orderBy("score")
    unbounded_window = channel_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    score = col("score")
    video_count = col("videos")
    running_count = F.sum(video_count).over(channel_window)
    total = F.sum(video_count).over(unbounded_window)
    # Flag the one or two scores that determine the channel's median.
    with_median_flag = histogram.withColumn(
        "middle", total.between(2 * (running_count - video_count), 2 * running_count)
    )
    return with_median_flag.groupBy("channel_id").agg(
        F.min("naming")["channel_title"].alias("channel_title"),
        F.sum(video_count).alias("videos"),
        F.sum("views").alias("total_views"),
        F.sum("fresh").alias("fresh_videos"),
        (F.sum(score.cast("double") * video_count) / F.sum(video_count)).alias(
            "mean_score"
        ),
        avg(when(col("middle"), score)).alias("median_score"),
        max_by("first_video_id", score).alias("best_video_id"),
    )
