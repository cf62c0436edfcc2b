"""Streaming jobs that consume the counter readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.dates import MICROS_PER_DAY, micros_between, utc_day
from reelrank.functions.ranking import engagement_points, recency_score
from reelrank.operators.ordering import top_k_per_group
from reelrank.operators.ranking import (
    counters,
    rankable_age,
    video_period_tags,
    video_score,
)
from reelrank.operators.readings import READING_ORDER, is_valid_view_reading
from reelrank.sources.schemas import RANKING_COUNTER_COLUMNS
from reelrank.sources.tables import (
    compact_table,
    compact_partitions,
    read_table,
    replace_partitions,
    upsert_rows,
    write_table,
)
from reelrank.sources.versions import WriteId
from reelrank.streaming.feeds import (
    record_or_validate_settings,
    read_seed_stream,
    start_streaming_query,
)


def track_scores(
    videos: DataFrame,
    readings: DataFrame,
    path: str,
    checkpoint: str,
    as_of: date,
    every: str | None = None,
    reload_videos: bool = False,
) -> StreamingQuery:
    """Maintain the current and peak score of each video with readings in the table at ``path``.

    The state is one small row per video (age, latest reading and peak engagement points), so the cost of a
    micro-batch depends only on its size. ``videos`` is read on the first start, and again with ``reload_videos``,
    which adds and rescores the videos it now contains. Restarting with a different ``as_of`` is rejected.
    """
    record_or_validate_settings(videos.sparkSession, path, run_day=str(as_of))
    video_ages = read_seed_stream(
        videos.select("video_id", rankable_age(as_of).alias("age")),
        checkpoint,
        reload_videos,
    )
    valid_readings = readings.dropna(subset=["video_id", "ts_stats_update"]).select(
        "video_id",
        struct(*READING_ORDER, *RANKING_COUNTER_COLUMNS).alias("newest"),
        engagement_points(*counters()).alias("peak_points"),
    )
    state = (
        valid_readings.unionByName(
            video_ages.select("video_id", struct("seeding", "age").alias("video")),
            allowMissingColumns=True,
        )
        .groupBy("video_id")
        .agg(*(F.max(name).alias(name) for name in ("video", "newest", "peak_points")))
        .filter(isnotnull("video") & isnotnull("newest"))
    )
    age = col("age")
    score_columns = [
        video_score(age).alias("score"),
        video_period_tags(age).alias("period_tags"),
        zeroifnull(recency_score(age) + col("peak_points"))
        .cast("int")
        .alias("peak_score"),
    ]

    def write_batch(batch: DataFrame, write_id: WriteId) -> None:
        flattened = batch.select("video_id", "newest.*", "peak_points", "video.age")
        upsert_rows(
            flattened.select(
                "video_id", "reading_id", "ts_stats_update", *score_columns
            ),
            path,
            "video_id",
            write_id,
        )

    return start_streaming_query(state, write_batch, checkpoint, every)


def track_trending(
    readings: DataFrame,
    path: str,
    checkpoint: str,
    k: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each day's top ``k`` videos by view gain; read them with :func:`read_trending`.

    Three tables are stored under ``path``: ``late`` holds readings received more than a day after their event
    time, ``spans`` each video's first and last reading per day and batch, and ``top`` the result. A micro-batch
    appends only its own spans and re-ranks only the days it has readings for, so other days are not reprocessed.
    """
    spark = readings.sparkSession
    spans_path = f"{path}/spans"
    is_late = micros_between("ts_stats_update", "ts_received") > MICROS_PER_DAY
    reading = struct(*READING_ORDER, "stats_views")
    view_gain = col("last.stats_views") - col("first.stats_views")

    def merge_daily_spans(spans: DataFrame) -> DataFrame:
        return spans.groupBy("video_id", "stats_day").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )

    def write_batch(batch: DataFrame, write_id: WriteId) -> None:
        write_table(batch.filter(is_late), f"{path}/late", "append", write_id=write_id)
        compact_table(spark, f"{path}/late")
        spans = batch.filter(~is_late).select(
            "video_id",
            utc_day("ts_stats_update").alias("stats_day"),
            reading.alias("first"),
            reading.alias("last"),
        )
        affected_days = [
            row[0]
            for row in spans.select(col("stats_day").cast("string"))
            .distinct()
            .collect()
        ]
        write_table(
            merge_daily_spans(spans),
            spans_path,
            "append",
            partition_by="stats_day",
            write_id=write_id,
        )
        compact_partitions(spark, spans_path, "stats_day")

        daily_gains = merge_daily_spans(
            read_table(spark, spans_path, affected_days)
        ).select("stats_day", "video_id", view_gain.alias("gain"))
        top_videos = top_k_per_group(
            daily_gains.filter(col("gain") > 0),
            ["stats_day"],
            [desc("gain"), "video_id"],
            k,
        )
        replace_partitions(
            top_videos, f"{path}/top", "stats_day", affected_days, write_id
        )

    return start_streaming_query(
        readings.filter(is_valid_view_reading()), write_batch, checkpoint, every
    )


def read_trending(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, f"{path}/top").select(
        "stats_day", "place", "video_id", "gain"
    )


def read_late_readings(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, f"{path}/late")
