"""Queries that scan, profile, validate and maintain the video table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    zeroifnull,
)

from reelrank.functions.records import NUMBER_FIELDS
from reelrank.jobs import catalogue as jobs
from reelrank.jobs.history import write_history
from reelrank.operators import profiling, selection
from reelrank.operators.dump import LOADED
from reelrank.operators.ranking import with_score
from reelrank.plans import inputs
from reelrank.plans.inputs import RUN_DAY
from reelrank.sources import scan
from reelrank.sources.schemas import COUNTER_COLUMNS, VIDEO_COLUMNS
from reelrank.sources.scratch import create_scratch_folder
from reelrank.sources.tables import read_table

COUNTED_TABLES = ("videos", "video_updates", "video_stats", "shard_records")
KEYED_TABLES = ("videos", "video_updates", "video_stats", "video_dump")


def scan_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source schema and read the nine columns required by the export."""
    return scan.scan_videos(spark, "parquet", path=scan.table_path(data_dir, "videos"))


def filter_titled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos with a non-null title."""
    return selection.filter_titled(inputs.videos(spark, data_dir)).select(
        *VIDEO_COLUMNS
    )


def preview_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL view ``video`` and return the first 100 videos with a non-null title."""
    return selection.preview_sql(inputs.videos(spark, data_dir))


def count_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the video table."""
    return profiling.count_all(inputs.videos(spark, data_dir))


def count_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the video table."""
    return profiling.count_null(inputs.videos(spark, data_dir))


def table_row_counts(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = COUNTED_TABLES
) -> DataFrame:
    """Return the exact row count of each table, formatted for a report."""
    return profiling.table_row_counts(
        {name: scan.load_table(spark, data_dir, name) for name in tables}
    )


def table_key_estimates(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = KEYED_TABLES
) -> DataFrame:
    """Estimate the number of distinct videos in each table."""
    return profiling.table_key_estimates(
        {name: scan.load_table(spark, data_dir, name) for name in tables}
    )


def video_quality_report(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Count the videos that would be ranked or exported incorrectly, per data quality rule."""
    return profiling.quality_report(inputs.videos(spark, data_dir), run_day)


def repair_video_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in or correct each video's length in seconds from its ISO 8601 duration."""
    return profiling.repair_video_seconds(inputs.videos(spark, data_dir))


def merge_video_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the video table and return the result with each row's origin."""
    output_dir = create_scratch_folder(spark, "merge")
    videos = inputs.videos(spark, data_dir)
    updates = inputs.updates(spark, data_dir)
    jobs.merge_updates(videos, updates, f"{output_dir}/videos", f"{output_dir}/rejects")
    return read_table(spark, f"{output_dir}/videos")


def merge_latest_stats(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Merge the latest readings and return each video's counters with its old and new scores."""
    videos = inputs.videos(spark, data_dir)
    output_dir = create_scratch_folder(spark, "merge")
    jobs.merge_stats(videos, inputs.readings(spark, data_dir), output_dir, run_day)
    merged = with_score(read_table(spark, output_dir), run_day)
    return merged.select(
        "video_id", *COUNTER_COLUMNS, "ts_stats_update", "old_score", "score"
    )


def video_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 video history and return each version with its validity interval."""
    output_dir = create_scratch_folder(spark, "history")
    write_history(
        inputs.videos(spark, data_dir), inputs.updates(spark, data_dir), output_dir
    )
    return read_table(spark, output_dir).select(
        "video_id",
        "version",
        "update_id",
        "valid_from",
        "valid_to",
        "etag",
        "video_title",
        "stats_views",
    )


def load_video_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the untyped dump and return the load status of every line."""
    output_dir = create_scratch_folder(spark, "dump")
    jobs.load_dump(
        inputs.dump_lines(spark, data_dir),
        f"{output_dir}/videos",
        f"{output_dir}/quarantine",
    )
    loaded = read_table(spark, f"{output_dir}/videos").select(
        "line_id",
        "video_id",
        lit(LOADED).alias("status"),
        "video_title",
        "published_day",
        *NUMBER_FIELDS,
    )
    quarantined = read_table(spark, f"{output_dir}/quarantine").select(
        "line_id", "video_id", "status"
    )
    return loaded.unionByName(quarantined, allowMissingColumns=True)


def snapshot_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the video table, partitioned by publication month, and summarize each partition."""
    output_dir = create_scratch_folder(spark, "snapshot")
    jobs.snapshot_videos(inputs.videos(spark, data_dir), output_dir)
    byte_sums = (
        zeroifnull(F.sum(octet_length(name)))
        for name in ("video_title", "video_text", "video_tags")
    )
    return (
        read_table(spark, output_dir)
        .groupBy("publish_month")
        .agg(
            count("*").alias("videos"),
            count_if(isnull("video_title")).alias("null_titles"),
            count_if(col("video_title") == "").alias("empty_titles"),
            sum(byte_sums).alias("text_bytes"),
        )
    )
