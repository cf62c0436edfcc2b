"""Queries that render export records and parse, audit and rewrite records from previous exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from reelrank.functions import dates, text
from reelrank.functions.records import (
    RECORD_FIELDS,
    rank_tags,
    extract_record_body,
    record_bytes,
)
from reelrank.jobs.records import compact_records, shard_text_records
from reelrank.operators import audit, records
from reelrank.operators.distribution import shard_contents
from reelrank.plans import inputs
from reelrank.plans.inputs import RUN_DAY
from reelrank.sources.scratch import create_scratch_folder
from reelrank.sources.shards import read_shards
from reelrank.sources.tables import read_table

REJECTED = -1


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's description in export format, without line breaks or markup."""
    cleaned = coalesce(text.clean_text("video_text"), lit(records.MISSING_TEXT))
    return inputs.videos(spark, data_dir).select(
        "video_id", cleaned.alias("video_text")
    )


def clean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's tag list in export format, without brackets."""
    cleaned = coalesce(text.clean_tags("video_tags"), lit(records.MISSING_TEXT))
    return inputs.videos(spark, data_dir).select(
        "video_id", cleaned.alias("video_tags")
    )


def publish_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's publication date in export format."""
    published_day = dates.publish_date("ts_video_published")
    return inputs.videos(spark, data_dir).select(
        "video_id", published_day.alias("publish_date")
    )


def export_fields(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the ten cleaned export fields as typed columns, for indexers that read tables."""
    fields = records.export_fields(inputs.ranked_videos(spark, data_dir, run_day))
    return fields.withColumn("rank_tags", rank_tags("hashtags"))


def render_records(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Render each video as a text record and return it alongside its extracted body and rank tags."""
    rendered = records.render_records(inputs.ranked_videos(spark, data_dir, run_day))
    return rendered.select(
        "video_id",
        "record",
        extract_record_body("record").alias("body"),
        rank_tags("record").alias("rank_tags"),
    )


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the target shard from each previously exported record and flag whether it is in range."""
    return records.route_records(inputs.previous_records(spark, data_dir)).select(
        "record_id", "bucket", "in_range"
    )


def parse_shard_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse previously exported records into typed columns and flag malformed records."""
    parsed = records.parse_records(inputs.previous_records(spark, data_dir))
    return parsed.select("record_id", "well_formed", *RECORD_FIELDS)


def audit_shard_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each previous run for malformed, misrouted, duplicate and orphaned records."""
    return audit.audit_runs(
        inputs.previous_records(spark, data_dir), inputs.videos(spark, data_dir)
    )


def reconcile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which records the indexer must add, replace, delete or keep to match the video table."""
    return audit.reconcile(
        inputs.videos(spark, data_dir), inputs.previous_records(spark, data_dir)
    )


def write_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write previously exported records to their target shards and return shard sizes; bucket -1 counts rejects."""
    output_dir = create_scratch_folder(spark, "shards")
    shard_text_records(
        inputs.previous_records(spark, data_dir),
        f"{output_dir}/shards",
        f"{output_dir}/rejects",
    )
    reject_counts = read_table(spark, f"{output_dir}/rejects").agg(
        lit(REJECTED).alias("bucket"),
        count("*").alias("records"),
        lit(0).cast("bigint").alias("bytes"),
    )
    return shard_contents(read_shards(spark, f"{output_dir}/shards")).unionByName(
        reject_counts.filter(col("records") > 0)
    )


def compact_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact previous exports to the latest record per video and return the written records."""
    output_dir = create_scratch_folder(spark, "shards")
    latest_records = compact_records(
        inputs.previous_records(spark, data_dir),
        f"{output_dir}/shards",
        f"{output_dir}/rejects",
    )
    written_records = read_shards(spark, f"{output_dir}/shards").select(
        "video_id", "bucket", record_bytes("record").alias("record_bytes")
    )
    return latest_records.join(written_records, "video_id")
