"""Queries that run an export job and read back its output."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from reelrank.functions.ranking import rank_tier
from reelrank.functions.records import rank_tags, extract_record_body, record_bytes
from reelrank.jobs import export as jobs
from reelrank.jobs.nightly import run_nightly_pipeline, publish_videos
from reelrank.jobs.upkeep import compact_export, update_export
from reelrank.operators.audit import compare_shards
from reelrank.operators.distribution import shard_contents, tier_contents
from reelrank.operators.records import parse_as_indexer, build_video_records
from reelrank.operators.selection import EXPORTED
from reelrank.plans import inputs
from reelrank.plans.inputs import RUN_DAY
from reelrank.sources import delivery, shards
from reelrank.sources.scratch import create_scratch_folder
from reelrank.sources.shards import read_shards
from reelrank.sources.tables import read_table

_HALF_A_YEAR = timedelta(days=183)
_ONE_DAY = timedelta(days=1)


def _select_record_texts(records: DataFrame) -> DataFrame:
    return records.select(
        "video_id",
        "bucket",
        extract_record_body("record").alias("body"),
        rank_tags("record").alias("rank_tags"),
    )


def _select_record_sizes(records: DataFrame) -> DataFrame:
    return records.select(
        "video_id",
        "bucket",
        rank_tags("record").alias("rank_tags"),
        record_bytes("record").alias("record_bytes"),
    )


def export_data(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Export the full video table to rank shards and return the written records."""
    output_dir = create_scratch_folder(spark, "export")
    jobs.export_data(inputs.videos(spark, data_dir), output_dir, run_day)
    return _select_record_texts(read_shards(spark, output_dir))


def export_refresh(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Overwrite a six-month-old export and summarize the result by tier."""
    videos = inputs.videos(spark, data_dir)
    output_dir = create_scratch_folder(spark, "export")
    jobs.export_data(videos, output_dir, run_day - _HALF_A_YEAR)
    jobs.export_data(videos, output_dir, run_day, mode="replace")
    return tier_contents(read_shards(spark, output_dir))


def _export_two_days(spark: SparkSession, data_dir: str, run_day: date) -> str:
    videos = inputs.videos(spark, data_dir)
    output_dir = create_scratch_folder(spark, "export")
    for day in (run_day - _ONE_DAY, run_day):
        jobs.export_data(videos, output_dir, day, mode="append")
    return output_dir


def export_append(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Append the export for ``run_day`` to the previous day's and return the records from both."""
    return _select_record_sizes(
        read_shards(spark, _export_two_days(spark, data_dir, run_day))
    )


def export_restart(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Interrupt an export halfway, restart it, and count the resulting records per video."""
    videos = inputs.videos(spark, data_dir)
    output_dir = create_scratch_folder(spark, "export")
    export_options = {
        "as_of": run_day,
        "mode": "append",
        "run_id": "nightly",
        "instalments": 2,
    }
    jobs.export_data(videos, output_dir, **export_options, stop_after=1)
    jobs.export_data(videos, output_dir, **export_options)
    records_by_video = _select_record_sizes(read_shards(spark, output_dir)).groupBy(
        "video_id"
    )
    record = F.min(struct("bucket", "rank_tags", "record_bytes")).alias("record")
    return records_by_video.agg(count("*").alias("copies"), record).select(
        "video_id", "copies", "record.*"
    )


def export_incremental(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Write an export, apply the change feed to it, and return the resulting records."""
    videos = inputs.videos(spark, data_dir)
    output_dir = create_scratch_folder(spark, "export")
    jobs.export_data(videos, output_dir, run_day)
    update_export(videos, inputs.updates(spark, data_dir), output_dir, run_day)
    return _select_record_texts(read_shards(spark, output_dir))


def export_compacted(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Append two daily exports, compact them to the latest record per video, and return the result."""
    output_dir = _export_two_days(spark, data_dir, run_day)
    compact_export(spark, output_dir)
    return _select_record_sizes(read_shards(spark, output_dir))


def verify_export(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Export the video table and check that each shard contains exactly the expected records."""
    videos = inputs.videos(spark, data_dir)
    output_dir = create_scratch_folder(spark, "export")
    jobs.export_data(videos, output_dir, run_day)
    return compare_shards(
        build_video_records(videos, run_day), read_shards(spark, output_dir)
    )


def export_for_region(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY, region: str = "XA"
) -> DataFrame:
    """Export the family-safe videos available in ``region`` and return their records."""
    output_dir = create_scratch_folder(spark, "export")
    jobs.export_for_region(inputs.videos(spark, data_dir), output_dir, region, run_day)
    return _select_record_sizes(read_shards(spark, output_dir))


def _export_valid_records(spark: SparkSession, data_dir: str, run_day: date) -> str:
    output_dir = create_scratch_folder(spark, "export")
    jobs.export_with_quarantine(
        inputs.videos(spark, data_dir),
        f"{output_dir}/shards",
        f"{output_dir}/quarantine",
        run_day,
    )
    return output_dir


def export_with_quarantine(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Export only the records that are safe for the indexer, and tell where every video went."""
    output_dir = _export_valid_records(spark, data_dir, run_day)
    exported = read_shards(spark, f"{output_dir}/shards").select(
        "video_id",
        lit(EXPORTED).alias("status"),
        "bucket",
        record_bytes("record").alias("record_bytes"),
    )
    quarantined = read_table(spark, f"{output_dir}/quarantine").select(
        "video_id", "status"
    )
    return exported.unionByName(quarantined, allowMissingColumns=True)


def _sum_per_tier(column: str) -> Column:
    return (
        F.sum(column)
        .over(Window.partitionBy(rank_tier(col("bucket"))))
        .alias(f"tier_{column}")
    )


def _summarize_new_files(manifest: DataFrame) -> DataFrame:
    """Return record and byte counts per file and tier, assuming the files contain a single delivery."""
    manifest = manifest.select(
        "bucket", "file_name", col("added_records").alias("records"), "bytes"
    )
    return manifest.select("*", _sum_per_tier("records"), _sum_per_tier("bytes"))


def publish_shards(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Publish the export as one flat file per shard and return the file manifest with tier totals."""
    return _summarize_new_files(
        publish_videos(
            inputs.videos(spark, data_dir),
            create_scratch_folder(spark, "delivery"),
            run_day,
        )
    )


def publish_append(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Append the records for ``run_day`` to the previous day's flat files and report each file's growth."""
    videos = inputs.videos(spark, data_dir)
    output_dir = create_scratch_folder(spark, "delivery")
    publish_videos(videos, output_dir, run_day - _ONE_DAY)
    manifest = publish_videos(videos, output_dir, run_day, mode="append")
    return manifest.select(
        "*", *map(_sum_per_tier, ("bytes", "added_records", "added_bytes"))
    )


def nightly_delivery(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Merge updates and stats, overwrite the previous day's flat files, and return the manifest with old tier sizes."""
    videos = inputs.videos(spark, data_dir)
    output_dir = create_scratch_folder(spark, "delivery")
    old_manifest = publish_videos(videos, f"{output_dir}/published", run_day - _ONE_DAY)
    feeds = inputs.updates(spark, data_dir), inputs.readings(spark, data_dir)
    manifest = run_nightly_pipeline(
        videos,
        *feeds,
        f"{output_dir}/videos",
        f"{output_dir}/published",
        run_day,
        mode="replace",
    )
    return _summarize_new_files(manifest).join(
        old_manifest.select("bucket", _sum_per_tier("bytes").alias("old_tier_bytes")),
        "bucket",
    )


def read_published_shards(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Publish the valid records and parse the flat files into typed columns, as the indexer would."""
    output_dir = _export_valid_records(spark, data_dir, run_day)
    delivery.publish_shards(spark, f"{output_dir}/shards", f"{output_dir}/published")
    return parse_as_indexer(delivery.read_published(spark, f"{output_dir}/published"))


def append_shards(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Append two days of rendered records to the same shards and return record and byte counts per shard."""
    videos = inputs.videos(spark, data_dir)
    output_dir = create_scratch_folder(spark, "shards")
    for day in (run_day - _ONE_DAY, run_day):
        shards.append_shards(build_video_records(videos, day), output_dir)
    return shard_contents(read_shards(spark, output_dir))


def refresh_shards(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Overwrite the previous day's rendered records and return record and byte counts per shard."""
    videos = inputs.videos(spark, data_dir)
    output_dir = create_scratch_folder(spark, "shards")
    for day in (run_day - _ONE_DAY, run_day):
        shards.refresh_shards(build_video_records(videos, day), output_dir)
    return shard_contents(read_shards(spark, output_dir))
