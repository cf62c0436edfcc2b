"""Queries that run the streaming jobs over the stored feeds.

Each feed is replayed in several batches, and the job restarts from its checkpoint between them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.functions.records import rank_tags, extract_record_body
from reelrank.plans import inputs
from reelrank.plans.inputs import RUN_DAY
from reelrank.sources.files import Location
from reelrank.sources.schemas import VIDEO_STATS_SCHEMA, VIDEO_UPDATES_SCHEMA
from reelrank.sources.scratch import create_scratch_folder
from reelrank.sources.tables import read_table
from reelrank.streaming import readings, rescoring, updates
from reelrank.streaming.feeds import read_parquet_stream, replay


class _StreamHarness:
    """Manages a scratch folder holding a streaming job's input directories, checkpoint and output."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self.folder = create_scratch_folder(spark, "stream")
        self.output, self.checkpoint = (
            f"{self.folder}/output",
            f"{self.folder}/checkpoint",
        )
        self.feeds: dict[str, DataFrame] = {}

    def _follow(self, name: str, source_df: DataFrame, schema: StructType) -> DataFrame:
        input_dir = Location(self._spark, self.folder) / name
        input_dir.make()
        self.feeds[input_dir.uri] = source_df
        return read_parquet_stream(self._spark, input_dir.uri, schema)

    def updates(self) -> DataFrame:
        return self._follow(
            "updates", inputs.updates(self._spark, self._data_dir), VIDEO_UPDATES_SCHEMA
        )

    def readings(self) -> DataFrame:
        return self._follow(
            "readings", inputs.readings(self._spark, self._data_dir), VIDEO_STATS_SCHEMA
        )


def stream_export_updates(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Append each video update to its shard as it arrives and return the records with their update IDs."""
    harness = _StreamHarness(spark, data_dir)
    updates_df = harness.updates()
    journal_path = f"{harness.folder}/journal"
    replay(
        harness.feeds,
        lambda: updates.export_updates(
            updates_df, harness.output, journal_path, harness.checkpoint, run_day
        ),
    )
    return updates.read_exported_updates(spark, harness.output, journal_path).select(
        "update_id",
        "video_id",
        "bucket",
        extract_record_body("record").alias("body"),
        rank_tags("record").alias("rank_tags"),
    )


def stream_upsert_videos(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Upsert the change feed into a ranked video table and return its final state."""
    harness = _StreamHarness(spark, data_dir)
    videos_df = inputs.videos(spark, data_dir)
    updates_df = harness.updates()
    replay(
        harness.feeds,
        lambda: updates.upsert_videos(
            videos_df, updates_df, harness.output, harness.checkpoint, run_day
        ),
    )
    return updates.read_live_videos(spark, harness.output).select(
        "video_id",
        "update_id",
        "etag",
        "video_title",
        "ts_data_update",
        "score",
        "period_tags",
    )


def stream_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change feed's messages, duplicates, deletions, null titles and late arrivals per hour."""
    harness = _StreamHarness(spark, data_dir)
    updates_df = harness.updates()
    replay(
        harness.feeds,
        lambda: updates.track_hourly_feed_counts(
            updates_df, harness.output, harness.checkpoint
        ),
    )
    return read_table(spark, harness.output)


def stream_live_scores(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Track each polled video's current and peak score as its readings arrive."""
    harness = _StreamHarness(spark, data_dir)
    videos_df = inputs.videos(spark, data_dir)
    readings_df = harness.readings()
    replay(
        harness.feeds,
        lambda: readings.track_scores(
            videos_df, readings_df, harness.output, harness.checkpoint, run_day
        ),
    )
    return read_table(spark, harness.output)


def stream_daily_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top ten videos by views gained on each day."""
    harness = _StreamHarness(spark, data_dir)
    readings_df = harness.readings()
    replay(
        harness.feeds,
        lambda: readings.track_trending(
            readings_df, harness.output, harness.checkpoint
        ),
    )
    return readings.read_trending(spark, harness.output)


def stream_rescore_updates(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Rescore each updated video using the first reading that follows the update."""
    harness = _StreamHarness(spark, data_dir)
    updates_df = harness.updates()
    readings_df = harness.readings()
    replay(
        harness.feeds,
        lambda: rescoring.rescore_updates(
            updates_df, readings_df, harness.output, harness.checkpoint, run_day
        ),
    )
    return rescoring.read_rescored(spark, harness.output)
