"""Video table maintenance jobs: merges, dump ingestion and snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelrank.functions.dates import publish_month
from reelrank.operators.dump import LOADED, validate_dump
from reelrank.operators.merging import (
    apply_changes,
    effective_changes,
    is_valid_update,
    merge_latest_stats,
)
from reelrank.operators.ranking import with_score
from reelrank.sources.schemas import VIDEO_COLUMNS, enforce_schema
from reelrank.sources.scratch import scratch_scope, materialize
from reelrank.sources.tables import write_table
from reelrank.sources.versions import SaveMode


def merge_updates(
    videos: DataFrame, updates: DataFrame, path: str, rejects_path: str
) -> None:
    """Merge the change feed into the video table, writing updates with no ID or timestamp to ``rejects_path``.

    ``videos`` may be read from ``path`` itself: the existing table stays readable until the write
    completes. The changes are materialized first so that Spark has accurate size statistics and can
    avoid shuffling the video table when the change set is small.
    """
    videos = enforce_schema(videos, VIDEO_COLUMNS)
    write_table(
        updates.filter(~is_valid_update()).hint("rebalance"), rejects_path, "replace"
    )
    with scratch_scope(videos.sparkSession):
        write_table(
            apply_changes(videos, materialize(effective_changes(videos, updates))),
            path,
            "replace",
        )


def merge_stats(
    videos: DataFrame, readings: DataFrame, path: str, score_date: date | None = None
) -> None:
    """Merge the latest counter readings into the video table and write the result.

    If ``score_date`` is set, add an ``old_score`` column computed from the pre-merge counters as of that date.
    """
    videos = enforce_schema(videos, VIDEO_COLUMNS)
    if score_date:
        videos = with_score(videos, score_date, "old_score")
    write_table(merge_latest_stats(videos, readings), path, "replace")


def load_dump(
    lines: DataFrame, path: str, quarantine_path: str, mode: SaveMode = "errorifexists"
) -> None:
    """Load the last valid line for each video into a typed table and quarantine the other lines unchanged."""
    is_loaded = col("status") == LOADED
    with scratch_scope(lines.sparkSession):
        validated = materialize(validate_dump(lines))
        write_table(
            validated.filter(is_loaded).select(
                "line_id", "video_id", "video_title", "typed.*"
            ),
            path,
            mode,
        )
        write_table(validated.filter(~is_loaded).drop("typed"), quarantine_path, mode)


def snapshot_videos(videos: DataFrame, path: str) -> None:
    """Write a full Parquet snapshot partitioned by ``publish_month``, replacing any previous snapshot."""
    snapshot = enforce_schema(videos, VIDEO_COLUMNS).withColumn(
        "publish_month", publish_month("ts_video_published")
    )
    write_table(snapshot, path, "replace", partition_by="publish_month")
