"""Catalogue history jobs: daily score backfills and video version history."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.readings import past_scores
from reelrank.operators.versions import video_versions, videos_as_of
from reelrank.sources.schemas import VIDEO_COLUMNS, enforce_schema
from reelrank.sources.scratch import scratch_scope
from reelrank.sources.tables import read_table, replace_partitions, write_table
from reelrank.sources.versions import VersionedFolder


def backfill_scores(
    videos: DataFrame, readings: DataFrame, path: str, start_date: date, end_date: date
) -> None:
    """Recompute scores for an inclusive date range in one pass, leaving other ``run_day`` partitions unchanged."""
    if end_date < start_date:
        raise ValueError(
            f"the last day, {end_date}, lies before the first, {start_date}"
        )
    run_days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    replace_partitions(
        past_scores(videos, readings, start_date, end_date), path, "run_day", run_days
    )
    VersionedFolder(videos.sparkSession, path).clear_dropped()


def write_history(videos: DataFrame, updates: DataFrame, path: str) -> None:
    """Write the full version history of every video, replacing any existing history."""
    with scratch_scope(videos.sparkSession):
        write_table(
            video_versions(enforce_schema(videos, VIDEO_COLUMNS), updates),
            path,
            "replace",
        )


def read_catalogue_as_of(spark: SparkSession, path: str, as_of: datetime) -> DataFrame:
    """Read a point-in-time snapshot of the video table from the stored history."""
    return videos_as_of(read_table(spark, path), as_of)
