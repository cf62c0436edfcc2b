"""Nightly pipeline: merge optional crawler feeds into the video table and publish flat files for the indexer."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame

from reelrank.jobs.export import export_data
from reelrank.operators.merging import (
    apply_changes,
    effective_changes,
    merge_latest_stats,
)
from reelrank.sources import run_log
from reelrank.sources.delivery import DEFAULT_PREFIX, publish_shards
from reelrank.sources.files import Location
from reelrank.sources.run_log import RunLog
from reelrank.sources.schemas import VIDEO_COLUMNS, enforce_schema
from reelrank.sources.scratch import create_scratch_folder, scratch_scope, materialize
from reelrank.sources.tables import read_table, write_table
from reelrank.sources.versions import SaveMode


def publish_videos(
    videos: DataFrame,
    target: str,
    as_of: date | None = None,
    seed: int = 0,
    prefix: str = DEFAULT_PREFIX,
    mode: SaveMode = "errorifexists",
    run_id: str | None = None,
) -> DataFrame:
    """Export to a staging directory and publish the shards to ``target``; see :func:`publish_shards`."""
    spark = videos.sparkSession
    staging_path = create_scratch_folder(spark, "export")
    try:
        export_data(videos, staging_path, as_of, seed)
        return publish_shards(spark, staging_path, target, prefix, mode, run_id)
    finally:
        Location(spark, staging_path).remove_if_own()


def run_nightly_pipeline(
    videos: DataFrame,
    updates: DataFrame | None,
    readings: DataFrame | None,
    table_path: str,
    target: str,
    as_of: date,
    seed: int = 0,
    mode: SaveMode = "errorifexists",
) -> DataFrame:
    """Apply the change feed and then the readings, write the table to ``table_path``, and publish it to ``target``.

    ``videos`` may be read from ``table_path``. Applying a feed is idempotent, so a run interrupted at any
    point can be completed by rerunning it. The run log is written to ``target``. Returns the published files.
    """
    spark = videos.sparkSession
    merged = enforce_schema(videos, VIDEO_COLUMNS)
    run_logger = RunLog(Location(spark, target), f"{as_of}-{uuid.uuid4().hex[:8]}")
    run_logger.note(
        run_log.STARTED, mode=mode, settings={"run_day": str(as_of), "seed": seed}
    )
    try:
        with scratch_scope(spark):
            if updates is not None:
                merged = apply_changes(
                    merged, materialize(effective_changes(merged, updates))
                ).drop("origin")
            if readings is not None:
                merged = merge_latest_stats(merged, readings)
            write_table(merged, table_path, "replace")
        published_files = publish_videos(
            read_table(spark, table_path), target, as_of, seed, mode=mode
        )
    except Exception as error:
        run_logger.note(run_log.FAILED, error=type(error).__name__)
        raise
    run_logger.note(run_log.FINISHED)
    return published_files
