"""Export job: rank, clean and render the video table, then write it to rank shards."""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from reelrank.functions.dates import today
from reelrank.operators.ranking import rank_videos
from reelrank.operators.records import render_records
from reelrank.operators.selection import (
    EXPORTED,
    SAFETY_COLUMNS,
    ExportFilter,
    export_status,
)
from reelrank.sources import run_log
from reelrank.sources.run_log import RunLog
from reelrank.sources.schemas import EXPORT_COLUMNS, enforce_schema
from reelrank.sources.shards import rebalance_by_shard, write_segment
from reelrank.sources.tables import write_table
from reelrank.sources.versions import SaveMode, VersionedFolder, WriteId

log = logging.getLogger(__name__)


def export_data(
    videos: DataFrame,
    path: str,
    as_of: date | None = None,
    seed: int = 0,
    mode: SaveMode = "errorifexists",
    *,
    selection: ExportFilter = ExportFilter(),
    run_id: str | None = None,
    instalments: int = 1,
    stop_after: int | None = None,
) -> bool:
    """Write exactly one record per video to its rank shard and return whether the run completed.

    The source schema is validated before any write, and the output is committed atomically.
    ``mode`` controls whether an existing export may be appended to or replaced. The run date, seed
    and ``selection`` are stored with the export; appending with a different selection raises an error.

    A run with a ``run_id`` can be retried with the same arguments: a completed run is a no-op, and an
    incomplete one skips its finished batches. ``instalments`` sets the number of batches. Each batch
    rescans the source, so more batches mean more reads but less work lost on failure.
    ``stop_after`` pauses the run after that many batches, e.g. to fit a maintenance window.
    """
    source_schema = videos.schema
    log.info("exporting a table with the schema\n%s", source_schema.treeString())
    videos = select_exportable_videos(videos, selection)
    if instalments < 1:
        raise ValueError(f"instalments must be at least 1, got {instalments}")
    if stop_after is not None and not run_id:
        raise ValueError("a run needs a run id to be resumed after a pause")
    as_of = as_of or today()
    folder = VersionedFolder(videos.sparkSession, path)
    write_id = WriteId(f"export:{run_id}:{as_of}:{seed}") if run_id else None
    if folder.has_written(write_id):
        return True
    retained_parts = list(folder.parts_kept_by(mode))
    if (
        mode == "append"
        and folder.version
        and (stored_selection := ExportFilter.stored_in(folder.settings)) != selection
    ):
        raise ValueError(
            f"{path} was exported with {stored_selection}, not with {selection}"
        )
    export_settings = {"run_day": str(as_of), "seed": seed, **selection._asdict()}
    folder.settings = (
        folder.settings | export_settings if mode == "append" else export_settings
    )

    run_settings = export_settings | {
        "instalments": instalments,
        "after": folder.version,
    }
    run_logger = RunLog(folder.root, run_id or f"{as_of}-{uuid.uuid4().hex[:8]}")
    checkpoints = run_logger.entries(run_log.PROGRESSED)
    completed = {
        entry["instalment"]: entry["parts"]
        for entry in checkpoints
        if entry["settings"] == run_settings
    }
    run_logger.note(
        run_log.STARTED,
        mode=mode,
        settings=run_settings,
        source_schema=source_schema.simpleString(),
    )
    try:
        for batch_id in [
            batch_id for batch_id in range(instalments) if batch_id not in completed
        ][:stop_after]:
            # Render after the shuffle to parallelize text processing even if the source has few splits.
            ranked = rank_videos(
                _select_batch(videos, batch_id, instalments), as_of, seed
            )
            completed[batch_id] = write_segment(
                folder, render_records(rebalance_by_shard(ranked))
            )
            run_logger.note(
                run_log.PROGRESSED,
                settings=run_settings,
                instalment=batch_id,
                parts=completed[batch_id],
            )
        if len(completed) < instalments:
            run_logger.note(run_log.STOPPED)
            return False
        folder.commit(
            retained_parts
            + [part for batch_parts in completed.values() for part in batch_parts],
            write_id,
        )
    except Exception as error:
        run_logger.note(run_log.FAILED, error=type(error).__name__)
        raise
    run_logger.note(run_log.FINISHED)
    if mode == "replace":
        folder.clear_dropped()
        if retired := folder.retired():
            log.warning("no longer read, but still stored: %s", ", ".join(retired))
    return True


def select_exportable_videos(videos: DataFrame, selection: ExportFilter) -> DataFrame:
    """Validate the schema, filter by ``selection`` and select the export columns."""
    required_columns = (
        EXPORT_COLUMNS if selection.region is None else EXPORT_COLUMNS + SAFETY_COLUMNS
    )
    return (
        enforce_schema(videos, required_columns)
        .filter(selection.admits())
        .select(*EXPORT_COLUMNS)
    )


def _select_batch(videos: DataFrame, number: int, instalments: int) -> DataFrame:
    """Select a batch by ID hash rather than rank, so changes between retries cannot drop or duplicate a video."""
    return (
        videos
        if instalments == 1
        else videos.filter(pmod(xxhash64("video_id"), instalments) == number)
    )


def export_for_region(
    videos: DataFrame,
    path: str,
    region: str,
    as_of: date | None = None,
    seed: int = 0,
    mode: SaveMode = "errorifexists",
) -> None:
    """Export only the videos that are family-safe and not blocked in ``region``."""
    export_data(videos, path, as_of, seed, mode, selection=ExportFilter(region))


def export_with_quarantine(
    videos: DataFrame,
    path: str,
    quarantine_path: str,
    as_of: date | None = None,
    seed: int = 0,
    mode: SaveMode = "errorifexists",
) -> None:
    """Export videos whose records can be parsed and routed safely; quarantine the rest with their ``status``."""
    export_data(
        videos, path, as_of, seed, mode, selection=ExportFilter(safe_records=True)
    )
    validated = videos.withColumn("status", export_status())
    write_table(
        validated.filter(col("status") != EXPORTED).hint("rebalance"),
        quarantine_path,
        mode,
    )
