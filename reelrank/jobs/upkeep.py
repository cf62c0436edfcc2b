"""Compact and incrementally update an existing export without a full re-export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode_outer,
    isnotnull,
    isnull,
    md5,
    when,
    xxhash64,
)

from reelrank.operators.joins import fits_broadcast, lookup_join
from reelrank.operators.merging import effective_changes, is_deletion
from reelrank.operators.ordering import latest_per_key
from reelrank.operators.ranking import rank_videos
from reelrank.operators.records import render_records
from reelrank.operators.selection import EXPORTED, ExportFilter, export_status
from reelrank.sources.scratch import scratch_scope, materialize
from reelrank.sources.shards import (
    rebalance_by_shard,
    list_files_excluding,
    load_files,
    write_segment,
)
from reelrank.sources.tables import read_table, write_table
from reelrank.sources.versions import FILE_COLUMN, VersionedFolder, version_of_file


def compact_export(
    spark: SparkSession, path: str, journal_path: str | None = None
) -> None:
    """Deduplicate an appended export, keeping each video's most recently written record.

    Records have no timestamp, so ties within a write are broken arbitrarily but deterministically. A streaming
    export that has merged files across writes requires ``journal_path``; the highest ``update_id`` is then kept.
    """
    folder = VersionedFolder.committed(spark, path)
    if folder.settings.get("folded") and not journal_path:
        raise ValueError(
            f"a stream has folded the files of {path}; its journal must tell which records are newest"
        )
    records = (
        load_files(folder, folder.parts)
        .withColumn("version", version_of_file())
        .drop(FILE_COLUMN)
    )
    order_by = ["version", xxhash64("record")]
    with scratch_scope(spark):
        if journal_path:
            digest = md5("record").alias("digest")
            update_ids = materialize(
                read_table(spark, journal_path)
                .groupBy(digest)
                .agg(F.max("update_id").alias("message"))
            )
            records = lookup_join(
                records.select("*", digest), update_ids, "digest", "version", "left"
            )
            order_by.insert(0, "message")
        folder.commit(
            write_segment(
                folder,
                rebalance_by_shard(latest_per_key(records, ["video_id"], order_by)),
            )
        )
    folder.clear_dropped()


def resolve_ranking_params(
    folder: VersionedFolder, as_of: date | None = None, seed: int | None = None
) -> tuple[date, int]:
    """Return the run date and seed used to rank an export, raising if the requested values conflict."""
    requested = {"run_day": as_of and str(as_of), "seed": seed}
    resolved = {
        name: folder.settings.get(name, value) for name, value in requested.items()
    }
    for name, value in requested.items():
        if value not in (None, resolved[name]):
            raise ValueError(
                f"{folder.root.uri} has the {name} {resolved[name]}; export it again for {value}"
            )
    if resolved["run_day"] is None:
        raise ValueError(f"{folder.root.uri} does not know its run day; give one")
    return date.fromisoformat(resolved["run_day"]), resolved["seed"] or 0


def update_export(
    videos: DataFrame,
    updates: DataFrame,
    path: str,
    as_of: date | None = None,
    seed: int | None = None,
    quarantine_path: str | None = None,
) -> int:
    """Apply a change feed to the export of ``videos`` and return the number of files replaced.

    Only changed videos are ranked and rendered, using the export's run date and seed. Those that fail the
    export's filter are removed. A file is rewritten only if it contains an outdated record; its other
    records are copied verbatim. Reapplying the same feed writes no shard files.

    Newly unsafe videos are added to the table at ``quarantine_path``; fixed and deleted ones are removed from it.
    """
    folder = VersionedFolder.committed(videos.sparkSession, path)
    selection = ExportFilter.stored_in(folder.settings)
    changes = effective_changes(videos, updates).withColumn(
        "belongs", ~is_deletion() & selection.admits()
    )
    rendered = render_records(
        rank_videos(changes, *resolve_ranking_params(folder, as_of, seed)), "belongs"
    )
    expected = rendered.select(
        "video_id", "bucket", when(col("belongs"), col("record")).alias("record")
    )
    if quarantine_path and not selection.safe_records:
        raise ValueError(f"{path} was exported without a quarantine")
    with scratch_scope(folder.spark):
        if quarantine_path:
            _update_quarantine(changes, quarantine_path)
        outdated = materialize(
            _find_outdated_records(
                load_files(folder, folder.parts), materialize(expected)
            )
        )
        matched_files = [
            row[0]
            for row in outdated.select(explode_outer("held_in")).distinct().collect()
        ]
        stale_files = [file for file in matched_files if file is not None]
        if matched_files:
            new_parts = write_segment(
                folder,
                _upsert_records(
                    load_files(folder, stale_files).drop(FILE_COLUMN), outdated
                ),
            )
            folder.commit(list_files_excluding(folder, stale_files) + new_parts)
            folder.clear_dropped()
    return len(stale_files)


def _update_quarantine(changes: DataFrame, path: str) -> None:
    existing = read_table(changes.sparkSession, path)
    unchanged = existing.join(changes.select("video_id"), "video_id", "left_anti")
    unsafe = changes.withColumn("status", export_status()).filter(
        ~is_deletion() & (col("status") != EXPORTED)
    )
    merged = unchanged.unionByName(unsafe, allowMissingColumns=True).to(
        existing.schema.toNullable()
    )
    write_table(merged.hint("rebalance"), path, "replace")


def _find_outdated_records(existing: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the ``expected`` rows that differ from the export, with each video's current files in ``held_in``."""
    digest = xxhash64("record")
    matched = (
        existing.select("video_id", FILE_COLUMN, digest.alias("digest"))
        .join(expected.select("video_id"), "video_id")
        .groupBy("video_id")
        .agg(
            collect_set(FILE_COLUMN).alias("held_in"),
            when(count("*") == 1, F.min("digest")).alias("only"),
        )
    )
    is_up_to_date = when(isnull("record"), isnull("held_in")).otherwise(
        digest.eqNullSafe(col("only"))
    )
    return (
        expected.join(matched, "video_id", "left").filter(~is_up_to_date).drop("only")
    )


def _upsert_records(existing: DataFrame, changes: DataFrame) -> DataFrame:
    changed_ids = changes.select("video_id")
    upserts = changes.filter(isnotnull("record")).select(*existing.columns)
    if fits_broadcast(changed_ids):
        # Unchanged records are read shard by shard, so they can be rewritten without a shuffle.
        return existing.join(
            broadcast(changed_ids), "video_id", "left_anti"
        ).unionByName(rebalance_by_shard(upserts))
    return rebalance_by_shard(
        existing.join(changed_ids, "video_id", "left_anti").unionByName(upserts)
    )
