"""Merging the crawler's change feed and counter readings into the video table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from reelrank.operators.joins import fits_broadcast
from reelrank.operators.ordering import latest_per_key
from reelrank.sources.schemas import COUNTER_COLUMNS, VIDEO_COLUMNS

_UPDATE_ORDER = ("ts_data_update", "update_id")


def is_valid_update() -> Column:
    """Check that a change record has both a video id and an update timestamp."""
    return isnotnull("video_id") & isnotnull("ts_data_update")


def is_deletion() -> Column:
    return col("is_deleted").eqNullSafe(True)


def effective_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each video's latest valid update, unless its stored row is at least as recent.

    Timestamp ties are broken by the higher ``update_id``; a stored row without one counts as older.
    Returns the video columns, ``update_id``, ``is_deleted`` and ``was_stored``. Only the key and version
    columns of ``stored`` are read.
    """
    valid_updates = updates.filter(is_valid_update()).select(
        *VIDEO_COLUMNS, "update_id", is_deletion().alias("is_deleted")
    )
    latest_updates = latest_per_key(valid_updates, ["video_id"], _UPDATE_ORDER)
    if "update_id" not in stored.columns:
        stored = stored.withColumn("update_id", lit(None).cast("bigint"))
    # The left join below cannot broadcast its left side, so prefilter the table when the feed is small.
    if fits_broadcast(changed_ids := latest_updates.select("video_id")):
        stored = stored.join(broadcast(changed_ids), "video_id", "left_semi")
    version = struct(*_UPDATE_ORDER)
    joined = latest_updates.join(
        stored.select("video_id", version.alias("_stored")), "video_id", "left"
    )
    newer_updates = joined.filter(isnull("_stored") | (version > col("_stored")))
    return newer_updates.select(
        *latest_updates.columns, isnotnull("_stored").alias("was_stored")
    )


def apply_changes(videos: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from :func:`effective_changes`, adding each row's ``origin``."""
    unchanged = videos.join(changes.select("video_id"), "video_id", "left_anti")
    unchanged_with_origin = unchanged.select(
        *VIDEO_COLUMNS, lit("kept").alias("origin")
    )
    origin = when(col("was_stored"), "updated").otherwise("inserted")
    return unchanged_with_origin.unionByName(
        changes.filter(~is_deletion()).select(*VIDEO_COLUMNS, origin.alias("origin"))
    )


def merge_latest_stats(videos: DataFrame, readings: DataFrame) -> DataFrame:
    """Update each counter in the video table with its latest non-null reading.

    Only readings newer than the stored ``ts_stats_update`` apply. Readings are aggregated to one row
    per video first, so heavily polled videos do not skew the join.
    """

    def get_latest_reading(counter: str) -> Column:
        reading = struct("ts_stats_update", "reading_id", counter)
        return F.max(when(isnotnull(counter), reading)).alias(f"_{counter}")

    def is_newer_than_stored(read_at: Column) -> Column:
        return read_at.isNotNull() & (
            isnull("ts_stats_update") | (read_at > col("ts_stats_update"))
        )

    valid_readings = readings.dropna(subset=["video_id", "ts_stats_update"])
    latest = valid_readings.groupBy("video_id").agg(
        F.max("ts_stats_update").alias("_read_at"),
        *map(get_latest_reading, COUNTER_COLUMNS),
    )
    merged_cols = {"ts_stats_update": greatest("ts_stats_update", "_read_at")}
    for counter in COUNTER_COLUMNS:
        reading = col(f"_{counter}")
        merged_cols[counter] = when(
            is_newer_than_stored(reading["ts_stats_update"]), reading[counter]
        ).otherwise(col(counter))
    return (
        videos.join(latest, "video_id", "left")
        .withColumns(merged_cols)
        .select(*videos.columns)
    )
