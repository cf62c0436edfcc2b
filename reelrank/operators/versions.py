"""Version history of each video with validity intervals (SCD Type 2)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    isnull,
    lit,
    unix_micros,
)

from reelrank.operators.merging import is_deletion, is_valid_update
from reelrank.operators.ordering import forward_fill, latest_per_key, rank_within_group
from reelrank.sources.schemas import VIDEO_COLUMNS
from reelrank.sources.scratch import materialize

_EARLIEST_TIME_SENTINEL = 2**63 - 1


def video_versions(videos: DataFrame, updates: DataFrame) -> DataFrame:
    """Return stored rows and updates as video columns plus ``version``, ``update_id``, ``valid_from``, ``valid_to``.

    For each video and timestamp, only the highest ``update_id`` is kept. Null timestamps sort first. A deletion
    closes the previous interval and produces no row. Only ids and timestamps are sorted, in slices that split
    a heavily updated video to limit skew.
    """
    valid_updates = updates.filter(is_valid_update())
    snapshot = videos.select(
        "video_id", "ts_data_update", lit(None).cast("bigint").alias("update_id")
    )
    events = valid_updates.select(*snapshot.columns, "is_deleted").unionByName(
        snapshot, allowMissingColumns=True
    )
    events = latest_per_key(events, ["video_id", "ts_data_update"], ["update_id"])
    with_end_time = forward_fill(
        events, "video_id", [desc_nulls_last("ts_data_update")], "ts_data_update"
    )
    oldest_first_key = coalesce(
        -unix_micros("ts_data_update"), lit(_EARLIEST_TIME_SENTINEL)
    )
    upserts = with_end_time.filter(~is_deletion()).withColumn(
        "earliness", oldest_first_key
    )
    versioned = rank_within_group(upserts, "video_id", "earliness", [])
    intervals = materialize(
        versioned.selectExpr(
            "video_id", "update_id", "place AS version", "carried AS valid_to"
        )
    )

    from_snapshot = videos.join(intervals.filter(isnull("update_id")), "video_id")
    from_updates = valid_updates.dropDuplicates(["update_id"]).join(
        intervals.drop("video_id"), "update_id"
    )
    columns = [
        *VIDEO_COLUMNS,
        "version",
        "update_id",
        col("ts_data_update").alias("valid_from"),
        "valid_to",
    ]
    return from_snapshot.select(columns).unionByName(from_updates.select(columns))


def videos_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the video table at ``as_of``."""
    has_started = isnull("valid_from") | (col("valid_from") <= as_of)
    return versions.filter(
        has_started & (isnull("valid_to") | (col("valid_to") > as_of))
    ).select(*VIDEO_COLUMNS)
