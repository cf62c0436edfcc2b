"""Audit exported records. Records from previous exports have ``record_id``, ``run_day`` and ``record_text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.functions.ranking import LAST_SHARD
from reelrank.functions.records import TAG_LINE_PREFIX, route_record
from reelrank.functions.text import strip_padding
from reelrank.operators.ordering import latest_per_key
from reelrank.operators.records import (
    MISSING_TEXT,
    MISSING_TITLE,
    parse_records,
    route_records,
)
from reelrank.sources.schemas import RANKING_COUNTER_COLUMNS


def _tag_line_bucket() -> Column:
    return route_record(concat(lit(TAG_LINE_PREFIX), "hashtags"))


def _invalid_reason() -> Column:
    """Return the reason a parsed record is invalid, or null if it is valid."""
    is_missing_id = col("video_id").isin("", MISSING_TEXT)
    return when(~col("well_formed"), "malformed").when(is_missing_id, "no_id")


def audit_runs(records: DataFrame, videos: DataFrame) -> DataFrame:
    """Count malformed, out-of-range, misrouted, duplicate and orphaned records per ``run_day``.

    Records are aggregated per video before the join to the video table, so duplicates cause no skew.
    """
    well_formed = col("well_formed")
    per_video = (
        parse_records(route_records(records))
        .groupBy("run_day", "video_id")
        .agg(
            count("*").alias("records"),
            count_if(well_formed).alias("sound"),
            count_if(~col("in_range")).alias("out_of_range"),
            count_if(well_formed & (col("bucket") != _tag_line_bucket())).alias(
                "misrouted"
            ),
        )
    )
    joined = per_video.join(
        videos.select("video_id", lit(True).alias("known")), "video_id", "left"
    )
    well_formed_count = col("sound")
    return joined.groupBy("run_day").agg(
        F.sum("records").alias("records"),
        F.sum(col("records") - well_formed_count).alias("malformed"),
        F.sum("out_of_range").alias("out_of_range"),
        F.sum("misrouted").alias("misrouted"),
        F.sum(greatest(well_formed_count - 1, lit(0))).alias("doubled"),
        F.sum(when(isnull("known"), well_formed_count).otherwise(0)).alias("orphans"),
    )


def _latest_per_video(records: DataFrame, *columns: Column | str) -> DataFrame:
    valid_records = parse_records(records).filter(_invalid_reason().isNull())
    projected = valid_records.select("video_id", "record_id", "run_day", *columns)
    return latest_per_key(
        projected, ["video_id"], ["run_day", "record_id"], count("*").alias("copies")
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest valid ``record`` for each video, with its ``bucket`` and the number of ``copies``.

    The shard is derived from the parsed tag line, regardless of the title, and falls back to 0 if out of range.
    """
    tag_bucket = _tag_line_bucket()
    bucket = when(tag_bucket <= LAST_SHARD, tag_bucket).otherwise(0)
    return _latest_per_video(
        records, bucket.alias("bucket"), strip_padding("record_text").alias("record")
    )


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that :func:`get_latest_records` rejects as invalid, unchanged, with a ``reason`` column."""
    validated = parse_records(records).select(
        *records.columns, _invalid_reason().alias("reason")
    )
    return validated.filter(isnotnull("reason"))


def reconcile(videos: DataFrame, records: DataFrame) -> DataFrame:
    """Compare each video's latest record with the video table and return the ``action`` that syncs the index."""
    latest_records = _latest_per_video(
        records, struct("video_title", *RANKING_COUNTER_COLUMNS).alias("exported")
    )
    desired_state = struct(
        coalesce("video_title", lit(MISSING_TITLE)).alias("video_title"),
        *(zeroifnull(name).alias(name) for name in RANKING_COUNTER_COLUMNS),
    )
    action = (
        when(isnull("record_id"), "add")
        .when(isnull("wanted"), "delete")
        .when(col("exported") == col("wanted"), "keep")
        .otherwise("replace")
    )
    joined = videos.select("video_id", desired_state.alias("wanted")).join(
        latest_records, "video_id", "full"
    )
    return joined.select("video_id", "record_id", action.alias("action"))


def compare_shards(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the ``expected`` and ``found`` record counts per ``bucket``, and whether it is ``intact``.

    Each side is aggregated to a count and an order-independent checksum (the sum of record hashes).
    Individual records are never shuffled or joined, so the check costs one scan of each side.
    """

    def compute_checksums(records: DataFrame, side: str) -> DataFrame:
        checksum = F.sum(xxhash64("record").cast("decimal(28,0)"))
        return records.groupBy("bucket").agg(
            count("*").alias(side), checksum.alias(f"{side}_sum")
        )

    joined = (
        compute_checksums(expected, "expected")
        .join(compute_checksums(actual, "found"), "bucket", "full")
        .fillna(0)
    )
    is_intact = (col("expected") == col("found")) & (
        col("expected_sum") == col("found_sum")
    )
    return joined.select("bucket", "expected", "found", is_intact.alias("intact"))
