"""Select the videos to include in a preview or an export."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from reelrank.functions.records import RAW_TEXT_FIELDS, TAG_LINE_PREFIX
from reelrank.functions.text import contains_any, contains_region

VIEW_NAME = "video"
EXPORTED = "exported"
SAFETY_COLUMNS = ("safe_restricted", "safe_alcohol", "safe_blocked")

# Finding the last id first lets the scan of the wide columns skip all but a few row groups.
_LAST_ID_SQL = f"""
    SELECT max(video_id)
    FROM (SELECT video_id FROM {VIEW_NAME} WHERE video_title IS NOT NULL ORDER BY video_id LIMIT :n)
"""
# Preview columns: id and title, then the descriptive columns in table order.
_PREVIEW_SQL = f"""
    SELECT video_id, video_title,
           channel_id, channel_text, channel_title, duration,
           stats_comments, stats_dislikes, stats_favorite, stats_likes, stats_views,
           topics, topics_relevant, ts_video_published,
           video_category_id, video_language, video_seconds, video_tags, video_text
    FROM {VIEW_NAME}
    WHERE video_title IS NOT NULL AND (video_id IS NULL OR video_id <= ({_LAST_ID_SQL}))
    ORDER BY video_id
    LIMIT :n
"""


def filter_titled(videos: DataFrame) -> DataFrame:
    """Drop videos with a null title. Empty titles are kept, although ranking treats them as missing."""
    return videos.filter(isnotnull("video_title"))


def query_videos(videos: DataFrame, statement: str, **parameters: object) -> DataFrame:
    """Register ``videos`` as the temp view ``video`` and run a SQL statement."""
    videos.createOrReplaceTempView(VIEW_NAME)
    return videos.sparkSession.sql(statement, args=parameters)


def preview_sql(videos: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` titled videos with the smallest ids, so that the preview is deterministic."""
    return query_videos(videos, _PREVIEW_SQL, n=n)


def export_status() -> Column:
    """Return ``exported``, or the reason the indexer could not split or route the video's record."""
    return (
        when(contains_any(RAW_TEXT_FIELDS, "\n", "\r"), "line_break")
        .when(contains_any(RAW_TEXT_FIELDS, TAG_LINE_PREFIX), "routing_text")
        .otherwise(EXPORTED)
    )


class ExportFilter(NamedTuple):
    """Inclusion criteria for an export, stored with it and applied by every later job that adds videos.

    Setting ``region`` excludes videos that are age-restricted, show alcohol or are blocked in that region.
    ``safe_records`` excludes videos whose record the indexer could not split or route.
    """

    region: str | None = None
    safe_records: bool = False

    @classmethod
    def stored_in(cls, settings: Mapping[str, Any]) -> ExportFilter:
        return cls(**{name: settings[name] for name in cls._fields if name in settings})

    def admits(self) -> Column:
        passes_record_check = (
            export_status() == EXPORTED if self.safe_records else lit(True)
        )
        if self.region is None:
            return passes_record_check
        is_flagged = col("safe_restricted").eqNullSafe(True) | col(
            "safe_alcohol"
        ).eqNullSafe(True)
        return (
            passes_record_check
            & ~is_flagged
            & ~contains_region("safe_blocked", self.region)
        )
