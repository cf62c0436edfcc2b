"""Schema definitions and validation for the catalogue and its feeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TEXT = StringType()
_FLAG = BooleanType()
_LONG = LongType()
_INT = IntegerType()
_TIME = TimestampType()


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# The columns of the video table, in the order in which the catalogue stores them.
VIDEOS_SCHEMA = StructType(
    _fields(
        video_id=_TEXT,
        caption=_TEXT,
        channel_id=_TEXT,
        channel_text=_TEXT,
        channel_title=_TEXT,
        definition=_TEXT,
        dimension=_TEXT,
        duration=_TEXT,
        etag=_TEXT,
        kind=_TEXT,
        projection=_TEXT,
        safe_alcohol=_FLAG,
        safe_blocked=_TEXT,
        safe_game_rating=_TEXT,
        safe_rating=_TEXT,
        safe_restricted=_FLAG,
        stats_comments=_LONG,
        stats_dislikes=_LONG,
        stats_favorite=_LONG,
        stats_likes=_LONG,
        stats_views=_LONG,
        topics=_TEXT,
        topics_relevant=_TEXT,
        ts_data_update=_TIME,
        ts_stats_update=_TIME,
        ts_video_published=_TIME,
        video_category_id=_TEXT,
        video_language=_TEXT,
        video_license=_FLAG,
        video_seconds=_INT,
        video_tags=_TEXT,
        video_text=_TEXT,
        video_title=_TEXT,
    )
)

VIDEO_COLUMNS = tuple(VIDEOS_SCHEMA.names)
COUNTER_COLUMNS = (
    "stats_comments",
    "stats_dislikes",
    "stats_favorite",
    "stats_likes",
    "stats_views",
)
RANKING_COUNTER_COLUMNS = ("stats_views", "stats_likes", "stats_dislikes")
EXPORT_COLUMNS = (
    "video_id",
    "video_title",
    "video_text",
    "video_tags",
    "stats_likes",
    "stats_dislikes",
    "stats_views",
    "video_seconds",
    "ts_video_published",
)

VIDEO_UPDATES_SCHEMA = StructType(
    _fields(update_id=_LONG, ts_received=_TIME, is_deleted=_FLAG) + VIDEOS_SCHEMA.fields
)
VIDEO_STATS_SCHEMA = StructType(
    _fields(reading_id=_LONG, ts_received=_TIME, video_id=_TEXT, ts_stats_update=_TIME)
    + [VIDEOS_SCHEMA[name] for name in COUNTER_COLUMNS]
)

# Source types that can be cast losslessly to each declared type.
_COMPATIBLE_TYPES = {
    _LONG: (_INT, ShortType(), ByteType()),
    _INT: (ShortType(), ByteType()),
    _TIME: (TimestampNTZType(),),
}


class SchemaError(ValueError):
    """Raised when required source columns are missing or have incompatible types."""


def enforce_schema(
    videos: DataFrame, columns: Iterable[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Select and cast video columns to their declared types, or raise an error listing all invalid columns.

    Timestamps without a time zone are interpreted as UTC.
    """
    actual_types = {field.name: field.dataType for field in videos.schema}
    selected, errors = [], []
    for name in columns:
        expected_type = VIDEOS_SCHEMA[name].dataType
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name] == expected_type:
            selected.append(name)
        elif actual_types[name] in _COMPATIBLE_TYPES.get(expected_type, ()):
            value = (
                concat(col(name).cast("string"), lit("Z"))
                if expected_type == _TIME
                else col(name)
            )
            selected.append(value.cast(expected_type).alias(name))
        else:
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError("unusable video table: " + "; ".join(errors))
    return videos.select(*selected)
