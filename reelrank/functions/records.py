"""Render and parse the indexer's text record format of ten ``name=value`` lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    get,
    instr,
    lit,
    octet_length,
    regexp_extract,
    substr,
    substring,
    substring_index,
)

# Record format: the ordered field names and the terminator written after each record in a shard.
RECORD_FIELDS = (
    "video_id",
    "video_title",
    "video_text",
    "video_tags",
    "stats_likes",
    "stats_dislikes",
    "stats_views",
    "video_seconds",
    "ts_video_published",
    "hashtags",
)
RECORD_END = "\n\n"

NUMBER_FIELDS = ("stats_likes", "stats_dislikes", "stats_views", "video_seconds")
# These fields are written unescaped, so they can corrupt a record or inject lines into it.
RAW_TEXT_FIELDS = ("video_id", "video_title", "video_tags")

# Match three words of a tag line; the first holds the shard number after a five-character prefix.
TAG_LINE_PREFIX = "hashtags="
_TAG_LINE_PATTERN = TAG_LINE_PREFIX + r"(\w+) \w+ \w+"


def render_record() -> Column:
    """Serialize a row as a text record. All ten fields must be present and non-null."""
    parts = []
    for index, name in enumerate(RECORD_FIELDS):
        parts += [lit(f"\n{name}=" if index else f"{name}="), col(name).cast("string")]
    return concat(*parts)


def route_record(record: Column | str) -> Column:
    """Extract the shard number from a record's first tag line, defaulting to 0.

    The result can exceed the last shard, and a title matching the tag line pattern overrides the real
    tag line. Exports therefore route on the typed bucket column; use this for text-only records.
    """
    rank_token = regexp_extract(record, _TAG_LINE_PATTERN, 1)
    return coalesce(substr(rank_token, lit(len("xrank") + 1)).try_cast("int"), lit(0))


def extract_field_value(lines: Column | str, name: str) -> Column:
    """Extract a field's untrimmed value from the lines of a well-formed record."""
    return substr(get(lines, RECORD_FIELDS.index(name)), lit(len(name) + 2))


def is_well_formed(lines: Column | str) -> Column:
    """Check whether ``lines`` contains exactly the ten record fields, in order."""
    is_valid = array_size(lines) == len(RECORD_FIELDS)
    for index, name in enumerate(RECORD_FIELDS):
        is_valid = is_valid & get(lines, index).startswith(f"{name}=")
    return coalesce(is_valid, lit(False))


def extract_video_id(record: Column | str) -> Column:
    """Extract the video ID from a record's first line."""
    return substr(substring_index(record, "\n", 1), lit(len("video_id=") + 1))


def extract_last_line(record: Column | str) -> Column:
    return substring_index(record, "\n", -1)


def extract_record_body(record: str) -> Column:
    """Strip a record's tag line, leaving the part that is independent of the run date."""
    body_size = octet_length(record) - octet_length(extract_last_line(record)) - 1
    return substring(col(record).cast("binary"), 1, body_size).cast("string")


def rank_tags(record: Column | str) -> Column:
    """Extract the tags after the last line's first space, which are independent of shard hashing."""
    tag_line = extract_last_line(record)
    return substr(tag_line, instr(tag_line, " ") + 1)


def extract_record_age(record: Column | str) -> Column:
    """Extract the age in days from a record's tag line."""
    return regexp_extract(extract_last_line(record), r" days(-?[0-9]+)", 1).try_cast(
        "bigint"
    )


def record_bytes(record: Column | str) -> Column:
    """Return a record's UTF-8 size in bytes."""
    return octet_length(record).cast("bigint")


def record_size_bytes(record: Column | str) -> Column:
    """Return the number of bytes a record occupies in a shard, including its terminator."""
    return record_bytes(record) + len(RECORD_END)
