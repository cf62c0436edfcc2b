"""Serialize ranked videos to text records, and parse text records back into typed columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, split, when, zeroifnull

from reelrank.functions import records as layout
from reelrank.functions.dates import publish_date
from reelrank.functions.evaluation import with_pushdown_barrier
from reelrank.functions.parsing import parse_date_strict, parse_integer
from reelrank.functions.ranking import LAST_SHARD
from reelrank.functions.text import clean_tags, clean_text, strip_padding
from reelrank.operators.ranking import rank_videos
from reelrank.sources.schemas import VIDEOS_SCHEMA

# Placeholders for a null title, and for a null id, description or tag list.
MISSING_TITLE = "abc"
MISSING_TEXT = "null"

_RECORD_NUMBER_PATTERN = r"-?[0-9]{1,18}"


def export_fields(ranked: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the ten cleaned, null-filled record fields of each ranked video, followed by ``passthrough_cols``.

    Must run after ranking, which needs the original nulls rather than their placeholders.
    """
    placeholder = lit(MISSING_TEXT)
    return ranked.select(
        coalesce("video_id", placeholder).alias("video_id"),
        coalesce("video_title", lit(MISSING_TITLE)).alias("video_title"),
        coalesce(clean_text("video_text"), placeholder).alias("video_text"),
        coalesce(clean_tags("video_tags"), placeholder).alias("video_tags"),
        *(zeroifnull(name).alias(name) for name in layout.NUMBER_FIELDS),
        publish_date("ts_video_published").alias("ts_video_published"),
        "hashtags",
        *passthrough_cols,
    )


def render_records(ranked: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``video_id``, ``bucket`` and ``record`` for each ranked video, followed by ``passthrough_cols``."""
    fields = export_fields(ranked, "bucket", *passthrough_cols)
    return fields.select(
        "video_id", "bucket", layout.render_record().alias("record"), *passthrough_cols
    )


def build_video_records(
    videos: DataFrame, as_of: date | None = None, seed: int = 0
) -> DataFrame:
    """Rank the videos and render exactly one record per input row."""
    return render_records(rank_videos(videos, as_of, seed))


def route_records(records: DataFrame, text_col: str = "record_text") -> DataFrame:
    """Add the ``bucket`` parsed from each record and ``in_range``, which flags buckets within the shard range."""
    routed = records.withColumn("bucket", layout.route_record(text_col))
    return routed.withColumn("in_range", col("bucket") <= LAST_SHARD)


def parse_records(records: DataFrame, text_col: str = "record_text") -> DataFrame:
    """Parse unvalidated records, adding a ``well_formed`` flag and the ten typed fields.

    Padding and CRLF line endings are tolerated. All fields of a malformed record are null; in a
    well-formed record, only unparseable numbers and dates are null.
    """
    with_lines = records.withColumn(
        "_lines", with_pushdown_barrier(split(strip_padding(text_col), r"\r?\n"))
    )
    validated = with_lines.withColumn(
        "well_formed", with_pushdown_barrier(layout.is_well_formed("_lines"))
    )

    def parse_field(name: str) -> Column:
        value = layout.extract_field_value("_lines", name)
        if name in layout.NUMBER_FIELDS:
            return parse_integer(value, pattern=_RECORD_NUMBER_PATTERN)
        return parse_date_strict(value) if name == "ts_video_published" else value

    fields = {
        name: when(col("well_formed"), parse_field(name))
        for name in layout.RECORD_FIELDS
    }
    return validated.withColumns(fields).drop("_lines")


def parse_as_indexer(published: DataFrame) -> DataFrame:
    """Parse published records the way the indexer does: by line position, without trimming.

    ``in_own_shard`` flags whether the shard in the record's tag line matches the file it was read from.
    """
    fields = {
        name: layout.extract_field_value("_lines", name)
        for name in layout.RECORD_FIELDS
        if name != "hashtags"
    }
    for name in layout.NUMBER_FIELDS:
        fields[name] = fields[name].try_cast(VIDEOS_SCHEMA[name].dataType)
    expected_prefix = concat(lit("xrank"), "bucket", lit(" "))
    in_own_shard = coalesce(
        layout.extract_field_value("_lines", "hashtags").startswith(expected_prefix),
        lit(False),
    )
    return published.withColumn("_lines", split("record", "\n")).select(
        *(value.alias(name) for name, value in fields.items()),
        layout.rank_tags("record").alias("rank_tags"),
        "bucket",
        in_own_shard.alias("in_own_shard"),
    )
