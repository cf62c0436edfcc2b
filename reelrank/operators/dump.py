"""Parsing and validation of a delimited dump whose fields are all strings."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from reelrank.functions.evaluation import with_pushdown_barrier
from reelrank.functions.parsing import parse_date_prefix, parse_integer
from reelrank.functions.records import NUMBER_FIELDS
from reelrank.sources.schemas import VIDEOS_SCHEMA

LOADED = "loaded"


def validate_dump(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` and a ``typed`` struct of its parsed date and numeric fields.

    The status is the first match among ``bad_id``, ``bad_date``, ``bad_number``, ``superseded`` (a later
    valid line has the same video id) and ``loaded``. Empty dates and numbers are valid and become null.
    """
    parsed_fields = struct(
        parse_date_prefix(col("ts_video_published")).alias("published_day"),
        *(
            parse_integer(col(name), VIDEOS_SCHEMA[name].dataType.simpleString()).alias(
                name
            )
            for name in NUMBER_FIELDS
        ),
    )

    def is_non_empty(raw_col: str) -> Column:
        return coalesce(raw_col, lit("")) != ""

    def is_unparseable(raw_col: str, typed_field: str) -> Column:
        return is_non_empty(raw_col) & col("typed")[typed_field].isNull()

    validation_error = (
        when(~is_non_empty("video_id"), "bad_id")
        .when(is_unparseable("ts_video_published", "published_day"), "bad_date")
        .when(
            reduce(
                operator.or_, (is_unparseable(name, name) for name in NUMBER_FIELDS)
            ),
            "bad_number",
        )
    )
    validated = lines.withColumn(
        "typed", with_pushdown_barrier(parsed_fields)
    ).withColumn("_fault", validation_error)
    valid_lines = validated.filter(isnull("_fault"))
    latest_lines = valid_lines.groupBy("video_id").agg(
        F.max("line_id").alias("line_id")
    )
    # Join on line_id, which is unique, rather than on video_id, which may be skewed.
    flagged = validated.join(
        latest_lines.select("line_id", lit(LOADED).alias("_won")), "line_id", "left"
    )
    status = coalesce("_fault", "_won", lit("superseded"))
    return flagged.select(*lines.columns, status.alias("status"), "typed")
