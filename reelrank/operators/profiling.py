"""Profiling and data quality checks to run before an export. Each makes one pass over its table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    format_string,
    greatest,
    hll_union_agg,
    inline,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reelrank.functions.dates import utc_day
from reelrank.functions.parsing import duration_seconds
from reelrank.functions.ranking import is_untitled
from reelrank.functions.records import RAW_TEXT_FIELDS
from reelrank.functions.text import contains_any, format_thousands
from reelrank.operators.ranking import counters
from reelrank.operators.sketches import (
    distinct_sketch,
    sketch_merge_group,
    estimate_cardinality,
)

# Field widths of the table name and row count in the size report.
_NAME_WIDTH, _NUMBER_WIDTH = 15, 16
_MAX_INT = 2**31 - 1


def count_all(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count as ``total_rows``."""
    return df.agg(count("*").alias("total_rows"))


def count_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count the nulls in each of ``columns`` (default: all), returning ``column_name`` and ``null_rows``."""
    null_counts = (
        struct(
            lit(name).alias("column_name"),
            (count("*") - count(name)).alias("null_rows"),
        )
        for name in columns or df.columns
    )
    return df.agg(array(*null_counts).alias("counts")).select(inline("counts"))


def _aggregate_per_table(
    tables: Mapping[str, DataFrame], agg_expr: Column
) -> DataFrame:
    aggregates = (
        table.agg(lit(name).alias("table_name"), agg_expr)
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, aggregates)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's exact row count as a number, with thousands separators and as a report line."""
    counts = _aggregate_per_table(tables, count("*").alias("row_count"))
    report_line = format_string(
        f"  %-{_NAME_WIDTH}s %{_NUMBER_WIDTH}s", "table_name", "row_count_text"
    )
    return counts.withColumn(
        "row_count_text", format_thousands("row_count")
    ).withColumn("report_line", report_line)


def table_key_estimates(
    tables: Mapping[str, DataFrame], key: str = "video_id"
) -> DataFrame:
    """Estimate each table's distinct key count. Only HyperLogLog sketches are shuffled, never the keys."""
    sketch = distinct_sketch(key).alias("sketch")
    partial_sketches = {
        name: table.select(key, sketch_merge_group()).groupBy("_lane").agg(sketch)
        for name, table in tables.items()
    }
    estimates = _aggregate_per_table(
        partial_sketches,
        estimate_cardinality(hll_union_agg("sketch")).alias("keys_estimate"),
    )
    return estimates.withColumn("keys_text", format_thousands("keys_estimate"))


def quality_report(videos: DataFrame, as_of: date) -> DataFrame:
    """Report the count, share and an example of videos that would be ranked or written incorrectly, per rule."""
    views, likes, dislikes = counters()
    rules = {
        "untitled": is_untitled("video_title"),
        "undated": isnull("ts_video_published"),
        "future": utc_day("ts_video_published") > as_of,
        "null_counter": views.isNull() | likes.isNull() | dislikes.isNull(),
        "negative_counter": least(views, likes, dislikes) < 0,
        "oversized_counter": greatest(views, likes, dislikes) > _MAX_INT,
        "read_before_published": col("ts_stats_update") < col("ts_video_published"),
        "line_break": contains_any(RAW_TEXT_FIELDS, "\n", "\r"),
    }
    violations = videos.select(
        *(
            when(is_violated, col("video_id")).alias(rule)
            for rule, is_violated in rules.items()
        )
    )
    rule_summaries = (
        struct(
            lit(rule).alias("rule_name"),
            count(rule).alias("videos"),
            zeroifnull(try_divide(count(rule), count("*"))).alias("share"),
            F.min(rule).alias("first_video_id"),
        )
        for rule in rules
    )
    return violations.agg(array(*rule_summaries).alias("findings")).select(
        inline("findings")
    )


def repair_video_seconds(videos: DataFrame) -> DataFrame:
    """Return each video's ``length_seconds`` and repair ``status``, preferring the ISO duration to stored seconds."""
    parsed = col("_parsed")
    stored = col("video_seconds")
    status = (
        when(parsed.isNull(), "unreadable")
        .when(stored.isNull(), "filled")
        .when(parsed != stored, "corrected")
        .otherwise("ok")
    )
    return videos.withColumn("_parsed", duration_seconds(col("duration"))).select(
        "video_id",
        coalesce(parsed, stored).alias("length_seconds"),
        status.alias("status"),
    )
