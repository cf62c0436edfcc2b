"""Aggregations for browsing on the search page: top videos, facet counts and tag popularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    lower,
    row_number,
    split,
    struct,
    substring_index,
)

from reelrank.functions.ranking import has_period_tag, is_untitled
from reelrank.functions.text import list_entries
from reelrank.operators.ordering import top_k_per_group

_FACET_LEVEL_SCHEMA = "struct<facet: string, category: string, lang: string>"


def _explode_period_tags() -> Column:
    return explode(split("period_tags", " ")).alias("period_tag")


def top_videos_per_period(ranked: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` videos by absolute rank for each period tag, excluding untitled videos."""
    order = [desc("absolute_rank"), "video_id"]
    titled_videos = ranked.filter(~is_untitled("video_title"))
    projected = titled_videos.select(
        "period_tags", "video_id", "video_title", "absolute_rank"
    )
    # A period's top k are always among the top k per tag combination, so only those rows need exploding.
    candidates = top_k_per_group(projected, ["period_tags"], order, k).drop("place")
    period_rank = row_number().over(Window.partitionBy("period_tag").orderBy(*order))
    ranked_by_period = candidates.select("*", _explode_period_tags()).withColumn(
        "place", period_rank
    )
    return ranked_by_period.filter(col("place") <= k).select(
        "period_tag", "place", *projected.columns[1:]
    )


def facet_counts(ranked: DataFrame) -> DataFrame:
    """Compute video count, channel count and mean score per period tag, overall and by category and language.

    Videos are pre-aggregated to one row per channel and combination of facet values. This smaller result
    is repartitioned by channel before it is exploded by period tag and facet level, so the exact distinct
    channel count does not require shuffling the exploded rows.
    """
    blank = lit("")
    per_channel = ranked.groupBy(
        "channel_id",
        "period_tags",
        coalesce("video_category_id", blank).alias("own_category"),
        coalesce(lower(substring_index("video_language", "-", 1)), blank).alias(
            "own_lang"
        ),
    ).agg(count("*").alias("videos"), F.sum("score").alias("scores"))

    category = col("own_category")
    lang = col("own_lang")
    levels = {
        "period": (blank, blank),
        "period_category": (category, blank),
        "period_language": (blank, lang),
        "period_category_language": (category, lang),
    }
    exploded_levels = inline(
        array(
            *(
                struct(lit(facet), *values).cast(_FACET_LEVEL_SCHEMA)
                for facet, values in levels.items()
            )
        )
    )
    group_keys = ("facet", "period_tag", "category", "lang")
    return (
        per_channel.repartition("channel_id")
        .select("*", _explode_period_tags(), exploded_levels)
        .groupBy(*group_keys, "channel_id")
        .agg(F.sum("videos").alias("videos"), F.sum("scores").alias("scores"))
        .groupBy(*group_keys)
        .agg(
            F.sum("videos").alias("videos"),
            count("channel_id").alias("channels"),
            (F.sum("scores") / F.sum("videos")).alias("mean_score"),
        )
    )


def tag_popularity(ranked: DataFrame) -> DataFrame:
    """Compute video count, distinct channel count, recent video count and mean score per tag."""
    projected = ranked.select(
        "video_tags",
        "channel_id",
        "score",
        has_period_tag("period_tags", "up1month").alias("fresh"),
    )
    per_channel = (
        projected.withColumn("tag", explode(list_entries("video_tags")))
        .groupBy("tag", "channel_id")
        .agg(
            count("*").alias("videos"),
            count_if("fresh").alias("fresh"),
            F.sum("score").alias("scores"),
        )
    )
    return per_channel.groupBy("tag").agg(
        F.sum("videos").alias("videos"),
        count("channel_id").alias("channels"),
        F.sum("fresh").alias("fresh_videos"),
        (F.sum("scores") / F.sum("videos")).alias("mean_score"),
    )
