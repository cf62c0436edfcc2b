"""Ranking expressions: scoring by age and engagement, search tags and shard assignment."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    datediff,
    lit,
    md5,
    rtrim,
    split,
    substring,
    when,
    zeroifnull,
)

from reelrank.functions.dates import utc_day

# Scoring weights: a new video starts at 200, and each amount below changes the score by one point.
NEW_VIDEO_SCORE = 200
DAYS_PER_POINT = "3"
VIEWS_PER_POINT = 1000
LIKES_PER_POINT = 200
DISLIKES_PER_POINT = 100

# Shards 0-200: scores 10-199 map directly to a shard; the rest are hashed across the ten shards at either end.
SHARD_COUNT = 201
LOWEST_DIRECT_SCORE = 10
HIGHEST_DIRECT_SCORE = 199
SCATTER_WIDTH = 10
LAST_SHARD = SHARD_COUNT - 1
BOTTOM_TIER = 0
TOP_TIER = SHARD_COUNT - SCATTER_WIDTH

# Search filter tags, each paired with its maximum age in days (inclusive).
# A video gets the first matching band and every matching freshness tag.
AGE_BANDS = ((365, "up1year up3years"), (730, "up2years up3years"), (1095, "up3years"))
OLDEST_BAND = "over3years"
FRESHNESS_TAGS = ((30, "up1month"), (14, "up2weeks"), (7, "up1week"))


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def is_untitled(title: Column | str) -> Column:
    """Check whether a title is null or empty. Whitespace-only titles count as non-empty."""
    return coalesce(title, lit("")) == ""


def age_in_days(published_at: Column | str, as_of: Column | date) -> Column:
    """Return the UTC calendar days from publication to ``as_of``; negative for a future publication."""
    return datediff(lit(as_of), utc_day(published_at))


def age_band(age: Column) -> Column:
    """Return the year-level search tags for an age in days."""
    return coalesce(
        *(when(age <= max_age, band) for max_age, band in AGE_BANDS), lit(OLDEST_BAND)
    )


def freshness_tags(age: Column) -> Column:
    """Return the month- and week-level search tags for an age, or an empty string if none apply."""
    return concat_ws(
        " ", *(when(age <= max_age, tag) for max_age, tag in FRESHNESS_TAGS)
    )


def period_tags(age: Column) -> Column:
    """Return all search tags for an age, separated by spaces. A null age maps to the oldest band."""
    return rtrim(concat_ws(" ", age_band(age), freshness_tags(age)))


def has_period_tag(tags: Column | str, tag: Column | str) -> Column:
    """Check whether ``tag`` exactly matches one of the space-separated ``tags``."""
    return array_contains(split(tags, " "), tag)


def recency_score(age: Column, days_per_point: str = DAYS_PER_POINT) -> Column:
    """Compute the score after linear age decay, with no lower bound.

    ``days_per_point`` is a decimal string applied as an exact fraction, so floating-point error
    cannot push a quotient just below an integer.
    """
    decay_interval = Fraction(days_per_point)
    return NEW_VIDEO_SCORE - truncating_divide(
        age.cast("long") * decay_interval.denominator, decay_interval.numerator
    )


def int32_counter_or_null(counter: Column) -> Column:
    """Cast a counter to a signed 32-bit integer, returning null on overflow."""
    return counter.try_cast("int")


def _counter_points(
    views: Column, likes: Column, dislikes: Column
) -> tuple[Column, Column, Column]:
    return (
        truncating_divide(int32_counter_or_null(views), VIEWS_PER_POINT),
        truncating_divide(int32_counter_or_null(likes), LIKES_PER_POINT),
        -truncating_divide(int32_counter_or_null(dislikes), DISLIKES_PER_POINT),
    )


def engagement_score(
    recency: Column, views: Column, likes: Column, dislikes: Column
) -> Column:
    """Compute the full score; null if any input is null or any counter overflows int32."""
    return sum(_counter_points(views, likes, dislikes), recency)


def engagement_points(views: Column, likes: Column, dislikes: Column) -> Column:
    """Sum the points for views, likes and dislikes in order, stopping at the first null or overflowing counter."""
    points = lit(0)
    for term in reversed(_counter_points(views, likes, dislikes)):
        points = coalesce(term + points, lit(0))
    return points


def score_fallback(
    recency: Column, views: Column, likes: Column, dislikes: Column
) -> Column:
    """Compute the score up to the first invalid counter, or 0 if ``recency`` is null. Never returns null."""
    return coalesce(recency + engagement_points(views, likes, dislikes), lit(0))


def lenient_score(
    recency: Column, views: Column, likes: Column, dislikes: Column
) -> Column:
    """Compute the score, treating null counters as 0 and allowing values outside the int32 range."""
    return (
        recency
        + truncating_divide(zeroifnull(views), VIEWS_PER_POINT)
        + truncating_divide(zeroifnull(likes), LIKES_PER_POINT)
        - truncating_divide(zeroifnull(dislikes), DISLIKES_PER_POINT)
    )


def rank_bucket(score: Column, key: Column | str, seed: int = 0) -> Column:
    """Map a score to its shard number.

    Out-of-range scores are distributed by a hash of ``seed`` and ``key``. Unlike a random salt, the hash
    keeps shard assignment deterministic across task retries, partitionings and exports.
    """
    digest = md5(concat(lit(f"{seed}:"), coalesce(key, lit(""))))
    # Mark as non-nullable; otherwise a join on the shard would recompute the whole ranking in a null check.
    shard_offset = zeroifnull(
        conv(substring(digest, 1, 8), 16, 10).cast("long") % SCATTER_WIDTH
    )
    return (
        when(score < LOWEST_DIRECT_SCORE, BOTTOM_TIER + shard_offset)
        .when(score > HIGHEST_DIRECT_SCORE, TOP_TIER + shard_offset)
        .otherwise(score)
        .cast("int")
    )


def rank_tier(rank: Column) -> Column:
    """Map a score or shard number to a seed-independent tier by collapsing the hashed range at each end."""
    return (
        when(rank < LOWEST_DIRECT_SCORE, BOTTOM_TIER)
        .when(rank > TOP_TIER, TOP_TIER)
        .otherwise(rank)
    )


def hashtags(
    bucket: Column | str, tags: Column | str, age: Column | str, rank: Column | str
) -> Column:
    """Build the tag line that the indexer converts to filter terms."""
    return concat(
        lit("xrank"), bucket, lit(" "), tags, lit(" days"), age, lit(" absolute"), rank
    )
