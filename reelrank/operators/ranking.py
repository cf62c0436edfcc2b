"""Video ranking operators. All are projections, with no shuffles or Python UDFs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, zeroifnull

from reelrank.functions import ranking as formula
from reelrank.functions.dates import utc_day_start, today
from reelrank.functions.parsing import parse_date_clamped, parse_integer
from reelrank.sources.schemas import RANKING_COUNTER_COLUMNS


def counters() -> list[Column]:
    """Return the views, likes and dislikes columns, in scoring order."""
    return [col(name) for name in RANKING_COUNTER_COLUMNS]


def rankable_age(as_of: Column | date) -> Column:
    """Return a video's age in days, or null if it is untitled or undated and so cannot be scored."""
    return when(
        ~formula.is_untitled("video_title"),
        formula.age_in_days("ts_video_published", as_of),
    )


def video_score(age: Column, days_per_point: str = formula.DAYS_PER_POINT) -> Column:
    """Compute a video's score from its three counters and its :func:`rankable_age`."""
    return formula.score_fallback(
        formula.recency_score(age, days_per_point), *counters()
    ).cast("int")


def video_period_tags(age: Column) -> Column:
    """Return a video's period tags. If any counter is invalid, it gets the same tags as the oldest videos."""
    return formula.period_tags(
        when(isnotnull(formula.engagement_score(lit(0), *counters())), age)
    )


def with_score(videos: DataFrame, as_of: date, output_col: str = "score") -> DataFrame:
    """Add only the score column, for callers that do not need tags or shards."""
    return videos.withColumn(output_col, video_score(rankable_age(as_of)))


def rank_videos(
    videos: DataFrame, as_of: date | None = None, seed: int = 0
) -> DataFrame:
    """Add ``age_days``, ``score``, ``absolute_rank``, ``period_tags``, ``bucket`` and ``hashtags``.

    No rows are dropped. A video with a null or oversized counter keeps the partial score computed before
    that counter, but its absolute rank is 0. Untitled and undated videos score 0, and untitled ones all
    go to shard 0. ``as_of`` is the run day and defaults to today in UTC.
    """
    age = col("_age")
    full_score = col("_full_score")
    bucket = formula.rank_bucket(col("score"), "video_id", seed)
    return (
        videos.withColumn("_age", rankable_age(as_of or today()))
        .withColumn(
            "_full_score",
            formula.engagement_score(formula.recency_score(age), *counters()),
        )
        .withColumns(
            {
                "age_days": zeroifnull(age),
                "score": video_score(age),
                "absolute_rank": zeroifnull(full_score).cast("int"),
                "period_tags": formula.period_tags(when(full_score.isNotNull(), age)),
            }
        )
        .withColumn(
            "bucket", when(formula.is_untitled("video_title"), 0).otherwise(bucket)
        )
        .withColumn(
            "hashtags",
            formula.hashtags("bucket", "period_tags", "age_days", "absolute_rank"),
        )
        .drop("_age", "_full_score")
    )


def rank_text_fields(
    lines: DataFrame, as_of: date | None = None, seed: int = 0
) -> DataFrame:
    """Rank rows whose publish time and counters are strings. Unparseable values are treated as null."""
    parsed_cols = {name: parse_integer(col(name)) for name in RANKING_COUNTER_COLUMNS}
    parsed_cols["ts_video_published"] = utc_day_start(
        parse_date_clamped(col("ts_video_published"))
    )
    return rank_videos(lines.withColumns(parsed_cols), as_of, seed)


def fallback_causes(videos: DataFrame, as_of: date) -> DataFrame:
    """Return videos that cannot be fully scored, with the first ``cause`` and the fallback and lenient scores."""
    cause = when(formula.is_untitled("video_title"), "untitled").when(
        isnull("ts_video_published"), "date"
    )
    for name in RANKING_COUNTER_COLUMNS:
        cause = cause.when(
            isnull(formula.int32_counter_or_null(col(name))),
            name.removeprefix("stats_"),
        )
    recency = formula.recency_score(formula.age_in_days("ts_video_published", as_of))
    return videos.select(
        "video_id",
        cause.alias("cause"),
        video_score(rankable_age(as_of)).alias("score"),
        formula.lenient_score(recency, *counters()).alias("full_score"),
    ).filter(isnotnull("cause"))
