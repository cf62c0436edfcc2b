"""Time series operations on counter readings: daily gains, historical scores, stale ranks and as-of joins."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from reelrank.functions.dates import (
    MICROS_PER_DAY,
    utc_day_start,
    micros_between,
    utc_day,
    utc_minute,
)
from reelrank.functions.ranking import is_untitled, rank_tier
from reelrank.operators.ordering import (
    forward_fill,
    latest_per_key,
    add_global_row_number,
)
from reelrank.operators.ranking import rankable_age, video_score
from reelrank.sources.schemas import RANKING_COUNTER_COLUMNS

READING_ORDER = ("ts_stats_update", "reading_id")


def is_valid_view_reading() -> Column:
    """Check that a reading has a video id, a timestamp and a non-negative view count."""
    return (
        isnotnull("video_id") & isnotnull("ts_stats_update") & (col("stats_views") >= 0)
    )


def daily_view_gains(readings: DataFrame) -> DataFrame:
    """Compute closing views, the gain since the previous polled day and the number of ``drops``, per video and day.

    Readings are pre-aggregated per video and minute, which spreads a heavily polled video across tasks
    and caps it at 1,440 rows a day. The per-video window then only compares values at minute boundaries.
    """
    video_window = Window.partitionBy("video_id").orderBy("minute")
    lag_cols = {
        "day_before": lag("stats_day").over(video_window),
        "closing_before": lag("closing").over(video_window),
    }
    minute_stats = (
        _views_per_minute(readings)
        .withColumn("stats_day", utc_day("minute"))
        .withColumns(lag_cols)
    )
    is_new_day = col("day_before") < col("stats_day")
    closing_views = max_by("closing", "minute")
    return minute_stats.groupBy("video_id", "stats_day").agg(
        F.sum("readings").alias("readings"),
        closing_views.alias("closing_views"),
        (closing_views - F.max(when(is_new_day, col("closing_before")))).alias("gain"),
        F.max(when(is_new_day, datediff("stats_day", "day_before"))).alias("gap_days"),
        (F.sum("drops") + count_if(col("opening") < col("closing_before"))).alias(
            "drops"
        ),
    )


def _views_per_minute(readings: DataFrame) -> DataFrame:
    """Compute ``opening`` and ``closing`` views and count ``readings`` and view ``drops``, per video and ``minute``."""
    views = col("stats_views")
    reading = struct(*READING_ORDER, "stats_views")
    valid_readings = readings.filter(is_valid_view_reading()).select(
        "video_id", utc_minute("ts_stats_update").alias("minute"), *READING_ORDER, views
    )
    minute_window = Window.partitionBy("video_id", "minute").orderBy(
        *READING_ORDER, views
    )
    lag_lead_cols = {
        "previous": lag(reading).over(minute_window),
        "next_views": lead(views).over(minute_window),
    }
    return (
        valid_readings.withColumns(lag_lead_cols)
        .groupBy("video_id", "minute")
        .agg(
            # Duplicates are adjacent after sorting, so skip any reading equal to the previous one.
            count_if(~reading.eqNullSafe(col("previous"))).alias("readings"),
            F.max(when(isnull("previous"), views)).alias("opening"),
            F.max(when(isnull("next_views"), views)).alias("closing"),
            count_if(views < col("previous.stats_views")).alias("drops"),
        )
    )


def past_scores(
    videos: DataFrame, readings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute each video's ``score`` for each ``run_day`` from the latest reading before that day began.

    Readings are first deduplicated to one per video and run day, so no video has more rows than there
    are days. Each reading is then forward-filled until the next one.
    """
    eligible_readings = readings.filter(
        isnotnull("video_id") & (col("ts_stats_update") < utc_day_start(last_day))
    )
    valid_from = greatest(date_add(utc_day("ts_stats_update"), 1), lit(first_day))
    with_valid_from = eligible_readings.select(
        "video_id",
        valid_from.alias("known_from"),
        *READING_ORDER,
        *RANKING_COUNTER_COLUMNS,
    )
    daily_readings = latest_per_key(
        with_valid_from, ["video_id", "known_from"], READING_ORDER
    )
    next_valid_from = lead("known_from").over(
        Window.partitionBy("video_id").orderBy("known_from")
    )
    days_valid = datediff(
        coalesce(next_valid_from, lit(last_day + timedelta(1))), "known_from"
    )
    return (
        daily_readings.withColumn("days_valid", days_valid)
        .join(_rankable_publish_days(videos), "video_id")
        .withColumn("days_later", explode(sequence(lit(0), col("days_valid") - 1)))
        .withColumn("run_day", date_add("known_from", col("days_later")))
        .select(
            "video_id",
            video_score(datediff("run_day", "published_day")).alias("score"),
            "run_day",
        )
    )


def _rankable_publish_days(videos: DataFrame) -> DataFrame:
    """Return each video's ``published_day`` (null if untitled), its only scoring input besides the counters."""
    published_day = when(~is_untitled("video_title"), utc_day("ts_video_published"))
    return videos.select("video_id", published_day.alias("published_day"))


def tier_transitions(score_history: DataFrame) -> DataFrame:
    """Aggregate :func:`past_scores` by run day and tier: video count, score sum and how many ``entered`` the tier."""
    tiered = score_history.withColumn("tier", rank_tier(col("score")))
    video_window = Window.partitionBy("video_id").orderBy("run_day")
    is_consecutive_day = datediff("run_day", lag("run_day").over(video_window)) == 1
    tier_unchanged = (
        is_consecutive_day & (lag("tier").over(video_window) == col("tier"))
    ).eqNullSafe(True)
    return (
        tiered.withColumn("stayed", tier_unchanged)
        .groupBy("run_day", "tier")
        .agg(
            count("*").alias("videos"),
            F.sum("score").alias("score_sum"),
            count_if(~col("stayed")).alias("entered"),
        )
    )


def stale_rank_queue(
    videos: DataFrame, readings: DataFrame, as_of: date, max_age_days: int = 7
) -> DataFrame:
    """Return titled videos not polled within ``max_age_days``, with their ``place`` by descending score."""
    last_polled = readings.groupBy("video_id").agg(
        F.max("ts_stats_update").alias("polled_at")
    )
    titled = videos.filter(~is_untitled("video_title")).select(
        "video_id", "ts_stats_update", video_score(rankable_age(as_of)).alias("score")
    )
    with_last_read = titled.join(last_polled, "video_id", "left").select(
        "video_id", greatest("ts_stats_update", "polled_at").alias("last_read"), "score"
    )
    exceeds_max_age = col("last_read") < utc_day_start(as_of - timedelta(max_age_days))
    stale = with_last_read.filter(isnull("last_read") | exceeds_max_age)
    return add_global_row_number(stale, [desc("score"), "video_id"]).drop("total")


def first_reading_after(updates: DataFrame, readings: DataFrame) -> DataFrame:
    """Add a ``reading`` struct to each update: the video's first reading at or up to 24 hours after it.

    This as-of join unions both tables, sorts each video's rows newest first and forward-fills the
    readings. That avoids pairing every update of a hot key with all of its readings.
    """
    update_events = updates.select(
        "video_id",
        col("ts_data_update").alias("at"),
        lit(False).alias("is_reading"),
        col("update_id").alias("number"),
        struct(*updates.columns).alias("update"),
    )
    reading_events = readings.select(
        "video_id",
        col("ts_stats_update").alias("at"),
        lit(True).alias("is_reading"),
        col("reading_id").alias("number"),
        struct(*READING_ORDER, *RANKING_COUNTER_COLUMNS).alias("reading"),
    )
    events = update_events.unionByName(reading_events, allowMissingColumns=True)
    order_by = [desc("at"), desc("is_reading"), desc("number")]
    filled_updates = forward_fill(events, "video_id", order_by, "reading").filter(
        ~col("is_reading")
    )
    is_within_24h = micros_between("at", "carried.ts_stats_update") <= MICROS_PER_DAY
    return filled_updates.select(
        "update.*", when(is_within_24h, col("carried")).alias("reading")
    )
