"""Queries on polled video stats: view growth, historical rankings and polling coverage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.history import backfill_scores
from reelrank.operators import readings, sketches
from reelrank.plans import inputs
from reelrank.plans.inputs import RUN_DAY
from reelrank.sources.scratch import create_scratch_folder
from reelrank.sources.tables import read_table


def daily_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view gain and the number of view count decreases per video and polled day."""
    return readings.daily_view_gains(inputs.readings(spark, data_dir))


def rank_backfill(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Backfill month-to-date scores and return daily video counts and transitions per tier."""
    output_dir = create_scratch_folder(spark, "history")
    videos = inputs.videos(spark, data_dir)
    video_stats = inputs.readings(spark, data_dir)
    backfill_scores(videos, video_stats, output_dir, run_day.replace(day=1), run_day)
    return readings.tier_transitions(read_table(spark, output_dir))


def stale_rank_queue(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return videos whose counters are over a week old, ranked by polling priority."""
    return readings.stale_rank_queue(
        inputs.videos(spark, data_dir), inputs.readings(spark, data_dir), run_day
    )


def approx_polling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct videos polled per day and per trailing week."""
    return sketches.polling_coverage(inputs.readings(spark, data_dir))
