"""Shared input loaders for the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.ranking import rank_videos, with_score
from reelrank.sources.scan import load_table, repartition_if_small

# The built-in queries default to a fixed run date so that their results are reproducible.
RUN_DAY = date(2016, 12, 27)


def videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "videos")


def repartitioned_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(videos(spark, data_dir), "video_id")


def scored_videos(spark: SparkSession, data_dir: str, run_day: date) -> DataFrame:
    return with_score(videos(spark, data_dir), run_day)


def ranked_videos(spark: SparkSession, data_dir: str, run_day: date) -> DataFrame:
    return rank_videos(videos(spark, data_dir), run_day)


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "video_updates")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "video_stats")


def previous_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "shard_records")


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "video_dump")


def searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "saved_searches")
