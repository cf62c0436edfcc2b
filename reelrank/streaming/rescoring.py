"""Join each video update to the first counter reading that follows it.

Spark's stream-stream join is unsuitable here. As an outer join it needs a watermark, which drops late
rows, and it pairs every update of a hot video with every one of its readings in a single task.
Instead, each feed has a journal partitioned by event day, and an update is stored with its earliest
matching reading so far. A stored update then only needs to be matched against the current batch's readings.
Stored readings are looked up only for new updates, filtered by video and by the time range after the update.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.dates import MICROS_PER_DAY, utc_day
from reelrank.operators.joins import filter_by_keys
from reelrank.operators.merging import is_deletion, is_valid_update
from reelrank.operators.ranking import rankable_age, video_score
from reelrank.operators.readings import READING_ORDER, first_reading_after
from reelrank.sources.schemas import RANKING_COUNTER_COLUMNS
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import (
    compact_partitions,
    read_table,
    table_exists,
    write_table,
)
from reelrank.sources.versions import WriteId
from reelrank.streaming.feeds import record_or_validate_settings, start_streaming_query

_UPDATE_COLUMNS = (
    "update_id",
    "video_id",
    "ts_data_update",
    "age",
    "score",
    "epoch_day",
)
_READING_COLUMNS = ("video_id", *READING_ORDER, *RANKING_COUNTER_COLUMNS, "epoch_day")
# If a batch has updates for more days than this, the time range filter costs more to plan than it saves.
_MAX_TIME_RANGES = 64


def rescore_updates(
    updates: DataFrame,
    readings: DataFrame,
    path: str,
    checkpoint: str,
    as_of: date,
    every: str | None = None,
) -> StreamingQuery:
    """Track each update's original score and its score based on the first reading in the next 24 hours.

    The ``updates`` and ``readings`` journals are stored under ``path``; read the result with :func:`read_rescored`.
    Restarting with a different ``as_of`` is rejected.
    """
    spark = updates.sparkSession
    record_or_validate_settings(spark, path, run_day=str(as_of))
    updates_path = f"{path}/updates"
    readings_path = f"{path}/readings"
    update_micros = unix_micros("ts_data_update")

    def write_batch(batch: DataFrame, write_id: WriteId) -> None:
        new_updates = batch.filter(isnotnull("update_id")).select(*_UPDATE_COLUMNS)
        new_readings = batch.filter(isnotnull("reading_id")).select(*_READING_COLUMNS)
        daily_stats = (
            batch.groupBy("epoch_day")
            .agg(count("reading_id"), F.min(update_micros), F.max(update_micros))
            .collect()
        )
        candidate_updates = new_updates.withColumn("is_new", lit(True))
        candidate_readings = new_readings

        if table_exists(spark, updates_path):
            # A reading can match the previous day's updates, and an update can match the next day's readings.
            update_days = {
                day - offset
                for day, reading_count, _, _ in daily_stats
                if reading_count
                for offset in (0, 1)
            }
            stored_updates = filter_by_keys(
                read_table(spark, updates_path, update_days),
                new_readings,
                "video_id",
                "update_id",
            )
            candidate_updates = candidate_updates.unionByName(
                stored_updates.withColumnRenamed("reading", "held"),
                allowMissingColumns=True,
            )
            time_ranges = {
                day: (first, last + MICROS_PER_DAY)
                for day, _, first, last in daily_stats
                if first is not None
            }
            stored_readings = read_table(
                spark,
                readings_path,
                {day + offset for day in time_ranges for offset in (0, 1)},
            )
            stored_readings = stored_readings.filter(
                _in_time_ranges(list(time_ranges.values()))
            )
            candidate_readings = candidate_readings.unionByName(
                filter_by_keys(stored_readings, new_updates, "video_id", "reading_id")
            )
        else:
            candidate_updates = candidate_updates.unionByName(
                new_readings.limit(0).select(_reading_struct().alias("held")),
                allowMissingColumns=True,
            )

        candidate_updates = candidate_updates.groupBy(*_UPDATE_COLUMNS).agg(
            F.min("held").alias("held"), F.max("is_new").alias("is_new")
        )
        matched = first_reading_after(
            materialize(candidate_updates), materialize(candidate_readings)
        )
        current_match = col("reading")
        previous_match = col("held")
        should_append = when(
            isnull(previous_match), col("is_new") | isnotnull(current_match)
        ).otherwise(current_match < previous_match)
        rows_by_journal = {
            readings_path: new_readings,
            updates_path: materialize(
                matched.filter(should_append).drop("held", "is_new")
            ),
        }
        for journal_path, df in rows_by_journal.items():
            write_table(
                df,
                journal_path,
                "append",
                partition_by="epoch_day",
                sort_by="video_id",
                write_id=write_id,
            )
        for journal_path in rows_by_journal:
            compact_partitions(spark, journal_path, "epoch_day", sort_by="video_id")

    return start_streaming_query(
        _union_event_streams(updates, readings, as_of), write_batch, checkpoint, every
    )


def _reading_struct() -> Column:
    return struct(*READING_ORDER, *RANKING_COUNTER_COLUMNS)


def _in_time_ranges(time_ranges: list[tuple[int, int]]) -> Column:
    if len(time_ranges) > _MAX_TIME_RANGES:
        return lit(True)
    predicates = (
        col("ts_stats_update").between(
            *(timestamp_micros(lit(bound)) for bound in bounds)
        )
        for bounds in time_ranges
    )
    return reduce(lambda acc, predicate: acc | predicate, predicates, lit(False))


def _union_event_streams(
    updates: DataFrame, readings: DataFrame, as_of: date
) -> DataFrame:
    """Union both feeds into one stream with only the required columns and each row's event day."""
    scored_updates = (
        updates.filter(is_valid_update() & ~is_deletion())
        .withColumns(
            {
                "age": rankable_age(as_of),
                "epoch_day": unix_date(utc_day("ts_data_update")),
            }
        )
        .withColumn("score", video_score(col("age")))
    )
    valid_readings = readings.dropna(subset=["video_id", "ts_stats_update"])
    valid_readings = valid_readings.withColumn(
        "epoch_day", unix_date(utc_day("ts_stats_update"))
    )
    return scored_updates.select(*_UPDATE_COLUMNS).unionByName(
        valid_readings.select(*_READING_COLUMNS), allowMissingColumns=True
    )


def read_rescored(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per update: ``update_id``, ``video_id``, ``reading_id``, ``score`` and ``new_score``."""
    earliest_matches = (
        read_table(spark, f"{path}/updates")
        .groupBy(*_UPDATE_COLUMNS)
        .agg(F.min("reading").alias("reading"))
    )
    new_score = when(isnotnull("reading_id"), video_score(col("age"))).alias(
        "new_score"
    )
    return earliest_matches.select("*", "reading.*").select(
        "update_id", "video_id", "reading_id", "score", new_score
    )
