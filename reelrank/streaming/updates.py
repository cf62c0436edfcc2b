"""Streaming jobs that consume the change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    row_number,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.dates import MICROS_PER_HOUR, micros_between, utc_hour
from reelrank.operators.joins import lookup_join
from reelrank.operators.merging import is_deletion, is_valid_update
from reelrank.operators.ranking import rank_videos
from reelrank.operators.records import render_records
from reelrank.operators.selection import SAFETY_COLUMNS, ExportFilter
from reelrank.sources.schemas import EXPORT_COLUMNS, VIDEO_COLUMNS, enforce_schema
from reelrank.sources.scratch import checkpointed
from reelrank.sources.shards import append_shards, compact_small_files, read_shards
from reelrank.sources.tables import (
    compact_table,
    read_last_write,
    read_table,
    table_exists,
    upsert_rows,
    write_table,
)
from reelrank.sources.versions import VersionedFolder, WriteId
from reelrank.streaming.feeds import (
    record_or_validate_settings,
    read_seed_stream,
    start_streaming_query,
)

BATCHES_PER_COMPACTION = 16


def export_updates(
    updates: DataFrame,
    path: str,
    journal_path: str,
    checkpoint: str,
    as_of: date | None = None,
    seed: int = 0,
    every: str | None = None,
) -> StreamingQuery:
    """Append one record per message to the shards in ``path``, skipping deletions and duplicates.

    Records do not contain their ``update_id``, so the table at ``journal_path`` stores that mapping.
    Without ``as_of``, each micro-batch is ranked as of the day it runs. Videos rejected by the
    export filter are excluded. Small files are compacted periodically.
    """
    spark = updates.sparkSession
    upserts = updates.filter(isnotnull("video_id") & ~is_deletion())

    def write_batch(batch: DataFrame, write_id: WriteId) -> None:
        exportable = batch.filter(
            ExportFilter.stored_in(VersionedFolder(spark, path).settings).admits()
        )
        records = render_records(rank_videos(exportable, as_of, seed), "update_id")
        write_table(records, journal_path, "append", write_id=write_id)
        append_shards(read_last_write(spark, journal_path), path, write_id)
        compact_table(spark, journal_path)
        if (write_id.sequence + 1) % BATCHES_PER_COMPACTION == 0:
            compact_small_files(spark, path)

    messages = upserts.select(
        "update_id", *EXPORT_COLUMNS, *SAFETY_COLUMNS
    ).dropDuplicates(["update_id"])
    return start_streaming_query(messages, write_batch, checkpoint, every)


def read_exported_updates(
    spark: SparkSession, path: str, journal_path: str
) -> DataFrame:
    """Return one row per record in the shards, with the ``update_id`` of its source message.

    A record with no matching message, such as a duplicate, has a null ``update_id``. A message whose record is
    missing from the shards appears as an additional row with a null ``record``.
    """
    digest = md5(concat_ws(" ", "bucket", "video_id", "record")).alias("digest")
    content = struct("video_id", "bucket", "record")
    messages = read_table(spark, journal_path).select(digest, "update_id")
    record_counts = (
        read_shards(spark, path)
        .groupBy(digest)
        .agg(first(content).alias("content"), count("*").alias("copies"))
    )
    message_counts = messages.groupBy("digest").agg(count("*").alias("messages"))
    digest_counts = checkpointed(
        record_counts.join(message_counts, "digest", "full").fillna(0)
    )

    copies = col("copies")
    extra_copies = col("copies") - col("messages")
    matched = lookup_join(messages, digest_counts, "digest", "update_id")
    has_record = (
        row_number().over(Window.partitionBy("digest").orderBy("update_id")) <= copies
    )
    unmatched_records = digest_counts.filter(extra_copies > 0).withColumn(
        "copy", explode(sequence(lit(1).cast("long"), extra_copies))
    )
    return (
        matched.filter(extra_copies >= 0)
        .unionByName(
            matched.filter(extra_copies < 0).withColumn(
                "content", when(has_record, col("content"))
            )
        )
        .unionByName(unmatched_records, allowMissingColumns=True)
        .select("update_id", "content.*")
    )


def upsert_videos(
    videos: DataFrame,
    updates: DataFrame,
    path: str,
    checkpoint: str,
    as_of: date,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert ``updates`` into a ranked copy of ``videos`` at ``path``; read it with :func:`read_live_videos`.

    A deleted video is retained as a tombstone with its deletion time, so that an older, late-arriving
    message cannot restore it. The state holds the timestamp of every stored row and the latest message of
    every changed video, so micro-batches need no table lookup. Restarting with a different ``as_of`` is rejected.
    """
    spark = videos.sparkSession
    record_or_validate_settings(spark, path, run_day=str(as_of))

    def rank_rows(df: DataFrame) -> DataFrame:
        return rank_videos(df, as_of).select(
            *VIDEO_COLUMNS, "update_id", "is_deleted", "score", "period_tags"
        )

    if not table_exists(spark, path):
        cdc_defaults = {"update_id": lit(None).cast("bigint"), "is_deleted": lit(False)}
        upsert_rows(
            rank_rows(enforce_schema(videos, VIDEO_COLUMNS).withColumns(cdc_defaults)),
            path,
            "video_id",
        )

    # Rows from the initial load have a null update_id, so a message with the same timestamp takes precedence.
    version = struct("ts_data_update", "update_id").alias("version")
    message = struct(
        *VIDEO_COLUMNS, "update_id", is_deletion().alias("is_deleted")
    ).alias("message")
    stored_versions = read_seed_stream(
        read_table(spark, path).select("video_id", version), checkpoint
    )
    latest_messages = (
        updates.filter(is_valid_update())
        .select("video_id", version, message)
        .unionByName(stored_versions, allowMissingColumns=True)
        .groupBy("video_id")
        .agg(max_by("message", "version").alias("message"))
    )

    def write_batch(batch: DataFrame, write_id: WriteId) -> None:
        upsert_rows(rank_rows(batch), path, "video_id", write_id)

    return start_streaming_query(
        latest_messages.filter(isnotnull("message")).select("message.*"),
        write_batch,
        checkpoint,
        every,
    )


def read_live_videos(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).filter(~is_deletion()).drop("is_deleted")


def track_hourly_feed_counts(
    updates: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly change feed counts in the table at ``path``.

    ``deliveries`` counts every row. The other counts are deduplicated by ``update_id``.
    """
    metric_predicates = {
        "messages": lit(True),
        "deletions": is_deletion(),
        "null_titles": ~is_deletion() & isnull("video_title"),
        "unusable": ~is_valid_update(),
        "late": micros_between("ts_data_update", "ts_received") > MICROS_PER_HOUR,
    }
    hour = utc_hour("ts_received").alias("hour_start")
    deliveries = updates.select(hour, lit(True).alias("deliveries"))
    messages = updates.select(
        "update_id",
        hour,
        *(predicate.alias(name) for name, predicate in metric_predicates.items()),
    )
    hourly_counts = (
        deliveries.unionByName(
            messages.dropDuplicates(["update_id"]), allowMissingColumns=True
        )
        .groupBy("hour_start")
        .agg(
            *(count_if(name).alias(name) for name in ("deliveries", *metric_predicates))
        )
    )

    def write_batch(batch: DataFrame, write_id: WriteId) -> None:
        upsert_rows(batch, path, "hour_start", write_id)

    return start_streaming_query(hourly_counts, write_batch, checkpoint, every)
