"""Helpers for reading feeds as streams, starting streaming queries and replaying stored feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelrank.session import SHUFFLE_PARTITIONS, get_shuffle_partitions, tuned
from reelrank.sources.files import Location
from reelrank.sources.scratch import scratch_scope, materialize
from reelrank.sources.versions import WriteId

_SETTINGS_FILE = "_settings.json"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Without a watermark, state outgrows the heap, so keep it on disk in RocksDB with changelog checkpointing.
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a stream."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    ).parquet(input_dir)


def read_seed_stream(
    df: DataFrame, checkpoint_dir: str, reseed: bool = False
) -> DataFrame:
    """Return a stream that emits a table once to bootstrap state, avoiding a table scan in each micro-batch.

    The table is read on the job's first start, and on a restart only if ``reseed`` is set. The ``seeding``
    column holds the sequence number of each row's seed snapshot.
    """
    seeds_folder = Location(df.sparkSession, checkpoint_dir) / "seeds"
    seed_count = len(seeds_folder.find("[0-9]*"))
    df = df.withColumn("seeding", lit(seed_count))
    if reseed or not seed_count:
        staging_folder = seeds_folder.new_folder("_draft-")
        df.write.parquet(staging_folder.uri)
        seeds_folder.move_files({staging_folder.name: str(seed_count)}, seeds_folder)
    return read_parquet_stream(df.sparkSession, f"{seeds_folder.uri}/[0-9]*", df.schema)


def record_or_validate_settings(
    spark: SparkSession, path: str, **settings: object
) -> None:
    """Save a job's settings with its output on first start, and reject later changes to keep results consistent."""
    folder = Location(spark, path)
    if not (folder / _SETTINGS_FILE).exists():
        folder.add_json(_SETTINGS_FILE, settings)
    elif (saved_settings := (folder / _SETTINGS_FILE).read_json()) != settings:
        raise ValueError(
            f"this stream runs with {saved_settings}; for {settings}, give it a new checkpoint and output"
        )


def start_streaming_query(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, WriteId], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``write_batch``, resuming from ``checkpoint_dir``.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query keeps running; otherwise it stops after
    processing all available data. A batch retried after a crash gets the same :class:`WriteId`.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = (Location(spark, checkpoint_dir) / "metadata").read_json()["id"]
        # Materialize so the batch is computed and its state saved once, however often ``write_batch`` reads it.
        # This also switches back to the caller's session, since Spark disables AQE in the streaming session.
        with scratch_scope(spark):
            write_batch(materialize(batch_df, spark), WriteId(query_id, batch_id))

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with tuned(
        spark, _ROCKSDB_STATE_CONF | {SHUFFLE_PARTITIONS: get_shuffle_partitions(spark)}
    ):
        return triggered_writer.foreachBatch(process_batch).start()


def replay(
    feeds: Mapping[str, DataFrame],
    start_query: Callable[[], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay stored feeds through a streaming job, for a backfill or a test run.

    ``feeds`` maps each of the job's input directories to its rows. Rows are written unchanged, in batches of
    roughly equal size ordered by ``ts_received``. After each batch, the job resumes from its checkpoint,
    processes the available data and stops.
    """
    received_at = col("ts_received")
    arrival_times = reduce(
        DataFrame.union,
        (feed.select(unix_seconds(received_at).alias("at")) for feed in feeds.values()),
    )
    quantiles = arrival_times.approxQuantile(
        "at", [step / num_batches for step in range(1, num_batches)], 0.01
    )
    cutoff_filters = [
        lit(False),
        *(received_at < timestamp_seconds(lit(int(cutoff))) for cutoff in quantiles),
        lit(True),
    ]
    for before_start, before_end in pairwise(cutoff_filters):
        for input_dir, feed in feeds.items():
            feed.filter(before_end & ~before_start).write.mode("append").parquet(
                input_dir
            )
        start_query().awaitTermination()
