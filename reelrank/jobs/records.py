"""Write pre-rendered text records to rank shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from reelrank.functions.text import strip_padding
from reelrank.operators.audit import get_latest_records, get_invalid_records
from reelrank.operators.records import route_records
from reelrank.sources.scratch import materialize
from reelrank.sources.shards import write_shards
from reelrank.sources.tables import write_table
from reelrank.sources.versions import SaveMode


def shard_text_records(
    records: DataFrame, path: str, rejects_path: str, mode: SaveMode = "errorifexists"
) -> None:
    """Write each ``record_text`` to the shard it specifies; unroutable records go to ``rejects_path`` with a ``reason``."""
    routed = route_records(
        records.withColumn("record", strip_padding("record_text")), "record"
    )
    reason = when(coalesce("record", lit("")) == "", "empty").when(
        ~col("in_range"), "out_of_range"
    )
    validated = routed.withColumn("reason", reason)
    write_shards(
        validated.filter(isnull("reason")).select("bucket", "record"), path, mode
    )
    rejects = validated.filter(isnotnull("reason")).select(*records.columns, "reason")
    write_table(rejects.hint("rebalance"), rejects_path, mode)


def compact_records(
    records: DataFrame, path: str, rejects_path: str, mode: SaveMode = "errorifexists"
) -> DataFrame:
    """Write the latest record for each video to ``path`` and invalid records to ``rejects_path``.

    Returns the ``video_id``, ``record_id``, ``run_day`` and ``copies`` of each retained record.
    """
    latest_records = materialize(get_latest_records(records))
    write_shards(latest_records, path, mode)
    write_table(get_invalid_records(records).hint("rebalance"), rejects_path, mode)
    return latest_records.select("video_id", "record_id", "run_day", "copies")
