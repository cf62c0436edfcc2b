"""Readers for source tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.sources.schemas import enforce_schema
from reelrank.sources.tables import read_table, table_exists

log = logging.getLogger(__name__)


def read_source(
    spark: SparkSession,
    format: str = "parquet",
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read a table through any Spark data source or connector.

    Formats without type information, such as CSV and JSON, need a ``schema``. The ``table`` format reads
    the catalog table named by ``path``. A Parquet ``path`` written by one of this library's jobs is
    read as of its latest commit.
    """
    path = options.get("path")
    if format == "table":
        return spark.read.table(path)
    if format == "parquet" and path and table_exists(spark, path):
        return read_table(spark, path)
    return spark.read.load(format=format, schema=schema, **options)


def scan_videos(
    spark: SparkSession,
    format: str = "parquet",
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read the video table, log its schema and return the nine export columns."""
    videos = read_source(spark, format, schema, **options)
    log.info("video source has the schema\n%s", videos.schema.treeString())
    return enforce_schema(videos)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive text processing.

    An input with more partitions than cores is returned unchanged, so large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.select(key).rdd.getNumPartitions() <= parallelism
        else df
    )
