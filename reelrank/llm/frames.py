"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    struct,
    transform,
)

from reelrank.session import tuned
from reelrank.sources.files import Location
from reelrank.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_TABLE_BYTES_PER_CORE = 4 << 20
# Rows can be several megabytes, so the Parquet writer must check its buffer size far more often than the default.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def stage(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory, then immediately clean up its shuffle files."""
    with tuned(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, options=_LARGE_ROW_WRITE_OPTIONS, lasting=lasting)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if the input is a few small files; otherwise return it unchanged."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if (
        len(files) < cores
        and sum(Location(spark, path).size() for path in files)
        < cores * _SMALL_TABLE_BYTES_PER_CORE
    ):
        return df.repartition(cores)
    return df


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for each array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return from_json(
        lit(json.dumps(list(values), separators=(",", ":"))), f"array<{element_type}>"
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Reverse :func:`pack_row`. Each of ``added_cols`` is appended, or replaces the column of the same name."""
    names = df.schema["row"].dataType.names
    unpacked_cols = [
        (
            col(name.lower())
            if name.lower() in added_cols
            else col("row")[name].alias(name)
        )
        for name in names
    ]
    return df.select(
        *unpacked_cols,
        *(name for name in added_cols if name not in map(str.lower, names)),
    )
