"""Rank shards: UTF-8 text files of records, each record followed by a blank line.

A shard consists of the files under ``segment=*/framing={plain,ragged}/bucket=<n>`` listed in the latest
commit. Titles and tags are exported unescaped, so a few records contain blank lines and cannot be parsed
by splitting on the delimiter. These *ragged* records are written to separate files. A JSON copy under
``segment=*/_escaped``, which other readers skip, lets :func:`read_shards` read them back losslessly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from reelrank.functions.ranking import LAST_SHARD
from reelrank.functions.records import RECORD_END, extract_video_id
from reelrank.sources.versions import (
    FILE_COLUMN,
    SaveMode,
    VersionedFolder,
    WriteId,
    rebalance_for_write,
)

_PLAIN = "plain"
_RAGGED = "ragged"
_ESCAPED = "_escaped"
# Files below this size are eligible for compaction.
_SMALL_FILE_BYTES = 32 << 20
_PARTITION_COLUMNS = ("framing", "bucket")
_TEXT_SCHEMA = StructType().add("bucket", "integer").add("record", "string")
_ESCAPED_SCHEMA = StructType().add("video_id", "string").add("record", "string")
_FILE_SCHEMA = (
    StructType()
    .add("path", "string")
    .add("modificationTime", "timestamp")
    .add("length", "long")
    .add("content", "binary")
    .add("bucket", "integer")
)


def rebalance_by_shard(df: DataFrame) -> DataFrame:
    """Rebalance rows by ``bucket``, splitting skewed buckets across tasks according to their size."""
    return rebalance_for_write(df, "bucket")


def write_segment(folder: VersionedFolder, records: DataFrame) -> list[str]:
    """Write ``bucket`` and ``record`` rows as shard files and return their names, without committing.

    Apply :func:`rebalance_by_shard` first; otherwise every task writes a file to every shard.
    """
    record, bucket = col("record"), col("bucket")
    if "video_id" not in records.columns:
        records = records.withColumn(
            "video_id", when(record.startswith("video_id="), extract_video_id(record))
        )
    validated_bucket = when(
        bucket.between(0, LAST_SHARD) & record.isNotNull(), bucket
    ).otherwise(
        raise_error(
            format_string(
                f"need a record and a shard 0-{LAST_SHARD}, got shard %s", bucket
            )
        )
    )
    is_plain = (
        record.startswith("video_id=")
        & (extract_video_id(record) == col("video_id"))
        & ~record.contains(RECORD_END)
        & ~record.endswith("\n")
    )
    framings = when(is_plain, lit([_PLAIN])).otherwise(lit([_RAGGED, _ESCAPED]))
    text = when(
        col("framing") == _ESCAPED, to_json(struct("video_id", record))
    ).otherwise(record)
    framed_df = records.select(
        "video_id",
        validated_bucket.alias("bucket"),
        record,
        explode(framings).alias("framing"),
    )
    writer = framed_df.select(*_PARTITION_COLUMNS, text.alias("text")).write.format(
        "text"
    )
    # With one file per task and shard, a ragged file and its escaped copy have the same name and records.
    options = {"lineSep": RECORD_END, "compression": "none", "maxRecordsPerFile": 0}
    parts = folder.save(writer.options(**options), _PARTITION_COLUMNS, by_file=True)
    for segment in {
        part.partition("/")[0] for part in _filter_parts_by_framing(parts, _ESCAPED)
    }:
        folder.root.move_files(
            {f"{segment}/framing={_ESCAPED}": f"{segment}/{_ESCAPED}"}, folder.root
        )
    return [part.replace(f"framing={_ESCAPED}", _ESCAPED) for part in parts]


def write_shards(
    records: DataFrame,
    path: str,
    mode: SaveMode = "errorifexists",
    write_id: WriteId | None = None,
) -> None:
    """Write each ``record`` to the shard given by its ``bucket``, in a single atomic commit."""
    folder = VersionedFolder(records.sparkSession, path)
    if folder.has_written(write_id):
        return
    if mode == "replace":
        folder.settings = {}
    folder.commit(
        folder.parts_kept_by(mode) + write_segment(folder, rebalance_by_shard(records)),
        write_id,
    )
    if mode == "replace":
        folder.clear_dropped()


def append_shards(
    records: DataFrame, path: str, write_id: WriteId | None = None
) -> None:
    """Append records to the shards without deduplicating."""
    write_shards(records, path, "append", write_id)


def refresh_shards(records: DataFrame, path: str) -> None:
    """Overwrite all shards, including those that receive no new records."""
    write_shards(records, path, "replace")


def _filter_parts_by_framing(parts: Sequence[str], *framings: str) -> list[str]:
    return [
        part
        for part in parts
        if part.split("/")[1].removeprefix("framing=") in framings
    ]


def load_files(folder: VersionedFolder, files: Sequence[str]) -> DataFrame:
    """Read ``video_id``, ``bucket`` and ``record`` from the given files, with each row's source ``_file``."""
    text_reader = folder.spark.read.format("text").option("lineSep", RECORD_END)
    json_reader = folder.spark.read.format("json").options(
        lineSep=RECORD_END, encoding="UTF-8", mode="FAILFAST"
    )
    json_reader = json_reader.option("recursiveFileLookup", True)
    plain_df = folder.load(
        text_reader, _TEXT_SCHEMA, _filter_parts_by_framing(files, _PLAIN)
    )
    ragged_df = folder.load(
        json_reader, _ESCAPED_SCHEMA, _filter_parts_by_framing(files, _ESCAPED)
    )
    ragged_df = ragged_df.withColumn(
        "bucket", regexp_extract(FILE_COLUMN, r"bucket=(\d+)", 1).cast("int")
    )
    return plain_df.select(
        extract_video_id("record").alias("video_id"), "*"
    ).unionByName(ragged_df)


def list_files_excluding(folder: VersionedFolder, files: Sequence[str]) -> list[str]:
    """List committed files except ``files``. Excluding an escaped copy also excludes its ragged file."""
    excluded = {
        *files,
        *(file.replace(_ESCAPED, f"framing={_RAGGED}") for file in files),
    }
    return [file for file in folder.parts if file not in excluded]


def load_records(
    folder: VersionedFolder, buckets: Iterable[int] | None = None
) -> DataFrame:
    """Read ``video_id``, ``bucket`` and ``record`` from an open folder without a shuffle."""
    return load_files(
        folder, folder.parts if buckets is None else folder.parts_in(buckets)
    ).drop(FILE_COLUMN)


def read_shards(
    spark: SparkSession, path: str, buckets: Iterable[int] | None = None
) -> DataFrame:
    """Read the records of a committed export, optionally limited to the given ``buckets``."""
    return load_records(VersionedFolder.committed(spark, path), buckets)


def load_ragged_records(folder: VersionedFolder) -> DataFrame:
    """Read the ragged records, which cannot be counted by their blank-line delimiters."""
    return load_files(folder, _filter_parts_by_framing(folder.parts, _ESCAPED))


def list_shard_files(folder: VersionedFolder) -> DataFrame:
    """Return each shard file's ``path``, ``length``, ``bucket``, ``is_plain`` and ``_file`` without opening it."""
    reader = folder.spark.read.format("binaryFile")
    files = folder.load(
        reader, _FILE_SCHEMA, _filter_parts_by_framing(folder.parts, _PLAIN, _RAGGED)
    )
    return files.select(
        "path",
        "length",
        "bucket",
        col(FILE_COLUMN).contains(f"/framing={_PLAIN}/").alias("is_plain"),
        FILE_COLUMN,
    )


def compact_small_files(spark: SparkSession, path: str) -> None:
    """Compact small shard files. Compacted records can no longer be traced to their original write."""
    folder = VersionedFolder.committed(spark, path)
    small_file_rows = (
        list_shard_files(folder)
        .filter(col("length") < _SMALL_FILE_BYTES)
        .select(FILE_COLUMN)
        .collect()
    )
    files = [row[0].replace(f"framing={_RAGGED}", _ESCAPED) for row in small_file_rows]
    compacted_files = write_segment(
        folder, rebalance_by_shard(load_files(folder, files).drop(FILE_COLUMN))
    )
    folder.settings |= {"folded": True}
    folder.commit(list_files_excluding(folder, files) + compacted_files)
