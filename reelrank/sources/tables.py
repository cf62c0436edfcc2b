"""Parquet tables with atomic create, append, replace and upsert operations."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from reelrank.sources.versions import (
    FILE_COLUMN,
    SaveMode,
    VersionedFolder,
    WriteId,
    rebalance_for_write,
    partition_value,
    version_of_file,
)

# Compact small writes once this many have accumulated, to keep reads fast.
MAX_PIECES = 16


def _commit_rows(
    folder: VersionedFolder,
    kept: list[str],
    rows: DataFrame,
    partition_by: str | None = None,
    write_id: WriteId | None = None,
) -> None:
    if kept and rows.schema.simpleString() != folder.schema.simpleString():
        raise ValueError(
            f"{rows.schema.simpleString()} does not fit {folder.schema.simpleString()}"
        )
    new_parts = folder.save(
        rows.write.format("parquet"), [partition_by] if partition_by else []
    )
    folder.schema = rows.schema
    folder.commit(kept + new_parts, write_id)


def _rebalance_and_sort(rows: DataFrame, column: str, sort_by: str | None) -> DataFrame:
    rows = rebalance_for_write(rows, column)
    return rows.sortWithinPartitions(column, sort_by) if sort_by else rows


def write_table(
    rows: DataFrame,
    path: str,
    mode: SaveMode = "errorifexists",
    *,
    partition_by: str | None = None,
    sort_by: str | None = None,
    arranged: bool = False,
    write_id: WriteId | None = None,
) -> None:
    """Write a table. ``rows`` may be derived from the table being replaced.

    Rows are shuffled by ``partition_by`` and sorted by ``sort_by`` within each partition's files, which
    enables data skipping on lookups. Set ``arranged`` if the rows are already partitioned and sorted.
    """
    folder = VersionedFolder(rows.sparkSession, path)
    if folder.has_written(write_id):
        return
    if folder.upsert_key and (mode == "append" or partition_by):
        raise ValueError(
            f"{path} is kept by upserts; it takes no appends and no partitions"
        )
    if partition_by and not arranged:
        rows = _rebalance_and_sort(rows, partition_by, sort_by)
    _commit_rows(folder, folder.parts_kept_by(mode), rows, partition_by, write_id)
    if mode == "replace":
        folder.clear_dropped()


def replace_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    values: Iterable[object],
    write_id: WriteId | None = None,
) -> None:
    """Overwrite the partitions in ``values`` with ``rows``, clearing any that receive no rows."""
    folder = VersionedFolder(rows.sparkSession, path)
    if not folder.has_written(write_id):
        _commit_rows(
            folder,
            folder.parts_outside(values),
            rebalance_for_write(rows, column),
            column,
            write_id,
        )


def compact_partitions(
    spark: SparkSession, path: str, column: str, sort_by: str | None = None
) -> None:
    """Compact partitions fragmented by repeated appends."""
    folder = VersionedFolder.committed(spark, path)
    part_counts = Counter(map(partition_value, folder.parts))
    if fragmented := [
        value for value, count in part_counts.items() if count >= MAX_PIECES
    ]:
        rows = _rebalance_and_sort(
            _load_parts(folder, folder.parts_in(fragmented)), column, sort_by
        )
        _commit_rows(folder, folder.parts_outside(fragmented), rows, column)


def compact_table(spark: SparkSession, path: str) -> None:
    """Compact an unpartitioned table if it has at least ``MAX_PIECES`` parts."""
    folder = VersionedFolder.committed(spark, path)
    if len(folder.parts) >= MAX_PIECES:
        _commit_rows(folder, [], _load_parts(folder, folder.parts).hint("rebalance"))


def table_exists(spark: SparkSession, path: str) -> bool:
    return VersionedFolder(spark, path).version > 0


def read_table(
    spark: SparkSession, path: str, partitions: Iterable[object] | None = None
) -> DataFrame:
    """Read a table with its stored schema. If ``partitions`` is given, only those partitions are listed."""
    folder = VersionedFolder.committed(spark, path)
    key = folder.upsert_key
    if key is None or len(folder.parts) == 1:
        return _load_parts(
            folder, folder.parts if partitions is None else folder.parts_in(partitions)
        )
    # Only the upserted rows are grouped by key, never the base data.
    changes = _load_latest_per_key(folder, folder.parts[1:], key)
    return changes.unionByName(
        _load_parts(folder, folder.parts[:1]).join(
            changes.select(key), key, "left_anti"
        )
    )


def read_last_write(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows added by the latest write to an unpartitioned table."""
    folder = VersionedFolder.committed(spark, path)
    return _load_parts(folder, folder.parts[-1:])


def upsert_rows(
    rows: DataFrame, path: str, key: str, write_id: WriteId | None = None
) -> None:
    """Upsert rows by ``key``. The table is rewritten only once it exceeds ``MAX_PIECES`` parts.

    Keys in ``rows`` must be unique and non-null. The first write becomes the base data. Later writes
    are stored as deltas, which :func:`read_table` merges on read until they are compacted.
    """
    folder = VersionedFolder(rows.sparkSession, path)
    if folder.has_written(write_id):
        return
    if folder.version and folder.upsert_key != key:
        raise ValueError(f"{path} was not created by upserts on {key}")
    folder.upsert_key = key
    _commit_rows(folder, folder.parts, rows, write_id=write_id)
    if len(folder.parts) > MAX_PIECES:
        _commit_rows(folder, [], read_table(folder.spark, path).hint("rebalance"))


def _load_parts(folder: VersionedFolder, parts: Sequence[str]) -> DataFrame:
    return folder.load(folder.spark.read.format("parquet"), folder.schema, parts).drop(
        FILE_COLUMN
    )


def _load_latest_per_key(
    folder: VersionedFolder, parts: Sequence[str], key: str
) -> DataFrame:
    rows = folder.load(folder.spark.read.format("parquet"), folder.schema, parts)
    # Aggregate each column separately so that column pruning still applies.
    latest_values = (
        max_by(name, "_version").alias(name)
        for name in folder.schema.names
        if name != key
    )
    return (
        rows.withColumn("_version", version_of_file())
        .groupBy(key)
        .agg(*latest_values)
        .select(*folder.schema.names)
    )
