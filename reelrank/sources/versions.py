"""Versioned output folders with atomic commits.

Spark's ``overwrite`` mode deletes the old data before writing the new, and its ``append`` mode can
leave partial output. Here every write goes to a new ``segment=...`` subfolder, and a manifest in
``_commits`` then lists the *parts* (partition folders or files) that make up the snapshot. Readers
use the latest manifest, so they never see a partial write.

Concurrent writers to the same folder are not supported.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import Any, Literal, NamedTuple, get_args

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import concat, lit, substring, substring_index
from pyspark.sql.types import StructType

from reelrank.session import tuned
from reelrank.sources.files import Location

SaveMode = Literal["errorifexists", "append", "replace"]
FILE_COLUMN = "_file"
# Archive for replaced files written by earlier processes. Spark and Hadoop readers skip names starting with "_".
ARCHIVE_FOLDER = "_replaced"
_SEGMENT_PREFIX = "segment=v"

# File creation dominates small partitioned writes, so parallelize them across all cores.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
# Initial shuffle partitions, which AQE splits by size. Above 2,000, Spark records only average block
# sizes and would no longer detect skewed partitions.
_INITIAL_WRITERS = 256
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class NotCommittedError(FileNotFoundError):
    """Raised when a folder has no committed output."""


class WriteId(NamedTuple):
    """Idempotency key for a write, so that retrying a committed write after a crash is a no-op."""

    writer: str
    sequence: int = 0


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _segment_of(part: str) -> str:
    return part.partition("/")[0]


def partition_value(part: str) -> str:
    """Return the innermost partition value of a part, such as a day or a shard."""
    return part.rpartition("=")[2].partition("/")[0]


def version_of_file() -> Column:
    """Extract the commit version that wrote a row from its relative ``_file`` path."""
    return substring(FILE_COLUMN, len(_SEGMENT_PREFIX) + 1, 10).cast("long")


def rebalance_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance rows for a partitioned write: small partitions get one task, skewed ones are split by size."""
    return df.hint("rebalance", _INITIAL_WRITERS, column)


class VersionedFolder:
    """A snapshot of an output folder as of its latest commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)
        self._commits = self.root / "_commits"
        version = self._newest_version()
        self._adopt(
            version,
            (self._commits / _commit_file_name(version)).read_json() if version else {},
        )

    def _adopt(self, version: int, manifest: dict[str, Any]) -> None:
        self.version = version
        self.parts: list[str] = manifest.get("parts", [])
        self.schema = (
            StructType.fromJson(manifest["schema"]) if manifest.get("schema") else None
        )
        self.upsert_key: str | None = manifest.get("upsert_key")
        # The settings used to write the data, which later jobs must match.
        self.settings: dict[str, Any] = manifest.get("settings", {})
        self._dropped: list[str] = manifest.get("dropped", [])
        self._writes: dict[str, int] = manifest.get("writes", {})

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, without listing commits. Versions are contiguous from 1."""

        def is_missing(version: int) -> bool:
            return not (self._commits / _commit_file_name(version)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    @classmethod
    def committed(cls, spark: SparkSession, path: str) -> VersionedFolder:
        """Open a folder for reading, or fail if it holds no finished output."""
        folder = cls(spark, path)
        if not folder.version:
            raise NotCommittedError(f"{path} holds no finished output")
        return folder

    def has_written(self, write_id: WriteId | None) -> bool:
        return (
            write_id is not None
            and self._writes.get(write_id.writer, -1) >= write_id.sequence
        )

    def parts_kept_by(self, mode: SaveMode) -> list[str]:
        """Return the parts retained by a write in ``mode``, or raise if the mode does not allow the write."""
        if mode not in get_args(SaveMode):
            raise ValueError(f"mode must be one of {get_args(SaveMode)}, got {mode!r}")
        if mode == "errorifexists" and self.version:
            raise FileExistsError(
                f"{self.root.uri} already holds output; ask to append or to replace"
            )
        return self.parts if mode == "append" else []

    def parts_in(self, values: Iterable[object]) -> list[str]:
        partition_values = set(map(str, values))
        return [
            part for part in self.parts if partition_value(part) in partition_values
        ]

    def parts_outside(self, values: Iterable[object]) -> list[str]:
        excluded = set(self.parts_in(values))
        return [part for part in self.parts if part not in excluded]

    def new_segment(self) -> str:
        """Return the segment path for the next write. Segment names sort in commit order."""
        return self.root.new_folder(f"{_SEGMENT_PREFIX}{self.version + 1:010d}-").uri

    def parts_of(self, segment: str, *patterns: str) -> list[str]:
        """List the parts of a fully written segment, given one glob pattern per directory level."""
        return self.root.find("/".join([segment.rpartition("/")[2], *patterns]))

    def save(
        self,
        writer: DataFrameWriter,
        partition_columns: Sequence[str] = (),
        by_file: bool = False,
    ) -> list[str]:
        """Write a new segment and return its parts, which are not visible to readers until committed."""
        segment = self.new_segment()
        with tuned(self.spark, _PARALLEL_WRITE_CONF if partition_columns else {}):
            writer.partitionBy(*partition_columns).save(segment)
        patterns = [f"{column}=*" for column in partition_columns] + (
            ["part-*"] if by_file else []
        )
        return self.parts_of(segment, *patterns)

    def commit(self, parts: list[str], write_id: WriteId | None = None) -> None:
        """Commit ``parts`` as the new snapshot. Fails if another job has committed in the meantime."""
        # Deferring cleanup by one commit lets in-flight reads finish and completes cleanup missed after a crash.
        self.clear_dropped()
        active_segments = set(map(_segment_of, parts))
        dropped = {
            part if _segment_of(part) in active_segments else _segment_of(part)
            for part in set(self.parts) - set(parts)
        }
        manifest = {
            "parts": parts,
            "dropped": sorted(dropped),
            "schema": self.schema.jsonValue() if self.schema else None,
            "upsert_key": self.upsert_key,
            "settings": self.settings,
            "writes": self._writes | dict([write_id] if write_id else []),
        }
        self._commits.add_json(_commit_file_name(self.version + 1), manifest)
        self._adopt(self.version + 1, manifest)

    def load(
        self, reader: DataFrameReader, schema: StructType, parts: Sequence[str]
    ) -> DataFrame:
        """Read parts in one scan, returning the ``schema`` columns (including partition columns) and ``_file``."""
        if not parts:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return (
                self.spark.range(0)
                .select(*null_columns, lit(None).cast("string").alias(FILE_COLUMN))
                .limit(0)
            )
        paths = [f"{self.root.uri}/{part}" for part in parts]
        with tuned(
            self.spark,
            {_LISTING_PARALLELISM_KEY: self.spark.sparkContext.defaultParallelism},
        ):
            df = reader.schema(schema).option("basePath", self.root.uri).load(paths)
        relative_path = concat(
            lit(_SEGMENT_PREFIX),
            substring_index("_metadata.file_path", f"/{_SEGMENT_PREFIX}", -1),
        )
        return df.select(*schema.names, relative_path.alias(FILE_COLUMN))

    def retired(self) -> list[str]:
        """List unreferenced paths: replaced data and orphaned output from abandoned jobs.

        Segments newer than the latest commit are excluded, since a job may still commit them.
        """
        next_segment_prefix = f"{_SEGMENT_PREFIX}{self.version + 1:010d}"
        active_segments = set(map(_segment_of, self.parts))
        unused = [
            name
            for name in self.root.find(f"{_SEGMENT_PREFIX}*")
            if name not in active_segments and name < next_segment_prefix
        ]
        depth = self.parts[0].count("/") if self.parts else 0
        stored_parts = self.root.find(f"{_SEGMENT_PREFIX}*" + "/[^_.]*" * depth)
        replaced = {
            part for part in stored_parts if _segment_of(part) in active_segments
        } - set(self.parts)
        archived = self.root.find(f"{ARCHIVE_FOLDER}/*")
        return [
            f"{self.root.uri}/{name}"
            for name in sorted([*archived, *unused, *replaced])
        ]

    def clear_dropped(self) -> None:
        """Clean up paths dropped by the latest commit: delete those this process wrote and archive the rest."""
        self.root.set_aside(self._dropped, f"{ARCHIVE_FOLDER}/{self.version:010d}")
        self._dropped = []
