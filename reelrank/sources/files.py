"""Lightweight metadata operations on any Hadoop-compatible file system.

No table data passes through this module. It is also the only module that deletes anything, and it
only deletes within folders created by the current process.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = frozenset("*?[]{}\\")
_PATH_SEPARATOR = "\0"
_own_folders: set[str] = set()


class Location:
    """A file or folder, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._make_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def _child(self, name: str) -> Any:
        return self._make_path(f"{self.uri}/{name}")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def mounted_path(self) -> str | None:
        """The local OS path, or None if this is not a ``file:`` URI."""
        return self.uri.removeprefix("file:") if self.uri.startswith("file:") else None

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def file_sizes(self) -> dict[str, int]:
        """Return each entry's size in bytes by name, or an empty dict if this folder does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        if not (statuses := self._fs.globStatus(self._child(pattern))):
            return []
        # Fetch all paths as one string; iterating would make several JVM calls per file.
        jvm = self.spark.sparkContext._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(_PATH_SEPARATOR)
        )
        return sorted(
            path.removeprefix(f"{self.uri}/") for path in listing.split(_PATH_SEPARATOR)
        )

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_json(self, name: str, value: Any) -> None:
        """Atomically create a JSON file in this folder by writing and renaming a temporary file."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self.move_files({temp_name: name}, self)

    def move_files(self, names: Mapping[str, str], target: Location) -> None:
        """Move files from this folder to new names in ``target``. The destinations must not exist."""
        for old_name, new_name in names.items():
            destination = target._child(new_name)
            if self._fs.exists(destination):
                raise FileExistsError(f"{target.uri}/{new_name}")
            if not self._fs.rename(self._child(old_name), destination):
                raise OSError(
                    f"could not rename {self.uri}/{old_name} to {target.uri}/{new_name}"
                )

    def set_aside(self, names: Iterable[str], archive_dir: str) -> None:
        """Delete or archive obsolete paths in this folder so that readers no longer see them.

        Paths created by this process are deleted. All others are moved to the ``archive_dir`` subfolder.
        """
        for name in names:
            path = self / name
            path.remove_if_own()
            if path.exists():
                self._fs.mkdirs(self._child(f"{archive_dir}/{name}").getParent())
                self.move_files({name: f"{archive_dir}/{name}"}, self)

    @property
    def can_concatenate(self) -> bool:
        """Whether the file system supports native concatenation, as HDFS does without copying data."""
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def concatenate(self, name: str, source_names: Sequence[str]) -> None:
        """Concatenate files in this folder into the new file ``name``, which is empty if none are given."""
        self._fs.createNewFile(self._child(name))
        if source_names:
            paths = self.spark.sparkContext._gateway.new_array(
                self._make_path, len(source_names)
            )
            for index, source_name in enumerate(source_names):
                paths[index] = self._child(source_name)
            self._fs.concat(self._child(name), paths)

    def new_folder(self, prefix: str) -> Location:
        """Return a unique subfolder location owned by this process, without creating the folder."""
        if not _GLOB_CHARACTERS.isdisjoint(self.uri):
            raise ValueError(
                f"cannot write to {self.uri}: Spark would read that name back as a pattern"
            )
        folder = self / f"{prefix}{uuid.uuid4().hex[:16]}"
        _own_folders.add(folder.uri)
        return folder

    def make(self) -> None:
        self._fs.mkdirs(self._path)

    def remove_if_own(self, at_exit: bool = False) -> None:
        """Delete this path if it is, or is inside, a folder returned by :meth:`new_folder` in this process."""
        if _own_folders.isdisjoint(accumulate(self.uri.split("/"), "{}/{}".format)):
            return
        if at_exit:
            self._fs.deleteOnExit(self._path)
        else:
            self._fs.delete(self._path, True)
            _own_folders.discard(self.uri)
