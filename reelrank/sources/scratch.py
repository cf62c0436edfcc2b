"""Shared scratch storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import is_local_mode
from reelrank.sources.files import Location

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _delete_on_exit(
            Location(spark, f"file:{tempfile.gettempdir()}").new_folder("reelrank-")
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _delete_on_exit(folder: Location) -> str:
    folder.make()
    folder.remove_if_own(at_exit=True)
    return folder.uri


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return _delete_on_exit(
        Location(spark, _get_checkpoint_dir(spark)).new_folder(f"reelrank-{purpose}-")
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so that they do not accumulate in streaming jobs."""
    folder = Location(spark, _get_checkpoint_dir(spark)).new_folder("reelrank-batch-")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove_if_own()


def materialize(
    df: DataFrame,
    session: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
    lasting: bool = False,
) -> DataFrame:
    """Materialize a DataFrame as Parquet, giving downstream plans column pruning and size statistics.

    If ``lasting`` is set, the result outlives the enclosing :func:`scratch_scope`.
    """
    spark = session or df.sparkSession
    scope = None if lasting else _scope.get()
    path = f"{scope.uri if scope else create_scratch_folder(spark, 'stage')}/{uuid.uuid4().hex}"
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. Faster than :func:`materialize` for narrow rows."""
    if _scope.get():
        return materialize(df)
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
