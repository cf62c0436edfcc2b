"""Publish the flat files that the indexer loads: exactly one per shard, ``video_0.dat`` to ``video_200.dat``.

A delivery first writes its data to a staging folder and validates the file sizes. It then logs a *plan* in
``_deliveries``, moves the data into place, and writes a *finished* marker. Every step after logging the plan is
idempotent, so any writer that finds a plan without its marker completes it. The files are safe to read if and
only if the latest plan is finished.
"""

from __future__ import annotations

import json
from typing import Any, get_args

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    zeroifnull,
)

from reelrank.functions.ranking import SHARD_COUNT
from reelrank.functions.records import RECORD_END
from reelrank.sources.files import Location
from reelrank.sources.shards import load_records, load_ragged_records, list_shard_files
from reelrank.sources.versions import (
    ARCHIVE_FOLDER,
    NotCommittedError,
    SaveMode,
    VersionedFolder,
)
from reelrank.tasks import copy_into_place

DEFAULT_PREFIX = "video_"
_SUFFIX = ".dat"
_LOG = "_deliveries"
_COPY_TASK_BYTES = 256 << 20

DeliveryPlan = dict[str, Any]


def file_names(prefix: str = DEFAULT_PREFIX) -> list[str]:
    return [f"{prefix}{bucket}{_SUFFIX}" for bucket in range(SHARD_COUNT)]


def publish_shards(
    spark: SparkSession,
    path: str,
    target: str,
    prefix: str = DEFAULT_PREFIX,
    mode: SaveMode = "errorifexists",
    run_id: str | None = None,
) -> DataFrame:
    """Publish the export in ``path`` to ``target`` as one file per shard, including empty shards.

    Existing files from any writer are modified only if ``mode`` allows it. ``append`` appends to them without
    reading them. ``replace`` archives them in the ``_replaced`` subfolder, from which they can be restored.

    Calling again resumes an interrupted delivery. With a ``run_id``, retrying a finished delivery is also
    idempotent. Returns ``bucket``, ``file_name``, the file's ``bytes``, ``added_records`` and ``added_bytes``.
    """
    if mode not in get_args(SaveMode):
        raise ValueError(f"mode must be one of {get_args(SaveMode)}, got {mode!r}")
    export = VersionedFolder.committed(spark, path)
    folder = Location(spark, target)
    files_df = list_shard_files(export)
    request = {
        "mode": mode,
        "prefix": prefix,
        "run_id": run_id,
        "added_bytes": _collect_shard_totals(files_df, F.sum("length")),
    }

    plan_files = (folder / _LOG).find("*-plan.json")
    if pending_plan := _load_pending_plan(folder):
        _execute_plan(pending_plan, folder)
        if mode != "replace" and request.items() <= pending_plan.items():
            return _build_file_listing(spark, pending_plan)
    for name in reversed(plan_files if run_id else []):
        if (plan := (folder / _LOG / name).read_json())["run_id"] == run_id and plan[
            "prefix"
        ] == prefix:
            return _build_file_listing(spark, plan)

    existing_sizes = folder.file_sizes()
    if mode == "errorifexists" and existing_sizes.keys() & file_names(prefix):
        raise FileExistsError(
            f"{target} already holds shard files; ask to append or to replace"
        )
    if mode == "append" and not (folder.mounted_path or folder.can_concatenate):
        raise ValueError(
            f"the store of {target} cannot append to files; append to the export and replace instead"
        )

    staging = folder.new_folder("_staging-")
    staging.make()
    try:
        if staging.mounted_path:
            record_counts = _assemble_in_place(export, files_df, staging)
        else:
            record_counts = _assemble_in_store(export, staging)
        _check_sizes(
            staging, list(map(str, range(SHARD_COUNT))), request["added_bytes"]
        )
    except BaseException:
        staging.remove_if_own()
        raise
    plan = request | {
        "number": f"{len(plan_files) + 1:08d}",
        "staging": staging.name,
        "added_records": record_counts,
        "kept_bytes": [
            existing_sizes.get(name, 0) if mode == "append" else 0
            for name in file_names(prefix)
        ],
    }
    (folder / _LOG).add_json(f"{plan['number']}-plan.json", plan)
    _execute_plan(plan, folder)
    return _build_file_listing(spark, plan)


def _load_pending_plan(folder: Location) -> DeliveryPlan | None:
    log_dir = folder / _LOG
    for latest_plan_file in log_dir.find("*-plan.json")[-1:]:
        if not (log_dir / latest_plan_file.replace("plan", "finished")).exists():
            return (log_dir / latest_plan_file).read_json()
    return None


def _execute_plan(plan: DeliveryPlan, folder: Location) -> None:
    staging = folder / plan["staging"]
    names = file_names(plan["prefix"])
    pending_files = {
        source: names[int(source)]
        for source in staging.file_sizes()
        if source.isdigit()
    }
    if plan["mode"] != "append":
        folder.set_aside(
            folder.file_sizes().keys() & pending_files.values(),
            f"{ARCHIVE_FOLDER}/{plan['number']}",
        )
        staging.move_files(pending_files, folder)
    elif folder.mounted_path:
        _append_in_place(plan, staging, folder)
    else:
        _append_in_store(plan, pending_files, folder)
    _check_sizes(folder, names, _final_sizes(plan))
    (folder / _LOG).add_json(f"{plan['number']}-finished.json", {})
    staging.remove_if_own()


def _final_sizes(plan: DeliveryPlan) -> list[int]:
    return [
        existing + added
        for existing, added in zip(plan["kept_bytes"], plan["added_bytes"], strict=True)
    ]


def _check_sizes(folder: Location, names: list[str], sizes: list[int]) -> None:
    """Validate file sizes. This also detects executors that wrote to local disk instead of a shared mount."""
    actual_sizes = folder.file_sizes()
    for name, expected_size in zip(names, sizes, strict=True):
        if actual_sizes.get(name) != expected_size:
            raise OSError(
                f"{folder.uri}/{name} should have {expected_size} bytes, but has {actual_sizes.get(name, 'gone missing')}"
            )


def _collect_shard_totals(rows: DataFrame, total: Column) -> list[int]:
    totals_by_bucket = dict(rows.groupBy("bucket").agg(total).collect())
    return [totals_by_bucket.get(bucket) or 0 for bucket in range(SHARD_COUNT)]


def _copy_to_offsets(parts_df: DataFrame) -> DataFrame:
    """Copy each ``source`` file of ``length`` bytes to ``target`` at ``offset``, splitting large files across tasks."""
    start_offsets = sequence(
        lit(0), greatest(col("length") - 1, lit(0)), lit(_COPY_TASK_BYTES)
    )
    ranges_df = parts_df.withColumn("start", explode(start_offsets))
    ranges_df = ranges_df.withColumn(
        "length", least(col("length") - col("start"), lit(_COPY_TASK_BYTES))
    )
    repartitioned_df = ranges_df.repartition(
        parts_df.sparkSession.sparkContext.defaultParallelism,
        "target",
        "offset",
        "start",
    )
    return repartitioned_df.mapInArrow(copy_into_place, "bucket int, records long")


def _assemble_in_place(
    export: VersionedFolder, files_df: DataFrame, staging: Location
) -> list[int]:
    """Copy each part file to its own byte range in the shard file and return the record count per shard.

    The ranges depend only on the file sizes, so tasks can write a skewed shard in parallel, no records are
    shuffled, and task retries are idempotent.
    """
    shards_df = export.spark.range(SHARD_COUNT, numPartitions=1).select(
        col("id").cast("int").alias("bucket")
    )
    preceding_window = (
        Window.partitionBy("bucket")
        .orderBy("path")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parts_df = files_df.unionByName(shards_df, allowMissingColumns=True).select(
        "bucket",
        "is_plain",
        col("path").alias("source"),
        zeroifnull("length").alias("length"),
        concat(lit(f"{staging.mounted_path}/"), "bucket").alias("target"),
        zeroifnull(F.sum("length").over(preceding_window)).alias("offset"),
    )
    counts_df = _copy_to_offsets(parts_df).unionByName(
        load_ragged_records(export).select("bucket", lit(1).alias("records"))
    )
    return _collect_shard_totals(counts_df, F.sum("records"))


def _assemble_in_store(export: VersionedFolder, staging: Location) -> list[int]:
    """Write part files in parallel and concatenate them, for stores that allow only one writer per file.

    If the store cannot concatenate, each shard is written by a single task. Records are counted during the write.
    """
    records_df = load_records(export).select("bucket", "record")
    partitioned_df = (
        records_df
        if staging.can_concatenate
        else records_df.repartitionById(SHARD_COUNT, "bucket")
    )
    observation = Observation()
    count_exprs = ", ".join(
        f"count_if(bucket = {bucket})" for bucket in range(SHARD_COUNT)
    )
    observed_df = partitioned_df.observe(
        observation, expr(f"to_json(array({count_exprs})) AS records")
    )
    observed_df.write.partitionBy("bucket").text(
        f"{staging.uri}/pieces", lineSep=RECORD_END, compression="none"
    )
    for bucket in range(SHARD_COUNT):
        part_files = staging.find(f"pieces/bucket={bucket}/part-*")
        merged_file = (
            part_files[0] if len(part_files) == 1 else f"pieces/bucket={bucket}/whole"
        )
        if len(part_files) != 1:
            staging.concatenate(merged_file, part_files)
        staging.move_files({merged_file: str(bucket)}, staging)
    return json.loads(observation.get["records"])


def _append_in_place(plan: DeliveryPlan, staging: Location, folder: Location) -> None:
    """Append the staged data at the offsets recorded in the plan, which makes retries idempotent."""
    columns = {
        "bucket": pa.array(range(SHARD_COUNT), pa.int32()),
        "is_plain": [False] * SHARD_COUNT,
        "source": [f"{staging.uri}/{bucket}" for bucket in range(SHARD_COUNT)],
        "length": plan["added_bytes"],
        "target": [
            f"{folder.mounted_path}/{name}" for name in file_names(plan["prefix"])
        ],
        "offset": plan["kept_bytes"],
    }
    _copy_to_offsets(folder.spark.createDataFrame(pa.table(columns))).write.format(
        "noop"
    ).mode("append").save()


def _append_in_store(
    plan: DeliveryPlan, pending_files: dict[str, str], folder: Location
) -> None:
    """Concatenate each shard file and its staged data into a new file. The store needs both in the same folder."""
    staging = folder / plan["staging"]
    names = file_names(plan["prefix"])
    added_files = {name: f"{staging.name}-added-{name}" for name in names}
    staging.move_files(
        {source: added_files[name] for source, name in pending_files.items()}, folder
    )
    sizes = folder.file_sizes()
    for name, expected_size in zip(names, _final_sizes(plan), strict=True):
        if sizes.get(name) != expected_size:
            merged_file = f"{staging.name}-joined-{name}"
            if sizes.get(merged_file) != expected_size:
                folder.concatenate(
                    merged_file,
                    [part for part in (name, added_files[name]) if sizes.get(part)],
                )
            folder.set_aside([name], f"{ARCHIVE_FOLDER}/{plan['number']}")
            folder.move_files({merged_file: name}, folder)
    folder.move_files(
        {name: name for name in folder.file_sizes().keys() & added_files.values()},
        staging,
    )


def _build_file_listing(spark: SparkSession, plan: DeliveryPlan) -> DataFrame:
    columns = {
        "bucket": pa.array(range(SHARD_COUNT), pa.int32()),
        "file_name": file_names(plan["prefix"]),
        "bytes": _final_sizes(plan),
        "added_records": plan["added_records"],
        "added_bytes": plan["added_bytes"],
    }
    return spark.createDataFrame(pa.table(columns))


def read_published(
    spark: SparkSession, path: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Read the published files as ``bucket`` and ``record``, splitting on blank lines as the indexer does.

    Raises if a delivery is unfinished or any shard file is missing. Large files are split across tasks.
    """
    folder = Location(spark, path)
    if _load_pending_plan(folder):
        raise NotCommittedError(f"the last delivery to {path} is unfinished")
    existing_sizes = folder.file_sizes()
    if missing_files := [
        name for name in file_names(prefix) if name not in existing_sizes
    ]:
        raise FileNotFoundError(
            f"{path} lacks {len(missing_files)} of its shard files, first {missing_files[0]}"
        )
    records_df = spark.read.schema("record string").text(folder.uri, lineSep=RECORD_END)
    bucket = col("id").cast("int")
    file_names_df = spark.range(SHARD_COUNT, numPartitions=1).select(
        bucket.alias("bucket"),
        concat(lit(prefix), bucket, lit(_SUFFIX)).alias("file_name"),
    )
    return (
        records_df.select("record", "_metadata.file_name")
        .join(broadcast(file_names_df), "file_name")
        .select("bucket", "record")
    )
