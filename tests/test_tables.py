"""Tests for atomic, idempotent table writes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, inline, lit, raise_error, struct

from reelrank.sources import files, tables
from reelrank.sources.tables import (
    compact_partitions,
    read_table,
    replace_partitions,
    upsert_rows,
    write_table,
)
from reelrank.sources.versions import NotCommittedError, VersionedFolder, WriteId
from tests.comparing import to_sorted_tuples


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a table")


@pytest.fixture
def rows(spark):
    def make_rows(*pairs):
        structs = (struct(lit(key), lit(value).cast("string")) for key, value in pairs)
        return spark.range(1, numPartitions=1).select(
            inline(array(*structs)).alias("key", "value")
        )

    return make_rows


def test_save_modes(spark, rows, path):
    with pytest.raises(NotCommittedError):
        read_table(spark, path)
    write_table(rows((1, "a")), path)
    with pytest.raises(FileExistsError):
        write_table(rows((2, "b")), path)
    with pytest.raises(ValueError, match="mode must be"):
        write_table(rows((2, "b")), path, "overwrite")
    with pytest.raises(ValueError, match="does not fit"):
        write_table(spark.range(1), path, "append")
    write_table(rows((2, "b")), path, "append")
    assert to_sorted_tuples(read_table(spark, path)) == [(1, "a"), (2, "b")]
    write_table(read_table(spark, path).filter("key = 2"), path, "replace")
    assert to_sorted_tuples(read_table(spark, path)) == [(2, "b")]


def test_rejects_path_with_glob_characters(rows, path):
    with pytest.raises(ValueError, match="as a pattern"):
        write_table(rows((1, "a")), f"{path}[1]")


def test_failed_replace_leaves_table_readable(spark, rows, path):
    write_table(rows((1, "a")), path)
    with pytest.raises(PySparkException, match="lost"):
        write_table(
            rows((2, "b")).withColumn("value", raise_error("lost").cast("string")),
            path,
            "replace",
        )
    assert to_sorted_tuples(read_table(spark, path)) == [(1, "a")]


def test_writes_are_idempotent_per_writer_and_sequence(spark, rows, path):
    for index, write_id in enumerate(
        [WriteId("a", 0), WriteId("a", 0), WriteId("b", 0), WriteId("a", 1)]
    ):
        write_table(rows((index, None)), path, "append", write_id=write_id)
    assert [key for key, _ in to_sorted_tuples(read_table(spark, path))] == [0, 2, 3]


def test_finds_latest_version_and_rejects_stale_writer(spark, path):
    for expected_version in range(11):
        folder = VersionedFolder(spark, path)
        assert folder.version == expected_version
        folder.commit([])
    VersionedFolder(spark, path).commit([])
    with pytest.raises(FileExistsError):
        folder.commit([])


def test_replaces_only_specified_partitions(spark, rows, path):
    write_table(rows((1, "a"), (2, "b"), (3, "c"), (12, "d")), path, partition_by="key")
    replace_partitions(rows((2, "new")), path, "key", [2, 3])
    assert to_sorted_tuples(read_table(spark, path)) == [
        (1, "a"),
        (2, "new"),
        (12, "d"),
    ]
    assert to_sorted_tuples(read_table(spark, path, [2, 3])) == [(2, "new")]
    assert [
        name.rpartition("/")[2] for name in VersionedFolder(spark, path).retired()
    ] == ["key=2", "key=3"]


def test_compacts_only_fragmented_partitions(spark, rows, path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PIECES", 3)
    batches = [[(1, "a"), (2, "b")], [(1, "a"), (2, "c")], [(1, "d")]]
    for batch in batches:
        write_table(rows(*batch), path, "append", partition_by="key")
        compact_partitions(spark, path, "key")
    folder = VersionedFolder(spark, path)
    assert (len(folder.parts_in([1])), len(folder.parts_in([2]))) == (1, 2)
    assert to_sorted_tuples(read_table(spark, path)) == sorted(
        row for batch in batches for row in batch
    )


@pytest.mark.parametrize("kind", ["appends", "partitions", "upserts"])
def test_compaction_merges_unevenly_sized_parts_into_one(
    spark, rows, path, monkeypatch, kind
):
    monkeypatch.setattr(tables, "MAX_PIECES", 3)
    large_df = spark.range(10, 20_000).selectExpr(
        "int(id) AS key", "md5(string(id)) AS value"
    )
    batches = [
        large_df,
        *(rows((key, "small")) for key in range(3 if kind == "upserts" else 2)),
    ]
    for batch_df in batches:
        if kind == "upserts":
            upsert_rows(batch_df, path, "key")
        elif kind == "appends":
            write_table(batch_df, path, "append")
            tables.compact_table(spark, path)
        else:
            write_table(
                batch_df.withColumn("day", lit(1)), path, "append", partition_by="day"
            )
            compact_partitions(spark, path, "day")
    assert len(VersionedFolder(spark, path).parts) == 1
    assert to_sorted_tuples(read_table(spark, path).drop("day")) == sorted(
        row for df in batches for row in to_sorted_tuples(df)
    )


def test_files_from_previous_process_are_retired_but_not_deleted(
    spark, rows, path, monkeypatch
):
    write_table(rows((1, "a")), path)
    monkeypatch.setattr(files, "_own_folders", set())
    write_table(rows((2, "b")), path, "replace")
    [retired_path] = VersionedFolder(spark, path).retired()
    assert to_sorted_tuples(spark.read.parquet(retired_path).drop("segment")) == [
        (1, "a")
    ]
    assert to_sorted_tuples(spark.read.parquet(path).drop("segment")) == [(2, "b")]
    assert to_sorted_tuples(read_table(spark, path)) == [(2, "b")]


def test_upserts_replace_by_key_and_are_compacted(spark, rows, path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PIECES", 3)
    expected = {}
    for batch_id in range(8):
        batch = {
            batch_id % 3: None if batch_id % 2 else str(batch_id),
            10 + batch_id: "new",
        }
        expected |= batch
        upsert_rows(rows(*batch.items()), path, "key", WriteId("stream", batch_id))
        assert to_sorted_tuples(read_table(spark, path)) == sorted(expected.items())
        assert len(VersionedFolder(spark, path).parts) <= 3
    with pytest.raises(ValueError, match="kept by upserts"):
        write_table(rows((1, "a")), path, "append")
