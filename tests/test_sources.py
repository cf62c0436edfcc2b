"""Test source table loading, schema validation and the shared scratch directory."""

import logging
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit
from pyspark.sql.datasource import DataSource, DataSourceReader
from pyspark.sql.types import StructType

from reelrank.sources.files import Location
from reelrank.sources.scan import scan_videos, repartition_if_small
from reelrank.sources.schemas import (
    EXPORT_COLUMNS,
    VIDEOS_SCHEMA,
    SchemaError,
    enforce_schema,
)
from reelrank.sources.scratch import checkpointed, create_scratch_folder, scratch_scope
from reelrank.sources.tables import write_table
from tests.building import make_dataframe, video
from tests.comparing import to_sorted_tuples, assert_same_rows


@pytest.fixture
def videos(spark):
    return make_dataframe(
        spark,
        [
            video("a", video_text="x\n", stats_views=2**40),
            {"video_id": "b", "video_title": ""},
        ],
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_columns_are_resolved_by_name_across_formats(
    spark, videos, tmp_path, caplog, file_format
):
    path = str(tmp_path / "videos")
    videos.select(lit(1).alias("extra"), *reversed(videos.columns)).write.format(
        file_format
    ).save(path)
    with caplog.at_level(logging.INFO, "reelrank"):
        assert_same_rows(
            scan_videos(spark, file_format, path=path), videos.select(*EXPORT_COLUMNS)
        )
    assert "extra: integer" in caplog.text


@pytest.mark.parametrize(
    ("file_format", "options"),
    [("json", {}), ("csv", {"multiLine": True, "nullValue": "NULL"})],
)
def test_untyped_formats_are_read_with_the_declared_schema(
    spark, videos, tmp_path, file_format, options
):
    path = str(tmp_path / "videos")
    videos.write.save(path, file_format, ignoreTrailingWhiteSpace=False, **options)
    assert_same_rows(
        scan_videos(spark, file_format, VIDEOS_SCHEMA, path=path, **options),
        videos.select(*EXPORT_COLUMNS),
    )


def test_scan_reads_catalog_table(spark, videos):
    videos.createOrReplaceTempView("catalogued")
    assert scan_videos(spark, "table", path="catalogued").count() == 2


def test_scan_reads_latest_committed_version(spark, videos, tmp_path):
    write_table(videos, str(tmp_path))
    videos.write.parquet(str(tmp_path / "segment=v0000000002-uncommitted"))
    assert scan_videos(spark, path=str(tmp_path)).count() == 2


def test_schema_error_lists_all_invalid_columns(videos):
    invalid_df = videos.drop("video_tags").withColumn("stats_views", lit("12"))
    with pytest.raises(
        SchemaError, match="video_tags is missing; stats_views is string, not bigint"
    ):
        enforce_schema(invalid_df)


def test_enforce_schema_applies_lossless_casts(videos):
    # This wall-clock time does not exist in the session time zone: it falls in a daylight saving gap.
    local_time = expr("TIMESTAMP_NTZ '2016-09-25 03:00:00.000001'")
    input_df = videos.limit(1).withColumns(
        {"stats_likes": lit(7), "ts_video_published": local_time}
    )
    result_df = enforce_schema(input_df, ["stats_likes", "ts_video_published"])
    assert result_df.dtypes == [
        ("stats_likes", "bigint"),
        ("ts_video_published", "timestamp"),
    ]
    assert to_sorted_tuples(result_df) == [(7, datetime(2016, 9, 25, 3, 0, 0, 1, UTC))]


def test_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    large_df = spark.range(100, numPartitions=parallelism + 1)
    assert repartition_if_small(large_df, "id") is large_df
    assert (
        repartition_if_small(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_scratch_dir_is_under_checkpoint_root(spark):
    scratch_dir = create_scratch_folder(spark, "test")
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or str(
        Path(spark.sparkContext.getCheckpointDir()).parent
    )
    assert scratch_dir.startswith(Location(spark, root_dir).uri)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_scratch_scope_removes_checkpoints_on_exit(spark):
    with scratch_scope(spark):
        file = Location(spark, checkpointed(spark.range(3)).inputFiles()[0])
        assert file.exists()
    assert not file.exists()


def test_remove_if_own_preserves_external_directory(spark, tmp_path):
    Location(spark, str(tmp_path)).remove_if_own()
    assert tmp_path.exists()


def test_scan_supports_connector_configured_only_by_options(spark):
    fields = [VIDEOS_SCHEMA[name] for name in EXPORT_COLUMNS]

    class Reader(DataSourceReader):
        def __init__(self, name):
            self.name = name

        def read(self, partition):
            yield (self.name, *[None] * (len(fields) - 1))

    class Keyspace(DataSource):
        def schema(self):
            return StructType(fields)

        def reader(self, schema):
            return Reader(f"{self.options['keyspace']}.{self.options['table']}")

    spark.dataSource.register(Keyspace)
    videos = scan_videos(spark, "Keyspace", keyspace="catalogue", table="videos")
    assert [row.video_id for row in videos.collect()] == ["catalogue.videos"]
