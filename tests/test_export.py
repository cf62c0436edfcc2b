"""Tests for the export jobs and their output files."""

import subprocess
import sys
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit, md5

from reelrank.jobs import export
from reelrank.jobs.export import export_data, export_with_quarantine
from reelrank.jobs.records import compact_records, shard_text_records
from reelrank.jobs.upkeep import update_export
from reelrank.operators.audit import compare_shards
from reelrank.operators.records import build_video_records
from reelrank.operators.selection import ExportFilter
from reelrank.sources.run_log import read_run_log
from reelrank.sources.schemas import SchemaError
from reelrank.sources.shards import read_shards, write_shards
from reelrank.sources.tables import read_table
from reelrank.sources.versions import NotCommittedError, VersionedFolder
from tests.building import (
    RUN_DAY,
    before_run_day,
    make_dataframe,
    update,
    video,
    write_tables,
)
from tests.comparing import to_sorted_tuples, assert_same_rows, to_dict_by_key


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "not yet" / "shards")


@pytest.fixture
def videos(spark):
    return make_dataframe(spark, [video(f"v{i}", 300 + i % 9) for i in range(40)])


def read_part_files(folder):
    parts = Path(folder).glob("segment=*/framing=*/bucket=*/part-*")
    return {part: part.read_bytes() for part in parts}


def test_shard_records_are_utf8_and_end_with_blank_line(spark, folder):
    videos = make_dataframe(spark, [video("a", video_title="Ден 😀")] * 2).coalesce(1)
    export_data(videos, folder, RUN_DAY)
    [(file, content)] = read_part_files(folder).items()
    assert file.parent.name == "bucket=100"
    assert (
        content
        == 2 * f"{build_video_records(videos, RUN_DAY).first().record}\n\n".encode()
    )


def test_missing_column_fails_before_writing(videos, folder):
    with pytest.raises(SchemaError, match="video_text"):
        export_data(videos.drop("video_text"), folder, RUN_DAY)
    assert not Path(folder).exists()


@pytest.mark.parametrize(
    ("bucket", "record"), [(201, "r"), (-1, "r"), (None, "r"), (5, None)]
)
def test_write_shards_rejects_invalid_bucket_or_null_record(
    spark, folder, bucket, record
):
    invalid_df = (
        spark.range(1)
        .select(lit(bucket).cast("int"), lit(record).cast("string"))
        .toDF("bucket", "record")
    )
    with pytest.raises(PySparkException, match="shard 0-200"):
        write_shards(invalid_df, folder)


def test_hot_shard_is_written_and_read_in_parallel(spark, folder, configure):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.files.maxPartitionBytes": "1001",
        }
    )
    text = concat(lit("video_id="), "id", lit("\nx="), md5(col("id").cast("string")))
    records = spark.range(2000, numPartitions=8).select(
        lit(0).alias("bucket"), text.alias("record")
    )
    write_shards(records, folder)
    assert len(read_part_files(folder)) >= 4
    assert_same_rows(read_shards(spark, folder).drop("video_id"), records)


def test_overwrite_requires_replace_mode_and_replaces_all_files(spark, videos, folder):
    export_data(videos, folder, RUN_DAY - timedelta(days=90))
    with pytest.raises(FileExistsError):
        export_data(videos, folder, RUN_DAY)
    old_files = read_part_files(folder)
    export_data(videos, folder, RUN_DAY, mode="replace")
    assert_same_rows(read_shards(spark, folder), build_video_records(videos, RUN_DAY))
    assert not old_files.keys() & read_part_files(folder).keys()
    runs = read_run_log(spark, folder).collect()
    assert [(run.status, run.started_at < run.ended_at) for run in runs] == [
        ("finished", True)
    ] * 2


def test_append_preserves_existing_files(spark, videos, folder):
    export_data(videos, folder, RUN_DAY)
    old_files = read_part_files(folder)
    export_data(videos, folder, RUN_DAY, mode="append")
    assert old_files.items() < read_part_files(folder).items()
    assert set(Counter(to_sorted_tuples(read_shards(spark, folder))).values()) == {2}


def test_paused_run_is_uncommitted_and_resumes_without_rewriting_segments(
    spark, videos, folder
):
    run_options = {
        "as_of": RUN_DAY,
        "mode": "append",
        "run_id": "nightly",
        "instalments": 3,
    }
    assert not export_data(videos, folder, **run_options, stop_after=2)
    uncommitted_files = read_part_files(folder)
    assert uncommitted_files
    with pytest.raises(NotCommittedError):
        read_shards(spark, folder)
    assert to_sorted_tuples(
        read_run_log(spark, folder).select("status", "ended_at")
    ) == [("stopped", None)]

    assert export_data(videos, folder, **run_options)
    assert export_data(videos, folder, **run_options)
    assert len(list(Path(folder).glob("segment=*"))) == 3
    assert uncommitted_files.items() < read_part_files(folder).items()
    assert_same_rows(read_shards(spark, folder), build_video_records(videos, RUN_DAY))
    assert to_sorted_tuples(
        read_run_log(spark, folder).select("status", "attempts")
    ) == [("finished", 2)]


def test_retry_after_failed_write_leaves_no_truncated_or_duplicate_records(
    spark, videos, folder, monkeypatch
):
    write_segment = export.write_segment

    def fail_mid_write(*args):
        # Simulate a writer crash by leaving truncated files behind.
        write_segment(*args)
        for file, content in read_part_files(folder).items():
            file.write_bytes(content[: len(content) // 3])
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(export, "write_segment", fail_mid_write)
        export_data(videos, folder, RUN_DAY, mode="append")
    assert read_run_log(spark, folder).first().status == "failed"
    export_data(videos, folder, RUN_DAY, mode="append")
    assert_same_rows(read_shards(spark, folder), build_video_records(videos, RUN_DAY))
    assert len(VersionedFolder(spark, folder).retired()) == 1


def test_segments_from_different_run_day_are_not_reused(spark, videos, folder):
    export_data(
        videos,
        folder,
        RUN_DAY - timedelta(days=9),
        run_id="nightly",
        instalments=2,
        stop_after=1,
    )
    export_data(videos, folder, RUN_DAY, run_id="nightly", instalments=2)
    assert_same_rows(read_shards(spark, folder), build_video_records(videos, RUN_DAY))


def test_run_id_is_reusable_across_run_days(spark, videos, folder):
    for day in (RUN_DAY - timedelta(days=1), RUN_DAY):
        export_data(videos, folder, day, mode="replace", run_id="nightly")
    assert_same_rows(read_shards(spark, folder), build_video_records(videos, RUN_DAY))


def test_update_rewrites_only_files_with_stale_records(spark, folder):
    other_shard_video = video("stays", 30)
    same_shard_video = video("neighbour", 300, video_title="two\n\nparts")
    videos = make_dataframe(
        spark,
        [other_shard_video, same_shard_video, video("moves", 300), video("goes", 150)],
    )
    changes = [
        update(1, "moves", before_run_day(days=1), stats_views=5000),
        update(2, "goes", before_run_day(days=1), is_deleted=True),
        update(3, "comes", before_run_day(days=1), age=30),
    ]
    updates = make_dataframe(spark, changes, "video_updates")
    export_data(videos, folder, RUN_DAY)
    unaffected_parts = VersionedFolder(spark, folder).parts_in([190])

    assert update_export(videos, updates, folder, RUN_DAY) == 2
    expected_videos = make_dataframe(
        spark, [other_shard_video, same_shard_video, changes[0], changes[2]]
    )
    assert_same_rows(
        read_shards(spark, folder), build_video_records(expected_videos, RUN_DAY)
    )
    assert set(unaffected_parts) < set(VersionedFolder(spark, folder).parts)

    files_after_update = read_part_files(folder)
    assert update_export(videos, updates, folder, RUN_DAY) == 0
    assert read_part_files(folder) == files_after_update


def test_update_preserves_unaffected_part_files_and_removes_stale_record_with_blank_line(
    spark, folder
):
    rows = [
        video("a"),
        video("b", video_title="stale\n\ntitle"),
        video("c", video_title="two\n\nparts"),
    ]
    export_data(make_dataframe(spark, [video("earlier")]), folder, RUN_DAY)
    old_files = read_part_files(folder)
    export_data(make_dataframe(spark, rows), folder, RUN_DAY, mode="append")
    updates = make_dataframe(
        spark, [update(1, "b", before_run_day(days=1))], "video_updates"
    )

    assert update_export(make_dataframe(spark, rows), updates, folder, RUN_DAY) == 1
    expected = build_video_records(
        make_dataframe(spark, [video("earlier"), rows[0], video("b"), rows[2]]), RUN_DAY
    )
    assert_same_rows(read_shards(spark, folder), expected)
    assert old_files.items() < read_part_files(folder).items()
    assert sorted(read_part_files(folder).values()) == sorted(
        f"{row.record}\n\n".encode() for row in expected.collect()
    )


def test_compare_shards_detects_missing_duplicate_modified_and_unexpected_records(
    spark,
):
    unchanged, missing, duplicate, modified, unexpected = (
        video("a", age) for age in (30, 60, 90, 120, 150)
    )
    datasets = [unchanged, missing, duplicate, modified], [
        unexpected,
        duplicate,
        modified | {"video_text": ""},
        duplicate,
        unchanged,
    ]
    comparison = compare_shards(
        *(
            build_video_records(make_dataframe(spark, rows), RUN_DAY)
            for rows in datasets
        )
    )
    mismatches = [
        (150, 0, 1, False),
        (160, 1, 1, False),
        (170, 1, 2, False),
        (180, 1, 0, False),
    ]
    assert to_sorted_tuples(comparison) == [*mismatches, (190, 1, 1, True)]


def test_quarantine_preserves_all_columns(spark, folder, tmp_path):
    videos = make_dataframe(
        spark,
        [
            video("ok"),
            video("cr", video_tags="a\r"),
            video("tag", video_title="hashtags="),
        ],
    )
    export_with_quarantine(videos, folder, str(tmp_path / "held"), RUN_DAY)
    quarantined = read_table(spark, str(tmp_path / "held"))
    assert to_dict_by_key(quarantined, "video_id", "status") == {
        "cr": "line_break",
        "tag": "routing_text",
    }
    assert_same_rows(quarantined.drop("status"), videos.filter("video_id != 'ok'"))


@pytest.mark.parametrize(
    ("job", "reasons"),
    [
        (shard_text_records, {1: "empty", 2: "out_of_range"}),
        (compact_records, {1: "malformed", 2: "malformed", 3: "no_id"}),
    ],
)
def test_invalid_text_records_are_written_to_rejects(
    spark, folder, tmp_path, job, reasons
):
    record_without_id = (
        build_video_records(make_dataframe(spark, [video(None)]), RUN_DAY)
        .first()
        .record
    )
    texts = {1: " \n", 2: "hashtags=xrank201 a b", 3: record_without_id}
    rows = [
        {"record_id": record_id, "run_day": RUN_DAY, "record_text": text}
        for record_id, text in texts.items()
    ]
    job(make_dataframe(spark, rows, "shard_records"), folder, str(tmp_path / "rejects"))
    rejects = read_table(spark, str(tmp_path / "rejects"))
    assert to_dict_by_key(rejects, "record_id", "reason") == reasons
    assert to_dict_by_key(rejects, "record_id", "record_text").items() <= texts.items()


def test_replace_archives_files_from_previous_process_and_hides_them_from_direct_reads(
    spark, folder, tmp_path
):
    write_tables(tmp_path, videos=[video("old"), video("ragged", video_title="a\n\nb")])
    export_args = [
        "export",
        "--source",
        str(tmp_path / "videos.parquet"),
        "--output",
        folder,
    ]
    subprocess.run(
        [sys.executable, "-m", "reelrank", *export_args],
        cwd=Path(__file__).parents[1],
        check=True,
    )
    old_files = read_part_files(folder)
    external_file = Path(folder, "_notes.txt")
    external_file.write_text("not ours")
    new_videos = make_dataframe(spark, [video("new", video_title="c\n\nd")])
    export_data(new_videos, folder, RUN_DAY, mode="replace")

    [row] = spark.read.text(folder, wholetext=True).collect()
    assert row.value == f"{build_video_records(new_videos, RUN_DAY).first().record}\n\n"
    [archive] = Path(folder, "_replaced").iterdir()
    assert sorted(read_part_files(archive).values()) == sorted(old_files.values())
    assert external_file.read_text() == "not ours"


@pytest.mark.parametrize(
    ("selection", "offence"),
    [
        (ExportFilter(region="XA"), {"safe_blocked": "[XA]"}),
        (ExportFilter(safe_records=True), {"video_title": "a\nb"}),
    ],
)
def test_update_enforces_original_export_settings(spark, folder, selection, offence):
    videos = make_dataframe(spark, [video("turns bad"), video("turns good", **offence)])
    changes = [
        update(1, "turns bad", before_run_day(days=1), **offence),
        update(2, "comes bad", before_run_day(days=1), **offence),
    ]
    changes += [
        update(3 + i, video_id, before_run_day(days=1), age=900)
        for i, video_id in enumerate(["turns good", *"abcd"])
    ]
    updates = make_dataframe(spark, changes, "video_updates")
    export_data(videos, folder, RUN_DAY, seed=5, selection=selection)

    update_export(videos, updates, folder)
    assert_same_rows(
        read_shards(spark, folder),
        build_video_records(make_dataframe(spark, changes[2:]), RUN_DAY, 5),
    )
    for conflicting_settings in ({"as_of": RUN_DAY + timedelta(days=1)}, {"seed": 0}):
        with pytest.raises(ValueError, match="export it again"):
            update_export(videos, updates, folder, **conflicting_settings)
    with pytest.raises(ValueError, match="was exported with"):
        export_data(videos, folder, RUN_DAY, mode="append")


def test_update_moves_videos_into_and_out_of_quarantine(spark, folder, tmp_path):
    quarantine_path = str(tmp_path / "held")
    unsafe_fields = {"video_title": "a\nb"}
    videos = make_dataframe(
        spark,
        [
            video("turns bad"),
            *(
                video(video_id, **unsafe_fields)
                for video_id in ("mended", "deleted", "stays")
            ),
        ],
    )
    changes = [
        update(1, "turns bad", before_run_day(days=1), video_title="hashtags="),
        update(2, "mended", before_run_day(days=1)),
    ]
    changes += [
        update(3, "deleted", before_run_day(days=1), **unsafe_fields)
        | {"is_deleted": True}
    ]
    updates = make_dataframe(spark, changes, "video_updates")
    export_with_quarantine(videos, folder, quarantine_path, RUN_DAY)

    for _ in range(2):
        update_export(videos, updates, folder, quarantine_path=quarantine_path)
        quarantined = read_table(spark, quarantine_path)
        assert quarantined.columns == [*videos.columns, "status"]
        assert to_dict_by_key(quarantined, "video_id", "status") == {
            "turns bad": "routing_text",
            "stays": "line_break",
        }
        assert [row.video_id for row in read_shards(spark, folder).collect()] == [
            "mended"
        ]

    export_data(videos, folder, RUN_DAY, mode="replace")
    with pytest.raises(ValueError, match="without a quarantine"):
        update_export(videos, updates, folder, quarantine_path=quarantine_path)
