"""Tests for flat file delivery: initial publish, replace, append and crash recovery."""

from collections import Counter
from datetime import timedelta

import pytest

from reelrank.jobs.export import export_data
from reelrank.jobs.nightly import run_nightly_pipeline, publish_videos
from reelrank.operators.records import build_video_records
from reelrank.sources import delivery, files
from reelrank.sources.delivery import file_names, publish_shards, read_published
from reelrank.sources.files import Location
from reelrank.sources.run_log import read_run_log
from reelrank.sources.scan import load_table
from reelrank.sources.tables import read_table
from reelrank.sources.versions import NotCommittedError
from tests.building import (
    RUN_DAY,
    before_run_day,
    make_dataframe,
    reading,
    update,
    video,
)
from tests.comparing import to_sorted_tuples, assert_same_rows


@pytest.fixture
def target(tmp_path):
    return tmp_path / "for the indexer"


@pytest.fixture
def videos(spark):
    return make_dataframe(spark, [video(f"v{age}", age) for age in range(30, 570, 10)])


@pytest.fixture(params=["mounted", "concatenating", "one writer per file"])
def any_store(request, spark, monkeypatch):
    """Simulate each type of storage backend on the local file system."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    raw_fs_settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    settings = raw_fs_settings if request.param == "concatenating" else {}
    if request.param != "mounted":
        monkeypatch.setattr(Location, "mounted_path", None)
    for name, value in settings.items():
        hadoop_conf.set(name, value)
    assert Location(spark, ".").can_concatenate == bool(settings)
    yield request.param
    for name in settings:
        hadoop_conf.unset(name)


def read_shard_files(folder):
    return {file.name: file.read_bytes() for file in folder.glob("*.dat")}


def build_expected_shards(videos):
    records = {
        bucket: f"{record}\n\n".encode()
        for _, bucket, record in to_sorted_tuples(build_video_records(videos, RUN_DAY))
    }
    return {name: records.get(bucket, b"") for bucket, name in enumerate(file_names())}


def write_external_files(target, names):
    """Write dummy files that simulate another program's output and return the shard file contents."""
    target.mkdir()
    for name in [*names, "notes.txt"]:
        (target / name).write_text(f"old {name}\n\n")
    return read_shard_files(target)


def test_published_files_match_exported_shards(
    spark, awkward_dir, tmp_path, target, any_store, monkeypatch
):
    monkeypatch.setattr(delivery, "_COPY_TASK_BYTES", 97)
    videos = load_table(spark, awkward_dir, "videos")
    for _ in range(2):
        export_data(videos, str(tmp_path / "shards"), RUN_DAY, mode="append")
    listing = publish_shards(spark, str(tmp_path / "shards"), str(target))

    assert listing.inputFiles() == []
    assert {file.name for file in target.iterdir() if file.suffix != ".crc"} == {
        *file_names(),
        "_deliveries",
    }
    records = to_sorted_tuples(build_video_records(videos, RUN_DAY))
    for bucket, name, size, count, added_bytes in listing.collect():
        expected = [
            f"{record}\n\n".encode() for _, shard, record in records if shard == bucket
        ] * 2
        content = (target / name).read_bytes()
        assert (name, count, size, added_bytes) == (
            f"video_{bucket}.dat",
            len(expected),
            len(content),
            len(content),
        )
        for record in sorted(expected, key=len, reverse=True):
            assert record in content
            content = content.replace(record, b"", 1)
        assert content == b""


def test_delivery_requires_all_shard_files_and_is_not_overwritten_by_default(
    spark, target
):
    publish_videos(make_dataframe(spark, []), str(target), RUN_DAY)
    assert read_shard_files(target) == dict.fromkeys(file_names(), b"")
    with pytest.raises(FileExistsError):
        publish_videos(make_dataframe(spark, []), str(target), RUN_DAY)
    (target / "video_17.dat").unlink()
    with pytest.raises(FileNotFoundError, match="video_17.dat"):
        read_published(spark, str(target))


def test_interrupted_replace_resumes_without_data_loss(
    spark, videos, target, monkeypatch
):
    old_files = write_external_files(target, file_names())
    move_files = Location.move_files

    def fail_after_100_moves(source, names, destination):
        move_files(source, dict(list(names.items())[:100]), destination)
        if len(names) > 100:
            raise OSError("the job died")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="the job died"):
        patch.setattr(Location, "move_files", fail_after_100_moves)
        publish_videos(videos, str(target), RUN_DAY, mode="replace", run_id="night")
    with pytest.raises(NotCommittedError):
        read_published(spark, str(target))

    monkeypatch.setattr(files, "_own_folders", set())
    publish_videos(videos, str(target), RUN_DAY, mode="replace", run_id="night")
    assert read_shard_files(target) == build_expected_shards(videos)
    assert read_published(spark, str(target)).count() == videos.count()
    assert [
        read_shard_files(archive) for archive in (target / "_replaced").iterdir()
    ] == [old_files]
    assert (target / "notes.txt").read_text() == "old notes.txt\n\n"


def test_retried_append_is_applied_exactly_once(
    spark, videos, target, any_store, monkeypatch
):
    old_files = write_external_files(target, file_names()[::2])
    check_sizes = delivery._check_sizes
    if any_store == "one writer per file":
        with pytest.raises(ValueError, match="cannot append"):
            publish_videos(videos, str(target), RUN_DAY, mode="append")
        return

    def fail_before_commit(folder, *args):
        if folder.name == target.name:
            if any_store == "mounted":
                (target / "video_100.dat").write_bytes(
                    (target / "video_100.dat").read_bytes()[:30]
                )
            raise OSError("the job died")
        check_sizes(folder, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="the job died"):
        patch.setattr(delivery, "_check_sizes", fail_before_commit)
        publish_videos(videos, str(target), RUN_DAY, mode="append")
    monkeypatch.setattr(files, "_own_folders", set())
    publish_videos(videos, str(target), RUN_DAY, mode="append")
    assert read_shard_files(target) == {
        name: old_files.get(name, b"") + appended
        for name, appended in build_expected_shards(videos).items()
    }


def test_append_is_idempotent_per_run_id(spark, videos, target):
    for run_id in ("monday", "tuesday", "monday"):
        publish_videos(videos, str(target), RUN_DAY, mode="append", run_id=run_id)
    assert set(
        Counter(to_sorted_tuples(read_published(spark, str(target)))).values()
    ) == {2}


def test_nightly_pipeline_merges_both_feeds_in_place_idempotently(
    spark, tmp_path, target
):
    table_path = str(tmp_path / "videos")
    initial_videos = make_dataframe(spark, [video("stays", 30), video("goes", 150)])
    changes = [
        update(1, "goes", before_run_day(days=2), is_deleted=True),
        update(2, "comes", before_run_day(days=2)),
    ]
    readings = [reading(1, "comes", before_run_day(days=1), 7000)]
    feeds = make_dataframe(spark, changes, "video_updates"), make_dataframe(
        spark, readings, "video_stats"
    )
    expected = make_dataframe(
        spark,
        [
            video("stays", 30),
            changes[1]
            | {"stats_views": 7000, "ts_stats_update": before_run_day(days=1)},
        ],
    )

    run_nightly_pipeline(
        initial_videos, None, None, table_path, str(target), RUN_DAY - timedelta(days=1)
    )
    for _ in range(2):
        run_nightly_pipeline(
            read_table(spark, table_path),
            *feeds,
            table_path,
            str(target),
            RUN_DAY,
            mode="replace",
        )
        assert_same_rows(read_table(spark, table_path), expected)
        assert read_shard_files(target) == build_expected_shards(expected)
    assert [
        run.started_at < run.ended_at
        for run in read_run_log(spark, str(target)).collect()
    ] == [True] * 3


def test_empty_export_publishes_empty_files(spark, tmp_path, target, any_store):
    export_data(make_dataframe(spark, []), str(tmp_path / "shards"), RUN_DAY)
    listing = publish_shards(spark, str(tmp_path / "shards"), str(target))
    assert to_sorted_tuples(listing.select("bytes", "added_records").distinct()) == [
        (0, 0)
    ]
    assert read_shard_files(target) == dict.fromkeys(file_names(), b"")


def test_find_handles_special_characters_in_file_names(spark, tmp_path):
    names = ["a, b", "line\nbreak", "with space"]
    for name in names:
        (tmp_path / name).touch()
    folder = Location(spark, str(tmp_path))
    assert folder.find("*") == names
    assert folder.find("[al]*") == names[:2]
    assert folder.find("missing") == folder.find("missing*") == []
