"""Test that streaming results are independent of arrival order, batching and restarts."""

import random
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelrank.jobs.export import export_data, export_for_region
from reelrank.jobs.upkeep import compact_export
from reelrank.operators.records import build_video_records
from reelrank.plans import streams, streams_sql
from reelrank.plans.registry import QUERIES
from reelrank.sources.schemas import VIDEO_STATS_SCHEMA, VIDEO_UPDATES_SCHEMA
from reelrank.sources.shards import append_shards, read_shards, refresh_shards
from reelrank.sources.tables import read_table, table_exists
from reelrank.sources.versions import VersionedFolder
from reelrank.streaming.feeds import read_parquet_stream
from reelrank.streaming.readings import (
    read_late_readings,
    read_trending,
    track_scores,
    track_trending,
)
from reelrank.streaming.rescoring import read_rescored, rescore_updates
from reelrank.streaming.updates import (
    track_hourly_feed_counts,
    export_updates,
    read_exported_updates,
    read_live_videos,
    upsert_videos,
)
from tests.building import (
    RUN_DAY,
    before_run_day,
    make_arrow_table,
    make_dataframe,
    reading,
    update,
    video,
)
from tests.comparing import to_sorted_tuples, assert_same_rows, to_dict_by_key, run_sql


def crash_after_next_commit(start_query, monkeypatch):
    """Fail a micro-batch after its first output commit, before Spark checkpoints it as complete."""
    original_commit = VersionedFolder.commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise OSError("the job died")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the job died"
    ):
        patch.setattr(VersionedFolder, "commit", commit_and_fail)
        start_query().awaitTermination()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_stream_matches_sql_after_out_of_order_delivery_and_crash(
    spark, awkward_dir, monkeypatch, name
):
    def replay_in_random_order(feeds, start_query):
        tables = {
            input_dir.removeprefix("file:"): feed.toArrow()
            for input_dir, feed in feeds.items()
        }
        for batch_index in range(3):
            for input_dir, table in tables.items():
                row_order = random.Random(7).sample(
                    range(table.num_rows), table.num_rows
                )
                pq.write_table(
                    table.take(row_order[batch_index::3]),
                    f"{input_dir}/{batch_index}.parquet",
                )
            if batch_index == 1:
                crash_after_next_commit(start_query, monkeypatch)
            start_query().awaitTermination()

    monkeypatch.setattr(streams, "replay", replay_in_random_order)
    assert_same_rows(
        QUERIES[name](spark, awkward_dir),
        run_sql(awkward_dir, getattr(streams_sql, name.upper())),
    )


class Inbox:
    def __init__(self, spark, folder, table, schema):
        self.folder, self.table = folder / table, table
        self.folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self.folder), schema)

    def deliver(self, *rows):
        staging_path = self.folder / ".draft"
        pq.write_table(make_arrow_table(self.table, list(rows)), staging_path)
        staging_path.rename(self.folder / f"{time.time_ns()}.parquet")


@pytest.fixture
def changes(spark, tmp_path):
    return Inbox(spark, tmp_path, "video_updates", VIDEO_UPDATES_SCHEMA)


@pytest.fixture
def polls(spark, tmp_path):
    return Inbox(spark, tmp_path, "video_stats", VIDEO_STATS_SCHEMA)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def test_updates_are_appended_to_existing_export_exactly_once(
    spark, changes, output, checkpoint, monkeypatch
):
    def start_query():
        return export_updates(
            changes.stream, output, f"{output}-journal", checkpoint, RUN_DAY
        )

    export_data(make_dataframe(spark, [video("old")]), output, RUN_DAY)
    first_update = update(1, "a", before_run_day(days=400))
    same_text_update = update(2, "a", None)
    changes.deliver(first_update, first_update)
    crash_after_next_commit(start_query, monkeypatch)
    crash_after_next_commit(start_query, monkeypatch)
    changes.deliver(
        same_text_update,
        first_update,
        update(3, "b", before_run_day(days=0), is_deleted=True),
    )
    start_query().awaitTermination()
    assert to_sorted_tuples(read_shards(spark, output).select("video_id")) == [
        ("a",),
        ("a",),
        ("old",),
    ]


def test_read_exported_updates_exposes_duplicate_and_missing_records(
    spark, changes, output, checkpoint
):
    def read_exported_ids():
        return to_sorted_tuples(
            read_exported_updates(spark, output, f"{output}-journal").select(
                "update_id", "video_id"
            )
        )

    changes.deliver(update(1, "a", None), update(2, "a", None), update(3, "b", None))
    export_updates(
        changes.stream, output, f"{output}-journal", checkpoint, RUN_DAY
    ).awaitTermination()
    assert read_exported_ids() == [(1, "a"), (2, "a"), (3, "b")]
    append_shards(
        build_video_records(make_dataframe(spark, [video("a")]), RUN_DAY), output
    )
    assert read_exported_ids() == [(None, "a"), (1, "a"), (2, "a"), (3, "b")]
    refresh_shards(
        build_video_records(make_dataframe(spark, [video("a")]), RUN_DAY), output
    )
    assert read_exported_ids() == [(1, "a"), (2, None), (3, None)]


def test_file_and_part_counts_stay_bounded_over_fifty_batches(
    spark, changes, output, checkpoint
):
    journal = f"{output}-journal"
    export_for_region(make_dataframe(spark, []), output, "XA", RUN_DAY)
    for n in range(50):
        title = f"take\n\n{n}" if n % 10 == 3 else f"take {n}"
        unsafe_update = update(100 + n, "b", None, safe_alcohol=True)
        changes.deliver(update(n, "a", None, video_title=title), unsafe_update)
    stream_df = (
        spark.readStream.schema(VIDEO_UPDATES_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(changes.folder))
    )
    export_updates(stream_df, output, journal, checkpoint, RUN_DAY).awaitTermination()

    for path in (output, journal):
        assert len(VersionedFolder(spark, path).parts) <= 16
        assert len(list(Path(path).rglob("part-*"))) <= 32
    exported_df = read_exported_updates(spark, output, journal)
    assert to_sorted_tuples(exported_df.select("update_id", "video_id")) == [
        (n, "a") for n in range(50)
    ]
    with pytest.raises(ValueError, match="journal"):
        compact_export(spark, output)
    compact_export(spark, output, journal)
    [latest_row] = read_shards(spark, output).collect()
    assert "video_title=take 49\n" in latest_row.record


def test_track_scores_reuses_video_snapshot_and_rejects_changed_run_day(
    spark, polls, output, checkpoint
):
    videos = make_dataframe(spark, [video("a")])
    unreadable_df = videos.filter("raise_error('the table was scanned again') IS NULL")
    steps = [
        (videos, False, 1000, {"a": 101}),
        (unreadable_df, False, 2000, {"a": 102}),
        (
            make_dataframe(spark, [video("a"), video("new", 30)]),
            True,
            3000,
            {"a": 103, "new": 193},
        ),
    ]
    for df, reload_videos, views, expected in steps:
        polls.deliver(
            *(
                reading(views + n, video_id, before_run_day(days=1), views)
                for n, video_id in enumerate(["a", "new"])
            )
        )
        track_scores(
            df, polls.stream, output, checkpoint, RUN_DAY, reload_videos=reload_videos
        ).awaitTermination()
        assert (
            to_dict_by_key(read_table(spark, output), "video_id", "score") == expected
        )
    with pytest.raises(ValueError, match="this stream runs with"):
        track_scores(
            videos, polls.stream, output, checkpoint, RUN_DAY + timedelta(days=1)
        )


def test_small_batch_does_not_rewrite_daily_partition(spark, polls, output, checkpoint):
    for offset, count in ((0, 500), (1000, 10)):
        polls.deliver(
            *(
                reading(offset + n, f"v{n}", before_run_day(hours=5), offset)
                for n in range(count)
            )
        )
        track_trending(polls.stream, output, checkpoint).awaitTermination()
    assert sorted(
        pq.read_metadata(file).num_rows
        for file in Path(output, "spans").rglob("part-*")
    ) == [10, 500]
    assert read_trending(spark, output).count() == 10


def test_stale_update_does_not_restore_deleted_video(
    spark, changes, output, checkpoint
):
    videos = make_dataframe(spark, [video("a"), video("b")])
    steps = [
        (update(5, "a", before_run_day(days=2), is_deleted=True), {"b": None}),
        (update(9, "a", before_run_day(days=3)), {"b": None}),
        (update(4, "a", before_run_day(days=2)), {"b": None}),
        (update(6, "a", before_run_day(days=2)), {"a": 6, "b": None}),
    ]
    for message, expected in steps:
        changes.deliver(message)
        upsert_videos(
            videos, changes.stream, output, checkpoint, RUN_DAY
        ).awaitTermination()
        assert (
            to_dict_by_key(read_live_videos(spark, output), "video_id", "update_id")
            == expected
        )
    with pytest.raises(ValueError, match="this stream runs with"):
        upsert_videos(
            videos, changes.stream, output, checkpoint, RUN_DAY + timedelta(days=1)
        )


def test_only_readings_over_a_day_late_go_to_the_side_output(
    spark, polls, output, checkpoint
):
    noon = before_run_day(days=9, hours=12)
    day = timedelta(days=1)
    polls.deliver(
        reading(1, "a", noon, 10), reading(2, "ahead", before_run_day(days=-300), 1)
    )
    track_trending(polls.stream, output, checkpoint).awaitTermination()
    polls.deliver(
        reading(3, "a", noon, 15, ts_received=noon + day),
        reading(4, "a", noon, 99, ts_received=noon + day + timedelta(microseconds=1)),
    )
    track_trending(polls.stream, output, checkpoint).awaitTermination()
    assert to_sorted_tuples(read_trending(spark, output)) == [(noon.date(), 1, "a", 5)]
    assert to_sorted_tuples(read_late_readings(spark, output).select("reading_id")) == [
        (4,)
    ]


def test_late_reading_replaces_match_if_closer_to_update_time(
    spark, changes, polls, output, checkpoint
):
    update_time = before_run_day(days=5, hours=1)
    steps = [
        (polls, reading(1, "a", update_time + timedelta(hours=24), 1000), {}),
        (changes, update(1, "a", update_time), {1: 101}),
        (polls, reading(2, "a", update_time + timedelta(hours=2), 2000), {1: 102}),
        (polls, reading(3, "a", update_time + timedelta(hours=30), 3000), {1: 102}),
        (polls, reading(4, "a", update_time - timedelta(hours=30), 4000), {1: 102}),
    ]
    for source, row, expected in steps:
        source.deliver(row)
        rescore_updates(
            changes.stream, polls.stream, output, checkpoint, RUN_DAY
        ).awaitTermination()
        assert (
            to_dict_by_key(read_rescored(spark, output), "update_id", "new_score")
            == expected
        )


def test_query_with_trigger_interval_stays_active(spark, changes, output, checkpoint):
    query = track_hourly_feed_counts(
        changes.stream, output, checkpoint, every="100 milliseconds"
    )
    try:
        for delivery_count in (1, 2):
            changes.deliver(update(1, "a", before_run_day(days=1)))
            deadline = time.monotonic() + 60
            while not (
                table_exists(spark, output)
                and read_table(spark, output).first().deliveries == delivery_count
            ):
                assert query.isActive and time.monotonic() < deadline
                time.sleep(0.1)
        assert read_table(spark, output).first().messages == 1
    finally:
        query.stop()
