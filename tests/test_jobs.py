"""Tests for the output and rerun behaviour of the catalogue, history and index jobs."""

from datetime import date

from pyspark.sql.functions import isnull

from reelrank.jobs.catalogue import (
    load_dump,
    merge_stats,
    merge_updates,
    snapshot_videos,
)
from reelrank.jobs.history import backfill_scores
from reelrank.jobs.search_index import build_index, read_index_size, read_postings
from reelrank.sources.scan import load_table
from reelrank.sources.tables import read_table
from tests.building import RUN_DAY, before_run_day, make_dataframe, reading, video
from tests.comparing import to_sorted_tuples, assert_same_rows, to_dict_by_key


def test_merge_updates_in_place_is_idempotent(spark, awkward_dir, tmp_path):
    table_path = str(tmp_path / "videos")
    rejects_path = str(tmp_path / "rejects")
    updates = load_table(spark, awkward_dir, "video_updates")
    merge_updates(
        load_table(spark, awkward_dir, "videos"), updates, table_path, rejects_path
    )
    first_result = read_table(spark, table_path).drop("origin").toArrow()
    merge_updates(read_table(spark, table_path), updates, table_path, rejects_path)
    assert_same_rows(read_table(spark, table_path).drop("origin"), first_result)
    assert_same_rows(
        read_table(spark, rejects_path),
        updates.filter("video_id IS NULL OR ts_data_update IS NULL"),
    )


def test_merge_stats_updates_only_stats_columns_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    videos, readings = (
        load_table(spark, awkward_dir, name) for name in ("videos", "video_stats")
    )
    merge_stats(videos, readings, str(tmp_path))
    non_stats_columns = [name for name in videos.columns if "stats" not in name]
    assert_same_rows(
        read_table(spark, str(tmp_path)).select(non_stats_columns),
        videos.select(non_stats_columns),
    )
    first_result = read_table(spark, str(tmp_path)).toArrow()
    merge_stats(read_table(spark, str(tmp_path)), readings, str(tmp_path))
    assert_same_rows(read_table(spark, str(tmp_path)), first_result)


def test_load_dump_quarantines_rejected_lines_unchanged(spark, awkward_dir, tmp_path):
    lines = load_table(spark, awkward_dir, "video_dump")
    load_dump(lines, str(tmp_path / "loaded"), str(tmp_path / "held"))
    rejected_lines = lines.join(
        read_table(spark, str(tmp_path / "loaded")), "line_id", "left_anti"
    )
    assert_same_rows(
        read_table(spark, str(tmp_path / "held")).drop("status"), rejected_lines
    )


def test_snapshot_matches_source_and_overwrites_previous_snapshot(
    spark, awkward_dir, tmp_path
):
    videos = load_table(spark, awkward_dir, "videos")
    snapshot_videos(make_dataframe(spark, [video("gone", 3000)]), str(tmp_path))
    snapshot_videos(videos, str(tmp_path))
    assert_same_rows(read_table(spark, str(tmp_path)).drop("publish_month"), videos)
    undated_videos = read_table(spark, str(tmp_path), ["unknown"]).drop("publish_month")
    assert_same_rows(undated_videos, videos.filter(isnull("ts_video_published")))


def test_backfill_rerun_overwrites_only_requested_day(spark, tmp_path):
    days = [date(2016, 12, day) for day in (25, 26, 27)]
    videos = make_dataframe(spark, [video("a", 302)])
    backfill_scores(
        videos,
        make_dataframe(
            spark, [reading(1, "a", before_run_day(days=9), 0)], "video_stats"
        ),
        str(tmp_path),
        *days[::2]
    )
    corrected_readings = make_dataframe(
        spark, [reading(2, "a", before_run_day(days=9), 7000)], "video_stats"
    )
    backfill_scores(videos, corrected_readings, str(tmp_path), days[1], days[1])
    assert to_dict_by_key(read_table(spark, str(tmp_path)), "run_day", "score") == dict(
        zip(days, [100, 107, 100], strict=True)
    )


def test_postings_are_readable_by_rank_shard(spark, tmp_path):
    rows = [
        video("a", 300, video_title="Red fox", video_text="red"),
        video("b", 30),
        {"video_id": "c"},
    ]
    build_index(make_dataframe(spark, rows), str(tmp_path), RUN_DAY)
    postings = read_postings(spark, str(tmp_path), [100])
    assert to_sorted_tuples(postings.select("term", "video_id", "occurrences")) == [
        ("fox", "a", 1),
        ("red", "a", 2),
    ]
    assert read_index_size(spark, str(tmp_path)) == (3, 4)
