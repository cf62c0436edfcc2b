"""Test reports on small synthetic datasets against hand-computed values."""

import math
from datetime import date

import pytest

from reelrank.jobs.history import read_catalogue_as_of, write_history
from reelrank.plans.registry import QUERIES
from reelrank.sources.tables import read_table
from tests.building import (
    before_run_day,
    make_dataframe,
    reading,
    update,
    video,
    write_tables,
)
from tests.comparing import to_sorted_tuples, to_dict_by_key

EARLIER_RUN_DAY = date(2016, 11, 1)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: to_sorted_tuples(
        QUERIES[name](spark, write_tables(tmp_path, **tables))
    )


def record(record_id, video_id, title="t", views=0, rank=57):
    text = (
        f"video_id={video_id}\nvideo_title={title}\nvideo_text=\nvideo_tags=\nstats_likes=0\nstats_dislikes=0\n"
        f"stats_views={views}\nvideo_seconds=0\nts_video_published=2014-08-23\n"
        f"hashtags=xrank{rank} up3years days801 absolute{rank}"
    )
    return {"record_id": record_id, "run_day": EARLIER_RUN_DAY, "record_text": text}


def test_channel_scorecard(report):
    videos = [
        video(
            "a",
            300,
            channel_id="c",
            channel_title="old",
            ts_data_update=before_run_day(days=9),
            stats_views=2500,
        ),
        video(
            "b",
            30,
            channel_id="c",
            channel_title="new",
            ts_data_update=before_run_day(days=2),
            stats_views=-7,
        ),
        video("c", 30, channel_id="c", ts_data_update=before_run_day(days=1)),
        video("d", 594, channel_id="c"),
        video("e", 3),
    ]
    # The scores are 102, 190, 190 and 2.
    assert report("channel_scorecard", videos=videos) == [
        ("c", "new", 4, 2500, 2, 121.0, 146.0, "b")
    ]


def test_facet_counts(report):
    videos = [
        video("a", 900, channel_id="x", video_category_id="1", video_language="en-US"),
        video("b", 960, channel_id="x", video_language="EN"),
    ]
    assert report("facet_counts", videos=videos) == [
        ("period", "up3years", "", "", 2, 1, -110.0),
        ("period_category", "up3years", "", "", 1, 1, -120.0),
        ("period_category", "up3years", "1", "", 1, 1, -100.0),
        ("period_category_language", "up3years", "", "en", 1, 1, -120.0),
        ("period_category_language", "up3years", "1", "en", 1, 1, -100.0),
        ("period_language", "up3years", "", "en", 2, 1, -110.0),
    ]


def test_audit_shard_records(report):
    records = [
        record(1, "a"),
        record(2, "a", title="hashtags=xrank9 a b"),
        record(3, "gone", rank=201),
        record(4, "a") | {"record_text": "video_id=a"},
    ]
    actual = report("audit_shard_records", videos=[video("a")], shard_records=records)
    assert actual == [(EARLIER_RUN_DAY, 4, 1, 1, 1, 1, 1)]


def test_reconcile_export(report):
    videos = [
        video("new"),
        video("same", video_title=None, stats_views=None),
        video("viewed", stats_views=5),
    ]
    records = [
        record(1, "gone"),
        record(2, "same", "abc"),
        record(3, "viewed", views=5),
        record(4, "viewed", views=4),
    ]
    assert report("reconcile_export", videos=videos, shard_records=records) == [
        ("gone", 1, "delete"),
        ("new", None, "add"),
        ("same", 2, "keep"),
        ("viewed", 4, "replace"),
    ]


def test_tag_popularity_and_completions(report):
    videos = [
        video("a", 30, video_tags="[Ox, ox , , o k]", channel_id="x"),
        video("b", 300, video_tags="OX"),
    ]
    assert report("tag_popularity", videos=videos) == [
        ("o k", 1, 1, 1, 190.0),
        ("ox", 2, 1, 1, 145.0),
    ]
    assert report("search_completions", videos=videos) == [
        ("o", 1, "ox", 2, 190, 2),
        ("o", 2, "o k", 1, 190, 2),
        ("o ", 1, "o k", 1, 190, 1),
        ("o k", 1, "o k", 1, 190, 1),
        ("ox", 1, "ox", 2, 190, 1),
    ]


def test_daily_view_gains(report):
    readings = [(1, before_run_day(days=5), 10)] * 2 + [
        (2, before_run_day(days=5), 30),
        (3, before_run_day(days=2), 25),
        (4, before_run_day(hours=30), 70),
    ]
    readings = [
        reading(reading_id, "a", ts, views)
        for reading_id, ts, views in [*readings, (5, before_run_day(hours=29), -1)]
    ]
    assert report("daily_view_gains", video_stats=readings) == [
        ("a", date(2016, 12, 22), 2, 30, None, None, 0),
        ("a", date(2016, 12, 25), 2, 70, 40, 3, 1),
    ]


def test_daily_view_gains_counts_decreases_within_and_between_minutes(report):
    # (seconds before midnight, cumulative views) for the last two minutes of one day and the first of the next.
    samples = [
        (100, 50),
        (90, 40),
        (90, 60),
        (61, 55),
        (60, 54),
        (1, 70),
        (0, 65),
        (-1, 80),
    ]
    readings = [
        reading(reading_id, "a", before_run_day(days=1, seconds=offset), views)
        for reading_id, (offset, views) in enumerate(samples)
    ]
    assert report("daily_view_gains", video_stats=readings * 2) == [
        ("a", date(2016, 12, 25), 6, 70, None, None, 3),
        ("a", date(2016, 12, 26), 2, 80, 10, 1, 1),
    ]


def test_video_quality_report(report):
    videos = [
        video("a"),
        video("b", None, video_title="", stats_likes=None),
        video(
            "c",
            -1,
            stats_views=2**31,
            ts_stats_update=before_run_day(days=1),
            video_tags="x\r",
        ),
        video("d", video_title=None),
    ]
    single_violations = {
        "undated": "b",
        "null_counter": "b",
        "future": "c",
        "oversized_counter": "c",
    }
    single_violations |= {"read_before_published": "c", "line_break": "c"}
    expected = [
        (rule, 1, 0.25, video_id) for rule, video_id in single_violations.items()
    ]
    expected += [("untitled", 2, 0.5, "b"), ("negative_counter", 0, 0.0, None)]
    assert report("video_quality_report", videos=videos) == sorted(expected)


def test_shard_load_report(report):
    tiers = {
        row[0]: row[1:]
        for row in report(
            "shard_load_report", videos=[video("a"), video("b", video_title="")]
        )
    }
    prefix = "video_id=a video_title=t video_text=null video_tags=null stats_likes=0 stats_dislikes=0 stats_views=0"
    base_size = len(f"{prefix} video_seconds=0 ts_video_published=2016-03-02 hashtags=")
    ranked_size = base_size + len("xrank100 up1year up3years days300 absolute100")
    untitled_size = base_size - 1 + len("xrank0 over3years days0 absolute0")
    assert tiers.pop(100) == (
        1,
        1,
        0,
        ranked_size + 2,
        ranked_size,
        pytest.approx(100.5),
    )
    assert tiers.pop(0) == (
        10,
        1,
        1,
        untitled_size + 2,
        untitled_size,
        pytest.approx(10.05),
    )
    assert tiers == {
        tier: (10 if tier == 191 else 1, 0, 0, 0, 0, 0)
        for tier in range(10, 192)
        if tier != 100
    }


def test_stale_rank_queue(report):
    videos = [
        video("never"),
        video("old", 30, ts_stats_update=before_run_day(days=20)),
        video("polled", ts_stats_update=before_run_day(days=20)),
        video("untitled", video_title=""),
    ]
    readings = [
        reading(1, "old", before_run_day(days=7, seconds=1), None),
        reading(2, "polled", before_run_day(days=7), 0),
    ]
    expected = [
        ("never", None, 100, 2),
        ("old", before_run_day(days=7, seconds=1), 190, 1),
    ]
    assert report("stale_rank_queue", videos=videos, video_stats=readings) == expected


def test_rank_aging_changes(report):
    year_tags = "up1year up3years"
    month_tags = "up1year up3years up1month"
    videos = [
        video("month", 30),
        video("point", 302),
        video("same", 300),
        video("top", 2),
        video("undated", None),
    ]
    actual = report("rank_aging_changes", videos=videos)
    assert actual == [
        ("month", 190, 190, month_tags, year_tags),
        ("point", 100, 99, year_tags, year_tags),
    ]


def test_search_by_relevance(report):
    videos = [
        video("a", video_title="red red fox"),
        video("b", video_title="fox"),
        video("c", video_title="big dog"),
    ]
    actual = report(
        "search_by_relevance",
        videos=videos,
        saved_searches=[{"search_id": 1, "query_text": "Red, fox!"}],
    )
    # BM25 over three videos of mean length 2; document frequency is 1 for "red" and 2 for "fox".
    red_idf = math.log(8 / 3)
    fox_idf = math.log(8 / 5)
    scores = red_idf * 4.4 / 3.65 + fox_idf * 2.2 / 2.65, fox_idf * 2.2 / 1.75
    assert actual == [
        (1, 1, "a", pytest.approx(scores[0])),
        (1, 2, "b", pytest.approx(scores[1])),
    ]


def test_history_supports_point_in_time_reads(spark, tmp_path):
    videos = [
        video("a", ts_data_update=before_run_day(days=8), etag="stored"),
        video("b", etag="timeless"),
    ]
    updates = [
        update(1, "a", before_run_day(days=9), etag="older"),
        update(2, "a", before_run_day(days=6), is_deleted=True),
        update(3, "a", before_run_day(days=4), etag="outdone"),
        *[update(4, "a", before_run_day(days=4), etag="back")] * 2,
    ]
    path = str(tmp_path)
    write_history(
        make_dataframe(spark, videos),
        make_dataframe(spark, updates, "video_updates"),
        path,
    )
    assert to_sorted_tuples(
        read_table(spark, path).select("video_id", "version", "update_id", "valid_to")
    ) == [
        ("a", 1, 1, before_run_day(days=8)),
        ("a", 2, None, before_run_day(days=6)),
        ("a", 3, 4, None),
        ("b", 1, None, None),
    ]
    for days, expected in [
        (10, {}),
        (9, {"a": "older"}),
        (8, {"a": "stored"}),
        (6, {}),
        (0, {"a": "back"}),
    ]:
        assert to_dict_by_key(
            read_catalogue_as_of(spark, path, before_run_day(days=days)),
            "video_id",
            "etag",
        ) == expected | {"b": "timeless"}
