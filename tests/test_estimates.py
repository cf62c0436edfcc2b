"""Tests that approximate aggregates and samples stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, concat, concat_ws, explode, floor, lit, sqrt

from reelrank.operators.distribution import sample_per_tier
from reelrank.operators.profiling import table_key_estimates
from reelrank.operators.sketches import top_tags
from reelrank.plans import catalogue, ranking, readings, search
from reelrank.plans.search_sql import VIDEO_TAG_PAIRS, TERM_OCCURRENCES
from reelrank.plans.shared_sql import ranked_sql
from tests.comparing import to_sorted_tuples, to_dict_by_key, run_sql


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def run_exact_query(data_dir, statement):
    return to_sorted_tuples(run_sql(data_dir, statement))


def test_key_estimates(spark, data_dir):
    rows = catalogue.table_key_estimates(spark, data_dir).collect()
    assert sorted(row.table_name for row in rows) == sorted(catalogue.KEYED_TABLES)
    for table, estimate, formatted in rows:
        assert estimate == approx_count(
            run_exact_query(data_dir, f"SELECT count(DISTINCT video_id) FROM {table}")[
                0
            ][0]
        )
        assert formatted == f"{estimate:,}"


def test_key_estimates_with_high_cardinality_and_blank_keys(spark):
    tables = {
        "many": spark.range(3_000_000).select(
            (col("id") % 1_000_000).cast("string").alias("video_id")
        ),
        "blank": spark.range(1).select(
            explode(lit(["", " ", None, ""])).alias("video_id")
        ),
    }
    assert to_dict_by_key(
        table_key_estimates(tables), "table_name", "keys_estimate"
    ) == {"many": approx_count(1e6), "blank": 2}


def test_score_cutpoints(spark, data_dir):
    scores = [
        score
        for (score,) in run_exact_query(data_dir, f"SELECT score FROM {ranked_sql()}")
    ]
    cutpoints = to_sorted_tuples(ranking.approx_score_cutpoints(spark, data_dir))
    assert [index for index, _ in cutpoints] == (list(range(1, 201)) if scores else [])
    assert cutpoints == sorted(cutpoints, key=lambda row: row[1])
    for index, score in cutpoints:
        assert score in scores
        assert bisect_left(scores, score) <= (index / 201 + 0.001) * len(scores) + 1
        assert bisect_right(scores, score) >= (index / 201 - 0.001) * len(scores) - 1


def test_terms_per_tier(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        f"""SELECT coalesce(tier, -1), count(DISTINCT video_id), count(term), count(DISTINCT term)
            FROM {ranked_sql()} LEFT JOIN {TERM_OCCURRENCES} USING (video_id) GROUP BY ROLLUP (tier)""",
    )
    assert to_sorted_tuples(search.approx_terms_per_tier(spark, data_dir)) == [
        (*row[:3], approx_count(row[3])) for row in expected
    ]


def test_top_tags(spark, data_dir):
    counts = dict(
        run_exact_query(
            data_dir, f"SELECT tag, count(*) FROM {VIDEO_TAG_PAIRS} GROUP BY tag"
        )
    )
    tolerance = 0.0002 * sum(counts.values())
    top_rows = to_sorted_tuples(search.approx_top_tags(spark, data_dir))
    assert [rank for rank, _, _ in top_rows] == list(
        range(1, min(100, len(counts)) + 1)
    )
    assert top_rows == sorted(top_rows, key=lambda row: (-row[2], row[1]))
    assert all(
        abs(estimate - counts[tag]) <= tolerance for _, tag, estimate in top_rows
    )
    top_counts = [counts.pop(tag) for _, tag, _ in top_rows]
    assert max(counts.values(), default=0) <= min(top_counts, default=0) + 2 * tolerance


@pytest.mark.parametrize(
    "common", [0, 150], ids=["no tag stands out", "some tags stand out"]
)
def test_top_tags_when_cardinality_exceeds_sketch_capacity(spark, common):
    common_tag = (
        concat(lit("common"), floor(sqrt(col("id") % common**2))) if common else lit("")
    )
    videos = spark.range(300_000).select(
        concat_ws(",", "id", common_tag).alias("video_tags")
    )
    counts = to_dict_by_key(
        spark.range(300_000).groupBy(common_tag.alias("tag")).count(), "tag", "count"
    )
    top_rows = top_tags(videos).collect()
    assert len({row.tag for row in top_rows}) == 100
    assert all(
        abs(row.videos_estimate - counts.get(row.tag, 1)) <= 0.0002 * 300_000
        for row in top_rows
    )
    assert all(row.tag.startswith("common") == bool(common) for row in top_rows)


def test_polling_coverage(spark, data_dir):
    polls = run_exact_query(
        data_dir,
        "SELECT DISTINCT CAST(ts_stats_update AS DATE), video_id FROM video_stats",
    )
    polls = [poll for poll in polls if None not in poll]

    def approx_distinct_videos(last_day, window_days):
        return approx_count(
            len(
                {
                    video_id
                    for day, video_id in polls
                    if last_day - timedelta(window_days) < day <= last_day
                }
            )
        )

    expected = [
        (day, approx_distinct_videos(day, 1), approx_distinct_videos(day, 7))
        for day in sorted({day for day, _ in polls})
    ]
    assert (
        to_sorted_tuples(readings.approx_polling_coverage(spark, data_dir)) == expected
    )


def test_sample_per_tier(spark, data_dir):
    videos = set(
        run_exact_query(
            data_dir, f"SELECT tier, video_id, video_title, score FROM {ranked_sql()}"
        )
    )
    tier_sizes = Counter(tier for tier, *_ in videos)
    sample = to_sorted_tuples(ranking.sample_per_tier(spark, data_dir))
    assert [row[:2] for row in sample] == [
        (tier, n + 1)
        for tier in sorted(tier_sizes)
        for n in range(min(5, tier_sizes[tier]))
    ]
    assert len({row[2] for row in sample}) == len(sample)
    assert all(
        (tier, *video) in videos and size == tier_sizes[tier]
        for tier, _, *video, size, _ in sample
    )
    assert sum(row[-1] for row in sample) == pytest.approx(len(videos))


def test_sample_is_uniform_and_independent_of_row_order(spark):
    videos = spark.range(180 * 20).select(
        col("id").cast("string").alias("video_id"),
        (col("id") % 20).alias("video_title"),
        (10 + col("id") / 20).cast("int").alias("score"),
    )
    assert to_sorted_tuples(sample_per_tier(videos)) == to_sorted_tuples(
        sample_per_tier(videos.repartition(3))
    )
    sample_counts = Counter(
        row.video_title
        for seed in range(8)
        for row in sample_per_tier(videos, seed=seed).collect()
    )
    assert all(
        sample_counts[title] == pytest.approx(8 * 180 / 4, rel=0.2)
        for title in range(20)
    )
