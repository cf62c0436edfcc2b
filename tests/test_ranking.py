"""Test the ranking formula at each threshold against hand-computed values."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from reelrank.functions.dates import today
from reelrank.functions.ranking import rank_bucket, recency_score
from reelrank.operators.ranking import rank_text_fields, rank_videos
from tests.building import RUN_DAY, make_dataframe, video
from tests.comparing import to_dict_by_key

LOW, HIGH = range(10), range(191, 201)
UNDER_ONE_YEAR_TAGS = "up1year up3years"

# Each case is (title, age, views, likes, dislikes, allowed shards, expected tags after the xrank tag).
CASES = [
    (
        "t",
        0,
        0,
        0,
        0,
        HIGH,
        f"{UNDER_ONE_YEAR_TAGS} up1month up2weeks up1week days0 absolute200",
    ),
    (
        "t",
        3,
        0,
        0,
        0,
        [199],
        f"{UNDER_ONE_YEAR_TAGS} up1month up2weeks up1week days3 absolute199",
    ),
    (
        "t",
        7,
        0,
        0,
        0,
        [198],
        f"{UNDER_ONE_YEAR_TAGS} up1month up2weeks up1week days7 absolute198",
    ),
    (
        "t",
        8,
        0,
        0,
        0,
        [198],
        f"{UNDER_ONE_YEAR_TAGS} up1month up2weeks days8 absolute198",
    ),
    (
        "t",
        14,
        0,
        0,
        0,
        [196],
        f"{UNDER_ONE_YEAR_TAGS} up1month up2weeks days14 absolute196",
    ),
    ("t", 15, 0, 0, 0, [195], f"{UNDER_ONE_YEAR_TAGS} up1month days15 absolute195"),
    ("t", 30, 0, 0, 0, [190], f"{UNDER_ONE_YEAR_TAGS} up1month days30 absolute190"),
    ("t", 31, 0, 0, 0, [190], f"{UNDER_ONE_YEAR_TAGS} days31 absolute190"),
    ("t", 365, 0, 0, 0, [79], f"{UNDER_ONE_YEAR_TAGS} days365 absolute79"),
    ("t", 366, 0, 0, 0, [78], "up2years up3years days366 absolute78"),
    ("t", 572, 0, 0, 0, [10], "up2years up3years days572 absolute10"),
    ("t", 573, 0, 0, 0, LOW, "up2years up3years days573 absolute9"),
    ("t", 730, 0, 0, 0, LOW, "up2years up3years days730 absolute-43"),
    ("t", 731, 0, 0, 0, LOW, "up3years days731 absolute-43"),
    ("t", 1095, 0, 0, 0, LOW, "up3years days1095 absolute-165"),
    ("t", 1096, 0, 0, 0, LOW, "over3years days1096 absolute-165"),
    ("t", 300, 25999, 1399, 299, [129], f"{UNDER_ONE_YEAR_TAGS} days300 absolute129"),
    ("t", 300, -1999, -399, -199, [99], f"{UNDER_ONE_YEAR_TAGS} days300 absolute99"),
    (
        "t",
        -5,
        0,
        0,
        1000,
        [191],
        f"{UNDER_ONE_YEAR_TAGS} up1month up2weeks up1week days-5 absolute191",
    ),
    ("t", 300, None, 1399, 299, [100], "over3years days300 absolute0"),
    ("t", 300, 25999, None, 299, [125], "over3years days300 absolute0"),
    ("t", 300, 25999, 1399, None, [131], "over3years days300 absolute0"),
    ("t", 300, 2**31, 1399, 299, [100], "over3years days300 absolute0"),
    ("t", 300, 2**31 - 1, 0, 0, HIGH, f"{UNDER_ONE_YEAR_TAGS} days300 absolute2147583"),
    ("t", 0, None, 0, 0, HIGH, "over3years days0 absolute0"),
    ("t", None, 25999, 1399, 299, LOW, "over3years days0 absolute0"),
    (None, 300, 25999, 1399, 299, [0], "over3years days0 absolute0"),
    ("", 300, 25999, 1399, 299, [0], "over3years days0 absolute0"),
    (" ", 300, 25999, 1399, 299, [129], f"{UNDER_ONE_YEAR_TAGS} days300 absolute129"),
]


@pytest.fixture(scope="module")
def ranked_cases(spark):
    rows = [
        video(
            str(index),
            age,
            video_title=title,
            stats_views=views,
            stats_likes=likes,
            stats_dislikes=dislikes,
        )
        for index, (title, age, views, likes, dislikes, _, _) in enumerate(CASES)
    ]
    return {
        int(row.video_id): row
        for row in rank_videos(make_dataframe(spark, rows), RUN_DAY).collect()
    }


@pytest.mark.parametrize("number", range(len(CASES)))
def test_shard_and_tags(ranked_cases, number):
    *_, shards, tags = CASES[number]
    row = ranked_cases[number]
    assert row.bucket in shards
    assert row.hashtags == f"xrank{row.bucket} {tags}"


def test_run_day_defaults_to_today(spark):
    min_age = (today() - RUN_DAY).days
    assert rank_videos(make_dataframe(spark, [video("a", 0)])).first().age_days in (
        min_age,
        min_age + 1,
    )


def test_hash_bucket_is_stable_for_known_key(spark):
    assert spark.range(1).select(rank_bucket(lit(0), lit("v1"))).first()[0] == 5


def test_hash_buckets_are_uniform_and_depend_on_seed_not_partitioning(spark):
    def assign_buckets(num_partitions, seed):
        keys = (
            spark.range(5000)
            .repartition(num_partitions)
            .select(col("id").cast("string"))
        )
        return to_dict_by_key(
            keys.withColumn("bucket", rank_bucket(lit(500), "id", seed)), "id", "bucket"
        )

    baseline = assign_buckets(1, seed=0)
    bucket_counts = Counter(baseline.values())
    assert set(bucket_counts) == set(HIGH)
    assert all(
        abs(count - 500) <= 1.5 * math.sqrt(5000) for count in bucket_counts.values()
    )
    assert baseline == assign_buckets(7, seed=0) != assign_buckets(1, seed=1)


@pytest.mark.parametrize(
    ("age", "pace", "expected"),
    [(365, "1.825", 0), (364, "1.825", 1), (1095, "5.475", 0), (-4, "3.65", 201)],
)
def test_recency_score_uses_exact_decimal_division(spark, age, pace, expected):
    assert spark.range(1).select(recency_score(lit(age), pace)).first()[0] == expected


def test_rank_text_fields_falls_back_on_malformed_input(spark):
    valid_fields = {
        "video_title": "t",
        "stats_views": "+002000",
        "stats_likes": "0",
        "stats_dislikes": "0",
    }
    rows = [
        {
            **valid_fields,
            "line_id": 1,
            "ts_video_published": "2016-11-31T23:00:00-08:00",
        },
        {
            **valid_fields,
            "line_id": 2,
            "ts_video_published": "2016-11-30",
            "stats_likes": "1,200",
        },
        {**valid_fields, "line_id": 3, "ts_video_published": "2016-11-3"},
    ]
    ranked_df = rank_text_fields(make_dataframe(spark, rows, "video_dump"), RUN_DAY)
    assert to_dict_by_key(ranked_df, "line_id", "score") == {1: 193, 2: 193, 3: 0}
    assert to_dict_by_key(ranked_df, "line_id", "absolute_rank") == {1: 193, 2: 0, 3: 0}
