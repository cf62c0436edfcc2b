"""DuckDB SQL equivalents of the ``ranking`` queries."""

from reelrank.plans.shared_sql import RUN_DAY, ranked_sql, rendered_sql

_VIDEOS_WITH_AGE = f"""(
    SELECT *, CAST(date_diff('day', CAST(ts_video_published AS DATE), {RUN_DAY}) AS INTEGER) AS age_days
    FROM videos
)"""

_TYPED_DUMP = r"""(
    SELECT line_id, video_id, video_title,
        CASE WHEN regexp_matches(ts_video_published, '^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])')
              AND ts_video_published >= '0001'
             THEN coalesce(try_cast(ts_video_published[:10] AS DATE),
                           last_day(CAST(ts_video_published[:8] || '01' AS DATE))) END AS ts_video_published,
        try_cast(regexp_extract(COLUMNS('stats_.*'), '^[+-]?\d+$') AS BIGINT) AS "\0"
    FROM video_dump
)"""

_VIDEOS_WITH_DIVISORS = """(
    SELECT *, unnest(['1.825', '3', '3.65', '5.475', '9.125', '18.25']) AS divisor,
        unnest([1825, 3000, 3650, 5475, 9125, 18250]) AS thousandths
    FROM videos
)"""

IS_UNTITLED = (
    "SELECT video_id, video_title IS NULL OR video_title = '' AS untitled FROM videos"
)

AGE_IN_DAYS = f"SELECT video_id, age_days FROM {_VIDEOS_WITH_AGE}"

AGE_BAND = f"""
    SELECT video_id, age_days,
        CASE WHEN age_days <= 365 THEN 'up1year up3years' WHEN age_days <= 730 THEN 'up2years up3years'
             WHEN age_days <= 1095 THEN 'up3years' ELSE 'over3years' END AS age_band
    FROM {_VIDEOS_WITH_AGE}
"""

FRESHNESS_TAGS = f"""
    SELECT video_id, age_days,
        CASE WHEN age_days <= 7 THEN 'up1month up2weeks up1week' WHEN age_days <= 14 THEN 'up1month up2weeks'
             WHEN age_days <= 30 THEN 'up1month' ELSE '' END AS freshness_tags
    FROM {_VIDEOS_WITH_AGE}
"""

RECENCY_SCORE = f"SELECT video_id, age_days, CAST(200 - age_days // 3 AS BIGINT) AS recency_score FROM {_VIDEOS_WITH_AGE}"

ENGAGEMENT_SCORE = f"""
    SELECT video_id,
        CAST(200 - age_days // 3 + try_cast(stats_views AS INTEGER) // 1000
             + try_cast(stats_likes AS INTEGER) // 200 - try_cast(stats_dislikes AS INTEGER) // 100
             AS BIGINT) AS engagement_score
    FROM {_VIDEOS_WITH_AGE}
"""

RANK_VIDEOS = f"SELECT video_id, age_days, score, absolute_rank, period_tags, bucket, hashtags FROM {ranked_sql()}"

RANK_TEXT_FIELDS = f"""
    SELECT line_id, video_id, age_days, score, absolute_rank, period_tags, bucket FROM {ranked_sql(_TYPED_DUMP)}
"""

SCORE_FALLBACK = f"""
    SELECT video_id,
        CASE WHEN untitled THEN 'untitled' WHEN age IS NULL THEN 'date' WHEN view_points IS NULL THEN 'views'
             WHEN like_points IS NULL THEN 'likes' ELSE 'dislikes' END AS cause,
        score,
        200 - date_diff('day', CAST(ts_video_published AS DATE), {RUN_DAY}) // 3 + coalesce(stats_views, 0) // 1000
            + coalesce(stats_likes, 0) // 200 - coalesce(stats_dislikes, 0) // 100 AS full_score
    FROM {ranked_sql()} WHERE complete IS NULL
"""

RANK_BUCKET = f"""
    WITH loads AS (
        SELECT CAST(n AS INTEGER) AS bucket, CASE WHEN n < 10 THEN 'low' ELSE 'high' END AS side,
            count(video_id) AS videos
        FROM range(201) shards(n)
        LEFT JOIN (SELECT * FROM {ranked_sql()} WHERE NOT untitled AND score NOT BETWEEN 10 AND 199) r ON r.bucket = n
        WHERE n < 10 OR n > 190 GROUP BY n
    )
    SELECT bucket, side, CAST(sum(videos) OVER (PARTITION BY side) AS BIGINT) AS side_videos, videos FROM loads
"""

SHARD_LOAD_REPORT = f"""
    SELECT CAST(n AS INTEGER) AS tier, CASE WHEN n IN (0, 191) THEN 10 ELSE 1 END AS shards,
        count(record) AS videos, count(*) FILTER (r.untitled) AS untitled,
        CAST(coalesce(sum(record_bytes + 2), 0) AS BIGINT) AS bytes,
        coalesce(max(record_bytes), 0) AS longest_record,
        CASE WHEN count(record) = 0 THEN 0
             ELSE count(record) / shards / (sum(count(record)) OVER () / 201) END AS load_factor
    FROM range(192) tiers(n) LEFT JOIN {rendered_sql()} r ON r.tier = n
    WHERE n = 0 OR n >= 10 GROUP BY n
"""

BALANCED_RANK_SHARDS = f"""
    SELECT video_id, score, row_number() OVER (ORDER BY score, video_id) AS place,
        CAST((place - 1) * 201 // count(*) OVER () AS INTEGER) AS shard
    FROM {ranked_sql()}
"""

RANK_DIVISOR_SWEEP = f"""
    SELECT divisor, trial.tier, count(*) AS videos, count(*) FILTER (trial.tier <> present.tier) AS moved
    FROM {ranked_sql(_VIDEOS_WITH_DIVISORS, age_points="age * 1000 // thousandths")} trial
    JOIN {ranked_sql()} present USING (video_id)
    GROUP BY divisor, trial.tier
"""

RANK_AGING_CHANGES = f"""
    SELECT video_id, a.tier AS old_tier, b.tier AS new_tier,
        a.period_tags AS old_period_tags, b.period_tags AS new_period_tags
    FROM {ranked_sql()} a JOIN {ranked_sql(run_day="DATE '2016-12-28'")} b USING (video_id)
    WHERE a.tier <> b.tier OR a.period_tags <> b.period_tags
"""

RANK_WITHIN_CHANNEL = f"""
    SELECT video_id, channel_id, score,
        row_number() OVER (PARTITION BY channel_id ORDER BY score DESC, video_id) AS place,
        count(*) OVER (PARTITION BY channel_id) AS channel_videos,
        (rank() OVER (PARTITION BY channel_id ORDER BY score) - 1) / channel_videos AS share_below
    FROM {ranked_sql()} WHERE channel_id IS NOT NULL
"""

CHANNEL_SCORECARD = f"""
    SELECT channel_id,
        first(channel_title ORDER BY ts_data_update DESC NULLS LAST, video_id)
            FILTER (channel_title IS NOT NULL) AS channel_title,
        count(*) AS videos,
        CAST(coalesce(sum(stats_views) FILTER (stats_views > 0), 0) AS DECIMAL(38, 0)) AS total_views,
        count(*) FILTER (contains(period_tags, 'up1month')) AS fresh_videos,
        avg(score) AS mean_score, median(CAST(score AS DOUBLE)) AS median_score,
        first(video_id ORDER BY score DESC, video_id) AS best_video_id
    FROM {ranked_sql()} WHERE channel_id IS NOT NULL GROUP BY channel_id
"""
