"""DuckDB SQL equivalents of the ``readings`` queries."""

from reelrank.plans.shared_sql import ranked_sql

DAILY_VIEW_GAINS = """
    WITH steps AS (
        SELECT *, lag(stats_views) OVER (PARTITION BY video_id ORDER BY ts_stats_update, reading_id) AS before
        FROM (SELECT DISTINCT * FROM video_stats)
        WHERE video_id IS NOT NULL AND ts_stats_update IS NOT NULL AND stats_views >= 0
    ), daily AS (
        SELECT video_id, CAST(ts_stats_update AS DATE) AS stats_day, count(*) AS readings,
            last(stats_views ORDER BY ts_stats_update, reading_id) AS closing_views,
            count(*) FILTER (stats_views < before) AS drops
        FROM steps GROUP BY video_id, stats_day
    )
    SELECT video_id, stats_day, readings, closing_views, closing_views - lag(closing_views) OVER w AS gain,
        CAST(stats_day - lag(stats_day) OVER w AS INTEGER) AS gap_days, drops
    FROM daily WINDOW w AS (PARTITION BY video_id ORDER BY stats_day)
"""

_DAILY_LATEST_READINGS = """(
    SELECT video_id, run_day, video_title, ts_video_published, r.stats_views, r.stats_likes, r.stats_dislikes
    FROM (SELECT DATE '2016-12-01' + CAST(n AS INTEGER) AS run_day FROM range(27) offsets(n))
    JOIN video_stats r ON CAST(r.ts_stats_update AS DATE) < run_day
    JOIN videos USING (video_id)
    QUALIFY row_number() OVER (PARTITION BY video_id, run_day ORDER BY r.ts_stats_update DESC, reading_id DESC) = 1
)"""

RANK_BACKFILL = f"""
    SELECT run_day, tier, count(*) AS videos, CAST(sum(score) AS BIGINT) AS score_sum,
        count(*) FILTER (tier IS DISTINCT FROM tier_before) AS entered
    FROM (
        SELECT *, lag(tier) OVER (PARTITION BY video_id ORDER BY run_day) AS tier_before
        FROM {ranked_sql(_DAILY_LATEST_READINGS, "run_day")}
    )
    GROUP BY run_day, tier
"""

STALE_RANK_QUEUE = f"""
    WITH last_reads AS (
        SELECT video_id, max(ts_stats_update) AS last_read
        FROM (SELECT video_id, ts_stats_update FROM videos
              UNION ALL SELECT video_id, ts_stats_update FROM video_stats)
        GROUP BY video_id
    )
    SELECT video_id, last_read, score, row_number() OVER (ORDER BY score DESC, video_id) AS place
    FROM {ranked_sql()} JOIN last_reads USING (video_id)
    WHERE NOT untitled AND (last_read IS NULL OR last_read < TIMESTAMPTZ '2016-12-20 00:00:00+00')
"""
