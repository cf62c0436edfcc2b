"""DuckDB reference SQL for the expected results of the ``streams`` queries once all input is processed."""

from reelrank.plans.shared_sql import MERGED_VIDEOS, ranked_sql, rendered_sql

_CHANGES = "(SELECT DISTINCT * FROM video_updates WHERE video_id IS NOT NULL AND is_deleted IS NOT TRUE)"

_KNOWN_READINGS = """(
    SELECT r.*, video_title, ts_video_published FROM video_stats r JOIN videos USING (video_id)
    WHERE r.ts_stats_update IS NOT NULL
)"""

_NEXT_READINGS = f"""(
    WITH firsts AS (
        SELECT * FROM video_stats WHERE ts_stats_update IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY video_id, ts_stats_update ORDER BY reading_id) = 1
    )
    SELECT update_id, video_title, ts_video_published, r.*
    FROM {_CHANGES} u ASOF JOIN firsts r ON r.video_id = u.video_id AND ts_data_update <= r.ts_stats_update
    WHERE r.ts_stats_update <= ts_data_update + INTERVAL 24 HOURS
)"""

STREAM_EXPORT_UPDATES = (
    f"SELECT update_id, video_id, bucket, body, rank_tags FROM {rendered_sql(_CHANGES)}"
)

STREAM_UPSERT_VIDEOS = f"""
    SELECT video_id, update_id, etag, video_title, ts_data_update, score, period_tags
    FROM {ranked_sql(MERGED_VIDEOS)}
"""

STREAM_FEED_COUNTS = """
    SELECT date_trunc('hour', ts_received) AS hour_start, count(*) AS deliveries,
        count(DISTINCT update_id) AS messages,
        count(DISTINCT update_id) FILTER (is_deleted) AS deletions,
        count(DISTINCT update_id) FILTER (is_deleted IS NOT TRUE AND video_title IS NULL) AS null_titles,
        count(DISTINCT update_id) FILTER (video_id IS NULL OR ts_data_update IS NULL) AS unusable,
        count(DISTINCT update_id) FILTER (ts_received > ts_data_update + INTERVAL 1 HOUR) AS late
    FROM video_updates GROUP BY hour_start
"""

STREAM_LIVE_SCORES = f"""
    SELECT video_id, reading_id, ts_stats_update, score, period_tags,
        max(score) OVER (PARTITION BY video_id) AS peak_score
    FROM {ranked_sql(_KNOWN_READINGS)}
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ts_stats_update DESC, reading_id DESC) = 1
"""

STREAM_DAILY_TRENDING = """
    WITH gains AS (
        SELECT video_id, CAST(ts_stats_update AS DATE) AS stats_day,
            last(stats_views ORDER BY ts_stats_update, reading_id)
                - first(stats_views ORDER BY ts_stats_update, reading_id) AS gain
        FROM video_stats
        WHERE video_id IS NOT NULL AND stats_views >= 0 AND ts_received <= ts_stats_update + INTERVAL 24 HOURS
        GROUP BY video_id, stats_day
    )
    SELECT stats_day, CAST(row_number() OVER best_first AS INTEGER) AS place, video_id, gain
    FROM gains WHERE gain > 0 WINDOW best_first AS (PARTITION BY stats_day ORDER BY gain DESC, video_id)
    QUALIFY place <= 10
"""

STREAM_RESCORE_UPDATES = f"""
    SELECT update_id, own.video_id, reading_id, own.score, polled.score AS new_score
    FROM {ranked_sql(_CHANGES)} own LEFT JOIN {ranked_sql(_NEXT_READINGS)} polled USING (update_id)
    WHERE own.ts_data_update IS NOT NULL
"""
