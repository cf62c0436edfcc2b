"""DuckDB SQL equivalents of the ``catalogue`` queries."""

from reelrank.plans.shared_sql import MERGED_VIDEOS, RUN_DAY, ranked_sql

SCAN_VIDEOS = """
    SELECT video_id, video_title, video_text, video_tags, stats_likes, stats_dislikes, stats_views,
        video_seconds, ts_video_published
    FROM videos
"""

FILTER_TITLED = "SELECT * FROM videos WHERE video_title IS NOT NULL"

PREVIEW_SQL = """
    SELECT video_id, video_title,
        COLUMNS('^(channel_.*|duration|stats_.*|topics.*|ts_video_published)$'),
        COLUMNS('^video_(category_id|language|seconds|tags|text)$')
    FROM videos WHERE video_title IS NOT NULL ORDER BY video_id LIMIT 100
"""

COUNT_ALL = "SELECT count(*) AS total_rows FROM videos"

COUNT_NULL = """
    SELECT * FROM (SELECT count(*) - count(COLUMNS(*)) FROM videos)
    UNPIVOT (null_rows FOR column_name IN (COLUMNS(*)))
"""

TABLE_ROW_COUNTS = """
    SELECT table_name, row_count, format('{:,}', row_count) AS row_count_text,
        format('  {:<15} {:>16}', table_name, row_count_text) AS report_line
    FROM (
        SELECT 'videos' AS table_name, count(*) AS row_count FROM videos
        UNION ALL SELECT 'video_updates', count(*) FROM video_updates
        UNION ALL SELECT 'video_stats', count(*) FROM video_stats
        UNION ALL SELECT 'shard_records', count(*) FROM shard_records
    )
"""

_QUALITY_RULES = {
    "untitled": "video_title IS NULL OR video_title = ''",
    "undated": "ts_video_published IS NULL",
    "future": f"CAST(ts_video_published AS DATE) > {RUN_DAY}",
    "null_counter": "stats_views IS NULL OR stats_likes IS NULL OR stats_dislikes IS NULL",
    "negative_counter": "stats_views < 0 OR stats_likes < 0 OR stats_dislikes < 0",
    "oversized_counter": "stats_views > 2147483647 OR stats_likes > 2147483647 OR stats_dislikes > 2147483647",
    "read_before_published": "ts_stats_update < ts_video_published",
    "line_break": r"regexp_matches(concat(video_id, video_title, video_tags), '[\r\n]')",
}

VIDEO_QUALITY_REPORT = " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule_name, count(*) FILTER ({violation_predicate}) AS videos,
        count(*) FILTER ({violation_predicate}) / greatest(count(*), 1) AS share,
        min(video_id) FILTER ({violation_predicate}) AS first_video_id
    FROM videos
    """ for rule, violation_predicate in _QUALITY_RULES.items())

REPAIR_VIDEO_SECONDS = r"""
    WITH split AS (
        SELECT *, regexp_extract(duration, '^P(?:(\d{1,9})D)?(?:T(?:(\d{1,9})H)?(?:(\d{1,9})M)?(?:(\d{1,9})S)?)?$',
                                 ['d', 'h', 'm', 's']) AS part
        FROM videos
    ), parsed AS (
        SELECT *, CASE WHEN concat(part.d, part.h, part.m, part.s) <> '' AND duration NOT LIKE '%T'
            THEN concat('0', part.d)::BIGINT * 86400 + concat('0', part.h)::BIGINT * 3600
               + concat('0', part.m)::BIGINT * 60 + concat('0', part.s)::BIGINT END AS stated
        FROM split
    )
    SELECT video_id, coalesce(stated, video_seconds) AS length_seconds,
        CASE WHEN stated IS NULL THEN 'unreadable' WHEN video_seconds IS NULL THEN 'filled'
             WHEN stated <> video_seconds THEN 'corrected' ELSE 'ok' END AS status
    FROM parsed
"""

MERGE_VIDEO_UPDATES = f"SELECT * EXCLUDE (update_id) FROM {MERGED_VIDEOS}"

_LATEST_COUNTERS = ", ".join(
    f"""coalesce(first(r.{name} ORDER BY r.ts_stats_update DESC, reading_id DESC) FILTER (r.{name} IS NOT NULL),
                 any_value(v.{name})) AS {name}"""
    for name in (
        "stats_comments",
        "stats_dislikes",
        "stats_favorite",
        "stats_likes",
        "stats_views",
    )
)

_WITH_LATEST_COUNTERS = f"""(
    SELECT v.video_id, video_title, ts_video_published, v.score AS old_score, {_LATEST_COUNTERS},
        coalesce(max(r.ts_stats_update), any_value(v.ts_stats_update)) AS ts_stats_update
    FROM {ranked_sql()} v LEFT JOIN video_stats r
      ON r.video_id = v.video_id AND r.ts_stats_update > coalesce(v.ts_stats_update, '-infinity')
    GROUP BY v.video_id, video_title, ts_video_published, v.score
)"""

MERGE_LATEST_STATS = f"""
    SELECT video_id, COLUMNS('^stats_'), ts_stats_update, old_score, score FROM {ranked_sql(_WITH_LATEST_COUNTERS)}
"""

LOAD_VIDEO_DUMP = r"""
    WITH typed AS (
        SELECT *,
            CASE WHEN regexp_matches(ts_video_published, '^\d{4}-\d\d-\d\d') AND ts_video_published >= '0001'
                 THEN try_cast(ts_video_published[:10] AS DATE) END AS published,
            try_cast(regexp_extract(stats_likes, '^[+-]?\d+$') AS BIGINT) AS likes,
            try_cast(regexp_extract(stats_dislikes, '^[+-]?\d+$') AS BIGINT) AS dislikes,
            try_cast(regexp_extract(stats_views, '^[+-]?\d+$') AS BIGINT) AS views,
            try_cast(regexp_extract(video_seconds, '^[+-]?\d+$') AS INTEGER) AS length
        FROM video_dump
    ), checked AS (
        SELECT *, CASE WHEN coalesce(video_id, '') = '' THEN 'bad_id'
            WHEN ts_video_published <> '' AND published IS NULL THEN 'bad_date'
            WHEN (stats_likes <> '' AND likes IS NULL) OR (stats_dislikes <> '' AND dislikes IS NULL)
              OR (stats_views <> '' AND views IS NULL) OR (video_seconds <> '' AND length IS NULL)
            THEN 'bad_number' END AS fault
        FROM typed
    ), loaded AS (
        SELECT * FROM checked WHERE fault IS NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY video_id)
    )
    SELECT line_id, c.video_id,
        coalesce(c.fault, CASE WHEN l.video_id IS NULL THEN 'superseded' ELSE 'loaded' END) AS status,
        l.video_title, l.published AS published_day, l.likes AS stats_likes, l.dislikes AS stats_dislikes,
        l.views AS stats_views, l.length AS video_seconds
    FROM checked c LEFT JOIN loaded l USING (line_id)
"""

SNAPSHOT_VIDEOS = """
    SELECT coalesce(strftime(CAST(ts_video_published AS DATE), '%Y-%m'), 'unknown') AS publish_month,
        count(*) AS videos, count(*) FILTER (video_title IS NULL) AS null_titles,
        count(*) FILTER (video_title = '') AS empty_titles,
        CAST(sum(strlen(concat(video_title, video_text, video_tags))) AS BIGINT) AS text_bytes
    FROM videos GROUP BY publish_month
"""

VIDEO_HISTORY = """
    WITH states AS (
        SELECT * FROM (
            SELECT * FROM videos
            UNION ALL BY NAME SELECT * FROM video_updates WHERE video_id IS NOT NULL AND ts_data_update IS NOT NULL
        ) QUALIFY row_number() OVER (PARTITION BY video_id, ts_data_update ORDER BY update_id DESC NULLS LAST) = 1
    ), spans AS (
        SELECT *, lead(ts_data_update) OVER (PARTITION BY video_id ORDER BY ts_data_update NULLS FIRST) AS valid_to
        FROM states
    )
    SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY ts_data_update NULLS FIRST) AS version,
        update_id, ts_data_update AS valid_from, valid_to, etag, video_title, stats_views
    FROM spans WHERE is_deleted IS NOT TRUE
"""
