"""DuckDB SQL equivalents of the ``export`` queries."""

from reelrank.plans.shared_sql import (
    EXPORTED_DAY,
    EXPORTED_TAGS,
    EXPORTED_TEXT,
    MERGED_VIDEOS,
    rendered_sql,
)

_TWO_DAYS = f"""(SELECT * FROM {rendered_sql(run_day="DATE '2016-12-26'")} UNION ALL SELECT * FROM {rendered_sql()})"""

_WITH_EXPORT_STATUS = rf"""(
    SELECT *, concat_ws(' ', video_id, video_title, video_tags) AS raw,
        CASE WHEN regexp_matches(raw, '[\r\n]') THEN 'line_break'
             WHEN contains(raw, 'hashtags=') THEN 'routing_text' ELSE 'exported' END AS status
    FROM {rendered_sql()}
)"""

EXPORT_DATA = f"SELECT video_id, bucket, body, rank_tags FROM {rendered_sql()}"

EXPORT_REFRESH = f"""
    SELECT tier, count(*) AS records, CAST(sum(record_bytes + 2) AS BIGINT) AS bytes,
        CAST(sum(age_days) AS BIGINT) AS age_days_sum
    FROM {rendered_sql()} GROUP BY tier
"""

EXPORT_APPEND = f"SELECT video_id, bucket, rank_tags, record_bytes FROM {_TWO_DAYS}"

EXPORT_RESTART = f"""
    SELECT video_id, CAST(1 AS BIGINT) AS copies, bucket, rank_tags, record_bytes FROM {rendered_sql()}
"""

EXPORT_INCREMENTAL = (
    f"SELECT video_id, bucket, body, rank_tags FROM {rendered_sql(MERGED_VIDEOS)}"
)

EXPORT_COMPACTED = (
    f"SELECT video_id, bucket, rank_tags, record_bytes FROM {rendered_sql()}"
)

VERIFY_EXPORT = f"""
    SELECT bucket, count(*) AS expected, count(*) AS found, true AS intact FROM {rendered_sql()} GROUP BY bucket
"""

EXPORT_FOR_REGION = f"""
    SELECT video_id, bucket, rank_tags, record_bytes FROM {rendered_sql()}
    WHERE safe_restricted IS NOT TRUE AND safe_alcohol IS NOT TRUE
      AND NOT list_has_any(regexp_extract_all(coalesce(safe_blocked, ''), '[A-Za-z]+'), ['XA', 'Xa', 'xA', 'xa'])
"""

EXPORT_WITH_QUARANTINE = f"""
    SELECT video_id, status, CASE WHEN status = 'exported' THEN bucket END AS bucket,
        CASE WHEN status = 'exported' THEN record_bytes END AS record_bytes
    FROM {_WITH_EXPORT_STATUS}
"""


def _shard_files_sql(records_sql: str) -> str:
    """Build a subquery that returns the flat file manifest for the given rendered records."""
    return f"""(
    WITH files AS (
        SELECT CAST(n AS INTEGER) AS bucket, count(record) AS records,
            CAST(coalesce(sum(record_bytes + 2), 0) AS BIGINT) AS bytes
        FROM range(201) shards(n) LEFT JOIN {records_sql} r ON r.bucket = n GROUP BY n
    )
    SELECT bucket, 'video_' || bucket || '.dat' AS file_name, records, bytes,
        CAST(sum(records) OVER tier AS BIGINT) AS tier_records, CAST(sum(bytes) OVER tier AS BIGINT) AS tier_bytes
    FROM files WINDOW tier AS (PARTITION BY greatest(9, least(bucket, 191)))
    )"""


_PREVIOUS_FILES = _shard_files_sql(rendered_sql(run_day="DATE '2016-12-26'"))

_LATEST_COUNTERS = ", ".join(
    f"""coalesce((
        SELECT arg_max(r.{name}, (r.ts_stats_update, reading_id)) FROM video_stats r
        WHERE r.video_id = m.video_id AND r.ts_stats_update > coalesce(m.ts_stats_update, '-infinity')
    ), m.{name}) AS {name}"""
    for name in ("stats_dislikes", "stats_likes", "stats_views")
)

PUBLISH_SHARDS = f"SELECT * FROM {_shard_files_sql(rendered_sql())}"

PUBLISH_APPEND = f"""
    SELECT bucket, added.file_name, earlier.bytes + added.bytes AS bytes, added.records AS added_records,
        added.bytes AS added_bytes, earlier.tier_bytes + added.tier_bytes AS tier_bytes,
        added.tier_records AS tier_added_records, added.tier_bytes AS tier_added_bytes
    FROM {_shard_files_sql(rendered_sql())} added JOIN {_PREVIOUS_FILES} earlier USING (bucket)
"""

NIGHTLY_DELIVERY = f"""
    SELECT tonight.*, earlier.tier_bytes AS old_tier_bytes
    FROM {_shard_files_sql(rendered_sql(f"(SELECT * REPLACE ({_LATEST_COUNTERS}) FROM {MERGED_VIDEOS} m)"))} tonight
    JOIN {_PREVIOUS_FILES} earlier USING (bucket)
"""

READ_PUBLISHED_SHARDS = f"""
    SELECT video_id, coalesce(video_title, 'abc') AS video_title, {EXPORTED_TEXT} AS video_text,
        {EXPORTED_TAGS} AS video_tags, coalesce(stats_likes, 0) AS stats_likes,
        coalesce(stats_dislikes, 0) AS stats_dislikes, coalesce(stats_views, 0) AS stats_views,
        coalesce(video_seconds, 0) AS video_seconds, {EXPORTED_DAY} AS ts_video_published,
        rank_tags, bucket, true AS in_own_shard
    FROM {_WITH_EXPORT_STATUS} WHERE status = 'exported'
"""

APPEND_SHARDS = f"""
    SELECT bucket, count(*) AS records, CAST(sum(record_bytes + 2) AS BIGINT) AS bytes
    FROM {_TWO_DAYS} GROUP BY bucket
"""

REFRESH_SHARDS = f"""
    SELECT bucket, count(*) AS records, CAST(sum(record_bytes + 2) AS BIGINT) AS bytes
    FROM {rendered_sql()} GROUP BY bucket
"""
