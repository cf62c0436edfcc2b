"""DuckDB reference SQL for the expected results of the ``records`` queries."""

from reelrank.plans.shared_sql import (
    EXPORTED_DAY,
    EXPORTED_TAGS,
    EXPORTED_TEXT,
    ranked_sql,
    rendered_sql,
)


def _route_sql(text_expr: str) -> str:
    bucket_expr = (
        rf"substr(regexp_extract({text_expr}, 'hashtags=(\w+) \w+ \w+', 1), 6)"
    )
    return (
        f"coalesce(try_cast(regexp_extract({bucket_expr}, '^[0-9]+$') AS INTEGER), 0)"
    )


def _parse_number_sql(text_expr: str) -> str:
    return f"CASE WHEN regexp_full_match({text_expr}, '-?[0-9]{{1,18}}') THEN try_cast({text_expr} AS BIGINT) END"


_ROUTED = rf"""(
    SELECT *, {_route_sql("record_text")} AS bucket,
        regexp_replace(record_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stripped
    FROM shard_records
)"""

_PARSED = rf"""(
    WITH matched AS (
        SELECT *, regexp_extract(replace(stripped, chr(13) || chr(10), chr(10)),
            '^(video_id)=(.*)\nvideo_title=(.*)\nvideo_text=(.*)\nvideo_tags=(.*)\nstats_likes=(.*)\n'
            || 'stats_dislikes=(.*)\nstats_views=(.*)\nvideo_seconds=(.*)\nts_video_published=(.*)\n'
            || 'hashtags=(.*)$',
            ['found', 'id', 'title', 'text', 'tags', 'likes', 'dislikes', 'views', 'seconds', 'day', 'ranks']) AS m
        FROM {_ROUTED}
    ), fields AS (SELECT *, CASE WHEN m.found <> '' THEN m END AS f FROM matched)
    SELECT record_id, run_day, bucket, stripped, f IS NOT NULL AS well_formed,
        f.id AS video_id, f.title AS video_title, f.text AS video_text, f.tags AS video_tags,
        {_parse_number_sql("f.likes")} AS stats_likes, {_parse_number_sql("f.dislikes")} AS stats_dislikes,
        {_parse_number_sql("f.views")} AS stats_views, {_parse_number_sql("f.seconds")} AS video_seconds,
        CASE WHEN regexp_full_match(f.day, '\d{{4}}-\d\d-\d\d') AND f.day >= '0001'
             THEN try_cast(f.day AS DATE) END AS ts_video_published,
        f.ranks AS hashtags, {_route_sql("'hashtags=' || f.ranks")} AS own_bucket
    FROM fields
)"""

_LATEST_RECORDS = f"""(
    SELECT *, count(*) OVER (PARTITION BY video_id) AS copies
    FROM {_PARSED} WHERE video_id NOT IN ('', 'null')
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY run_day DESC, record_id DESC) = 1
)"""

CLEAN_TEXT = f"SELECT video_id, {EXPORTED_TEXT} AS video_text FROM videos"

CLEAN_TAGS = f"SELECT video_id, {EXPORTED_TAGS} AS video_tags FROM videos"

PUBLISH_DATE = f"SELECT video_id, {EXPORTED_DAY} AS publish_date FROM videos"

EXPORT_FIELDS = f"""
    SELECT video_id, coalesce(video_title, 'abc') AS video_title, {EXPORTED_TEXT} AS video_text,
        {EXPORTED_TAGS} AS video_tags, coalesce(stats_likes, 0) AS stats_likes,
        coalesce(stats_dislikes, 0) AS stats_dislikes, coalesce(stats_views, 0) AS stats_views,
        coalesce(video_seconds, 0) AS video_seconds, {EXPORTED_DAY} AS ts_video_published, hashtags, rank_tags
    FROM {ranked_sql()}
"""

RENDER_RECORDS = f"SELECT video_id, record, body, rank_tags FROM {rendered_sql()}"

ROUTE_RECORDS = f"SELECT record_id, bucket, bucket <= 200 AS in_range FROM {_ROUTED}"

PARSE_SHARD_RECORDS = (
    f"SELECT * EXCLUDE (run_day, bucket, stripped, own_bucket) FROM {_PARSED}"
)

AUDIT_SHARD_RECORDS = f"""
    SELECT run_day, count(*) AS records, count(*) FILTER (NOT well_formed) AS malformed,
        count(*) FILTER (bucket > 200) AS out_of_range,
        count(*) FILTER (well_formed AND bucket <> own_bucket) AS misrouted,
        count(r.video_id) - count(DISTINCT r.video_id) AS doubled,
        count(r.video_id) - count(v.video_id) AS orphans
    FROM {_PARSED} r LEFT JOIN videos v ON v.video_id = r.video_id GROUP BY run_day
"""

RECONCILE_EXPORT = f"""
    SELECT coalesce(v.video_id, r.video_id) AS video_id, record_id,
        CASE WHEN record_id IS NULL THEN 'add' WHEN v.video_id IS NULL THEN 'delete'
             WHEN r.video_title = coalesce(v.video_title, 'abc') AND r.stats_likes = coalesce(v.stats_likes, 0)
              AND r.stats_dislikes = coalesce(v.stats_dislikes, 0) AND r.stats_views = coalesce(v.stats_views, 0)
             THEN 'keep' ELSE 'replace' END AS action
    FROM videos v FULL JOIN {_LATEST_RECORDS} r ON v.video_id = r.video_id
"""

WRITE_SHARDS = f"""
    SELECT shard AS bucket, count(*) AS records,
        CAST(sum(CASE WHEN shard < 0 THEN 0 ELSE strlen(stripped) + 2 END) AS BIGINT) AS bytes
    FROM (SELECT *, CASE WHEN stripped <> '' AND bucket <= 200 THEN bucket ELSE -1 END AS shard FROM {_ROUTED})
    GROUP BY shard
"""

COMPACT_SHARDS = f"""
    SELECT video_id, record_id, run_day, copies, CASE WHEN own_bucket > 200 THEN 0 ELSE own_bucket END AS bucket,
        strlen(stripped) AS record_bytes
    FROM {_LATEST_RECORDS}
"""
