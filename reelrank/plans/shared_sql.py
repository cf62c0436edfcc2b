"""Shared DuckDB SQL fragments for computing expected results.

They reimplement the ranking and the record format with their own constants, so that a bug in the Spark
code does not affect the expected results. They require the UTC time zone and one view per table.
"""

RUN_DAY = "DATE '2016-12-27'"
TIER = "CAST(CASE WHEN score < 10 THEN 0 WHEN score > 190 THEN 191 ELSE score END AS INTEGER)"


def ranked_sql(
    relation: str = "videos", run_day: str = RUN_DAY, age_points: str = "age // 3"
) -> str:
    """Return a subquery that adds all ranking columns to ``relation``."""
    return f"""(
    WITH parts AS (
        SELECT *, coalesce(video_title, '') = '' AS untitled,
            CASE WHEN video_title <> '' THEN date_diff('day', CAST(ts_video_published AS DATE), {run_day}) END AS age,
            try_cast(stats_views AS INTEGER) // 1000 AS view_points,
            try_cast(stats_likes AS INTEGER) // 200 AS like_points,
            try_cast(stats_dislikes AS INTEGER) // 100 AS dislike_points,
            CAST('0x' || substr(md5('0:' || coalesce(video_id, '')), 1, 8) AS BIGINT) % 10 AS scatter
        FROM {relation}
    ), sums AS (
        SELECT *, 200 - {age_points} AS recency,
            recency + view_points + like_points - dislike_points AS complete,
            CAST(coalesce(complete, recency + view_points + like_points, recency + view_points, recency, 0)
                 AS INTEGER) AS score
        FROM parts
    ), tagged AS (
        SELECT *, CAST(coalesce(age, 0) AS INTEGER) AS age_days,
            CAST(coalesce(complete, 0) AS INTEGER) AS absolute_rank,
            CASE WHEN complete IS NULL OR age > 1095 THEN 'over3years'
                 WHEN age > 730 THEN 'up3years'
                 WHEN age > 365 THEN 'up2years up3years'
                 WHEN age > 30 THEN 'up1year up3years'
                 WHEN age > 14 THEN 'up1year up3years up1month'
                 WHEN age > 7 THEN 'up1year up3years up1month up2weeks'
                 ELSE 'up1year up3years up1month up2weeks up1week' END AS period_tags,
            CAST(CASE WHEN untitled THEN 0 WHEN score < 10 THEN scatter WHEN score > 199 THEN 191 + scatter
                      ELSE score END AS INTEGER) AS bucket,
            {TIER} AS tier
        FROM sums
    )
    SELECT *, period_tags || ' days' || age_days || ' absolute' || absolute_rank AS rank_tags,
        'xrank' || bucket || ' ' || rank_tags AS hashtags
    FROM tagged
    )"""


EXPORTED_TEXT = r"""coalesce(
    regexp_replace(video_text, '\r\n|\.\.\.|[<>()/"=\\\p{C}\x{2028}\x{2029}-]', ' ', 'g'), 'null')"""
EXPORTED_TAGS = "coalesce(translate(video_tags, '[]', '  '), 'null')"
EXPORTED_DAY = (
    "coalesce(strftime(CAST(ts_video_published AS DATE), '%Y-%m-%d'), '2000-01-01')"
)


def rendered_sql(relation: str = "videos", run_day: str = RUN_DAY) -> str:
    """Return a subquery that ranks ``relation`` and adds ``body``, ``record`` and ``record_bytes``."""
    return f"""(
    SELECT *,
        concat_ws(chr(10),
            'video_id=' || coalesce(video_id, 'null'),
            'video_title=' || coalesce(video_title, 'abc'),
            'video_text=' || {EXPORTED_TEXT},
            'video_tags=' || {EXPORTED_TAGS},
            'stats_likes=' || coalesce(stats_likes, 0),
            'stats_dislikes=' || coalesce(stats_dislikes, 0),
            'stats_views=' || coalesce(stats_views, 0),
            'video_seconds=' || coalesce(video_seconds, 0),
            'ts_video_published=' || {EXPORTED_DAY}) AS body,
        body || chr(10) || 'hashtags=' || hashtags AS record,
        strlen(record) AS record_bytes
    FROM {ranked_sql(relation, run_day)}
    )"""


# The video table with the change feed applied, plus each row's origin and update_id.
MERGED_VIDEOS = """(
    WITH winners AS (
        SELECT * FROM video_updates WHERE video_id IS NOT NULL AND ts_data_update IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ts_data_update DESC, update_id DESC) = 1
    ), effective AS (
        SELECT w.*, CASE WHEN v.video_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin
        FROM winners w LEFT JOIN videos v ON v.video_id = w.video_id
        WHERE v.ts_data_update IS NULL OR v.ts_data_update <= w.ts_data_update
    )
    SELECT *, 'kept' AS origin FROM videos ANTI JOIN effective USING (video_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (ts_received, is_deleted) FROM effective WHERE is_deleted IS NOT TRUE
)"""
