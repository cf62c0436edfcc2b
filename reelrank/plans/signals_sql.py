"""DuckDB reference SQL for the expected results of the ``signals`` queries."""

from reelrank.plans.shared_sql import ranked_sql

_LINKS = """(
    WITH pieces AS (SELECT video_id AS source, string_split(video_text, 'watch?v=') AS piece FROM videos),
    mentions AS (SELECT *, unnest(range(2, len(piece) + 1)) AS n FROM pieces)
    SELECT DISTINCT source, array_to_string(piece[n:n + 2], 'watch?v=')[:11] AS target FROM mentions
    WHERE length(target) = 11 AND target <> source AND target IN (SELECT video_id FROM videos)
)"""

_PAGERANK_ITERATION_CTES = ", ".join(f"""
    step{step + 1} AS MATERIALIZED (
        SELECT video_id, links_in, links_out,
            0.15 + 0.85 * (coalesce(received, 0) + avg(CASE WHEN links_out = 0 THEN authority ELSE 0 END) OVER ())
                AS authority
        FROM step{step} LEFT JOIN (
            SELECT target, sum(authority / links_out) AS received
            FROM links JOIN step{step} ON video_id = source GROUP BY target
        ) ON video_id = target
    )""" for step in range(20))

LINK_AUTHORITY = f"""
    WITH links AS MATERIALIZED {_LINKS},
    step0 AS MATERIALIZED (
        SELECT video_id, (SELECT count(*) FROM links WHERE target = video_id) AS links_in,
            (SELECT count(*) FROM links WHERE source = video_id) AS links_out, CAST(1 AS DOUBLE) AS authority
        FROM videos
    ), {_PAGERANK_ITERATION_CTES}
    SELECT * FROM step20
"""

LINKED_VIDEO_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED {_LINKS},
    ties AS (SELECT source, target FROM links UNION ALL SELECT target, source FROM links),
    reached(video_id, origin) AS (
        SELECT video_id, video_id FROM videos
        UNION SELECT target, origin FROM reached JOIN ties ON source = video_id WHERE origin < target
    )
    SELECT video_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
        first(video_id) OVER (PARTITION BY group_id ORDER BY score DESC, video_id) AS best_video_id
    FROM (SELECT video_id, min(origin) AS group_id FROM reached GROUP BY video_id)
    JOIN {ranked_sql()} USING (video_id)
"""

IMPUTE_HIDDEN_LIKES = """
    WITH logarithms AS (
        SELECT *, CASE WHEN stats_views >= 0 THEN ln(1 + stats_views::DOUBLE) END AS reach,
            stats_views >= 0 AND stats_likes >= 0 AND stats_dislikes >= 0 AS trains,
            CASE WHEN trains THEN ln(1 + stats_likes::DOUBLE) END AS likes,
            CASE WHEN trains THEN ln(1 + stats_dislikes::DOUBLE) END AS dislikes
        FROM videos
    ), fitted AS (
        SELECT *, count(likes) OVER () AS training_videos,
            count(DISTINCT stats_views) FILTER (trains) OVER () >= 2 AS has_fit,
            exp(regr_intercept(likes, reach) OVER () + regr_slope(likes, reach) OVER () * reach) - 1 AS like_fit,
            exp(regr_intercept(dislikes, reach) OVER () + regr_slope(dislikes, reach) OVER () * reach) - 1
                AS dislike_fit
        FROM logarithms
    )
    SELECT video_id, coalesce(stats_likes, CASE WHEN has_fit THEN greatest(like_fit, 0) END) AS likes_estimate,
        coalesce(stats_dislikes, CASE WHEN has_fit THEN greatest(dislike_fit, 0) END) AS dislikes_estimate,
        training_videos
    FROM fitted WHERE stats_views >= 0 AND (stats_likes IS NULL OR stats_dislikes IS NULL)
"""
