"""DuckDB reference SQL for the expected results of the ``search`` queries."""

from reelrank.plans.shared_sql import ranked_sql

# One row per occurrence of a term in a video.
TERM_OCCURRENCES = r"""(
    SELECT video_id, in_title, lower(unnest(regexp_extract_all(field, '[\p{L}\p{N}]+'))) AS term
    FROM (SELECT video_id, unnest([video_title, video_text, video_tags]) AS field,
                 unnest([true, false, false]) AS in_title FROM videos)
)"""

# One row per video and tag.
VIDEO_TAG_PAIRS = """(
    SELECT DISTINCT * FROM (
        SELECT video_id, lower(trim(unnest(string_split(translate(video_tags, '[]', '  '), ',')), ' ')) AS tag
        FROM videos
    ) WHERE tag <> ''
)"""

_POSTINGS = f"(SELECT video_id, term, count(*) AS repeats FROM {TERM_OCCURRENCES} GROUP BY video_id, term)"

_SEARCH_TERMS = r"""(
    SELECT *, count(*) OVER (PARTITION BY search_id) AS wanted FROM (
        SELECT DISTINCT search_id, period_tag, lower(unnest(regexp_extract_all(query_text, '[\p{L}\p{N}]+'))) AS term
        FROM saved_searches
    )
)"""

_PASSES_FILTER = "(period_tag IS NULL OR list_contains(string_split(period_tags, ' '), lower(period_tag)))"

_BY_PERIOD = f"(SELECT *, unnest(string_split(period_tags, ' ')) AS period_tag FROM {ranked_sql()})"

BUILD_SEARCH_INDEX = f"""
    SELECT term, count(DISTINCT video_id) AS videos, count(*) AS occurrences,
        count(DISTINCT video_id) FILTER (in_title) AS title_videos,
        first(video_id ORDER BY score DESC, video_id) AS best_video_id
    FROM {TERM_OCCURRENCES} JOIN {ranked_sql()} USING (video_id) GROUP BY term
"""

SEARCH_BY_RANK = f"""
    WITH matching AS (
        SELECT search_id, video_id, absolute_rank
        FROM {_SEARCH_TERMS} JOIN {_POSTINGS} USING (term) JOIN {ranked_sql()} USING (video_id)
        WHERE {_PASSES_FILTER} GROUP BY search_id, video_id, absolute_rank, wanted HAVING count(*) = wanted
    )
    SELECT search_id,
        CAST(row_number() OVER (PARTITION BY search_id ORDER BY absolute_rank DESC, video_id) AS INTEGER) AS place,
        video_id, absolute_rank, count(*) OVER (PARTITION BY search_id) AS matches
    FROM matching QUALIFY place <= 10
"""

SEARCH_BY_RELEVANCE = f"""
    WITH postings AS (
        SELECT *, count(*) OVER (PARTITION BY term) AS holders, sum(repeats) OVER (PARTITION BY video_id) AS length,
            (SELECT count(*) FROM videos) AS total, sum(repeats) OVER () AS total_length
        FROM {_POSTINGS}
    ), candidates AS (
        SELECT search_id, video_id,
            sum(ln(1 + (total - holders + 0.5) / (holders + 0.5)) * 2.2 * repeats
                / (repeats + 1.2 * (0.25 + 0.75 * length / (total_length / total)))) AS relevance
        FROM {_SEARCH_TERMS} JOIN postings USING (term) JOIN {ranked_sql()} USING (video_id)
        WHERE {_PASSES_FILTER} GROUP BY search_id, video_id
    )
    SELECT search_id, CAST(row_number() OVER best_first AS INTEGER) AS place, video_id, relevance
    FROM candidates WINDOW best_first AS (PARTITION BY search_id ORDER BY round(relevance, 6) DESC, video_id)
    QUALIFY place <= 10
"""

TOP_VIDEOS_PER_PERIOD = f"""
    SELECT period_tag, CAST(row_number() OVER best_first AS INTEGER) AS place, video_id, video_title, absolute_rank
    FROM {_BY_PERIOD} WHERE NOT untitled
    WINDOW best_first AS (PARTITION BY period_tag ORDER BY absolute_rank DESC, video_id)
    QUALIFY place <= 100
"""

FACET_COUNTS = f"""
    SELECT facet, period_tag,
        CASE WHEN contains(facet, 'category') THEN coalesce(video_category_id, '') ELSE '' END AS category,
        CASE WHEN contains(facet, 'language') THEN lower(split_part(coalesce(video_language, ''), '-', 1))
             ELSE '' END AS lang,
        count(*) AS videos, count(DISTINCT channel_id) AS channels, avg(score) AS mean_score
    FROM (SELECT *, unnest(['period', 'period_category', 'period_language', 'period_category_language']) AS facet
          FROM {_BY_PERIOD})
    GROUP BY facet, period_tag, category, lang
"""

TAG_POPULARITY = f"""
    SELECT tag, count(*) AS videos, count(DISTINCT channel_id) AS channels,
        count(*) FILTER (contains(period_tags, 'up1month')) AS fresh_videos, avg(score) AS mean_score
    FROM {VIDEO_TAG_PAIRS} JOIN {ranked_sql()} USING (video_id) GROUP BY tag
"""

RELATED_TAGS = f"""
    WITH uses AS (SELECT *, count(*) OVER (PARTITION BY tag) AS used FROM {VIDEO_TAG_PAIRS}),
    partners AS (
        SELECT a.tag, b.tag AS partner, count(*) AS shared_videos,
            count(*) / (a.used + b.used - count(*)) AS similarity
        FROM uses a JOIN uses b ON a.video_id = b.video_id AND a.tag <> b.tag
        GROUP BY a.tag, b.tag, a.used, b.used HAVING count(*) >= 2
    )
    SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, partner) AS INTEGER) AS place,
        partner, shared_videos, similarity
    FROM partners QUALIFY place <= 5
"""

SEARCH_COMPLETIONS = f"""
    WITH tags AS (
        SELECT tag, count(*) AS videos, max(score) AS best_score
        FROM {VIDEO_TAG_PAIRS} JOIN {ranked_sql()} USING (video_id) GROUP BY tag
    ), beginnings AS (
        SELECT *, left(tag, n) AS typed FROM (SELECT *, unnest(generate_series(1, length(tag))) AS n FROM tags)
    )
    SELECT typed,
        CAST(row_number() OVER (PARTITION BY typed ORDER BY videos DESC, best_score DESC, tag) AS INTEGER) AS place,
        tag, videos, best_score, count(*) OVER (PARTITION BY typed) AS completions
    FROM beginnings QUALIFY place <= 10
"""
