"""Reference implementations of the corpus queries in DuckDB SQL, over the ``documents`` view."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _build_words_sql(text_expr: str = "text") -> str:
    return f"SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce({text_expr}, ''), {_WORD_PATTERN}) AS words"


def _build_windows_sql(window_size: int) -> str:
    """Build SQL for each word, its position (``place``) and the n-gram starting there (``passage``), if any."""
    return f"""
        SELECT doc_id, place, word,
               CASE WHEN count(*) OVER ahead = {window_size} THEN string_agg(word, ' ') OVER ahead END AS passage
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING)
    """


LINE_DEDUP = f"""
    WITH lines AS (
        SELECT doc_id, text, source, line, trim(line, e' \\t\\f\\r' || chr(11)) AS bare, place
        FROM (
            SELECT *, unnest(string_split(text, chr(10))) AS line,
                   generate_subscripts(string_split(text, chr(10)), 1) AS place
            FROM documents
        )
    ),
    sites AS (SELECT source, count(DISTINCT coalesce(text, '')) AS site_pages FROM documents GROUP BY source),
    boilerplate AS (
        SELECT lines.source, bare
        FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
        WHERE regexp_matches(line, {_WORD_PATTERN})
        GROUP BY lines.source, bare, site_pages
        HAVING count(DISTINCT text) >= 3 AND count(DISTINCT text) / site_pages > 0.02
    ),
    cleaned AS (
        SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (b.bare IS NULL), '') AS text,
               count(*) FILTER (text != '') AS n_lines, count(b.bare) AS n_removed_lines
        FROM lines LEFT JOIN boilerplate b ON lines.bare = b.bare AND lines.source IS NOT DISTINCT FROM b.source
        GROUP BY doc_id
    )
    SELECT doc_id, cleaned.text, source, coalesce(n_lines, 0) AS n_lines,
           coalesce(n_removed_lines, 0) AS n_removed_lines
    FROM documents LEFT JOIN cleaned USING (doc_id)
"""

SUBSTRING_DEDUP = f"""
    WITH split AS ({_build_words_sql()} FROM documents),
    judged AS (
        SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS later
        FROM ({_build_windows_sql(20)})
    ),
    marked AS (
        SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE split AS ({_build_words_sql(_LOWER_CASE_SQL)} FROM documents),
    shingles AS (
        SELECT doc_id, passage FROM ({_build_windows_sql(5)}) WHERE passage IS NOT NULL
        UNION SELECT doc_id, array_to_string(words, ' ') FROM split WHERE len(words) BETWEEN 1 AND 4
    ),
    sizes AS (SELECT doc_id, count(passage) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (passage)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS found FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links ON found = one
    )
    SELECT doc_id, n AS n_shingles, min(found) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

QUALITY_MEASURES = f"""
    WITH split AS ({_build_words_sql()} FROM documents),
    judged AS (
        SELECT *, passage IS NOT NULL AND count(*) OVER (PARTITION BY doc_id, passage) > 1 AS twice FROM ({_build_windows_sql(5)})
    ),
    repeats AS (
        SELECT doc_id, count(*) FILTER (repeated) AS n
        FROM (SELECT *, bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) repeated FROM judged)
        GROUP BY doc_id
    ),
    lined AS (
        SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
        FROM split
    )
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM lined LEFT JOIN repeats USING (doc_id)
"""
