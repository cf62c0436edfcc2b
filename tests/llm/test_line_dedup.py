"""Tests for per-host boilerplate line removal."""

from pyspark.sql.functions import lit

from reelrank.llm.line_dedup import extract_host, remove_boilerplate
from tests.llm.corpus import documents, sort_rows


def run_line_dedup(docs, **kwargs):
    result_df = remove_boilerplate(docs, **kwargs)
    return sort_rows(
        result_df.select("doc_id", "text", "n_lines", "n_removed_lines").collect()
    )


def test_removes_line_only_on_hosts_where_frequency_exceeds_max_ratio(spark, any_size):
    rows = [(n, f" menu\r\n\nown {n}\nmenu", "small") for n in range(3)] + [
        (3, "other", "small")
    ]
    rows += [
        (10 + n, f"menu\nown {n}" if n < 3 else f"own {n}", "large") for n in range(6)
    ]
    expected = [(n, f"\nown {n}", 4, 2) for n in range(3)] + [(3, "other", 1, 0)]
    expected += [
        (doc_id, text, text.count("\n") + 1, 0) for doc_id, text, _ in rows[4:]
    ]
    assert run_line_dedup(documents(spark, rows), max_ratio=0.5) == sort_rows(expected)


def test_handles_duplicates_small_hosts_and_edge_cases(spark):
    unchanged = [(1, "story", "copies")] * 5 + [
        (2, "a\nb", "tiny"),
        (3, "a\nc", "tiny"),
        (4, "foot", ""),
    ]
    null_host_rows = [
        (None, "foot", None),
        (6, "x\nfoot", None),
        (7, "foot\ny\n", None),
        (8, None, None),
        (9, "", None),
    ]
    docs = documents(spark, unchanged + null_host_rows).withColumn(
        "n_lines", lit("stale")
    )
    expected = [
        (doc_id, text, text.count("\n") + 1, 0) for doc_id, text, _ in unchanged
    ]
    expected += [
        (None, "", 1, 1),
        (6, "x", 2, 1),
        (7, "y\n", 3, 1),
        (8, None, 0, 0),
        (9, "", 0, 0),
    ]
    assert run_line_dedup(docs) == sort_rows(expected)
    assert remove_boilerplate(docs).columns == [*docs.columns, "n_removed_lines"]


def test_handles_pages_with_many_lines(spark):
    boilerplate = "\n".join(map(str, range(60_000)))
    docs = documents(spark, [f"{boilerplate}\nend {n}" for n in range(3)])
    assert run_line_dedup(docs) == [(n, f"end {n}", 60_001, 60_000) for n in range(3)]


def test_groups_by_host_extracted_from_url(spark):
    urls = [
        "https://A.example/1",
        "http://a.example:80/2?x",
        "https://a.example#3",
        "https://b.example/",
        "not a url",
    ]
    docs = documents(spark, [(n, f"menu\n{n}", url) for n, url in enumerate(urls)])
    assert [row[3] for row in run_line_dedup(docs, host=extract_host("source"))] == [
        1,
        1,
        1,
        0,
        0,
    ]


def test_empty_table(spark):
    assert run_line_dedup(documents(spark, [])) == []
