"""Remove per-site boilerplate: lines that appear on too large a fraction of a site's pages.

A line can be boilerplate on one site and content on another, so frequencies are computed per site.
Everything runs as column expressions. Counting shuffles only hashes, and the grouping keys include line
and page, so a site or line that dominates the corpus does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_size,
    btrim,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lit,
    log2,
    lower,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.functions.evaluation import with_pushdown_barrier
from reelrank.llm.frames import (
    WORD_PATTERN,
    bind_once,
    stage,
    text_or_empty,
    unpack_row,
    pack_row,
)
from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import scratch_scope

MAX_RATIO = 0.02
MIN_PAGES = 3


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def find_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return each boilerplate line's ``site`` and ``line`` hashes and its ``pages`` and ``site_pages`` counts."""
    text = text_or_empty()
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Append a null sentinel to every page; its count gives the site's total page count.
    line_hashes = array_append(
        array_distinct(transform(non_blank_lines, _line_hash)), lit(None).cast("long")
    )
    hashed_pages = docs.select(
        _site_hash(host).alias("site"),
        xxhash64(text).alias("page"),
        line_hashes.alias("lines"),
    )
    counts = (
        hashed_pages.select("site", "page", explode_outer("lines").alias("line"))
        .distinct()
        .groupBy("site", "line")
    )
    counts = stage(
        counts.agg(count("*").alias("pages")).filter(col("pages") >= min_pages)
    )

    site_totals = counts.filter(isnull("line")).select(
        "site", col("pages").alias("site_pages")
    )
    line_counts = lookup_join(
        counts.filter(isnotnull("line")), site_totals, "site", "line"
    )
    return line_counts.filter(col("pages") / col("site_pages") > max_ratio)


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, so small sites do not lose all their content.
    Lines are trimmed for comparison, and blank lines are kept. Adds ``n_lines`` and ``n_removed_lines``.

    Rows with the same host and text count as one page, so duplicates do not turn a document into
    boilerplate. Rows with a null host are treated as one site. Null text stays null and has zero lines;
    text that is all boilerplate becomes empty. Every row is returned with its other columns, regardless
    of id or length. Existing columns with an output name are overwritten. Empty input gives an empty result.
    """
    with scratch_scope(docs.sparkSession):
        # Each site's list is bounded by (mean lines per page) / max_ratio, regardless of its page count.
        by_site = find_boilerplate_lines(docs, host, max_ratio, min_pages).groupBy(
            "site"
        )
        site_boilerplate = stage(
            by_site.agg(sort_array(collect_list("line")).alias("boilerplate")),
            lasting=True,
        )

    pages = docs.select(pack_row(), _site_hash(host).alias("site"))
    joined = lookup_join(
        pages, site_boilerplate, "site", xxhash64("row.doc_id", "row.text"), "left"
    )
    text = col("row.text")
    boilerplate = col("boilerplate")

    def build_result(lines: Column, content_lines: Column) -> Column:
        return struct(
            array_join(content_lines, "\n").alias("text"),
            when(text != "", size(lines)).otherwise(0).cast("long").alias("n_lines"),
            zeroifnull(array_size(lines) - array_size(content_lines))
            .cast("long")
            .alias("n_removed_lines"),
        )

    def filter_lines(lines: Column) -> Column:
        content_lines = F.filter(
            lines,
            lambda line: isnull(boilerplate)
            | ~_sorted_array_contains(boilerplate, _line_hash(line)),
        )
        return bind_once(
            content_lines, lambda remaining: build_result(lines, remaining)
        )

    cleaned = joined.select(
        "row",
        with_pushdown_barrier(bind_once(split(text, "\n"), filter_lines)).alias(
            "outcome"
        ),
    )
    return unpack_row(
        cleaned.select("row", "outcome.*"), "text", "n_lines", "n_removed_lines"
    )


def _site_hash(host: Column | str) -> Column:
    return xxhash64(host)


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(" \t\v\f\r")))


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Binary search a non-empty sorted array; a linear scan per line would be quadratic for long pages."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + call_function("shiftleft", lit(1), exponent)
            return when(get(sorted_array, next_index) <= target, next_index).otherwise(
                index
            )

        exponents = sequence(ceil(log2(size(sorted_array))).cast("int"), lit(0))
        return get(sorted_array, aggregate(exponents, lit(0), advance)) == target

    return bind_once(value, binary_search)
