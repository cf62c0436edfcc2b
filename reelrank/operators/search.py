"""Build an inverted index for the export and run saved searches against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    array_size,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    isnull,
    left,
    length,
    lit,
    log,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from reelrank.functions.evaluation import with_pushdown_barrier
from reelrank.functions.ranking import has_period_tag
from reelrank.functions.text import list_entries, terms, extract_video_terms
from reelrank.operators.joins import fits_broadcast, collect_filter_keys, lookup_join
from reelrank.operators.ordering import best_video_id, top_k_per_group
from reelrank.sources.scratch import checkpointed

# BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75


def _explode_term_counts(
    rows: DataFrame, tokens: Column, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode the ``tokens`` array into one row per distinct ``term``, preceded by ``passthrough_cols``.

    Adds the array's ``length`` and the term's zero-based ``ordinal`` and ``occurrences``. Terms are
    counted by run length in the sorted array, so individual occurrences are never shuffled.
    """
    sorted_terms = col("_ordered")
    ends = col("_ends")
    with_sorted_terms = rows.select(
        *passthrough_cols, sort_array(tokens).alias("_ordered")
    )
    passthrough_names = with_sorted_terms.columns[:-1]
    positions = sequence(lit(1), array_size(sorted_terms))
    run_ends = F.filter(
        positions,
        lambda end: ~get(sorted_terms, end - 1).eqNullSafe(get(sorted_terms, end)),
    )
    with_run_ends = with_sorted_terms.withColumns(
        {"length": array_size(sorted_terms), "_ends": run_ends}
    )
    ordinal, end = col("ordinal"), col("end")
    # Exploding a bare column would make Spark add a filter that computes the whole array a second time.
    runs = with_run_ends.select(
        "*", posexplode(F.slice(ends, 1, "length")).alias("ordinal", "end")
    )
    term = get(sorted_terms, end - 1)
    occurrences = end - zeroifnull(get(ends, ordinal - 1))
    return runs.select(
        *passthrough_names,
        "length",
        ordinal,
        term.alias("term"),
        occurrences.alias("occurrences"),
    )


def build_postings(ranked: DataFrame) -> DataFrame:
    """Build one posting per video and term. Rank columns are denormalized so a search needs no other table."""
    rank_cols = ("video_id", "bucket", "score", "absolute_rank", "period_tags")
    term_counts = _explode_term_counts(
        ranked,
        extract_video_terms(),
        *rank_cols,
        terms("video_title").alias("_title_terms"),
    )
    return term_counts.withColumn(
        "in_title", array_contains("_title_terms", col("term"))
    ).drop("_title_terms")


def build_term_dictionary(postings: DataFrame) -> DataFrame:
    """Aggregate each term's video count, total occurrences, title match count and best video."""
    return postings.groupBy("term").agg(
        count("*").alias("videos"),
        F.sum("occurrences").alias("occurrences"),
        count_if("in_title").alias("title_videos"),
        best_video_id().alias("best_video_id"),
    )


def total_length(postings: DataFrame) -> int:
    """Return the total number of term occurrences across all videos."""
    return postings.agg(zeroifnull(F.sum("occurrences"))).first()[0]


def _explode_search_terms(searches: DataFrame) -> DataFrame:
    """Return one row per search and distinct ``term``, with its ``filter`` and all query terms as ``wanted``."""
    tokenized = searches.select(
        "search_id",
        lower("period_tag").alias("filter"),
        array_distinct(terms("query_text")).alias("wanted"),
    )
    return tokenized.select("*", explode("wanted").alias("term"))


def _passes_filter() -> Column:
    return isnull("filter") | has_period_tag("period_tags", col("filter"))


def _filter_postings_by_terms(
    postings: DataFrame, search_terms: DataFrame
) -> DataFrame:
    """Filter by the search terms if there are few, enabling predicate pushdown to a stored, term-sorted index."""
    filter_terms = collect_filter_keys(search_terms, "term")
    return (
        postings
        if filter_terms is None
        else postings.filter(col("term").isin(filter_terms))
    )


def _with_matched_terms(ranked: DataFrame, search_terms: DataFrame) -> DataFrame | None:
    """Return each video with its ``length`` and matched terms (``holds``), or None if there are too many searches."""
    if (
        filter_terms := collect_filter_keys(search_terms, "term")
    ) is None or not fits_broadcast(search_terms):
        return None
    tokenized = ranked.select(
        "video_id",
        "absolute_rank",
        "period_tags",
        with_pushdown_barrier(extract_video_terms()).alias("terms"),
    )
    matched_terms = F.filter("terms", lambda term: term.isin(filter_terms))
    return tokenized.select(
        "*",
        array_size("terms").alias("length"),
        with_pushdown_barrier(matched_terms).alias("holds"),
    ).drop("terms")


def _top_k_by_rank(matches: DataFrame, k: int) -> DataFrame:
    matches = checkpointed(matches.select("search_id", "video_id", "absolute_rank"))
    top_k = top_k_per_group(
        matches, ["search_id"], [desc("absolute_rank"), "video_id"], k
    )
    totals = matches.groupBy("search_id").agg(count("*").alias("matches"))
    return top_k.join(totals, "search_id").select(
        "search_id", "place", "video_id", "absolute_rank", "matches"
    )


def search_videos_by_rank(
    ranked: DataFrame, searches: DataFrame, k: int = 10
) -> DataFrame:
    """For each search, return the ``k`` top-ranked videos containing all of its terms, and the total ``matches``.

    If the searches are small enough, they are broadcast and matched within each video's row, so only
    partial top-k lists and counts are shuffled. Otherwise this falls back to postings, which scale to any number.
    """
    search_terms = _explode_search_terms(searches)
    if (videos := _with_matched_terms(ranked, search_terms)) is None:
        return search_index_by_rank(build_postings(ranked), searches, k)
    by_first_term = broadcast(search_terms.filter(col("term") == get("wanted", 0)))
    candidates = videos.withColumn("term", explode(array_distinct("holds"))).join(
        by_first_term, "term"
    )
    return _top_k_by_rank(
        candidates.filter(
            (array_size(array_except("wanted", "holds")) == 0) & _passes_filter()
        ),
        k,
    )


def search_index_by_rank(
    postings: DataFrame, searches: DataFrame, k: int = 10
) -> DataFrame:
    """Compute the same result as :func:`search_videos_by_rank` from postings."""
    search_terms = _explode_search_terms(searches).withColumn(
        "wanted", array_size("wanted")
    )
    hits = lookup_join(
        _filter_postings_by_terms(postings, search_terms),
        search_terms,
        "term",
        "video_id",
    )
    hit_counts = (
        hits.filter(_passes_filter())
        .groupBy("search_id", "video_id", "absolute_rank", "wanted")
        .count()
    )
    return _top_k_by_rank(hit_counts.filter(col("count") == col("wanted")), k)


def _bm25_idf(hits: DataFrame, video_count: int) -> DataFrame:
    doc_freq = count("*")
    return hits.groupBy("term").agg(
        log(1 + (video_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )


def _bm25_tf_weight(repeats: Column, video_count: int, corpus_length: int) -> Column:
    mean_length = corpus_length / video_count if corpus_length else 1.0
    return (
        (_K1 + 1)
        * repeats
        / (repeats + _K1 * (1 - _B + _B * col("length") / mean_length))
    )


def _top_k_by_relevance(candidates: DataFrame, k: int) -> DataFrame:
    # Round so that floating-point summation order does not affect how ties are ranked.
    rounded_relevance = floor(col("relevance") * 1e6 + 0.5).alias("millionths")
    rounded = candidates.select("search_id", "video_id", "relevance", rounded_relevance)
    top_k = top_k_per_group(rounded, ["search_id"], [desc("millionths"), "video_id"], k)
    return top_k.select("search_id", "place", "video_id", "relevance")


def search_videos_by_relevance(
    ranked: DataFrame, searches: DataFrame, k: int = 10
) -> DataFrame:
    """For each search, return the top ``k`` videos by BM25 ``relevance`` among those containing any of its terms.

    A small set of searches is scored within each video's row, as in :func:`search_videos_by_rank`.
    """
    search_terms = _explode_search_terms(searches)
    if (videos := _with_matched_terms(ranked, search_terms)) is None:
        postings = build_postings(ranked)
        return search_index_by_relevance(
            postings, searches, ranked.count(), total_length(postings), k
        )
    videos = checkpointed(videos.drop("absolute_rank"))
    corpus_stats = videos.agg(count("*"), zeroifnull(F.sum("length"))).first()
    hits = videos.withColumn("term", explode(array_distinct("holds")))

    weighted_searches = search_terms.join(
        _bm25_idf(hits, corpus_stats[0]), "term"
    ).groupBy("search_id", "filter")
    weighted_searches = weighted_searches.agg(
        sort_array(collect_list(struct("term", "rarity"))).alias("wanted")
    )
    candidates = hits.join(
        broadcast(weighted_searches.withColumn("term", explode("wanted.term"))), "term"
    )
    # The join yields one row per shared term. Keep only the first so each video-search pair is scored once.
    candidates = candidates.filter(
        (col("term") == get(array_intersect("wanted.term", "holds"), 0))
        & _passes_filter()
    )
    term_freqs = transform(
        "wanted.term", lambda term: size("holds") - size(array_remove("holds", term))
    )
    term_scores = zip_with(
        "wanted.rarity",
        term_freqs,
        lambda idf, tf: idf * _bm25_tf_weight(tf, *corpus_stats),
    )
    relevance = aggregate(term_scores, lit(0.0), lambda acc, score: acc + score)
    return _top_k_by_relevance(candidates.withColumn("relevance", relevance), k)


def search_index_by_relevance(
    postings: DataFrame,
    searches: DataFrame,
    video_count: int,
    corpus_length: int,
    k: int = 10,
) -> DataFrame:
    """Like :func:`search_videos_by_relevance`, but uses postings and the corpus video count and :func:`total_length`."""
    search_terms = _explode_search_terms(searches).drop("wanted")
    hits = _filter_postings_by_terms(postings, search_terms).select(
        "term", "video_id", "period_tags", "occurrences", "length"
    )
    hits = checkpointed(
        lookup_join(
            hits,
            search_terms.select("term").distinct(),
            "term",
            "video_id",
            "left_semi",
        )
    )
    weighted_terms = checkpointed(
        search_terms.join(_bm25_idf(hits, video_count), "term")
    )
    relevance = F.sum(
        col("rarity") * _bm25_tf_weight(col("occurrences"), video_count, corpus_length)
    ).alias("relevance")
    candidates = lookup_join(hits, weighted_terms, "term", "video_id").filter(
        _passes_filter()
    )
    return _top_k_by_relevance(
        candidates.groupBy("search_id", "video_id").agg(relevance), k
    )


def tag_completions(scored: DataFrame, k: int = 10) -> DataFrame:
    """For each tag prefix (``typed``), return its ``k`` most used tags by ``place`` and its total ``completions``.

    Tags are aggregated before being exploded into prefixes, so that step scales only with the distinct tags.
    """
    video_tags = scored.select(
        "score", explode(list_entries("video_tags")).alias("tag")
    )
    tag_stats = checkpointed(
        video_tags.groupBy("tag").agg(
            count("*").alias("videos"), F.max("score").alias("best_score")
        )
    )
    prefixes = tag_stats.withColumn("typed", explode(sequence(lit(1), length("tag"))))
    prefixes = prefixes.withColumn("typed", left("tag", "typed"))
    top_k = top_k_per_group(
        prefixes, ["typed"], [desc("videos"), desc("best_score"), "tag"], k
    )
    totals = prefixes.groupBy("typed").agg(count("*").alias("completions"))
    completions = top_k.join(totals.hint("merge"), "typed")
    return completions.select(
        "typed", "place", "tag", "videos", "best_score", "completions"
    )
