"""Queries for the search index, saved searches, and search page listings and facets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.search_index import build_completions, build_index, read_dictionary
from reelrank.operators import browsing, search, sketches, tag_partners
from reelrank.operators.ranking import rank_videos, with_score
from reelrank.plans import inputs
from reelrank.plans.inputs import RUN_DAY
from reelrank.sources.scratch import create_scratch_folder
from reelrank.sources.tables import read_table


def build_search_index(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Write the inverted index by rank shard and return its term dictionary."""
    output_dir = create_scratch_folder(spark, "index")
    build_index(inputs.videos(spark, data_dir), output_dir, run_day)
    return read_dictionary(spark, output_dir)


def _load_ranked_videos(spark: SparkSession, data_dir: str, run_day: date) -> DataFrame:
    return rank_videos(inputs.repartitioned_videos(spark, data_dir), run_day)


def search_by_rank(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the ten highest-ranked videos that match all terms of each saved search."""
    return search.search_videos_by_rank(
        _load_ranked_videos(spark, data_dir, run_day), inputs.searches(spark, data_dir)
    )


def search_by_relevance(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the top ten videos by text relevance for each saved search."""
    return search.search_videos_by_relevance(
        _load_ranked_videos(spark, data_dir, run_day), inputs.searches(spark, data_dir)
    )


def search_completions(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Write and return the autocomplete table: the ten most frequent tags for each tag prefix."""
    output_dir = create_scratch_folder(spark, "completions")
    build_completions(inputs.videos(spark, data_dir), output_dir, run_day)
    return read_table(spark, output_dir)


def top_videos_per_period(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the 100 highest-ranked videos for each age filter."""
    return browsing.top_videos_per_period(
        inputs.ranked_videos(spark, data_dir, run_day)
    )


def facet_counts(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Count the videos matching each age filter, overall and by category and language."""
    return browsing.facet_counts(inputs.ranked_videos(spark, data_dir, run_day))


def tag_popularity(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return usage counts and the mean video score for each tag."""
    return browsing.tag_popularity(
        rank_videos(inputs.repartitioned_videos(spark, data_dir), run_day)
    )


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's five most similar tags by co-occurrence, for query expansion."""
    return tag_partners.related_tags(inputs.repartitioned_videos(spark, data_dir))


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent tags without computing an exact count for every rare tag."""
    return sketches.top_tags(inputs.videos(spark, data_dir))


def approx_terms_per_tier(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Estimate the distinct term count per tier and for the whole export, to size the indexes."""
    return sketches.terms_per_tier(
        with_score(inputs.repartitioned_videos(spark, data_dir), run_day)
    )
