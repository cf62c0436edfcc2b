"""Build and read the inverted index: ``postings`` by rank shard, the term ``dictionary`` and a ``summary``.

The search autocomplete table is stored separately.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from reelrank.functions.dates import today
from reelrank.operators.profiling import count_all
from reelrank.operators.ranking import rank_videos, with_score
from reelrank.operators.search import (
    build_postings,
    tag_completions,
    build_term_dictionary,
    total_length,
)
from reelrank.sources.schemas import enforce_schema
from reelrank.sources.shards import rebalance_by_shard
from reelrank.sources.tables import read_table, write_table


def build_index(
    videos: DataFrame, path: str, as_of: date | None = None, seed: int = 0
) -> None:
    """Index the full video table, replacing any existing index.

    Videos are shuffled to their shards before tokenization because the text is much smaller than its postings.
    Each file is sorted by term so that term lookups can skip most of the data.
    """
    postings = build_postings(
        rebalance_by_shard(rank_videos(enforce_schema(videos), as_of, seed))
    )
    sorted_postings = postings.sortWithinPartitions("bucket", "term")
    write_table(
        sorted_postings,
        f"{path}/postings",
        "replace",
        partition_by="bucket",
        arranged=True,
    )
    write_table(
        build_term_dictionary(read_postings(videos.sparkSession, path)),
        f"{path}/dictionary",
        "replace",
    )
    total_terms = lit(total_length(read_dictionary(videos.sparkSession, path))).cast(
        "bigint"
    )
    write_table(
        count_all(videos).withColumn("all_terms", total_terms),
        f"{path}/summary",
        "replace",
    )


def read_postings(
    spark: SparkSession, path: str, buckets: Iterable[int] | None = None
) -> DataFrame:
    """Read the postings for the given shards, or for all shards by default."""
    return read_table(spark, f"{path}/postings", buckets)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, f"{path}/dictionary")


def read_index_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of indexed videos (including those with no terms) and of term occurrences."""
    return tuple(read_table(spark, f"{path}/summary").first())


def build_completions(videos: DataFrame, path: str, as_of: date | None = None) -> None:
    """Write the autocomplete table, sorted by prefix so that a lookup scans only a small range."""
    completions = tag_completions(with_score(enforce_schema(videos), as_of or today()))
    write_table(completions.orderBy("typed", "place"), path, "replace")


def complete(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """Return the tag completions for ``prefix`` (case-insensitive), best first."""
    return (
        read_table(spark, path)
        .filter(col("typed") == lower(lit(prefix)))
        .orderBy("place")
    )
