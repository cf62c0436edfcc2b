"""Find related videos by the similarity of their terms, tags and topics, boosted by rank.

Candidate video B is scored for video A as

    affinity(A, B) = cosine of their TF-IDF vectors * (1 + RANK_BONUS * B's tier / top tier)

The top-k lists are exact. The catalogue is partitioned into blocks that fit in a task regardless of feature skew,
and each is stored once. Blocks are cross joined, which rereads them instead of shuffling a copy for every pair.
Each video keeps a running top-k list across blocks and prunes candidates that cannot beat its last entry.
Disk usage therefore scales with the number of videos, and compute with videos times blocks.

Weights are integers and ties are broken by id, so the result does not depend on how the table is partitioned.
"""

from __future__ import annotations

from functools import partial, reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.functions.ranking import TOP_TIER, is_untitled, rank_tier
from reelrank.functions.text import list_entries, extract_video_terms
from reelrank.operators.joins import lookup_join
from reelrank.operators.neighbours import (
    HASH_BITS,
    carry_lists,
    finish_lists,
    pack_block,
)
from reelrank.session import get_shuffle_partitions, tuned
from reelrank.sources.files import Location
from reelrank.sources.scratch import create_scratch_folder, scratch_scope, materialize

RANK_BONUS = 0.5

# A feature's weight is its IDF, quantized in steps of 1/64.
_WEIGHT_STEPS = 64
# Target number of feature codes per block, and the per-row overhead measured in codes.
_BLOCK_CODES, _ROW_CODES = 1 << 21, 8
# Maximum blocks per *band*, the group a task scans one block at a time. Top-k lists are persisted between bands.
_BAND_BLOCKS = 128
# Features are weighted in sequential batches (*waves*) of videos, so only part of the shuffle is on disk at a time.
_WAVE_VIDEOS, _MAX_WAVES = 100_000, 16

_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Hashes do not compress, so they are stored compactly only while they fit in the Parquet dictionary page.
_HASH_LISTS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(8 << 20),
    "maxRecordsPerFile": "100000",
}
_PACKED_ROWS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "maxRecordsPerFile": "1",
}


def video_features() -> Column:
    """Return the hashes of a video's distinct terms, whole tags and topics."""
    features_by_type = {
        "term": array_distinct(extract_video_terms()),
        "tag": list_entries(concat_ws(",", "video_tags")),
        "topic": list_entries(concat_ws(",", "topics", "topics_relevant")),
    }

    def hash_features(feature_type: str) -> Column:
        return transform(
            features_by_type[feature_type],
            lambda entry: _short_hash(lit(feature_type), entry),
        )

    return concat(*map(hash_features, features_by_type))


def related_videos(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` related videos per ``video_id``, ranked by ``place``.

    Each row has the ``related_video_id`` and its ``score``, ``similarity`` and ``affinity``. Untitled videos are
    never recommended. If a video has too few similar candidates, its list is padded in order of ``appeal``.
    """
    spark = scored.sparkSession
    blocks, num_blocks = _build_profile_blocks(scored)
    num_bands = ceil(num_blocks / _BAND_BLOCKS)

    def cross_join_band(query_blocks: DataFrame, band: int) -> DataFrame:
        candidates = (
            blocks.filter(col("block") % num_bands == band)
            .select(col("videos").alias("offered"))
            .coalesce(1)
        )
        # The join streams its left side and buffers its right side, which is one block per task.
        return candidates.hint("shuffle_replicate_nl").crossJoin(
            query_blocks.repartitionById(num_blocks, "block")
        )

    query_blocks, previous_folder = (
        blocks.withColumn("lists", lit(None).cast("binary")),
        None,
    )
    for band in range(1, num_bands):
        folder = create_scratch_folder(spark, "lists")
        partial_top_k = cross_join_band(query_blocks, band).mapInArrow(
            partial(carry_lists, k=k), query_blocks.schema
        )
        with tuned(spark, _FREE_SHUFFLES):
            partial_top_k.write.options(**_PACKED_ROWS).parquet(f"{folder}/rows")
        if previous_folder:
            Location(spark, previous_folder).remove_if_own()
        query_blocks, previous_folder = (
            spark.read.schema(query_blocks.schema).parquet(f"{folder}/rows"),
            folder,
        )

    types = dict(scored.dtypes)
    columns = "video_id {video_id}, place int, related_video_id {video_id}, score {score}".format_map(
        types
    )
    return cross_join_band(query_blocks, 0).mapInArrow(
        partial(finish_lists, k=k), f"{columns}, similarity double, affinity double"
    )


def _build_profile_blocks(scored: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per ``block`` with its profiles packed into ``videos``, and the number of block ids allocated."""
    spark = scored.sparkSession
    packed_batches = []
    num_blocks = 0
    num_batches = min(max(ceil(scored.count() / _WAVE_VIDEOS), 1), _MAX_WAVES)
    with scratch_scope(spark), tuned(spark, _FREE_SHUFFLES):
        profiles = _build_profiles(scored)
        for batch_id in range(num_batches):
            with scratch_scope(spark):
                batch = materialize(
                    profiles.filter(
                        pmod(xxhash64("video_id"), lit(num_batches)) == batch_id
                    ),
                    options=_HASH_LISTS,
                )
                size_in_codes = batch.agg(
                    zeroifnull(F.sum(size("codes") + _ROW_CODES))
                ).first()[0]
                blocks_in_batch = max(
                    ceil(size_in_codes / _BLOCK_CODES),
                    ceil(spark.sparkContext.defaultParallelism / num_batches),
                )
                block_id = num_blocks + pmod(F.hash("video_id"), lit(blocks_in_batch))
                grouped = (
                    batch.withColumn("block", block_id)
                    .repartitionById(blocks_in_batch, "block")
                    .groupBy("block")
                )
                packed = grouped.applyInArrow(pack_block, "block int, videos binary")
                packed_batches.append(
                    materialize(packed, options=_PACKED_ROWS, lasting=True)
                )
                num_blocks += blocks_in_batch
    return reduce(DataFrame.union, packed_batches), num_blocks


def _short_hash(*values: Column) -> Column:
    return shiftrightunsigned(xxhash64(*values), 64 - HASH_BITS)


def _squared_weight(code: Column) -> Column:
    return shiftright(code, HASH_BITS) * shiftright(code, HASH_BITS)


def _build_profiles(scored: DataFrame) -> DataFrame:
    """Compute each video's shared feature ``codes`` (rarest first), vector ``norm`` and ``appeal`` (rank boost / norm)."""
    has_title = (~is_untitled("video_title")).alias("titled")
    features = video_features().alias("features")
    features_df = materialize(
        scored.select("video_id", "score", has_title, features), options=_HASH_LISTS
    )
    video_count = features_df.count()

    def encode_feature(feature: Column, doc_freq: Column) -> Column:
        return (
            shiftleft(
                F.round(log(video_count / doc_freq) * _WEIGHT_STEPS).cast("long"),
                HASH_BITS,
            )
            + feature
        )

    exploded = features_df.select(
        "video_id", "score", "titled", explode_outer("features").alias("feature")
    )
    shared_features = materialize(
        exploded.groupBy("feature")
        .agg(count("feature").alias("holders"))
        .filter(col("holders") > 1)
    )
    code = encode_feature(col("feature"), coalesce("holders", lit(1)))
    profiles = (
        lookup_join(exploded, shared_features, "feature", "video_id", "left")
        .repartition(get_shuffle_partitions(scored.sparkSession), "video_id")
        .groupBy("video_id", "score", "titled")
        .agg(
            sort_array(collect_list(when(isnotnull("holders"), code)), asc=False).alias(
                "codes"
            ),
            sqrt(greatest(F.sum(_squared_weight(code)), lit(1))).alias("norm"),
        )
    )
    normalized_boost = (1 + RANK_BONUS * rank_tier(col("score")) / TOP_TIER) / col(
        "norm"
    )
    return profiles.withColumn("appeal", normalized_boost)
