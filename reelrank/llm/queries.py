"""Queries that run each corpus operator with default settings on a directory of ``<table>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, coalesce, col, crc32, lit, sha2, xxhash64

from reelrank.llm.chat import (
    format_conversations,
    compute_conversation_digests,
    turn_section_id,
)
from reelrank.llm.decontamination import find_leaks
from reelrank.llm.frames import repartition_if_small, text_or_empty
from reelrank.llm.html_text import extract_main_text
from reelrank.llm.jaccard_join import cluster_near_duplicates
from reelrank.llm.language_model import score_documents
from reelrank.llm.line_dedup import remove_boilerplate
from reelrank.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from reelrank.llm.quality import (
    evaluate_quality,
    compute_log_ratio_weights,
    select_trusted_documents,
)
from reelrank.llm.sharding import assign_shards, balance_slots, add_shard_positions
from reelrank.llm.substring_dedup import remove_duplicate_substrings
from reelrank.operators.joins import lookup_join
from reelrank.sources.scan import load_table
from reelrank.sources.scratch import create_scratch_folder

FOLDS, HELD_OUT_FOLD = 7, 2
SHARDS = 8


def _load_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return repartition_if_small(
        load_table(spark, data_dir, "documents").select("doc_id", "text", *more)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    return score_documents(
        _load_documents(spark, data_dir), ~fold.eqNullSafe(HELD_OUT_FOLD)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from every document."""
    return remove_boilerplate(_load_documents(spark, data_dir, "source"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier 20-word span, and hash the remaining text."""
    deduplicated = remove_duplicate_substrings(_load_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its minimum document id."""
    return cluster_near_duplicates(_load_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(repartition_if_small(load_table(spark, data_dir, "pages")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and a position in it (``slot``), across eight shards balanced by bytes."""
    docs = _load_documents(spark, data_dir)
    slot_map = balance_slots(docs, create_scratch_folder(spark, "slots"), SHARDS)
    sharded_docs = (
        assign_shards(docs, slot_map)
        .withColumn("text_crc32", crc32(text_or_empty()))
        .drop("text")
    )
    return add_shard_positions(sharded_docs, slot_map).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def evaluate_quality_from_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate document quality, using the documents labelled high quality as the trusted set."""
    return evaluate_quality(
        docs, compute_log_ratio_weights(docs, select_trusted_documents(docs, labels))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return evaluate_quality_from_labels(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "labels")
    ).drop("text")


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of every document chunk, with a checksum in place of its token ids."""
    return assign_chunks_to_sequences(
        tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 2048-token sequences."""
    return sequence_layout(_load_documents(spark, data_dir))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a training string, with the spans of its assistant messages."""
    return format_conversations(load_table(spark, data_dir, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then compute digests of the turns and loss text parsed back from the output."""
    keyed_turns = turns.select(
        "conv_id", "turn", "role", "text", xxhash64("conv_id").alias("key")
    )
    oversized_keys = keyed_turns.filter(turn_section_id() != 0).select("key").distinct()
    single_section, multi_section = (
        lookup_join(keyed_turns, oversized_keys, "key", "turn", how)
        for how in ("left_anti", "left_semi")
    )
    return compute_conversation_digests(
        format_conversations(single_section), in_order=True
    ).unionByName(compute_conversation_digests(format_conversations(multi_section)))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item ids and maximum overlap."""
    leaks = find_leaks(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        "contaminated",
        col("leaks.item_id").alias("item_ids"),
        coalesce(array_max("leaks.overlap"), lit(0.0)).alias("overlap"),
    )
