"""Pipeline that cleans crawled documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, zeroifnull

from reelrank.llm.decontamination import find_leaks
from reelrank.llm.frames import WORD_PATTERN, repartition_if_small, stage
from reelrank.llm.jaccard_join import drop_near_duplicates
from reelrank.llm.line_dedup import remove_boilerplate
from reelrank.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from reelrank.llm.queries import evaluate_quality_from_labels, sequence_layout
from reelrank.session import build_session
from reelrank.sources.files import Location
from reelrank.sources.scan import load_table
from reelrank.sources.tables import read_table, write_table
from reelrank.sources.versions import VersionedFolder, WriteId

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, too short, repetitive or dissimilar to those labelled as high quality."""
    evaluated_df = evaluate_quality_from_labels(
        _select_documents(docs), load_table(spark, sf_dir, "labels")
    )
    return evaluated_df.filter("kept").select(DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that contain only boilerplate."""
    cleaned_df = remove_boilerplate(_select_documents(docs))
    filtered_df = cleaned_df.filter(
        (col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the lowest document ID in each group."""
    return drop_near_duplicates(_select_documents(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged_df = find_leaks(
        _select_documents(docs), load_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per document chunk."""
    return sequence_layout(_select_documents(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory.

    Input columns outside ``DOCUMENT_COLUMNS`` are dropped. The result is empty if all documents are filtered out.
    """
    docs = load_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def write_training_set(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write each cleaning stage's documents to ``output/<stage>`` and the packed token IDs to ``output/sequences``.

    Call again to resume an interrupted run. Completed stages are skipped, so the input tables must not change
    between calls. Raises ``FileExistsError`` if ``output`` was built from a different input directory.

    Returns the ``documents`` and ``characters`` counts after each ``stage``, ordered by ``step``.
    """
    write_id = WriteId(f"corpus:{Location(spark, sf_dir).uri}")
    docs = load_table(spark, sf_dir, "documents")
    stage_stats = [_compute_stage_stats(docs, 0, "input")]
    for step, (name, stage_fn) in enumerate(
        [*STAGES[:-1], ("sequences", _build_token_sequences)], 1
    ):
        path = f"{output}/{name}"
        if not (folder := VersionedFolder(spark, path)).has_written(write_id):
            if folder.version:
                raise FileExistsError(f"{path} was not made from {sf_dir}")
            write_table(stage_fn(spark, docs, sf_dir), path, write_id=write_id)
        docs = read_table(spark, path)
        if step < len(STAGES):
            stage_stats.append(_compute_stage_stats(docs, step, name))
    return reduce(DataFrame.union, stage_stats).orderBy("step")


def _build_token_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return assemble_sequences(
        assign_chunks_to_sequences(tokenize_and_chunk(_select_documents(docs)))
    )


def _compute_stage_stats(docs: DataFrame, step: int, name: str) -> DataFrame:
    agg_exprs = count("*").alias("documents"), zeroifnull(F.sum("n_chars")).alias(
        "characters"
    )
    return docs.agg(lit(step).alias("step"), lit(name).alias("stage"), *agg_exprs)


def _select_documents(docs: DataFrame) -> DataFrame:
    return repartition_if_small(docs.select(DOCUMENT_COLUMNS))


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("--data", required=True, help="the folder of the tables")
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    arguments = parser.parse_args()
    write_training_set(build_session(), arguments.data, arguments.output).show()
