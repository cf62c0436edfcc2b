"""Tests for quality metrics against hand-computed values and for classification of unlabeled documents."""

import re

import pytest
from pyspark.sql.functions import avg, col, lit

from reelrank.llm.quality import (
    evaluate_quality,
    compute_log_ratio_weights,
    select_trusted_documents,
)
from reelrank.llm.queries import evaluate_quality_from_labels
from reelrank.sources.scan import load_table
from tests.llm.corpus import TextGenerator, documents, sort_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
]
FIVE_WORDS = "a b c d e"


def generate_distinct_words(count):
    return " ".join(f"{i:06d}" for i in range(count))


def test_metrics_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0, True, False),
        " \n \n": (0, 0, 0, 0, 0, True, False),
        "😀é\xa0x\v<#>": (2, 7, 3, 0, 0, True, False),
        "a\na\na \n\n\nA\na": (5, 5, 0, 2, 0, True, False),
        "a a a a a a": (6, 6, 0, 0, 6, True, False),
        generate_distinct_words(9): (9, 54, 0, 0, 0, True, False),
        generate_distinct_words(10): (10, 60, 0, 0, 0, False, True),
        f"{FIVE_WORDS} {generate_distinct_words(40)} {FIVE_WORDS}": (
            50,
            250,
            0,
            0,
            10,
            False,
            True,
        ),
        f"{FIVE_WORDS} {generate_distinct_words(39)} {FIVE_WORDS}": (
            49,
            244,
            0,
            0,
            10,
            True,
            False,
        ),
        f"{FIVE_WORDS} f {generate_distinct_words(100_000)} {FIVE_WORDS} f": (
            100_012,
            600_012,
            0,
            0,
            12,
            False,
            True,
        ),
    }
    rows = [(None, text) for text in cases] * 2
    docs = documents(spark, rows).withColumn("KEPT", lit("stale"))
    scored_df = evaluate_quality(docs, [0] * 16)
    assert scored_df.columns[: len(docs.columns)] == [*docs.columns[:-1], "kept"]
    assert sort_rows(scored_df.select("text", *METRIC_COLUMNS).collect()) == sort_rows(
        (text, *cases[text]) for _, text in rows
    )


def test_rejects_text_unlike_trusted_corpus(spark):
    generator = TextGenerator(10)
    # Synthetic low-quality text: the same vocabulary, uppercased and joined with exclamation marks.
    texts = [generator.text(200) for _ in range(80)] + [
        "!! ".join(generator.words(200)).upper() for _ in range(20)
    ]
    docs = documents(spark, texts)
    scored_df = evaluate_quality(
        docs, compute_log_ratio_weights(docs, docs.filter("doc_id < 40"))
    )
    assert sorted(row.doc_id for row in scored_df.filter("kept").collect()) == list(
        range(80)
    )


def test_accuracy_on_held_out_labels(spark, sample_dir):
    docs, labels = (
        load_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_df = evaluate_quality_from_labels(
        docs, labels.filter("doc_id % 2 = 0")
    ).filter("NOT base_failed")
    held_out_df = scored_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    assert (
        held_out_df.agg(
            avg((col("kept") == (col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.93
    )


def test_weights_are_zero_when_either_corpus_is_empty(spark):
    docs = documents(spark, ["a b"])
    empty_df = documents(spark, [])
    assert (
        compute_log_ratio_weights(docs, empty_df, 4)
        == compute_log_ratio_weights(empty_df, docs, 4)
        == [0] * 4
    )
    assert evaluate_quality(empty_df, [0] * 4).collect() == []


@pytest.mark.parametrize(("bound", "expected"), [(2, 2), (10, 3)])
def test_trusted_set_respects_limit_and_ignores_invalid_labels(spark, bound, expected):
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 0),
        (3, 0, 0),
        (4, None, 0),
        (5, 1, 1),
        (None, 1, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert (
        select_trusted_documents(documents(spark, ["a"] * 6), labels, bound).count()
        == expected
    )


def test_filter_plan_tokenizes_once_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    evaluate_quality(load_table(spark, sample_dir, "documents"), [0] * 4).filter(
        "kept"
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count(r"\p{M}\p{N}]++") == 1
