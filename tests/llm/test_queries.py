"""Tests for the corpus queries against their reference SQL and for each pipeline stage."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelrank.llm import queries, queries_sql
from reelrank.llm.__main__ import main
from reelrank.llm.tokens import read_tokenizer
from reelrank.sources.scan import load_table
from reelrank.sources.tables import read_table
from tests.comparing import assert_same_rows, to_dict_by_key, run_sql
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_table,
    add_conflicting_columns,
)

SQL_BY_QUERY = {
    queries.line_dedup: queries_sql.LINE_DEDUP,
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.quality_verdicts: queries_sql.QUALITY_MEASURES,
}


def assert_matches_sql(spark, data_dir, query):
    expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert_same_rows(query(spark, data_dir).select(expected.column_names), expected)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(spark, sample_dir, query)


def test_result_is_unchanged_after_shuffle_output_loss(
    spark, sample_dir, losing_shuffle_output
):
    assert_matches_sql(spark, sample_dir, queries.substring_dedup)


def test_cli_writes_query_output(spark, sample_dir, tmp_path):
    main(
        ["page_texts", "--data", sample_dir, "--output", str(tmp_path / "texts")], spark
    )
    assert (
        spark.read.parquet(str(tmp_path / "texts")).count()
        == load_table(spark, sample_dir, "pages").count()
    )


def write_corpus(data_dir, rows, trusted_ids, items):
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    labels = {
        "doc_id": pa.array(trusted_ids, pa.int64()),
        "quality": pa.array([1] * len(trusted_ids), pa.int32()),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    items = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(pa.table(items), data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    generator = TextGenerator(17)
    clean_texts = [generator.text(200) for _ in range(60)]
    item = generator.text(30)
    rows = [
        (doc_id, f"{text}\nall rights reserved")
        for doc_id, text in enumerate(clean_texts)
    ]
    # Inject synthetic low-quality documents, near-duplicates and a benchmark leak.
    low_quality = [
        (100 + n, "$$$ ".join(generator.words(200)).upper()) for n in range(8)
    ] + list(enumerate(EDGE_CASE_TEXTS, 110))
    duplicates = [
        (200, clean_texts[0]),
        (201, generator.edited(clean_texts[1], 2)),
        rows[2],
    ]
    leak = (300, f"{generator.text(90)} {item} {generator.text(90)}")
    data_dir = write_corpus(
        tmp_path,
        [*rows, *low_quality, *duplicates, leak],
        list(range(0, 60, 2)),
        [item],
    )

    docs = load_table(spark, data_dir, "documents")
    extra_ids_by_stage = [[2, 200, 201, 300], [2, 200, 201, 300], [300], [], []]
    for (name, stage_fn), extra_ids in zip(
        corpus_pipeline.STAGES, extra_ids_by_stage, strict=True
    ):
        assert docs.columns == DOCUMENTS_SCHEMA.names
        stage_fn(spark, add_conflicting_columns(docs), data_dir).write.parquet(
            str(tmp_path / name)
        )
        docs = spark.read.parquet(str(tmp_path / name))
        assert sorted(row.doc_id for row in docs.collect()) == sorted(
            [*range(60), *extra_ids]
        )
    final_df = spark.read.parquet(str(tmp_path / "decontamination"))
    assert to_dict_by_key(final_df, "doc_id", "text") == dict(enumerate(clean_texts))
    assert to_dict_by_key(final_df, "doc_id", "n_chars") == dict(
        enumerate(map(len, clean_texts))
    )


def test_pipeline_completes_when_all_documents_are_filtered_out(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, EDGE_CASE_TEXTS, [], [])
        ).collect()
        == []
    )


def test_interrupted_training_set_write_resumes_and_decodes_to_clean_texts(
    spark, tmp_path, monkeypatch
):
    generator = TextGenerator(18)
    clean_texts = [generator.text(150) for _ in range(20)]
    data_dir = write_corpus(
        tmp_path, [*clean_texts, clean_texts[0], None], list(range(20)), []
    )
    output_dir = str(tmp_path / "training")
    stages = corpus_pipeline.STAGES

    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*stages[:2], *((name, interrupt) for name, _ in stages[2:])],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.write_training_set(spark, data_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, interrupt) for name, _ in stages[:2]), *stages[2:]],
    )
    report = corpus_pipeline.write_training_set(spark, data_dir, output_dir)
    assert [row.documents for row in report.collect()] == [22, 21, 21, 20, 20]

    tokenizer = Tokenizer.from_str(read_tokenizer())
    decoded = {}
    for sequence in read_table(spark, f"{output_dir}/sequences").collect():
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        decoded.update(
            zip(
                sequence.doc_ids,
                (tokenizer.decode(ids[:-1].tolist()) for ids in chunks),
                strict=True,
            )
        )
    assert decoded == dict(enumerate(clean_texts))

    (tmp_path / "other").mkdir()
    with pytest.raises(FileExistsError, match="was not made from"):
        corpus_pipeline.write_training_set(
            spark, write_corpus(tmp_path / "other", clean_texts, [], []), output_dir
        )
