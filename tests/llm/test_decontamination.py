"""Decontamination tests: detection of injected leaks, false positives, and recall against a brute-force search."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm import decontamination
from reelrank.llm.decontamination import find_leaks, longest_common_subsequence
from reelrank.llm.latent_index import (
    build_index,
    compute_corpus_statistics,
    to_feature_indices,
    terms,
)
from reelrank.llm.queries import benchmark_leaks
from reelrank.sources.scan import load_table
from tests.comparing import to_dict_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents, sort_rows


def benchmark(spark, rows):
    return spark.createDataFrame(
        [(*row, None)[:3] for row in rows], "item_id long, text string, solution string"
    )


def leaks(result_df):
    return {
        (row.doc_id, leak.item_id) for row in result_df.collect() for leak in row.leaks
    }


@given(
    st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 5), max_size=12)
)
def test_lcs_matches_dynamic_programming_reference(first, second):
    row = [0] * (len(second) + 1)
    for word in first:
        prev_row = row[:]
        for j, other in enumerate(second):
            row[j + 1] = (
                prev_row[j] + 1 if word == other else max(prev_row[j + 1], row[j])
            )
    assert longest_common_subsequence(first, second) == row[-1]


def test_recall_against_brute_force_search(spark):
    generator = TextGenerator(14)
    items = [generator.text(generator.randrange(15, 60)) for _ in range(300)]
    injected_leaks = [
        generator.edited(item, len(item.split()) * (i % 3) // 8)
        for i, item in enumerate(items)
    ]
    texts = [
        f"{generator.text(generator.randrange(25))} {leak} {generator.text(20)}"
        for leak in injected_leaks
    ]
    texts += [generator.text(100) for _ in range(300)]
    expected = {
        (doc_id, item_id)
        for item_id, item in enumerate(map(str.split, items))
        for doc_id, text in enumerate(texts)
        if longest_common_subsequence(item, text.split()) >= 0.7 * len(item)
    }
    actual = leaks(
        find_leaks(documents(spark, texts), benchmark(spark, enumerate(items)))
    )
    assert actual <= expected
    assert {(i, i) for i in range(0, 300, 3)} <= actual
    assert len(actual) >= 0.95 * len(expected)


def test_latent_space_matches_exact_svd_on_large_corpus(spark):
    # Each synthetic text is a single passage.
    rng = random.Random(17)
    words = [f"w{i}" for i in range(12)]
    texts = [
        rng.choices(words, range(1, 13), k=rng.randrange(1, 30)) for _ in range(50_000)
    ]
    items = [words[:5], words[3:9], words[7:]]
    statistics = compute_corpus_statistics(documents(spark, list(map(" ".join, texts))))
    index = build_index(pa.array(map(" ".join, items)), statistics, rank=4)

    counts = np.array([[text.count(word) for word in words] for text in texts + items])
    idf = np.log((1 + len(texts)) / (1 + (counts[: len(texts)] > 0).sum(axis=0))) + 1
    tfidf = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    tfidf[len(texts) :] *= np.sqrt(len(texts) / len(items))
    expected = np.linalg.svd(tfidf, full_matrices=False).Vh[:4]
    fitted = (
        index.term_vectors[
            index.term_of_feature[to_feature_indices(terms(pa.array(words))[0])]
        ]
        / idf[:, None]
    )
    assert np.abs(fitted @ fitted.T - expected.T @ expected).max() < 1e-3


def test_detects_each_match_type(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 400)
    generator = TextGenerator(15)
    question = [f"q{i}" for i in range(30)]
    essay = [f"é{i}" for i in range(100)]
    reworded = " ".join(
        f"other{n}" if n % 3 == 0 else word for n, word in enumerate(question)
    )
    items = [
        (1, " ".join(question), "forty two"),
        (2, " ".join(essay)),
        (3, "s1 s2 s3 s4 s5"),
        (4, "w1 w2"),
    ]
    cases = [
        (f"{generator.text(40_000)} “{', '.join(essay).upper()}”", {2}),
        (f"{reworded} The answer is: forty-two.", {1}),
        (f"{reworded} Nobody knows.", set()),
        (f"{generator.text(50)} {' '.join(essay[30:60])} {generator.text(50)}", {2}),
        (" ".join(reversed(question)), set()),
        (f"{generator.text(50)} s1 s2 s3 s4 s5 {' '.join(question)}", {1, 3}),
        ("s1 s2 s3 and s4 s5 w1 w2 forty two", set()),
    ]
    result_df = find_leaks(
        documents(spark, [text for text, _ in cases]),
        benchmark(spark, items),
        answer="solution",
    )
    assert leaks(result_df) == {
        (doc_id, item)
        for doc_id, (_, item_ids) in enumerate(cases)
        for item in item_ids
    }


@pytest.mark.parametrize(
    ("kept", "gap", "answer"),
    [
        (range(9, 22), 0, ""),
        ([pos for pos in range(40) if pos % 10 < 7], 2, ""),
        (range(0, 32, 2), 2, "yes"),
        (range(0, 32, 2), 2, "it was the second one"),
    ],
    ids=[
        "words in a row",
        "overlap",
        "overlap and a short answer",
        "overlap and a long answer",
    ],
)
def test_detects_leaks_among_rare_words_at_threshold_but_not_below(
    spark, kept, gap, answer
):
    # Items and leaks are synthetic. Reversed copies raise the document frequency of item words without being leaks.
    items = [[f"i{item_id}w{pos}" for pos in range(40)] for item_id in range(20)]

    def build_leak_text(item_id, positions):
        rare_words = (f"r{item_id}x{len(positions)}x{i}" for i in range(1_000))
        words = [next(rare_words) for _ in range(11 * item_id)]
        for pos in positions:
            words += [items[item_id][pos], *(next(rare_words) for _ in range(gap))]
        return " ".join(
            [*words, answer, *(next(rare_words) for _ in range(item_id % 3 * 90))]
        )

    texts = [
        build_leak_text(item_id, positions)
        for positions in (kept, kept[1:])
        for item_id in range(20)
    ]
    texts += [" ".join(reversed(item)) for item in items] * 30
    rows = [
        (item_id, " ".join(item), answer or None) for item_id, item in enumerate(items)
    ]
    result_df = find_leaks(
        documents(spark, texts), benchmark(spark, rows), answer="solution"
    )
    assert leaks(result_df) == {(item_id, item_id) for item_id in range(20)}


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = TextGenerator(16).text(20)
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, item), (None, item)])
    result_df = find_leaks(
        docs,
        benchmark(spark, [(None, item), (None, item), (2, None), (3, ""), (4, "?!")]),
    )
    assert result_df.columns == [*docs.columns, "contaminated"]
    expected = [(doc_id, False, 0) for doc_id in range(len(EDGE_CASE_TEXTS))] + [
        (None, True, 1)
    ] * 2
    assert sort_rows(
        result_df.selectExpr("doc_id", "contaminated", "size(leaks)").collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, "a b c d e f")]), (["a b c d e f"], []), ([None], [(1, "a " * 9)])],
)
def test_empty_tables(spark, texts, items):
    result_df = find_leaks(documents(spark, texts), benchmark(spark, items))
    assert [row.contaminated for row in result_df.collect()] == [False] * len(texts)


def test_detects_all_verbatim_leaks_in_sample_data(spark, sample_dir):
    texts = to_dict_by_key(load_table(spark, sample_dir, "documents"), "doc_id", "text")
    items = to_dict_by_key(
        load_table(spark, sample_dir, "benchmark"), "item_id", "text"
    )
    verbatim = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    actual = {
        (row.doc_id, item)
        for row in benchmark_leaks(spark, sample_dir).collect()
        for item in row.item_ids
    }
    assert verbatim and verbatim <= actual
    assert len(actual) <= 1.2 * len(verbatim)
