"""Tests for substring deduplication against a brute-force sliding-window implementation."""

import numpy as np
import pytest

from reelrank.llm import substring_dedup
from reelrank.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sort_rows,
    words_of,
)


def deduplicate_brute_force(texts, window):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        removed = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        boundaries = sorted(removed ^ {pos + 1 for pos in removed})
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), list(
            zip(boundaries[::2], boundaries[1::2], strict=True)
        ), deduped_text


def collect_sorted_results(df):
    return sort_rows(
        (*row[:3], list(map(tuple, row.removed_spans)), row.text)
        for row in df.collect()
    )


def test_removes_duplicate_substrings_within_and_across_documents(spark, any_size):
    generator = TextGenerator(3)
    passage = generator.text(60)
    page = generator.text(150)
    texts = [
        f"{generator.text(n)}\n{passage}\t{generator.text(30)}" for n in range(25)
    ] + [page] * 20
    texts += [generator.edited(page, edits) for edits in range(12)] + [
        page.upper(),
        "a " * 500,
        "a b " * 30,
        *EDGE_CASE_TEXTS,
    ]
    texts += [" ".join(page.split()[:count]) for count in (19, 20, 21)] + [
        f"{generator.text(30_000)} {passage}"
    ]
    generator.shuffle(texts)
    assert collect_sorted_results(
        remove_duplicate_substrings(documents(spark, texts), group_suffixes=50)
    ) == sort_rows(deduplicate_brute_force(texts, 20))


@pytest.mark.parametrize("window", [1, 7])
def test_small_vocabulary_requires_long_partition_prefixes(
    spark, tiny_blocks, configure, monkeypatch, window
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    partition = substring_dedup._partition_by_prefix
    routes = {}
    monkeypatch.setattr(
        substring_dedup,
        "_partition_by_prefix",
        lambda *args: routes.update(partition(*args)) or routes,
    )
    generator = TextGenerator(4)
    texts = [
        " ".join(generator.choices("abc", [8, 1, 1], k=generator.randrange(40)))
        for _ in range(90)
    ]
    assert collect_sorted_results(
        remove_duplicate_substrings(documents(spark, texts), window, 20)
    ) == sort_rows(deduplicate_brute_force(texts, window))
    assert max(routes) == window


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text = TextGenerator(5).text(25)
    result_df = remove_duplicate_substrings(
        documents(spark, [(None, text), (-4, text), (-4, text), (7, text)])
    )
    assert sort_rows(result_df.select("doc_id", "n_removed").collect()) == sort_rows(
        [(None, 25), (-4, 0), (-4, 0), (7, 25)]
    )


@pytest.mark.parametrize("texts", [[], [None], ["too short"] * 3])
def test_handles_empty_input_and_texts_shorter_than_window(spark, texts):
    assert collect_sorted_results(
        remove_duplicate_substrings(documents(spark, texts))
    ) == sort_rows(deduplicate_brute_force(texts, 20))


def test_splits_first_occurrences_from_duplicates():
    ngrams = np.array([[1, 2], [1, 0], [1, 2], [0, 1], [1, 2], [1, 2]])
    positions = np.array([[9, 0], [1, 0], [3, 5], [2, 0], [3, 8], [3, 5]])
    first, duplicates = substring_dedup.split_first_and_duplicates(ngrams, positions)
    assert (positions[first].tolist(), positions[duplicates].tolist()) == (
        [[1, 0], [2, 0], [3, 5]],
        [[3, 8], [9, 0]],
    )
