"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import pytest

from reelrank.llm import jaccard_join
from reelrank.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    count_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sort_rows,
    words_of,
)


def shingles(text, width=5):
    words = words_of(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def links(texts, similarity=SimilarityConfig()):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            yield left_id, right_id, len(left & right), len(left | right)


def classes(texts):
    component_ids = list(range(len(texts)))
    for left_id, right_id, *_ in links(texts):
        merged = {component_ids[left_id], component_ids[right_id]}
        component_ids = [
            min(merged) if label in merged else label for label in component_ids
        ]
    return sort_rows(
        (doc_id, len(shingles(text)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    )


def generate_near_threshold_texts(generator):
    """Generate text variants of many lengths on both sides of the similarity threshold and band boundaries."""
    texts = []
    for length in (5, 8, 9, 12, 14, 19, 24, 33, 47, 64, 90, 130, 200, 420):
        words = generator.words(length)
        texts += [
            " ".join(words[: length - trim])
            for trim in {0, 1, (length - 4) // 5, (length - 4) // 5 + 1}
        ]
        texts += [
            generator.edited(" ".join(words), 1 + generator.randrange(1 + length // 35))
            for _ in range(5)
        ]
    return list(dict.fromkeys(texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(1, 55), SimilarityConfig(2, 100)],
)
def test_similar_pairs_match_brute_force(spark, similarity):
    texts = [*generate_near_threshold_texts(TextGenerator(6)), "a b a b", "B A B A B"]
    assert sort_rows(
        find_similar_pairs(documents(spark, texts), similarity).collect()
    ) == sort_rows(links(texts, similarity))


def test_near_duplicate_counts_include_exact_duplicates(spark):
    texts = generate_near_threshold_texts(TextGenerator(6))
    texts += texts[::3] + texts[::6] + EDGE_CASE_TEXTS * 2
    counts = Counter(doc_id for pair in links(texts) for doc_id in pair[:2])
    expected = [
        (n, texts.index(text) if shingles(text) else n, counts[n])
        for n, text in enumerate(texts)
    ]
    rows = [
        *enumerate(texts),
        (None, "alone"),
        (900, "twice"),
        (900, "twice"),
        (None, "TWICE"),
    ]
    expected += [(None, None, 0), (900, 900, 2), (900, 900, 2), (None, None, 2)]
    assert sort_rows(
        count_near_duplicates(documents(spark, rows)).collect()
    ) == sort_rows(expected)


def test_connected_components_for_chains_large_clusters_and_edge_cases(
    spark, any_size, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_ROWS_PER_LANE", 5)
    generator = TextGenerator(7)
    words = generator.words(400)
    page = generator.text(120)
    long_text = generator.text(12_000)
    texts = generate_near_threshold_texts(generator) + [
        " ".join(words[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts += [generator.edited(page, 1 + n % 4) for n in range(60)] + [
        page,
        page.upper(),
    ] * 10
    texts += [
        long_text,
        generator.edited(long_text, 250),
        generator.edited(long_text, 330),
        *EDGE_CASE_TEXTS * 2,
    ]
    generator.shuffle(texts)
    assert sort_rows(
        cluster_near_duplicates(documents(spark, texts)).collect()
    ) == classes(texts)


def test_large_cluster_needs_about_one_comparison_per_document(spark, monkeypatch):
    verify, pair_counts = jaccard_join._verified, []
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda df, *args: pair_counts.append(df.count()) or verify(df, *args),
    )
    generator = TextGenerator(8)
    page = generator.text(150)
    texts = [generator.edited(page, 2) for _ in range(1500)] + [page] * 500
    assert cluster_near_duplicates(documents(spark, texts)).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(pair_counts) < 2 * 1500


def test_keeps_one_complete_row_per_cluster(spark):
    generator = TextGenerator(9)
    page = generator.text(100)
    unique_text = generator.text(50)
    rows = [
        (None, page),
        (5, page),
        (2, generator.edited(page, 1)),
        (None, unique_text),
        (8, "x"),
        (8, "x"),
        (3, None),
        (4, ""),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        rows[2:5] + rows[6:]
    )
    expected = [(None, 2), (5, 2), (2, 2), (None, None), (8, 8), (8, 8), (3, 3), (4, 4)]
    assert sort_rows(
        cluster_near_duplicates(docs).drop("n_shingles").collect()
    ) == sort_rows(expected)


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
