"""Tests for the n-gram language model against a dictionary-based reference implementation."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from reelrank.llm import language_model
from reelrank.llm.language_model import fit_mixture_weights, score_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents, words_of

TRAINING_FILTER = "doc_id % 5 != 0"


def extract_trigrams(text):
    tokens = ["<start> ", "<start> ", *words_of(text, lower=True), "<end> "]
    return [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]


def generate_markov_text(generator, num_words):
    """Generate text from a Markov chain in which each word strongly predicts the next."""
    state, words = generator.randrange(40), []
    for _ in range(num_words):
        state = (
            (7 * state + 3) % 40
            if generator.random() < 0.8
            else generator.randrange(40)
        )
        words.append(f"s{state}")
    return " ".join(words)


def test_scores_match_reference_ngram_mixture(spark, monkeypatch, any_size):
    learn_weights = language_model._learn_weights
    captured = []
    monkeypatch.setattr(
        language_model,
        "_learn_weights",
        lambda *args: captured.append(learn_weights(*args)) or captured[0],
    )
    generator = TextGenerator(1)
    texts = (
        [generator.text(generator.randrange(60)) for _ in range(80)]
        + EDGE_CASE_TEXTS
        + [generator.text(9_000), "a A " * 300]
    )
    rows = [*enumerate(texts), (3, texts[3]), (None, "a w1")]
    scored_rows = score_documents(
        documents(spark, rows), expr(TRAINING_FILTER)
    ).collect()

    train_trigrams = [
        gram
        for doc_id, text in rows
        if doc_id is not None and doc_id % 5
        for gram in extract_trigrams(text)
    ]
    counts = Counter(gram[skip:] for gram in train_trigrams for skip in range(3))
    context_counts = Counter(
        gram[skip:-1] for gram in train_trigrams for skip in range(3)
    )
    vocab_size = len({gram[2] for gram in train_trigrams})

    def compute_probability(gram):
        suffixes = [gram[skip:] for skip in (2, 1, 0) if context_counts[gram[skip:-1]]]
        weights = captured[0][
            64 * len(suffixes) + context_counts[suffixes[-1][:-1]].bit_length()
        ]
        assert sum(weights[: len(suffixes) + 1]) == pytest.approx(1)
        estimates = [
            1 / (vocab_size + 1),
            *(counts[suffix] / context_counts[suffix[:-1]] for suffix in suffixes),
        ]
        return weights[: len(estimates)] @ estimates

    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        doc_trigrams = extract_trigrams(dict(rows)[row.doc_id])
        assert row.held_out == (row.doc_id is None or row.doc_id % 5 == 0)
        assert row[2:5] == (
            len(doc_trigrams),
            sum(counts[gram[2:]] > 0 for gram in doc_trigrams),
            len(train_trigrams),
        )
        base = sum(
            math.log10((counts[gram[2:]] + 1) / (len(train_trigrams) + vocab_size + 1))
            for gram in doc_trigrams
        )
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(
            sum(math.log10(compute_probability(gram)) for gram in doc_trigrams)
        )


def test_outperforms_unigram_baseline_on_held_out_text_without_leakage(spark):
    generator = TextGenerator(2)
    texts = [generate_markov_text(generator, 100) for _ in range(150)]
    shuffled = [
        " ".join(generator.sample(text.split(), 100)) if n % 5 == 0 else text
        for n, text in enumerate(texts)
    ]
    original_scores, shuffled_scores = (
        {
            row.doc_id: row
            for row in score_documents(
                documents(spark, corpus, num_partitions), expr(TRAINING_FILTER)
            ).collect()
        }
        for corpus, num_partitions in ((texts, 2), (shuffled, 5))
    )
    for doc_id, row in original_scores.items():
        if row.held_out:
            assert row.score > 0.6 * row.base_score
            assert shuffled_scores[doc_id].perplexity > 5 * row.perplexity
        else:
            assert shuffled_scores[doc_id].score == pytest.approx(row.score, rel=1e-12)


def test_expectation_maximization_recovers_known_mixture():
    estimates = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    token_counts = 1e7 * np.array([0.25, 0.75]) @ estimates
    assert fit_mixture_weights(estimates, token_counts) == pytest.approx(
        [0.25, 0.75], abs=1e-5
    )


def test_handles_empty_training_set_and_empty_table(spark):
    [row] = score_documents(documents(spark, ["a b"]), lit(False)).collect()
    assert row[1:] == (True, 3, 0, 0, 0, 0, 1)
    assert score_documents(documents(spark, []), lit(True)).collect() == []
