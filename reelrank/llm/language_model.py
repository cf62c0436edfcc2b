"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted mean of a uniform distribution and the maximum-likelihood estimates
of every order. The weights depend on the context's *bucket*: the length of its longest suffix seen in
training, and that suffix's count on a log2 scale. They are learned by expectation-maximisation: some training
documents are *deleted* from the counts and predicted from the rest. Scoring then uses all training counts.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, when, xxhash64

from reelrank.llm.blocks import (
    UNCOUNTED,
    Block,
    DistributedCounts,
    distinct_keys,
    map_with_totals,
    tally,
    build_word_blocks,
)
from reelrank.llm.frames import stage
from reelrank.llm.words import (
    LOWER_CASE_BYTE_MAP,
    segment_positions,
    segment_offsets,
    hash_ngrams,
)
from reelrank.sources.scratch import scratch_scope

MAX_ORDER = 5

_KEPT, _DELETED = 0, 1
_START, _END = np.uint64(1), np.uint64(2)
_BUCKETS_PER_ORDER = 64
# To fit weights, estimates are quantised in log2 steps of 0.5 below the largest; very small ones become zero.
_STEPS_PER_HALVING = 2
_ZERO_STEP = 63
_STEP_BITS = 6
_TOLERANCE = 1e-7

_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class _CorpusSize(NamedTuple):
    docs: int = 0
    tokens: int = 0


def score_documents(
    docs: DataFrame, is_training: Column, order: int = 3, delete_one_in: int = 8
) -> DataFrame:
    """Train a model on the documents where ``is_training`` is true, and use it to score every document.

    Tokens are the words, with A-Z lowercased, plus one end-of-document token. N-grams are identified by
    64-bit hashes. The result has one row per input row:

    * ``doc_id``, and ``held_out``: whether the document was excluded from both the counts and the weights;
    * ``n_tokens``, of which ``n_known`` occur in training, and ``train_tokens``, the size of the training set;
    * ``base_score``: the log10 probability under a unigram baseline with add-one smoothing;
    * ``score``: the log10 probability under the model, and ``perplexity``.

    A null text is treated as empty and so has one token. Rows where ``is_training`` is null are held out. Null
    ids and duplicate rows are counted normally. Without training documents all scores are 0. Other columns are
    ignored, texts are never truncated, and empty input returns an empty result.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    doc_id = col("doc_id").cast("long")
    is_deleted = pmod(xxhash64(doc_id), lit(delete_one_in)) == 0
    split = when(is_training, when(is_deleted, _DELETED).otherwise(_KEPT)).otherwise(
        UNCOUNTED
    )

    with scratch_scope(docs.sparkSession):
        blocks = build_word_blocks(
            docs, doc_id, col("text"), LOWER_CASE_BYTE_MAP, split
        )
        totals = blocks.groupBy("kind").agg(
            F.sum("n_docs"), F.sum(col("n_docs") + col("n_words"))
        )
        split_sizes = {row.kind: _CorpusSize(*row[1:]) for row in totals.collect()}
        kept_size = split_sizes.get(_KEPT, _CorpusSize())
        deleted_size = split_sizes.get(_DELETED, _CorpusSize())
        train_size = _CorpusSize(
            kept_size.docs + deleted_size.docs, kept_size.tokens + deleted_size.tokens
        )
        total_tokens = sum(size.tokens for size in split_sizes.values())

        ngram_counts = [
            tally(blocks, partial(_extract_ngrams, length), total_tokens)
            for length in range(1, order + 1)
        ]
        vocab_size = distinct_keys(ngram_counts[0])
        weights = _learn_weights(
            blocks.filter(col("kind") == _DELETED), ngram_counts, kept_size, vocab_size
        )
        scores = map_with_totals(
            blocks,
            ngram_counts,
            partial(_score_block, weights, train_size, vocab_size),
            _SCORES,
        )
        scores = stage(scores, lasting=True)

    return scores.select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        lit(train_size.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score"),
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _extract_ngrams(length: int, block: Block) -> tuple[np.ndarray, int]:
    """Hash the n-gram ending at each token, left-padding each document with start tokens."""
    padded_lengths = block.lengths + length
    doc_offsets = segment_offsets(padded_lengths)
    padded = np.full(padded_lengths.sum(), _START)
    doc, position = segment_positions(block.lengths + 1)
    ngram_starts = doc_offsets[doc] + position
    padded[ngram_starts + length - 1] = np.insert(
        block.words, np.cumsum(block.lengths), _END
    )
    return hash_ngrams(padded, length)[ngram_starts], block.kind


def _estimate_probabilities(
    block: Block, counts: list[np.ndarray], size: _CorpusSize, vocabulary: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its probability under the uniform model and under each n-gram order."""
    doc_offsets = segment_offsets(block.lengths + 1)
    context_counts = np.full(len(counts[0]), size.tokens)
    bucket = np.zeros(len(context_counts), np.int64)
    estimates = [np.full(len(context_counts), 1 / (vocabulary + 1))]
    for order, count in enumerate(counts, 1):
        estimates.append(count / np.maximum(context_counts, np.maximum(count, 1)))
        bucket = np.where(
            context_counts > 0,
            order * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            bucket,
        )
        # Every word is followed by a token, so an n-gram's count is also the next token's context count.
        context_counts = np.roll(count, 1)
        context_counts[doc_offsets] = size.docs
    return bucket, np.stack(estimates)


def _learn_weights(
    deleted: DataFrame,
    tallies: list[DistributedCounts],
    kept: _CorpusSize,
    vocabulary: int,
) -> np.ndarray:
    """Fit mixture weights per bucket. Buckets with no deleted tokens fall back to the next lower-frequency bucket."""
    events = map_with_totals(
        deleted,
        tallies,
        partial(_count_held_out_events, kept, vocabulary),
        "event long, tokens long",
    )
    histogram = events.groupBy("event").agg(F.sum("tokens").alias("tokens"))
    by_bucket = histogram.withColumn(
        "bucket", shiftright("event", _STEP_BITS * (MAX_ORDER + 1))
    ).groupBy("bucket")
    fitted_weights = dict(
        by_bucket.applyInArrow(
            _fit_bucket_weights, "bucket long, weights array<double>"
        ).collect()
    )

    weights = np.zeros(((len(tallies) + 1) * _BUCKETS_PER_ORDER, len(tallies) + 1))
    for bucket, row in enumerate(weights):
        order, frequency = divmod(bucket, _BUCKETS_PER_ORDER)
        row[: order + 1] = fitted_weights.get(
            bucket, weights[bucket - 1, : order + 1] if frequency else 1 / (order + 1)
        )
    return weights


def _count_held_out_events(
    kept: _CorpusSize, vocabulary: int, block: Block, *totals: np.ndarray
) -> pa.Table:
    """Count deleted tokens by bucket and quantised estimates. Cardinality is bounded regardless of corpus size."""
    bucket, estimates = _estimate_probabilities(
        block, [counts[_KEPT] for counts in totals], kept, vocabulary
    )
    with np.errstate(divide="ignore"):
        steps = np.minimum(
            np.rint(np.log2(estimates.max(axis=0) / estimates) * _STEPS_PER_HALVING),
            _ZERO_STEP,
        )
    event = bucket << _STEP_BITS * (MAX_ORDER + 1)
    for order, step in enumerate(steps.astype(np.int64)):
        event |= step << _STEP_BITS * order
    return pa.table(
        list(np.unique(event, return_counts=True)), names=["event", "tokens"]
    )


def _fit_bucket_weights(events: pa.Table) -> pa.Table:
    events = events.sort_by("event")
    bucket = events["bucket"][0].as_py()
    shifts = _STEP_BITS * np.arange(bucket // _BUCKETS_PER_ORDER + 1)
    steps = events["event"].to_numpy() >> shifts[:, None] & _ZERO_STEP
    estimates = np.where(steps == _ZERO_STEP, 0, np.exp2(-steps / _STEPS_PER_HALVING))
    return pa.table(
        {
            "bucket": [bucket],
            "weights": [fit_mixture_weights(estimates, events["tokens"].to_numpy())],
        }
    )


def fit_mixture_weights(estimates: np.ndarray, event_counts: np.ndarray) -> np.ndarray:
    """Fit one weight per row of ``estimates`` by expectation-maximisation, weighting events by ``event_counts``.

    Each row gets a pseudocount of one, so that no weight becomes zero and the optimum is unique.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    while True:
        expected_counts = (
            weights * (estimates @ (event_counts / (weights @ estimates))) + 1
        )
        previous = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous).max() < _TOLERANCE:
            return weights


def _score_block(
    weights: np.ndarray,
    trained: _CorpusSize,
    vocabulary: int,
    block: Block,
    *totals: np.ndarray,
) -> pa.Table:
    counts = [split_counts.sum(axis=0) for split_counts in totals]
    bucket, estimates = _estimate_probabilities(block, counts, trained, vocabulary)
    sum_per_doc = partial(np.add.reduceat, indices=segment_offsets(block.lengths + 1))
    return pa.table(
        {
            "doc_id": block.keys,
            "held_out": np.full(len(block.lengths), block.kind == UNCOUNTED),
            "n_tokens": block.lengths + 1,
            "n_known": sum_per_doc((counts[0] > 0).astype(np.int64)),
            "base_score": sum_per_doc(
                np.log10((counts[0] + 1) / (trained.tokens + vocabulary + 1))
            ),
            "score": sum_per_doc(
                np.log10(np.einsum("to,ot->t", weights[bucket], estimates))
            ),
        }
    )
