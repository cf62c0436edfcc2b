"""A latent semantic index of query texts, against which every passage of a corpus can be scored.

Passages are sliding windows of words with 50% overlap, represented as TF-IDF vectors over hashed terms. The
latent space is spanned by the top right singular vectors of all query and corpus passages. These come from
the Nystrom variant of randomised SVD (Halko, Martinsson and Tropp, 2011), which needs one scan of the corpus.
Spark computes every product with the passage matrix. Terms that appear in no query do not affect any dot
product, so they contribute only to vector norms.

Cosine similarity in the latent space is approximate, so the few pairs that pass are rechecked exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from reelrank.llm.frames import stage
from reelrank.llm.words import (
    hash_words,
    segment_positions,
    segment_offsets,
    slice_text_batches,
)

PASSAGE_WORDS = 32
RANK = 128
# Candidate threshold, as a fraction of the cosine a passage would have if it contained the query passage.
MIN_COSINE_SHARE = 0.4

_STRIDE = PASSAGE_WORDS // 2
_NUM_FEATURES = 1 << 20
_PADDING_FEATURE = 0
_OVERSAMPLING, _POWER_STEPS = 16, 1
# Products use single precision, so eigenvalues below this fraction of the largest are numerical noise.
_NOISE_THRESHOLD = 1e-6
_CHUNK_SIZE = 512
_MAX_PAIRS_PER_BATCH = 1 << 16
# Partial sums are split into chunks and merged _FAN_IN chunks at a time, which is at most 8 MB.
_SLAB_VALUES, _FAN_IN = 1 << 14, 64

# Terms consist of ASCII letters, digits and non-ASCII characters, excluding the Unicode punctuation ranges below.
_TERM_BYTE_MAP = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
)
_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class CorpusStatistics(NamedTuple):
    idf: np.ndarray
    texts: DataFrame
    passages: int


class LatentIndex(NamedTuple):
    idf: np.ndarray
    # Maps each feature to its row in ``term_vectors``. Row 0 is all zeros, for terms that appear in no query.
    term_of_feature: np.ndarray
    term_vectors: np.ndarray
    # Per query passage: latent direction, TF-IDF norm, query index and starting word offset.
    directions: np.ndarray
    norms: np.ndarray
    query: np.ndarray
    start: np.ndarray
    # Query passages as a sparse matrix with L2-normalised rows: sorted flat indices and their values.
    places: np.ndarray
    values: np.ndarray


class _Passages(NamedTuple):
    """Text features stored in half-passage rows, with each passage's first row, text index and word offset."""

    halves: np.ndarray
    first_half: np.ndarray
    text: np.ndarray
    start: np.ndarray

    def features(self) -> np.ndarray:
        return np.hstack(
            [self.halves[self.first_half], self.halves[self.first_half + 1]]
        )

    def term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as parallel arrays of passage index, feature and count."""
        features = np.sort(self.features(), axis=1).ravel()
        is_first = features != np.roll(features, 1)
        is_first[::PASSAGE_WORDS] = True
        run_starts = np.flatnonzero(is_first)
        return (
            run_starts // PASSAGE_WORDS,
            features[run_starts],
            np.diff(run_starts, append=len(features)),
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        passage, feature, count = self.term_counts()
        return np.sqrt(np.bincount(passage, (count * idf[feature]) ** 2)).astype(
            np.float32
        )


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of hashed terms, ignoring case and punctuation, and the term count per text."""
    return hash_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION_PATTERN, " "),
        _TERM_BYTE_MAP,
    )


def to_feature_indices(words: np.ndarray) -> np.ndarray:
    """Map each hashed term to its index in the IDF table."""
    return np.maximum(words & np.uint64(_NUM_FEATURES - 1), 1)


def _split_into_passages(words: np.ndarray, lengths: np.ndarray) -> _Passages:
    row_counts = np.where(lengths > 0, np.maximum(-(-lengths // _STRIDE), 2), 0)
    halves = np.full(row_counts.sum() * _STRIDE, _PADDING_FEATURE, np.int32)
    shifts = np.repeat(
        segment_offsets(row_counts) * _STRIDE - segment_offsets(lengths), lengths
    )
    halves[np.arange(len(words)) + shifts] = to_feature_indices(words)
    text, position = segment_positions(np.maximum(row_counts - 1, 0))
    return _Passages(
        halves.reshape(-1, _STRIDE),
        segment_offsets(row_counts)[text] + position,
        text,
        position * _STRIDE,
    )


def compute_corpus_statistics(docs: DataFrame) -> CorpusStatistics:
    """Compute passage-level IDF over all documents, and return it with the texts and the total passage count."""

    def add_frequencies(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        passages = _split_into_passages(*terms(batch["text"]))
        features = passages.term_counts()[1]
        np.add.at(totals, features[features != _PADDING_FEATURE], 1.0)
        totals[_PADDING_FEATURE] += len(passages.text)

    texts = docs.select(col("text").alias("text"))
    frequencies = _tree_aggregate(texts, add_frequencies, (_NUM_FEATURES,))
    n_passages = int(frequencies[_PADDING_FEATURE])
    idf = (np.log((1 + n_passages) / (1 + frequencies)) + 1).astype(np.float32)
    idf[_PADDING_FEATURE] = 0
    return CorpusStatistics(idf, texts, n_passages)


def build_index(
    queries: pa.Array, statistics: CorpusStatistics, rank: int = RANK
) -> LatentIndex:
    """Fit the latent space and project the query passages into it. Every query must have at least one term."""
    spark = statistics.texts.sparkSession
    idf = statistics.idf
    passages = _split_into_passages(*terms(queries))
    features = np.union1d(passages.halves, [_PADDING_FEATURE])
    term_of_feature = np.zeros(_NUM_FEATURES, np.int32)
    term_of_feature[features] = np.arange(len(features))

    # Weight queries equally, with a total weight matching the corpus, so that rank truncation does not drop them.
    weights = max(statistics.passages / len(queries), 1) / np.bincount(passages.text)
    query_df = spark.createDataFrame(
        pa.table({"text": queries, "weight": weights})
    ).coalesce(1)
    # Every task emits a dense partial sum, so scale the partition count with cores rather than input files.
    corpus_df = statistics.texts.withColumn("weight", lit(1.0)).coalesce(
        2 * spark.sparkContext.defaultParallelism
    )

    def apply_gram_matrix(df: DataFrame, matrix: np.ndarray) -> np.ndarray:
        broadcast = spark.sparkContext.broadcast(
            (idf, term_of_feature, (matrix * idf[features, None]).astype(np.float32))
        )
        product = _tree_aggregate(
            df, partial(_add_gram_product, broadcast), matrix.shape
        )
        broadcast.unpersist()
        return product * idf[features, None]

    basis = np.random.default_rng(0).standard_normal(
        (len(features), min(rank + _OVERSAMPLING, len(features)))
    )
    for _ in range(1 + _POWER_STEPS):
        basis = np.linalg.qr(apply_gram_matrix(query_df, basis)).Q
    eigenvectors = _compute_top_eigenvectors(
        basis, apply_gram_matrix(corpus_df.unionByName(query_df), basis)
    )[:, :rank]
    term_vectors = (eigenvectors * idf[features, None]).astype(np.float32)

    norms = passages.norms(idf)
    latent = _project(passages, term_of_feature, term_vectors) / norms[:, None]
    # Rescale to compensate for the norm lost to truncation, so that a passage has cosine 1 with itself.
    directions = latent / np.maximum((latent**2).sum(axis=1, keepdims=True), 1e-9)
    passage, feature, count = passages.term_counts()
    entries = passage * _NUM_FEATURES + feature, count * idf[feature] / norms[passage]
    return LatentIndex(
        idf,
        term_of_feature,
        term_vectors,
        directions,
        norms,
        passages.text,
        passages.start,
        *entries,
    )


def find_candidates(
    index: LatentIndex, words: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return distinct candidate matches as rows of (text index, query index, estimated word offset of the query)."""
    passages = _split_into_passages(words, lengths)
    norms = passages.norms(index.idf)[:, None]
    latent = _project(passages, index.term_of_feature, index.term_vectors) / norms
    features = passages.features()
    candidates = [np.empty((0, 3), np.int64)]
    for start in range(0, len(index.norms), _CHUNK_SIZE):
        cosines = latent @ index.directions[start : start + _CHUNK_SIZE].T
        prefiltered = np.flatnonzero(
            cosines >= MIN_COSINE_SHARE * np.minimum(index.norms.min() / norms, 1)
        )
        for pairs in np.array_split(
            prefiltered, len(prefiltered) // _MAX_PAIRS_PER_BATCH + 1
        ):
            passage, query_passage = (
                pairs // cosines.shape[1],
                pairs % cosines.shape[1] + start,
            )
            threshold = MIN_COSINE_SHARE * np.minimum(
                index.norms[query_passage] / norms[passage, 0], 1
            )
            passage, query_passage, threshold = (
                values[cosines.ravel()[pairs] >= threshold]
                for values in (passage, query_passage, threshold)
            )
            is_match = (
                _compute_dot_products(index, features[passage], query_passage)
                >= threshold * norms[passage, 0]
            )
            word_offset = passages.start[passage] - index.start[query_passage]
            candidates.append(
                np.column_stack(
                    [passages.text[passage], index.query[query_passage], word_offset]
                )[is_match]
            )
    return np.unique(np.vstack(candidates), axis=0)


def _compute_dot_products(
    index: LatentIndex, features: np.ndarray, query_passages: np.ndarray
) -> np.ndarray:
    """Compute the exact dot product of each passage (a row of ``features``) with its paired query passage."""
    pair, position = np.nonzero(index.term_of_feature[features])
    feature = features[pair, position]
    flat_idx = query_passages[pair] * _NUM_FEATURES + feature
    entry = np.minimum(np.searchsorted(index.places, flat_idx), len(index.places) - 1)
    return np.bincount(
        pair,
        (index.places[entry] == flat_idx) * index.values[entry] * index.idf[feature],
        len(query_passages),
    )


def _project(
    passages: _Passages, term_of_feature: np.ndarray, term_vectors: np.ndarray
) -> np.ndarray:
    """Sum the term vectors of each passage. Each half is summed once and reused by both passages that share it."""
    rows = np.sort(term_of_feature[passages.halves], axis=1)
    # Sort rows by out-of-vocabulary count so that each chunk can skip columns with no query terms.
    oov_counts = (rows == 0).sum(axis=1)
    order = np.argsort(oov_counts, kind="stable")
    half_sums = np.zeros((len(rows), term_vectors.shape[1]), np.float32)
    for start in range(0, len(rows), _CHUNK_SIZE):
        chunk = order[start : start + _CHUNK_SIZE]
        total = half_sums[chunk]
        for column in rows[chunk].T[oov_counts[chunk[0]] :]:
            total += term_vectors.take(column, axis=0)
        half_sums[chunk] = total
    return half_sums[passages.first_half] + half_sums[passages.first_half + 1]


def _compute_top_eigenvectors(basis: np.ndarray, product: np.ndarray) -> np.ndarray:
    """Estimate a Gram matrix's eigenvectors, dominant first, from its ``product`` with an orthonormal ``basis``."""
    shift = _NOISE_THRESHOLD * np.linalg.norm(product, 2)
    shifted = product + shift * basis
    eigenvalues, rotation = np.linalg.eigh(basis.T @ shifted)
    return np.linalg.svd(
        shifted @ rotation / np.sqrt(np.maximum(eigenvalues, shift)),
        full_matrices=False,
    ).U


def _add_gram_product(
    shared: Broadcast, total: np.ndarray, batch: pa.RecordBatch
) -> None:
    """Add ``A' W A matrix`` to ``total``, where ``A`` holds passage term counts and ``W`` is weight / squared norm."""
    idf, term_of_feature, matrix = shared.value
    passages = _split_into_passages(*terms(batch["text"]))
    latent = _project(passages, term_of_feature, matrix)
    latent *= (
        batch["weight"].to_numpy()[passages.text] / passages.norms(idf) ** 2
    ).astype(np.float32)[:, None]
    half_sums = np.zeros((len(passages.halves), matrix.shape[1]), np.float32)
    half_sums[passages.first_half] = latent
    half_sums[1:] += half_sums[:-1].copy()

    term_ids = term_of_feature[passages.halves].ravel()
    positions = np.flatnonzero(term_ids)
    term, half = np.divmod(
        np.sort(term_ids[positions] * np.int64(len(half_sums)) + positions // _STRIDE),
        len(half_sums),
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(term, prepend=0)).tolist(), len(term)]
    ):
        total[term[start]] += half_sums.take(half[start:end], axis=0).sum(axis=0)


def _tree_aggregate(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Accumulate one array per partition with ``add_batch``, then sum them as compressed chunks in a three-level tree."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in slice_text_batches(batches):
            add_batch(total, batch)
        chunks = {
            start: total.ravel()[start : start + _SLAB_VALUES]
            for start in range(0, total.size, _SLAB_VALUES)
        }
        if nonzero_chunks := [
            {"first": start, "values": _compress_array(chunk)}
            for start, chunk in chunks.items()
            if chunk.any()
        ]:
            yield pa.RecordBatch.from_pylist(nonzero_chunks)

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(
                _decompress_array(values.as_py()) for values in batch["values"]
            )
        parent_group = batch["lane"][0].as_py() // _FAN_IN
        yield pa.record_batch(
            {
                "first": batch["first"][:1],
                "values": [_compress_array(total)],
                "lane": [parent_group],
            }
        )

    chunks = df.mapInArrow(accumulate, "first long, values binary")
    chunks = chunks.withColumn("lane", floor(spark_partition_id() / _FAN_IN))
    for keys in (("first", "lane"), ("first", "lane"), ("first",)):
        chunks = chunks.groupBy(*keys).applyInArrow(
            merge_chunks, "first long, values binary, lane long"
        )
    result = np.zeros(shape)
    for start, values, _ in chunks.collect():
        result.ravel()[start : start + _SLAB_VALUES] = _decompress_array(values)
    return result


def _compress_array(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _decompress_array(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed))
