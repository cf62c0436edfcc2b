"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval.

Every passage of every document is compared with the benchmark in the latent space of ``latent_index``.
When cosine similarity is high, the window around the passage is verified against the item using the longest
common subsequence, which tolerates insertions, deletions and substitutions, and the presence of the item's
answer. Matching ignores case and punctuation. The corpus is scanned without a shuffle.

No similarity threshold guarantees full recall, because a few common words among rare ones barely affect the
score. Anchors that every leak must contain are therefore also matched exactly, and their windows verified.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    col,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.anchors import AnchorIndex, Anchors
from reelrank.llm.frames import stage, unpack_row, pack_row
from reelrank.llm.latent_index import (
    PASSAGE_WORDS,
    RANK,
    LatentIndex,
    build_index,
    compute_corpus_statistics,
    to_feature_indices,
    find_candidates,
    terms,
)
from reelrank.llm.words import segment_offsets, slice_text_batches
from reelrank.sources.scratch import scratch_scope

# Process the benchmark in blocks of about this size to limit how much data is collected and broadcast.
BLOCK_BYTES = 1 << 20

# Shorter answers can appear anywhere by chance, so they are not useful as anchors.
_TELLING_ANSWER_WORDS = 4
_LEAKS = "array<struct<item_id: long, overlap: double, has_answer: boolean>>"


class LeakThresholds(NamedTuple):
    """Thresholds for classifying a document window as a leak of a benchmark item.

    A window is a leak if it contains any of: the ``overlap`` fraction of the item's words in order; the
    ``overlap_with_answer`` fraction plus the answer; or ``verbatim_words`` consecutive words of the item.
    Subsequence matches need at least ``min_words`` words, so shorter items must match verbatim. Items under
    ``shortest_item`` words are skipped because their matches are indistinguishable from chance. If an item has
    no answer, its last ``closing_words`` words are used instead. A window spans the item and its answer, plus
    a margin of one passage and a quarter of the item's length on each side.
    """

    overlap: float = 0.7
    overlap_with_answer: float = 0.4
    verbatim_words: int = 13
    min_words: int = 8
    shortest_item: int = 5
    closing_words: int = 4


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: list[int]
    answer: list[int]

    def margin(self) -> int:
        return PASSAGE_WORDS + len(self.words) // 4

    def stretch_width(self) -> int:
        return len(self.words) + len(self.answer) + 2 * self.margin()


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    answer: str | None = None,
    rank: int = RANK,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array with each match's ``item_id``, ``overlap`` and ``has_answer``.

    ``benchmark_df`` must have ``item_id`` and ``text``; ``answer`` optionally names its answer column. Term weights
    are computed from all documents. A latent space of ``rank`` dimensions is fitted on the benchmark and all
    corpus passages, and then every passage is searched, regardless of document length.

    Documents and items with null or empty text never match. Null IDs pass through, duplicate documents get
    the same result, and duplicate items are listed once. An empty benchmark flags no documents, and an empty
    corpus produces empty output. Input columns are preserved unless an added column has the same name.
    """
    answer_col = (col(answer) if answer else lit(None)).cast("string").alias("answer")
    items_df = benchmark_df.select(
        col("item_id").cast("long").alias("item_id"),
        col("text").alias("text"),
        answer_col,
    )
    items_df = items_df.filter(isnotnull("text")).distinct()
    total_bytes = items_df.agg(
        zeroifnull(F.sum(octet_length(concat_ws(" ", "text", "answer"))))
    ).first()[0]
    num_blocks = ceil(total_bytes / BLOCK_BYTES)

    packed_df = docs_df.select(pack_row(), array().cast(_LEAKS).alias("leaks"))
    with scratch_scope(docs_df.sparkSession):
        statistics = compute_corpus_statistics(docs_df)
        for block in range(num_blocks):
            table = (
                items_df.filter(pmod(xxhash64("text"), lit(num_blocks)) == block)
                .toArrow()
                .sort_by("text")
            )
            table = table.filter(
                terms(table["text"].combine_chunks())[1] >= thresholds.shortest_item
            )
            if table.num_rows:
                index = build_index(table["text"].combine_chunks(), statistics, rank)
                # Each scan needs its own Python worker, so materialize between blocks to avoid chaining them in one task.
                packed_df = _scan_for_leaks(
                    stage(packed_df, lasting=True) if block else packed_df,
                    index,
                    _build_benchmark_items(table, thresholds),
                    thresholds,
                )
    result_cols = {
        "leaks": array_sort(array_distinct("leaks")),
        "contaminated": size("leaks") > 0,
    }
    return unpack_row(packed_df.withColumns(result_cols), "contaminated", "leaks")


def _build_benchmark_items(
    table: pa.Table, thresholds: LeakThresholds
) -> list[_BenchmarkItem]:
    def tokenize_column(column: str) -> list[list[int]]:
        words, lengths = terms(table[column].combine_chunks())
        return [
            row_words.tolist() for row_words in np.split(words, np.cumsum(lengths)[:-1])
        ]

    rows = zip(
        table["item_id"].to_pylist(),
        tokenize_column("text"),
        tokenize_column("answer"),
        strict=True,
    )
    return [
        _BenchmarkItem(item_id, words, answer or words[-thresholds.closing_words :])
        for item_id, words, answer in rows
    ]


def _scan_for_leaks(
    rows: DataFrame,
    index: LatentIndex,
    items: list[_BenchmarkItem],
    thresholds: LeakThresholds,
) -> DataFrame:
    # Broadcast plain tuples, since unpickling the classes would require this package on the executors.
    benchmark_broadcast = rows.sparkSession.sparkContext.broadcast(
        (tuple(index), list(map(tuple, items)))
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LatentIndex(*benchmark_broadcast.value[0])
        items = [_BenchmarkItem(*fields) for fields in benchmark_broadcast.value[1]]
        anchor_index = AnchorIndex(
            [_build_anchors(item, index.idf, thresholds) for item in items]
        )
        for batch in slice_text_batches(batches, "row.text"):
            words, lengths = terms(batch["row"].field("text"))
            offsets = segment_offsets(lengths)
            best_leaks: dict[tuple[int, int], tuple[float, bool]] = {}
            for doc_idx, item_idx, start in find_candidates(
                index, words, lengths
            ).tolist():
                item = items[item_idx]
                margin = item.margin()
                end = min(
                    start + len(item.words) + len(item.answer) + margin,
                    lengths[doc_idx],
                )
                window = words[
                    offsets[doc_idx] + max(start - margin, 0) : offsets[doc_idx] + end
                ].tolist()
                if leak := _evaluate_match(item, window, thresholds):
                    best_leaks[doc_idx, item_idx] = max(
                        leak, best_leaks.get((doc_idx, item_idx), leak)
                    )
            for doc_idx, item_idx, first, last in anchor_index.stretches(
                words, lengths
            ):
                doc_words = words[
                    offsets[doc_idx] : offsets[doc_idx] + lengths[doc_idx]
                ]
                if leak := _find_strongest_leak(
                    items[item_idx],
                    doc_words,
                    (first, last),
                    thresholds,
                    best_leaks.get((doc_idx, item_idx)),
                ):
                    best_leaks[doc_idx, item_idx] = leak

            leaks = batch["leaks"].to_pylist()
            for (doc_idx, item_idx), leak in best_leaks.items():
                leaks[doc_idx].append(
                    {
                        "item_id": items[item_idx].item_id,
                        "overlap": leak[0],
                        "has_answer": leak[1],
                    }
                )
            yield batch.set_column(1, "leaks", pa.array(leaks, batch["leaks"].type))

    return rows.mapInArrow(scan_partition, rows.schema)


def _build_anchors(
    item: _BenchmarkItem, idf: np.ndarray, thresholds: LeakThresholds
) -> Anchors:
    """Build the item's anchors. Every leak contains a verbatim n-gram, the answer prefix, or enough of its rarest words."""
    ngram_specs = [(thresholds.verbatim_words, item.words)]
    min_overlap = thresholds.overlap_with_answer
    if len(item.answer) >= _TELLING_ANSWER_WORDS:
        ngram_specs.append((_TELLING_ANSWER_WORDS, item.answer[:_TELLING_ANSWER_WORDS]))
        min_overlap = thresholds.overlap
    min_matches = min(
        max(int(min_overlap * len(item.words)), thresholds.min_words, 1),
        len(item.words),
    )
    # A leak omits at most k = len(words) - min_matches words, so any k + min_hits words yield at least min_hits hits.
    min_hits = ceil(min_matches / 3)
    words = np.array(item.words, np.uint64)
    rarest_words = words[
        np.argsort(-idf[to_feature_indices(words)], kind="stable")[
            : len(words) - min_matches + min_hits
        ]
    ]
    return Anchors(item.stretch_width(), ngram_specs, rarest_words.tolist(), min_hits)


def _find_strongest_leak(
    item: _BenchmarkItem,
    text: np.ndarray,
    start_range: tuple[int, int],
    thresholds: LeakThresholds,
    best_leak: tuple[float, bool] | None,
) -> tuple[float, bool] | None:
    """Return the highest-scoring leak among ``best_leak`` and the windows starting in ``start_range`` (inclusive).

    Uses branch and bound: adding words never lowers the score, so a range is bisected only if its full span
    scores higher than the current best.
    """
    ranges = [start_range]
    while ranges:
        first, last = ranges.pop()
        leak = _evaluate_match(
            item, text[first : last + item.stretch_width()].tolist(), thresholds
        )
        if leak is None or (best_leak is not None and leak <= best_leak):
            continue
        if first == last:
            best_leak = leak
        else:
            middle = (first + last) // 2
            ranges += [(first, middle), (middle + 1, last)]
    return best_leak


def _evaluate_match(
    item: _BenchmarkItem, window: list[int], thresholds: LeakThresholds
) -> tuple[float, bool] | None:
    """Return ``(overlap, has_answer)`` if the window meets the leak thresholds, otherwise None."""
    lcs_length = longest_common_subsequence(item.words, window)
    overlap = lcs_length / len(item.words)
    ngram_size = min(thresholds.verbatim_words, len(item.words))
    is_verbatim = lcs_length >= ngram_size and _has_common_ngram(
        item.words, window, ngram_size
    )
    if not is_verbatim and (
        lcs_length < thresholds.min_words or overlap < thresholds.overlap_with_answer
    ):
        return None
    has_answer = _has_common_ngram(item.answer, window, len(item.answer))
    return (
        (overlap, has_answer)
        if is_verbatim or has_answer or overlap >= thresholds.overlap
        else None
    )


def longest_common_subsequence(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm that packs each DP row into one integer (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for word in second:
        if word in position_masks:
            matched = row & position_masks[word]
            row = (row + matched | row - matched) & full_mask
    return len(first) - row.bit_count()


def _has_common_ngram(first: list[int], second: list[int], length: int) -> bool:
    def iter_ngrams(words: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(words[shift:] for shift in range(length)), strict=False)

    return not set(iter_ngrams(first)).isdisjoint(iter_ngrams(second))
