"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. Chunks of equal length are interchangeable, so bin
packing is solved on the histogram of chunk lengths, whose size depends only on the sequence length:

1. Dominance reduction (Martello and Toth, 1990) fixes every sequence of up to three chunks that is
   provably as good as any other placement of its longest chunk, and removes those chunks.
2. Best-fit decreasing packs the remaining chunks.

The result is a short list of patterns. Spark assigns global row numbers ordered by chunk length, and each
chunk's sequence and offset are derived from its row number. Packing is global rather than per partition.
"""

from __future__ import annotations

import ctypes
import sys
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    sort_array,
    struct,
)

from reelrank.llm.frames import stage, unpack_row, pack_row
from reelrank.llm.tokens import Encoder, read_tokenizer
from reelrank.llm.words import segment_positions, slice_text_batches
from reelrank.operators.ordering import add_global_row_number

SEQUENCE_LENGTH = 2048

# Larger slices have a higher share of repeated words, which only need to be tokenized once.
_SLICE_BYTES = 16 << 20
_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_RUN_COLUMNS = (
    "run_length",
    "first_place",
    "end_place",
    "per_sequence",
    "first_sequence",
    "first_offset",
)

# The layout of one sequence, as ordered (chunk length, chunk count) pairs.
PackingPattern = tuple[tuple[int, int], ...]


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be partial. Each chunk has a ``doc_id``, a zero-based ``piece`` index,
    its ``start`` offset in the document, its ``length`` and its token ``ids`` as little-endian 32-bit integers.

    Null text is treated as empty and yields one single-token chunk. Null ids and duplicate rows are chunked
    like any other row. Other columns are ignored, and empty input gives an empty result.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches, size=_SLICE_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            token_ids, token_counts = encoder.encode(batch["text"])
            token_ids = np.insert(
                token_ids, np.cumsum(token_counts), eos_token_id
            ).astype("<u4", copy=False)
            doc_index, chunk_index = segment_positions(token_counts // capacity + 1)
            first_length = (token_counts % capacity + 1)[doc_index]
            length = np.where(chunk_index == 0, first_length, capacity)
            offsets = pa.py_buffer(np.append(0, np.cumsum(4 * length)))
            packed_ids = pa.Array.from_buffers(
                pa.large_binary(),
                len(doc_index),
                [None, offsets, pa.py_buffer(token_ids)],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": first_length + chunk_index * capacity - length,
                    "length": length,
                    "ids": packed_ids.cast(pa.binary()),
                }
            )

    def chunk_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from chunk_batches(batches)
        _release_memory()

    return (
        docs.select(col("doc_id").cast("long"), "text")
        .toDF("doc_id", "text")
        .mapInArrow(chunk_and_release_memory, _CHUNKS_SCHEMA)
    )


def _release_memory() -> None:
    """Return freed tokenizer memory to the OS; Spark reuses Python workers, whose allocators would retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add each chunk's zero-based ``sequence_id`` and ``offset``. Chunks within a sequence are contiguous.

    Requires ``doc_id``, ``piece`` and ``length``. Other columns are passed through, so drop ``ids`` first if
    only the layout is needed. Chunks of equal length are assigned in ``doc_id``, ``piece`` order.
    """
    staged = stage(chunks.select(pack_row(), "length", "doc_id", "piece"))
    histogram = dict(
        staged.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)

    # Small enough to broadcast: a few patterns per length, each with fewer than sqrt(2 * capacity) distinct lengths.
    runs = staged.sparkSession.createDataFrame(
        _build_placement_runs(
            fixed_patterns + pack_best_fit_decreasing(remaining, capacity)
        )
    )
    row_number = col("place")
    join_condition = (
        (col("length") == col("run_length"))
        & (row_number >= col("first_place"))
        & (row_number < col("end_place"))
    )
    joined = add_global_row_number(staged, ["length", "doc_id", "piece"]).join(
        broadcast(runs), join_condition
    )
    layout_columns = {
        "sequence_id": expr("first_sequence + (place - first_place) div per_sequence"),
        "offset": expr("first_offset + (place - first_place) % per_sequence * length"),
    }
    return unpack_row(joined.withColumns(layout_columns), *layout_columns)


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus per-chunk ``doc_ids`` and ``lengths`` for attention masking."""
    chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[Counter[PackingPattern], Counter[int]]:
    """Return the patterns guaranteed to be in some optimal packing, and the histogram of remaining chunks."""
    fixed_patterns = Counter()
    remaining = +Counter(histogram)
    lengths = sorted(remaining)
    changed = True
    while changed:
        changed = False
        for length in lengths[::-1]:
            while remaining[length] and (
                dominant_set := _find_dominant_set(length, remaining, lengths, capacity)
            ):
                # Removing chunks creates no new alternatives, so the set stays dominant while it can still be formed.
                required = Counter(dominant_set)
                num_sequences = min(
                    remaining[chunk_length] // count
                    for chunk_length, count in required.items()
                )
                fixed_patterns[
                    tuple(sorted(required.items(), reverse=True))
                ] += num_sequences
                for chunk_length, count in required.items():
                    remaining[chunk_length] -= num_sequences * count
                    if not remaining[chunk_length]:
                        lengths.remove(chunk_length)
                changed = True
    return fixed_patterns, +remaining


def _find_dominant_set(
    length: int, remaining: Counter[int], lengths: list[int], capacity: int
) -> tuple[int, ...]:
    """Return a feasible set containing a chunk of ``length`` that dominates all other such sets, or ``()``.

    A set dominates another if the other's chunks can be packed into the space of its own chunks.
    """
    free_space = capacity - length

    def shortest_available(count: int, above: int = 0) -> list[int]:
        candidates = islice(lengths, bisect_right(lengths, above), None)
        chunk_lengths = (
            size
            for candidate in candidates
            for size in repeat(candidate, remaining[candidate] - (candidate == length))
        )
        return list(islice(chunk_lengths, count))

    def longest_available(limit: int, *reserved: int) -> int:
        candidates = (
            lengths[index] for index in reversed(range(bisect_right(lengths, limit)))
        )
        return next(
            (
                candidate
                for candidate in candidates
                if remaining[candidate] > reserved.count(candidate)
            ),
            0,
        )

    best_fit = longest_available(free_space, length)
    if not best_fit:
        return (length,)
    if best_fit == free_space:
        return length, best_fit
    if (
        len(shortest_three := shortest_available(3)) == 3
        and sum(shortest_three) <= free_space
    ):
        return ()

    # At most two more chunks fit. If the best fit leaves space for a second chunk, that pair
    # dominates unless two chunks longer than the second also fit.
    if second_fit := longest_available(free_space - best_fit, length, best_fit):
        alternative_pair = shortest_available(2, above=second_fit)
        return (
            ()
            if len(alternative_pair) == 2 and sum(alternative_pair) <= free_space
            else (length, best_fit, second_fit)
        )
    # Otherwise the best fit dominates unless a feasible pair has a greater total length.
    for candidate in lengths[: bisect_right(lengths, free_space // 2)]:
        if (
            remaining[candidate] > (candidate == length)
            and candidate + longest_available(free_space - candidate, length, candidate)
            > best_fit
        ):
            return ()
    return length, best_fit


def pack_best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[PackingPattern]:
    """Assign each chunk, longest first, to the fullest sequence it fits. Identical sequences are updated in bulk."""
    bins_by_free_space: dict[int, list[tuple[PackingPattern, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(pattern: PackingPattern, num_sequences: int, free_space: int) -> None:
        if num_sequences:
            bins_by_free_space[free_space].append((pattern, num_sequences))
            insort(free_spaces, free_space)

    add_bins((), sum(histogram.values()), capacity)
    for length, num_remaining in sorted(histogram.items(), reverse=True):
        while num_remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            pattern, num_sequences = bins_by_free_space[free_space].pop()
            per_sequence = min(free_space // length, num_remaining)
            num_filled = min(num_sequences, num_remaining // per_sequence)
            add_bins(
                (*pattern, (length, per_sequence)),
                num_filled,
                free_space - per_sequence * length,
            )
            add_bins(pattern, num_sequences - num_filled, free_space)
            num_remaining -= per_sequence * num_filled

    pattern_counts = Counter()
    for pattern, num_sequences in (
        group for groups in bins_by_free_space.values() for group in groups if group[0]
    ):
        pattern_counts[pattern] += num_sequences
    return pattern_counts


def _build_placement_runs(pattern_counts: Mapping[PackingPattern, int]) -> pa.Table:
    """Map each length in each pattern to a range of chunk row numbers, with chunks ordered by length."""
    placements, sequence_id = [], 0
    for pattern, num_sequences in sorted(pattern_counts.items()):
        offset = 0
        for length, count in pattern:
            placements.append((length, sequence_id, offset, count, num_sequences))
            offset += length * count
        sequence_id += num_sequences

    runs, row_number = [], 1
    for length, sequence_id, offset, count, num_sequences in sorted(placements):
        runs.append(
            (
                length,
                row_number,
                row_number + count * num_sequences,
                count,
                sequence_id,
                offset,
            )
        )
        row_number += count * num_sequences
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T),
        names=list(_RUN_COLUMNS),
    )
