"""Substring deduplication with prefix-partitioned suffix trees (after Mansour et al., 2011).

A word-level suffix tree of the corpus does not fit on one machine, but the subtree for each prefix can
be built independently. Prefixes are extended until each partition fits in memory, and small partitions
share a task. In each subtree, an internal node at least ``window`` words deep is a repeated substring:
its first occurrence is kept and the rest are removed. Overlapping duplicates are merged into maximal
spans per document.

Two optimisations limit the cost. Suffixes are truncated to ``window`` words, since deeper nodes do not
affect the result. Most suffixes also diverge much earlier, so a prefilter on short fingerprints excludes
them from the trees; it allows false positives but no false negatives. The trees compare the actual
words, which are shuffled as corpus-wide word ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.blocks import (
    Block,
    map_with_totals,
    assign_word_ids,
    compress_ints,
    required_key_bits,
    tally,
    decompress_ints,
    build_word_blocks,
)
from reelrank.llm.frames import stage, text_or_empty
from reelrank.llm.routing import (
    PACKET,
    group_by_target,
    from_packets,
    downcast_to_int32,
    to_packets,
)
from reelrank.llm.words import (
    CASE_SENSITIVE_BYTE_MAP,
    range_mask,
    tokenize_texts,
    splitmix64,
    segment_positions,
    segment_offsets,
    slice_text_batches,
    hash_ngrams,
)
from reelrank.operators.joins import salted_join
from reelrank.sources.scratch import scratch_scope

GROUP_SUFFIXES = 100_000

# Maximum number of cells (prefix hash buckets) per prefix length. Bounds the size of the broadcast routing table.
_MAX_CELLS = 1 << 21
# Groups are built in waves, each shuffling at most this multiple of the corpus word count.
_WAVE_LOAD = 1.5
# Duplicates are partitioned by document into lanes (shuffle buckets), each covering about this many corpus words.
_LANE_WORDS = 2_000_000
_LENGTHEN = -1
_LAST_ID = 2**63 - 1

# Number of fields in a suffix position (a row of ``places``): document id, text hash and start word index.
_PLACE = 3
_SIEVED = f"n_suffixes long, words binary, offsets binary, places binary, repeats array<{PACKET}>"
_SPANS = "array<struct<start: int, end: int>>"
_RESULT = (
    f"doc_id long, n_words long, n_removed long, removed_spans {_SPANS}, text string"
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs at an earlier position.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Matches are always
    evaluated against the original input. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed``, the maximal ``removed_spans`` as word indices from ``start`` (inclusive) to ``end``
    (exclusive), and ``text``, the remaining words joined by single spaces.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are ordered by
    hash. Rows with the same id and text count as one document, so they get the same result and are not
    deduplicated against each other. Other columns are ignored, texts are never truncated, and empty
    input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    doc_id = col("doc_id").cast("long")
    key = struct(
        coalesce(doc_id, lit(_LAST_ID)).alias("id"),
        xxhash64(text_or_empty()).alias("mark"),
    )

    with scratch_scope(docs.sparkSession):
        blocks = build_word_blocks(docs, key, col("text"), CASE_SENSITIVE_BYTE_MAP)
        n_words = blocks.agg(zeroifnull(F.sum("n_words"))).first()[0]
        fingerprint_counts = tally(
            blocks,
            partial(_compute_fingerprints, window),
            n_words,
            required_key_bits(n_words),
        )
        lanes = n_words // _LANE_WORDS + 1
        tallies = [fingerprint_counts, assign_word_ids(blocks)]
        candidates = stage(
            map_with_totals(
                blocks, tallies, partial(_deduplicate_block, window, lanes), _SIEVED
            )
        )

        n_suffixes = candidates.agg(zeroifnull(F.sum("n_suffixes"))).first()[0]
        suffixes = candidates.select("words", "offsets", "places")
        routes = _partition_by_prefix(suffixes, n_suffixes, window, group_suffixes)
        n_waves = ceil(n_suffixes * window / (_WAVE_LOAD * max(n_words, 1)))
        duplicate_dfs = [
            candidates.select(inline("repeats")),
            *_search_subtrees(suffixes, routes, window, n_waves, lanes),
        ]
        spans = stage(
            _merge_spans(reduce(DataFrame.unionByName, duplicate_dfs), window, lanes),
            lasting=True,
        )

    keyed_docs = docs.select(
        doc_id.alias("doc_id"),
        "text",
        concat_ws(":", key["id"], key["mark"]).alias("key"),
    )
    return salted_join(keyed_docs, spans, "key", "doc_id", "left").mapInArrow(
        _remove_spans, _RESULT
    )


def _find_eligible_suffixes(
    window: int, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, document offset and block offset of each suffix of at least ``window`` words."""
    doc_idx, start = segment_positions(np.maximum(block.lengths - window + 1, 0))
    return doc_idx, start, segment_offsets(block.lengths)[doc_idx] + start


def _compute_fingerprints(window: int, block: Block) -> tuple[np.ndarray, int]:
    return (
        hash_ngrams(block.words, window)[_find_eligible_suffixes(window, block)[2]],
        0,
    )


def _extract_windows(words: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    if not len(offsets):
        return np.empty((0, window), words.dtype)
    return np.lib.stride_tricks.sliding_window_view(words, window)[offsets]


def split_first_and_duplicates(
    ngrams: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each n-gram's first occurrence and the indices of its later duplicates.

    The suffix tree is represented by its sorted leaves. Adjacent leaves diverge at their lowest common
    ancestor, so the leaves of a full-depth node form a run of identical n-grams.
    """
    # Duplicate input rows produce the same leaf twice, which must not count as a repeated substring.
    position_order = np.lexsort(places.T[::-1])
    position_order = position_order[_differs_from_previous(places[position_order])]
    ngrams = np.ascontiguousarray(ngrams[position_order])
    leaf_order = np.argsort(
        ngrams.view(f"S{ngrams.shape[1] * ngrams.itemsize}").ravel(), kind="stable"
    )
    is_first = np.empty(len(leaf_order), bool)
    is_first[leaf_order] = _differs_from_previous(ngrams[leaf_order])
    return position_order[is_first], position_order[~is_first]


def _differs_from_previous(rows: np.ndarray) -> np.ndarray:
    return np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)]


def _route_to_documents(places: np.ndarray, lanes: int) -> pa.RecordBatch:
    return to_packets((places[:, 0] ^ places[:, 1]) % lanes, lanes, places)


def _deduplicate_block(
    window: int, lanes: int, block: Block, totals: np.ndarray, numbers: np.ndarray
) -> pa.Table:
    """Deduplicate suffixes within a block, keeping the words of those that may also occur in other blocks.

    Each passage is therefore shuffled only once per block, regardless of how many documents contain it.
    """
    doc_idx, start, offset = (
        values[totals[0] > 1] for values in _find_eligible_suffixes(window, block)
    )
    places = np.column_stack(
        [
            *(block.keys.field(name).to_numpy()[doc_idx] for name in ("id", "mark")),
            start,
        ]
    )
    first_idx, duplicate_idx = split_first_and_duplicates(
        _extract_windows(downcast_to_int32(numbers[0]), offset, window), places
    )

    first_idx.sort()
    word_mask = range_mask(
        len(block.words), offset[first_idx], offset[first_idx] + window
    )
    repeats = _route_to_documents(places[duplicate_idx], lanes).to_struct_array()
    return pa.table(
        {
            "n_suffixes": [len(first_idx)],
            "words": [compress_ints(numbers[0][word_mask])],
            "offsets": [
                compress_ints(
                    np.diff(np.cumsum(word_mask)[offset[first_idx]] - 1, prepend=0)
                )
            ],
            "places": [compress_ints(places[first_idx].T)],
            "repeats": pa.ListArray.from_arrays([0, len(repeats)], repeats),
        }
    )


def _decode_suffixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            words, offset_deltas, places = (
                decompress_ints(compressed.as_py()) for compressed in row
            )
            yield words, np.cumsum(offset_deltas), places.reshape(_PLACE, -1).T


def _hash_prefixes_to_cells(
    words: np.ndarray, offsets: np.ndarray, length: int, cells: int
) -> np.ndarray:
    return (
        hash_ngrams(splitmix64(words.view(np.uint64)), length)[offsets]
        % np.uint64(cells)
    ).astype(np.int64)


def _assign_groups(
    routes: dict[int, np.ndarray], words: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each suffix's group id, using its shortest prefix that has a group in the routing table."""
    group_ids = np.full(len(offsets), _LENGTHEN)
    for length, route in routes.items():
        unassigned = group_ids == _LENGTHEN
        group_ids[unassigned] = route[
            _hash_prefixes_to_cells(words, offsets[unassigned], length, len(route))
        ]
    return group_ids


def _partition_by_prefix(
    suffixes: DataFrame, total: int, window: int, group_suffixes: int
) -> dict[int, np.ndarray]:
    """Build routing tables for prefix lengths 1, 2, 4, ..., mapping each cell to a group id or ``_LENGTHEN``."""
    capacity = max(group_suffixes, ceil(8 * total / _MAX_CELLS))
    cells = min(max(64 * total // capacity, 64), _MAX_CELLS)
    routes, length, n_assigned = {}, 1, 0
    while n_assigned < total:
        partial_counts = suffixes.mapInArrow(
            partial(_count_cells, dict(routes), length, cells),
            "cell long, suffixes long",
        )
        cell_counts = (
            partial_counts.groupBy("cell")
            .agg(F.sum("suffixes").alias("suffixes"))
            .toArrow()
        )
        sizes = np.zeros(cells, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["suffixes"].to_numpy()
        assignable = (sizes <= capacity) | (length == window)
        routes[length] = np.where(
            assignable,
            (n_assigned + segment_offsets(sizes * assignable)) // capacity,
            _LENGTHEN,
        ).astype(np.int32)
        n_assigned += int(sizes[assignable].sum())
        length = min(2 * length, window)
    return routes


def _count_cells(
    routes: dict[int, np.ndarray],
    length: int,
    cells: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sizes = np.zeros(cells, np.int64)
    for words, offsets, _ in _decode_suffixes(batches):
        unassigned_offsets = offsets[
            _assign_groups(routes, words, offsets) == _LENGTHEN
        ]
        sizes += np.bincount(
            _hash_prefixes_to_cells(words, unassigned_offsets, length, cells),
            minlength=cells,
        )
    yield pa.record_batch({"cell": np.flatnonzero(sizes), "suffixes": sizes[sizes > 0]})


def _search_subtrees(
    suffixes: DataFrame,
    routes: dict[int, np.ndarray],
    window: int,
    n_waves: int,
    lanes: int,
) -> list[DataFrame]:
    """Search the subtrees for duplicates and return one DataFrame of their positions per wave."""
    broadcast_routes = suffixes.sparkSession.sparkContext.broadcast(routes)
    n_targets = (
        max((int(route.max()) for route in routes.values()), default=0)
        // max(n_waves, 1)
        + 1
    )

    def route_suffixes(
        wave: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for words, offsets, places in _decode_suffixes(batches):
            target, assigned_wave = np.divmod(
                _assign_groups(broadcast_routes.value, words, offsets), n_waves
            )
            in_wave = assigned_wave == wave
            yield to_packets(
                target[in_wave],
                n_targets,
                _extract_windows(downcast_to_int32(words), offsets[in_wave], window),
                places[in_wave],
            )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = np.empty((0, window), np.int32)
        places = np.empty((0, _PLACE), np.int64)
        # Only a full-length prefix can overflow a group. Deduplicating incrementally keeps one leaf for its node.
        for _, new_ngrams, new_places in from_packets(batches):
            ngrams = np.vstack([ngrams, new_ngrams])
            places = np.vstack([places, new_places])
            first_idx, duplicate_idx = split_first_and_duplicates(ngrams, places)
            yield _route_to_documents(places[duplicate_idx], lanes)
            ngrams = ngrams[first_idx]
            places = places[first_idx]

    wave_packets = (
        suffixes.mapInArrow(partial(route_suffixes, wave), PACKET)
        for wave in range(n_waves)
    )
    return [
        stage(group_by_target(packets, n_targets).applyInArrow(find_duplicates, PACKET))
        for packets in wave_packets
    ]


def _merge_spans(repeats: DataFrame, window: int, lanes: int) -> DataFrame:
    """Merge overlapping or adjacent duplicate spans within each document."""

    def merge_intervals(packets: pa.Table) -> pa.Table:
        places = np.vstack(
            [places for _, places in from_packets(packets.to_batches())], dtype=np.int64
        )
        places = places[np.lexsort(places.T[::-1])]
        is_new_doc = _differs_from_previous(places[:, :2])
        starts = places[:, 2].astype(np.int32)
        is_new_span = is_new_doc | (np.diff(starts, prepend=0) > window)
        spans = pa.StructArray.from_arrays(
            [starts[is_new_span], starts[np.roll(is_new_span, -1)] + window],
            ["start", "end"],
        )
        spans_per_doc = pa.ListArray.from_arrays(
            np.append(np.flatnonzero(is_new_doc[is_new_span]), len(spans)), spans
        )
        return pa.table(
            [*places[is_new_doc, :2].T, spans_per_doc], ["id", "mark", "spans"]
        )

    merged = group_by_target(repeats, lanes).applyInArrow(
        merge_intervals, f"id long, mark long, spans {_SPANS}"
    )
    return merged.select(concat_ws(":", "id", "mark").alias("key"), "spans")


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        data, starts, ends, word_counts = tokenize_texts(
            batch["text"], CASE_SENSITIVE_BYTE_MAP
        )
        span_counts = pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
        spans, doc_start = batch["spans"].flatten(), np.repeat(
            segment_offsets(word_counts), span_counts
        )
        keep_mask = ~range_mask(
            len(starts),
            *(doc_start + spans.field(bound).to_numpy() for bound in ("start", "end")),
        )

        word_offsets = np.append(0, np.cumsum(word_counts))
        output_bytes = np.frombuffer(data, np.uint8)[
            range_mask(len(data), starts[keep_mask], ends[keep_mask] + 1)
        ].tobytes()
        byte_offsets = np.append(0, np.cumsum((ends - starts + 1) * keep_mask))[
            word_offsets
        ].tolist()
        texts = [output_bytes[start:end][:-1] for start, end in pairwise(byte_offsets)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": word_counts,
                "n_removed": np.diff(np.append(0, np.cumsum(~keep_mask))[word_offsets]),
                "removed_spans": pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(span_counts)), spans
                ),
                "text": pa.array(texts).view(pa.string()),
            }
        )
