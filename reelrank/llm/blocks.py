"""Compute corpus-wide counts for every word position, shuffling only a few bytes per position.

Exploding to one row per n-gram, aggregating and joining back would shuffle many times the corpus size.
Instead, documents are stored as *blocks* of hashed words. Each block sends its distinct keys and partial
counts, sorted and compressed, to the reducer for each key range. Reducers sum the counts and reply with
only the totals, in request order. A key is sent once per block regardless of its frequency.

Each sender targets at most ``FAN_OUT`` ranges. Larger corpora use tree aggregation: intermediate relays
merge many requests into one, which keeps packets large and tasks small at any scale.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.frames import stage
from reelrank.llm.words import hash_words, slice_text_batches

BLOCK_WORDS = 500_000
KEYS_PER_TASK = 1_000_000
FAN_OUT = 512

_REQUESTS = "sender long, bucket long, buckets long, keys binary, counts binary"
_REPLIES = "sender long, bucket long, counts binary, distinct_keys long"


class Block(NamedTuple):
    """A batch of documents of one ``kind``: their keys, word counts and concatenated word hashes."""

    kind: int
    keys: pa.Array
    lengths: np.ndarray
    words: np.ndarray


# Returns the key (a 64-bit hash) and counter index (0, 1 or UNCOUNTED) of each occurrence in a block.
OccurrenceFn = Callable[[Block], tuple[np.ndarray, np.ndarray | int]]
UNCOUNTED = 2
_ReplyFn = Callable[[pa.Table], pa.Table]


class DistributedCounts(NamedTuple):
    occurrences: OccurrenceFn
    key_bits: int
    replies: DataFrame


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard after splitting them into byte planes."""
    values = np.ascontiguousarray(values, "<u8").ravel()
    byte_width = max(ceil(int(values.max(initial=0)).bit_length() / 8), 1)
    stream = zstandard.ZstdCompressor(1).compressobj(byte_width * len(values))
    # Flush a Zstandard block after each byte plane so that each plane gets its own entropy coding.
    planes = values.view(np.uint8).reshape(-1, 8).T[:byte_width]
    chunks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([byte_width]), *chunks, stream.flush()])


def decompress_ints(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_idx, plane in enumerate(planes):
        values[:, byte_idx] = plane
    return values.view("<i8").ravel()


def build_word_blocks(
    docs: DataFrame, key: Column, text: Column, char_map: bytes, kind: Column | int = 0
) -> DataFrame:
    """Encode and materialize documents as blocks, each with a unique ID, ``kind``, ``n_docs`` and ``n_words``."""
    rows = docs.select(key.alias("key"), lit(kind).alias("kind"), text.alias("text"))
    block_words = BLOCK_WORDS

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        for batch in slice_text_batches(batches):
            for block_kind in pc.unique(batch["kind"]).to_pylist():
                group = batch.filter(pc.equal(batch["kind"], block_kind))
                words, lengths = hash_words(group["text"], char_map)
                buffers[block_kind].append(
                    Block(block_kind, group["key"], lengths, words)
                )
                if (
                    sum(
                        len(piece.words) + len(piece.lengths)
                        for piece in buffers[block_kind]
                    )
                    >= block_words
                ):
                    yield _serialize_block(buffers.pop(block_kind))
        yield from map(_serialize_block, buffers.values())

    keys_field = f"keys array<{rows.schema['key'].dataType.simpleString()}>"
    size_fields = "n_docs long, n_words long, n_distinct long"
    schema = f"kind long, {size_fields}, {keys_field}, lengths binary, vocabulary binary, codes binary"
    return stage(
        rows.mapInArrow(encode_blocks, schema).withColumn(
            "sender", monotonically_increasing_id()
        )
    )


def _serialize_block(pieces: Sequence[Block]) -> pa.RecordBatch:
    keys = pa.concat_arrays([piece.keys for piece in pieces])
    words = pa.array(
        np.concatenate([piece.words for piece in pieces])
    ).dictionary_encode()
    codes = words.indices.to_numpy()
    # Assign small dictionary codes to frequent words for better compression.
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    return pa.record_batch(
        {
            "kind": [pieces[0].kind],
            "n_docs": [len(keys)],
            "n_words": [len(codes)],
            "n_distinct": [len(frequency_order)],
            "keys": pa.ListArray.from_arrays([0, len(keys)], keys),
            "lengths": [
                compress_ints(np.concatenate([piece.lengths for piece in pieces]))
            ],
            "vocabulary": [words.dictionary.to_numpy()[frequency_order].tobytes()],
            "codes": [compress_ints(np.argsort(frequency_order)[codes])],
        }
    )


def _deserialize_block(rows: pa.RecordBatch | pa.Table, number: int) -> Block:
    vocabulary = np.frombuffer(rows["vocabulary"][number].as_py(), np.uint64)
    lengths, codes = (
        decompress_ints(rows[name][number].as_py()) for name in ("lengths", "codes")
    )
    return Block(
        rows["kind"][number].as_py(),
        rows["keys"][number].values,
        lengths,
        vocabulary[codes],
    )


def required_key_bits(keys: int) -> int:
    """Return a hash width (at most 64 bits) that keeps the per-key collision rate below 1/256 for this key count."""
    return min(keys.bit_length() + 8, 64)


def tally(
    blocks: DataFrame,
    occurrence_fn: OccurrenceFn,
    expected_keys: int,
    key_bits: int = 64,
) -> DistributedCounts:
    """Aggregate two counters per key across all blocks, comparing keys on their top ``key_bits`` bits only."""
    return _shuffle_counts(
        blocks, occurrence_fn, expected_keys, key_bits, _reply_with_totals
    )


def assign_word_ids(blocks: DataFrame) -> DistributedCounts:
    """Assign each word a unique ID, returned in the first counter. Frequent words get small IDs."""
    expected_keys = blocks.agg(zeroifnull(F.sum("n_distinct"))).first()[0]
    return _shuffle_counts(
        blocks, lambda block: (block.words, 0), expected_keys, 64, _reply_with_ids
    )


def _shuffle_counts(
    blocks: DataFrame,
    occurrence_fn: OccurrenceFn,
    expected_keys: int,
    key_bits: int,
    answer: _ReplyFn,
) -> DistributedCounts:
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(ceil(expected_keys / KEYS_PER_TASK), min(parallelism, FAN_OUT))
    buckets = min(num_tasks, FAN_OUT)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, sender in enumerate(batch["sender"].to_pylist()):
                hashes, counter_idx = occurrence_fn(_deserialize_block(batch, row_idx))
                keys, inverse = np.unique(
                    hashes >> np.uint64(64 - key_bits), return_inverse=True
                )
                counts = np.bincount(
                    inverse + np.int64(counter_idx) * len(keys), minlength=3 * len(keys)
                )
                yield from _build_requests(
                    sender, keys, counts.reshape(3, -1)[:2], key_bits, buckets
                ).to_batches()

    replies = _process_requests(
        blocks.mapInArrow(emit_requests, _REQUESTS),
        answer,
        key_bits,
        buckets,
        num_tasks,
    )
    return DistributedCounts(occurrence_fn, key_bits, replies)


def _process_requests(
    requests: DataFrame, answer: _ReplyFn, key_bits: int, buckets: int, num_tasks: int
) -> DataFrame:
    """Compute replies to requests partitioned into ``buckets`` key ranges, using at least ``num_tasks`` groups."""
    if buckets >= num_tasks:
        return stage(requests.groupBy("bucket").applyInArrow(answer, _REPLIES))

    relays_per_bucket = ceil(num_tasks / buckets)
    sub_buckets = buckets * min(relays_per_bucket, FAN_OUT)
    relayed = requests.withColumn(
        "relay",
        col("bucket") * relays_per_bucket
        + pmod(xxhash64("sender"), lit(relays_per_bucket)),
    )

    def forward_requests(packets: pa.Table) -> pa.Table:
        keys, counts, _ = _merge_packets(packets)
        return _build_requests(
            packets["relay"][0].as_py(), keys, counts, key_bits, sub_buckets
        )

    def route_replies(packets: pa.Table, replies: pa.Table) -> pa.Table:
        return _build_replies(
            packets,
            _decode_totals(replies),
            _merge_packets(packets)[2],
            pc.sum(replies["distinct_keys"]).as_py(),
        )

    replies = _process_requests(
        relayed.groupBy("relay").applyInArrow(forward_requests, _REQUESTS),
        answer,
        key_bits,
        sub_buckets,
        num_tasks,
    )
    return stage(
        relayed.groupBy("relay")
        .cogroup(replies.groupBy("sender"))
        .applyInArrow(route_replies, _REPLIES)
    )


def _build_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, key_bits: int, buckets: int
) -> pa.Table:
    bucket_ids = (
        ((keys << np.uint64(64 - key_bits)) >> np.uint64(32)) * np.uint64(buckets)
        >> np.uint64(32)
    ).view("i8")
    bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    ranges = list(pairwise([*bucket_starts, len(keys)]))
    return pa.table(
        {
            "sender": np.full(len(ranges), sender),
            "bucket": bucket_ids[bucket_starts],
            "buckets": np.full(len(ranges), buckets),
            "keys": pa.array(
                [
                    compress_ints(np.diff(keys[a:b], prepend=np.uint64(0)))
                    for a, b in ranges
                ],
                pa.binary(),
            ),
            "counts": pa.array(
                [compress_ints(counts[:, a:b]) for a, b in ranges], pa.binary()
            ),
        }
    )


def _merge_packets(
    packets: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys across packets, their summed counts, and each packet's indices into those keys."""
    packet_keys = [
        np.cumsum(decompress_ints(keys).view(np.uint64))
        for keys in packets["keys"].to_pylist()
    ]
    keys, inverse = np.unique(np.concatenate(packet_keys), return_inverse=True)
    counts = np.hstack(
        [
            decompress_ints(counts).reshape(2, -1)
            for counts in packets["counts"].to_pylist()
        ]
    )
    totals = np.stack(
        [np.bincount(inverse, counter, len(keys)) for counter in counts]
    ).astype(np.int64)
    return (
        keys,
        totals,
        np.split(inverse, np.cumsum([len(part) for part in packet_keys])[:-1]),
    )


def _reply_with_totals(packets: pa.Table) -> pa.Table:
    _, totals, key_indices = _merge_packets(packets)
    return _build_replies(packets, totals, key_indices, int(totals.any(axis=0).sum()))


def _reply_with_ids(packets: pa.Table) -> pa.Table:
    keys, totals, key_indices = _merge_packets(packets)
    word_ids = np.zeros_like(totals)
    bucket, buckets = (packets[name][0].as_py() for name in ("bucket", "buckets"))
    word_ids[0, np.argsort(-totals[0], kind="stable")] = bucket + buckets * np.arange(
        len(keys)
    )
    return _build_replies(packets, word_ids, key_indices, len(keys))


def _build_replies(
    packets: pa.Table, totals: np.ndarray, places: list[np.ndarray], distinct_keys: int
) -> pa.Table:
    return pa.table(
        {
            "sender": packets["sender"],
            "bucket": packets["bucket"],
            "counts": [
                compress_ints(totals.take(indices, axis=1)) for indices in places
            ],
            "distinct_keys": [distinct_keys] + [0] * (len(places) - 1),
        }
    )


def _decode_totals(replies: pa.Table) -> np.ndarray:
    parts = [
        decompress_ints(counts).reshape(2, -1)
        for counts in replies.sort_by("bucket")["counts"].to_pylist()
    ]
    return np.hstack(parts) if parts else np.zeros((2, 0), np.int64)


def distinct_keys(counts: DistributedCounts) -> int:
    """Return the number of distinct keys with a nonzero count."""
    return counts.replies.agg(zeroifnull(F.sum("distinct_keys"))).first()[0]


def map_with_totals(
    blocks: DataFrame,
    aggregations: Sequence[DistributedCounts],
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func(block, *totals)`` on each block, passing one ``(2, n_occurrences)`` array per aggregation.

    ``blocks`` may be any subset of the blocks that were counted.
    """
    tagged_replies = [
        counts.replies.withColumn("tally", lit(agg_idx))
        for agg_idx, counts in enumerate(aggregations)
    ]
    replies = tagged_replies[0]
    for other in tagged_replies[1:]:
        replies = replies.unionByName(other)
    replies = replies.join(blocks.select("sender"), "sender", "left_semi")
    key_specs = [(counts.occurrences, counts.key_bits) for counts in aggregations]

    def process_block(block_rows: pa.Table, block_replies: pa.Table) -> pa.Table:
        block = _deserialize_block(block_rows, 0)
        totals = []
        for agg_idx, (occurrence_fn, key_bits) in enumerate(key_specs):
            _, inverse = np.unique(
                occurrence_fn(block)[0] >> np.uint64(64 - key_bits), return_inverse=True
            )
            totals.append(
                _decode_totals(
                    block_replies.filter(pc.equal(block_replies["tally"], agg_idx))
                ).take(inverse, axis=1)
            )
        return func(block, *totals)

    return (
        blocks.groupBy("sender")
        .cogroup(replies.groupBy("sender"))
        .applyInArrow(process_block, schema)
    )
