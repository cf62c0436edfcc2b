"""Shuffle integer matrix rows to numbered targets, in packets that stay large regardless of the target count.

Each task writes to at most ``FAN_OUT`` buckets, each covering a range of targets. Buckets that cover more than
one target are split by further shuffle stages, whose groups each hold about one target's worth of data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from reelrank.llm.blocks import FAN_OUT, compress_ints, decompress_ints

PACKET = "struct<bucket: long, size: long, matrices: array<binary>>"
_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "size": pa.int64(), "matrices": pa.list_(pa.binary())}
)
_ROWS_AT_ONCE = 250_000


def to_packets(
    target: np.ndarray, num_targets: int, *matrices: np.ndarray
) -> pa.RecordBatch:
    """Serialize matrix rows into packets, bucketed by each row's ``target`` in ``range(num_targets)``."""
    return _build_packets(
        [target[:, None], *matrices], _initial_bucket_span(num_targets)
    )


def group_by_target(packets: DataFrame, num_targets: int) -> GroupedData:
    """Rebucket packets as needed and return one group per target."""
    span = _initial_bucket_span(num_targets)
    while span > 1:
        packets = _rebucket_packets(packets, span, span // FAN_OUT)
        span = span // FAN_OUT
    return packets.groupBy("bucket")


def from_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Deserialize packets, yielding the targets and matrices in batches with a bounded row count."""
    buffer, num_rows = [], 0
    for batch in batches:
        for size, compressed in zip(
            batch["size"].to_pylist(), batch["matrices"].to_pylist(), strict=True
        ):
            buffer.append(
                [
                    downcast_to_int32(decompress_ints(matrix)).reshape(-1, size).T
                    for matrix in compressed
                ]
            )
            if (num_rows := num_rows + size) >= _ROWS_AT_ONCE:
                yield list(map(np.vstack, zip(*buffer, strict=True)))
                buffer, num_rows = [], 0
    if buffer:
        yield list(map(np.vstack, zip(*buffer, strict=True)))


def downcast_to_int32(values: np.ndarray) -> np.ndarray:
    """Cast to int32 if all values fit; otherwise return the array unchanged."""
    downcast = values.astype(np.int32)
    return downcast if np.array_equal(downcast, values) else values


def _initial_bucket_span(num_targets: int) -> int:
    span = 1
    while span * FAN_OUT < num_targets:
        span *= FAN_OUT
    return span


def _build_packets(matrices: Sequence[np.ndarray], span: int) -> pa.RecordBatch:
    bucket_ids = matrices[0][:, 0].astype(np.int64) // span
    order = np.argsort(bucket_ids, kind="stable")
    packets = []
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(bucket_ids[order], prepend=-1)), len(order)]
    ):
        compressed = [compress_ints(matrix[order[start:end]].T) for matrix in matrices]
        packets.append(
            {
                "bucket": bucket_ids[order[start]],
                "size": end - start,
                "matrices": compressed,
            }
        )
    return pa.RecordBatch.from_pylist(packets, _SCHEMA)


def _rebucket_packets(packets: DataFrame, span: int, next_span: int) -> DataFrame:
    def split_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_packets(matrices, next_span) for matrices in from_packets(batches)
        )

    salted = packets.withColumn("lane", pmod(xxhash64("matrices"), lit(span)))
    return salted.groupBy("bucket", "lane").applyInArrow(split_packets, PACKET)
