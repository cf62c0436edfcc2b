"""Arrow batch helpers that the catalogue jobs run on executors.

This module imports nothing from the package and is pickled by value with each task, so executors do not
need the package installed.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COPY_BUFFER_BYTES = 8 << 20


def _open_source(uri: str) -> pa.NativeFile:
    if uri.startswith("file:"):
        return pa.OSFile(uri.removeprefix("file:"))
    filesystem, path = arrow_fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return filesystem.open_input_file(path)


def copy_into_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy ``length`` bytes from position ``start`` in each ``source`` to ``offset + start`` in ``target``.

    The target is created even if the range is empty. ``records`` is counted for ``is_plain`` ranges, otherwise 0.
    """
    for batch in batches:
        record_counts = [
            _copy_range(byte_range) * bool(byte_range["is_plain"])
            for byte_range in batch.to_pylist()
        ]
        yield pa.record_batch(
            {"bucket": batch["bucket"], "records": pa.array(record_counts, pa.int64())}
        )


def _copy_range(byte_range: dict) -> int:
    """Copy one byte range and return the number of blank lines that end within it."""
    blank_lines = 0
    end = byte_range["start"] + byte_range["length"]
    # Open without truncating, since other tasks are writing the rest of the file.
    with os.fdopen(
        os.open(byte_range["target"], os.O_WRONLY | os.O_CREAT, 0o666), "wb"
    ) as target:
        if byte_range["length"]:
            target.seek(byte_range["offset"] + byte_range["start"])
            with _open_source(byte_range["source"]) as source:
                previous_byte = (
                    source.read_at(1, byte_range["start"] - 1)
                    if byte_range["start"]
                    else b""
                )
                for start in range(byte_range["start"], end, _COPY_BUFFER_BYTES):
                    data = source.read_at(min(_COPY_BUFFER_BYTES, end - start), start)
                    target.write(data)
                    blank_lines += data.count(b"\n\n") + (
                        previous_byte + data[:1] == b"\n\n"
                    )
                    previous_byte = data[-1:]
            target.flush()
            os.fsync(target.fileno())
    return blank_lines


def link_to_roots(edges: pa.Table) -> pa.Table:
    """Find the connected components of the edges incident to one partition (``home``).

    Returns one edge per node, pointing towards its component's ``root``. Each input endpoint, ``left`` and
    ``right``, has ``_priority`` and ``_home`` columns. The partition has converged (``settled``) if every
    cross-partition edge already ends at the root.
    """
    endpoints = (
        pa.chunked_array(edges["left"].chunks + edges["right"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    codes = endpoints.indices.to_numpy()
    priority, partition = np.empty((2, len(endpoints.dictionary)), np.int64)
    priority[codes] = np.concatenate([edges["left_priority"], edges["right_priority"]])
    partition[codes] = np.concatenate([edges["left_home"], edges["right_home"]])
    sort_keys = pa.table({"priority": priority, "node": endpoints.dictionary})
    priority_order = pc.sort_indices(
        sort_keys, [("priority", "ascending"), ("node", "ascending")]
    ).to_numpy()
    nodes = endpoints.dictionary.take(priority_order)
    partition = partition[priority_order]
    left, right = np.split(np.argsort(priority_order)[codes], 2)

    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while not np.array_equal(root, root[root]):
            root = root[root]

    _, first_in_group, group_ids = np.unique(
        partition * len(nodes) + root, return_index=True, return_inverse=True
    )
    local_root = first_in_group[group_ids]
    converged = (
        (partition[left] == partition[right]) | (np.minimum(left, right) == root[left])
    ).all()
    return pa.table(
        {
            "left": nodes,
            "right": nodes.take(
                np.where(local_root == np.arange(len(nodes)), root, local_root)
            ),
            "root": nodes.take(root),
            "at_home": partition == edges["home"][0].as_py(),
            "settled": np.full(len(nodes), converged),
        }
    )
