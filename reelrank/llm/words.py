"""Vectorised tokenisation and 64-bit hashing of words and n-grams in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Byte translation tables for text normalisation. Any byte mapped to a space is a word delimiter.
CASE_SENSITIVE_BYTE_MAP = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE_BYTE_MAP = CASE_SENSITIVE_BYTE_MAP.lower()

_SLICE_BYTES = 1 << 20
_LONG_WORD_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes of text to bound task memory."""
    for batch in batches:
        texts = pc.struct_field(batch.to_struct_array(), column.split("."))
        lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
        slice_starts = np.flatnonzero(
            np.diff(segment_offsets(lengths) // size, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths."""
    return np.cumsum(lengths) - lengths


def segment_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given the segment lengths."""
    segment_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - segment_offsets(lengths)[segment_idx],
    )


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any range. No two ranges may share a start or an end."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the text boundary offsets. Null texts are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        memoryview(texts.buffers()[2])[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def tokenize_texts(
    texts: pa.Array, byte_map: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised bytes, each word's start and end offsets, and the word count per text.

    Every word in the returned bytes is followed by a space.
    """
    data, offsets = text_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )
    data = bytes(data).translate(byte_map) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return data, starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_words(texts: pa.Array, byte_map: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes and the word count per text."""
    data, starts, ends, counts = tokenize_texts(texts, byte_map)
    sizes = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = splitmix64(
        sizes.astype(np.uint64) * _HASH_MULTIPLIER
        ^ uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    )
    pending_idx = np.arange(len(sizes))
    for offset in range(8, _LONG_WORD_BYTES, 8):
        pending_idx = pending_idx[sizes[pending_idx] > offset]
        chunk = (
            uint64_view[starts[pending_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[pending_idx] - offset, 8)]
        )
        hashes[pending_idx] = splitmix64(hashes[pending_idx] ^ chunk)
    for word_idx in pending_idx[sizes[pending_idx] > _LONG_WORD_BYTES]:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : ends[word_idx]]
        )
    return hashes, counts


def hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sliding window of ``ngram_size`` consecutive words."""
    count = max(len(words) - ngram_size + 1, 0)
    hashes = np.full(count, ngram_size, np.uint64)
    for shift in range(ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes += words[shift : shift + count]
    return splitmix64(hashes)
