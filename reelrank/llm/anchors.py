"""Find candidate query matches in a text using exact lookups of n-grams and clusters of nearby query words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from reelrank.llm.words import segment_positions, segment_offsets, hash_ngrams

_PREFILTER_MASK = np.uint64((1 << 22) - 1)
_MAX_HITS_PER_BATCH = 1 << 22


class Anchors(NamedTuple):
    """Candidate criteria for a ``width``-word window: an n-gram from ``runs``, or at least ``hits`` matches of ``words``.

    Each entry in ``runs`` is an ``(n, word list)`` pair representing all n-grams of that list.
    """

    width: int
    runs: list[tuple[int, list[int]]]
    words: list[int]
    hits: int


class _HashLookup:
    """Inverted index from each hash to the IDs of the queries that contain it."""

    def __init__(self, entries: list[tuple[int, np.ndarray]]):
        hashes = np.concatenate([query_hashes for _, query_hashes in entries])
        query_ids = np.concatenate(
            [np.full(len(query_hashes), query_id) for query_id, query_hashes in entries]
        )
        order = np.argsort(hashes)
        self.hashes, self.firsts, self.counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self.queries = query_ids[order]
        self.sieve = np.zeros(int(_PREFILTER_MASK) + 1, bool)
        self.sieve[hashes & _PREFILTER_MASK] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of query IDs and positions in ``hashes``."""
        positions = np.flatnonzero(self.sieve[hashes & _PREFILTER_MASK])
        entry_idx = np.minimum(
            np.searchsorted(self.hashes, hashes[positions]), len(self.hashes) - 1
        )
        hit_idx, offsets = segment_positions(
            self.counts[entry_idx] * (self.hashes[entry_idx] == hashes[positions])
        )
        return (
            self.queries[self.firsts[entry_idx[hit_idx]] + offsets],
            positions[hit_idx],
        )


class AnchorIndex:
    """Hash index over the anchors of all queries."""

    def __init__(self, anchors: Sequence[Anchors]):
        self.widths, self.hits = np.array(
            [(anchor.width, anchor.hits) for anchor in anchors]
        ).T
        words, ngrams = [], defaultdict(list)
        for query_id, anchor in enumerate(anchors):
            words.append((query_id, np.unique(np.array(anchor.words, np.uint64))))
            for n, sequence in anchor.runs:
                ngrams[n].append(
                    (query_id, np.unique(hash_ngrams(np.array(sequence, np.uint64), n)))
                )
        self.words = _HashLookup(words)
        self.runs = {n: _HashLookup(entries) for n, entries in ngrams.items()}

    def stretches(self, words: np.ndarray, lengths: np.ndarray) -> Iterator[list[int]]:
        """Yield inclusive ``[text index, query ID, first, last]`` ranges covering all candidate window starts."""
        query_ids, positions = self._anchored(words)
        text_idx = np.searchsorted(np.cumsum(lengths), positions, "right")
        positions = positions - segment_offsets(lengths)[text_idx]
        widths = self.widths[query_ids]
        first = np.maximum(positions - widths + 1, 0)
        last = np.minimum(positions, np.maximum(lengths[text_idx] - widths, 0))
        is_start = (
            (np.diff(query_ids, prepend=-1) != 0)
            | (np.diff(text_idx, prepend=-1) != 0)
            | (first > np.roll(last, 1) + 1)
        )
        yield from np.column_stack(
            [
                text_idx[is_start],
                query_ids[is_start],
                first[is_start],
                last[np.roll(is_start, -1)],
            ]
        ).tolist()

    def _anchored(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query ID and start position of each matching n-gram or word cluster, sorted in that order."""
        max_width = self.widths.max()
        stride = len(words) + max_width
        matches = [np.empty(0, np.int64)]
        # One word can match every query, so use smaller batches when many queries share a word.
        batch_size = max(_MAX_HITS_PER_BATCH // self.words.counts.max(), max_width)
        for start in range(0, len(words), batch_size):
            batch = words[start : start + batch_size + max_width]
            for n, lookup in self.runs.items():
                query_ids, positions = lookup.find(hash_ngrams(batch, n))
                matches.append(query_ids * stride + start + positions)
            query_ids, positions = self.words.find(batch)
            hits = np.sort(query_ids * stride + start + positions)
            last_hit_idx = np.arange(len(hits)) + self.hits[hits // stride] - 1
            spans = hits.take(last_hit_idx, mode="clip") - hits
            matches.append(
                hits[(last_hit_idx < len(hits)) & (spans < self.widths[hits // stride])]
            )
        return np.divmod(np.unique(np.concatenate(matches)), stride)
