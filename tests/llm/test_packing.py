"""Tests for sequence packing using the reference tokenizer, an exhaustive search and a round trip."""

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm.packing import (
    assemble_sequences,
    pack_best_fit_decreasing,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
    reduce_by_dominance,
)
from reelrank.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents

CAPACITY = 30
LENGTHS_STRATEGY = st.lists(st.integers(1, CAPACITY) | st.integers(7, 16), max_size=10)
FRAGMENTS = [*" \n\t\xa0\u2003\u3000\x85\x1f'.é😀日", "  ", "the", "'s", "42"]


@cache
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@cache
def encoder():
    return Encoder(read_tokenizer())


def token_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*FRAGMENTS, " ", "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_distinct_word_encoding_matches_full_text_tokenization(texts):
    ids, counts = encoder().encode(pa.array(["sliced off", *texts], pa.string())[1:])
    assert [
        tokens.tolist() for tokens in np.split(ids, np.cumsum(counts)[:-1])
    ] == list(map(token_ids, texts))


def compute_min_sequence_count(lengths, free_space=()):
    if not lengths:
        return len(free_space)
    first, rest = lengths[0], lengths[1:]
    choices = {
        tuple(sorted((*free_space[:n], free - first, *free_space[n + 1 :])))
        for n, free in enumerate((*free_space, CAPACITY))
    }
    return min(
        compute_min_sequence_count(rest, choice) for choice in choices if choice[0] >= 0
    )


def expand_packing(packing):
    return [
        [length for length, count in pattern for _ in range(count)]
        for pattern in packing.elements()
    ]


@settings(deadline=None, max_examples=400)
@given(LENGTHS_STRATEGY)
def test_dominance_reduction_preserves_optimality(lengths):
    fixed, remaining = reduce_by_dominance(Counter(lengths), CAPACITY)
    assert sum(map(Counter, expand_packing(fixed)), remaining) == Counter(lengths)
    assert all(sum(sequence) <= CAPACITY for sequence in expand_packing(fixed))
    optimum = compute_min_sequence_count(sorted(lengths, reverse=True))
    assert (
        fixed.total()
        + compute_min_sequence_count(sorted(remaining.elements(), reverse=True))
        == optimum
    )


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed, remaining = reduce_by_dominance(
        {99: 10**9, 70: 2, 30: 2, 60: 1, 20: 1, 15: 1, 16: 1}, 100
    )
    assert fixed == {
        ((99, 1),): 10**9,
        ((70, 1), (30, 1)): 2,
        ((60, 1), (20, 1), (16, 1)): 1,
        ((15, 1),): 1,
    }
    assert not remaining


@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_chunk_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in loads if load + length <= CAPACITY]:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + length)
    packed = expand_packing(pack_best_fit_decreasing(Counter(lengths), CAPACITY))
    assert sorted(map(sum, packed)) == sorted(loads)
    assert sum(map(Counter, packed), Counter()) == Counter(lengths)


def test_documents_round_trip_through_packed_sequences(spark, any_size):
    generator, capacity = TextGenerator(13), 64
    texts = (
        [generator.text(generator.randrange(60)) for _ in range(300)]
        + EDGE_CASE_TEXTS
        + [generator.text(20_000)]
    )
    texts += [" a" * count for count in (62, 63, 64, 127, 128)]
    assigned_df = assign_chunks_to_sequences(
        tokenize_and_chunk(documents(spark, texts), capacity=capacity), capacity
    )
    sequence_rows = assemble_sequences(assigned_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }

    tokens_by_doc = defaultdict(list)
    for chunk in sorted(assigned_df.drop("ids").collect()):
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        assert chunk.length == capacity or chunk.piece == 0
        tokens_by_doc[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    assert tokens_by_doc == {
        doc_id: [*token_ids(text), 0] for doc_id, text in enumerate(texts)
    }

    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert (sum(map(len, sequences.values())), max(map(len, sequences.values()))) == (
        total_tokens,
        capacity,
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.01 * total_tokens / capacity


def test_handles_null_ids_duplicate_rows_and_empty_table(spark):
    chunks = assign_chunks_to_sequences(
        tokenize_and_chunk(documents(spark, [(None, None), (1, "a"), (1, "a")]))
    ).collect()
    assert Counter((row.doc_id, row.length, row.sequence_id) for row in chunks) == {
        (None, 1, 0): 1,
        (1, 2, 0): 2,
    }
    assert sorted(row.offset for row in chunks) == [0, 2, 4]
    assert (
        assign_chunks_to_sequences(tokenize_and_chunk(documents(spark, []))).collect()
        == []
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 to 2 tokens"):
        assign_chunks_to_sequences(
            tokenize_and_chunk(documents(spark, ["a b c"])), capacity=2
        )
