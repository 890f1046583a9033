"""Test packing plans against exhaustive search, and round-trip packed pieces to each document's token IDs."""

from __future__ import annotations

import functools
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm.bin_patterns import (
    BinPattern,
    best_fit_decreasing,
    reduce_by_dominance,
)
from basketlens.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    tokenize_pieces,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text, table

CAPACITY = 30


def histogram(sizes, capacity=CAPACITY):
    return np.bincount(np.array(sizes, int), minlength=capacity + 1)


def expand_bin_patterns(patterns):
    return [
        [size for size, n in contents for _ in range(n)]
        for contents, n_bins in patterns
        for _ in range(n_bins)
    ]


@functools.cache
def fewest_bins(sizes, rooms=()):
    if not sizes:
        return len(rooms)
    placements = [
        (*rooms[:i], free - sizes[0], *rooms[i + 1 :])
        for i, free in enumerate(rooms)
        if free >= sizes[0]
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(p)))
        for p in [*placements, (*rooms, CAPACITY - sizes[0])]
    )


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 9).flatmap(
        lambda min_size: st.lists(
            st.integers(min_size, 20) | st.just(CAPACITY), max_size=9
        )
    )
)
def test_dominance_reduction_preserves_optimality(sizes):
    fixed, remaining_counts = reduce_by_dominance(histogram(sizes))
    bins = expand_bin_patterns(fixed)
    unpacked = np.repeat(np.arange(len(remaining_counts)), remaining_counts).tolist()
    assert sorted([*sum(bins, []), *unpacked]) == sorted(sizes)
    assert all(sum(contents) <= CAPACITY for contents in bins)
    assert len(bins) + fewest_bins(tuple(unpacked[::-1])) == fewest_bins(
        tuple(sorted(sizes, reverse=True))
    )


def test_dominance_reduction_fixes_singles_pairs_and_triples():
    def get_fixed_bins(sizes):
        return expand_bin_patterns(reduce_by_dominance(histogram(sizes, 100))[0])

    assert get_fixed_bins([99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3])[
        :2
    ] == [[99], [94, 6]]
    assert get_fixed_bins([60, 35, 15, 16, 17])[0] == [60, 35]
    assert get_fixed_bins([45, 30, 24, 22, 21])[0] == [45, 30, 24]
    assert get_fixed_bins([10, 11, 12, 13, 14]) == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_bulk_best_fit_matches_per_item_reference(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = expand_bin_patterns(best_fit_decreasing(histogram(sizes)))
    assert sorted(map(sum, bins)) == sorted(loads)
    assert sorted(sum(bins, [])) == sorted(sizes)


def test_plan_size_is_bounded_for_billions_of_pieces():
    counts = np.random.default_rng(1).integers(0, 10**8, 2049) * (np.arange(2049) > 0)
    fixed, remaining_counts = reduce_by_dominance(counts)
    patterns: list[BinPattern] = [*fixed, *best_fit_decreasing(remaining_counts)]
    assert len(patterns) < 4 * 2048
    assert sum(
        size * n * p.n_bins for p in patterns for size, n in p.contents
    ) == counts @ np.arange(2049)


def test_sequences_round_trip_to_document_tokens(spark, draw, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(draw, 40_000),
        *(generate_text(draw, draw.randint(1, 60)) for _ in range(300)),
    ]
    texts += [" the" * 63, " the" * 64, " the" * 127]
    packed = pack_documents(make_documents(spark, texts), capacity=64)
    pieces = packed.collect()
    sequences = assemble_sequences(packed).collect()

    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == sequence.n_tokens <= 64
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.piece] = token_ids[
                piece.offset : piece.offset + piece.length
            ]
    for doc_id, text in enumerate(texts):
        doc_pieces = [
            pieces_by_doc[doc_id][n] for n in range(len(pieces_by_doc[doc_id]))
        ]
        assert [token for piece in doc_pieces for token in piece] == [
            *plain_ids(text),
            0,
        ]
        assert doc_pieces[0] and all(len(piece) == 64 for piece in doc_pieces[1:])
    assert all(
        p.start == max(0, len(pieces_by_doc[p.doc_id][0]) + 64 * (p.piece - 1))
        for p in pieces
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert len(sequences) <= sum(p.length for p in pieces) / 64 + 8


def test_packs_documents_with_null_and_duplicate_ids(spark):
    packed = pack_documents(
        table(spark, [(None, "one two"), (1, "three"), (1, "three")])
    ).collect()
    assert Counter((p.doc_id, p.length, p.sequence_id) for p in packed) == {
        (None, 3, 0): 1,
        (1, 2, 0): 2,
    }
    assert sorted(p.offset for p in packed) == [0, 3, 5]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents(spark, [])).collect() == []


def test_rejects_oversized_pieces(spark):
    with pytest.raises(ValueError, match="1 to 2 tokens"):
        pack_pieces(tokenize_pieces(make_documents(spark, ["a b c d"])), capacity=2)
