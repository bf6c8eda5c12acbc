"""Tests for sequence packing: reduction preserves optimality and each token is packed once."""

import functools
import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.errors import InputError
from meterline.llm import jobs
from meterline.llm.bin_packing import (
    BinPattern,
    best_fit_decreasing,
    reduce_by_dominance,
    solve_bin_packing,
)
from meterline.llm.packing import pack_pieces, build_packed_sequences
from meterline.session import configured
from tests.llm.corpus import (
    MULTI_PARTITION_SETTINGS,
    make_edge_case_rows,
    table,
    token_ids,
    to_sorted_tuples,
    with_clashing_columns,
)

PIECE_SCHEMA = "doc_id long, piece int, length long"


def expand_bin_patterns(patterns):
    return [
        [length for length, count in contents for _ in range(count)]
        for contents, num_bins in patterns
        for _ in range(num_bins)
    ]


def min_bin_count(lengths, capacity):
    @functools.cache
    def place_item(item_idx, loads):
        if item_idx == len(lengths):
            return len(loads)
        candidates = [(*loads, lengths[item_idx])] + [
            (*loads[:bin_idx], load + lengths[item_idx], *loads[bin_idx + 1 :])
            for bin_idx, load in enumerate(loads)
            if load + lengths[item_idx] <= capacity
        ]
        return min(
            place_item(item_idx + 1, tuple(sorted(candidate)))
            for candidate in candidates
        )

    return place_item(0, ())


def expected_chunks(rows, capacity):
    for doc_id, text, *_ in rows:
        ids = np.array([*token_ids(text), 0], "<u4")
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for piece, (start, end) in enumerate(itertools.pairwise(boundaries)):
            yield doc_id, piece, start, end - start, zlib.crc32(
                ids[start:end].tobytes()
            )


def assert_contiguous_packing(placements, capacity):
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        *starts, end = itertools.accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.integers(1, 30), max_size=9) | st.lists(st.integers(6, 16), max_size=10)
)
def test_reduction_preserves_optimal_bin_count(lengths):
    fixed_patterns, remaining_counts = reduce_by_dominance(Counter(lengths), 30)
    remainder = tuple(Counter(remaining_counts).elements())
    bins = expand_bin_patterns(fixed_patterns)
    assert sorted([*itertools.chain(*bins), *remainder]) == sorted(lengths)
    assert all(sum(items) <= 30 for items in bins)
    assert len(bins) + min_bin_count(remainder, 30) == min_bin_count(tuple(lengths), 30)


def test_reduction_fixes_single_items_pairs_and_triples():
    fixed_patterns, remaining_counts = reduce_by_dominance(
        Counter([95, 70, 30, 45, 28, 26, 25]), 100
    )
    assert (
        expand_bin_patterns(fixed_patterns) == [[95], [70, 30], [45, 28, 26], [25]]
        and not remaining_counts
    )


def test_reduction_is_noop_without_provable_dominance():
    counts = {40: 2, 25: 4, 7: 9}
    assert reduce_by_dominance(counts, 100) == ([], counts)


@given(st.lists(st.integers(1, 30), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 30), default=None)
        if best_load is not None:
            loads.remove(best_load)
        loads.append((best_load or 0) + length)
    assert sorted(
        map(sum, expand_bin_patterns(best_fit_decreasing(Counter(lengths), 30)))
    ) == sorted(loads)


def test_solver_represents_trillions_of_items_with_few_patterns():
    assert solve_bin_packing({6: 10**12, 4: 10**12, 3: 3 * 10**12}, 10) == [
        BinPattern(((6, 1), (4, 1)), 10**12),
        BinPattern(((3, 3),), 10**12),
    ]


def test_chunks_and_packs_edge_case_rows(spark):
    placements = jobs.build_packing_manifest(
        with_clashing_columns(table(spark, make_edge_case_rows()))
    ).collect()
    assert to_sorted_tuples(row[:5] for row in placements) == to_sorted_tuples(
        expected_chunks(make_edge_case_rows(), 2048)
    )
    assert_contiguous_packing(placements, 2048)


def test_packed_sequences_preserve_token_ids(spark):
    rows = [
        (num_words, " a" * num_words, None) for num_words in (0, 1, 6, 7, 8, 15, 16)
    ] + make_edge_case_rows()[:9]
    actual = []
    for sequence in build_packed_sequences(table(spark, rows), capacity=8).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sum(piece.length for piece in sequence.pieces) <= 8
        for offset, length, doc_id, piece, start in sequence.pieces:
            actual.append(
                (
                    doc_id,
                    piece,
                    start,
                    length,
                    zlib.crc32(ids[offset : offset + length]),
                )
            )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected_chunks(rows, 8))


def test_packing_duplicate_pieces_is_independent_of_partitioning(spark):
    rows = [(7, 0, 30)] * 1000 + [(n, 0, n * n % 97 + 1) for n in range(2000)]
    baseline = pack_pieces(table(spark, rows, PIECE_SCHEMA), 100).collect()
    with configured(spark, MULTI_PARTITION_SETTINGS):
        repartitioned = pack_pieces(
            table(spark, rows[::-1], PIECE_SCHEMA).repartition(7), 100
        ).collect()
    assert to_sorted_tuples(repartitioned) == to_sorted_tuples(baseline)
    assert to_sorted_tuples(row[:3] for row in baseline) == to_sorted_tuples(rows)
    assert_contiguous_packing(baseline, 100)


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    pieces_df = table(
        spark, [(1, 0, 5, "r", "o")], f"{PIECE_SCHEMA}, rank string, offset string"
    )
    assert to_sorted_tuples(pack_pieces(pieces_df)) == [(1, 0, 5, "r", 0, 0)]


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(InputError, match="no length from 1 to 100"):
        pack_pieces(table(spark, [(1, 0, length)], PIECE_SCHEMA), 100)


def test_handles_empty_table(spark):
    assert jobs.build_packing_manifest(table(spark, [])).isEmpty()


def test_job_sequence_count_is_near_lower_bound(spark, medium):
    placements = jobs.best_fit_packing(spark, medium).collect()
    docs = jobs.read_documents(spark, medium).collect()
    assert to_sorted_tuples(row[:5] for row in placements) == to_sorted_tuples(
        expected_chunks(docs, 2048)
    )
    assert assert_contiguous_packing(placements, 2048) <= 1.01 * math.ceil(
        sum(p.length for p in placements) / 2048
    )


def test_sequences_of_long_and_short_pieces_are_evenly_interleaved(spark):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate([12] * 300 + [3] * 400)]
    placements = pack_pieces(
        table(spark, rows, "doc_id long, piece int, length long"), 12
    ).collect()
    assert {row.sequence_id for row in placements} == set(range(400))
    short_piece_sequence_ids = {
        row.sequence_id for row in placements if row.length == 3
    }
    for start in range(360):
        assert (
            8
            <= len(short_piece_sequence_ids.intersection(range(start, start + 40)))
            <= 12
        )
