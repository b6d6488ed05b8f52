"""Tests that sequence packing produces valid sequences and a near-optimal plan."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallframe.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tallframe.llm.patterns import (
    best_fit_decreasing,
    find_max_price_patterns,
    solve_lp_relaxation,
    plan_sequences,
)
from tallframe.llm.queries import packed_sequences
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_table_rows
from tests.support import assert_rows_equal, make_dataframe


def validate_and_count_sequences(pieces, capacity):
    """Assert that sequence IDs and offsets are contiguous with no overflow; return the count."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


def expected_pieces(tokenizer, doc_id, text, capacity):
    ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )
    stops = range(len(ids), 0, -capacity)[::-1]
    for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
        yield doc_id, piece, start, stop - start, ids[start:stop].tobytes()


@settings(max_examples=25, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 10) | st.integers(1, 10**12)))
def test_plan_packs_every_piece_exactly_once(histogram):
    plan = plan_sequences(histogram, 20)
    packed_counts = Counter()
    for pattern, n_sequences in plan.items():
        assert sum(length * n_pieces for length, n_pieces in pattern) <= 20
        packed_counts.update(
            {length: n_pieces * n_sequences for length, n_pieces in pattern}
        )
    assert packed_counts == histogram


def test_linear_program_finds_optimum_missed_by_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(best_fit_decreasing({}, histogram, 100).values()) == 1100
    assert sum(solve_lp_relaxation(histogram, 100).values()) == pytest.approx(
        900, rel=1e-3
    )
    assert sum(plan_sequences(histogram, 100).values()) == 900


def test_hard_to_pack_lengths_are_within_one_percent_of_lower_bound():
    lengths = np.random.default_rng(0).integers(200, 500, 100_000)
    plan = plan_sequences(Counter(lengths.tolist()), 1024)
    assert sum(plan.values()) < 1.01 * lengths.sum() / 1024


def test_pricing_matches_exhaustive_search():
    lengths = [3, 5, 7, 8]
    prices = np.random.default_rng(1).random(21) - 0.1
    feasible = [
        c
        for n in range(7)
        for c in combinations_with_replacement(lengths, n)
        if sum(c) <= 20
    ]
    for length, pattern in zip(
        lengths, find_max_price_patterns(np.array(lengths), prices)
    ):
        max_price = max(
            prices[list(combo)].sum() for combo in feasible if length in combo
        )
        assert sum(
            prices[size] * n_pieces for size, n_pieces in pattern
        ) == pytest.approx(max_price)


def test_splits_packs_and_assembles_edge_case_rows(
    spark, codec, tokenizer, either_plan
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, random_text(1, 400)),
        *[(51, "the same")] * 40,
    ]
    rows += [(60 + n_words, " a" * n_words) for n_words in (14, 15, 16, 31)]
    encoded = documents(spark, rows).withColumn("ids", codec.encode("text"))
    packed = pack_pieces(
        split_into_pieces(encoded, 16, 2).selectExpr("*", "7 AS slot", "8 AS offset"),
        16,
    )
    pieces = packed.collect()
    expected = [
        (*piece, 7) for row in rows for piece in expected_pieces(tokenizer, *row, 16)
    ]
    assert_rows_equal([piece[:6] for piece in pieces], expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert len(sequences) == validate_and_count_sequences(pieces, 16)
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long"
    assert pack_pieces(make_dataframe(spark, [], schema), 16).collect() == []
    for length in (None, 17):
        with pytest.raises(ValueError, match="between 1 and 16"):
            pack_pieces(make_dataframe(spark, [(1, 0, length)], schema), 16)


def test_query_packs_all_documents_near_optimally(spark, data_dir, tokenizer):
    pieces = packed_sequences(spark, data_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for row in read_table_rows(data_dir, "documents")
        for piece in expected_pieces(tokenizer, row["doc_id"], row["text"], 1024)
    ]
    assert_rows_equal([piece[:5] for piece in pieces], expected)
    lower_bound = math.ceil(sum(piece.length for piece in pieces) / 1024)
    assert validate_and_count_sequences(pieces, 1024) <= 1.005 * lower_bound + 1
