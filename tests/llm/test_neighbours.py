"""Tests for nearest-neighbour search, using brute force as the reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallframe.llm.neighbours import CollisionIndex, NeighbourSearch
from tallframe.llm.queries import nearest_embeddings
from tests.llm.corpus import read_table_rows
from tests.support import assert_rows_equal, make_dataframe

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def exact_nearest(vectors, query_index):
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ vectors[query_index] / norms / norms[query_index]
    cosines[query_index] = -np.inf
    return np.argsort(-cosines, kind="stable")[:5], cosines


@pytest.mark.parametrize(("width", "clustering"), [(64, 0), (64, 4), (3, 0), (200, 1)])
def test_high_recall_with_few_verified_candidates(width, clustering):
    rng = np.random.default_rng(width)
    centres = rng.standard_normal((100, width))[rng.integers(0, 100, 5000)]
    vectors = clustering * centres + rng.standard_normal((5000, width))
    index = CollisionIndex(NeighbourSearch(), np.arange(5000), vectors)
    hits = [
        set(index.nearest(n, vectors[n])[0]) & set(exact_nearest(vectors, n)[0])
        for n in range(60)
    ]
    assert sum(map(len, hits)) >= 0.95 * 60 * 5
    assert index.verified < 0.1 * 60 * 5000


@pytest.mark.parametrize("shard_values", [400, 4_000_000])
def test_handles_edge_case_vectors_and_ties(spark, shard_values):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e300, 0.0]),
        (4, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        *[(5, [3.0, 4.0])] * 6,
        (5, [0.0, 1.0]),
        (6, [1.0]),
        (7, [-2.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = make_dataframe(spark, rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "0 AS score", "1 AS shard", "2 AS width"
    )
    actual = NeighbourSearch(shard_values=shard_values).search(
        vectors, vectors.filter("vec_id IN (1, 6) OR vec_id > 9")
    )
    expected = [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (1, 3, 5, 0.6),
        (1, 4, 4, -1.0),
        (6, 1, 7, -1.0),
    ]
    assert_rows_equal(actual, expected)


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    rng = np.random.default_rng(0)
    duplicate = rng.standard_normal(16).tolist()
    rows = [
        (n, rng.standard_normal(16).tolist() if n % 3 else duplicate)
        for n in range(600)
    ]
    vectors = make_dataframe(spark, rows, EMBEDDING_SCHEMA)
    actual = NeighbourSearch(shard_values=20_000).search(
        vectors, vectors.filter("vec_id = 6")
    )
    assert_rows_equal(
        actual, [(6, rank, n, 1.0) for rank, n in enumerate([0, 3, 9, 12, 15], 1)]
    )


def test_empty_tables_return_no_rows(spark):
    single_row = make_dataframe(spark, [(1, [1.0])], EMBEDDING_SCHEMA)
    empty = make_dataframe(spark, [], EMBEDDING_SCHEMA)
    for vectors, queries in (
        (empty, single_row),
        (single_row, empty),
        (single_row, single_row),
    ):
        assert NeighbourSearch().search(vectors, queries).collect() == []


def test_query_has_exact_scores_and_high_recall(spark, data_dir):
    rows = [row for row in read_table_rows(data_dir, "embeddings") if row["embedding"]]
    vectors = np.array([row["embedding"] for row in rows])
    index_by_id = {row["vec_id"]: index for index, row in enumerate(rows)}
    actual = nearest_embeddings(spark, data_dir).collect()
    hits = []
    for row in actual:
        nearest, cosines = exact_nearest(vectors, index_by_id[row.query_id])
        assert row.score == pytest.approx(cosines[index_by_id[row.vec_id]], abs=1e-14)
        hits.append(index_by_id[row.vec_id] in nearest)
    assert_rows_equal(
        [row[:2] for row in actual],
        [(n, k) for n in index_by_id if n % 50 == 0 for k in range(1, 6)],
    )
    assert np.mean(hits) >= 0.9
