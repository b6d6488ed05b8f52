"""Tests for keyed vectors and row block aggregations in broadcast and distributed modes."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tallframe.linalg.blocks import RowBlocks
from tallframe.linalg.keyed import KeyedVectors
from tests.support import assert_rows_equal, make_dataframe, explain_plan

ROW_SCHEMA = "row_id long, columns array<long>, values array<double>, is_part boolean"


@pytest.fixture
def vectors(spark, either_plan):
    rows = [(2**40, [1.0, 5.0]), (-3, [4.0, 5.0]), (7, [9.0, 0.0])]
    return KeyedVectors.hold(
        make_dataframe(spark, rows, "id long, vector array<double>"), count=3, width=2
    )


def test_keyed_vector_operations_match_in_broadcast_and_distributed_modes(vectors):
    assert_array_equal(vectors.total(), [14, 10])
    assert_array_equal(vectors.argmax(), [7, -3])
    concatenated = vectors.beside(vectors.map(lambda values: -values[:, :1]))
    assert_array_equal(
        concatenated.take(np.array([7, 2**40])), [[9, 0, -9], [1, 5, -1]]
    )
    assert vectors.same_as(concatenated.map(lambda values: values[:, :2]))
    assert not vectors.same_as(vectors.map(np.negative))


def test_plan_size_estimates_stay_bounded_across_iterations(vectors):
    for _ in range(6):
        vectors = vectors.beside(vectors).map(lambda values: values[:, :2])
    assert "E+" not in explain_plan(vectors.to_frame(), "cost")


def test_aggregations_sum_across_split_rows_and_column_blocks(spark, vectors):
    rows = [
        (1, [7, -3], [1.0, 2.0], False),
        (2, [], [], False),
        *[(3, [2**40, 7], [1.0, 1.0], True)] * 4,
    ]

    def compute_dot_products(block, block_vectors):
        return block.sum_rows(block.values * block_vectors[block.places].T).T

    def compute_scaled_column_sums(block, block_vectors):
        return block.sum_columns(block.values)[:, None] * block_vectors

    with RowBlocks(make_dataframe(spark, rows, ROW_SCHEMA)) as blocks:
        assert (blocks.row_count, blocks.column_count) == (3, 3)
        row_maxima = blocks.reduce_rows(
            vectors, compute_dot_products, 2, lambda sums: sums.max(1, keepdims=True)
        )
        assert_rows_equal(row_maxima.to_frame(), [(1, [17]), (2, [0]), (3, [40])])
        column_sums = blocks.sum_columns(vectors, compute_scaled_column_sums, 2)
        assert_allclose(
            column_sums.take(np.array([-3, 7, 2**40])), [[8, 10], [45, 0], [4, 20]]
        )


@pytest.mark.parametrize("width", [1, 2])
def test_column_sums_are_appended_to_vectors_and_included_in_gramian(
    spark, vectors, width
):
    def compute_column_sums(block, block_vectors):
        return np.tile(block.sum_columns(block.values)[:, None], width)

    rows = [(n, [-3, 7, 2**40], [1.0, n, 0.5], False) for n in range(10)]
    with RowBlocks(make_dataframe(spark, rows, ROW_SCHEMA)) as blocks:
        actual = blocks.sum_columns(vectors, compute_column_sums, width, after=vectors)
    expected = np.column_stack(
        [[4, 9, 1], [5, 0, 5], *[[10, 45, 5]] * width, np.ones(3)]
    )
    assert_array_equal(actual.take(np.array([-3, 7, 2**40])), expected[:, :-1])
    assert_array_equal(actual.gramian(), expected.T @ expected)


def test_aggregation_is_unchanged_after_cache_eviction(spark, vectors):
    def compute_column_sums(block, block_vectors):
        return block.sum_columns(block.values)[:, None]

    rows = [(n, [-3, 7, 2**40], [1.0, n, 0.5], False) for n in range(10)]
    with RowBlocks(make_dataframe(spark, rows, ROW_SCHEMA)) as blocks:
        expected = blocks.sum_columns(vectors, compute_column_sums, 1)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        assert blocks.sum_columns(vectors, compute_column_sums, 1).same_as(expected)
