"""Tests for sparse and tall matrices, similarities and statistics, using known results and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tallframe.linalg import similarity
from tallframe.linalg.cells import SparseMatrix
from tallframe.linalg.decompositions import (
    LeastSquares,
    PrincipalComponents,
    SingularVectors,
)
from tallframe.linalg.moments import compute_moments
from tallframe.stats.correlation import correlate_series, spearman_matrix
from tallframe.stats.goodness_of_fit import chi_square_test, chi_square_upper_tail
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    collect_columns,
    make_dataframe,
    override_limits,
    explain_plan,
)

ONE_TO_NINE = [[1, 2, 3], [4, 5, 6], [7, 8, 9]]


def make_dense_rows(spark, rows):
    return make_dataframe(spark, enumerate(rows), "row_id long, features array<double>")


def sparse(spark, rows) -> SparseMatrix:
    return SparseMatrix.from_vectors(make_dense_rows(spark, rows), "row_id", "features")


def nonzero_cells(spark, rows):
    return sparse(spark, rows).cells.where("cell_value != 0")


def dense(matrix: SparseMatrix) -> list[list[float]]:
    values = np.zeros(matrix.shape)
    for row, column, value in matrix.cells.collect():
        values[row, column] = value
    return values.tolist()


def test_reshape_uses_column_major_order(spark):
    matrix = sparse(spark, [[1, 2, 3], [3, 4, 5]])
    assert dense(matrix.reshaped((1, 6))) == [[1, 3, 2, 4, 3, 5]]
    assert dense(matrix.reshaped((3, 2))) == [[1, 4], [3, 3], [2, 5]]
    with pytest.raises(ValueError, match="cannot reshape"):
        matrix.reshaped((2, 2))


def test_matrix_slicing_reductions_and_updates(spark):
    matrix = sparse(spark, ONE_TO_NINE)
    assert dense(matrix.lower_triangle()) == np.tril(ONE_TO_NINE).tolist()
    assert dense(matrix.upper_triangle()) == np.triu(ONE_TO_NINE).tolist()
    assert dense(matrix.block((1, 2), (1, 1))) == [[5], [8]]
    assert (matrix.total(), matrix.trace()) == (45, 15)
    replaced = matrix.with_column(2, 5).with_block((1, 2), (1, 2), 5)
    assert dense(replaced) == [[1, 2, 5], [4, 5, 5], [7, 5, 5]]


def test_from_diagonal_builds_diagonal_matrix(spark):
    vector = spark.range(3).withColumn("value", F.col("id") + 1.0)
    assert (
        dense(SparseMatrix.from_diagonal(vector, "id", "value"))
        == np.diag([1, 2, 3]).tolist()
    )


def test_stacking_validates_shapes_and_avoids_shuffle(spark):
    top = SparseMatrix(sparse(spark, [[1, 2]]).cells.checkpoint())
    bottom = SparseMatrix(sparse(spark, [[3, 4], [5, 6]]).cells.checkpoint())
    stacked = top.above(bottom).transposed().left_of(bottom)
    assert dense(stacked) == [[1, 3, 5, 3, 4], [2, 4, 6, 5, 6]]
    assert "Exchange" not in explain_plan(stacked.cells)
    with pytest.raises(ValueError, match="side by side"):
        top.left_of(bottom)


def test_scalar_addition_applies_to_implicit_zeros_after_densifying(spark):
    matrix = sparse(spark, [[1, 2, 3], [4, 5, 6]]).upper_triangle()
    assert dense(matrix.map_values(lambda value: value * 2)) == [[2, 4, 6], [0, 10, 12]]
    shifted = matrix.densified().map_values(lambda value: (value + 1) * 2)
    assert dense(shifted) == [[4, 6, 8], [2, 12, 14]]
    assert_rows_equal(shifted.profile(), [(2, 3, 6, 14, 1, 2)])


def test_profile_maximum_accounts_for_implicit_zeros(spark):
    matrix = sparse(spark, [[-3, -1], [-1, -2]])
    assert_rows_equal(matrix.profile(), [(2, 2, 4, -1, 1, 0)])
    assert_rows_equal(matrix.lower_triangle().profile(), [(2, 2, 3, 0, None, None)])


def test_moments_are_numerically_stable_with_large_mean(spark, either_plan):
    x = np.random.default_rng(0).normal(size=(200, 4)) * [1, 5, 0, 0] + [
        1e9,
        -3,
        0.1,
        0,
    ]
    moments = compute_moments(make_dense_rows(spark, x).repartition(8), "features", 4)
    assert_allclose(moments.covariance[:2, :2], np.cov(x[:, :2].T), rtol=1e-6)
    assert_allclose(moments.gramian, x.T @ x)
    assert_allclose(moments.norm_l1, np.abs(x).sum(axis=0))
    assert moments.covariance[2, 2] == 0
    assert np.isnan([moments.correlation[0, 2], moments.cosine[0, 3]]).all()


def test_pca_and_svd_of_rank_two_matrix(spark):
    moments = compute_moments(
        make_dense_rows(spark, np.add.outer(range(3), range(1, 5))), "features", 4
    )
    assert_allclose(moments.covariance, np.ones((4, 4)))
    assert_allclose(PrincipalComponents.of(moments, 3).directions[0], [0.5] * 4)
    assert_allclose(
        SingularVectors.of(moments, 4).values ** 2, 85 + np.sqrt(7105) * np.r_[1, -1]
    )


def test_least_squares_returns_minimum_norm_solution_for_singular_system(spark):
    system = make_dense_rows(spark, ONE_TO_NINE).withColumn(
        "targets", F.array(F.lit(1.0))
    )
    solution = LeastSquares.solve(system, 3, 1)
    assert solution.rank == 2
    assert_allclose(
        [*solution.coefficients[:, 0], *solution.rmse], [-0.5, 0, 0.5, 0], atol=1e-12
    )


@pytest.fixture(scope="module")
def lopsided():
    """Return a skewed sparse matrix with a dense column, a dense row and two identical columns."""
    rng = np.random.default_rng(1)
    x = rng.integers(-3, 4, (40, 24)) * (rng.random((40, 24)) < 0.12)
    x[:, 0], x[0], x[:, 5] = rng.integers(1, 4, 40), 1, x[:, 4]
    return x.astype(float)


@pytest.fixture(params=[16, 64, 2_000_000])
def any_tiling(spark, request):
    """Set limits for each tiling: stripes and shared columns, shared columns only, a single tile."""
    with override_limits(
        spark, task_rows=request.param, broadcast_values=request.param
    ):
        yield


def test_exact_cosines_on_skewed_matrix(spark, lopsided, any_tiling):
    overlap = (lopsided != 0).T.astype(int) @ (lopsided != 0)
    gramian = lopsided.T @ lopsided
    cosines = brute_force.column_cosines(lopsided)
    pairs = zip(*np.nonzero(np.triu(overlap, 1)))
    expected = [(a, b, overlap[a, b], gramian[a, b], cosines[a, b]) for a, b in pairs]
    assert_rows_equal(
        similarity.column_cosines(nonzero_cells(spark, lopsided)), expected
    )


def test_nearest_columns_on_skewed_matrix(spark, lopsided, any_tiling):
    cosines = brute_force.column_cosines(lopsided).round(9)
    np.fill_diagonal(cosines, -np.inf)
    top_k = np.argsort(-cosines, kind="stable")[:, :3]
    actual = similarity.nearest_columns(nonzero_cells(spark, lopsided), 3)
    expected = [
        (column, rank + 1, neighbour)
        for (column, rank), neighbour in np.ndenumerate(top_k)
    ]
    assert_rows_equal(actual.select("col_a", "rank", "col_b"), expected)


@pytest.mark.parametrize(("threshold", "tolerance"), [(0.0, 1e-12), (0.5, 0.2)])
def test_estimated_cosines_are_within_tolerance_at_any_scale(
    spark, threshold, tolerance
):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(3000, 1)) + rng.normal(size=(3000, 4))) * [1e-6, 1, -1, 1e6]
    upper_indices = np.triu_indices(4, 1)
    with override_limits(spark, task_rows=500):
        estimated = similarity.estimated_column_cosines(
            nonzero_cells(spark, x), threshold
        )
        sparse_estimates = collect_columns(estimated, "col_a", "col_b").estimate
    norms = np.linalg.norm(x, axis=0)
    dense_estimates = similarity.estimated_dense_cosines(
        make_dense_rows(spark, x), norms, threshold
    )
    assert_allclose(
        sparse_estimates, brute_force.column_cosines(x)[upper_indices], atol=tolerance
    )
    assert_allclose(sparse_estimates, dense_estimates[upper_indices])


def test_spearman_uses_average_ranks_for_ties(spark, either_plan):
    x = np.random.default_rng(3).integers(0, [2, 5, 1000], (120, 3)).astype(float)
    expected = pd.DataFrame(x).rank().corr()
    assert_allclose(
        spearman_matrix(make_dense_rows(spark, x), "row_id", "features", 3), expected
    )


def test_series_correlation_is_null_for_constant_series(spark):
    df = spark.range(1, 5).selectExpr(
        "id", "1D * id AS x", "least(id + 4D, 6) AS y", "0.1D AS z"
    )
    assert_rows_equal(correlate_series(df, "id", "x", "y"), [(4, 0.6**0.5, 0.6**0.5)])
    assert_rows_equal(correlate_series(df, "id", "x", "z"), [(4, None, None)])


def test_goodness_of_fit_rescales_expected_counts(spark):
    counts = make_dataframe(
        spark, [(30, 1), (10, 1), (0, 2)], "observed long, expected long"
    )
    stats = (60.0, 2, np.exp(-30))
    assert_rows_equal(
        chi_square_test(counts), [(30, 10, *stats), (10, 10, *stats), (0, 20, *stats)]
    )


# Published 5% critical values of the chi-square distribution.
@pytest.mark.parametrize(
    ("degrees", "critical"),
    [(1, 3.841459), (2, 5.991465), (5, 11.070498), (100, 124.342113)],
)
def test_chi_square_tail_at_critical_values(degrees, critical):
    assert chi_square_upper_tail(critical, degrees) == pytest.approx(0.05, abs=1e-7)
