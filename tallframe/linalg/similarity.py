"""Cosine similarity between the columns of a matrix: exact, top-k, or estimated from a sample.

Sparse matrices use COO format, with one ``(row_idx, col_idx, cell_value)`` row per non-zero cell.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallframe.functions import draws
from tallframe.functions.scalars import constant_array
from tallframe.linalg.moments import compute_moments
from tallframe.linalg.products import ColumnTotals, column_products
from tallframe.storage import materialize

# The standard deviation of a sampled cosine is at most threshold / _SAMPLING_PRECISION.
_SAMPLING_PRECISION = 8


def column_cosines(cells: DataFrame) -> DataFrame:
    """Compute exact ``n_common``, ``dot`` and ``cosine`` for co-occurring ``col_a < col_b``."""
    totals = ColumnTotals(cells)
    pairs = column_products(totals.cells)
    with_norms = totals.with_norm(
        totals.with_norm(pairs, "col_a", "norm_a"), "col_b", "norm_b"
    )
    cosine = F.try_divide("dot", F.col("norm_a") * F.col("norm_b"))
    return with_norms.select(*pairs.columns, cosine.alias("cosine"))


def nearest_columns(cells: DataFrame, count: int) -> DataFrame:
    """Return each column's ``count`` nearest neighbours by cosine similarity.

    ``rank`` is 1-based, and ties are broken by lowest id.
    """
    totals = ColumnTotals(cells)
    pairs = column_products(_normalize_columns(totals.cells), count, totals)
    return pairs.withColumnRenamed("dot", "cosine")


def estimated_column_cosines(
    cells: DataFrame, threshold: float, seed: int = 0
) -> DataFrame:
    """Compute an unbiased ``estimate`` of each cosine similarity by sampling.

    The sampling rate decreases as the matrix grows. Cells that are small relative to their
    column's norm are randomly dropped or scaled up to a common magnitude, a scale-free form of
    DIMSUM sampling (Zadeh and Carlsson, 2013). ``threshold`` is the lowest similarity that must be
    distinguishable from sampling noise. It does not filter the output, and 0 gives exact cosines.
    """
    rand = draws.uniform(seed, "row_idx", "col_idx")
    sampled_value = _sparsify_value(F.col("cell_value"), F.col("norm"), threshold, rand)
    max_expected_size = F.try_divide(
        F.sqrt("column_size") * _SAMPLING_PRECISION, F.lit(threshold)
    )
    sample = (
        ColumnTotals(cells)
        .cells.withColumn("cell_value", sampled_value)
        .withColumn("column_size", F.least("column_size", max_expected_size))
        .filter(F.col("cell_value") != 0)
    )
    estimates = column_products(materialize(_normalize_columns(sample)))
    return estimates.select("col_a", "col_b", F.col("dot").alias("estimate"))


def estimated_dense_cosines(
    df: DataFrame, norms: np.ndarray, threshold: float, seed: int = 0
) -> np.ndarray:
    """Estimate cosines for a narrow ``(row_id, features)`` matrix with known column ``norms``.

    This is the dense equivalent of :func:`estimated_column_cosines`.
    """
    column_norms = constant_array(norms.tolist())

    def sparsify(value: Column, col_idx: Column) -> Column:
        rand = draws.uniform(seed, "row_id", col_idx.cast("long"))
        return _sparsify_value(value, column_norms[col_idx], threshold, rand)

    products = compute_moments(
        df, F.transform("features", sparsify), len(norms)
    ).gramian
    scales = np.where(norms > 0, norms, np.nan)
    estimates = products / np.outer(scales, scales)
    np.fill_diagonal(estimates, scales / scales)
    return estimates


def _sparsify_value(
    value: Column, norm: Column, threshold: float, rand: Column
) -> Column:
    """Stochastically round small values to 0 or a minimum magnitude, preserving expectation."""
    if threshold < 0:
        raise ValueError(f"threshold must not be negative, not {threshold}")
    min_magnitude = threshold / _SAMPLING_PRECISION * norm
    clamped = F.signum(value) * F.greatest(F.abs(value), min_magnitude)
    return F.when(F.abs(value) > min_magnitude * rand, clamped).otherwise(0.0)


def _normalize_columns(cells: DataFrame) -> DataFrame:
    """L2-normalize columns so that dot products equal cosines and norms need not be shuffled."""
    return cells.withColumn("cell_value", F.try_divide("cell_value", "norm")).drop(
        "norm"
    )
