"""PCA, SVD and least squares for tall matrices.

Each is derived from the single-pass :class:`Moments` summary. Rows are then projected with
column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallframe.functions.scalars import constant_array
from tallframe.functions.vectors import weighted_sum
from tallframe.linalg.moments import Moments, compute_moments

# Singular values at or below this fraction of the largest one are treated as zero.
RANK_TOLERANCE = 1e-6


def _right_singular_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values in descending order and the right singular vectors as rows.

    Signs are normalized so that each vector's first entry of largest magnitude is positive.
    """
    _, values, vectors = np.linalg.svd(matrix)
    magnitudes = np.abs(vectors)
    max_idx = np.argmax(
        magnitudes >= magnitudes.max(axis=1, keepdims=True) * (1 - 1e-12), axis=1
    )
    return values, vectors * np.sign(
        np.take_along_axis(vectors, max_idx[:, None], axis=1)
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """The leading unit eigenvectors of the covariance matrix, stored as rows of ``directions``."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, moments: Moments, count: int) -> PrincipalComponents:
        """Compute the top ``count`` components by variance, capped at the number of columns."""
        return cls(
            moments.mean, _right_singular_vectors(moments.centred_factor)[1][:count]
        )

    def scores(self, features_col: str = "features") -> list[Column]:
        """Project a vector column to its centred component scores ``pc1``, ``pc2``, ..."""
        return [
            (
                weighted_sum(features_col, direction) - float(direction @ self.mean)
            ).alias(f"pc{i}")
            for i, direction in enumerate(self.directions, start=1)
        ]


@dataclass(frozen=True)
class SingularVectors:
    """Truncated SVD of the uncentred matrix: singular ``values`` and ``right`` vectors as rows."""

    values: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, moments: Moments, count: int) -> SingularVectors:
        """Compute the top ``count`` singular values and vectors, capped at the numerical rank."""
        values, vectors = _right_singular_vectors(moments.factor)
        num_components = min(
            count, np.count_nonzero(values > RANK_TOLERANCE * values[0])
        )
        return cls(values[:num_components], vectors[:num_components])

    def left(
        self, df: DataFrame, key: str = "row_id", column: str = "features"
    ) -> DataFrame:
        """Return the left singular vectors as ``(key, component, singular_value, u)`` rows."""
        scaled = self.right / self.values[:, None]
        u_row = F.array(*(weighted_sum(column, vector) for vector in scaled)).cast(
            "array<double>"
        )
        sigma = constant_array(self.values.tolist())[F.col("component")].alias(
            "singular_value"
        )
        # A non-outer explode would evaluate the array a second time to filter out empty arrays.
        return (
            df.select(key, u_row.alias("entries"))
            .select(key, F.posexplode_outer("entries").alias("component", "u"))
            .filter(F.isnotnull("component"))
            .select(key, "component", sigma, "u")
        )


@dataclass(frozen=True)
class LeastSquares:
    """The minimum-norm least-squares solution of ``A @ X = B``.

    Attributes:
        coefficients: ``X``, with one row per feature and one column per target.
        rank: The numerical rank of ``A``.
        rmse: The root mean squared residual of each target.
    """

    coefficients: np.ndarray
    rank: int
    rmse: np.ndarray

    @classmethod
    def solve(
        cls, df: DataFrame, feature_count: int, target_count: int
    ) -> LeastSquares:
        """Regress ``targets`` (B) on ``features`` (A) in one scan; A may be rank-deficient."""
        moments = compute_moments(
            df, F.concat("features", "targets"), feature_count + target_count
        )
        features, targets = np.hsplit(moments.factor, [feature_count])
        coefficients, _, rank, _ = np.linalg.lstsq(
            features, targets, rcond=RANK_TOLERANCE
        )
        residual_norms = np.linalg.norm(features @ coefficients - targets, axis=0)
        return cls(coefficients, int(rank), residual_norms / np.sqrt(moments.count))
