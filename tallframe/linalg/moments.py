"""A single-pass summary of a tall dense matrix, used to derive its second-order statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallframe.errors import NotEnoughData
from tallframe.functions.scalars import ColumnOrName
from tallframe.linalg.arrays import as_matrix
from tallframe.operators.partitions import Batches, fold_partitions

# A summary holds width ** 2 values. Use the sparse operators for wider matrices.
MAX_WIDTH = 4096


@dataclass(frozen=True)
class Moments:
    """Column statistics and the triangular QR factor of the centred rows.

    Each task factors its own rows, and the factors are merged pairwise (tall-and-skinny QR).
    Unlike summing products, this avoids both squaring the condition number and catastrophic
    cancellation when means are large.
    """

    count: int
    mean: np.ndarray
    minimum: np.ndarray
    maximum: np.ndarray
    norm_l1: np.ndarray
    centred_factor: np.ndarray

    @classmethod
    def of_rows(cls, rows: np.ndarray) -> Moments:
        """Compute the summary of one batch of rows."""
        minimum = rows.min(axis=0)
        maximum = rows.max(axis=0)
        # Clipping makes the mean of a constant column exact, so its variance is exactly 0.
        mean = np.clip(rows.mean(axis=0), minimum, maximum)
        factor = np.linalg.qr(rows - mean, mode="r")
        return cls(len(rows), mean, minimum, maximum, np.abs(rows).sum(axis=0), factor)

    def merged(self, other: Moments) -> Moments:
        """Return the result of merging this summary with ``other``."""
        count = self.count + other.count
        delta = other.mean - self.mean
        shift = np.sqrt(self.count * other.count / count) * delta
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            np.minimum(self.minimum, other.minimum),
            np.maximum(self.maximum, other.maximum),
            self.norm_l1 + other.norm_l1,
            np.linalg.qr(
                np.vstack([self.centred_factor, other.centred_factor, shift]), mode="r"
            ),
        )

    @property
    def factor(self) -> np.ndarray:
        """A small matrix with the input's Gramian, singular values and right singular vectors."""
        return np.vstack([self.centred_factor, np.sqrt(self.count) * self.mean])

    @property
    def gramian(self) -> np.ndarray:
        """The inner products of all pairs of columns."""
        return self.factor.T @ self.factor

    @property
    def norm_l2(self) -> np.ndarray:
        """The Euclidean norm of each column."""
        return np.linalg.norm(self.factor, axis=0)

    @property
    def covariance(self) -> np.ndarray:
        """The sample covariance (divisor n - 1); NaN for a single row."""
        return self.centred_factor.T @ self.centred_factor / (self.count - 1 or np.nan)

    @property
    def cosine(self) -> np.ndarray:
        """Pairwise cosine similarities between columns; NaN for all-zero columns."""
        return _column_cosines(self.factor)

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlations: 1 on the diagonal, NaN off the diagonal for constant columns."""
        correlation = _column_cosines(self.centred_factor)
        np.fill_diagonal(correlation, 1.0)
        return correlation


def validate_square_matrix_width(width: int) -> None:
    """Raise ``ValueError`` unless ``width`` is in range for an in-memory square matrix."""
    if not 1 <= width <= MAX_WIDTH:
        raise ValueError(
            f"width must lie between 1 and {MAX_WIDTH} for all pairs, not {width}"
        )


def compute_moments(
    df: DataFrame, column: ColumnOrName, width: int, min_rows: int = 1
) -> Moments:
    """Summarize a column of finite vectors of length ``width`` in one scan."""
    validate_square_matrix_width(width)

    # Tasks return plain dicts because serializing an instance would also serialize its class.
    def summarize(batches: Batches) -> Iterator[dict]:
        for batch in filter(len, batches):
            yield vars(Moments.of_rows(as_matrix(batch[0], width)))

    def merge(left: dict, right: dict) -> dict:
        return vars(Moments(**left).merged(Moments(**right)))

    fields = fold_partitions(
        df.select(column).toDF("vector"), summarize, merge, width * width
    )
    if fields is None or fields["count"] < min_rows:
        raise NotEnoughData(f"the matrix has fewer than {min_rows} usable row(s)")
    return Moments(**fields)


def _column_cosines(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=0)
    normalized = matrix / np.where(norms > 0, norms, np.nan)
    return np.clip(normalized.T @ normalized, -1.0, 1.0)
