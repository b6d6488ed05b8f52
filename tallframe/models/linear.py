"""Linear regression, logistic regression and support vector machines trained by gradient descent.

Each sample has a unique integer key, a ``label``, and either dense ``features`` or sparse
``indices`` and ``entries``. Only observed features get weights, however large their indices.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any, ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.errors import Diverged, NotEnoughData
from tallframe.functions.vectors import weighted_sum
from tallframe.linalg.arrays import keyed_uniform, list_lengths, flatten_lists, sum_runs
from tallframe.linalg.blocks import RowBlocks
from tallframe.linalg.keyed import KeyedVectors, LocalVectors
from tallframe.linalg.moments import compute_moments
from tallframe.linalg.packing import Block, to_matrix_rows, to_sparse_columns
from tallframe.models.base import Model

# Maps margins and labels to the derivative of each sample's loss with respect to its margin.
LossDerivative = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Appends to each weight its summed gradient for a given step, and a partial batch size count.
GradientFunction = Callable[[KeyedVectors, int], KeyedVectors]

# Up to this many features, one scan for the moments is cheaper than a scan per step.
_MAX_MOMENT_WIDTH = 512


def _compute_margins(block: Block, weights: np.ndarray) -> np.ndarray:
    return block.sum_rows(block.values * weights[:, 0][block.places])


def _sparse_dot_product(
    weights: LocalVectors, indices_col: Column, values_col: Column
) -> Column:
    lookup_weights = weights.finder()

    @F.arrow_udf("double")
    def dot_product_udf(indices: pa.Array, entries: pa.Array) -> pa.Array:
        terms = flatten_lists(entries) * lookup_weights(flatten_lists(indices))[:, 0]
        return pa.array(sum_runs(terms, list_lengths(indices)))

    return dot_product_udf(indices_col, values_col)


@dataclass(frozen=True)
class LinearModel(Model):
    """Weights keyed by feature index, plus an intercept. Features without a weight are ignored."""

    weights: KeyedVectors
    intercept: float = 0.0

    def with_margin(self, df: DataFrame, key: str = "line_id") -> DataFrame:
        """Add ``margin`` = dot(w, x) + intercept. Distributed weights need the join key ``key``."""
        if not isinstance(self.weights, LocalVectors):
            products_df = RowBlocks(to_matrix_rows(df, key)).map_rows(
                self.weights,
                lambda block, weights: _compute_margins(block, weights)[:, None],
            )
            margin = (F.col("vector")[0] + self.intercept).alias("margin")
            return df.join(products_df.select(F.col("id").alias(key), margin), key)

        has_dense_weights = np.array_equal(
            self.weights.ids, np.arange(self.weights.count)
        )
        if has_dense_weights and "indices" not in df.columns:
            dot_product = weighted_sum("features", self.weights.values[:, 0])
        else:
            dot_product = _sparse_dot_product(self.weights, *to_sparse_columns(df))
        return df.withColumn("margin", dot_product + self.intercept)

    def transform(self, df: DataFrame, key: str = "line_id") -> DataFrame:
        """Add the real-valued ``prediction``."""
        return self.with_margin(df, key).withColumnRenamed("margin", "prediction")

    def _describe(self) -> dict[str, Any]:
        return {"intercept": self.intercept}

    def _save_tables(self, path: str) -> None:
        self.weights.save(f"{path}/weights")

    def _same_tables(self, other: Self) -> bool:
        return self.weights.same_as(other.weights)

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> Self:
        return cls(KeyedVectors.load(spark, f"{path}/weights"), **metadata)


class MarginClassifier(LinearModel):
    """A linear model that predicts class 1 when the margin is positive."""

    def transform(self, df: DataFrame, key: str = "line_id") -> DataFrame:
        """Add ``margin`` and the ``prediction`` (0 or 1)."""
        is_positive = F.col("margin") > 0
        return self.with_margin(df, key).withColumn(
            "prediction", is_positive.cast("int")
        )


class LogisticClassifier(LinearModel):
    """A linear model of the log-odds of class 1."""

    def transform(self, df: DataFrame, key: str = "line_id") -> DataFrame:
        """Add ``margin``, the ``probability`` of class 1 and the ``prediction`` (0 or 1)."""
        return (
            self.with_margin(df, key)
            .withColumn("probability", 1.0 / (1.0 + F.exp(-F.col("margin"))))
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
        )


def _squared_loss_derivative(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return margins - labels


def _logistic_loss_derivative(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins) - labels


def _hinge_loss_derivative(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    signed_labels = 2.0 * labels - 1.0
    return np.where(signed_labels * margins < 1.0, -signed_labels, 0.0)


def _compute_minibatch_gradient(
    slope: LossDerivative,
    fraction: float,
    seed: int,
    step: int,
    block: Block,
    weights: np.ndarray,
) -> np.ndarray:
    derivatives = slope(_compute_margins(block, weights), block.labels)
    batch_size = len(derivatives)
    if fraction < 1.0:
        in_batch = keyed_uniform(block.row_ids, seed, step) < fraction
        derivatives = np.where(in_batch, derivatives, 0.0)
        batch_size = np.count_nonzero(in_batch)
    sums = np.zeros((len(block.column_ids), 2))
    sums[:, 0] = block.sum_columns(block.values * block.per_entry(derivatives))
    sums[0, 1] = batch_size
    return sums


@dataclass(frozen=True)
class GradientDescent:
    """Gradient descent from zero-initialized weights, without an intercept or feature scaling.

    Attributes:
        steps: Maximum number of steps. Step *t* uses the learning rate ``step_size`` / sqrt(t).
        penalty: Regularization strength for the L2 penalty ``||w||^2 / 2``.
        batch_fraction: Fraction of rows in each mini-batch, resampled per step by key and ``seed``.
        tolerance: Stop once the norm of an update is below ``tolerance * max(||w||, 1)``.
    """

    steps: int = 100
    step_size: float = 1.0
    penalty: float = 0.0
    batch_fraction: float = 1.0
    tolerance: float = 0.001
    seed: int = 0

    _slope: ClassVar[LossDerivative]
    _model: ClassVar[type[LinearModel]]

    def __post_init__(self) -> None:
        if not 0.0 < self.batch_fraction <= 1.0:
            raise ValueError(
                f"batch_fraction must lie in (0, 1], not {self.batch_fraction}"
            )

    def fit(self, df: DataFrame, key: str = "line_id") -> LinearModel:
        """Pack the samples into blocks once, then train with one distributed pass per step."""
        # Store an explicit zero so a block of rows without features still reports its row count.
        is_empty = F.size("columns") == 0
        matrix_df = to_matrix_rows(df, key, "label").withColumns(
            {
                "columns": F.when(is_empty, F.array(F.lit(0))).otherwise(
                    F.col("columns")
                ),
                "values": F.when(is_empty, F.array(F.lit(0.0))).otherwise(
                    F.col("values")
                ),
            }
        )
        kernel = partial(
            _compute_minibatch_gradient, self._slope, self.batch_fraction, self.seed
        )
        with RowBlocks(matrix_df) as blocks:

            def compute_gradient(weights: KeyedVectors, step: int) -> KeyedVectors:
                return blocks.sum_columns(
                    weights, partial(kernel, step), 2, after=weights
                )

            initial_weights = blocks.column_vectors(
                1, lambda ids: np.zeros((len(ids), 1))
            )
            return self._descend(initial_weights, compute_gradient)

    def _descend(
        self, weights: KeyedVectors, compute_gradient: GradientFunction
    ) -> LinearModel:
        """Run gradient descent from ``weights`` until convergence or the step limit.

        The new weights and the update are linear in the old weights and the gradient, so one
        aggregation yields the batch size and both norms, and the update is applied lazily.
        """
        for step in range(1, self.steps + 1):
            state = compute_gradient(weights, step)
            with np.errstate(over="ignore", invalid="ignore"):
                gram = state.gramian()
            if not np.isfinite(gram).all():
                raise Diverged(
                    f"step {step} overflowed; scale the features or lower the step size"
                )
            batch_size = gram[2, 3]
            learning_rate = self.step_size / math.sqrt(step) if batch_size else 0.0
            step_coefs = -learning_rate * np.array(
                [self.penalty, 1 / max(batch_size, 1)]
            )
            weight_coefs = step_coefs + [1.0, 0.0]
            weights = state.combine(weight_coefs.tolist())
            step_norm, weight_norm = (
                math.sqrt(abs(c @ gram[:2, :2] @ c)) for c in (step_coefs, weight_coefs)
            )
            if batch_size and step_norm < self.tolerance * max(weight_norm, 1.0):
                break
        return self._model(weights)


@dataclass(frozen=True)
class LinearRegression(GradientDescent):
    """Least squares regression trained by gradient descent."""

    _slope = staticmethod(_squared_loss_derivative)
    _model = LinearModel

    def fit(self, df: DataFrame, key: str = "line_id") -> LinearModel:
        """Fit the model. Full-batch training on narrow, dense input uses one scan for all steps.

        This works because the gradient of the squared loss depends only on second moments.
        """
        if "indices" in df.columns or self.batch_fraction < 1.0:
            return super().fit(df, key)
        first_row = df.select(F.size("features")).first()
        if first_row is None:
            raise NotEnoughData("there are no points to fit")
        width = first_row[0]
        if width > _MAX_MOMENT_WIDTH:
            return super().fit(df, key)

        moments = compute_moments(
            df, F.array_append("features", F.col("label")), width + 1
        )
        features, labels = np.hsplit(moments.factor, [width])

        def compute_gradient(weights: LocalVectors, step: int) -> LocalVectors:
            gradient_sum = features.T @ (features @ weights.values - labels)
            batch_size = moments.count * np.eye(width, 1)
            return weights.with_values(
                np.hstack([weights.values, gradient_sum, batch_size])
            )

        initial_weights = LocalVectors(
            df.sparkSession, np.arange(width), np.zeros((width, 1))
        )
        return self._descend(initial_weights, compute_gradient)


class _BinaryGradientDescent(GradientDescent):
    def fit(self, df: DataFrame, key: str = "line_id") -> LinearModel:
        """Fit a binary classifier. Any label other than 0 or 1 fails the job."""
        label = F.col("label")
        valid_label = F.when(label.between(0, 1) & (label % 1 == 0), label)
        label_error = F.raise_error(
            F.format_string("labels must be 0 or 1, not %s", label)
        )
        return super().fit(
            df.withColumn("label", valid_label.otherwise(label_error)), key
        )


@dataclass(frozen=True)
class LogisticRegression(_BinaryGradientDescent):
    """Binary logistic regression. By default, each step samples half of the rows at random."""

    batch_fraction: float = 0.5

    _slope = staticmethod(_logistic_loss_derivative)
    _model = LogisticClassifier


@dataclass(frozen=True)
class LinearSvm(_BinaryGradientDescent):
    """A linear support vector machine using hinge loss with an L2 penalty."""

    penalty: float = 0.01

    _slope = staticmethod(_hinge_loss_derivative)
    _model = MarginClassifier
