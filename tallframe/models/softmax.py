"""Multinomial logistic regression for dense or sparse samples with a numeric ``label``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallframe.linalg.blocks import RowBlocks
from tallframe.linalg.keyed import LocalVectors
from tallframe.linalg.moments import validate_square_matrix_width
from tallframe.linalg.packing import Block, to_matrix_rows
from tallframe.models import quasi_newton
from tallframe.models.multiclass import (
    ClassScorer,
    class_index,
    class_scores,
    count_by_class,
)

# Line search multipliers for the Newton step, all evaluated in one pass.
_STEP_LENGTHS = 2.0 ** np.array([2, 1, 0, -1, -2, -3, -4, -5, -7, -10, -14, -20])


@dataclass(frozen=True)
class MultinomialLogisticRegression:
    """Softmax regression without an intercept or regularization.

    Attributes:
        tolerance: Stop when a step's expected decrease in mean loss is below this value.
        solver: ``lbfgs`` supports dense or sparse input and any number of weights. ``newton``
            needs about a tenth as many iterations when features have outliers, but requires dense
            input and stores the full Hessian. The solver is never switched based on data size.
    """

    iterations: int = 200
    tolerance: float = 1e-6
    solver: str = "lbfgs"

    def __post_init__(self) -> None:
        if self.solver not in ("lbfgs", "newton"):
            raise ValueError(f"solver must be lbfgs or newton, not {self.solver!r}")

    def fit(self, df: DataFrame, key: str = "line_id") -> ClassScorer:
        """Fit a model with one class per distinct label."""
        if self.solver == "newton" and "indices" in df.columns:
            raise ValueError("Newton steps need dense points")
        labels, class_counts = count_by_class(df)
        num_classes = len(labels)
        with RowBlocks(
            to_matrix_rows(df, key, class_index(labels).alias("label"))
        ) as blocks:
            if self.solver == "lbfgs":
                solver_args = (
                    num_classes,
                    self.iterations,
                    self.tolerance * class_counts.sum(),
                )
                weights = quasi_newton.minimize(
                    blocks, _gradient_and_loss, *solver_args
                )
            else:
                validate_square_matrix_width(num_classes * blocks.column_count)
                solution = self._newton(
                    blocks, np.zeros((num_classes, blocks.column_count))
                ).T.copy()
                weights = LocalVectors(
                    df.sparkSession, np.arange(len(solution)), solution
                )
        return ClassScorer(labels, np.zeros(num_classes), weights)

    def _newton(self, blocks: RowBlocks, weights: np.ndarray) -> np.ndarray:
        loss = blocks.row_count * np.log(len(weights))
        for _ in range(self.iterations):
            shape = (weights.size + 1, weights.size)
            derivatives = blocks.accumulate(
                shape, partial(_accumulate_gradient_and_hessian, weights)
            )
            gradient = derivatives[0]
            step = _newton_step(derivatives[0], derivatives[1:])
            if gradient @ step / 2 <= self.tolerance * blocks.row_count:
                break
            trials = weights - _STEP_LENGTHS[:, None, None] * step.reshape(
                weights.shape
            )
            losses = blocks.accumulate(
                (len(trials),), partial(_accumulate_losses, trials)
            )
            if not losses.min() < loss:
                break
            weights = trials[losses.argmin()]
            loss = losses.min()
        return weights


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    """Compute the log-softmax over classes for scores of shape (classes, samples)."""
    shifted_scores = scores - scores.max(axis=0)
    return shifted_scores - np.log(np.exp(shifted_scores).sum(axis=0))


def _log_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _log_softmax(weights @ features.T)


def _gradient_and_loss(block: Block, weights: np.ndarray) -> np.ndarray:
    """Return a gradient row per feature. The first also has the total loss of non-empty samples."""
    log_probs = _log_softmax(class_scores(block, weights).T)
    is_true_class = np.arange(len(log_probs))[:, None] == block.labels
    gradient_terms = block.per_entry(np.exp(log_probs) - is_true_class) * block.values
    loss = -log_probs.sum(where=is_true_class & (block.lengths > 0)) * np.eye(
        len(weights), 1
    )
    return np.column_stack([*map(block.sum_columns, gradient_terms), loss])


def _accumulate_losses(
    trials: np.ndarray, losses: np.ndarray, block: Block
) -> np.ndarray:
    features = block.values.reshape(len(block.labels), -1)
    true_class_idx = block.labels, np.arange(len(features))
    return losses - [
        _log_probabilities(features, weights)[true_class_idx].sum()
        for weights in trials
    ]


def _accumulate_gradient_and_hessian(
    weights: np.ndarray, sums: np.ndarray, block: Block
) -> np.ndarray:
    """Add the loss gradient to the first row of ``sums`` and the Hessian to the remaining rows."""
    num_classes, width = weights.shape
    features = block.values.reshape(-1, width)
    probs = np.exp(_log_probabilities(features, weights))
    errors = probs - (np.arange(num_classes)[:, None] == block.labels)
    weighted = (probs[:, None, :] * features.T).reshape(weights.size, -1)
    hessian = -(weighted @ weighted.T).reshape(num_classes, width, num_classes, width)
    # Each diagonal block is the negated sum of the other blocks in its row. Using p - p^2 instead
    # would cause catastrophic cancellation for a large-magnitude sample with p close to 1.
    diag_idx = range(num_classes)
    hessian[diag_idx, :, diag_idx] = 0.0
    hessian[diag_idx, :, diag_idx] = -hessian.sum(axis=2)
    sums[0] += (errors @ features).ravel()
    sums[1:] += hessian.reshape(weights.size, weights.size)
    return sums


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Solve for the Newton step using the pseudoinverse of the diagonally scaled Hessian.

    The Hessian is singular because softmax is invariant to shifting all class scores equally.
    """
    scales = np.sqrt(np.diag(hessian))
    scales[scales == 0] = 1.0
    inverse = np.linalg.pinv(
        hessian / scales / scales[:, None], rcond=1e-12, hermitian=True
    )
    return inverse @ (gradient / scales) / scales
