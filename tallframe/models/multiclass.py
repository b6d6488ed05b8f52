"""Multiclass model shared by naive Bayes and softmax regression, with one linear score per class.

Each sample has a numeric ``label``, and either dense ``features`` or sparse ``indices`` and
``entries``. Predictions are label values, not class indices.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.errors import NotEnoughData
from tallframe.functions.scalars import (
    constant_array,
    count_below,
    normalize_negative_zero,
)
from tallframe.linalg.arrays import (
    as_list_array,
    as_matrix,
    list_lengths,
    flatten_lists,
    sum_runs,
)
from tallframe.linalg.blocks import RowBlocks
from tallframe.linalg.keyed import KeyedVectors, LocalVectors
from tallframe.linalg.packing import Block, to_matrix_rows
from tallframe.models.base import Model

# More distinct labels than this indicate a continuous target rather than a categorical one.
MAX_CLASSES = 65_536

_PREDICTION_SCHEMA = (
    "prediction double, log_score double, log_loss double, probabilities array<double>"
)


@dataclass(frozen=True)
class ClassScorer(Model):
    """Scores class *c* as ``offsets[c]`` plus the dot product of its weights and the features.

    ``labels`` is sorted in ascending order. Features without weights are ignored.
    """

    labels: np.ndarray
    offsets: np.ndarray
    weights: KeyedVectors

    def transform(self, df: DataFrame, key: str = "line_id") -> DataFrame:
        """Add the highest-scoring class as ``prediction``, along with its ``log_score``.

        Ties go to the smallest label. ``probabilities`` follows the order of ``labels``.
        ``log_loss`` is the negative log probability of the row's ``label``, or null if the label
        is missing or unknown to the model. Null features produce null outputs. Distributed
        weights need the join key ``key`` and do not support streaming DataFrames.
        """
        labels, offsets = self.labels, self.offsets
        input_cols = ["indices", "entries"] if "indices" in df.columns else ["features"]
        if isinstance(self.weights, LocalVectors):
            input_df, lookup_weights = df, self.weights.finder()
        else:
            blocks = RowBlocks(to_matrix_rows(df.dropna(subset=input_cols), key))
            products_df = blocks.map_rows(self.weights, class_scores).toDF(
                key, "_products"
            )
            input_df, lookup_weights, input_cols = (
                df.join(products_df, key, "left"),
                None,
                ["_products"],
            )

        def compute_dot_products(
            first_col: pa.Array, entries: pa.Array | None = None
        ) -> np.ndarray:
            if entries is not None:
                terms = lookup_weights(flatten_lists(first_col)).T * flatten_lists(
                    entries
                )
                return sum_runs(terms, list_lengths(first_col)).T
            if lookup_weights is None:
                return as_matrix(first_col, len(labels))
            width = list_lengths(first_col).max(initial=0)
            # Unlike BLAS, einsum gives identical rows identical scores at any position in the batch.
            return np.einsum(
                "pf,cf->pc",
                as_matrix(first_col, width),
                lookup_weights(np.arange(width)).T.copy(),
            )

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def classify_udf(inputs: pa.Array, true_labels: pa.Array) -> pa.Array:
            is_valid = inputs.field(0).is_valid().to_numpy(zero_copy_only=False)
            scores = np.tile(offsets, (len(inputs), 1))
            scores[is_valid] += compute_dot_products(*inputs.filter(is_valid).flatten())
            return _build_predictions(
                labels, scores, true_labels.to_numpy(zero_copy_only=False), is_valid
            )

        label = F.col("label") if "label" in df.columns else F.lit(None)
        scored_df = input_df.withColumn(
            "_scored", classify_udf(F.struct(*input_cols), label.cast("double"))
        )
        return scored_df.select(*df.columns, "_scored.*")

    def parameters(self) -> DataFrame:
        """Return ``(label, feature, offset, weight)`` rows, with zero-based feature indices."""
        weights_df = self.weights.to_frame().select(
            "id", F.posexplode("vector").alias("c", "weight")
        )
        return weights_df.select(
            constant_array(self.labels.tolist())[F.col("c")].alias("label"),
            F.col("id").cast("int").alias("feature"),
            constant_array(self.offsets.tolist())[F.col("c")].alias("offset"),
            "weight",
        )

    def _describe(self) -> dict[str, Any]:
        return {"labels": self.labels.tolist(), "offsets": self.offsets.tolist()}

    def _save_tables(self, path: str) -> None:
        self.weights.save(f"{path}/weights")

    def _same_tables(self, other: Self) -> bool:
        return self.weights.same_as(other.weights)

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> Self:
        labels = np.array(metadata["labels"])
        offsets = np.array(metadata["offsets"])
        if "weights" in metadata:
            # Version 0.1 of the library stored the weights in the metadata, one row per class.
            weights = np.transpose(metadata["weights"])
            return cls(
                labels, offsets, LocalVectors(spark, np.arange(len(weights)), weights)
            )
        return cls(labels, offsets, KeyedVectors.load(spark, f"{path}/weights"))


def class_scores(block: Block, weights: np.ndarray) -> np.ndarray:
    """Multiply a block by its columns' weights, returning scores of shape (rows, classes)."""
    return block.sum_rows(weights.T.take(block.places, axis=1) * block.values).T


def _build_predictions(
    labels: np.ndarray,
    scores: np.ndarray,
    true_labels: np.ndarray,
    is_valid: np.ndarray,
) -> pa.StructArray:
    max_scores = scores.max(axis=1)
    is_true_class = true_labels[:, None] == labels
    shifted_scores = scores - max_scores[:, None]
    log_probs = shifted_scores - np.log(
        np.exp(shifted_scores).sum(axis=1, keepdims=True)
    )
    loss = pa.array(
        0.0 - log_probs.sum(axis=1, where=is_true_class),
        mask=~is_true_class.any(axis=1),
    )
    fields = [
        labels[scores.argmax(axis=1)],
        max_scores,
        loss,
        as_list_array(np.exp(log_probs)),
    ]
    names = ["prediction", "log_score", "log_loss", "probabilities"]
    return pa.StructArray.from_arrays(fields, names, mask=pa.array(~is_valid))


def count_by_class(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct labels in ascending order and the row count for each."""
    counts_df = df.groupBy(normalize_negative_zero("label").alias("label")).count()
    table = counts_df.orderBy("label").limit(MAX_CLASSES + 1).toArrow()
    if table.num_rows == 0:
        raise NotEnoughData("there are no points to fit")
    if table.num_rows > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    return table["label"].to_numpy(), table["count"].to_numpy()


def class_index(labels: np.ndarray) -> Column:
    """Return the index of each row's ``label`` in ``labels``, which must be sorted ascending."""
    return count_below(constant_array(labels.tolist()), F.col("label"), len(labels))
