"""Evaluation metrics as aggregate expressions, so that several can be computed in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mse(prediction: str = "prediction", label: str = "label") -> Column:
    """Return the mean squared error."""
    error = F.col(prediction) - F.col(label)
    return F.avg(error * error)


def rmse(prediction: str = "prediction", label: str = "label") -> Column:
    """Return the root mean squared error."""
    return F.sqrt(mse(prediction, label))


def accuracy(prediction: str = "prediction", label: str = "label") -> Column:
    """Return the fraction of correct predictions."""
    return F.avg((F.col(prediction) == F.col(label)).cast("double"))


def micro_precision(prediction: str = "prediction", label: str = "label") -> Column:
    """Return the micro-averaged precision, which equals accuracy for single-label data."""
    return accuracy(prediction, label)


def error_rate(prediction: str = "prediction", label: str = "label") -> Column:
    """Return the fraction of incorrect predictions."""
    return F.avg((F.col(prediction) != F.col(label)).cast("double"))


def confusion_matrix(df: DataFrame, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Count rows (``n_lines``) per ``label`` and ``prediction``, including zero counts.

    Each row also has the label's total (``n_label``) and the overall accuracy and error rate.
    """
    cells = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(predicted).alias("prediction"),
            F.count_if((df.label == label) & (df.prediction == predicted)).alias(
                "n_lines"
            ),
            F.count_if(df.label == label).alias("n_label"),
        )
        for label in classes
        for predicted in classes
    ]
    totals_df = df.agg(
        F.array(*cells).alias("cells"),
        accuracy().alias("accuracy"),
        error_rate().alias("error_rate"),
    )
    return totals_df.select(F.inline("cells"), "accuracy", "error_rate")
