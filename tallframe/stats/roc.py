"""Exact ROC and precision-recall curves that scale to any number of thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallframe.operators.ordering import Ordering
from tallframe.storage import materialize


def roc_curve(df: DataFrame, score_col: str) -> tuple[DataFrame, float | None]:
    """Return the ROC curve and its AUC, using each distinct score as a threshold.

    Rows scoring at or above a threshold are predicted positive. ``label`` must be 0 or 1. If a
    class has no rows, its rate and the AUC are null. Tied scores get half credit in the AUC and
    are aggregated before sorting.
    """
    class_counts = (
        F.count_if(F.col("label") == label).alias(f"n{label}") for label in (0, 1)
    )
    ordering = Ordering(
        materialize(df.groupBy(score_col).agg(*class_counts)), [-F.col(score_col)]
    )
    cumulative_counts = {
        f"flagged{label}": ordering.running_sum(f"n{label}") for label in (0, 1)
    }
    threshold_counts = materialize(ordering.arrange().withColumns(cumulative_counts))

    fp, tp = F.col("flagged0"), F.col("flagged1")
    concordant_pairs = F.sum(F.col("n0") * (tp - F.col("n1") / 2))
    auc = F.try_divide(concordant_pairs, F.max(fp) * F.max(tp))
    n_negatives, n_positives, auc = threshold_counts.agg(
        F.max(fp), F.max(tp), auc
    ).first()
    curve = threshold_counts.select(
        score_col,
        F.try_divide(tp, F.lit(n_positives)).alias("true_positive_rate"),
        F.try_divide(fp, F.lit(n_negatives)).alias("false_positive_rate"),
        (tp / (tp + fp)).alias("flagged_precision"),
    )
    return curve, auc
