"""Naive Bayes for points with a numeric ``label`` and dense counts as ``features``."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallframe.linalg.keyed import KeyedVectors
from tallframe.models.multiclass import ClassScorer, class_index, count_by_class


@dataclass(frozen=True)
class NaiveBayes:
    """Multinomial naive Bayes for count vectors; ``smoothing`` also applies to the priors."""

    smoothing: float = 1.0

    def __post_init__(self) -> None:
        if self.smoothing <= 0:
            raise ValueError(f"smoothing must be positive, not {self.smoothing}")

    def fit(self, points: DataFrame) -> ClassScorer:
        """Compute log priors (offsets) and log likelihoods (weights) for any number of features."""
        labels, class_counts = count_by_class(points)
        exploded_features = F.posexplode("features").alias("id", "value")
        # Negative counts propagate to the totals as NaN, avoiding a separate validation pass.
        smoothed_sum = F.when(
            F.min("value") >= 0, F.sum("value") + self.smoothing
        ).otherwise(np.nan)
        feature_counts_df = (
            points.select(class_index(labels).alias("class"), exploded_features)
            .groupBy("id", "class")
            .agg(smoothed_sum.alias("total"))
            .groupBy(F.col("id").cast("long").alias("id"))
            .agg(
                F.sort_array(F.collect_list(F.struct("class", "total")))["total"].alias(
                    "vector"
                )
            )
        )
        num_features = points.select(F.size("features")).first()[0]
        feature_counts = KeyedVectors.hold(feature_counts_df, num_features, len(labels))
        class_totals = feature_counts.total()
        priors = class_counts + self.smoothing
        if np.isnan(class_totals).any():
            raise ValueError("naive Bayes needs features that are not negative")
        weights = feature_counts.map(lambda values: np.log(values / class_totals))
        return ClassScorer(labels, np.log(priors / priors.sum()), weights)
