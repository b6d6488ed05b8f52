"""Synthetic data generators: integer ranges and training datasets with a known structure.

Every random value is a deterministic function of the seed and the row ID, so the output is
independent of partitioning, and centroids and weights do not need to be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.functions import draws, vectors
from tallframe.limits import Limits


def id_range(spark: SparkSession, count: int, output_col: str = "row_id") -> DataFrame:
    """Generate IDs from 0 to ``count`` - 1, scaling the partition count with the row count."""
    return spark.range(0, count, numPartitions=Limits.of(spark).tasks_for(count)).toDF(
        output_col
    )


def _build_vector(width: int, element_fn: Callable[[Column], Column]) -> Column:
    if width < 1:
        raise ValueError(f"width must be positive, not {width}")
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), element_fn)


def make_cluster_points(
    spark: SparkSession,
    num_rows: int,
    clusters: int = 5,
    width: int = 3,
    spread: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Generate points with standard normal noise around cluster centroids.

    Centroids are normally distributed with standard deviation ``spread``.
    """
    centroid = _build_vector(
        width, lambda j: spread * draws.normal(seed, F.lit("centre"), "cluster_id", j)
    )
    features = _build_vector(
        width, lambda j: F.col("centre")[j] + draws.normal(seed, "row_id", j)
    )
    return (
        id_range(spark, num_rows)
        .withColumn("cluster_id", (F.col("row_id") % clusters).cast("int"))
        .withColumn("centre", centroid)
        .withColumn("features", features)
    )


def make_linear_points(
    spark: SparkSession,
    num_rows: int,
    width: int = 3,
    noise: float = 1.0,
    intercept: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Generate noisy linear regression data with features in [-1, 1] and weights in [-0.5, 0.5]."""
    weights = _build_vector(
        width, lambda j: draws.uniform(seed, F.lit("weight"), j) - 0.5
    )
    features = _build_vector(
        width, lambda j: 2.0 * draws.uniform(seed, "row_id", j) - 1.0
    )
    error = noise * draws.normal(seed, F.lit("noise"), "row_id")
    return (
        id_range(spark, num_rows)
        .withColumns({"weights": weights, "features": features})
        .withColumn("label", vectors.dot("weights", "features") + intercept + error)
    )


def make_logistic_points(
    spark: SparkSession,
    num_rows: int,
    width: int = 3,
    shift: float = 1.0,
    share_of_ones: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Generate binary classification data with standard normal features.

    Positive examples are evenly spaced by row ID and offset by ``shift`` in every dimension.
    """
    if not 0.0 <= share_of_ones <= 1.0:
        raise ValueError(f"share_of_ones must lie in [0, 1], not {share_of_ones}")
    row_id = F.col("row_id")
    label = F.floor((row_id + 1) * share_of_ones) - F.floor(row_id * share_of_ones)
    features = _build_vector(
        width, lambda j: draws.normal(seed, row_id, j) + F.col("label") * shift
    )
    return (
        id_range(spark, num_rows)
        .withColumn("label", label.cast("int"))
        .withColumn("features", features)
    )
