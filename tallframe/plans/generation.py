"""Synthetic datasets with a known structure and the same row counts as the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallframe.linalg import patterns
from tallframe.operators import generators
from tallframe.sources.tables import read_table


def generate_cluster_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate points around five cluster centres, one point per row of ``vector_lines``."""
    return generators.make_cluster_points(
        spark, read_table(spark, data_dir, "vector_lines").count()
    )


def generate_linear_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one noisy linear observation per row of ``regression_lines``."""
    return generators.make_linear_points(
        spark, read_table(spark, data_dir, "regression_lines").count()
    )


def generate_logistic_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate points from two classes with shifted means, one per row of ``sparse_lines``."""
    return generators.make_logistic_points(
        spark, read_table(spark, data_dir, "sparse_lines").count()
    )


def matrix_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate five patterned matrices with three columns and as many rows as ``dense_rows``."""
    return patterns.tabulate(
        spark,
        (read_table(spark, data_dir, "dense_rows").count(), 3),
        filled=patterns.constant(5.0),
        identity_value=patterns.identity,
        stepped=patterns.stepped(start=1.0, step=2.0),
        tabulated=lambda row, column: (row + column).cast("double"),
        random_value=patterns.uniform(seed=0),
    )
