"""Pearson correlation and exact Spearman rank correlation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallframe.functions.scalars import ColumnOrName
from tallframe.linalg.moments import compute_moments
from tallframe.operators.ordering import Ordering


def rank_vectors(df: DataFrame, key_col: str, vector_col: ColumnOrName) -> DataFrame:
    """Rank vector elements column-wise, returning a ``ranks`` array per unique ``key_col``.

    All columns are ranked in one range shuffle. Ties receive their average rank.
    """
    elements = df.select(key_col, F.posexplode(vector_col).alias("column", "value"))
    ranked = Ordering(elements, ["value"], group=["column"]).with_mid_rank("rank")
    column_ranks = F.sort_array(F.collect_list(F.struct("column", "rank")))
    # A row's elements are in different range partitions, so map-side aggregation would not help.
    return (
        ranked.repartition(key_col)
        .groupBy(key_col)
        .agg(column_ranks["rank"].alias("ranks"))
    )


def spearman_matrix(
    df: DataFrame, key_col: str, vector_col: ColumnOrName, width: int
) -> np.ndarray:
    """Compute the Spearman correlation matrix, with NaN where either column is constant."""
    return compute_moments(
        rank_vectors(df, key_col, vector_col), "ranks", width
    ).correlation


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Build an aggregate like ``corr`` that returns null for constant input instead of failing."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def correlate_series(df: DataFrame, key_col: str, x: str, y: str) -> DataFrame:
    """Return one row with ``n_points``, ``pearson`` and ``spearman`` for two finite columns."""
    ranks = F.col("ranks")
    spearman_df = rank_vectors(df, key_col, F.array(x, y)).agg(
        pearson(ranks[0], ranks[1])
    )
    pearson_df = df.agg(F.count("*").alias("n_points"), pearson(x, y).alias("pearson"))
    return pearson_df.withColumn("spearman", spearman_df.scalar())
