"""Per-column summary statistics for vectors of any width, using built-in aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallframe.storage import materialize


def dense_summary(df: DataFrame, vector_col: str = "features") -> DataFrame:
    """Compute the count, min, max, mean, sample variance and norms per ``col_index``.

    Supports both batch and streaming DataFrames.
    """
    value = F.col("value")
    elements = df.select(F.posexplode(vector_col).alias("col_index", "value"))
    return elements.groupBy("col_index").agg(
        F.count("*").alias("n_lines"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
        F.var_samp(value).alias("variance"),
        F.sum(F.abs(value)).alias("norm_l1"),
        F.sqrt(F.sum(value * value)).alias("norm_l2"),
    )


def merge_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two :func:`dense_summary` results into a summary of the combined rows."""
    count = F.col("n_lines")
    mean = F.col("mean_value")
    total = F.sum(count)
    ss_within = F.sum((count - 1) * F.coalesce("variance", F.lit(0.0)))
    ss_between = (F.max(mean) - F.min(mean)) ** 2 * (
        F.min(count) / total * F.max(count)
    )
    grouped = left.unionByName(right).groupBy("col_index")
    return grouped.agg(
        total.alias("n_lines"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (F.sum(count * mean) / total).alias("mean_value"),
        F.try_divide(ss_within + ss_between, total - 1).alias("variance"),
        F.sum("norm_l1").alias("norm_l1"),
        F.sqrt(F.sum(F.col("norm_l2") ** 2)).alias("norm_l2"),
    )


def sparse_summary(df: DataFrame) -> DataFrame:
    """Compute summary statistics per ``index`` for sparse rows with ``indices`` and ``entries``.

    Missing entries are implicit zeros, handled analytically so only stored entries are aggregated.
    """
    # Append a sentinel entry at index -1 to count the rows in the same scan.
    entries = F.arrays_zip(
        F.array_append("indices", -1).alias("index"),
        F.array_append("entries", 0.0).alias("value"),
    )
    value = F.col("value")
    entry_stats = materialize(
        df.select(F.inline(entries))
        .groupBy("index")
        .agg(
            F.count("*").alias("stored"),
            F.count_if(value != 0).alias("n_nonzero"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            F.avg(value).alias("mean"),
            F.var_pop(value).alias("spread"),
            F.sum(F.abs(value)).alias("norm_l1"),
            F.sqrt(F.sum(value * value)).alias("norm_l2"),
        )
    )
    row_count = F.lit(entry_stats.agg(F.max("stored")).first()[0])
    density = F.col("stored") / row_count
    implicit_zero = F.when(F.col("stored") < row_count, 0.0)
    squared_deviations = F.col("stored") * (
        F.col("spread") + (1 - density) * F.col("mean") ** 2
    )
    return entry_stats.filter(F.col("index") >= 0).select(
        "index",
        "n_nonzero",
        F.least("least", implicit_zero).alias("min_value"),
        F.greatest("greatest", implicit_zero).alias("max_value"),
        (F.col("mean") * density).alias("mean_value"),
        F.try_divide(squared_deviations, row_count - 1).alias("variance"),
        "norm_l1",
        "norm_l2",
    )
