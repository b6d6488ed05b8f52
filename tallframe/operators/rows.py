"""Operators for filtering, exploding and replicating rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallframe.functions.scalars import ColumnOrName, as_column
from tallframe.limits import Limits
from tallframe.storage import materialize


def filter_without_pushdown(
    df: DataFrame, condition: Column, expensive_cols: Sequence[str]
) -> DataFrame:
    """Filter rows, evaluating ``expensive_cols`` only once and moving them to the end.

    Predicate pushdown inlines projected expressions into the filter, re-evaluating them for every
    column reference. Passing the columns through a generator expression blocks pushdown, for
    downstream filters too.
    """
    other_cols = (name for name in df.columns if name not in expensive_cols)
    return df.select(
        *other_cols, F.inline(F.when(condition, F.array(F.struct(*expensive_cols))))
    )


def expand_range(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer in ``[start, end]``, or none if ``end < start``."""
    is_valid_range = as_column(start) <= as_column(end)
    return df.withColumn(
        output_col, F.explode(F.when(is_valid_range, F.sequence(start, end)))
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts across tasks.

    Counts must be positive.
    """
    limits = Limits.of(df.sparkSession)
    df = materialize(df)
    num_partitions = limits.tasks_for(df.agg(F.sum(count_col)).first()[0] or 0)
    chunk_starts = F.sequence(F.lit(1), F.col(count_col), F.lit(limits.task_rows))
    chunks_df = df.withColumn("_start", F.explode(chunk_starts))
    chunks_df = chunks_df.repartition(num_partitions, *chunks_df.columns)
    chunk_end = F.least(F.col("_start") + limits.task_rows - 1, F.col(count_col))
    return expand_range(chunks_df, "_start", chunk_end, "_copy").select(*df.columns)
