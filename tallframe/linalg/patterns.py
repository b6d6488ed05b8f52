"""Generate matrices of any size from functions of the row and column indices."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.functions import draws
from tallframe.operators.generators import id_range

# Maps a row index and a column index to the cell's value.
Pattern = Callable[[Column, Column], Column]


def tabulate(
    spark: SparkSession, shape: tuple[int, int], **patterns: Pattern
) -> DataFrame:
    """Generate a row for every ``(row_idx, col_idx)`` in a grid, with one column per pattern."""
    num_rows, num_cols = shape
    index, width = F.col("number"), F.lit(num_cols)
    grid = id_range(spark, num_rows * num_cols, "number").select(
        F.call_function("div", index, width).alias("row_idx"),
        (index % width).alias("col_idx"),
    )
    return grid.withColumns(
        {name: fn(grid.row_idx, grid.col_idx) for name, fn in patterns.items()}
    )


def constant(value: float) -> Pattern:
    """Return a pattern that fills every cell with ``value``."""
    return lambda row, column: F.lit(float(value))


def identity(row: Column, column: Column) -> Column:
    """Return 1 on the diagonal and 0 elsewhere."""
    return (row == column).cast("double")


def stepped(start: float, step: float) -> Pattern:
    """Return a pattern that fills every column with the sequence ``start + step * row``."""
    return lambda row, column: float(start) + float(step) * row


def uniform(seed: int) -> Pattern:
    """Return a pattern of independent uniform random values in [0, 1)."""
    return lambda row, column: draws.uniform(seed, row, column)
