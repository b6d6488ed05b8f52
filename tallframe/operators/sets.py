"""Set operations on whole rows, using null-safe equality.

Each is a single aggregation over both inputs. Duplicate rows are combined before the shuffle,
whereas the joins behind ``intersect`` and ``exceptAll`` would send them all to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallframe.operators.rows import repeat_rows


def _count_rows_per_side(left: DataFrame, right: DataFrame) -> DataFrame:
    tagged_df = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    return tagged_df.groupBy(*left.columns).agg(
        F.count_if("_is_left").alias("_left"),
        F.count_if(~F.col("_is_left")).alias("_right"),
    )


def intersect(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in both inputs."""
    return (
        _count_rows_per_side(left, right)
        .filter("_left > 0 AND _right > 0")
        .select(*left.columns)
    )


def subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of ``left`` that are not in ``right``, preserving duplicates.

    ``DataFrame.subtract`` would deduplicate them, and ``exceptAll`` only removes one per match.
    """
    left_only_df = _count_rows_per_side(left, right).filter("_right = 0")
    return repeat_rows(left_only_df, "_left").select(*left.columns)
