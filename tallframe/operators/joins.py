"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallframe.limits import Limits
from tallframe.operators.skew import HotKeys
from tallframe.sources.local import create_local_dataframe


def broadcast_if_small(df: DataFrame, num_values: int) -> DataFrame:
    """Add a broadcast hint if ``num_values`` is within the session's broadcast limit."""
    return (
        F.broadcast(df) if Limits.of(df.sparkSession).can_broadcast(num_values) else df
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    table_values: int | None = None,
    keyed_like: DataFrame | None = None,
    frame_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most one row per join key.

    Args:
        how: ``inner`` or ``left``.
        table_values: Number of values in ``lookup_df``, if known. A table within the session's
            limit is broadcast; otherwise hot keys are salted and both sides are shuffled.
        keyed_like: A DataFrame with the same keys as ``df`` that is cheaper to scan for hot keys.
        frame_rows: Row count of ``df``, if known. The hot key threshold is then an even share of
            the rows, and hot key detection is skipped for small inputs.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    limits = Limits.of(df.sparkSession)
    if table_values is not None and limits.can_broadcast(table_values):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    rows_per_shard = (
        limits.task_rows if frame_rows is None else limits.even_share(frame_rows)
    )
    if frame_rows is not None and frame_rows <= rows_per_shard:
        return df.join(lookup_df, list(keys), how)
    # A left join keeps rows with null keys, which would all go to one task unless salted.
    keys_df = df if keyed_like is None else keyed_like
    hot_keys = HotKeys.find(keys_df, keys, rows_per_shard, with_nulls=how == "left")
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    df = hot_keys.scatter(df, "_shard")
    lookup_df = hot_keys.replicate(lookup_df, "_shard")
    return df.join(lookup_df, [*keys, "_shard"], how).drop("_shard")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner equi-join on keys that may be skewed on both sides.

    A key with ``m`` left rows and ``k`` right rows produces ``m * k`` rows, even when its input is
    far too small for Spark to detect skew. Such keys are salted on both sides, splitting them into
    tiles of about one task's worth of output.
    """
    limits = Limits.of(left.sparkSession)
    rows_per_shard = math.isqrt(limits.task_rows)
    left_hot, right_hot = (
        HotKeys.find(side, keys, rows_per_shard) for side in (left, right)
    )
    if not (left_hot or right_hot):
        return left.join(right, list(keys))
    salt_cols = []
    if left_hot:
        salt_cols.append("_left_shard")
        left, right = left_hot.scatter(left, salt_cols[-1]), left_hot.replicate(
            right, salt_cols[-1]
        )
    if right_hot:
        salt_cols.append("_right_shard")
        left, right = right_hot.replicate(left, salt_cols[-1]), right_hot.scatter(
            right, salt_cols[-1]
        )
    # An explicit partition count prevents AQE from coalescing tiles based on their input size.
    num_full_tiles = math.isqrt(left_hot.shard_squares * right_hot.shard_squares)
    num_partitions = limits.tasks_for(
        num_full_tiles * limits.task_rows + left_hot.rows + right_hot.rows
    )
    salted_keys, num_partitions = [*keys, *salt_cols], max(
        num_partitions, limits.busy_partitions
    )
    left, right = (
        side.repartition(num_partitions, *salted_keys) for side in (left, right)
    )
    return left.join(right, salted_keys).drop(*salt_cols)


def join_local_rows(
    df: DataFrame,
    rows: Sequence[tuple],
    schema: StructType | str,
    on: Column | str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join driver-local rows to a large DataFrame, broadcasting them if they fit the limit."""
    local_df = create_local_dataframe(df.sparkSession, rows, schema)
    return df.join(
        broadcast_if_small(local_df, len(rows) * len(local_df.columns)), on, how
    )
