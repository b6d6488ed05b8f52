"""Deterministic sampling and splitting, independent of row order and partitioning."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallframe.functions import draws
from tallframe.functions.scalars import ColumnOrName, constant_array, count_below
from tallframe.operators.ordering import MAX_RANGES, RANGE_COLUMN

# Exact sampling sorts about this many rows per draw, up to the size of the input.
_RANGE_ROWS = 4096


def sampling_thresholds(fraction: float, replacement: bool) -> list[float]:
    """Return CDF thresholds; a row is sampled once per threshold below its uniform draw."""
    if fraction < 0 or fraction > 1 and not replacement:
        raise ValueError(
            f"fraction must lie in [0, 1], or above with replacement, not {fraction}"
        )
    if not replacement or fraction == 0:
        return [1.0 - fraction]
    # Truncate the Poisson distribution where its tail falls below the precision of a draw.
    counts = range(math.ceil(fraction + 9 * math.sqrt(fraction) + 9))
    pmf = (
        math.exp(n * math.log(fraction) - fraction - math.lgamma(n + 1)) for n in counts
    )
    return list(itertools.accumulate(pmf))


def sample_fraction(
    df: DataFrame,
    key: ColumnOrName,
    fraction: float,
    seed: int,
    replacement: bool = False,
) -> DataFrame:
    """Sample each row ``fraction`` times on average; rows with equal keys are sampled together.

    Uses Bernoulli sampling without replacement and Poisson sampling with replacement.
    """
    thresholds = sampling_thresholds(fraction, replacement)
    draw = draws.uniform(seed, key)
    if not replacement:
        return df.filter(draw < fraction)
    num_copies = count_below(constant_array(thresholds), draw, len(thresholds))
    return df.select(F.inline(F.array_repeat(F.struct("*"), num_copies)))


def sample_exact(
    df: DataFrame, key: ColumnOrName, size: int, seed: int, replacement: bool = True
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly by their unique ``key``, numbered from 1 in ``draw``.

    Rows are ordered by key hash. Draw *k* selects a position hashed from *k*, or position *k*
    without replacement, so a smaller sample is a prefix of any larger one. Only hash ranges that
    contain a selected position are shuffled. Without replacement, all rows are returned if the
    input has fewer than ``size``.
    """
    if size < 1:
        raise ValueError(f"size must be positive, not {size}")
    row_count = df.count()
    key_hash = draws.random_bits(seed, key)
    range_bits = min(row_count // _RANGE_ROWS + 1, MAX_RANGES - 1).bit_length()
    ranged_df = df.withColumn(
        RANGE_COLUMN, F.shiftright(key_hash, 64 - range_bits) + 2 ** (range_bits - 1)
    )
    range_sizes = dict(ranged_df.groupBy(RANGE_COLUMN).count().collect())
    offsets = [
        0,
        *itertools.accumulate(range_sizes.get(n, 0) for n in range(2**range_bits)),
    ]

    if replacement and row_count:
        position = F.pmod(draws.random_bits(seed, "draw"), F.lit(row_count)) + 1
    else:
        position = F.col("draw")
        size = min(size, row_count)
    draws_df = (
        df.sparkSession.range(1, size + 1)
        .toDF("draw")
        .withColumn(
            RANGE_COLUMN,
            count_below(constant_array(offsets, "long"), position, len(offsets)) - 1,
        )
        .withColumn(
            "_place", position - constant_array(offsets, "long")[F.col(RANGE_COLUMN)]
        )
    )
    selected_ranges = {
        row[RANGE_COLUMN] for row in draws_df.select(RANGE_COLUMN).distinct().collect()
    }
    in_selected_range = constant_array(
        [n in selected_ranges for n in range(2**range_bits)], "boolean"
    )[F.col(RANGE_COLUMN)]
    position_in_range = F.row_number().over(
        Window.partitionBy(RANGE_COLUMN).orderBy(key_hash, key)
    )
    numbered_df = ranged_df.filter(in_selected_range).withColumn(
        "_place", position_in_range
    )
    return numbered_df.join(draws_df, [RANGE_COLUMN, "_place"]).select(
        "draw", *df.columns
    )


def fold_index(key: ColumnOrName, num_folds: int, seed: int) -> Column:
    """Return the zero-based cross-validation fold index for a key."""
    return (draws.portable_uniform(seed, key) * 2**32 % num_folds).cast("int")


def split_index(key: ColumnOrName, weights: Sequence[float], seed: int) -> Column:
    """Return the zero-based split index for a key. Weights are normalized to sum to 1."""
    if not weights or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"weights must be non-negative with a positive sum, not {weights}"
        )
    draw = draws.portable_uniform(seed, key)
    thresholds = (total / sum(weights) for total in itertools.accumulate(weights[:-1]))
    return sum(((draw >= threshold).cast("int") for threshold in thresholds), F.lit(0))


@dataclass(frozen=True)
class TrainTestSplit:
    """A deterministic train/test split, independent of row order and row count."""

    training_share: float = 0.6
    split_seed: int = 11

    def mark(self, df: DataFrame, key: str = "line_id") -> DataFrame:
        """Add a boolean ``is_train`` column."""
        weights = [self.training_share, 1.0 - self.training_share]
        return df.withColumn(
            "is_train", split_index(key, weights, self.split_seed) == 0
        )

    def apply(self, df: DataFrame, key: str = "line_id") -> tuple[DataFrame, DataFrame]:
        """Return the training and test DataFrames."""
        flagged_df = self.mark(df, key)
        return flagged_df.filter("is_train"), flagged_df.filter("NOT is_train")
