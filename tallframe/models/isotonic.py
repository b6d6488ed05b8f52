"""Exact distributed isotonic regression that never loads the whole curve into a single task.

Each feature range is fitted independently. The global fit equals these local fits clipped to a
lower and an upper bound per range. The bounds are computed from a coarse summary of the ranges,
which is refined until no bound falls inside one of its segments.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.errors import NotEnoughData
from tallframe.functions.scalars import (
    constant_array,
    count_below,
    normalize_negative_zero,
)
from tallframe.limits import Limits
from tallframe.models.base import Model
from tallframe.operators.ordering import RANGE_COLUMN, Ordering
from tallframe.operators.partitions import Batches
from tallframe.storage import materialize

_KNOT_SCHEMA = "boundary double, fitted double"
_POOL_SCHEMA = f"{RANGE_COLUMN} int, low double, high double, total double, weight double, piece long"

# Approximate cost of embedding one knot in a query plan, measured in broadcast values.
_VALUES_PER_KNOT = 64
# Initial number of summary segments per doubling of the distance from a range's end.
_PIECES_PER_DOUBLING = 4
# Approximate number of values in the highest-resolution summary of a full range.
_SUMMARY_VALUES_PER_RANGE = 1024


@dataclass(frozen=True)
class IsotonicModel(Model):
    """A monotone curve of ``knot_count`` ``(boundary, fitted)`` knots with constant extrapolation."""

    knots: DataFrame
    knot_count: int

    def transform(
        self,
        rows: DataFrame,
        feature_col: str = "feature",
        output_col: str = "prediction",
    ) -> DataFrame:
        """Add the prediction for ``feature_col``, interpolated linearly between knots."""
        if Limits.of(rows.sparkSession).can_broadcast(
            _VALUES_PER_KNOT * self.knot_count
        ):
            with_knots_df = self._locate_by_search(rows, feature_col)
        else:
            with_knots_df = self._locate_by_merging(rows, feature_col)
        x = F.col(feature_col)
        lower = F.col("_below")
        upper = F.col("_above")
        fraction = (x - lower.boundary) / (upper.boundary - lower.boundary)
        interpolated = lower.fitted + fraction * (upper.fitted - lower.fitted)
        # Clamp with a median of three so rounding error cannot push the value out of the interval.
        clamped = F.sort_array(F.array(lower.fitted, interpolated, upper.fitted))[1]
        prediction = (
            F.when(x >= upper.boundary, upper.fitted)
            .when(x <= lower.boundary, lower.fitted)
            .when(x.isNotNull(), clamped)
        )
        return with_knots_df.select(*rows.columns, prediction.alias(output_col))

    def _locate_by_search(self, rows: DataFrame, feature_col: str) -> DataFrame:
        """Add the neighbouring knots, ``_below`` and ``_above``, by searching an array literal."""
        sorted_knots = self.knots.toArrow().sort_by("boundary").to_pylist()
        knots = constant_array(sorted_knots, "struct<boundary: double, fitted: double>")
        insertion_idx = count_below(
            knots.boundary, F.col(feature_col), len(sorted_knots)
        )
        indexed_df = rows.withColumn("_place", insertion_idx)
        lower_idx = F.greatest(F.col("_place") - 1, F.lit(0))
        upper_idx = F.least("_place", F.lit(len(sorted_knots) - 1))
        return indexed_df.withColumns(
            {"_below": knots[lower_idx], "_above": knots[upper_idx]}
        )

    def _locate_by_merging(self, rows: DataFrame, feature_col: str) -> DataFrame:
        """Add the neighbouring knots with a sort-based as-of join to the knot intervals."""
        knot = F.struct("boundary", "fitted")
        descending = Ordering(self.knots, [-F.col("boundary")])
        interval = F.array(knot, F.coalesce(descending.previous(knot), knot))
        intervals_df = descending.arrange().select(
            F.col("boundary").alias(feature_col), interval.alias("_span")
        )
        # The tie-breaker lets a skewed feature value be split across ranges.
        with_id_df = rows.withColumn("_tie", F.monotonically_increasing_id())
        combined_df = materialize(
            with_id_df.unionByName(intervals_df, allowMissingColumns=True)
        )

        ordering = Ordering(combined_df, [feature_col, "_tie"])
        default_interval = F.array_repeat(self.knots.agg(F.min(knot)).scalar(), 2)
        return (
            ordering.arrange()
            .withColumn("_found", ordering.previous("_span"))
            .filter(F.isnotnull("_tie"))
            .withColumn("_found", F.coalesce("_found", default_interval))
            .withColumns({"_below": F.col("_found")[0], "_above": F.col("_found")[1]})
        )

    def _describe(self) -> dict[str, Any]:
        return {"knot_count": self.knot_count}

    def _save_tables(self, path: str) -> None:
        self.knots.write.parquet(f"{path}/knots")

    def _same_tables(self, other: Self) -> bool:
        return self.knots.exceptAll(other.knots).isEmpty()

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> Self:
        return cls(spark.read.schema(_KNOT_SCHEMA).parquet(f"{path}/knots"), **metadata)


@dataclass(frozen=True)
class IsotonicRegression:
    """Fits an increasing (or decreasing) curve by weighted least squares, without binning."""

    increasing: bool = True

    def fit(self, points: DataFrame) -> IsotonicModel:
        """Fit rows with a finite ``feature`` and ``label``, and optionally a ``weight``.

        Rows without a positive weight are ignored.
        """
        direction = 1.0 if self.increasing else -1.0
        weight = (
            F.col("weight").cast("double") if "weight" in points.columns else F.lit(1.0)
        )
        weighted_sum = F.sum(weight * direction * F.col("label"))
        aggregated_df = materialize(
            points.filter(weight > 0)
            .groupBy(normalize_negative_zero("feature").alias("feature"))
            .agg(weighted_sum.alias("total"), F.sum(weight).alias("weight"))
        )
        ordering = Ordering(aggregated_df, ["feature"])
        if ordering.row_count == 0:
            raise NotEnoughData("there are no points to fit")
        sorted_df = ordering.arrange().sortWithinPartitions("feature")
        sorted_df = sorted_df.withColumns(
            {"low": F.col("feature"), "high": F.col("feature")}
        )
        # Lower the resolution as the range count grows so the summary can still be collected.
        range_budget = (
            Limits.of(points.sparkSession).broadcast_values / _SUMMARY_VALUES_PER_RANGE
        )
        resolution = (
            np.clip(range_budget / ordering.range_count, 1 / 16, 1)
            * _PIECES_PER_DOUBLING
        )
        fit_range = partial(_fit_range, resolution)
        pools_df = materialize(
            sorted_df.drop("feature").mapInArrow(fit_range, _POOL_SCHEMA)
        )

        lower, upper = (
            _lookup_by_range(bound)
            for bound in _compute_range_bounds(pools_df, ordering.range_count)
        )
        fitted = normalize_negative_zero(
            direction * F.least(F.greatest(_pool_mean(), lower), upper)
        )
        knots_df = materialize(
            pools_df.groupBy(fitted.alias("fitted"))
            .agg(F.array_distinct(F.array(F.min("low"), F.max("high"))).alias("ends"))
            .select(F.explode("ends").alias("boundary"), "fitted")
        )
        return IsotonicModel(knots_df, knots_df.count())


def _pool_mean() -> Column:
    return F.col("total") / F.col("weight")


def _lookup_by_range(values: np.ndarray) -> Column:
    """Look up the entry of ``values`` for each pool's range."""
    return constant_array(values.tolist())[F.col(RANGE_COLUMN)]


def _pool_adjacent_violators(
    totals: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent pools until means strictly increase; return their sizes, totals and weights."""
    pools = np.ones(len(totals), int), totals, weights
    # Vectorized merging of non-increasing runs does most of the work but can converge slowly.
    while True:
        starts = np.flatnonzero(np.r_[True, np.diff(pools[1] / pools[2]) > 0])
        if len(starts) > 0.9 * len(pools[0]):
            break
        pools = [np.add.reduceat(values, starts) for values in pools]

    stack = []
    for size, total, weight in zip(*(values.tolist() for values in pools)):
        while stack and stack[-1][1] / stack[-1][2] >= total / weight:
            last_size, last_total, last_weight = stack.pop()
            size = size + last_size
            total = total + last_total
            weight = weight + last_weight
        stack.append((size, total, weight))
    return tuple(map(np.array, zip(*stack)))


def _merge_pools(sorted_pools: pa.Table) -> pa.Table:
    """Merge adjacent pools that violate monotonicity. Each spans features ``low`` to ``high``."""
    sums = (sorted_pools[name].to_numpy() for name in ("total", "weight"))
    sizes, totals, weights = _pool_adjacent_violators(*sums)
    ends = np.cumsum(sizes)
    first_rows = sorted_pools.take(ends - sizes)
    highs = sorted_pools["high"].take(ends - 1)
    columns = [first_rows[RANGE_COLUMN], first_rows["low"], highs, totals, weights]
    return pa.table(columns, names=[RANGE_COLUMN, "low", "high", "total", "weight"])


def _fit_range(pieces_per_doubling: float, batches: Batches) -> Batches:
    """Fit one sorted range batch by batch, so that only its pools are held in memory."""
    batch_pools = [_merge_pools(pa.table(batch)) for batch in batches if batch.num_rows]
    if batch_pools:
        pools = _merge_pools(pa.concat_tables(batch_pools))
        # Segments hold a single pool at each end of the range and grow towards the middle.
        log_positions = (
            pieces_per_doubling * np.log2(np.arange(len(pools)) + 1)
        ).astype(np.int64)
        yield from pools.append_column(
            "piece", [log_positions - log_positions[::-1]]
        ).to_batches()


def _compute_range_bounds(
    pools_df: DataFrame, range_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the global fitted values at the first and last point of each range."""
    bounds = np.full((range_count, 2), [-np.inf, np.inf])
    splits: list[list[float]] = [[] for _ in range(range_count)]
    while range_count > 1:
        range_splits = constant_array(splits, "array<double>")[F.col(RANGE_COLUMN)]
        num_splits_below = F.size(
            F.filter(range_splits, lambda split: split < _pool_mean())
        )
        summary = (
            pools_df.groupBy(
                RANGE_COLUMN, (F.col("piece") + num_splits_below).alias("piece")
            )
            .agg(
                F.sum("total").alias("total"),
                F.sum("weight").alias("weight"),
                F.min(_pool_mean()).alias("lowest"),
                F.max(_pool_mean()).alias("highest"),
            )
            .toArrow()
            .sort_by([(RANGE_COLUMN, "ascending"), ("piece", "ascending")])
        )
        range_ids, _, totals, weights, min_means, max_means = (
            c.to_numpy() for c in summary.columns
        )
        sizes, pooled_totals, pooled_weights = _pool_adjacent_violators(totals, weights)
        fitted = np.repeat(pooled_totals / pooled_weights, sizes)
        unique_ids, starts, lengths = np.unique(
            range_ids, return_index=True, return_counts=True
        )
        bounds[unique_ids] = np.column_stack(
            [fitted[starts], fitted[starts + lengths - 1]]
        )
        needs_split = (min_means[:, None] < bounds[range_ids]) & (
            bounds[range_ids] < max_means[:, None]
        )
        if not needs_split.any():
            break
        # Only split segments that contain a bound, so converged ranges do not grow the summary.
        for segment, side in zip(*needs_split.nonzero()):
            splits[range_ids[segment]].append(bounds[range_ids[segment], side])
    return bounds[:, 0], bounds[:, 1]
