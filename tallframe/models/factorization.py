"""Matrix factorization by alternating least squares (Zhou et al., 2008).

Ratings are ``(user_id, item_id, rating)`` rows. Spark's built-in ALS requires 32-bit IDs and solves
each item in a single task. This implementation supports 64-bit IDs and handles skew by splitting
the ratings of hot users and items across tasks, then summing their partial normal equations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.errors import NotEnoughData
from tallframe.functions.vectors import dot
from tallframe.limits import Limits
from tallframe.linalg.arrays import keyed_uniform_vectors, starts_of
from tallframe.linalg.blocks import RowBlocks
from tallframe.linalg.keyed import KeyedVectors
from tallframe.linalg.packing import Block, entries_per_block
from tallframe.models.base import Model
from tallframe.operators.joins import lookup_join
from tallframe.operators.skew import UNSHARDED, HotKeys

# Factors are applied by joins, so only those far below the broadcast limit are loaded as arrays.
_LOADED_SHARE = 1 / 16


@dataclass(frozen=True)
class FactorModel(Model):
    """User and item factor vectors, keyed by their original IDs."""

    users: KeyedVectors
    items: KeyedVectors

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the unclamped ``prediction``; rows with an unknown user or item are dropped."""
        joined_df = rows
        for join_key, factors in (("user_id", self.users), ("item_id", self.items)):
            factors_df = factors.to_frame().toDF(join_key, f"_{join_key}_factors")
            num_values = factors.count * factors.width
            joined_df = lookup_join(
                joined_df,
                factors_df,
                [join_key],
                table_values=num_values,
                keyed_like=rows,
            )
        prediction = dot("_user_id_factors", "_item_id_factors")
        return joined_df.select(*rows.columns, prediction.alias("prediction"))

    def _save_tables(self, path: str) -> None:
        self.users.save(f"{path}/users")
        self.items.save(f"{path}/items")

    def _same_tables(self, other: Self) -> bool:
        return self.users.same_as(other.users) and self.items.same_as(other.items)

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> Self:
        factor_paths = (f"{path}/{side}" for side in ("users", "items"))
        return cls(
            *(
                KeyedVectors.load(spark, factor_path, _LOADED_SHARE)
                for factor_path in factor_paths
            )
        )


@dataclass(frozen=True)
class AlternatingLeastSquares:
    """Minimizes the sum over all ratings of ``(dot(u, v) - rating)^2 + penalty * (|u|^2 + |v|^2)``."""

    rank: int = 10
    iterations: int = 20
    penalty: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.penalty) <= 0:
            raise ValueError("rank, iterations and penalty must be positive")

    @property
    def _share(self) -> float:
        """Fraction of the broadcast limit each iteration may use to collect its factors."""
        return 1 / self.iterations

    def fit(self, ratings: DataFrame) -> FactorModel:
        """Fit non-null, finite ratings in multiple passes. Repeated pairs are not deduplicated."""
        num_ratings = ratings.count()
        if num_ratings == 0:
            raise NotEnoughData("there are no ratings to fit")
        limits = Limits.of(ratings.sparkSession)
        shard_size = min(
            entries_per_block(limits),
            math.ceil(num_ratings / limits.tasks_for(num_ratings)),
        )
        with (
            _build_rating_blocks(
                ratings, "user_id", "item_id", shard_size
            ) as user_blocks,
            _build_rating_blocks(
                ratings, "item_id", "user_id", shard_size
            ) as item_blocks,
        ):
            init_factors = partial(_random_unit_vectors, self.rank, self.seed)
            user_factors = user_blocks.row_vectors(self.rank, init_factors, self._share)
            for _ in range(self.iterations):
                item_factors = self._best_factors(item_blocks, user_factors)
                user_factors = self._best_factors(user_blocks, item_factors)
        return FactorModel(user_factors, item_factors)

    def _best_factors(self, blocks: RowBlocks, fixed: KeyedVectors) -> KeyedVectors:
        """Solve for the user or item factors while holding the other side fixed."""
        build_equations = partial(_build_normal_equations, self.penalty)
        solve = partial(_solve_normal_equations, self.rank)
        width = self.rank * (self.rank + 1)
        return blocks.reduce_rows(fixed, build_equations, width, solve, self._share)


def _build_rating_blocks(
    ratings: DataFrame, row_key: str, column_key: str, shard_size: int
) -> RowBlocks:
    """Build one matrix row per ``row_key``, splitting hot keys into multiple shards."""
    ratings = ratings.select(row_key, column_key, "rating")
    grouped_df = (
        HotKeys.find(ratings, [row_key], shard_size)
        .scatter(ratings, "part")
        .groupBy(row_key, "part")
        .agg(F.collect_list(F.struct(column_key, "rating")).alias("rated"))
    )
    matrix_df = grouped_df.select(
        row_key, f"rated.{column_key}", "rated.rating", F.col("part") != UNSHARDED
    )
    return RowBlocks(matrix_df.toDF("row_id", "columns", "values", "is_part"))


def _random_unit_vectors(rank: int, seed: int, ids: np.ndarray) -> np.ndarray:
    vectors = keyed_uniform_vectors(ids, seed, rank) - 0.5
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_normal_equations(
    penalty: float, block: Block, fixed: np.ndarray
) -> np.ndarray:
    """Build each row's flattened ``[V^T V + penalty * n * I | V^T r]``, additive across shards."""
    rank = fixed.shape[1]
    systems = np.empty((len(block.lengths), rank, rank + 1))
    offsets = starts_of(block.lengths)
    # Process rows of equal length in a single batched matrix multiplication.
    for length in np.unique(block.lengths):
        rows = np.flatnonzero(block.lengths == length)
        entry_idx = offsets[rows, None] + np.arange(length)
        vectors = fixed.take(block.places[entry_idx], axis=0)
        augmented = np.concatenate([vectors, block.values[entry_idx, None]], axis=2)
        systems[rows] = vectors.transpose(0, 2, 1) @ augmented
    systems[:, range(rank), range(rank)] += penalty * block.lengths[:, None]
    return systems.reshape(len(systems), rank * (rank + 1))


def _solve_normal_equations(rank: int, flattened: np.ndarray) -> np.ndarray:
    systems = flattened.reshape(-1, rank, rank + 1)
    # Add diagonal jitter: with huge ratings the penalty rounds away, leaving a singular system.
    matrices = systems[:, :, :rank] * (1.0 + 1e-14 * np.eye(rank))
    return np.linalg.solve(matrices, systems[:, :, rank:])[:, :, 0]
