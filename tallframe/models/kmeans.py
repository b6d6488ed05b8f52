"""Euclidean k-means on a dense ``features`` column."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.errors import NotEnoughData
from tallframe.functions.scalars import constant_array
from tallframe.functions.vectors import squared_distances
from tallframe.linalg.arrays import keyed_uniform
from tallframe.linalg.blocks import RowBlocks
from tallframe.linalg.packing import Block, to_matrix_rows
from tallframe.models.base import Model

INIT_MODES = ("k-means||", "random")

# Number of k-means|| passes; each samples twice as many candidates as there are clusters.
_INIT_STEPS = 3
# Number of restarts, and iterations per restart, when clustering the weighted candidates.
_CANDIDATE_TRIALS, _CANDIDATE_STEPS = 8, 20


@dataclass(frozen=True)
class Centres(Model):
    """Fitted or user-supplied cluster centres, one per row of ``coordinates``."""

    coordinates: np.ndarray

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the nearest centre's ``cluster_id`` (lowest ID on ties) and ``squared_distance``."""
        min_distance = F.array_min("_distances")
        distances_df = rows.withColumn(
            "_distances", squared_distances("features", self.coordinates)
        )
        return distances_df.select(
            *rows.columns,
            (F.array_position("_distances", min_distance) - 1)
            .cast("int")
            .alias("cluster_id"),
            min_distance.alias("squared_distance"),
        )

    def cost(self, rows: DataFrame) -> float:
        """Return the sum of squared distances from each row to its nearest centre."""
        return self.transform(rows).agg(F.sum("squared_distance")).first()[0] or 0.0

    def summarize(self, rows: DataFrame) -> DataFrame:
        """Return the ``centre``, ``n_points`` and ``cost`` of each non-empty cluster."""
        centres = constant_array(self.coordinates.tolist(), "array<double>")
        return (
            self.transform(rows)
            .groupBy("cluster_id")
            .agg(
                F.count("*").alias("n_points"), F.sum("squared_distance").alias("cost")
            )
            .select(
                "cluster_id",
                centres[F.col("cluster_id")].alias("centre"),
                "n_points",
                "cost",
            )
        )

    def _describe(self) -> dict[str, Any]:
        return {"coordinates": self.coordinates.tolist()}

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> Self:
        return cls(np.array(metadata["coordinates"]))


@dataclass(frozen=True)
class KMeans:
    """Lloyd's algorithm, with centres numbered in ascending order.

    Initial centres are sampled by point key, so initialization is independent of partitioning
    and the points are never shuffled.

    Attributes:
        start: ``k-means||`` (Bahmani et al., 2012), or ``random`` for distinct random points.
        tolerance: Stop once no centre moves further than this.
    """

    clusters: int = 4
    iterations: int = 100
    seed: int = 0
    start: str = INIT_MODES[0]
    tolerance: float = 1e-4

    def __post_init__(self) -> None:
        if self.start not in INIT_MODES:
            raise ValueError(
                f"start must be {' or '.join(INIT_MODES)}, not {self.start!r}"
            )

    def fit(self, points: DataFrame, key: str = "line_id") -> Centres:
        """Fit the centres, returning fewer than requested if there are too few distinct points."""
        with RowBlocks(to_matrix_rows(points, key)) as blocks:
            return self.fit_blocks(blocks)

    def fit_blocks(self, blocks: RowBlocks) -> Centres:
        """Fit points already packed into blocks, which can be reused across fits."""
        if blocks.row_count == 0:
            raise NotEnoughData("there are no points to cluster")
        if self.start == "random":
            centres = self._draw(blocks, self.clusters, stream=0)
        else:
            centres = self._spread_start(blocks)
        for _ in range(self.iterations):
            previous = centres
            centres = _compute_centroids(compute_cluster_sums(blocks, centres))
            if len(previous) == len(centres):
                if np.linalg.norm(centres - previous, axis=1).max() <= self.tolerance:
                    break
        centres = np.unique(centres + 0.0, axis=0)
        return Centres(centres[compute_cluster_sums(blocks, centres)[:, 0] > 0])

    def _spread_start(self, blocks: RowBlocks) -> np.ndarray:
        candidates = self._draw(blocks, 1, stream=0)
        for stream in range(1, _INIT_STEPS + 1):
            sampled = self._draw(blocks, 2 * self.clusters, stream, far_from=candidates)
            candidates = np.vstack([candidates, sampled])
        weights = compute_cluster_sums(blocks, candidates)[:, 0]
        rng = np.random.default_rng(self.seed)
        trials = (
            self._cluster(candidates, weights, rng) for _ in range(_CANDIDATE_TRIALS)
        )
        return min(
            trials,
            key=lambda centres: compute_squared_distances(centres, candidates).min(
                axis=0
            )
            @ weights,
        )

    def _cluster(
        self, points: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Cluster a small set of weighted points locally, using k-means++ initialization."""
        centres, sampling_weights = points[:0], weights
        while len(centres) < self.clusters and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * compute_squared_distances(centres, points).min(
                axis=0
            )
        for _ in range(_CANDIDATE_STEPS):
            centres = _compute_centroids(_sum_by_cluster(centres, points, weights))
        return centres

    def _draw(
        self,
        blocks: RowBlocks,
        count: int,
        stream: int,
        far_from: np.ndarray | None = None,
    ) -> np.ndarray:
        """Sample distinct points, uniformly or weighted by squared distance to ``far_from``.

        Each point gets an exponentially distributed sort key and the smallest keys are selected,
        so tasks can sample independently.
        """
        seed = self.seed

        def merge_samples(*samples: np.ndarray) -> np.ndarray:
            rows, selected = np.vstack(samples), {}
            for row_idx in rows[:, 0].argsort():
                if len(selected) == count:
                    break
                selected.setdefault(tuple(rows[row_idx, 1:]), row_idx)
            return rows[list(selected.values())]

        def sample_block(block: Block) -> np.ndarray:
            points = to_dense_matrix(block)
            rates = np.ones(len(block.row_ids))
            if far_from is not None:
                rates = compute_squared_distances(far_from, points).min(axis=0)
            exp_variates = -np.log1p(-keyed_uniform(block.row_ids, seed, stream))[
                rates > 0
            ]
            return merge_samples(
                np.column_stack([exp_variates / rates[rates > 0], points[rates > 0]])
            )

        return blocks.fold(sample_block, merge_samples)[:, 1:]


def to_dense_matrix(block: Block) -> np.ndarray:
    """Reshape a block into a dense matrix with one row per point."""
    return block.values.reshape(len(block.row_ids), -1)


def compute_squared_distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, with one row per centre and one column per point."""
    return np.array(
        [np.einsum("pf,pf->p", diffs, diffs) for diffs in (points - c for c in centres)]
    )


def compute_cluster_sums(blocks: RowBlocks, centres: np.ndarray) -> np.ndarray:
    """Return each cluster's point count, sum of squared distances and coordinate sums."""
    shape = len(centres), 2 + centres.shape[1]
    return blocks.accumulate(
        shape,
        lambda sums, block: sums + _sum_by_cluster(centres, to_dense_matrix(block)),
    )


def _sum_by_cluster(
    centres: np.ndarray, points: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    distances = compute_squared_distances(centres, points)
    stats = (np.ones(len(points)), distances.min(axis=0), *points.T)
    cluster_ids = distances.argmin(0)
    return np.column_stack(
        [np.bincount(cluster_ids, weights * stat, len(centres)) for stat in stats]
    )


def _compute_centroids(sums: np.ndarray) -> np.ndarray:
    non_empty = sums[sums[:, 0] > 0]
    return non_empty[:, 2:] / non_empty[:, :1]


def silhouette(blocks: RowBlocks, model: Centres) -> float | None:
    """Return the mean silhouette score using squared distances, or None for a single cluster.

    A point's mean squared distance to a cluster equals its squared distance to the centroid plus
    the cluster's variance, so two passes replace an all-pairs comparison.
    """
    sums = compute_cluster_sums(blocks, model.coordinates)
    centres = model.coordinates[sums[:, 0] > 0]
    sums = sums[sums[:, 0] > 0]
    if len(centres) < 2:
        return None
    total = blocks.accumulate((1,), partial(_accumulate_silhouettes, centres, sums))
    return float(total[0] / blocks.row_count)


def _accumulate_silhouettes(
    centres: np.ndarray, sums: np.ndarray, total: np.ndarray, block: Block
) -> np.ndarray:
    points = to_dense_matrix(block)
    sizes = sums[:, 0]
    means = _compute_centroids(sums)
    variances = (sums[:, 1] / sizes - ((means - centres) ** 2).sum(axis=1)).clip(0)
    mean_distances = compute_squared_distances(means, points) + variances[:, None]
    assigned_idx = compute_squared_distances(centres, points).argmin(axis=0), np.arange(
        len(points)
    )
    num_other_points = sizes[assigned_idx[0]] - 1
    intra_dist = (
        mean_distances[assigned_idx]
        * (num_other_points + 1)
        / np.maximum(num_other_points, 1)
    )
    mean_distances[assigned_idx] = np.inf
    inter_dist = mean_distances.min(axis=0)
    return total + ((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)).sum(
        where=num_other_points > 0
    )


def first_distinct_points(
    points: DataFrame, count: int, key: str = "line_id"
) -> Centres:
    """Return the first ``count`` distinct points by ``key`` as centres, without a full sort."""
    centres: list[list[float]] = []
    while len(centres) < count:
        is_unseen = ~F.array_contains(
            constant_array(centres, "array<double>"), F.col("features")
        )
        next_rows = (
            points.filter(is_unseen)
            .orderBy(key)
            .select("features")
            .take(count - len(centres))
        )
        if not next_rows:
            break
        for row in next_rows:
            if row.features not in centres:
                centres.append(row.features)
    if not centres:
        raise NotEnoughData("there are no points to take centres from")
    return Centres(np.array(centres))
