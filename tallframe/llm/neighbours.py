"""Approximate nearest neighbour search by cosine similarity, using LSH collision counting.

Unit vectors are projected onto random directions, and each projection is stored as a sorted array.
A vector collides with a query when it falls in a window centred on the query's projection.
Vectors with enough collisions are verified exactly. To search a larger radius, the windows are
widened, without rehashing, until enough verified vectors lie within it (Huang et al.,
"Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search", 2015).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallframe.functions.scalars import is_finite
from tallframe.limits import Limits
from tallframe.linalg.arrays import as_matrix

_MIN_RADIUS = 1 / 32
# Searches start just below the median radius needed by this many vectors sampled from the shard.
_PROBES = 9
_DIAMETER = 2.0
# Window half-width, in standard deviations of the projection of a vector as long as the radius.
_HALF_WINDOW = 1.2
_CALIBRATION_DRAWS = 4096
# Incrementally counting a vector that enters a window costs as much as this many range checks.
_TESTS_PER_ENTRY = 6
_PROJECTIONS_PER_BATCH = 8
# Smaller query blocks do not justify the cost of sorting a shard again.
_MIN_BLOCK_QUERIES = 64


@dataclass(frozen=True)
class NeighbourSearch:
    """Splits vectors into bounded-size shards and searches each with every block of queries.

    Attributes:
        projections: The number of random projections. More separate near and far vectors better,
            but make collision counting more expensive.
        miss_rate: The probability that a vector exactly at the final radius has too few collisions.
            True neighbours lie within that radius, so recall is at least ``1 - miss_rate``.
        shard_values: The approximate number of values per shard or block, including projections.
    """

    neighbours: int = 5
    projections: int = 128
    miss_rate: float = 0.03
    shard_values: int = 4_000_000
    seed: int = 0

    def search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Find the nearest neighbours of each query.

        Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank``
        (1-based), ``vec_id`` and ``score``, the exact cosine similarity.

        A query's candidates are the vectors with a different id and the same dimension. If there
        are too few, all are returned. Ties go to the smaller id. Rows are ignored if the id is null
        or the vector is null, zero or has a null or non-finite component. Duplicate ids keep only
        their best score. Empty input produces an empty result.
        """
        vectors = _filter_valid_vectors(vectors)
        queries = _filter_valid_vectors(queries)
        total_values = F.coalesce(F.sum(F.col("width") + self.projections), F.lit(0))
        num_shards = max(
            1, math.ceil(vectors.agg(total_values).first()[0] / self.shard_values)
        )
        query_values, query_count = queries.agg(total_values, F.count("*")).first()
        blocks_for_parallelism = 2 * Limits.of(vectors.sparkSession).cores // num_shards
        num_blocks = max(
            math.ceil(query_values / self.shard_values),
            min(blocks_for_parallelism, query_count // _MIN_BLOCK_QUERIES),
            1,
        )

        def group_by_cell(df: DataFrame, shard: Column, block: Column) -> GroupedData:
            assigned_df = df.withColumn("shard", shard).withColumn("block", block)
            cell = F.col("shard") * num_blocks + F.col("block")
            cells = assigned_df.select(*df.columns, cell.cast("int").alias("cell"))
            return cells.repartitionById(num_shards * num_blocks, "cell").groupBy(
                "cell", "width"
            )

        vector_groups = group_by_cell(
            vectors,
            F.pmod(F.xxhash64("vec_id"), num_shards),
            _explode_range(num_blocks),
        )
        query_groups = group_by_cell(
            queries,
            _explode_range(num_shards),
            F.pmod(F.xxhash64("vec_id"), num_blocks),
        )
        candidates = vector_groups.cogroup(query_groups).applyInArrow(
            lambda shard, block: self._search_cell(shard, block),
            "query_id long, vec_id long, score double",
        )
        deduped_df = candidates.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window)
        ranked_df = deduped_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked_df.filter(F.col("rank") <= self.neighbours)

    def _search_cell(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(block):
            dim, shard = shard["width"][0].as_py(), shard.sort_by("vec_id")
            vectors, queries = (
                as_matrix(table["vector"], dim) for table in (shard, block)
            )
            index = CollisionIndex(self, shard["vec_id"].to_numpy(), vectors)
            for query_id, query in zip(block["vec_id"].to_numpy(), queries):
                ids, scores = index.nearest(query_id, query)
                results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )


class CollisionIndex:
    """An index of one shard's sorted projections. ``verified`` counts exact cosine computations."""

    def __init__(
        self, search: NeighbourSearch, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        self._wanted = search.neighbours
        self._ids = ids
        self.verified = 0
        self._repeats = len(ids) - len(np.unique(ids))
        self._vectors, self._norms = _rescale_vectors(vectors)
        rng = np.random.default_rng(search.seed)
        dim = vectors.shape[1]
        self._directions = _directions(rng, search.projections, dim)
        self._reach = _HALF_WINDOW / math.sqrt(dim)

        # Calibrate the threshold from how often unit-length differences collide on these directions.
        samples, norms = _rescale_vectors(
            rng.standard_normal((_CALIBRATION_DRAWS, dim))
        )
        collisions = (
            np.abs(samples @ self._directions.T) <= self._reach * norms[:, None]
        )
        self._threshold = np.quantile(
            collisions.sum(axis=1), search.miss_rate, method="lower"
        )

        # Projections lie in [-1, 1], so offsetting each one lets them share a single sorted array.
        self._lanes = 4.0 * np.arange(search.projections)
        projected = (
            self._directions @ self._vectors.T / self._norms + self._lanes[:, None]
        )
        order = projected.argsort(axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1).ravel()
        self._rows = order.ravel().astype(np.min_scalar_type(len(ids)))
        self._places = np.empty(order.shape, self._rows.dtype)
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)

        self._first_radius = _MIN_RADIUS
        probe_scores = (
            self.nearest(ids[i], vectors[i])[1] for i in rng.choice(len(ids), _PROBES)
        )
        median_radius = np.median([self._radius_of(scores) for scores in probe_scores])
        self._first_radius = max(0.95 * median_radius, _MIN_RADIUS)
        self.verified = 0

    def nearest(
        self, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the nearest vectors found, nearest first."""
        query, norm = _rescale_vectors(query)
        centres = self._directions @ query / norm
        windows = self._windows(centres, 0.0)
        collisions = np.zeros(len(self._ids), np.intp)
        unverified = self._ids != query_id
        ids = self._ids[:0]
        scores = np.empty(0)
        radius = self._first_radius
        while True:
            old_windows = windows
            windows = self._windows(centres, radius)
            collisions = self._recounted(collisions, old_windows, windows)

            rows = np.flatnonzero(unverified & (collisions >= self._threshold))
            unverified[rows] = False
            self.verified += len(rows)
            cosines = np.einsum("rw,w->r", self._vectors[rows], query) / (
                self._norms[rows] * norm
            )
            ids, scores = self._best(
                np.r_[ids, self._ids[rows]], np.r_[scores, cosines]
            )

            if (required_radius := self._radius_of(scores)) <= radius:
                return ids, scores
            radius = min(_next_radius(radius), required_radius)

    def _radius_of(self, scores: np.ndarray) -> float:
        """Return the distance to the k-th neighbour found, or the diameter if there are fewer."""
        if len(scores) < self._wanted:
            return _DIAMETER
        return math.sqrt(np.clip(2 - 2 * scores[-1], 0, 4))

    def _windows(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Return the start and stop index of each window in the sorted projections."""
        half_width = self._reach * radius if radius < _DIAMETER else math.inf
        bounds = np.clip([centres - half_width, centres + half_width], -1.5, 1.5)
        return self._sorted.searchsorted(self._lanes + bounds)

    def _recounted(
        self, counts: np.ndarray, old: np.ndarray, new: np.ndarray
    ) -> np.ndarray:
        """Return each vector's collision count after widening windows from ``old`` to ``new``."""
        starts = np.r_[new[0], old[1]]
        stops = np.r_[old[0], new[1]]
        if (stops - starts).sum() * _TESTS_PER_ENTRY < self._places.size:
            added_rows = [
                self._rows[a:b] for a, b in zip(starts.tolist(), stops.tolist())
            ]
            return counts + np.bincount(
                np.concatenate(added_rows), minlength=len(counts)
            )

        low, size = np.array(
            [new[0] % len(counts), new[1] - new[0]], self._places.dtype
        )[..., None]
        counts = np.zeros(len(counts), np.min_scalar_type(len(low)))
        for batch_start in range(0, len(low), _PROJECTIONS_PER_BATCH):
            batch = slice(batch_start, batch_start + _PROJECTIONS_PER_BATCH)
            # Positions are unsigned, so those before a window wrap around and exceed its size.
            in_window = self._places[batch] - low[batch] < size[batch]
            counts += in_window.view(np.uint8).sum(axis=0, dtype=np.uint8)
        return counts

    def _best(
        self, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((ids, -scores))[: self._wanted + self._repeats]
        first_indices = np.sort(np.unique(ids[order], return_index=True)[1])
        return (
            ids[order[first_indices[: self._wanted]]],
            scores[order[first_indices[: self._wanted]]],
        )


def _next_radius(radius: float) -> float:
    """Double the radius, but take smaller steps near sqrt(2), where unrelated unit vectors lie."""
    return radius + min(radius, max((math.sqrt(2) - radius) / 3, 0.1))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    all_finite = F.forall(vector, lambda x: F.coalesce(is_finite(x), F.lit(False)))
    valid_df = df.filter(
        F.isnotnull("vec_id") & all_finite & F.exists(vector, lambda x: x != 0)
    )
    columns = vector.alias("vector"), F.size(vector).alias("width")
    return valid_df.select(F.col("vec_id").cast("long"), *columns)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and norms scaled by powers of two, so cosines stay exact without overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled, np.sqrt((scaled * scaled).sum(axis=-1))


def _directions(rng: np.random.Generator, count: int, dim: int) -> np.ndarray:
    """Sample unit directions from orthogonal frames to minimize collision count variance."""
    frame_size = min(count, dim)
    frames = np.linalg.qr(
        rng.standard_normal((math.ceil(count / frame_size), dim, frame_size))
    ).Q
    return frames.transpose(0, 2, 1).reshape(-1, dim)[:count]
