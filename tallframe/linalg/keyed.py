"""Model parameters with one vector per id: feature weights, topic counts or latent factors.

The number of vectors grows with the data. They are stored as NumPy arrays if they fit within the
session's broadcast limit and as a DataFrame otherwise, behind a common interface.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tallframe.limits import Limits
from tallframe.linalg.arrays import as_list_array, as_matrix
from tallframe.operators.partitions import Batches
from tallframe.side_tables import SideTable
from tallframe.sources.local import from_arrow
from tallframe.sources.reports import read_json, write_json
from tallframe.storage import RollingCheckpoints, materialize

VECTOR_SCHEMA = StructType(
    [StructField("id", LongType()), StructField("vector", ArrayType(DoubleType()))]
)

# A matrix-to-matrix function that transforms each row independently.
RowWise = Callable[[np.ndarray], np.ndarray]

_SHAPE_FILE = "_shape.json"
# Up to this width, observing the Gramian during the write is cheaper than planning another scan.
_MAX_OBSERVED_WIDTH = 3


def vector_batch(ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Build a ``VECTOR_SCHEMA`` record batch from ids and their vectors."""
    return pa.record_batch({"id": ids, "vector": as_list_array(values)})


def finder(ids: np.ndarray, values: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a vector lookup function that returns zeros for unknown ids.

    ``ids`` must be sorted in ascending order.
    """
    padded = np.vstack([values, np.zeros(values.shape[1])])

    def lookup(query_ids: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(ids, query_ids)
        if len(ids):
            indices[ids.take(indices, mode="clip") != query_ids] = len(ids)
        return padded[indices]

    return lookup


def map_vectors(df: DataFrame, width: int, func: RowWise) -> DataFrame:
    """Apply ``func`` to the vectors of a ``VECTOR_SCHEMA`` DataFrame."""

    def map_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield vector_batch(batch["id"], func(as_matrix(batch["vector"], width)))

    return df.mapInArrow(map_batches, VECTOR_SCHEMA)


def make_vectors(
    ids: DataFrame, initializer: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Build a ``VECTOR_SCHEMA`` DataFrame by applying ``initializer`` to the ``id`` column."""

    def map_batches(batches: Batches) -> Batches:
        return (
            vector_batch(batch["id"], initializer(batch["id"].to_numpy()))
            for batch in batches
        )

    return ids.mapInArrow(map_batches, VECTOR_SCHEMA)


def vector_sum(width: int) -> Column:
    """Return an aggregate expression for the element-wise sum of the ``vector`` column."""
    sums = ", ".join(f"coalesce(sum(vector[{index}]), 0D)" for index in range(width))
    return F.expr(f"array({sums})").alias("vector")


def _gramian_aggregate(width: int) -> Column:
    """Aggregate the ``vector`` column into :meth:`KeyedVectors.gramian`, in row-major order."""
    terms = [*(f"vector[{index}]" for index in range(width)), "1D"]
    sums = ", ".join(f"coalesce(sum({a} * {b}), 0D)" for a in terms for b in terms)
    return F.expr(f"array({sums})").alias("sums")


class KeyedVectors(ABC):
    """A collection of ``count`` vectors of length ``width``, keyed by unique 64-bit ids."""

    count: int
    width: int

    @staticmethod
    def hold(
        df: DataFrame, count: int, width: int, stored: bool = False, share: float = 1.0
    ) -> KeyedVectors:
        """Materialize a ``VECTOR_SCHEMA`` DataFrame, collecting it to the driver if it fits.

        Args:
            stored: Whether ``df`` is already persisted to shared storage.
            share: The fraction of the broadcast limit up to which the vectors are collected.
        """
        if count * width <= share * Limits.of(df.sparkSession).broadcast_values:
            table = df.toArrow().sort_by("id")
            values = as_matrix(table["vector"], width)
            return LocalVectors(df.sparkSession, table["id"].to_numpy(), values)
        return DistributedVectors(df if stored else materialize(df), count, width)

    @staticmethod
    def create(
        ids: DataFrame,
        count: int,
        width: int,
        initializer: Callable[[np.ndarray], np.ndarray],
    ) -> KeyedVectors:
        """Initialize a vector for each of the ``count`` distinct values in the ``id`` column."""
        return KeyedVectors.hold(make_vectors(ids, initializer), count, width)

    @staticmethod
    def load(spark: SparkSession, path: str, share: float = 1.0) -> KeyedVectors:
        """Load vectors written by :meth:`save`. See :meth:`hold` for ``share``."""
        shape = read_json(spark, f"{path}/{_SHAPE_FILE}")
        df = spark.read.schema(VECTOR_SCHEMA).parquet(path)
        return KeyedVectors.hold(
            df, shape["count"], shape["width"], stored=True, share=share
        )

    def save(self, path: str) -> None:
        """Write the vectors to a new Parquet directory."""
        df = self.to_frame()
        df.write.parquet(path)
        shape = {"count": self.count, "width": self.width}
        write_json(df.sparkSession, f"{path}/{_SHAPE_FILE}", shape)

    @abstractmethod
    def to_frame(self) -> DataFrame:
        """Return the vectors as a ``VECTOR_SCHEMA`` DataFrame."""

    @abstractmethod
    def map(self, func: RowWise) -> KeyedVectors:
        """Apply ``func`` to the vectors, preserving their ids. The width may change."""

    def combine(self, weights: Sequence[float]) -> KeyedVectors:
        """Reduce each vector to width 1 by taking the weighted sum of its leading elements."""
        return self.map(
            lambda values: (values[:, : len(weights)] * weights).sum(1, keepdims=True)
        )

    @abstractmethod
    def gramian(self) -> np.ndarray:
        """Return the Gramian ``X.T @ X``, where each row of ``X`` is a vector with 1 appended."""

    @abstractmethod
    def beside(self, other: KeyedVectors) -> KeyedVectors:
        """Concatenate vectors by id with ``other``, which must have the same type and ids."""

    @abstractmethod
    def total(self) -> np.ndarray:
        """Return the element-wise sum of all vectors."""

    @abstractmethod
    def argmax(self) -> np.ndarray:
        """Return the id with the largest value in each dimension, breaking ties by lowest id."""

    @abstractmethod
    def take(self, ids: np.ndarray) -> np.ndarray:
        """Look up the vectors for a small number of ids."""

    def same_as(self, other: KeyedVectors) -> bool:
        """Return whether ``other`` has exactly the same ids and vectors."""
        return (
            self.count == other.count
            and self.to_frame().exceptAll(other.to_frame()).isEmpty()
        )


class LocalVectors(KeyedVectors):
    """In-memory vectors small enough to broadcast. ``ids`` must be sorted in ascending order."""

    def __init__(
        self, spark: SparkSession, ids: np.ndarray, values: np.ndarray
    ) -> None:
        self._spark = spark
        self.ids = ids
        self.values = values
        self.count, self.width = values.shape

    def with_values(self, values: np.ndarray) -> LocalVectors:
        """Return a new instance with the same ids and the given ``values``."""
        return LocalVectors(self._spark, self.ids, values)

    def finder(self) -> Callable[[np.ndarray], np.ndarray]:
        """Build a :func:`finder` lookup. Spark broadcasts its arrays with the task closure."""
        return finder(self.ids, self.values)

    def to_frame(self) -> DataFrame:
        df = from_arrow(self._spark, vector_batch(self.ids, self.values))
        return df.coalesce(Limits.of(self._spark).tasks_for(self.count))

    def map(self, func: RowWise) -> LocalVectors:
        return self.with_values(func(self.values))

    def gramian(self) -> np.ndarray:
        augmented = np.column_stack([self.values, np.ones(self.count)])
        return augmented.T @ augmented

    def beside(self, other: LocalVectors) -> LocalVectors:
        return self.with_values(np.hstack([self.values, other.values]))

    def total(self) -> np.ndarray:
        return self.values.sum(axis=0)

    def argmax(self) -> np.ndarray:
        return self.ids[self.values.argmax(axis=0)]

    def take(self, ids: np.ndarray) -> np.ndarray:
        return self.values[np.searchsorted(self.ids, ids)]

    def same_as(self, other: KeyedVectors) -> bool:
        if not isinstance(other, LocalVectors):
            return super().same_as(other)
        same_ids = np.array_equal(self.ids, other.ids)
        return same_ids and np.array_equal(self.values, other.values, equal_nan=True)


class DistributedVectors(KeyedVectors):
    """DataFrame-backed vectors. ``side_table`` is set if tasks can scan them directly."""

    def __init__(self, df: DataFrame, count: int, width: int) -> None:
        self._frame = df
        self.count = count
        self.width = width
        self.side_table: SideTable | None = None
        self._observed: Observation | None = None

    def stored_in(self, checkpoints: RollingCheckpoints) -> DistributedVectors:
        """Materialize the vectors as the next rolling checkpoint and return the stored copy."""
        df, observation = self._frame, None
        if self.count and self.width <= _MAX_OBSERVED_WIDTH:
            observation = Observation()
            df = df.observe(observation, _gramian_aggregate(self.width))
        stored = DistributedVectors(checkpoints.store(df), self.count, self.width)
        stored._observed = observation
        return stored

    def to_frame(self) -> DataFrame:
        return self._frame

    def map(self, func: RowWise) -> DistributedVectors:
        width = func(np.empty((0, self.width))).shape[1]
        return DistributedVectors(
            map_vectors(self._frame, self.width, func), self.count, width
        )

    def combine(self, weights: Sequence[float]) -> DistributedVectors:
        total = sum(
            F.col("vector")[index] * weight for index, weight in enumerate(weights)
        )
        return DistributedVectors(
            self._frame.select("id", F.array(total).alias("vector")), self.count, 1
        )

    def gramian(self) -> np.ndarray:
        if self._observed is None:
            totals = self._frame.agg(_gramian_aggregate(self.width)).first()
        else:
            totals = self._observed.get
        return np.reshape(totals["sums"], (self.width + 1, self.width + 1))

    def beside(self, other: DistributedVectors) -> DistributedVectors:
        # Checkpoints retain their size estimates, which a join multiplies but a union only adds.
        # Joining in a loop would soon grow the estimate to billions of digits, so use a union.
        other_df = other.to_frame().toDF("id", "other")
        union_df = self._frame.unionByName(other_df, allowMissingColumns=True)
        vector_cols = (F.first(name, ignorenulls=True) for name in ("vector", "other"))
        merged_df = union_df.groupBy("id").agg(F.concat(*vector_cols).alias("vector"))
        return DistributedVectors(
            materialize(merged_df), self.count, self.width + other.width
        )

    def total(self) -> np.ndarray:
        return np.array(self._frame.agg(vector_sum(self.width)).first().vector)

    def argmax(self) -> np.ndarray:
        elements = self._frame.select(
            "id", F.posexplode("vector").alias("position", "value")
        )
        top_ids = elements.groupBy("position").agg(
            F.min_by("id", F.struct(-F.col("value"), "id"))
        )
        return np.array([vector_id for _, vector_id in sorted(top_ids.collect())])

    def take(self, ids: np.ndarray) -> np.ndarray:
        vectors_by_id = dict(
            self._frame.filter(F.col("id").isin(ids.tolist())).collect()
        )
        return np.array([vectors_by_id[vector_id] for vector_id in ids.tolist()])
