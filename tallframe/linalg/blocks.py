"""Sparse rows packed into blocks, for iterative algorithms that make many passes over a matrix.

Each pass supplies every block with the model vectors for its columns. A pass is a single stage over
cached blocks if the model is small enough to broadcast, or if tasks can scan a stored copy for the
vectors they need. Otherwise the model is joined to a precomputed routing table that sends each
vector once to every task that needs it, so even a column present in every row is never a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property, partial, reduce
from itertools import starmap
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallframe.limits import Limits
from tallframe.linalg.arrays import as_matrix, list_lengths
from tallframe.linalg.keyed import (
    VECTOR_SCHEMA,
    KeyedVectors,
    LocalVectors,
    RowWise,
    DistributedVectors,
    finder,
    make_vectors,
    vector_batch,
    vector_sum,
)
from tallframe.linalg.packing import Block, pack_blocks, unpack
from tallframe.operators.partitions import Batches
from tallframe.side_tables import SideTable, tasks_can_scan
from tallframe.storage import RollingCheckpoints, materialize

Cacheable = TypeVar("Cacheable", DataFrame, RDD)
Summary = TypeVar("Summary")

# Takes a block and the vectors of its columns, and returns one vector per row or per column.
Kernel = Callable[[Block, np.ndarray], np.ndarray]
# Like Kernel, but returns a list of (ids, vectors) pairs.
_Emitter = Callable[[Block, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]

# Number of packed entries that cost about as much to process as one DataFrame row.
_ENTRIES_PER_ROW = 8


class RowBlocks:
    """A sparse matrix, materialized once to shared storage and cached inside a ``with`` block.

    Each pass with a distributed result writes one checkpoint. Only the last two are retained, so
    the number of files does not grow with the number of iterations.

    Args:
        rows: The input of :func:`tallframe.linalg.packing.pack_blocks`.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._limits = Limits.of(rows.sparkSession)
        self._blocks = materialize(
            pack_blocks(rows).withColumn("block", F.monotonically_increasing_id())
        )
        self._results = RollingCheckpoints(retained=2)
        self._cached: list[DataFrame | RDD] | None = None

    def __enter__(self) -> RowBlocks:
        self._cached = []
        return self

    def __exit__(self, *exc_info) -> None:
        for data in self._cached:
            data.unpersist()
        self._cached = None

    @property
    def row_ids(self) -> DataFrame:
        """The distinct row ids, in an ``id`` column."""
        whole_ids, part_ids = (
            self._blocks.select(F.explode(name).alias("id"))
            for name in ("whole_ids", "part_ids")
        )
        return whole_ids.union(part_ids.distinct()) if self._size.parts else whole_ids

    @cached_property
    def row_count(self) -> int:
        """The number of rows."""
        return self.row_ids.count() if self._size.parts else self._size.whole

    @cached_property
    def column_count(self) -> int:
        """The number of distinct columns that have an entry."""
        return self._column_ids.count()

    def column_vectors(
        self, width: int, init_fn: Callable[[np.ndarray], np.ndarray]
    ) -> KeyedVectors:
        """Initialize one vector per column by applying ``init_fn`` to the column ids."""
        return KeyedVectors.create(self._column_ids, self.column_count, width, init_fn)

    def row_vectors(
        self,
        width: int,
        init_fn: Callable[[np.ndarray], np.ndarray],
        share: float = 1.0,
    ) -> KeyedVectors:
        """Initialize one vector per row. See :meth:`KeyedVectors.hold` for ``share``."""
        return self._hold_rows(make_vectors(self.row_ids, init_fn), width, share)

    def map_rows(self, vectors: KeyedVectors, kernel: Kernel) -> DataFrame:
        """Apply ``kernel`` and return its per-row vectors as a DataFrame with ``VECTOR_SCHEMA``."""
        return self._emit(
            vectors, lambda block, inputs: [(block.row_ids, kernel(block, inputs))]
        )

    def reduce_rows(
        self,
        vectors: KeyedVectors,
        kernel: Kernel,
        width: int,
        finish: RowWise,
        share: float = 1.0,
    ) -> KeyedVectors:
        """Sum the length-``width`` partial vectors from ``kernel`` by row, then apply ``finish``.

        ``finish`` must return vectors shorter than ``width``. Unsplit rows are finalized map-side.
        The result stays distributed if it exceeds the fraction ``share`` of the broadcast limit.
        """

        def emit(
            block: Block, inputs: np.ndarray
        ) -> list[tuple[np.ndarray, np.ndarray]]:
            ids = block.row_ids
            sums = kernel(block, inputs)
            is_part = block.is_part
            return [
                (ids[~is_part], finish(sums[~is_part])),
                (ids[is_part], sums[is_part]),
            ]

        final_width = finish(np.empty((0, width))).shape[1]
        output_size = self._size.whole * final_width + self._size.parts * width
        collect_limit = share * self._limits.broadcast_values
        if isinstance(vectors, LocalVectors) and 0 < output_size <= collect_limit:
            return self._gather_rows(vectors, emit, finish)

        rows = self._emit(vectors, emit)
        if self._size.parts:
            by_id = rows.repartition(
                self._limits.tasks_for(output_size / _ENTRIES_PER_ROW), "id"
            )
            rows = by_id.mapInArrow(
                partial(_finalize_partial_vectors, width, finish), VECTOR_SCHEMA
            )
        return self._hold_rows(rows, final_width, share)

    def sum_columns(
        self,
        vectors: KeyedVectors,
        kernel: Kernel,
        width: int,
        after: KeyedVectors | None = None,
    ) -> KeyedVectors:
        """Sum the length-``width`` vectors from ``kernel`` by column, across all blocks.

        ``vectors`` must have exactly the ids of :meth:`column_vectors`. If given, ``after`` must have
        the same type and ids, and each sum is appended to its matching vector in the same query.
        """
        if not isinstance(vectors, LocalVectors):
            parts = self._emit(
                vectors, lambda b, inputs: [(b.column_ids, kernel(b, inputs))]
            )
            sums = parts.groupBy("id").agg(vector_sum(width))
            if after is not None:
                # An array-typed aggregate would force sort aggregation instead of hash aggregation.
                prefixes = after.to_frame().toDF("id", "head").hint("shuffle_hash")
                sums = sums.join(prefixes, "id").selectExpr(
                    "id", "concat(head, vector) AS vector"
                )
                width += after.width
            return DistributedVectors(sums, vectors.count, width).stored_in(
                self._results
            )
        ids, values = vectors.ids, vectors.values

        def add_block(acc: np.ndarray, block: Block) -> np.ndarray:
            indices = np.searchsorted(ids, block.column_ids)
            acc[indices] += kernel(block, values[indices])
            return acc

        sums = vectors.with_values(self.accumulate((len(ids), width), add_block))
        return sums if after is None else after.beside(sums)

    def accumulate(
        self,
        shape: tuple[int, ...],
        add_block: Callable[[np.ndarray, Block], np.ndarray],
    ) -> np.ndarray:
        """Fold each partition's blocks into a zeroed array and sum these with ``treeReduce``."""
        if self.row_count == 0:
            return np.zeros(shape)
        sums = self._unpacked.mapPartitions(
            lambda blocks: [reduce(add_block, blocks, np.zeros(shape))]
        )
        tree_depth = math.log(
            sums.getNumPartitions(), self._limits.fan_in(math.prod(shape))
        )
        return sums.treeReduce(np.add, depth=max(1, math.ceil(tree_depth)))

    def fold(
        self,
        summarize: Callable[[Block], Summary],
        merge: Callable[[Summary, Summary], Summary],
    ) -> Summary:
        """Merge small per-block summaries with ``treeReduce``. Requires at least one row."""
        return self._unpacked.map(summarize).treeReduce(merge)

    def _keep(self, data: Cacheable) -> Cacheable:
        if self._cached is not None:
            self._cached.append(data.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        return data

    @cached_property
    def _size(self) -> Row:
        sizes = {
            "whole": F.size("whole_ids"),
            "parts": F.size("part_ids"),
            "entries": "entries",
        }
        totals = (F.sum(size).alias(name) for name, size in sizes.items())
        return self._blocks.agg(*totals).fillna(0).first()

    @cached_property
    def _column_ids(self) -> DataFrame:
        return materialize(
            self._blocks.select(F.explode("column_ids").alias("id")).distinct()
        )

    @property
    def _unpacked_tasks(self) -> int:
        return self._limits.tasks_for(self._size.entries / _ENTRIES_PER_ROW)

    @cached_property
    def _unpacked(self) -> RDD:
        """The blocks as an RDD, which avoids query planning overhead on each short pass."""
        arrays = self._blocks.select("arrays").coalesce(self._unpacked_tasks)
        return self._keep(arrays.rdd.map(itemgetter(0))).map(unpack)

    @cached_property
    def _arrays(self) -> DataFrame:
        return self._keep(self._blocks.select("arrays"))

    @cached_property
    def _bundle_count(self) -> int:
        """The number of block bundles (one per task), sized to fit one vector per entry."""
        return max(
            self._unpacked_tasks, math.ceil(self._size.entries / self._limits.task_rows)
        )

    @cached_property
    def _bundled(self) -> DataFrame:
        """The blocks, bundled round-robin. A block id's upper bits hold its source partition id."""
        partition_count = self._blocks.rdd.getNumPartitions()
        block_index = (
            F.shiftright("block", 33) + F.col("block") % 2**33 * partition_count
        )
        return self._blocks.withColumn(
            "bundle", (block_index % self._bundle_count).cast("int")
        )

    @cached_property
    def _arrays_by_bundle(self) -> DataFrame:
        return self._keep(self._by_bundle(self._bundled.select("bundle", "arrays")))

    @cached_property
    def _routes(self) -> DataFrame:
        """The routing table from each column ``id`` to the ``bundles`` that need its vector."""
        bundle_columns = self._bundled.select(
            "bundle", F.explode("column_ids").alias("id")
        )
        by_id = bundle_columns.repartition(self._bundle_count, "id").groupBy("id")
        return self._keep(by_id.agg(F.collect_set("bundle").alias("bundles")))

    def _by_bundle(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._bundle_count, "bundle").sortWithinPartitions(
            "bundle"
        )

    def _hold_rows(self, rows: DataFrame, width: int, share: float) -> KeyedVectors:
        checkpoint_df = self._results.store(rows)
        vectors = KeyedVectors.hold(
            checkpoint_df, self.row_count, width, stored=True, share=share
        )
        if isinstance(vectors, DistributedVectors) and tasks_can_scan(
            rows.sparkSession, vectors.count
        ):
            vectors.side_table = SideTable.of(checkpoint_df)
        return vectors

    def _gather_rows(
        self, vectors: LocalVectors, emit: _Emitter, finish: RowWise
    ) -> LocalVectors:
        lookup = vectors.finder()
        emitted = self._unpacked.map(
            lambda block: emit(block, lookup(block.column_ids))
        ).collect()
        (whole_ids, finalized), (part_ids, parts) = (
            map(np.concatenate, zip(*pairs)) for pairs in zip(*emitted)
        )
        split_ids, sums = _sum_partial_vectors(part_ids, parts)
        ids = np.concatenate([whole_ids, split_ids])
        values = np.vstack([finalized, finish(sums)])
        order = np.argsort(ids)
        return LocalVectors(self._blocks.sparkSession, ids[order], values[order])

    def _emit(self, vectors: KeyedVectors, emit: _Emitter) -> DataFrame:
        """Run one pass and return ``VECTOR_SCHEMA`` rows. Missing column vectors default to zeros."""
        if isinstance(vectors, LocalVectors):
            return self._broadcast_pass(vectors, emit)
        if vectors.side_table is not None:
            return self._scanning_pass(vectors.side_table, vectors.width, emit)
        return self._joined_pass(vectors, emit)

    def _broadcast_pass(self, vectors: LocalVectors, emit: _Emitter) -> DataFrame:
        lookup = vectors.finder()

        def process_partition(batches: Batches) -> Batches:
            for batch in batches:
                for block in map(unpack, batch["arrays"].to_pylist()):
                    yield from starmap(
                        vector_batch, emit(block, lookup(block.column_ids))
                    )

        return self._arrays.mapInArrow(process_partition, VECTOR_SCHEMA)

    def _scanning_pass(self, table: SideTable, width: int, emit: _Emitter) -> DataFrame:
        def process_partition(batches: Batches) -> Batches:
            blocks = [
                unpack(packed.as_py())
                for batch in batches
                for packed in batch["arrays"]
            ]
            if not blocks:
                return
            codes, unique_ids = pd.factorize(
                np.concatenate([block.column_ids for block in blocks])
            )
            values = np.zeros((len(unique_ids), width))
            for indices, batch in table.matches("id", unique_ids):
                values[indices] = as_matrix(batch["vector"], width)
            for block in blocks:
                block_codes, codes = np.split(codes, [len(block.column_ids)])
                yield from starmap(
                    vector_batch, emit(block, values.take(block_codes, axis=0))
                )

        return self._arrays_by_bundle.mapInArrow(process_partition, VECTOR_SCHEMA)

    def _joined_pass(self, vectors: KeyedVectors, emit: _Emitter) -> DataFrame:
        width = vectors.width

        def process_bundle(block_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            vector_table = vector_table.sort_by("id")
            lookup = finder(
                vector_table["id"].to_numpy(), as_matrix(vector_table["vector"], width)
            )
            blocks = map(unpack, block_table["arrays"].to_pylist())
            emitted = (
                pair
                for block in blocks
                for pair in emit(block, lookup(block.column_ids))
            )
            return pa.Table.from_batches(starmap(vector_batch, emitted))

        routed_vectors = self._routes.join(
            vectors.to_frame().hint("shuffle_hash"), "id"
        )
        bundle_vectors = routed_vectors.select(
            F.explode("bundles").alias("bundle"), "id", "vector"
        )
        bundle_vectors = self._by_bundle(bundle_vectors).groupBy("bundle")
        cogrouped = self._arrays_by_bundle.groupBy("bundle").cogroup(bundle_vectors)
        return cogrouped.applyInArrow(process_bundle, VECTOR_SCHEMA)


def _sum_partial_vectors(
    ids: np.ndarray, parts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_ids, inverse_indices = np.unique(ids, return_inverse=True)
    sums = np.zeros((len(unique_ids), parts.shape[1]))
    np.add.at(sums, inverse_indices, parts)
    return unique_ids, sums


def _finalize_partial_vectors(width: int, finish: RowWise, batches: Batches) -> Batches:
    """Sum length-``width`` vectors by id and apply ``finish``. Shorter ones are already final."""
    ids = np.empty(0, np.int64)
    sums = np.empty((0, width))
    for batch in batches:
        is_part = list_lengths(batch["vector"]) == width
        yield batch.filter(~is_part)
        parts = batch.filter(is_part)
        ids = np.concatenate([ids, parts["id"].to_numpy()])
        ids, sums = _sum_partial_vectors(
            ids, np.vstack([sums, as_matrix(parts["vector"], width)])
        )
    if len(ids):
        yield vector_batch(ids, finish(sums)).cast(batch.schema)
