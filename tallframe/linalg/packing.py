"""Pack sparse rows into blocks of flat arrays for use by NumPy kernels."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallframe.functions.scalars import ColumnOrName
from tallframe.limits import Limits
from tallframe.linalg.arrays import list_lengths, flatten_lists, sum_runs
from tallframe.operators.partitions import Batches

_PACKED_FIELDS = {
    "whole_ids": "array<long>",
    "part_ids": "array<long>",
    "column_ids": "array<long>",
    "entries": "long",
    "arrays": "binary",
}


class Block(NamedTuple):
    """A block of sparse matrix rows, with each row's entries stored contiguously.

    Attributes:
        row_ids: One id per row.
        lengths: The number of entries per row.
        labels: One label per row, if the rows have labels.
        is_part: Whether each row is a fragment of a row that was too long for one task.
        column_ids: The distinct column ids in the block, in ascending order.
        places: The index of each entry's column in ``column_ids``.
        values: The value of each entry.
    """

    row_ids: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray | None
    is_part: np.ndarray
    column_ids: np.ndarray
    places: np.ndarray
    values: np.ndarray

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per entry, along the last axis."""
        return np.repeat(row_values, self.lengths, axis=-1)

    def sum_rows(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row, along the last axis."""
        return sum_runs(entry_values, self.lengths)

    def sum_columns(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by column."""
        return np.bincount(self.places, entry_values, len(self.column_ids)).astype(
            float
        )


def to_sparse_columns(points: DataFrame) -> tuple[Column, Column]:
    """Return the ``columns`` and ``values`` expressions for sparse or dense points.

    Sparse points use ``indices`` and ``entries``; dense points use ``features``.
    """
    if "indices" in points.columns:
        columns = F.col("indices")
        values = F.col("entries")
    else:
        columns = F.transform("features", lambda _, index: index)
        values = F.col("features")
    return columns.alias("columns"), values.alias("values")


def to_matrix_rows(points: DataFrame, key: str, *extra_cols: ColumnOrName) -> DataFrame:
    """Convert dense or sparse points to the input schema of :func:`pack_blocks`."""
    return points.select(
        F.col(key).alias("row_id"), *to_sparse_columns(points), *extra_cols
    )


def entries_per_block(limits: Limits) -> int:
    """Return the target number of entries per block.

    This is a fraction of the per-task row limit because kernels hold several values per entry.
    """
    return max(1, limits.task_rows // 8)


def pack_blocks(rows: DataFrame) -> DataFrame:
    """Pack rows into blocks without a shuffle.

    Each output row holds one block's ids, entry count and serialized ``arrays``.

    Args:
        rows: A DataFrame with ``row_id`` and the arrays ``columns`` and ``values``. It may also
            have ``label``, and ``is_part`` to flag fragments of a long row, which share its id.
    """
    size = entries_per_block(Limits.of(rows.sparkSession))
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PACKED_FIELDS.items()
    )
    return rows.mapInArrow(
        lambda batches: map(_pack_chunk, _chunks(batches, size)), schema
    )


def unpack(arrays: bytes) -> Block:
    """Deserialize a block from a value of the ``arrays`` column."""
    block = Block(*pickle.loads(arrays))
    return block._replace(places=block.places.astype(np.intp))


def _chunks(batches: Batches, target_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of about ``target_size`` entries without splitting rows."""
    pending, remaining = [], target_size
    for batch in batches:
        while batch.num_rows:
            cumulative_sizes = np.cumsum(list_lengths(batch["columns"]) + 1)
            num_rows = min(
                int(np.searchsorted(cumulative_sizes, remaining)) + 1, batch.num_rows
            )
            pending.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining = remaining - cumulative_sizes[num_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining = [], target_size
    if pending:
        yield pa.Table.from_batches(pending)


def _pack_chunk(rows: pa.Table) -> pa.RecordBatch:
    column_ids, column_indices = np.unique(
        flatten_lists(rows["columns"]), return_inverse=True
    )
    has_parts = "is_part" in rows.column_names
    is_part = rows["is_part"].to_numpy() if has_parts else np.zeros(rows.num_rows, bool)
    block = Block(
        row_ids=rows["row_id"].to_numpy().astype(np.int64),
        lengths=list_lengths(rows["columns"]),
        labels=rows["label"].to_numpy() if "label" in rows.column_names else None,
        is_part=is_part,
        column_ids=column_ids.astype(np.int64),
        places=column_indices.astype(np.min_scalar_type(len(column_ids))),
        values=flatten_lists(rows["values"]).astype(float),
    )
    ids = block.row_ids[~is_part], block.row_ids[is_part], block.column_ids
    fields = *ids, len(block.values), pickle.dumps(tuple(block))
    return pa.record_batch([[field] for field in fields], names=list(_PACKED_FIELDS))
