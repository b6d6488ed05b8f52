"""Compute A^T A without replicating rows: each cell is shuffled once, into a column group.

Each task is assigned one group and scans the others sequentially from shared storage. It holds two
groups in memory, plus one chunk of their products and, for top-k queries, the current best pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallframe.linalg.arrays import expand_runs
from tallframe.linalg.tallies import (
    RANK_DECIMALS,
    RANK_SLACK,
    contenders,
    find_equal_runs,
    portions,
    rank_within_groups,
    positions_within_runs,
    sum_by_key,
)
from tallframe.operators.partitions import Batches
from tallframe.side_tables import SideTable, tasks_can_scan
from tallframe.storage import new_storage_path

PAIR_SCHEMA = "col_a long, col_b long, n_common long, dot double"
_RANKED_SCHEMA = f"{PAIR_SCHEMA}, rank int not null"


def grouped_products(
    cells: DataFrame, group_count: int, count: int | None, normalize: bool = False
) -> DataFrame | None:
    """Compute pairwise column dot products as rows of ``PAIR_SCHEMA``.

    Returns all pairs with ``col_a < col_b`` or, if ``count`` is set, each column's top ``count``
    pairs with their ``rank``. With ``normalize``, columns are first scaled to unit L2 norm.
    Returns None if column skew makes a group too large for one task.
    """
    spark = cells.sparkSession
    path = new_storage_path(cells.sparkSession, "table")
    group = F.pmod(F.hash("col_idx"), F.lit(group_count))
    cells = cells.select("row_idx", "col_idx", F.col("cell_value").cast("double"))
    grouped_df = cells.repartitionById(group_count, group).withColumn("group", group)
    grouped_df.sortWithinPartitions("group", "row_idx").write.partitionBy(
        "group"
    ).parquet(path)
    stored_df = spark.read.schema(grouped_df.schema).parquet(path)
    max_group_size = stored_df.groupBy("group").count().agg(F.max("count")).first()[0]
    if not tasks_can_scan(spark, max_group_size):
        return None
    groups = SideTable.of(stored_df).partitions()

    def multiply_partition(batches: Batches) -> Batches:
        for batch in batches:
            for group_index in batch["id"].to_pylist():
                yield from multiply_group(groups[group_index], groups, count, normalize)

    schema = PAIR_SCHEMA if count is None else _RANKED_SCHEMA
    return spark.range(len(groups), numPartitions=len(groups)).mapInArrow(
        multiply_partition, schema
    )


def multiply_group(
    group: SideTable,
    groups: list[SideTable],
    count: int | None,
    normalize: bool = False,
) -> Batches:
    """Run one :func:`grouped_products` task, yielding the rows whose ``col_a`` is in ``group``."""
    left = _ColumnMajorGroup(_RowMajorGroup(group, normalize))
    products = (
        pairs
        for right in groups
        for pairs in left.times(_RowMajorGroup(right, normalize))
    )
    for pairs in (
        products if count is None else [_select_top_k_pairs(products, left.ids, count)]
    ):
        decoded = pairs._replace(col_a=left.ids[pairs.col_a])
        if count is None:
            yield pa.record_batch(decoded.take(decoded.col_a < decoded.col_b)._asdict())
        else:
            # NaN ranks above every number, as it does in Spark.
            dots = np.where(np.isnan(decoded.dot), np.inf, decoded.dot)
            order, ranks = rank_within_groups(decoded.col_a, dots, decoded.col_b)
            yield pa.record_batch(decoded.take(order)._asdict() | {"rank": ranks})


class _PairSums(NamedTuple):
    """Fully aggregated sums per column pair. ``col_a`` is the column's index within its group."""

    col_a: np.ndarray
    col_b: np.ndarray
    n_common: np.ndarray
    dot: np.ndarray

    def take(self, indices: np.ndarray) -> _PairSums:
        return self._make(field[indices] for field in self)


class _RowMajorGroup:
    """A column group sorted by row. ``codes`` holds each cell's column as an index into ``ids``."""

    def __init__(self, group: SideTable, normalize: bool) -> None:
        rows, columns, values = pa.Table.from_batches(group.batches()).columns
        rows = rows.to_numpy()
        columns = columns.to_numpy()
        columns, self.ids = pd.factorize(columns)
        values = _normalize_columns(columns, values) if normalize else values.to_numpy()
        if (rows[1:] < rows[:-1]).any():
            order = rows.argsort(kind="stable")
            rows = rows[order]
            columns = columns[order]
            values = values[order]
        self.starts, self.lengths = find_equal_runs(rows)
        self.rows, self.values = rows[self.starts], values
        self.codes = columns.astype(np.min_scalar_type(len(self.ids)))


def _normalize_columns(codes: np.ndarray, values: pa.ChunkedArray) -> np.ndarray:
    """Scale complete columns to unit L2 norm. Nulls and zero-norm columns become NaN."""
    with np.errstate(over="ignore", invalid="ignore"):
        norms = np.sqrt(np.bincount(codes, values.fill_null(0).to_numpy() ** 2))
        divisors = np.where(norms == 0, np.nan, norms)[codes]
        return np.divide(values.to_numpy(), divisors, out=divisors)


class _ColumnMajorGroup:
    """A column group sorted by column code."""

    def __init__(self, cells: _RowMajorGroup) -> None:
        order = cells.codes.argsort(kind="stable")
        self.ids, self._rows = cells.ids, cells.rows
        self._codes = cells.codes[order]
        self._values = cells.values[order]
        self._row_of = np.arange(len(cells.rows), dtype=np.int32).repeat(cells.lengths)[
            order
        ]

    def times(self, other: _RowMajorGroup) -> Iterator[_PairSums]:
        """Yield dot products with the columns of ``other`` in chunks, ordered by ``col_a``."""
        other_row_indices = other.rows.searchsorted(self._rows).astype(np.int32)
        is_common = other.rows.take(other_row_indices, mode="clip") == self._rows
        left_idx = np.flatnonzero(is_common[self._row_of])
        rows = other_row_indices[self._row_of[left_idx]]
        width = len(other.ids)
        codes = self._codes[left_idx]
        lengths = other.lengths[rows]
        for chunk in portions(codes, lengths):
            right_idx = expand_runs(other.starts[rows[chunk]], lengths[chunk])
            columns = codes[chunk].astype(np.int64)
            keys = ((columns - columns[0]) * width).repeat(
                lengths[chunk]
            ) + other.codes[right_idx]
            terms = (
                self._values[left_idx[chunk]].repeat(lengths[chunk])
                * other.values[right_idx]
            )
            keys, n_common, dots = sum_by_key(keys, terms)
            col_a = keys // width
            yield _PairSums(
                col_a + columns[0], other.ids[keys - col_a * width], n_common, dots
            )


def _select_top_k_pairs(
    products: Iterable[_PairSums], ids: np.ndarray, count: int
) -> _PairSums:
    """Return the top-k pairs per column, pruning early any below its current k-th best score."""
    thresholds = np.full(len(ids), -np.inf)
    candidates = [_PairSums(*np.empty((3, 0), np.int64), np.empty(0))]
    pending_count = 0
    for pairs in products:
        is_excluded = (pairs.dot < thresholds[pairs.col_a]) | (
            pairs.col_b == ids[pairs.col_a]
        )
        pairs = pairs.take(np.flatnonzero(~is_excluded))
        candidates.append(pairs.take(contenders(pairs.col_a, pairs.dot, count)))
        pending_count += len(candidates[-1].dot)
        if pending_count > len(candidates[0].dot):
            top_k = _merged(candidates, count)
            kth_best = top_k.take(positions_within_runs(top_k.col_a) == count - 1)
            thresholds[kth_best.col_a] = kth_best.dot - RANK_SLACK
            candidates, pending_count = [top_k], 0
    return _merged(candidates, count)


def _merged(chunks: list[_PairSums], count: int) -> _PairSums:
    pairs = _PairSums(*map(np.concatenate, zip(*chunks)))
    order = np.lexsort((pairs.col_b, -pairs.dot.round(RANK_DECIMALS), pairs.col_a))
    return pairs.take(order[positions_within_runs(pairs.col_a[order]) < count])
