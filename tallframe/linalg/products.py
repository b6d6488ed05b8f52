"""Tiled computation of the column inner products, ``A.T @ A``, of a very wide sparse matrix.

Each tile owns a subset of the columns and receives, as packed arrays, the rows with entries in
them. Products are aggregated in memory, so the pairs within a row are never exploded into
DataFrame rows, and a top-k search emits only its top candidates. Each additional tile replicates
more rows, so only enough tiles are used to fit in memory and occupy idle cores.

No input is truncated. A skewed column that is too large for one tile is sharded by row across
several tiles, whose partial sums are merged. Very long rows are split into stripes of partner
columns, the ``col_b`` side of each pair.

A matrix with more cells than fit in one task is multiplied without row replication by
:mod:`~tallframe.linalg.column_groups`, provided that scanning it once per group is cheaper.
Top-k searches do this for smaller matrices too, as replicated rows would dominate their shuffle.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallframe.functions.scalars import is_finite
from tallframe.limits import Limits
from tallframe.linalg.arrays import expand_runs, list_lengths, flatten_lists
from tallframe.linalg.column_groups import PAIR_SCHEMA, grouped_products
from tallframe.linalg.tallies import RANK_DECIMALS
from tallframe.operators.joins import broadcast_if_small, lookup_join, many_to_many_join
from tallframe.operators.rows import filter_without_pushdown
from tallframe.side_tables import MAX_SCAN_RATIO, tasks_can_scan
from tallframe.storage import materialize

_CELL_FIELDS = ["col_idx", "cell_value"]
# Products and packed cells are cheaper than rows, so tiles scale the task row limit by these.
_PRODUCTS_PER_ROW = 4
_CELLS_PER_ROW = 8


class Products(NamedTuple):
    """One column's co-occurrence counts and dot products with each partner column ``col_b``."""

    col_b: np.ndarray
    n_common: np.ndarray
    dot: np.ndarray


# Takes a column's fully aggregated products with all others and returns the indices to keep.
Selection = Callable[[Products], np.ndarray]


class ColumnTotals:
    """Per-column ``norm`` and ``column_size``, joined to the materialized input as ``cells``.

    ``bare_cells`` holds the same cells without these statistics and can be read without a join.
    """

    def __init__(self, cells: DataFrame) -> None:
        cells = materialize(
            cells.select("row_idx", F.col("col_idx").cast("long"), "cell_value")
        )
        norm = F.sqrt(F.sum(F.col("cell_value") * F.col("cell_value"))).alias("norm")
        totals = cells.groupBy("col_idx").agg(norm, F.count("*").alias("column_size"))
        self._totals = materialize(totals)
        size_stats = self._totals.agg(F.count("*"), F.max("column_size"))
        self.column_count, self.largest_column = size_stats.first()
        self._values = 3 * self.column_count
        self.bare_cells = cells
        self.cells = lookup_join(cells, self._totals, ["col_idx"], "left", self._values)

    def with_norm(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """Left-join the column norms to ``rows`` as ``name``, using ``column`` as the join key."""
        norms = self._totals.select("col_idx", "norm").toDF(column, name)
        return rows.join(broadcast_if_small(norms, self._values), column, "left")


def column_products(
    cells: DataFrame, count: int | None = None, unscaled: ColumnTotals | None = None
) -> DataFrame:
    """Compute ``(col_a, col_b, n_common, dot)`` rows from cells that include ``column_size``.

    Args:
        count: The number of largest products to keep per column, with a 1-based ``rank`` and
            ties broken by lowest id. If omitted, all pairs with ``col_a < col_b`` are returned.
        unscaled: The original matrix whose columns were L2-normalized to produce ``cells``.
            Column groups hold entire columns, so they can normalize the raw cells themselves.
            Raw cells need no join, and ratings or counts compress far better than scaled values.
    """
    max_pairs = count * unscaled.column_count if count and unscaled else 0
    get_profile = cache(partial(_RowSizeProfile.of, cells))
    estimated_groups = _group_count_from_totals(unscaled, max_pairs) if max_pairs else 0
    if num_groups := estimated_groups or get_profile().group_count(cells, max_pairs):
        input_cells = unscaled.bare_cells if unscaled else cells
        pairs = grouped_products(
            input_cells, num_groups, count, normalize=unscaled is not None
        )
        if pairs is not None:
            return pairs
    tiling = _Tiling.of(get_profile(), Limits.of(cells.sparkSession))
    selector = None if count is None else partial(_top_k_partner_indices, count)
    tiled = cells.withColumns({"tile": tiling.tile(), "stripe": tiling.stripe()})
    distribute = (
        _distribute_stripes(tiled)
        if tiling.stripes > 1
        else _distribute_rows(tiled, tiling)
    )
    pairs = _multiply_tiles(distribute(lambda tile: tile >= 0), tiling, selector)
    if tiling.has_crowded_columns:
        keep_all = selector and (lambda products: np.arange(len(products.col_b)))
        partials = _multiply_tiles(
            distribute(lambda tile: tile < 0), tiling, keep_all
        ).groupBy("col_a", "col_b")
        pairs = pairs.union(partials.agg(F.sum("n_common"), F.sum("dot")))
    return pairs if count is None else _top_k_across_tiles(pairs, count)


def _group_count_from_totals(totals: ColumnTotals, max_pairs: int) -> int:
    """Return the group count for a top-k search, or 0 to defer to ``_RowSizeProfile``.

    Profiling shuffles one count per row and task, which this shortcut avoids. Equal row lengths
    minimize the number of products, so grouping that is worthwhile at the mean length is
    worthwhile for any distribution. Null row ids, or cells whose cosines may be undefined,
    require the profile.
    """
    cells = totals.bare_cells
    square = F.col("cell_value") * F.col("cell_value")
    is_valid = F.isnotnull("row_idx") & is_finite(square) & (square > 0)
    counts = cells.agg(
        F.count("*"), F.count_if(is_valid), F.approx_count_distinct("row_idx")
    )
    num_cells, num_valid, num_rows = counts.first()
    num_groups = Limits.of(cells.sparkSession).tasks_for(num_cells + max_pairs)
    has_int_ids = isinstance(cells.schema["row_idx"].dataType, IntegralType)
    is_cheaper = num_groups > 1 and num_groups * num_rows <= MAX_SCAN_RATIO * num_cells
    if num_valid < num_cells or not (has_int_ids and is_cheaper):
        return 0
    return (
        num_groups if tasks_can_scan(cells.sparkSession, totals.largest_column) else 0
    )


def _top_k_across_tiles(pairs: DataFrame, count: int) -> DataFrame:
    score = F.round("dot", RANK_DECIMALS)
    rank = F.row_number().over(
        Window.partitionBy("col_a").orderBy(score.desc(), "col_b")
    )
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= count)


def _top_k_partner_indices(count: int, products: Products) -> np.ndarray:
    scores = np.round(products.dot, RANK_DECIMALS)
    if len(scores) <= count:
        return np.arange(len(scores))
    candidates = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return candidates[
        np.lexsort((products.col_b[candidates], -scores[candidates]))[:count]
    ]


class _RowSizeProfile(NamedTuple):
    """Row statistics, bucketed by the base-2 logarithm of the row length.

    Attributes:
        entries: The total number of cells in each bucket.
        lengths: The maximum row length in each bucket.
        crowding: The maximum ``column_size`` in each bucket.
        unnamed: The number of rows with a null id in each bucket.
    """

    entries: np.ndarray
    lengths: np.ndarray
    crowding: np.ndarray
    unnamed: np.ndarray

    @classmethod
    def of(cls, cells: DataFrame) -> _RowSizeProfile:
        row_stats = cells.groupBy("row_idx").agg(
            F.count("*").alias("length"), F.max("column_size").alias("crowding")
        )
        bucket_stats = row_stats.groupBy(F.floor(F.log2("length"))).agg(
            F.sum("length"),
            F.max("length"),
            F.max("crowding"),
            F.count_if(F.isnull("row_idx")),
        )
        return cls(*np.array(bucket_stats.collect() or [[1] * 5], float).T[1:])

    def group_count(self, cells: DataFrame, max_pairs: int) -> int:
        """Return the number of column groups to use, or 0 if tiling is the better strategy."""
        limits = Limits.of(cells.sparkSession)
        num_cells = self.entries.sum()
        num_groups = limits.tasks_for(num_cells + max_pairs)
        has_int_ids = isinstance(cells.schema["row_idx"].dataType, IntegralType)
        is_cheaper = num_groups * num_cells <= MAX_SCAN_RATIO * (
            self.entries @ self.lengths
        )
        if (
            num_cells <= limits.task_rows
            or self.unnamed.any()
            or not (has_int_ids and is_cheaper)
        ):
            return 0
        return (
            num_groups if tasks_can_scan(cells.sparkSession, self.crowding.max()) else 0
        )


@dataclass(frozen=True)
class _Tiling:
    """A partitioning of the product into ``tiles`` of columns by ``stripes`` of partner columns.

    Attributes:
        column_capacity: The approximate number of cells from a single column that fill a tile.
        has_crowded_columns: Whether any column is skewed, i.e. exceeds ``column_capacity``.
    """

    tiles: int
    stripes: int
    column_capacity: float
    has_crowded_columns: bool

    @classmethod
    def of(cls, shape: _RowSizeProfile, limits: Limits) -> _Tiling:
        entries, lengths, column_sizes, _ = shape

        def fits_in_memory(num_tasks: int) -> bool:
            cells_per_task = entries @ (1 - (1 - 1 / num_tasks) ** lengths)
            return cells_per_task <= limits.task_rows * _CELLS_PER_ROW

        tasks_for_memory = bisect_left(range(2**31), True, lo=1, key=fits_in_memory)
        tasks_for_cores = min(
            limits.tasks_for(entries @ lengths / _PRODUCTS_PER_ROW), limits.cores
        )
        num_tasks = max(tasks_for_memory, tasks_for_cores)
        # Each stripe of a row is replicated by a single task, once per tile that the row touches.
        copied_cells = lengths.max() * min(lengths.max(), num_tasks)
        num_stripes = math.ceil(
            math.sqrt(copied_cells / (limits.task_rows * _PRODUCTS_PER_ROW))
        )
        num_tiles = math.ceil(num_tasks / num_stripes)
        capacity = float(entries.sum()) / num_tiles
        return cls(num_tiles, num_stripes, capacity, column_sizes.max() > capacity)

    def tile(self) -> Column:
        """Return each cell's tile id. Skewed columns use separate tiles with negative ids."""
        shards = F.least(
            F.ceil(F.col("column_size") / self.column_capacity), F.lit(self.tiles)
        )
        tile = F.pmod(
            F.hash("col_idx") + F.pmod(F.xxhash64("row_idx"), shards), F.lit(self.tiles)
        )
        return (tile - F.when(shards > 1, self.tiles).otherwise(0)).cast("int")

    def stripe(self) -> Column:
        """Return each cell's stripe id for the partner side of the product."""
        return F.pmod(F.xxhash64("col_idx"), F.lit(self.stripes))


# Takes a predicate on tile ids. For each matrix row, matching ``tile`` and ``stripe``, it returns
# the tile's ``owned`` cells and their ``partners``. Both arrays are sorted by column id.
_TileDistributor = Callable[[Callable[[Column], Column]], DataFrame]


def _collect_sorted_cells(*extra_cols: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*_CELL_FIELDS, *extra_cols)))


def _distribute_rows(tiled: DataFrame, tiling: _Tiling) -> _TileDistributor:
    """Return a distributor that builds each unsplit row once and replicates it without a join."""
    rows = tiled.groupBy("row_idx", "stripe").agg(
        _collect_sorted_cells("tile").alias("partners")
    )
    rows = materialize(rows) if tiling.has_crowded_columns else rows

    def distribute(predicate: Callable[[Column], Column]) -> DataFrame:
        tiles = F.filter(F.array_distinct("partners.tile"), predicate)
        owned = F.filter("partners", lambda cell: cell.tile == F.col("tile"))
        return rows.withColumn("tile", F.explode(tiles)).withColumn("owned", owned)

    return distribute


def _distribute_stripes(tiled: DataFrame) -> _TileDistributor:
    owned = materialize(
        tiled.groupBy("row_idx", "tile").agg(_collect_sorted_cells().alias("owned"))
    )
    stripes = materialize(
        tiled.groupBy("row_idx", "stripe").agg(
            _collect_sorted_cells().alias("partners")
        )
    )
    return lambda predicate: many_to_many_join(
        owned.filter(predicate(owned.tile)), stripes, ["row_idx"]
    )


def _multiply_tiles(
    df: DataFrame, tiling: _Tiling, selector: Selection | None
) -> DataFrame:
    if selector is None:
        first = F.col("owned")[0]["col_idx"]
        last = F.element_at("partners", -1)["col_idx"]
        pruned = F.filter("partners", lambda cell: cell.col_idx > first)
        df = filter_without_pushdown(df, first < last, ["owned"]).withColumn(
            "partners", pruned
        )
    task_id = (
        (F.col("tile") * tiling.stripes + F.col("stripe")).cast("int").alias("task")
    )
    return (
        df.select(task_id, "owned", *(f"partners.{name}" for name in _CELL_FIELDS))
        .repartitionById(tiling.tiles * tiling.stripes, "task")
        .groupBy("task")
        .applyInArrow(lambda rows: _multiply_tile(rows, selector), PAIR_SCHEMA)
    )


class _PartnerRows:
    """A tile's input rows in CSR layout, with column ids dictionary-encoded in ascending order."""

    def __init__(self, rows: pa.Table) -> None:
        self.bounds = np.r_[0, np.cumsum(list_lengths(rows["col_idx"]))]
        self._values = flatten_lists(rows["cell_value"])
        columns = pc.list_flatten(rows["col_idx"])
        self._ids = np.sort(columns.unique().to_numpy())
        self._codes = pc.index_in(columns, pa.array(self._ids)).to_numpy()

    def after(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the offset where higher column ids start, for each (row, column) pair."""
        base_keys = np.arange(len(self.bounds) - 1) * len(self._ids)
        cell_keys = np.repeat(base_keys, np.diff(self.bounds)) + self._codes
        return cell_keys.searchsorted(
            base_keys[rows] + self._ids.searchsorted(columns, "right")
        )

    def times(
        self, starts: np.ndarray, stops: np.ndarray, values: np.ndarray
    ) -> Products:
        """Multiply each cell range by its entry in ``values`` and aggregate by partner column."""
        entries = expand_runs(starts, stops - starts)
        codes = self._codes[entries]
        products = self._values[entries] * np.repeat(values, stops - starts)
        # With few products, sorting is cheaper than counting in a dense array over all columns.
        if 16 * len(codes) < len(self._ids):
            matched, inverse, n_common = np.unique(
                codes, return_inverse=True, return_counts=True
            )
            dots = np.bincount(inverse, products)
        else:
            counts = np.bincount(codes)
            matched = np.flatnonzero(counts > 0)
            n_common = counts[matched]
            dots = np.bincount(codes, products)[matched]
        return Products(self._ids[matched], n_common, dots.astype(float))


def _multiply_tile(rows: pa.Table, selector: Selection | None) -> pa.Table:
    partner_rows = _PartnerRows(rows)
    owned = pa.Table.from_struct_array(pc.list_flatten(rows["owned"]))
    columns, values = (owned[name].to_numpy() for name in _CELL_FIELDS)
    row_idx = np.repeat(np.arange(rows.num_rows), list_lengths(rows["owned"]))
    starts = (
        partner_rows.bounds[row_idx]
        if selector
        else partner_rows.after(row_idx, columns)
    )
    stops = partner_rows.bounds[row_idx + 1]
    sort_order = np.argsort(columns, kind="stable")

    results = []
    for cell_idx in np.split(
        sort_order, np.flatnonzero(np.diff(columns[sort_order])) + 1
    ):
        column = columns[cell_idx[0]]
        products = partner_rows.times(
            starts[cell_idx], stops[cell_idx], values[cell_idx]
        )
        if selector:
            products = _take_products(products, products.col_b != column)
            products = _take_products(products, selector(products))
        results.append([np.full(len(products.col_b), column), *products])
    names = ["col_a", *Products._fields]
    return pa.table([np.concatenate(chunks) for chunks in zip(*results)], names=names)


def _take_products(products: Products, indexer: np.ndarray) -> Products:
    return Products(*(field[indexer] for field in products))
