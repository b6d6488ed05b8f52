"""Sparse matrices of any size in coordinate (COO) format: ``(row_idx, col_idx, cell_value)``.

Indices are zero-based, ranges are inclusive, and cells that are not stored are implicit zeros.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallframe.functions.scalars import is_finite
from tallframe.linalg.patterns import constant, tabulate

ROW = "row_idx"
COLUMN = "col_idx"
VALUE = "cell_value"

Shape = tuple[int, int]
Span = tuple[int, int]
CellFunction = Callable[[Column, Column], Column]


class SparseMatrix:
    """An immutable sparse matrix. Slicing, stacking and reshaping are projections of its cells.

    Args:
        cells: One row per stored coordinate. Explicit zeros are allowed.
        shape: Row and column counts. Inferred lazily if omitted.
    """

    def __init__(self, cells: DataFrame, shape: Shape | None = None) -> None:
        self.cells = cells.select(ROW, COLUMN, VALUE)
        self._shape = shape
        # Unaggregated entries that sum to the cells. Summing these directly avoids a shuffle.
        self._terms = self.cells

    @classmethod
    def from_entries(
        cls, entries: DataFrame, shape: Shape | None = None
    ) -> SparseMatrix:
        """Sum entries by coordinate, dropping those with an invalid index or non-finite value."""
        has_valid_indices = (F.col(ROW) >= 0) & (F.col(COLUMN) >= 0)
        terms = entries.select(ROW, COLUMN, VALUE).filter(
            has_valid_indices & is_finite(VALUE)
        )
        matrix = cls(terms.groupBy(ROW, COLUMN).agg(F.sum(VALUE).alias(VALUE)), shape)
        matrix._terms = terms
        return matrix

    @classmethod
    def from_vectors(
        cls, df: DataFrame, index_col: str, vector_col: str
    ) -> SparseMatrix:
        """Build a matrix from row indices in ``index_col`` and row vectors in ``vector_col``."""
        entries = df.select(
            F.col(index_col).alias(ROW), F.posexplode(vector_col).alias(COLUMN, VALUE)
        )
        return cls.from_entries(entries.withColumn(COLUMN, F.col(COLUMN).cast("long")))

    @classmethod
    def from_diagonal(
        cls, df: DataFrame, index_col: str, value_col: str
    ) -> SparseMatrix:
        """Build a diagonal matrix from a DataFrame of indices and values."""
        return cls.from_entries(
            df.select(index_col, index_col, value_col).toDF(ROW, COLUMN, VALUE)
        )

    @property
    def shape(self) -> Shape:
        """The declared shape, or the maximum stored indices plus one."""
        if self._shape is None:
            max_row, max_col = self._terms.agg(F.max(ROW), F.max(COLUMN)).first()
            self._shape = (0, 0) if max_row is None else (max_row + 1, max_col + 1)
        return self._shape

    def _where(self, condition: Column) -> SparseMatrix:
        return SparseMatrix(self.cells.filter(condition), self._shape)

    def _moved(self, row_shift: int, col_shift: int) -> DataFrame:
        return self.cells.withColumns(
            {ROW: F.col(ROW) + row_shift, COLUMN: F.col(COLUMN) + col_shift}
        )

    def transposed(self) -> SparseMatrix:
        """Return the transpose."""
        shape = self._shape and self._shape[::-1]
        return SparseMatrix(self.cells.toDF(COLUMN, ROW, VALUE), shape)

    def lower_triangle(self) -> SparseMatrix:
        """Return the cells on and below the diagonal."""
        return self._where(F.col(ROW) >= F.col(COLUMN))

    def upper_triangle(self) -> SparseMatrix:
        """Return the cells on and above the diagonal."""
        return self._where(F.col(ROW) <= F.col(COLUMN))

    def diagonal(self) -> SparseMatrix:
        """Return the cells on the diagonal."""
        return self._where(F.col(ROW) == F.col(COLUMN))

    def total(self) -> float:
        """Return the sum of all cells."""
        return self._terms.agg(F.sum(VALUE)).first()[0] or 0.0

    def trace(self) -> float:
        """Return the sum of the diagonal."""
        return self.from_entries(
            self._terms.filter(F.col(ROW) == F.col(COLUMN))
        ).total()

    def block(self, row_span: Span, col_span: Span) -> SparseMatrix:
        """Return the submatrix in the given ranges, reindexed from zero."""
        sliced = self._where(_in_bounds(row_span, col_span))
        return SparseMatrix(
            sliced._moved(-row_span[0], -col_span[0]), _shape_of(row_span, col_span)
        )

    def with_block(self, row_span: Span, col_span: Span, value: float) -> SparseMatrix:
        """Return a copy with every cell in the given ranges, stored or not, set to ``value``."""
        spark = self.cells.sparkSession
        patch = SparseMatrix(
            tabulate(spark, _shape_of(row_span, col_span), cell_value=constant(value))
        )
        unchanged = self.cells.filter(~_in_bounds(row_span, col_span))
        shape = self._shape and tuple(
            map(max, self._shape, (row_span[1] + 1, col_span[1] + 1))
        )
        return SparseMatrix(
            unchanged.unionByName(patch._moved(row_span[0], col_span[0])), shape
        )

    def with_column(self, col_idx: int, value: float) -> SparseMatrix:
        """Return a copy with a column set to ``value``. Rows with no stored cells stay empty."""
        constants = {COLUMN: F.lit(col_idx), VALUE: F.lit(float(value))}
        patch = self._terms.select(ROW).distinct().withColumns(constants)
        shape = self._shape and (self._shape[0], max(self._shape[1], col_idx + 1))
        return SparseMatrix(
            self.cells.filter(F.col(COLUMN) != col_idx).unionByName(patch), shape
        )

    def above(self, other: SparseMatrix) -> SparseMatrix:
        """Stack vertically, with ``other`` below. The column counts must match."""
        (n_rows, columns), (other_n_rows, other_columns) = self.shape, other.shape
        if columns != other_columns:
            raise ValueError(
                f"cannot stack matrices whose sides are {columns} and {other_columns}"
            )
        stacked = self.cells.unionByName(other._moved(n_rows, 0))
        return SparseMatrix(stacked, (n_rows + other_n_rows, columns))

    def left_of(self, other: SparseMatrix) -> SparseMatrix:
        """Stack horizontally, with ``other`` on the right. The row counts must match."""
        if self.shape[0] != other.shape[0]:
            raise ValueError(
                f"cannot put shapes {self.shape} and {other.shape} side by side"
            )
        return self.transposed().above(other.transposed()).transposed()

    def flat_index(self) -> Column:
        """Return each cell's column-major index, as a decimal if it could overflow a long."""
        n_rows, n_cols = self.shape
        stride = F.lit(n_rows) if n_rows * n_cols < 2**63 else F.lit(Decimal(n_rows))
        return F.col(COLUMN) * stride + F.col(ROW)

    def reshaped(self, shape: Shape) -> SparseMatrix:
        """Reshape the matrix in column-major order. Pass ``(n, 1)`` to flatten it."""
        if shape[0] * shape[1] != self.shape[0] * self.shape[1]:
            raise ValueError(f"cannot reshape {self.shape} to {shape}")
        index = self.flat_index()
        stride = F.lit(shape[0]) if shape[0] < 2**63 else F.lit(Decimal(shape[0]))
        coords = {
            ROW: (index % stride).cast("long"),
            COLUMN: F.call_function("div", index, stride),
        }
        return SparseMatrix(self.cells.withColumns(coords), shape)

    def densified(self) -> SparseMatrix:
        """Return a copy with all implicit zeros stored explicitly."""
        zeros = tabulate(self.cells.sparkSession, self.shape, cell_value=constant(0.0))
        return self.from_entries(self._terms.unionByName(zeros), self.shape)

    def map_values(self, func: Callable[[Column], Column]) -> SparseMatrix:
        """Apply ``func`` to each stored value. Call :meth:`densified` first if ``func(0) != 0``."""
        return SparseMatrix(
            self.cells.withColumn(VALUE, func(F.col(VALUE))), self._shape
        )

    def combine(self, other: SparseMatrix, **funcs: CellFunction) -> DataFrame:
        """Apply element-wise binary functions wherever either matrix has a cell, in one shuffle."""
        zero = F.lit(0.0)
        left_terms = self._terms.select(
            ROW, COLUMN, F.col(VALUE).alias("a"), zero.alias("b")
        )
        all_terms = left_terms.union(other._terms.select(ROW, COLUMN, zero, VALUE))
        a, b = F.sum("a"), F.sum("b")
        agg_exprs = (func(a, b).alias(name) for name, func in funcs.items())
        return all_terms.groupBy(ROW, COLUMN).agg(*agg_exprs)

    def sums(self) -> DataFrame:
        """Return ``(axis, idx, cell_sum)`` per stored ``row`` and ``column``, plus the ``total``."""

        def make_key(axis: str, index: Column) -> Column:
            return F.struct(F.lit(axis).alias("axis"), index.cast("long").alias("idx"))

        total_key = make_key("total", F.lit(-1))
        keys = F.array(
            make_key("row", F.col(ROW)), make_key("column", F.col(COLUMN)), total_key
        )
        # Add a zero term so that an empty matrix still produces a total row.
        zero_df = self.cells.sparkSession.range(1).select(
            F.inline(F.array(total_key)), F.lit(0.0)
        )
        terms = self._terms.select(F.inline(keys), VALUE).union(zero_df)
        return terms.groupBy("axis", "idx").agg(F.sum(VALUE).alias("cell_sum"))

    def profile(self) -> DataFrame:
        """Return the shape, the stored cell count, and the maximum value with its coordinates.

        Ties resolve to the first cell in column-major order. The coordinates are null if only
        implicit zeros have the maximum value. The result is empty if no cells are stored.
        """
        inferred_shape = F.max(ROW) + 1, F.max(COLUMN) + 1
        n_rows, n_cols = map(F.lit, self._shape) if self._shape else inferred_shape
        stats_df = self.cells.agg(
            n_rows.cast("long").alias("n_rows"),
            n_cols.cast("long").alias("n_cols"),
            F.count("*").alias("n_stored"),
            F.min(F.struct(-F.col(VALUE), COLUMN, ROW, VALUE)).alias("best"),
        )
        has_implicit_zeros = F.col("n_stored") < F.col("n_rows").cast("double") * F.col(
            "n_cols"
        )
        max_cell = F.when(
            ~has_implicit_zeros | (F.col("best")[VALUE] >= 0), F.col("best")
        )
        return stats_df.filter(F.col("n_stored") > 0).select(
            "n_rows",
            "n_cols",
            "n_stored",
            F.coalesce(max_cell[VALUE], F.lit(0.0)).alias("max_value"),
            max_cell[ROW].alias("max_row"),
            max_cell[COLUMN].alias("max_col"),
        )


def _in_bounds(row_span: Span, col_span: Span) -> Column:
    return F.col(ROW).between(*row_span) & F.col(COLUMN).between(*col_span)


def _shape_of(row_span: Span, col_span: Span) -> Shape:
    return row_span[1] - row_span[0] + 1, col_span[1] - col_span[0] + 1
