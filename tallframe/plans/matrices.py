"""Queries on the two sparse matrices, ``a`` and ``b``, in ``matrix_cells``."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.functions.scalars import normalize_negative_zero
from tallframe.linalg.cells import SparseMatrix
from tallframe.linalg.similarity import column_cosines
from tallframe.sources.tables import read_table

_CELLS_SQL = """
WITH cells AS (
    SELECT matrix_name, row_idx, col_idx, sum(cell_value) AS cell_value FROM matrix_cells
    WHERE matrix_name IN ('a', 'b') AND row_idx >= 0 AND col_idx >= 0 AND isfinite(cell_value)
    GROUP BY ALL
),
a AS (SELECT * EXCLUDE (matrix_name) FROM cells WHERE matrix_name = 'a'),
b AS (SELECT * EXCLUDE (matrix_name) FROM cells WHERE matrix_name = 'b'),
sized AS (SELECT *, max(row_idx) OVER () + 1 AS r, max(col_idx) OVER () + 1 AS c FROM a)
"""


def _read_matrix(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    shape: tuple[int, int] | None = None,
) -> SparseMatrix:
    """Read a matrix by name, summing the matrices if several names are given."""
    entries = read_table(spark, data_dir, "matrix_cells").filter(
        F.col("matrix_name").isin(*names)
    )
    return SparseMatrix.from_entries(entries, shape)


def _union_with_labels(label: str, **tables: DataFrame) -> DataFrame:
    """Union the tables, prepending a ``label`` column with each row's source table name."""
    labeled_dfs = (
        df.select(F.lit(name).alias(label), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def matrix_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cell, one column and the block spanning the second quarter of both axes."""
    matrix = _read_matrix(spark, data_dir, "a")
    n_rows, n_cols = matrix.shape
    return _union_with_labels(
        "piece",
        cell=matrix.block((0, 0), (1, 1)).cells,
        column=matrix.block((0, n_rows - 1), (1, 1)).cells,
        block=matrix.block(
            (n_rows // 4, n_rows // 2), (n_cols // 4, n_cols // 2)
        ).cells,
    )


MATRIX_SLICE_SQL = f"""{_CELLS_SQL}
SELECT 'cell' AS piece, row_idx, col_idx - 1 AS col_idx, cell_value
FROM a WHERE row_idx = 0 AND a.col_idx = 1
UNION ALL SELECT 'column', row_idx, col_idx - 1, cell_value FROM a WHERE col_idx = 1
UNION ALL SELECT 'block', row_idx - r // 4, col_idx - c // 4, cell_value
FROM sized WHERE row_idx BETWEEN r // 4 AND r // 2 AND col_idx BETWEEN c // 4 AND c // 2
"""


def matrix_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the matrix in column-major order, swapping its row and column counts."""
    matrix = _read_matrix(spark, data_dir, "a")
    reshaped = matrix.reshaped(matrix.shape[::-1])
    return reshaped.cells.select(
        reshaped.flat_index().cast("decimal(38,0)").alias("flat_index"), "*"
    )


MATRIX_RESHAPE_SQL = f"""{_CELLS_SQL}
SELECT flat::DECIMAL(38, 0) AS flat_index, (flat % c)::BIGINT AS row_idx,
       (flat // c)::BIGINT AS col_idx, cell_value
FROM (SELECT col_idx::HUGEINT * r + row_idx AS flat, c, cell_value FROM sized)
"""


def matrix_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower and upper triangles, both including the diagonal."""
    matrix = _read_matrix(spark, data_dir, "a")
    lower = matrix.lower_triangle()
    upper = matrix.upper_triangle()
    return _union_with_labels("triangle", lower=lower.cells, upper=upper.cells)


MATRIX_TRIANGLES_SQL = f"""{_CELLS_SQL}
SELECT 'lower' AS triangle, * FROM a WHERE row_idx >= col_idx
UNION ALL SELECT 'upper', * FROM a WHERE row_idx <= col_idx
"""


def matrix_diagonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagonal cells and the trace."""
    matrix = _read_matrix(spark, data_dir, "a")
    return matrix.diagonal().cells.withColumn("trace", F.lit(matrix.trace()))


MATRIX_DIAGONAL_SQL = f"""{_CELLS_SQL}
SELECT *, sum(cell_value) OVER () AS trace FROM a WHERE row_idx = col_idx
"""


def matrix_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set column 2 to 5, then do the same for the block spanning rows and columns 1 to 2."""
    return (
        _read_matrix(spark, data_dir, "a")
        .with_column(2, 5.0)
        .with_block((1, 2), (1, 2), 5.0)
        .cells
    )


MATRIX_REPLACE_SQL = f"""{_CELLS_SQL},
patch AS (SELECT row_idx, 2 AS col_idx FROM a UNION VALUES (1, 1), (1, 2), (2, 1), (2, 2))
SELECT * FROM a ANTI JOIN patch USING (row_idx, col_idx) UNION ALL SELECT *, 5 FROM patch
"""


def matrix_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad both matrices to a common shape and stack them vertically and horizontally."""
    shape = _read_matrix(spark, data_dir, "a", "b").shape
    a, b = (_read_matrix(spark, data_dir, name, shape=shape) for name in "ab")
    return _union_with_labels(
        "direction", vertical=a.above(b).cells, horizontal=a.left_of(b).cells
    )


MATRIX_STACK_SQL = f"""{_CELLS_SQL}
SELECT 'vertical' AS direction,
       row_idx + if(matrix_name = 'b', max(row_idx) OVER () + 1, 0) AS row_idx, col_idx, cell_value
FROM cells
UNION ALL
SELECT 'horizontal', row_idx, col_idx + if(matrix_name = 'b', max(col_idx) OVER () + 1, 0),
       cell_value
FROM cells
"""


def matrix_elementwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply element-wise arithmetic and comparisons at every position stored in either matrix."""
    return _read_matrix(spark, data_dir, "a").combine(
        _read_matrix(spark, data_dir, "b"),
        total=operator.add,
        product=lambda a, b: normalize_negative_zero(a * b),
        quotient=lambda a, b: normalize_negative_zero(F.try_divide(a, b)),
        shifted=lambda a, _: (a + 1) * 2,
        is_less=operator.lt,
        is_equal=operator.eq,
    )


MATRIX_ELEMENTWISE_SQL = f"""{_CELLS_SQL}
SELECT row_idx, col_idx, x + y AS total, x * y + 0.0 AS product,
       x / nullif(y, 0) + 0.0 AS quotient, (x + 1) * 2 AS shifted,
       x < y AS is_less, x = y AS is_equal
FROM (SELECT row_idx, col_idx, coalesce(a.cell_value, 0) AS x, coalesce(b.cell_value, 0) AS y
      FROM a FULL JOIN b USING (row_idx, col_idx))
"""


def matrix_shape_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, maximum value and argmax of each matrix."""
    profiles = {name: _read_matrix(spark, data_dir, name).profile() for name in "ab"}
    return _union_with_labels("matrix_name", **profiles)


MATRIX_SHAPE_ARGMAX_SQL = f"""{_CELLS_SQL}
SELECT matrix_name, n_rows, n_cols, n_stored, if(stored_wins, cell_value, 0) AS max_value,
       if(stored_wins, row_idx, NULL) AS max_row, if(stored_wins, col_idx, NULL) AS max_col
FROM (
    SELECT *, max(row_idx) OVER own + 1 AS n_rows, max(col_idx) OVER own + 1 AS n_cols,
           count(*) OVER own AS n_stored,
           cell_value >= 0 OR n_stored = n_rows::HUGEINT * n_cols AS stored_wins
    FROM cells WINDOW own AS (PARTITION BY matrix_name)
    QUALIFY row_number() OVER (own ORDER BY cell_value DESC, col_idx, row_idx) = 1
)
"""


def matrix_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row sums, column sums and grand total."""
    return _read_matrix(spark, data_dir, "a").sums()


MATRIX_SUMS_SQL = f"""{_CELLS_SQL}
SELECT 'row' AS axis, row_idx AS idx, sum(cell_value) AS cell_sum FROM a GROUP BY row_idx
UNION ALL SELECT 'column', col_idx, sum(cell_value) FROM a GROUP BY col_idx
UNION ALL SELECT 'total', -1, coalesce(sum(cell_value), 0) FROM a
"""


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transposed matrix."""
    return _read_matrix(spark, data_dir, "a").transposed().cells


MATRIX_TRANSPOSE_SQL = f"""{_CELLS_SQL}
SELECT col_idx AS row_idx, row_idx AS col_idx, cell_value FROM a
"""


def sparse_column_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact dot product and cosine similarity of each column pair sharing a row."""
    return column_cosines(
        _read_matrix(spark, data_dir, "a").cells.filter(F.col("cell_value") != 0)
    )


SPARSE_COLUMN_COSINE_SQL = f"""{_CELLS_SQL},
normed AS (
    SELECT *, sqrt(sum(cell_value * cell_value) OVER (PARTITION BY col_idx)) AS norm
    FROM a WHERE cell_value <> 0
)
SELECT x.col_idx AS col_a, y.col_idx AS col_b, count(*) AS n_common,
       sum(x.cell_value * y.cell_value) AS dot, dot / any_value(x.norm * y.norm) AS cosine
FROM normed AS x JOIN normed AS y ON x.row_idx = y.row_idx AND x.col_idx < y.col_idx
GROUP BY col_a, col_b
"""
