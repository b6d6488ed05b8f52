"""Jobs that compute descriptive statistics for numeric tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallframe.errors import empty_on_insufficient_data
from tallframe.functions.vectors import is_finite_vector
from tallframe.jobs.output import JobOutput
from tallframe.linalg.decompositions import PrincipalComponents, SingularVectors
from tallframe.linalg.moments import compute_moments, validate_square_matrix_width
from tallframe.linalg.similarity import estimated_dense_cosines
from tallframe.sources.formats import DenseVectors
from tallframe.sources.ingest import ParsedLines
from tallframe.sources.local import from_arrow
from tallframe.stats.correlation import spearman_matrix
from tallframe.stats.summary import dense_summary
from tallframe.storage import materialize


def _matrix_to_long_table(
    kind: str, matrix: np.ndarray, mask: np.ndarray | bool = True
) -> pa.Table:
    """Convert a small matrix to long-format rows (kind, i, j, figure).

    Only entries selected by ``mask`` are included. NaN becomes null.
    """
    row_indices, col_indices = np.nonzero(np.broadcast_to(mask, matrix.shape))
    return pa.table(
        {
            "kind": pa.repeat(kind, len(row_indices)),
            "i": row_indices.astype(np.int32),
            "j": col_indices.astype(np.int32),
            "figure": pa.array(
                matrix[row_indices, col_indices] + 0.0, from_pandas=True
            ),
        }
    )


def _concat_to_dataframe(spark: SparkSession, tables: list[pa.Table]) -> DataFrame:
    return from_arrow(spark, pa.concat_tables(tables)).coalesce(1)


@empty_on_insufficient_data("statistic string, col_a int, col_b int, figure double")
def column_statistics(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    line_format: DenseVectors = DenseVectors(),
    correlations: bool = True,
) -> DataFrame:
    """Compute column statistics and pairwise Pearson and Spearman correlations for numeric lines.

    There is no width limit when ``correlations`` is disabled.
    """
    output = JobOutput(spark, output_path)
    if correlations:
        lines = output.ingest(input_path, line_format, require=_validate_pairwise_width)
        stats_df = _compute_summaries_and_correlations(spark, lines)
    else:
        stats_df = materialize(
            _compute_column_summaries(output.ingest(input_path, line_format).rows)
        )
    output.report("statistics", stats_df)
    return stats_df


def _validate_pairwise_width(line_format: DenseVectors) -> None:
    validate_square_matrix_width(line_format.width)


def _compute_column_summaries(df: DataFrame) -> DataFrame:
    summary = dense_summary(df).drop("n_lines")
    summary = summary.toDF(*(name.removesuffix("_value") for name in summary.columns))
    stats_df = summary.unpivot("col_index", None, "statistic", "figure")
    return stats_df.selectExpr(
        "statistic", "col_index AS col_a", "col_index AS col_b", "figure"
    )


def _compute_summaries_and_correlations(
    spark: SparkSession, lines: ParsedLines
) -> DataFrame:
    width = lines.line_format.width
    moments = compute_moments(lines.rows, "features", width)
    column_stats = {
        "max": moments.maximum,
        "min": moments.minimum,
        "mean": moments.mean,
        "variance": np.diag(moments.covariance),
        "norm_l1": moments.norm_l1,
        "norm_l2": moments.norm_l2,
    }
    tables = [
        *(
            _matrix_to_long_table(name, np.diag(values), np.eye(width))
            for name, values in column_stats.items()
        ),
        _matrix_to_long_table("pearson", moments.correlation),
        _matrix_to_long_table(
            "spearman", spearman_matrix(lines.rows, "line_id", "features", width)
        ),
    ]
    return _concat_to_dataframe(spark, tables).toDF(
        "statistic", "col_a", "col_b", "figure"
    )


@empty_on_insufficient_data("kind string, i int, j int, figure double")
def row_matrix(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    width: int,
    components: int = 3,
    singular_values: int = 4,
    similarity_threshold: float = 0.5,
) -> DataFrame:
    """Compute moments, cosine similarities, PCA and SVD for Parquet rows ``(row_id, features)``."""
    validate_square_matrix_width(width)
    output = JobOutput(spark, output_path)
    input_df = spark.read.schema("row_id long, features array<double>").parquet(
        input_path
    )
    is_valid = is_finite_vector("features", width)
    input_df.where(~is_valid).write.parquet(output.path("quarantine"))
    valid_df = input_df.where(is_valid)

    moments = compute_moments(valid_df, "features", width, min_rows=2)
    svd = SingularVectors.of(moments, singular_values)
    above_diagonal = ~np.tri(width, dtype=bool)
    tables = [
        _matrix_to_long_table("min", moments.minimum[:, None]),
        _matrix_to_long_table("max", moments.maximum[:, None]),
        _matrix_to_long_table("mean", moments.mean[:, None]),
        _matrix_to_long_table("gramian", moments.gramian),
        _matrix_to_long_table("covariance", moments.covariance),
        _matrix_to_long_table("cosine", moments.cosine, above_diagonal),
        _matrix_to_long_table(
            "pca", PrincipalComponents.of(moments, components).directions.T
        ),
        _matrix_to_long_table("singular", svd.values[:, None]),
        _matrix_to_long_table("v", svd.right.T),
    ]
    stats_df = _concat_to_dataframe(spark, tables)
    output.report("figures", stats_df)
    output.report("left_vectors", svd.left(valid_df))

    estimates = estimated_dense_cosines(valid_df, moments.norm_l2, similarity_threshold)
    estimates_df = _concat_to_dataframe(
        spark, [_matrix_to_long_table("cosine", estimates, above_diagonal)]
    )
    output.report("estimated_cosines", estimates_df)
    return stats_df
