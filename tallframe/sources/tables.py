"""Schemas and readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "line_id long, file_name string, line string"

SCHEMAS = {
    "basket_lines": LINE_SCHEMA,
    "class_lines": LINE_SCHEMA,
    "corpus_lines": LINE_SCHEMA,
    "isotonic_lines": LINE_SCHEMA,
    "rating_lines": LINE_SCHEMA,
    "regression_lines": LINE_SCHEMA,
    "sparse_lines": LINE_SCHEMA,
    "vector_lines": LINE_SCHEMA,
    "ratings": "rating_id long, user_id long, item_id long, rating double, rated_at timestamp",
    "rating_requests": "request_id long, user_id long, item_id long",
    "dense_rows": (
        "row_id long, features array<double>, paired array<double>, targets array<double>, "
        "mask_a array<boolean>, mask_b array<boolean>"
    ),
    "matrix_cells": "row_idx long, col_idx long, matrix_name string, cell_value double",
    "documents": "doc_id long, text string",
    "lineitem": "l_orderkey long, l_partkey long",
    "part": "p_partkey long, p_type string, p_size int",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def physical_row_id() -> Column:
    """Return an ID that distinguishes duplicate Parquet rows and is stable across scans."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")
