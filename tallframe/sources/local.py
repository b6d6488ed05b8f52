"""Small DataFrames built from driver-side data, such as caller rows or model parameters."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def tuples_to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def from_arrow(spark: SparkSession, data: pa.Table | pa.RecordBatch) -> DataFrame:
    """Create a DataFrame from Arrow data, with size statistics for the optimizer."""
    schema = from_arrow_schema(data.schema, prefer_timestamp_ntz=True)
    if data.num_rows == 0:
        # PySpark cannot convert an empty Arrow table with list or timestamp columns.
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(pa.table(data), schema)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from row tuples, with size statistics for the optimizer."""
    return from_arrow(
        spark, tuples_to_record_batch(rows, to_arrow_schema(as_schema(schema)))
    )
