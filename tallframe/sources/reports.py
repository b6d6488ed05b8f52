"""Readers and writers for TSV reports of any size and small JSON summaries."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from tallframe.functions.scalars import finite_or_null
from tallframe.sources.local import as_schema
from tallframe.storage import read_small_file, write_small_file

_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


def write_tsv(df: DataFrame, path: str) -> None:
    """Write a flat DataFrame to a new directory, one TSV file with a header per task.

    Nulls are written as empty fields, as are NaN and infinite values, which most tools cannot read.
    """
    float_cols = (
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    )
    sanitized_df = df.withColumns({name: finite_or_null(name) for name in float_cols})
    sanitized_df.write.options(**_TSV_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read :func:`write_tsv` output. The query fails if a field does not match ``schema``."""
    schema = as_schema(schema)
    # Only string columns can contain line breaks; without them, files stay splittable.
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    # Empty fields are read as nullValue; with its default, a quoted "" would also become null.
    reader = spark.read.options(
        **_TSV_OPTIONS, nullValue="\0null\0", multiLine=has_strings
    )
    return reader.csv(path, schema, mode="FAILFAST")


def write_json(spark: SparkSession, path: str, values: Mapping[str, Any]) -> None:
    """Write a small mapping to a new JSON file."""
    write_small_file(spark, path, json.dumps(values, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file written by :func:`write_json`."""
    return json.loads(read_small_file(spark, path))
