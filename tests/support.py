"""Shared test helpers for comparing DataFrames and building small inputs."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallframe.limits import BROADCAST_VALUES_SETTING, TASK_ROWS_SETTING
from tallframe.sources.local import create_local_dataframe
from tallframe.sources.tables import SCHEMAS


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily set Spark config values. On exit they are unset, not restored."""
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def override_limits(
    spark: SparkSession, task_rows: int, broadcast_values: int = 4_000_000
):
    """Return a context manager that overrides the task and broadcast size limits."""
    overrides = {
        TASK_ROWS_SETTING: task_rows,
        BROADCAST_VALUES_SETTING: broadcast_values,
    }
    return settings(spark, overrides)


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    partition_counts_df = df.checkpoint().groupBy(F.spark_partition_id()).count()
    return partition_counts_df.agg(F.max("count")).first()[0]


def collect_columns(
    result: DataFrame | pa.Table, *sort_columns: str
) -> SimpleNamespace:
    """Collect each column as a NumPy array, with rows sorted by ``sort_columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.sort_by([(name, "ascending") for name in sort_columns])
    return SimpleNamespace(
        **{name: table[name].to_numpy() for name in table.column_names}
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame with multiple partitions."""
    return create_local_dataframe(spark, list(rows), schema)


def write_table(
    spark: SparkSession, output_dir: Path, name: str, rows: Iterable[tuple]
) -> None:
    """Write rows to Parquet using the schema registered for table ``name``."""
    pq.write_table(
        make_dataframe(spark, rows, SCHEMAS[name]).toArrow(),
        output_dir / f"{name}.parquet",
    )


def write_lines(path: Path, lines: Sequence[str | None]) -> str:
    """Write lines to a Parquet file with IDs starting at 1, and return its path."""
    columns = {
        "line_id": pa.array(range(1, len(lines) + 1), pa.int64()),
        "file_name": pa.array(
            [f"part-{n % 2}.txt" for n in range(len(lines))], pa.string()
        ),
        "line": pa.array(lines, pa.string()),
    }
    pq.write_table(pa.table(columns), path)
    return str(path)


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(element) for element in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    left, right = (sorted(map(tuple, side), key=_sort_key) for side in (rows, expected))
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for actual_row, expected_row in zip(left, right):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    actual_table = actual.toArrow()
    expected_table = run_sql(sql, data_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected_table.schema).simpleString()
    )
    assert_rows_equal(
        *(zip(*table.to_pydict().values()) for table in (actual_table, expected_table))
    )
