"""Limit peak disk usage by running large steps in passes and cleaning up intermediate data."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.limits import Limits
from tallframe.storage import new_storage_path, hadoop_path

# Takes a DataFrame and a key column name, and returns the rows for the current pass.
MaterializeFn = Callable[[DataFrame, str], DataFrame]

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Each pass rescans the input, so cap the number of passes for steps that are linear in input size.
_LINEAR_PASSES = 4
# Smaller passes do not justify the overhead of a separate query.
_MIN_PASS_ROWS = 1_000_000


class ScratchTables:
    """Context manager for intermediate tables, which are deleted on release or on exit.

    Within the ``with`` block, Spark also removes each query's shuffle files as soon as the query
    finishes, instead of waiting for garbage collection.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._tables: dict[str, DataFrame | None] = {}
        limits = Limits.of(spark)
        self._pass_rows = max(_MIN_PASS_ROWS, limits.task_rows * limits.cores)

    def __enter__(self) -> Self:
        self._cleanup = self._spark.conf.get(_CLEANUP_SETTING)
        self._spark.conf.set(_CLEANUP_SETTING, True)
        return self

    def __exit__(self, *exc_info) -> None:
        self._spark.conf.set(_CLEANUP_SETTING, self._cleanup)
        self.release(*self._tables.values())

    def passes_for(self, rows: int, at_once: int | None = None) -> int:
        """Return the pass count to shuffle ``rows`` rows; ``at_once`` rows always fit in a pass."""
        rows_per_pass = rows / _LINEAR_PASSES if at_once is None else at_once
        return max(1, math.ceil(rows / max(rows_per_pass, self._pass_rows)))

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame to shared storage."""
        return self.store_in_passes(lambda _: frame, 1)

    def store_in_passes(
        self, build: Callable[[MaterializeFn], DataFrame], passes: int
    ) -> DataFrame:
        """Materialize a table one hash bucket of keys at a time, shuffling each separately."""
        path = new_storage_path(self._spark, "table")
        self._tables[path] = None
        for pass_index in range(passes):
            df = build(partial(_share, pass_index, passes))
            df.write.mode("append").parquet(path)
        self._tables[path] = self._spark.read.schema(df.schema).parquet(path)
        return self._tables[path]

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables stored by this instance. They must not be read afterwards."""
        for path, stored_df in list(self._tables.items()):
            if any(stored_df is table for table in tables):
                file_system, jvm_path = hadoop_path(self._spark, path)
                file_system.delete(jvm_path, True)
                del self._tables[path]


def _share(number: int, passes: int, frame: DataFrame, key: str) -> DataFrame:
    if passes == 1:
        return frame
    return frame.filter(F.pmod(F.xxhash64(key), F.lit(passes)) == number)
