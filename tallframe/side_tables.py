"""Side tables that tasks read directly from shared storage.

When most tasks need a large part of a table, a join replicates it for every task, and a broadcast
routes it through the driver. A direct scan avoids both, and each task keeps only the rows it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from tallframe.limits import Limits
from tallframe.storage import hadoop_path, get_shared_dir

# Scanning this many rows costs about as much as shuffling one.
MAX_SCAN_RATIO = 8


def tasks_can_scan(spark: SparkSession, n_rows: float) -> bool:
    """Return whether ``n_rows`` is within a task's scan limit and PyArrow can access storage."""
    if n_rows > MAX_SCAN_RATIO * Limits.of(spark).task_rows:
        return False
    hadoop_fs, shared_dir = hadoop_path(spark, get_shared_dir(spark))
    uri = hadoop_fs.makeQualified(shared_dir).toUri().toASCIIString()
    try:
        file_system, path = FileSystem.from_uri(uri)
        return file_system.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


@dataclass(frozen=True)
class SideTable:
    """The Parquet files of a table on shared storage."""

    files: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame) -> SideTable:
        """Create a side table from the input files of ``df``, which must be a plain file scan."""
        return cls(tuple(sorted(df.inputFiles())))

    def partitions(self) -> list[SideTable]:
        """Return one side table per partition directory."""
        files_by_dir = groupby(self.files, lambda uri: uri.rpartition("/")[0])
        return [SideTable(tuple(files)) for _, files in files_by_dir]

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield all rows as Arrow record batches."""
        for uri in self.files:
            file_system, path = FileSystem.from_uri(uri)
            with file_system.open_input_file(path) as file:
                yield from pq.ParquetFile(file, pre_buffer=False).iter_batches(
                    use_threads=False
                )

    def matches(
        self, key: str, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
        """Yield ``(positions, batch)`` for the rows whose ``key`` is in ``values``.

        ``values`` must be unique. ``positions`` holds each matching row's index in ``values``.
        """
        index = pd.Index(values)
        for batch in self.batches():
            positions = index.get_indexer(batch[key].to_numpy())
            yield positions[positions >= 0], batch.filter(positions >= 0)
