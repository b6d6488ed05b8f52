"""A merge-on-read output table with one current row per key, backed by plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.storage import Version, VersionedDirectory


class MergeOnReadTable:
    """Writes each batch as a delta and compacts to a snapshot every ``compact_every`` batches.

    Readers merge the latest snapshot with subsequent deltas and never see a partial batch.

    Args:
        additive: Whether to add changes to a key's existing values instead of replacing them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        additive: bool = False,
        compact_every: int = 16,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._keys = list(keys)
        self._additive = additive
        self._compact_every = compact_every
        self._snapshots = VersionedDirectory(spark, f"{path}/snapshots", retained=2)
        self._changes = VersionedDirectory(
            spark, f"{path}/changes", retained=2 * compact_every
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._merged([self._load(version) for version in self._current()])

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per changed key. Replaying the last batch is idempotent."""
        versions = self._current()
        if versions and versions[-1].number > batch_id:
            raise ValueError(
                f"{versions[-1].path} was written by a stream with another checkpoint"
            )
        if versions and versions[-1].number == batch_id:
            # The stream commits its state store only if the batch is evaluated.
            changes.write.format("noop").mode("append").save()
        elif len(versions) < self._compact_every:
            self._changes.publish(batch_id, changes.write.parquet)
        else:
            snapshot_df = self._merged([*map(self._load, versions), changes])
            self._snapshots.publish(batch_id, snapshot_df.write.parquet)

    def superseded(self) -> list[str]:
        """List directories that new readers no longer need, for cleanup by a retention job.

        A run deletes only its own directories, so this includes those left by earlier runs.
        """
        obsolete = {*self._snapshots.complete(), *self._changes.complete()} - {
            *self._current()
        }
        return [version.path for version in sorted(obsolete)]

    def _current(self) -> list[Version]:
        snapshot = self._snapshots.complete()[-1:]
        snapshot_batch_id = snapshot[0].number if snapshot else -1
        deltas = {
            v.number: v
            for v in self._changes.complete()
            if v.number > snapshot_batch_id
        }
        return [*snapshot, *deltas.values()]

    def _load(self, version: Version) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(version.path)

    def _merged(self, dfs_oldest_first: list[DataFrame]) -> DataFrame:
        if not dfs_oldest_first:
            return self._spark.createDataFrame([], self._schema)
        if len(dfs_oldest_first) == 1:
            return dfs_oldest_first[0]

        def merge(name: str) -> Column:
            return (F.sum(name) if self._additive else F.max_by(name, "_order")).alias(
                name
            )

        dfs = (
            df.withColumn("_order", F.lit(i)) for i, df in enumerate(dfs_oldest_first)
        )
        value_cols = (
            name for name in dfs_oldest_first[0].columns if name not in self._keys
        )
        return (
            reduce(DataFrame.unionByName, dfs)
            .groupBy(*self._keys)
            .agg(*map(merge, value_cols))
        )
