"""Hot key detection and salting to distribute skewed keys across shards."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

UNSHARDED = -1

# Caps the broadcast size. A key outside the top 100,000 accounts for under 0.001% of the rows
# and is left unsalted.
MAX_HOT_KEYS = 100_000
_SAMPLES_PER_SHARD = 32
_SHARD_COUNT_COLUMN = "_shards"


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that need more than one shard.

    Frequencies are estimated from a sample. They only control partitioning, so estimation error
    never affects results.

    Attributes:
        keys: Names of the key columns.
        table: The hot keys and their shard counts, or None if there are no hot keys.
        rows: Estimated total row count, set only if there are hot keys.
        shard_squares: Sum of the squared shard counts.
    """

    keys: list[str]
    table: DataFrame | None
    rows: float = 0.0
    shard_squares: int = 0

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        rows_per_shard: int,
        with_nulls: bool = False,
    ) -> HotKeys:
        """Find the keys whose estimated row count exceeds ``rows_per_shard``."""
        keys_df = df.select(*keys) if with_nulls else df.select(*keys).dropna()
        fraction = min(1.0, _SAMPLES_PER_SHARD / rows_per_shard)
        sample_metrics = Observation()
        hot_keys_df = (
            keys_df.sample(fraction, seed=0)
            .observe(sample_metrics, F.count("*").alias("rows"))
            .groupBy(*keys)
            .agg(
                F.ceil(F.count("*") / (fraction * rows_per_shard))
                .cast("int")
                .alias(_SHARD_COUNT_COLUMN)
            )
            .filter(F.col(_SHARD_COUNT_COLUMN) > 1)
            .orderBy(F.desc(_SHARD_COUNT_COLUMN))
            .limit(MAX_HOT_KEYS)
        )
        arrow_table = hot_keys_df.toArrow()
        if arrow_table.num_rows == 0:
            return cls(list(keys), None)
        local_df = df.sparkSession.createDataFrame(arrow_table, hot_keys_df.schema)
        sum_of_squares = sum(
            num_shards**2 for num_shards in arrow_table[_SHARD_COUNT_COLUMN].to_pylist()
        )
        return cls(
            list(keys), local_df, sample_metrics.get["rows"] / fraction, sum_of_squares
        )

    def __bool__(self) -> bool:
        return self.table is not None

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Salt each row of a hot key with one of its shard IDs; other rows get ``UNSHARDED``."""
        # Hashing the partition ID distributes exact duplicates. Unlike a counter or ``rand``, it
        # does not depend on row order, so a retried task assigns the same salt.
        salt = F.pmod(
            F.hash(*df.columns, F.spark_partition_id()), F.col(_SHARD_COUNT_COLUMN)
        )
        return self._with_shard(df, salt_col, F.coalesce(salt, F.lit(UNSHARDED)))

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row of a hot key once per shard; other rows get ``UNSHARDED``."""
        shard_ids = F.sequence(F.lit(0), F.col(_SHARD_COUNT_COLUMN) - 1)
        salts = F.coalesce(shard_ids, F.array(F.lit(UNSHARDED)))
        return self._with_shard(df, salt_col, F.explode(salts))

    def _with_shard(self, df: DataFrame, salt_col: str, salt: Column) -> DataFrame:
        if not self:
            return df.withColumn(salt_col, F.lit(UNSHARDED))
        key_aliases = {key: f"_hot_{key}" for key in self.keys}
        join_conditions = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        ]
        joined_df = df.join(
            F.broadcast(self.table.withColumnsRenamed(key_aliases)),
            join_conditions,
            "left",
        )
        return joined_df.withColumn(salt_col, salt).select(*df.columns, salt_col)
