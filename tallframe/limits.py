"""Size limits that control partitioning and broadcasting."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.tallframe.taskRows"
BROADCAST_VALUES_SETTING = "spark.tallframe.broadcastValues"

# Minimum task size, as a fraction of task_rows, when splitting work to use idle cores.
_MIN_TASK_FRACTION = 1 / 256
_MIN_FAN_IN, _MAX_FAN_IN = 4, 256


@dataclass(frozen=True)
class Limits:
    """Size limits for a Spark session. They affect execution plans but never results.

    Attributes:
        task_rows: Target number of rows or matrix entries that a task holds at a time.
        broadcast_values: Maximum number of values in a broadcast model or lookup table.
        cores: Number of tasks that can run concurrently.
        shuffle_partitions: The session's default number of shuffle partitions.
    """

    task_rows: int
    broadcast_values: int
    cores: int
    shuffle_partitions: int

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the limits from the session configuration."""
        return cls(
            task_rows=int(spark.conf.get(TASK_ROWS_SETTING, "2000000")),
            broadcast_values=int(spark.conf.get(BROADCAST_VALUES_SETTING, "4000000")),
            cores=spark.sparkContext.defaultParallelism,
            shuffle_partitions=int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

    @property
    def busy_partitions(self) -> int:
        """Partition count that utilizes all cores evenly when the row count is unknown."""
        return max(2 * self.cores, self.shuffle_partitions)

    def tasks_for(self, row_count: float) -> int:
        """Return the task count needed to stay within ``task_rows`` and use available cores."""
        required_tasks = row_count / self.task_rows
        max_useful_tasks = math.ceil(required_tasks / _MIN_TASK_FRACTION)
        return max(1, math.ceil(required_tasks), min(self.cores, max_useful_tasks))

    def even_share(self, row_count: int) -> int:
        """Return the target rows per shuffle partition. A key with more rows is a hot key."""
        min_rows = self.task_rows * _MIN_TASK_FRACTION
        return math.ceil(
            min(max(min_rows, row_count / self.busy_partitions), self.task_rows)
        )

    def can_broadcast(self, value_count: int) -> bool:
        """Return whether ``value_count`` values can be held in one process and broadcast."""
        return value_count <= self.broadcast_values

    def fan_in(self, value_count: int) -> int:
        """Return how many partial results of ``value_count`` values one reducer may merge."""
        return min(
            max(_MIN_FAN_IN, self.broadcast_values // max(value_count, 1)), _MAX_FAN_IN
        )
