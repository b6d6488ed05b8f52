"""Helpers for per-partition processing of Arrow batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from tallframe.limits import Limits

State = TypeVar("State")
Batches = Iterator[pa.RecordBatch]

_STATE_SCHEMA = StructType([StructField("state", BinaryType())])
_MAX_TASKS_PER_SPLIT = 32


def spread(
    scan_df: DataFrame, key: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Hash-repartition a scan if it has too few row groups to use every core.

    Large scans are returned unchanged, so this never shuffles more than one split per core.
    Streaming input cannot be sized and requires ``sized_like``, a batch scan of the same files.
    """
    num_cores = Limits.of(scan_df.sparkSession).cores
    num_splits = (scan_df if sized_like is None else sized_like).rdd.getNumPartitions()
    if not 0 < num_splits <= num_cores:
        return scan_df
    return scan_df.repartition(min(num_cores, num_splits * _MAX_TASKS_PER_SPLIT), key)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def fold_partitions(
    frame: DataFrame,
    summarize: Callable[[Batches], Iterable[State]],
    merge: Callable[[State, State], State],
    state_size: int = 1,
) -> State | None:
    """Reduce a DataFrame to one mergeable state, or None if it produces no states.

    Each task merges its own states. If there are too many to collect to the driver, they are
    merged further on the executors using tree aggregation.

    Args:
        summarize: Maps a partition's batches to zero or more states.
        merge: Combines two states; it must be associative and commutative.
        state_size: Approximate number of values per state. Larger states use a smaller fan-in.
    """

    def merge_and_serialize(states: Iterable[State]) -> Batches:
        states = iter(states)
        for first in states:
            yield pa.record_batch(
                {"state": [cloudpickle.dumps(reduce(merge, states, first))]}
            )

    partials_rdd = frame.mapInArrow(
        lambda batches: merge_and_serialize(summarize(batches)), _STATE_SCHEMA
    ).rdd
    fan_in = Limits.of(frame.sparkSession).fan_in(state_size)
    if partials_rdd.getNumPartitions() <= fan_in:
        collected_states = [
            cloudpickle.loads(row.state) for row in partials_rdd.collect()
        ]
        return reduce(merge, collected_states) if collected_states else None

    def merge_optional(first: State | None, second: State | None) -> State | None:
        if first is None or second is None:
            return second if first is None else first
        return merge(first, second)

    depth = math.ceil(math.log(partials_rdd.getNumPartitions(), fan_in))
    states_rdd = partials_rdd.map(lambda row: cloudpickle.loads(row.state))
    return states_rdd.treeAggregate(None, merge_optional, merge_optional, depth)
