"""Apply user-defined Python functions per row, per key and over ordered sequences.

Rows are streamed to Python in Arrow batches, so no group is held in memory.
Prefer built-in column expressions where possible.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from tallframe.limits import Limits
from tallframe.operators.ordering import RANGE_COLUMN, Ordering
from tallframe.operators.partitions import Batches
from tallframe.sources.local import as_schema, tuples_to_record_batch
from tallframe.storage import materialize

SequenceFunction = Callable[[Iterator[Row]], Iterable[tuple]]

_BATCH_ROWS = 10_000
# A task flushes its partial states once it holds this many, to bound memory usage.
_MAX_OPEN_STATES = 200_000


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _normalize_group_key(value: Any) -> Hashable:
    """Return a hashable key whose equality matches Spark's grouping semantics."""
    if isinstance(value, (tuple, list, dict)):
        return tuple(
            map(
                _normalize_group_key,
                value.values() if isinstance(value, dict) else value,
            )
        )
    return "NaN" if value != value else value


def _tuples_to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    rows = iter(rows)
    while chunk := list(itertools.islice(rows, _BATCH_ROWS)):
        yield tuples_to_record_batch(chunk, schema)


def _map_tuples(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    schema = as_schema(schema)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: _tuples_to_batches(
            func(_batches_to_tuples(batches)), arrow_schema
        ),
        schema,
    )


def map_rows(
    df: DataFrame,
    func: Callable[..., Any],
    columns: Sequence[str],
    name: str,
    result_type: DataType | str,
) -> DataFrame:
    """Add column ``name`` by applying ``func`` to each row's values in ``columns``."""
    return df.withColumn(name, F.udf(func, result_type, useArrow=True)(*columns))


def flat_map_rows(
    df: DataFrame, func: Callable[[Row], Iterable[tuple]], schema: StructType | str
) -> DataFrame:
    """Replace each row with the zero or more tuples that ``func`` yields for it."""
    make_row = Row(*df.columns)
    return _map_tuples(
        df,
        lambda rows: (out for values in rows for out in func(make_row(*values))),
        schema,
    )


@dataclass(frozen=True)
class Accumulator:
    """An aggregate whose partial states can be merged in any order.

    Attributes:
        create: Creates a state from the first value.
        add: Adds a value to a state and returns the updated state.
        merge: Merges two states and returns the result.
        finish: Converts the final state to a tuple matching ``schema``.
        schema: The schema of the result columns.
    """

    create: Callable[[Any], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]
    schema: StructType | str


def accumulate(
    df: DataFrame, value: str, accumulator: Accumulator, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate column ``value`` per key, or globally. Empty input produces no rows.

    Values are combined map-side. Only partial states are shuffled, so even a hot key sends about
    one state per task. With many tasks, the states are merged by tree aggregation.
    """

    def aggregate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        states = {}
        for row in rows:
            group_key = _normalize_group_key(row[:-1])
            item = row[-1]
            if group_key in states:
                states[group_key][1] = accumulator.add(states[group_key][1], item)
                continue
            if len(states) == _MAX_OPEN_STATES:
                yield from flush_states(states)
            states[group_key] = [row[:-1], accumulator.create(item)]
        yield from flush_states(states)

    def flush_states(states: dict) -> Iterator[tuple]:
        while states:
            _, (key, state) = states.popitem()
            yield (*key, cloudpickle.dumps(state))

    def merge_states(
        states: DataFrame, finish: Callable[[Any], tuple], schema: StructType
    ) -> DataFrame:
        def merge_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for _, partials in itertools.groupby(
                rows, lambda row: _normalize_group_key(row[:-1])
            ):
                *key, first = next(partials)
                others = (cloudpickle.loads(partial[-1]) for partial in partials)
                yield (
                    *key,
                    *finish(
                        reduce(accumulator.merge, others, cloudpickle.loads(first))
                    ),
                )

        return _map_tuples(
            states.sortWithinPartitions(*keys or [F.lit("")]), merge_partition, schema
        )

    key_fields = [df.schema[key] for key in keys]
    state_schema = StructType([*key_fields, StructField("_state", BinaryType())])
    states = materialize(
        _map_tuples(df.select(*keys, value), aggregate_partition, state_schema)
    )
    states_per_key = states.rdd.getNumPartitions()
    fan_in = Limits.of(df.sparkSession).fan_in(1)
    while states_per_key > fan_in:
        states_per_key = math.ceil(states_per_key / fan_in)
        salted = states.withColumn("_share", F.spark_partition_id() % states_per_key)
        salted = salted.repartition(*keys, "_share").drop("_share")
        states = merge_states(
            salted, lambda state: (cloudpickle.dumps(state),), state_schema
        )
    result_schema = StructType([*key_fields, *as_schema(accumulator.schema)])
    return merge_states(
        states.repartition(*keys or [1]), accumulator.finish, result_schema
    )


def map_sequences(
    df: DataFrame,
    func: SequenceFunction,
    schema: StructType | str,
    order: Sequence[str],
    group: Sequence[str] = (),
    lookback: int | None = None,
) -> DataFrame:
    """Stream each group's rows, sorted by ``order``, through a possibly stateful function.

    Args:
        func: Takes an iterator of rows and yields tuples matching ``schema``.
        order: Sort columns that uniquely identify a row within a group.
        lookback: Declares that ``func`` is a generator that yields a row's output immediately
            after reading it and depends on at most this many preceding rows. Groups are then
            split across tasks, and each task replays those rows first. If omitted, the lookback
            is unbounded, so each group is processed in full by a single task.
    """
    if lookback is None:
        if not group:
            raise ValueError(
                "a whole table can only be divided over tasks with a lookback"
            )
        partitioned_df = df.withColumn("_replayed", F.lit(False)).repartition(*group)
    else:
        partitioned_df = _partition_with_lookback(
            Ordering(df, order, group), order, lookback
        )

    make_row = Row(*df.columns)
    group_positions = [df.columns.index(name) for name in group]

    def process_group(group_rows: Iterator[tuple]) -> Iterator[tuple]:
        replaying = False

        def iter_rows() -> Iterator[Row]:
            nonlocal replaying
            for *values, replaying in group_rows:
                yield make_row(*values)

        return (out for out in func(iter_rows()) if not replaying)

    def get_group_key(row: tuple) -> Hashable:
        return _normalize_group_key([row[position] for position in group_positions])

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group_rows in itertools.groupby(rows, get_group_key):
            yield from process_group(group_rows)

    sorted_df = partitioned_df.sortWithinPartitions(*group, *order).select(
        *df.columns, "_replayed"
    )
    return _map_tuples(sorted_df, process_partition, schema)


def _partition_with_lookback(
    ordering: Ordering, order: Sequence[str], lookback: int
) -> DataFrame:
    """Partition by range, adding copies of each range's preceding rows flagged ``_replayed``."""
    df = ordering.with_range().withColumn("_replayed", F.lit(False))
    if lookback > 0:
        latest_first = Window.partitionBy(RANGE_COLUMN).orderBy(
            *(F.desc(name) for name in order)
        )
        # No range is empty, so a range's lookback rows are in the preceding ``lookback`` ranges.
        last_target = F.least(
            F.col(RANGE_COLUMN) + lookback, F.lit(ordering.range_count - 1)
        )
        lookback_df = (
            ordering.rows_before_borders()
            .withColumn("_from_end", F.row_number().over(latest_first))
            .where(F.col("_from_end") <= lookback)
            .withColumn(
                RANGE_COLUMN,
                F.explode(F.sequence(F.col(RANGE_COLUMN) + 1, last_target)),
            )
            .withColumn("_replayed", F.lit(True))
            .drop("_from_end")
        )
        df = df.unionByName(lookback_df)
    return df.repartitionById(ordering.range_count, RANGE_COLUMN)
