"""Row numbers, running sums, lag values and ranks without a single window over a whole group.

Rows are range-partitioned on the sort key into roughly equal ranges, and a regular window runs
within each range. Only the group that crosses a range's lower boundary depends on earlier ranges,
so one carry value per range completes the result. Boundaries are sampled once and embedded as
literals, so a row's range is a pure function of its key and is stable across task retries.

The input is scanned several times, so materialize it first if it is expensive or nondeterministic.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tallframe.functions.scalars import ColumnOrName, as_column, constant_array
from tallframe.limits import Limits
from tallframe.operators.rows import filter_without_pushdown

RANGE_COLUMN = "_range"

# Caps the data collected to the driver: range boundaries and carry values.
MAX_RANGES = 65_536
_SAMPLES_PER_RANGE = 64
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def nulls_last(column: ColumnOrName) -> list[Column]:
    """Return sort keys for ascending order with nulls last."""
    return [F.isnull(column), as_column(column)]


def _struct_array_from_json(
    documents: Sequence[str | None], struct_type: DataType
) -> Column:
    """Build an array literal of structs from JSON strings."""
    array_json = "[" + ",".join(document or "{}" for document in documents) + "]"
    return F.from_json(
        F.lit(array_json), ArrayType(struct_type), _LOSSLESS_JSON_OPTIONS
    )


class Ordering:
    """An ascending sort order (nulls first) over a DataFrame, globally or within groups.

    Methods that return a Column build window expressions for the output of :meth:`arrange`::

        by_time = Ordering(events, ["time", "id"], group=["user"])
        by_time.arrange().withColumn("spent", by_time.running_sum("amount"))

    Rows with equal keys share a range, so ``order`` should end with a unique tiebreaker column.
    Only :meth:`with_mid_rank` is designed for keys with many ties.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[ColumnOrName],
        group: Sequence[ColumnOrName] = (),
    ) -> None:
        self._frame = df
        self._group = [as_column(column) for column in group]
        self._order = [as_column(column) for column in order]
        self._key = F.struct(
            *(c.alias(f"k{i}") for i, c in enumerate(self._group + self._order))
        )
        self.row_count = df.count()
        self._border_texts = self._sample_borders()
        self.range_count = len(self._border_texts) + 1
        self._borders = _struct_array_from_json(
            self._border_texts, self._type_of(self._key)
        )

    def _type_of(self, column: Column) -> DataType:
        return self._frame.select(column).schema[0].dataType

    def _sample_borders(self) -> list[str]:
        """Sample the inclusive upper boundary of every range except the last, as JSON."""
        num_ranges = min(
            Limits.of(self._frame.sparkSession).tasks_for(self.row_count), MAX_RANGES
        )
        if num_ranges == 1:
            return []
        fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / self.row_count)
        sample_df = self._frame.sample(fraction, seed=0).agg(
            F.sort_array(F.collect_list(self._key)).alias("keys")
        )

        def get_boundary(index: Column) -> Column:
            position = (index / num_ranges * F.size("keys")).cast("int")
            return F.to_json(F.get("keys", position), _LOSSLESS_JSON_OPTIONS)

        boundaries_df = sample_df.select(
            F.transform(F.sequence(F.lit(1), F.lit(num_ranges - 1)), get_boundary)
        )
        return list(dict.fromkeys(filter(None, boundaries_df.first()[0])))

    def with_range(self, df: DataFrame | None = None) -> DataFrame:
        """Add each row's range ID as ``RANGE_COLUMN``.

        Each binary search step is a projection, so the whole search stays in generated code.
        """
        ranged_df = self._frame if df is None else df
        ranged_df = ranged_df.withColumns(
            {RANGE_COLUMN: F.lit(0), "_sort_key": self._key}
        )
        range_id = F.col(RANGE_COLUMN)
        for power in reversed(range(len(self._border_texts).bit_length())):
            exceeds_boundary = F.get(
                self._borders, range_id + (2**power - 1)
            ) < F.col("_sort_key")
            ranged_df = ranged_df.withColumn(
                RANGE_COLUMN, range_id + F.when(exceeds_boundary, 2**power).otherwise(0)
            )
        return ranged_df.drop("_sort_key")

    def arrange(self, df: DataFrame | None = None) -> DataFrame:
        """Shuffle range *n* into partition *n*. ``df`` may be the same rows with extra columns."""
        return self.with_range(df).repartitionById(self.range_count, RANGE_COLUMN)

    def row_index(self) -> Column:
        """Return each row's zero-based index within its group."""
        tails = self._tails(F.count("*").alias("rows"))
        carries = self._carries(
            {tail[RANGE_COLUMN]: tail.rows for tail in tails}, operator.add
        )
        offset = F.coalesce(self._carried(constant_array(carries, "long")), F.lit(0))
        return offset + F.row_number().over(self._window()) - 1

    def running_sum(self, value: ColumnOrName) -> Column:
        """Return the inclusive running sum of ``value`` as a double, treating nulls as zero."""
        value = F.coalesce(as_column(value).cast("double"), F.lit(0.0))
        tails = self._tails(F.sum(value).alias("total"))
        carries = self._carries(
            {tail[RANGE_COLUMN]: tail.total for tail in tails}, operator.add
        )
        offset = F.coalesce(self._carried(constant_array(carries)), F.lit(0.0))
        return offset + F.sum(value).over(
            self._window().rowsBetween(Window.unboundedPreceding, 0)
        )

    def previous(self, value: ColumnOrName) -> Column:
        """Return the last non-null ``value`` before the current row in its group.

        Wrap ``value`` in a struct, which is never null, to avoid skipping nulls.
        """
        value = as_column(value)
        value_struct = F.struct(value.alias("value"))
        last_non_null = F.max_by(value_struct, F.when(value.isNotNull(), self._key))
        tails = self._tails(
            F.to_json(last_non_null, _LOSSLESS_JSON_OPTIONS).alias("last")
        )
        carries = self._carries(
            {tail[RANGE_COLUMN]: tail.last for tail in tails}, lambda _, latest: latest
        )
        carry_in = self._carried(
            _struct_array_from_json(carries, self._type_of(value_struct))
        )["value"]
        preceding_window = self._window().rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(
            F.last(value, ignorenulls=True).over(preceding_window), carry_in
        )

    def with_mid_rank(self, output_col: str) -> DataFrame:
        """Add each row's one-based rank within its group, assigning ties their average rank.

        A key frequent enough to overflow a range is almost certainly sampled as a boundary.
        Boundary ranks are computed from counts alone, so those rows are not shuffled or sorted.
        """
        is_boundary = self._key.eqNullSafe(F.get(self._borders, RANGE_COLUMN))
        tails = self._tails(
            F.count("*").alias("rows"), F.count_if(is_boundary).alias("ties")
        )
        carries = self._carries(
            {tail[RANGE_COLUMN]: tail.rows for tail in tails}, operator.add
        )
        boundary_ranks = [None] * self.range_count
        for tail in tails:
            boundary_ranks[tail[RANGE_COLUMN]] = (
                carries[tail[RANGE_COLUMN] + 1] - (tail.ties - 1) / 2
            )

        offset = F.coalesce(self._carried(constant_array(carries, "long")), F.lit(0))
        min_rank = F.rank().over(self._window())
        max_rank = F.count("*").over(self._window())
        boundary_df = filter_without_pushdown(
            self.with_range(), is_boundary, [RANGE_COLUMN]
        )
        return (
            filter_without_pushdown(self.with_range(), ~is_boundary, [RANGE_COLUMN])
            .repartitionById(self.range_count, RANGE_COLUMN)
            .withColumn(output_col, offset + (min_rank + max_rank) / 2)
            .unionByName(
                boundary_df.withColumn(
                    output_col, F.get(constant_array(boundary_ranks), RANGE_COLUMN)
                )
            )
            .drop(RANGE_COLUMN)
        )

    def rows_before_borders(self) -> DataFrame:
        """Return, for each range, the rows of the group that may continue into the next range.

        The result includes ``RANGE_COLUMN``.
        """
        return filter_without_pushdown(
            self.with_range(),
            self._in_group_of_border(F.col(RANGE_COLUMN)),
            [RANGE_COLUMN],
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(RANGE_COLUMN, *self._group).orderBy(*self._order)

    def _in_group_of_border(self, range_id: Column) -> Column:
        boundary = F.get(self._borders, range_id)
        matches = (
            column.eqNullSafe(boundary[f"k{i}"]) for i, column in enumerate(self._group)
        )
        return reduce(operator.and_, matches, boundary.isNotNull())

    def _tails(self, *aggregates: Column) -> list[Row]:
        if self.range_count == 1:
            return []
        return (
            self.rows_before_borders().groupBy(RANGE_COLUMN).agg(*aggregates).collect()
        )

    def _carries(
        self, tails: dict[int, Any], combine: Callable[[Any, Any], Any]
    ) -> list:
        """Compute each range's carry value from all preceding ranges, or None if it has none."""
        carries, previous_group = [None], None
        for range_id, boundary in enumerate(map(json.loads, self._border_texts)):
            group = [boundary.get(f"k{i}") for i in range(len(self._group))]
            carry_in = carries[-1] if group == previous_group else None
            partials = [
                value for value in (carry_in, tails.get(range_id)) if value is not None
            ]
            carries.append(reduce(combine, partials) if partials else None)
            previous_group = group
        return carries

    def _carried(self, carries: Column) -> Column:
        return F.when(
            self._in_group_of_border(F.col(RANGE_COLUMN) - 1),
            F.get(carries, RANGE_COLUMN),
        )


def with_row_index(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    output_col: str = "row_index",
    group: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Add a consecutive zero-based row index in sort order, globally or within each group."""
    ordering = Ordering(df, order, group)
    return (
        ordering.arrange()
        .withColumn(output_col, ordering.row_index())
        .drop(RANGE_COLUMN)
    )


def with_previous_row(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[ColumnOrName],
    group: Sequence[ColumnOrName] = (),
    output_col: str = "previous",
) -> DataFrame:
    """Add ``columns`` of the preceding row as a struct, which is null in a group's first row."""
    ordering = Ordering(df, order, group)
    return (
        ordering.arrange()
        .withColumn(output_col, ordering.previous(F.struct(*columns)))
        .drop(RANGE_COLUMN)
    )


def zip_ordered(left: Ordering, right: Ordering, index_col: str = "pos") -> DataFrame:
    """Join two ungrouped orderings by row index; raise ValueError if their row counts differ."""
    if left.row_count != right.row_count:
        raise ValueError(
            f"cannot zip {left.row_count} rows with {right.row_count} rows"
        )
    left_df, right_df = (
        side.arrange().withColumn(index_col, side.row_index()).drop(RANGE_COLUMN)
        for side in (left, right)
    )
    return left_df.join(right_df, index_col)
