"""Column expressions for numeric scalars, timestamps and literals."""

from __future__ import annotations

import json
import sys
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_MICROS_PER_DAY = 86_400_000_000
# Searches up to this length are unrolled into branches to stay within whole-stage codegen.
_MAX_UNROLLED_SEARCH_LENGTH = 15


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name or expression to a Column."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input.

    Uses a range check to allow predicate pushdown.
    """
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def normalize_negative_zero(value: ColumnOrName) -> Column:
    """Replace -0.0 with 0.0."""
    return as_column(value) + 0.0


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    day = F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(
        F.call_function("div", micros - F.pmod(micros, day), day)
    )


def constant_array(values: list, element_type: str = "double") -> Column:
    """Convert a list to a single array literal. ``lit`` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def count_below(sorted_array: Column, key: Column, max_length: int) -> Column:
    """Count the elements of an ascending array that are less than ``key``, using binary search."""
    if max_length <= _MAX_UNROLLED_SEARCH_LENGTH:
        return _unrolled_binary_search(sorted_array, key, 0, max_length)
    strides = constant_array(
        [2**power for power in range(max_length.bit_length())][::-1], "int"
    )

    def search(value: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            is_below = F.get(sorted_array, count + stride - 1) < value
            return F.when(is_below, count + stride).otherwise(count)

        return F.aggregate(strides, F.lit(0), advance)

    return bind(key, search)


def _unrolled_binary_search(
    sorted_array: Column, key: Column, low: int, high: int
) -> Column:
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    return F.when(
        F.get(sorted_array, middle) < key,
        _unrolled_binary_search(sorted_array, key, middle + 1, high),
    ).otherwise(_unrolled_binary_search(sorted_array, key, low, middle))
