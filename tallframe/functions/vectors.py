"""Column expressions for vectors (``array<double>``) and masks (``array<boolean>``).

Indices are zero-based, negative indices count from the end, and ranges are inclusive.
Out-of-bounds indices and length mismatches return null instead of padding or truncating.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallframe.functions.scalars import (
    ColumnOrName,
    as_column,
    constant_array,
    is_finite,
    normalize_negative_zero,
)

# Sums of up to this many terms are unrolled to stay within whole-stage codegen.
_MAX_UNROLLED_TERMS = 32


def is_finite_vector(vector: ColumnOrName, width: int | None = None) -> Column:
    """Return whether all elements are finite and non-null, and the length is ``width`` if given."""
    is_valid = F.lit(True) if width is None else F.array_size(vector) == width
    for non_finite in (math.nan, math.inf, -math.inf):
        # array_contains returns null if there is no match and any element is null.
        is_valid &= ~F.array_contains(vector, non_finite)
    return F.coalesce(is_valid, F.lit(False))


def _position(vector: ColumnOrName, index: int) -> Column:
    return F.lit(index) if index >= 0 else F.array_size(vector) + index


def element(vector: ColumnOrName, index: int) -> Column:
    """Return the element at ``index``."""
    return F.get(vector, _position(vector, index))


def slice_between(vector: ColumnOrName, first: int, last: int, step: int = 1) -> Column:
    """Slice from ``first`` to ``last`` with stride ``step``. A negative step slices in reverse."""
    if step == 0:
        raise ValueError("step must not be 0")
    low, high = (
        _position(vector, bound)
        for bound in ((first, last) if step > 0 else (last, first))
    )
    sliced = F.slice(vector, low + 1, high - low + 1)
    if step < 0:
        sliced = F.reverse(sliced)
    if abs(step) > 1:
        sliced = F.filter(sliced, lambda _, index: index % abs(step) == 0)
    return F.when(
        (low >= 0) & (low <= high + 1) & (high < F.array_size(vector)), sliced
    )


def replace_slice(
    vector: ColumnOrName,
    first: int,
    last: int,
    values: float | Sequence[float] | Column,
) -> Column:
    """Replace the elements from ``first`` to ``last`` with a repeated scalar or another vector."""
    if not 0 <= first <= last:
        raise ValueError(f"{first} to {last} is not a forward range of positions")
    length = last - first + 1
    if isinstance(values, (int, float)):
        values = [values] * length
    if not isinstance(values, Column):
        if len(values) != length:
            raise ValueError(f"{len(values)} values cannot fill {length} positions")
        values = constant_array(list(values))
    size = F.array_size(vector)
    replaced = F.concat(
        F.slice(vector, 1, first), values, F.slice(vector, last + 2, size)
    )
    return F.when((size > last) & (F.array_size(values) == length), replaced)


def _combine_elementwise(
    left: ColumnOrName, right: ColumnOrName, combine: Callable[[Column, Column], Column]
) -> Column:
    return F.when(
        F.array_size(left) == F.array_size(right), F.zip_with(left, right, combine)
    )


def _array_sum(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda total, value: total + value)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product of two finite vectors of equal length."""
    product = _array_sum(_combine_elementwise(left, right, lambda a, b: a * b))
    return F.when(is_finite_vector(left) & is_finite_vector(right), product)


def _unrolled_sum(template: str, col_name: str, constants: Sequence[float]) -> Column:
    terms = (
        template.format(
            element=f"`{col_name}`[{index}]", constant=f"double('{float(constant)!r}')"
        )
        for index, constant in enumerate(constants)
    )
    return F.expr(" + ".join(["0D", *terms]))


def weighted_sum(col_name: str, weights: Sequence[float]) -> Column:
    """Compute the dot product of a vector column and a constant vector of the same width."""
    if len(weights) <= _MAX_UNROLLED_TERMS:
        return _unrolled_sum("{element} * {constant}", col_name, weights)
    return _array_sum(
        F.zip_with(col_name, constant_array(list(weights)), lambda a, b: a * b)
    )


def squared_distances(col_name: str, points: Sequence[Sequence[float]]) -> Column:
    """Compute squared Euclidean distances from a column to constant points of the same width."""
    if sum(map(len, points)) <= _MAX_UNROLLED_TERMS:
        template = "({element} - {constant}) * ({element} - {constant})"
        return F.array(*(_unrolled_sum(template, col_name, point) for point in points))
    return F.transform(
        constant_array([list(point) for point in points], "array<double>"),
        lambda point: _array_sum(
            F.zip_with(col_name, point, lambda a, b: (a - b) * (a - b))
        ),
    )


def mask_and(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute element-wise AND using three-valued logic (null means unknown)."""
    return _combine_elementwise(left, right, lambda a, b: a & b)


def mask_or(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute element-wise OR using three-valued logic (null means unknown)."""
    return _combine_elementwise(left, right, lambda a, b: a | b)


def mask_not(mask: ColumnOrName) -> Column:
    """Compute element-wise NOT."""
    return F.transform(mask, lambda flag: ~flag)


def any_nonzero(vector: ColumnOrName) -> Column:
    """Return whether any non-null element is non-zero."""
    return F.exists(vector, lambda value: value.isNotNull() & (value != 0))


def all_nonzero(vector: ColumnOrName) -> Column:
    """Return whether all non-null elements are non-zero."""
    return F.forall(vector, lambda value: value.isNull() | (value != 0))


def nonzero_indices(vector: ColumnOrName) -> Column:
    """Return the indices of the non-zero elements, as stored in a sparse vector."""
    return F.array_compact(
        F.transform(vector, lambda value, index: F.when(value != 0, index))
    )


def nonzero_values(vector: ColumnOrName) -> Column:
    """Return the non-zero values, as stored in a sparse vector."""
    return F.filter(vector, lambda value: value != 0)


def _transform_finite(vector: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    return F.transform(
        as_column(vector),
        lambda value: F.when(is_finite(value), normalize_negative_zero(func(value))),
    )


# The next three functions adjust the result of ``rint``, which returns a double. Spark's ``floor``
# and ``ceil`` return 64-bit integers and would clip large values.


def rounded(vector: ColumnOrName) -> Column:
    """Round each finite element to the nearest integer. Ties round up, so -2.5 becomes -2."""
    return _transform_finite(
        vector, lambda x: F.rint(x) + (x - F.rint(x) == 0.5).cast("double")
    )


def ceilings(vector: ColumnOrName) -> Column:
    """Return the ceiling of each finite element."""
    return _transform_finite(
        vector, lambda x: F.rint(x) + (F.rint(x) < x).cast("double")
    )


def floors(vector: ColumnOrName) -> Column:
    """Return the floor of each finite element."""
    return _transform_finite(
        vector, lambda x: F.rint(x) - (F.rint(x) > x).cast("double")
    )


def signs(vector: ColumnOrName) -> Column:
    """Return the sign (-1, 0 or 1) of each finite element."""
    return _transform_finite(vector, F.signum)


def absolute_values(vector: ColumnOrName) -> Column:
    """Return the absolute value of each finite element."""
    return _transform_finite(vector, F.abs)
