"""Line formats that parse raw text into typed columns using only Spark expressions.

Every line is assigned a ``status``. Its typed columns are null unless the status is ``OK``, so an
invalid line never fails a query unexpectedly.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallframe.functions.scalars import is_finite, normalize_negative_zero
from tallframe.functions.text import pieces, trim_whitespace
from tallframe.functions.vectors import is_finite_vector
from tallframe.operators.rows import filter_without_pushdown

OK = "ok"
BLANK = "blank"
MALFORMED = "malformed"
# Well-formed but invalid for the job, such as a third label in binary classification.
REJECTED = "rejected"

# ASCII numbers. Possessive quantifiers keep matching linear and avoid stack overflow on long lines.
_INTEGER_PATTERN = r"[+-]?+[0-9]++"
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


class LineFormat(ABC):
    """Base class for line formats. Subclasses define the regex, fields and validation rules."""

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse ``line`` into ``status`` and typed columns in a batch or streaming DataFrame."""
        text = F.col("_text")
        fields = self._fields(F.col("_matched"))
        status = (
            F.when(text.isNull() | self._is_blank(text), BLANK)
            .when(F.isnotnull("_matched") & self._is_valid(), self._status_if_valid())
            .otherwise(MALFORMED)
        )
        return (
            lines.withColumn("_text", self._tidy(F.col("line")))
            .withColumn(
                "_matched", F.when(text.rlike(rf"^(?:{self._pattern()})\z"), text)
            )
            .withColumns(fields)
            .withColumn("status", status)
            .select(
                *lines.columns,
                "status",
                *(
                    F.when(F.col("status") == OK, F.col(name)).alias(name)
                    for name in fields
                ),
            )
        )

    def usable(self, lines: DataFrame) -> DataFrame:
        """Return ``line_id`` and the typed columns for lines with status ``OK``."""
        valid = filter_without_pushdown(
            self.parse(lines), F.col("status") == OK, self.field_names
        )
        return valid.select("line_id", *self.field_names)

    def unusable(self, lines: DataFrame) -> DataFrame:
        """Return the original columns and ``status`` for lines that are not ``OK``."""
        status_df = self.parse(lines).drop(*self.field_names)
        return filter_without_pushdown(status_df, F.col("status") != OK, ["status"])

    def adapted_to(self, lines: DataFrame) -> LineFormat:
        """Return this format with any unspecified settings inferred from ``lines``."""
        return self

    @property
    def field_names(self) -> list[str]:
        """The names of the typed columns."""
        return list(self._fields(F.col("line")))

    def _tidy(self, line: Column) -> Column:
        return trim_whitespace(line)

    def _is_blank(self, text: Column) -> Column:
        return text == ""

    def _status_if_valid(self) -> Column:
        return F.lit(OK)

    @abstractmethod
    def _pattern(self) -> str:
        """Return a Java regular expression that matches the entire trimmed line."""

    @abstractmethod
    def _fields(self, text: Column) -> dict[str, Column]:
        """Extract the typed columns from a line that matches the pattern."""

    @abstractmethod
    def _is_valid(self) -> Column:
        """Return a predicate that validates the typed columns after the pattern has matched."""


@dataclass(frozen=True)
class DenseVectors(LineFormat):
    """Parses numbers separated by a single ``delimiter`` into ``features``.

    Attributes:
        width: Required number of values per line. If None, ``adapted_to`` infers the most common.
        non_negative: Whether to treat negative values as malformed, as for count data.
    """

    width: int | None = None
    delimiter: str = "\t"
    non_negative: bool = False

    def adapted_to(self, lines: DataFrame) -> DenseVectors:
        if self.width is not None:
            return self
        modal_width = F.mode(F.size("features"), deterministic=True)
        return replace(self, width=self.usable(lines).agg(modal_width).first()[0] or 1)

    def _pattern(self) -> str:
        return f"{_DECIMAL_PATTERN}(?:{re.escape(self.delimiter)}{_DECIMAL_PATTERN})*+"

    def _fields(self, text: Column) -> dict[str, Column]:
        return {
            "features": F.split(text, re.escape(self.delimiter)).cast("array<double>")
        }

    def _is_valid(self) -> Column:
        is_valid = is_finite_vector("features", self.width)
        return (
            is_valid & (F.array_min("features") >= 0) if self.non_negative else is_valid
        )


@dataclass(frozen=True)
class LabeledPoints(DenseVectors):
    """Parses ``label,x1 x2 ...`` into ``label`` and ``features``."""

    delimiter: str = " "

    def _pattern(self) -> str:
        return f"{_DECIMAL_PATTERN},{super()._pattern()}"

    def _fields(self, text: Column) -> dict[str, Column]:
        parts = F.split(text, ",", 2)
        return {"label": parts[0].cast("double"), **super()._fields(parts[1])}

    def _is_valid(self) -> Column:
        return is_finite("label") & super()._is_valid()


class OptionallyLabeledPoints(LabeledPoints):
    """A scoring variant of :class:`LabeledPoints` in which the ``label,`` prefix is optional."""

    def _pattern(self) -> str:
        return f"(?:{_DECIMAL_PATTERN},)?{DenseVectors._pattern(self)}"

    def _fields(self, text: Column) -> dict[str, Column]:
        features = DenseVectors._fields(self, F.substring_index(text, ",", -1))
        return {
            "label": F.try_element_at(F.split(text, ","), F.lit(-2)).cast("double"),
            **features,
        }

    def _is_valid(self) -> Column:
        return _is_finite_or_null("label") & DenseVectors._is_valid(self)


def _is_finite_or_null(col_name: str) -> Column:
    return F.isnull(col_name) | is_finite(col_name)


@dataclass(frozen=True)
class SparsePoints(LineFormat):
    """Parses LIBSVM lines (``label index:value ...``) into ``label``, ``indices`` and ``entries``.

    Input indices must be 1-based and strictly increasing; the parsed ``indices`` are 0-based.
    Comment lines starting with ``#`` are treated as blank.

    Attributes:
        labels: Allowed labels, or None to accept any number. Other labels are ``REJECTED``.
        optional_label: Whether the label may be omitted, in which case it is parsed as null.
    """

    labels: tuple[float, ...] | None = None
    optional_label: bool = False

    def _is_blank(self, text: Column) -> Column:
        return (text == "") | text.startswith("#")

    def _pattern(self) -> str:
        pair = rf"\+?+0*+[1-9][0-9]*+:{_DECIMAL_PATTERN}"
        first_token = (
            f"(?:{pair}|{_DECIMAL_PATTERN})"
            if self.optional_label
            else _DECIMAL_PATTERN
        )
        return f"{first_token}(?: ++{pair})*+"

    def _fields(self, text: Column) -> dict[str, Column]:
        index_pattern = "(?:^| )([^ :]++):" if self.optional_label else " ([^ :]++)"
        raw_indices = F.regexp_extract_all(text, F.lit(index_pattern)).try_cast(
            "array<int>"
        )
        return {
            "label": F.substring_index(text, " ", 1).try_cast("double"),
            "indices": F.transform(raw_indices, lambda index: index - 1),
            "entries": F.regexp_extract_all(text, F.lit(":([^ ]++)")).cast(
                "array<double>"
            ),
        }

    def _is_valid(self) -> Column:
        # An index that overflows 32 bits is null, which makes array_contains null too.
        in_range = ~F.array_contains("indices", -1)
        is_increasing = F.col("indices") == F.sort_array(F.array_distinct("indices"))
        return (
            _is_finite_or_null("label")
            & in_range
            & is_increasing
            & is_finite_vector("entries")
        )

    def _status_if_valid(self) -> Column:
        if self.labels is None:
            return F.lit(OK)
        return F.when(
            normalize_negative_zero("label").isin(*self.labels), OK
        ).otherwise(REJECTED)


def sparse_width() -> Column:
    """Return an aggregate expression for the feature dimension of parsed sparse points."""
    return F.coalesce(F.max(F.array_max("indices")) + 1, F.lit(0))


@dataclass(frozen=True)
class _CommaSeparated(LineFormat):
    """Base class for comma-separated formats. Trailing commas are ignored.

    Attributes:
        optional_label: Whether the label may be omitted, in which case it is parsed as null.
    """

    optional_label: bool = False

    def _label(self, pattern: str) -> str:
        return f"(?:{pattern})?" if self.optional_label else pattern

    def _tidy(self, line: Column) -> Column:
        return F.rtrim(trim_whitespace(line), F.lit(","))


@dataclass(frozen=True)
class Ratings(_CommaSeparated):
    """Parses ``user,item,rating`` into 64-bit ``user_id`` and ``item_id``, plus ``rating``."""

    def _pattern(self) -> str:
        return f"{_INTEGER_PATTERN},{_INTEGER_PATTERN}" + self._label(
            f",{_DECIMAL_PATTERN}"
        )

    def _fields(self, text: Column) -> dict[str, Column]:
        parts = F.split(text, ",")
        return {
            "user_id": parts[0].try_cast("long"),
            "item_id": parts[1].try_cast("long"),
            "rating": F.get(parts, 2).cast("double"),
        }

    def _is_valid(self) -> Column:
        return (
            F.isnotnull("user_id")
            & F.isnotnull("item_id")
            & _is_finite_or_null("rating")
        )


@dataclass(frozen=True)
class WeightedPoints(_CommaSeparated):
    """Parses ``label,feature`` into ``label``, ``feature`` and a constant ``weight`` of 1."""

    def _pattern(self) -> str:
        return self._label(f"{_DECIMAL_PATTERN},") + _DECIMAL_PATTERN

    def _fields(self, text: Column) -> dict[str, Column]:
        rev_parts = F.reverse(F.split(text, ",")).cast("array<double>")
        return {
            "label": F.get(rev_parts, 1),
            "feature": rev_parts[0],
            "weight": F.lit(1.0),
        }

    def _is_valid(self) -> Column:
        return _is_finite_or_null("label") & is_finite("feature")


@dataclass(frozen=True)
class Baskets(LineFormat):
    """Parses space-separated items into ``basket`` and ``n_tokens``.

    Each basket is deduplicated and sorted by code point.
    """

    def _pattern(self) -> str:
        return "(?s:.++)"

    def _fields(self, text: Column) -> dict[str, Column]:
        items = pieces(text)
        return {
            "n_tokens": F.array_size(items),
            "basket": F.sort_array(F.array_distinct(items)),
        }

    def _is_valid(self) -> Column:
        return F.lit(True)
