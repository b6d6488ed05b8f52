"""Column expressions for trimming, splitting and joining strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallframe.functions.scalars import ColumnOrName

# Space, tab, carriage return and line feed. Other Unicode spaces are not treated as whitespace.
WHITESPACE = " \t\r\n"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def pieces(text: ColumnOrName, separator: str = " ") -> Column:
    """Split text on the ``separator`` regex and return the non-empty tokens in order."""
    return F.array_remove(F.split(text, separator), "")


def words(text: ColumnOrName) -> Column:
    """Split text on whitespace into non-empty tokens, preserving case and punctuation."""
    return pieces(text, f"[{WHITESPACE}]")


def format_array(items: ColumnOrName) -> Column:
    """Format an array of strings as ``[a,b,c]``, without escaping."""
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))
