"""Column expressions for cleaning and parsing dump text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s covers space, tab, CR, LF, VT and FF; (?U) widens it to Unicode
# white space, which is what Python's str.strip() removes as well.
_LEADING_WS = r"(?U)^\s+"
_TRAILING_WS = r"(?U)\s+$"
_BOTH_WS = r"(?U)^\s+|\s+$"


def rstrip_ws(col: Column) -> Column:
    """Remove trailing white space (Spark's rtrim only removes spaces)."""
    return F.regexp_replace(col, _TRAILING_WS, "")


def lstrip_ws(col: Column) -> Column:
    return F.regexp_replace(col, _LEADING_WS, "")


def strip_ws(col: Column) -> Column:
    """Remove white space on both ends."""
    return F.regexp_replace(col, _BOTH_WS, "")


def after_first(col: Column, label: str) -> Column:
    """Text after the first occurrence of ``label`` (NULL if it does not occur)."""
    pos = F.instr(col, label)
    return F.when(pos > 0, col.substr(pos + len(label), F.length(col) + 1))


def between_labels(col: Column, label: str) -> Column:
    """Text between the first and second occurrence of ``label`` (or to the end)."""
    return F.get(F.split(col, _quote(label)), 1)


def split_ws(col: Column) -> Column:
    """Split on runs of white space, ignoring leading and trailing white space."""
    stripped = strip_ws(col)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"(?U)\s+"))


def int_or_null(col: Column) -> Column:
    """An optional sign and ASCII digits that fit an int, else NULL."""
    return F.when(col.rlike(r"^[+-]?[0-9]+$"), col.try_cast("int"))


def parse_ymd(col: Column) -> Column:
    """``yyyy-M-d`` text to a date; impossible dates (and year 0) give NULL."""
    d = col.try_cast("date")
    return F.when(F.year(d) >= 1, d)


def _quote(label: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in label)
