"""Lenient parsers for the all-string raw dumps.

Spark's own casts are more permissive than the dump rules (a float cast takes
``1.5f`` and ``inf``, an int cast trims more than ASCII white space), so every
parser first matches the accepted text shape with a regular expression and only
then casts.  Everything stays a built-in expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
ASCII_WS = r"[\t\n\x0b\f\r ]"

# Optional white space, optional sign, decimal digits, optional white space.
INT_PATTERN = rf"^{ASCII_WS}*([+-]?[0-9]+){ASCII_WS}*\z"

# An optionally signed decimal number with optional exponent, NaN, or Infinity,
# with optional surrounding white space.
FLOAT_PATTERN = (
    rf"^{ASCII_WS}*("
    r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|NaN|[+-]?Infinity"
    rf"){ASCII_WS}*\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: str | Column) -> Column:
    """32-bit int from text, NULL for anything but ``[ws][sign]digits[ws]`` in range."""
    return F.regexp_extract(_col(c), INT_PATTERN, 1).try_cast("int")


def lenient_float(c: str | Column) -> Column:
    """32-bit float from text, NULL unless it is a decimal number, NaN or Infinity.

    The text is cast straight to float, so ``7.25`` becomes the nearest float rather
    than a double rounded twice.
    """
    col = _col(c)
    return F.when(
        col.rlike(FLOAT_PATTERN), F.regexp_extract(col, FLOAT_PATTERN, 1).try_cast("float")
    )


def parse_flag(c: str | Column) -> Column:
    """True for exactly ``'1'``, NULL for NULL, false for any other text."""
    return _col(c) == F.lit("1")


def split_list(c: str | Column) -> Column:
    """Split at every comma, keeping order, repeats and empty pieces; NULL gives []."""
    return F.coalesce(F.split(_col(c), ",", -1), F.array().cast("array<string>"))


def decade_of(c: str | Column) -> Column:
    """Year rounded down to a multiple of ten (NULL stays NULL, -5 gives -10)."""
    year = _col(c).cast("long")
    return (year - F.pmod(year, F.lit(10))).try_cast("int")
