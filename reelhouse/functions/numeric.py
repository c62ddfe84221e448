"""Numeric helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runtime buckets: (label, exclusive upper bound in minutes); the last has none.
RUNTIME_BUCKETS = (
    ("<60m", 60),
    ("60-90m", 90),
    ("90-120m", 120),
    ("120-180m", 180),
    ("180m+", None),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round on the binary value with ties to even: rint(x * 10^d) / 10^d.

    Spark's ``round`` rounds half up on the decimal value and ``bround`` rounds the
    decimal expansion; the reports round the scaled double instead (7.125 -> 7.12,
    1.015 -> 1.01, 8.345 -> 8.35).  NaN and NULL pass through.
    """
    scale = float(10**digits)
    return F.rint(_col(c).cast("double") * scale) / scale


def runtime_bucket(c: str | Column, buckets=RUNTIME_BUCKETS) -> Column:
    """Label of the first bucket whose upper bound the value falls under."""
    col = _col(c)
    expr = None
    for label, upper in buckets:
        if upper is None:
            expr = expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
            break
        cond = col < upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
