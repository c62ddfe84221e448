"""Conform a DataFrame to a target schema with checked value ranges.

A row with a value outside its column's range is not loaded; it goes to a quarantine
that names the offending column and value.  Accepted rows get defaults for NULLs in
non-nullable columns and are cast to the target types.  One pass computes the list
of violations per row, and both outputs are filters on it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VIOLATIONS = "__violations"


def range_violations(ranges: Mapping[str, tuple[int | None, int | None]]) -> Column:
    """Array of the names of columns whose non-NULL value is out of range."""
    checks = []
    for name, (lo, hi) in ranges.items():
        c = F.col(name)
        cond = None
        if lo is not None:
            cond = c < lo
        if hi is not None:
            cond = (c > hi) if cond is None else (cond | (c > hi))
        checks.append(F.when(cond, F.lit(name)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def with_violations(df: DataFrame, ranges: Mapping[str, tuple[int | None, int | None]]) -> DataFrame:
    return df.withColumn(VIOLATIONS, range_violations(ranges))


def accepted(
    checked: DataFrame, schema: T.StructType, defaults: Mapping[str, object]
) -> DataFrame:
    """Rows with no violation, with defaults filled and types cast to ``schema``."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name in defaults:
            c = F.coalesce(c.cast(f.dataType), F.lit(defaults[f.name]).cast(f.dataType))
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return checked.where(F.size(VIOLATIONS) == 0).select(*cols)


def quarantined(
    checked: DataFrame, key: str, ranges: Mapping[str, tuple[int | None, int | None]]
) -> DataFrame:
    """One row per (rejected row, offending column): key, column, value as text."""
    values = F.create_map(*[x for n in ranges for x in (F.lit(n), F.col(n).cast("string"))])
    return (
        checked.where(F.size(VIOLATIONS) > 0)
        .select(F.col(key), F.explode(VIOLATIONS).alias("column"), values.alias("__values"))
        .select(key, "column", F.element_at("__values", F.col("column")).alias("value"))
    )
