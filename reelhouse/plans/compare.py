"""Compare two versions of a table by key: dumps of two days, or a store and its source.

Both comparisons put the two versions in one table and group it, so that a key with many
rows is reduced before the shuffle and no version has to be joined with the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OLD, _NEW = "__in_old", "__in_new"


def _together(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    yes, no = F.lit(True), F.lit(False)
    return old.select(*columns, yes.alias(_OLD), no.alias(_NEW)).unionAll(
        new.select(*columns, no.alias(_OLD), yes.alias(_NEW))
    )


def change_records(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys whose set of distinct rows differs between two dumps, and how.

    ``change`` is ``insert``, ``delete`` or ``update``; ``changed_columns`` names, in the
    order of ``old``, the columns whose set of values differs (for updates only).  NULL
    equals NULL.  Rows with a NULL key are ignored.
    """
    names = [c for c in old.columns if c != key]
    either = [F.bool_or(_OLD).alias(_OLD), F.bool_or(_NEW).alias(_NEW)]
    rows = _together(old, new, old.columns).where(F.col(key).isNotNull()).groupBy(*old.columns).agg(*either)
    one_sided = F.bool_or(F.col(_OLD) != F.col(_NEW)).alias("__differs")
    changed = rows.groupBy(key).agg(*either, one_sided).where("__differs")

    values = F.posexplode(F.array(*(F.col(c).cast("string") for c in names))).alias("__at", "__value")
    updated = rows.join(changed.where(F.col(_OLD) & F.col(_NEW)).select(key), key, "left_semi")
    differing = (
        updated.select(key, _OLD, _NEW, values)
        .groupBy(key, "__at", "__value").agg(*either)
        .where(F.col(_OLD) != F.col(_NEW))
        .groupBy(key).agg(F.sort_array(F.collect_set("__at")).alias("__at"))
    )
    change = F.when(~F.col(_OLD), "insert").when(~F.col(_NEW), "delete").otherwise("update")
    columns = F.transform("__at", lambda at: F.get(F.array(*map(F.lit, names)), at))
    return changed.join(differing, key, "left").select(
        key, change.alias("change"), F.coalesce(columns, F.array().cast("array<string>")).alias("changed_columns")
    )


def disagreements(expected: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Keys that a stored table lacks, repeats, has left over or holds with other values.

    ``different_columns`` names, in the order of ``expected``, the columns in which the
    key's rows are not all alike; it is empty if either table has no row of the key.  NULL
    equals NULL, and NaN equals NaN.
    """
    names = [c for c in expected.columns if c != key]
    # a struct keeps NULL in the comparison, which min and max would skip
    spread = [F.min(F.struct(c)) != F.max(F.struct(c)) for c in names]
    differing = F.array_compact(F.array(*(F.when(s, F.lit(c)) for s, c in zip(spread, names, strict=True))))
    counted = _together(expected, stored, expected.columns).groupBy(key).agg(
        F.count_if(_OLD).alias("expected_rows"), F.count_if(_NEW).alias("stored_rows"), differing.alias("__differing")
    )
    both = (F.col("expected_rows") > 0) & (F.col("stored_rows") > 0)
    return counted.where((F.col("expected_rows") != F.col("stored_rows")) | (F.size("__differing") > 0)).select(
        key, "expected_rows", "stored_rows",
        F.when(both, F.col("__differing")).otherwise(F.array().cast("array<string>")).alias("different_columns"),
    )
