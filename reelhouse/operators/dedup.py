"""One row per key, chosen repeatably.

``dropDuplicates`` keeps an arbitrary row, which makes results change between runs
when one id has conflicting rows.  ``keep_one_per_key`` keeps the smallest whole row
instead (all other columns compared in order, NULL before any value).  It is a
``min`` over a struct, so Spark aggregates partially before the shuffle: a key that
holds a third of all rows is reduced on the map side, and never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row"


def keep_one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the smallest row of every key; output columns keep their order."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*rest)).alias(_ROW))
        .select(*keys, *[F.col(f"{_ROW}.{c}").alias(c) for c in rest])
        .select(*df.columns)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], payload: Sequence[str]
) -> DataFrame:
    """The row with the largest ``order`` tuple per key, keeping ``payload`` columns.

    Remaining ties are broken by the payload itself, so the answer is repeatable.
    Like ``keep_one_per_key`` this is a partial aggregation, safe for hot keys.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"__o{i}" for i in range(len(order_cols))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, names)], *[F.col(p) for p in payload])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias(_ROW))
        .select(*keys, *[F.col(f"{_ROW}.{p}").alias(p) for p in payload])
    )

