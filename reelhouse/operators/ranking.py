"""Top-n per group and global top-k.

``top_n_per_group`` filters directly on ``row_number``; Spark plans this as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task forwards at most
n rows per group and a hot group costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "__rank"
) -> DataFrame:
    """Keep the first n rows of every group by ``order`` (ties broken by later keys)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n).drop(rank_col)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First k rows in ``order``; planned as ``TakeOrderedAndProject``."""
    return df.orderBy(*order).limit(k)
