"""Joins that stay balanced when a few keys carry a large share of the rows, or that move few rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_lookup(left: DataFrame, lookup: DataFrame, key: str, spread_by: str, used: DataFrame, parts: int = 32, frequent: int = 1000) -> DataFrame:
    """``left LEFT JOIN lookup USING (key)``, where ``lookup`` has one row per key.

    A plain shuffle join sends every row of one key to one task.  Here the rows of a key that
    has more than ``frequent`` are dealt to ``parts`` groups by a hash of ``spread_by``, and its
    lookup row is repeated for each group.  Rows are counted in ``used``, a frame with the keys
    of ``left`` from a source that is cheap to read.  Lookup rows whose key isn't there stay out.
    """
    counts = used.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    last = F.when(F.col("__n") > frequent, parts - 1).otherwise(0)
    repeated = lookup.join(counts, key).withColumn("__part", F.explode(F.sequence(F.lit(0), last))).drop("__n")
    # at most one key for every ``frequent`` rows
    often = counts.where(F.col("__n") > frequent).select(key, F.lit(True).alias("__often"))
    part = F.when(F.col("__often") | F.col(key).isNull(), F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int")).otherwise(0)
    dealt = left.join(F.broadcast(often), key, "left").withColumn("__part", part).drop("__often")
    return dealt.join(repeated, [key, "__part"], "left").drop("__part")


def split_by_match(rows: DataFrame, keys: DataFrame, key: str, slots: int = 1 << 26) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` may be in ``keys``, rows whose ``key`` surely isn't), neither of them moved.

    Every task gets one bit for each of ``slots`` hashes, however many keys there are.  Rows that
    may match still need an exact join, which then moves no others.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(slots))
    bit = "cast(__slot & 63 as int)"
    words = keys.select(slot.alias("__slot")).groupBy(F.shiftright("__slot", 6).alias("__word")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("__bits"))
    marked = rows.withColumn("__slot", slot).withColumn("__word", F.shiftright("__slot", 6)).join(F.broadcast(words), "__word", "left")
    may = F.coalesce(F.expr(f"(shiftright(__bits, {bit}) & 1L) = 1L"), F.lit(False))
    return marked.where(may).select(*rows.columns), marked.where(~may).select(*rows.columns)
