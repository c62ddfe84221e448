"""Neighbours in key order that stay balanced when one key holds most of the rows.

A window partitioned by a key puts every row of that key into one task.  Here rows
are instead range-partitioned on (key, order), so a hot key is spread over many
consecutive tasks; each task's run of one key is a *segment*.  Work inside a
segment is an ordinary window over (key, segment), bounded by the task size.  The
links between segments of one key come from one summary row per segment (a partial
aggregation), ordered per key with a window that holds at most one row per task.

The range-partitioned, tagged rows are materialized once with a reliable
``checkpoint()`` in the session's checkpoint folder, so every later step sees the
same segments even if executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEG = "__seg"
POS = "__pos"


def segments(df: DataFrame, key: str, order: Sequence[str], group_by: Sequence[str] | None = None) -> DataFrame:
    """Rows tagged with their segment (task) and position, materialized.

    ``group_by`` (default: key and all of ``order``) are the range-partitioning
    columns: rows equal on them always share a segment.
    """
    bounds = list(group_by) if group_by is not None else [key, *order]
    # An explicit count keeps adaptive execution from merging the ranges back into
    # fewer, larger tasks.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *bounds)
        .sortWithinPartitions(key, *order)
        .select("*", F.spark_partition_id().alias(SEG), F.monotonically_increasing_id().alias(POS))
    )
    return tagged.checkpoint(eager=True)


def _link(tagged: DataFrame, key: str, cols: Sequence[str], previous: bool) -> DataFrame:
    """Per (key, segment): the boundary row of the neighbouring segment of the same key."""
    pick = F.max if previous else F.min
    edge = tagged.groupBy(key, SEG).agg(pick(F.struct(POS, *cols)).alias("__edge"))
    w = Window.partitionBy(key).orderBy(SEG)
    neighbour = F.lag("__edge").over(w) if previous else F.lead("__edge").over(w)
    return edge.select(key, SEG, neighbour.alias("__link"))


def with_neighbour(
    df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str], previous: bool = True, prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value in the previous (or next) row
    of the same key in ``order``, NULL for the first (or last) row, plus a boolean
    ``prefix + 'exists'``.  Ties in ``order`` follow the remaining columns' order.
    """
    tagged = segments(df, key, order)
    w = Window.partitionBy(key, SEG).orderBy(F.col(POS) if previous else F.col(POS).desc())
    inside = tagged.select(
        "*",
        (F.row_number().over(w) == 1).alias("__edge_row"),
        *[F.lag(c).over(w).alias(f"__in_{c}") for c in cols],
    )
    links = _link(tagged, key, cols, previous)
    joined = inside.join(links, [key, SEG], "left")
    edge = F.col("__edge_row")
    out = [F.when(edge, F.col(f"__link.{c}")).otherwise(F.col(f"__in_{c}")).alias(prefix + c) for c in cols]
    exists = F.when(edge, F.col("__link").isNotNull()).otherwise(F.lit(True)).alias(prefix + "exists")
    return joined.select(*df.columns, *out, exists)


def later_minimum(df: DataFrame, key: str, order_value: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: the smallest ``value`` among rows of the same key whose
    ``order_value`` is strictly greater (NULL when there is none).

    Rows equal on (key, order value) share a segment, so "strictly later" never
    straddles a segment boundary.  Rows are read latest first, so the minimum runs along
    and each row costs the same.
    """
    ordered = df.withColumn("__ord", order_value)
    tagged = segments(ordered, key, ["__ord"], group_by=[key, "__ord"])
    w_in = Window.partitionBy(key, SEG).orderBy(F.desc("__ord")).rangeBetween(Window.unboundedPreceding, -1)
    inside = tagged.select("*", F.min(value).over(w_in).alias("__in_min"))
    per_segment = tagged.groupBy(key, SEG).agg(F.min(value).alias("__seg_min"))
    w_seg = Window.partitionBy(key).orderBy(F.desc(SEG)).rowsBetween(Window.unboundedPreceding, -1)
    later_segments = per_segment.select(key, SEG, F.min("__seg_min").over(w_seg).alias("__later_min"))
    joined = inside.join(later_segments, [key, SEG], "left")
    best = F.least(F.col("__in_min"), F.col("__later_min"))
    return joined.select(*df.columns, best.alias(out))
