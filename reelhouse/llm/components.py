"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Each round, nodes take the smallest component among their neighbours, then the
    component of that component, so long chains shorten by half.  Rounds are checkpointed
    and end when nothing changes.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("jumped"))
        moved = lower.join(jump, "via").select("node", "old", F.least("via", "jumped").alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
