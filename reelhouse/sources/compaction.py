"""Merge the small files of a partitioned table where there are more than its data needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources import lake, rewrite


def partition_files(spark: SparkSession, path: str, schema: T.StructType, partitions: Sequence[str]) -> DataFrame:
    """(partition columns, files, bytes) of each stored partition."""
    files = spark.read.schema(schema).parquet(path).select(*partitions, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    return files.distinct().groupBy(*partitions).agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))


def compact(spark: SparkSession, path: str, schema: T.StructType, partitions: Sequence[str], target_bytes: int = 128 << 20) -> None:
    """Leaves each partition at most one file for every started ``target_bytes`` of its data.

    Only partitions with more files are rewritten.  Merged files are smaller than their parts,
    so a large partition may need another pass.  A new start after a stop finishes what was
    begun; no row is lost or repeated.
    """
    rewrite.finish(spark, path, schema, partitions)
    while True:
        found = partition_files(spark, path, schema, partitions)
        crowded = found.where(F.col("files") > F.ceil(F.col("bytes") / target_bytes)).checkpoint()
        if crowded.isEmpty():
            return
        rows = lake.read_table(spark, path, schema).where(lake.in_partitions(crowded, partitions))
        same = [rows[p].eqNullSafe(crowded[p]) for p in partitions]
        # one row for each partition of the table
        sized = rows.join(F.broadcast(crowded), same).select(*(rows[c] for c in schema.names), F.greatest(F.lit(1), F.floor(F.col("bytes") / target_bytes)).alias("into"))
        dealt = sized.withColumn(rewrite.FILE, F.pmod(F.xxhash64(*schema.names), F.col("into")).cast("int")).drop("into")
        rewrite.stage(dealt, path, partitions, crowded)
        rewrite.finish(spark, path, schema, partitions)
