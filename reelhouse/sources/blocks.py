"""Stored tables cut into blocks of bounded size, with an index of what each block holds.

A block is a Parquet row group, so filters on stored columns skip blocks within a file.  The
index tells more: value ranges without NaN, for which Parquet keeps none, and which genres a
file may hold, so that whole files stay unread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources import lake
from reelhouse.sources.storage import path_exists

#: Genres are kept by one of so many numbers, so two genres may share one.
GENRE_SLOTS = 1024
INDEX = "file string, block long, title_type string, decade int, first_id string, last_id string, row_count long, min_rating float, max_rating float, min_votes int, max_votes int, genres array<int>"


def genre_slot(genre: Column) -> Column:
    return F.pmod(F.xxhash64(genre), F.lit(GENRE_SLOTS)).cast("int")


def index_blocks(spark: SparkSession, path: str, schema: T.StructType, key: str, block_rows: int) -> DataFrame:
    """One row for each block of the table at ``path``, written with ``block_rows``.

    ``first_id`` and ``last_id`` are of ``key``.  Ratings and votes leave out NULL and NaN.
    """
    known = {name: F.col(name) if name in schema.names else F.lit(None).cast(kind) for name, kind in (("title_type", "string"), ("genres", "array<string>"))}
    rows = spark.read.schema(schema).parquet(path).select(
        F.col("_metadata.file_path").alias("file"), F.floor(F.col("_metadata.row_index") / block_rows).alias("block"),
        known["title_type"].alias("title_type"), "decade", F.col(key).alias("id"), F.nanvl("average_rating", F.lit(None).cast("float")).alias("rating"), "num_votes",
        F.transform(F.coalesce(known["genres"], F.array().cast("array<string>")), genre_slot).alias("slots"),
    )
    return rows.groupBy("file", "block", "title_type", "decade").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("row_count"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"), F.min("num_votes").alias("min_votes"), F.max("num_votes").alias("max_votes"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("genres"),
    )


def write_blocks(df: DataFrame, path: str, index_path: str, partitions: Sequence[str], sort_key: Sequence[str], block_rows: int) -> DataFrame:
    """Stores ``df`` in key order, in blocks of at most ``block_rows`` rows, and their index beside it."""
    # the sort reads its rows twice, first to find the ranges
    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lake.write_sorted(rows, path, partitions, sort_key, block_rows=block_rows)
    finally:
        rows.unpersist()
    index_blocks(df.sparkSession, path, df.schema, sort_key[0], block_rows).write.mode("overwrite").parquet(index_path)
    return read_index(df.sparkSession, index_path)


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    if not path_exists(spark, index_path):
        return spark.createDataFrame([], INDEX)
    return spark.read.schema(INDEX).parquet(index_path)


def titles_of_genre(spark: SparkSession, path: str, index_path: str, schema: T.StructType, genre: str) -> DataFrame:
    """The stored titles that list ``genre``, without opening files that the index rules out.

    Files that came after the index are read.
    """
    holds = F.array_contains("genres", genre_slot(F.lit(genre)))
    # a list of files, as the plan of any scan has
    without = [row.file for row in read_index(spark, index_path).groupBy("file").agg(F.max(holds).alias("holds")).where("not holds").collect()]
    titles = spark.read.schema(schema).parquet(path).where(~F.col("_metadata.file_path").isin(without)).where(F.array_contains("genres", genre))
    return lake.with_empty_types(titles.select(*schema.names))
