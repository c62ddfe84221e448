"""The serving layer as Spark catalog tables over Parquet.

Tables are created only if absent, with an explicit location, so data outlives the
session's catalog.  Titles are partitioned by (type, decade) and stored in
(type, decade, tconst) order; episodes are partitioned by decade and stored in
(parent, season, episode) order; the genre/decade rollup is one small sorted table.
Loads append (a second load doubles the data, as a repeated load of the serving
store does); the rollup is replaced.  ``insertInto`` is positional, so rows are
always selected in the table's own column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.sources.lake import small_reads, with_empty_types

QUARANTINE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def _ident(name: str) -> str:
    if not name.replace("_", "").isalnum():
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def table_name(database: str, table: str) -> str:
    return f"{_ident(database)}.{_ident(table)}"


def _create(spark: SparkSession, database: str, table: str, schema: T.StructType, location: str,
            partitions: tuple[str, ...] = ()) -> None:
    part = f" PARTITIONED BY ({', '.join(_ident(p) for p in partitions)})" if partitions else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name(database, table)} ({schemas.ddl(schema)}) "
        f"USING parquet{part} LOCATION '{location}/{table}'"
    )


def create_serving_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database, the three serving tables and the quarantines if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)} LOCATION '{location}'")
    _create(spark, database, "titles", schemas.SERVING_TITLES, location, schemas.TITLES_PARTITIONS)
    _create(spark, database, "episodes", schemas.SERVING_EPISODES, location, schemas.EPISODES_PARTITIONS)
    _create(spark, database, "genre_decade_stats", schemas.GENRE_DECADE_STATS, location)
    _create(spark, database, "titles_quarantine", QUARANTINE, location)
    _create(spark, database, "episodes_quarantine", QUARANTINE, location)


def insert(df: DataFrame, spark: SparkSession, table: str, overwrite: bool = False) -> None:
    """Positional insert with columns matched by name to the table's order."""
    cols = spark.table(table).columns
    df.select(*cols).write.insertInto(table, overwrite=overwrite)


def load_sorted(df: DataFrame, spark: SparkSession, table: str, partitions, sort_key,
                overwrite: bool = False) -> None:
    """Append (or, with ``overwrite``, replace) rows read from a lake table with the same partitions.

    Every lake file holds rows of one partition, so they are put in sort-key order where they
    are read.  Ranges of the key are as far apart in the serving files as in the lake's.
    """
    with small_reads(df.sparkSession):
        insert(df.sortWithinPartitions(*partitions, *sort_key), spark, table, overwrite=overwrite)


def replace_rollup(stats: DataFrame, spark: SparkSession, table: str) -> None:
    """Replace a rollup table's contents with ``stats``, sorted by its key."""
    insert(stats.orderBy(*schemas.GENRE_STATS_SORT_KEY), spark, table, overwrite=True)


def quarantine_rows(rejected: DataFrame, key: str) -> DataFrame:
    return rejected.select(F.col(key).alias("key"), "column", "value")


def read_titles(spark: SparkSession, database: str) -> DataFrame:
    """The serving titles as they were loaded."""
    return with_empty_types(spark.table(table_name(database, "titles")))


def row_count(spark: SparkSession, table: str) -> int:
    return spark.table(table).count()
