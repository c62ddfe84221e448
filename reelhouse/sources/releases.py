"""Serving tables in numbered releases, of which one is live.

All releases share tables partitioned by release.  A log names the live one, and views show its
rows under the serving tables' names.  One new row in the log switches all of them at once, and
so does going back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.sources import lake, serving

#: Each table's columns, partitions within a release, and order.
TABLES = {
    "titles": (schemas.SERVING_TITLES, schemas.TITLES_PARTITIONS, schemas.TITLES_SORT_KEY),
    "episodes": (schemas.SERVING_EPISODES, schemas.EPISODES_PARTITIONS, schemas.EPISODES_SORT_KEY),
    "genre_decade_stats": (schemas.GENRE_DECADE_STATS, (), schemas.GENRE_STATS_SORT_KEY),
}


def released(database: str, table: str) -> str:
    """The name of the table that holds all releases of ``table``."""
    return serving.table_name(database, f"released_{table}")


def create_release_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database, its tables, the log and the views of the live release if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    log = serving.table_name(database, "published")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {log} (place long, release int) USING parquet LOCATION '{location}/published'")
    for name in ("titles", "episodes"):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {serving.table_name(database, f'{name}_quarantine')} ({schemas.ddl(serving.QUARANTINE)}) USING parquet LOCATION '{location}/{name}_quarantine'")
    for name, (schema, partitions, _) in TABLES.items():
        full = T.StructType([*schema.fields, T.StructField("release", T.IntegerType())])
        parts = ", ".join(f"`{p}`" for p in ("release", *partitions))
        spark.sql(f"CREATE TABLE IF NOT EXISTS {released(database, name)} ({schemas.ddl(full)}) USING parquet PARTITIONED BY ({parts}) LOCATION '{location}/released_{name}'")
        # an empty type is stored as NULL
        columns = ", ".join(f"coalesce(`{c}`, '') AS `{c}`" if c == "title_type" else f"`{c}`" for c in schema.names)
        live = f"(SELECT max_by(release, place) FROM {log})"
        spark.sql(f"CREATE VIEW IF NOT EXISTS {serving.table_name(database, name)} AS SELECT {columns} FROM {released(database, name)} WHERE release = {live}")


def load_release(spark: SparkSession, database: str, table: str, release: int, rows: DataFrame, ordered: bool = False) -> None:
    """Replaces ``table`` in one release by ``rows``, in key order.  Other releases stay as they are.

    Rows that are ``ordered`` come from ``lake.sort_for_write`` and needn't move again.
    """
    schema, partitions, sort_key = TABLES[table]
    values = [c for c in schema.names if c not in partitions]
    columns = [*values, *partitions]
    view = f"release_{table}"
    rows = rows.select(*columns)
    rows = rows.sortWithinPartitions(*partitions, *sort_key) if ordered else lake.sort_for_write(rows, partitions, sort_key)
    rows.createOrReplaceTempView(view)
    spec = ", ".join([f"release = {int(release)}", *(f"`{p}`" for p in partitions)])
    spark.sql(f"INSERT OVERWRITE {released(database, table)} PARTITION ({spec}) SELECT {', '.join(f'`{c}`' for c in columns)} FROM {view}")
    spark.catalog.dropTempView(view)


def publish(spark: SparkSession, database: str, release: int) -> None:
    """Makes a release live, in all tables at once."""
    log = serving.table_name(database, "published")
    place = spark.table(log).agg(F.coalesce(F.max("place"), F.lit(0)) + 1).first()[0]
    # one row in one file, which appears whole or not at all
    spark.createDataFrame([(place, release)], "place long, release int").coalesce(1).write.insertInto(log)


def live_release(spark: SparkSession, database: str) -> int | None:
    return spark.table(serving.table_name(database, "published")).agg(F.max_by("release", "place")).first()[0]


def release_totals(spark: SparkSession, database: str, releases: Sequence[int]) -> DataFrame:
    """Rows and votes of each table in each release, and whether it is live."""
    live, rows = live_release(spark, database), []
    for name in TABLES:
        votes = F.sum("total_votes" if name == "genre_decade_stats" else "num_votes")
        counted = spark.table(released(database, name)).groupBy("release").agg(F.count("*"), F.coalesce(votes, F.lit(0)).cast("long"))
        found = {release: (count, total) for release, count, total in counted.collect()}
        rows += [(release, name, release == live, *found.get(release, (0, 0))) for release in releases]
    return spark.createDataFrame(rows, "release int, table_name string, live boolean, row_count bigint, total_votes bigint")
