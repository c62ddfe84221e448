"""Add a dump's new episodes to the lake, with titles and ratings looked up in stored tables.

The stored tables are bucketed by id, so a lookup moves only the new episodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators.joins import spread_lookup
from reelhouse.plans import batch
from reelhouse.plans.tables import EPISODES_CTES, with_ctes
from reelhouse.sources import lake, serving


def default_buckets(spark: SparkSession) -> int:
    """As many as a shuffle has partitions: rows just grouped by id are stored, and looked up, without another."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store_by_id(rows: DataFrame, database: str, table: str, location: str, buckets: int | None = None) -> None:
    """Stores ``rows`` as a catalog table with one file for each bucket of ``tconst``."""
    spark, buckets = rows.sparkSession, buckets or default_buckets(rows.sparkSession)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    deal_by_id(rows, buckets).write.bucketBy(buckets, "tconst").sortBy("tconst").mode("overwrite").option("path", f"{location}/{table}").saveAsTable(serving.table_name(database, table))


def deal_by_id(rows: DataFrame, buckets: int) -> DataFrame:
    """One task for each bucket.  Spark leaves this shuffle out if ``rows`` are dealt so already."""
    return rows.repartition(buckets, "tconst")


def look_up(episodes: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Lake rows of clean episodes, from ``titles`` and ``ratings`` stored by id.

    Each series is looked up once, however many episodes it has, and then dealt to them.
    """
    title = titles.select("tconst", F.col("primary_title").alias("title"), "start_year", "decade")
    own = episodes.withColumn("tconst", F.col("episode_tconst")).join(title.select("tconst", F.col("title").alias("episode_title")), "tconst", "left")
    own = own.join(ratings.select("tconst", "average_rating", "num_votes"), "tconst", "left").drop("tconst")
    series = episodes.select(F.col("parent_tconst").alias("tconst")).distinct().join(title, "tconst")
    series = series.select(F.col("tconst").alias("parent_tconst"), F.col("title").alias("series_title"), F.col("start_year").alias("series_start_year"), "decade")
    return spread_lookup(own, series, "parent_tconst", "episode_tconst", used=episodes).select(*schemas.LAKE_EPISODES.names)


def add_new_episodes(spark: SparkSession, lake_dir: str, episodes: DataFrame, titles: DataFrame, ratings: DataFrame) -> None:
    """Appends those clean ``episodes`` that the lake lacks; files that it has stay as they are.

    Adding episodes again, or after a stop, leaves each there once.
    """
    batch.finish_rewrites(spark, lake_dir)
    fresh = episodes.join(lake.read_episodes(spark, lake_dir).select("episode_tconst"), "episode_tconst", "left_anti")
    # found before anything is written, since the write adds to what was read
    lake.write_episodes(look_up(fresh.checkpoint(), titles, ratings), lake_dir, mode="append")


ADD_NEW_EPISODES_SQL = with_ctes(EPISODES_CTES, "SELECT * FROM build_episodes WHERE right(episode_tconst, 1) = '0'")
