"""The daily job: carry title changes and new ratings through lake and serving tables.

Nothing is rebuilt.  From the changed ids follow the titles that they name and the episodes
that show them, by their own id or as their series, and from those the partitions to rewrite.
A note in the lake says which serving partitions are behind, so a stopped run is made up for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.operators.joins import split_by_match, spread_lookup
from reelhouse.plans import batch, feed, revisions, tables
from reelhouse.plans.feed import LATEST_FEED_CTE
from reelhouse.plans.revisions import APPLIED_TITLES_CTE
from reelhouse.plans.tables import BUILD_EPISODES_CTE, BUILD_TITLES_CTE, CLEAN_EPISODES_CTE, CLEAN_RATINGS_CTE, CLEAN_TITLES_CTE, CONFORM_EPISODES_CTE, CONFORM_TITLES_CTE, with_ctes
from reelhouse.sources import lake, rewrite, serving

BEHIND = "table_name string, title_type string, decade int"
TOTALS = "layer string, table_name string, row_count bigint, total_votes bigint"


def revised_titles(changes: DataFrame, ratings: DataFrame) -> DataFrame:
    """The titles lake rows of every id in ``changes`` (``revisions.last_changes``) that is still a title."""
    kept = changes.where("change <> 'delete'").select(*schemas.RAW_BASICS.names)
    current = tables.type_basics(tables.valid_basics(kept))
    return tables.build_titles(current, tables.clean_ratings(ratings.join(changes.select("tconst"), "tconst", "left_semi")))


def title_changes(titles: DataFrame, changes: DataFrame, revised: DataFrame, latest: DataFrame) -> DataFrame:
    """(old, new): lake rows that differ once changes and newest ratings are applied; either may be null."""
    same = titles.join(changes.select("tconst"), "tconst", "left_anti").join(latest.select("tconst"), "tconst", "left_semi")
    after = feed.merge_latest_ratings(same.unionByName(revised), latest)
    ids = changes.select("tconst").union(latest.select("tconst")).distinct()
    before = titles.join(ids, "tconst", "left_semi")
    old = before.select("tconst", F.struct(*schemas.LAKE_TITLES.names).alias("old"))
    new = after.select("tconst", F.struct(*schemas.LAKE_TITLES.names).alias("new"))
    return old.join(new, "tconst", "full").select("old", "new").where(~F.col("old").eqNullSafe(F.col("new")))


def episode_changes(episodes: DataFrame, changes: DataFrame, revised: DataFrame, latest: DataFrame) -> DataFrame:
    """(old, new): lake episodes that differ, as ``title_changes``.

    An episode shows its own title and rating, and its series' title, year and decade.  Those
    of a withdrawn title become NULL; the episode stays.
    """
    now = changes.select("tconst").join(revised.select("tconst", "primary_title", "start_year", "decade"), "tconst", "left")
    own = now.select(F.col("tconst").alias("episode_tconst"), F.col("primary_title").alias("own_title"), F.lit(True).alias("own_changed"))
    rated = latest.select(F.col("tconst").alias("episode_tconst"), F.col("average_rating").alias("new_rating"), F.col("num_votes").alias("new_votes"), F.lit(True).alias("rated"))
    series = now.select(F.col("tconst").alias("parent_tconst"), F.col("primary_title").alias("new_series"), F.col("start_year").alias("new_year"), F.col("decade").alias("new_decade"), F.lit(True).alias("series_changed"))
    joined = episodes.join(own, "episode_tconst", "left").join(rated, "episode_tconst", "left")
    joined = spread_lookup(joined, series, "parent_tconst", "episode_tconst", used=episodes)

    fresh = {
        "episode_title": ("own_changed", "own_title"), "average_rating": ("rated", "new_rating"), "num_votes": ("rated", "new_votes"),
        "series_title": ("series_changed", "new_series"), "series_start_year": ("series_changed", "new_year"), "decade": ("series_changed", "new_decade"),
    }
    value = lambda name: F.when(F.col(fresh[name][0]), F.col(fresh[name][1])).otherwise(F.col(name)) if name in fresh else F.col(name)
    both = joined.select(F.struct(*schemas.LAKE_EPISODES.names).alias("old"), F.struct(*(value(n).alias(n) for n in schemas.LAKE_EPISODES.names)).alias("new"))
    return both.where(~F.col("old").eqNullSafe(F.col("new")))


def touched_partitions(changed: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Every partition that holds an old row or will hold a new one."""
    sides = [changed.where(F.col(side).isNotNull()).select(*(F.col(f"{side}.{p}").alias(p) for p in partitions)) for side in ("old", "new")]
    return sides[0].union(sides[1]).distinct()


def exchange_rows(spark: SparkSession, path: str, schema: T.StructType, partitions: Sequence[str], key: str, changed: DataFrame) -> None:
    """Puts the new rows of ``changed`` (old, new) in place of the old, rewriting only their partitions."""
    touched = touched_partitions(changed, partitions)
    gone = changed.where("old is not null").select(F.col(f"old.{key}").alias(key))
    known, others = split_by_match(lake.read_table(spark, path, schema).where(lake.in_partitions(touched, partitions)), gone, key)
    rows = known.join(gone, key, "left_anti").unionByName(changed.where("new is not null").select("new.*"))
    rewrite.stage(rows, path, partitions, touched, unmoved=others)
    rewrite.finish(spark, path, schema, partitions)


def reload_serving(spark: SparkSession, table: str, location: str, rows: DataFrame, rejected: DataFrame, database: str,
                   partitions: Sequence[str], sort_key: Sequence[str], behind: DataFrame) -> None:
    """Replaces the partitions ``behind`` of a serving table by ``rows``; rejected rows are noted once."""
    quarantine = serving.table_name(database, f"{table}_quarantine")
    serving.insert(rejected.subtract(spark.table(quarantine)), spark, quarantine)
    path = f"{location.rstrip('/')}/{table}"
    schema = spark.table(serving.table_name(database, table)).schema
    rows = rows.select(*schema.names).checkpoint()
    lake.write_sorted(rows, path, partitions, sort_key)
    filled = {tuple(row) for row in rows.select(*partitions).distinct().collect()}
    emptied = {tuple(row) for row in behind.collect()} - filled
    # an empty type is stored as NULL
    rewrite.empty_partitions(spark, path, schema, partitions, [[None if v == "" else str(v) for v in row] for row in emptied])
    spark.catalog.recoverPartitions(serving.table_name(database, table))
    spark.catalog.refreshTable(serving.table_name(database, table))


def totals(spark: SparkSession, lake_dir: str, database: str) -> DataFrame:
    """Rows and votes of each lake and serving table."""
    stored = [("lake", "titles", lake.read_titles(spark, lake_dir), "num_votes"), ("lake", "episodes", lake.read_episodes(spark, lake_dir), "num_votes")]
    stored += [("serving", name, spark.table(serving.table_name(database, name)), votes) for name, votes in (("titles", "num_votes"), ("episodes", "num_votes"), ("genre_decade_stats", "total_votes"))]
    rows = [(layer, name, *rows.agg(F.count("*"), F.coalesce(F.sum(votes), F.lit(0)).cast("long")).first()) for layer, name, rows, votes in stored]
    return spark.createDataFrame(rows, TOTALS)


def daily_refresh(spark: SparkSession, lake_dir: str, database: str, location: str, changes: DataFrame, snapshots: DataFrame, ratings: DataFrame) -> DataFrame:
    """Brings lake and serving tables in line with title changes and the newest ratings.

    ``changes`` are basics change records, ``snapshots`` the rating feed and ``ratings`` the
    ratings dump, in which titles that are new find theirs.  Only partitions that hold a
    changed row are rewritten; a second run rewrites none.  A new start after a stop gives the
    same tables.  Returns the control totals of every table.
    """
    root = lake_dir.rstrip("/")
    batch.finish_rewrites(spark, root)
    last = revisions.last_changes(changes).checkpoint()
    latest = feed.latest_feed_ratings(snapshots).select("tconst", "average_rating", "num_votes").checkpoint()
    revised = revised_titles(last, ratings).checkpoint()
    titles = title_changes(lake.read_titles(spark, root), last, revised, latest).checkpoint()
    episodes = episode_changes(lake.read_episodes(spark, root), last, revised, latest).checkpoint()

    # serving has '' and 0 for what the lake doesn't know
    served = {"title_type": F.coalesce("title_type", F.lit("")), "decade": F.coalesce("decade", F.lit(0))}
    note = f"{root}/_serving_behind"
    earlier = spark.createDataFrame(rewrite.read_note(spark, note, BEHIND), BEHIND)
    behind = earlier.union(touched_partitions(titles, schemas.TITLES_PARTITIONS).select(F.lit("titles"), *served.values()))
    behind = behind.union(touched_partitions(episodes, schemas.EPISODES_PARTITIONS).select(F.lit("episodes"), F.lit(None), served["decade"])).distinct().checkpoint()
    if behind.isEmpty():
        return totals(spark, root, database)
    rewrite.write_note(spark, note, [tuple(row) for row in behind.collect()], BEHIND, mode="append")

    exchange_rows(spark, f"{root}/titles", schemas.LAKE_TITLES, schemas.TITLES_PARTITIONS, "tconst", titles)
    exchange_rows(spark, f"{root}/episodes", schemas.LAKE_EPISODES, schemas.EPISODES_PARTITIONS, "episode_tconst", episodes)

    places = behind.where("table_name = 'titles'").select("title_type", "decade")
    if not places.isEmpty():
        rows = lake.read_titles(spark, root)
        rows = rows.where(lake.in_partitions(places, ["title_type", "decade"], served))
        reload_serving(spark, "titles", location, tables.conform_titles(rows), serving.quarantine_rows(tables.titles_quarantine(rows), "tconst"), database,
                       schemas.TITLES_PARTITIONS, schemas.TITLES_SORT_KEY, places)
    places = behind.where("table_name = 'episodes'").select("decade")
    if not places.isEmpty():
        rows = lake.read_episodes(spark, root)
        rows = rows.where(lake.in_partitions(places, ["decade"], served))
        reload_serving(spark, "episodes", location, tables.conform_episodes(rows), serving.quarantine_rows(tables.episodes_quarantine(rows), "episode_tconst"), database,
                       schemas.EPISODES_PARTITIONS, schemas.EPISODES_SORT_KEY, places)
    batch.refresh_genre_decade_stats(spark, database)
    rewrite.write_note(spark, note, [], BEHIND)
    return totals(spark, root, database)


# The same totals stated in SQL (DuckDB), from the dumps alone.
CURRENT_RATINGS_CTES = [
    LATEST_FEED_CTE,
    CLEAN_RATINGS_CTE.replace("clean_ratings", "first_ratings", 1),
    """clean_ratings AS (
  SELECT tconst, CASE WHEN f.tconst IS NULL THEN r.average_rating ELSE f.average_rating END AS average_rating,
         CASE WHEN f.tconst IS NULL THEN r.num_votes ELSE f.num_votes END AS num_votes
  FROM first_ratings r FULL JOIN latest_feed f USING (tconst))""",
]
BUILT_CTES = [CLEAN_EPISODES_CTE, BUILD_TITLES_CTE, BUILD_EPISODES_CTE, CONFORM_TITLES_CTE, CONFORM_EPISODES_CTE,
              "by_genre AS (SELECT unnest(genres) AS genre, decade, num_votes FROM conform_titles WHERE has_rating = 1)"]
SERVING_TOTALS = """
SELECT 'titles' AS table_name, count(*) AS row_count, CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes FROM conform_titles
UNION ALL SELECT 'episodes', count(*), coalesce(sum(num_votes), 0) FROM conform_episodes
UNION ALL SELECT 'genre_decade_stats', count(DISTINCT (genre, decade)), coalesce(sum(num_votes), 0) FROM by_genre"""

DAILY_REFRESH_SQL = with_ctes([APPLIED_TITLES_CTE, *CURRENT_RATINGS_CTES, "clean_titles AS (SELECT * FROM applied_titles)", *BUILT_CTES], f"""
SELECT 'lake' AS layer, 'titles' AS table_name, count(*) AS row_count, CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes FROM build_titles
UNION ALL SELECT 'lake', 'episodes', count(*), coalesce(sum(num_votes), 0) FROM build_episodes
UNION ALL SELECT 'serving', * FROM ({SERVING_TOTALS})""")

PUBLISH_SERVING_RELEASE_SQL = f"""
SELECT CAST(1 AS INTEGER) AS release, table_name, FALSE AS live, row_count, total_votes FROM ({with_ctes([CLEAN_TITLES_CTE, CLEAN_RATINGS_CTE, *BUILT_CTES], SERVING_TOTALS)})
UNION ALL SELECT 2, table_name, TRUE, row_count, total_votes FROM ({with_ctes([CLEAN_TITLES_CTE, *CURRENT_RATINGS_CTES, *BUILT_CTES], SERVING_TOTALS)})"""
