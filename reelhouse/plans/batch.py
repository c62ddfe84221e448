"""Batch jobs: raw dumps to lake, lake to serving, and in-place lake updates.

Every function takes paths (and a catalog database name) as arguments and runs
Spark actions; none holds table data on the driver.  Row counts come from
observations made during the writes, or from the written tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators.joins import split_by_match
from reelhouse.plans import analytics, feed, revisions, tables
from reelhouse.plans.tables import (
    BUILD_TITLES_CTE,
    CONFORM_EPISODES_CTE,
    CONFORM_TITLES_CTE,
    EPISODES_CTES,
    with_ctes,
)
from reelhouse.sources import lake, releases, rewrite, serving
from reelhouse.sources.raw import read_dump

COUNTS_SCHEMA = "table_name string, row_count bigint"


def _counts(spark: SparkSession, pairs: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(pairs, COUNTS_SCHEMA)


def finish_rewrites(spark: SparkSession, lake_dir: str) -> None:
    """Carries out what a stopped job had begun to exchange in the titles and episodes lake."""
    root = lake_dir.rstrip("/")
    rewrite.finish(spark, f"{root}/titles", schemas.LAKE_TITLES, schemas.TITLES_PARTITIONS)
    rewrite.finish(spark, f"{root}/episodes", schemas.LAKE_EPISODES, schemas.EPISODES_PARTITIONS)


def raw_to_lake(spark: SparkSession, raw_dir: str, lake_dir: str, raw_format: str = "parquet") -> DataFrame:
    """Read the three dumps, clean and join them, write the titles and episodes lake.

    Titles are partitioned by (title_type, decade), episodes by decade, both in the order of
    the serving tables; each write
    replaces only the partitions present in the new data, after any unfinished
    exchange of an earlier job.  Damaged lines of TSV dumps go to ``damaged_lines`` in the
    lake.  Cleaned titles and
    ratings feed both tables, so they are persisted for the two writes (lost blocks
    are recomputed from lineage).  Returns the rows written per table.
    """
    finish_rewrites(spark, lake_dir)
    damaged = f"{lake_dir.rstrip('/')}/damaged_lines"
    basics, ratings, episodes = (read_dump(spark, raw_dir, name, raw_format, damaged) for name in ("title_basics", "title_ratings", "title_episode"))
    titles = tables.clean_titles(basics).persist(StorageLevel.MEMORY_AND_DISK)
    rated = tables.clean_ratings(ratings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_titles = lake.write_titles(tables.build_titles(titles, rated), lake_dir, sort_key=schemas.TITLES_SORT_KEY)
        n_episodes = lake.write_episodes(
            tables.build_episodes(tables.clean_episodes(episodes), titles, rated), lake_dir, sort_key=schemas.EPISODES_SORT_KEY
        )
    finally:
        titles.unpersist()
        rated.unpersist()
    return _counts(spark, [("titles", n_titles), ("episodes", n_episodes)])


def load_serving(spark: SparkSession, lake_dir: str, database: str, mode: str = "append") -> None:
    """Load conformed lake titles and episodes into the serving tables, in key order.

    ``mode`` is ``append`` (a repeated load adds the rows again) or ``overwrite``
    (the tables then hold exactly this load).  Rows out of unsigned ranges go to the
    quarantine tables instead, with the offending column named.  The quarantine
    scans read only the key and the range-checked columns.
    """
    load_serving_titles(spark, lake_dir, database, mode)
    load_serving_episodes(spark, lake_dir, database, mode)


def _replaces(mode: str) -> bool:
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, not {mode!r}")
    return mode == "overwrite"


def load_serving_titles(spark: SparkSession, lake_dir: str, database: str, mode: str = "append") -> None:
    """The titles' part of ``load_serving``.

    Lake files may differ in their columns: columns are taken by name, others are
    ignored, and one that a file lacks gets the serving default.
    """
    replace, titles = _replaces(mode), lake.read_titles(spark, lake_dir)
    serving.insert(serving.quarantine_rows(tables.titles_quarantine(titles), "tconst"), spark,
                   serving.table_name(database, "titles_quarantine"))
    serving.load_sorted(tables.conform_titles(titles), spark, serving.table_name(database, "titles"),
                        schemas.TITLES_PARTITIONS, schemas.TITLES_SORT_KEY, overwrite=replace)


def load_serving_episodes(spark: SparkSession, lake_dir: str, database: str, mode: str = "append") -> None:
    """The episodes' part of ``load_serving``."""
    replace, episodes = _replaces(mode), lake.read_episodes(spark, lake_dir)
    serving.insert(serving.quarantine_rows(tables.episodes_quarantine(episodes), "episode_tconst"), spark,
                   serving.table_name(database, "episodes_quarantine"))
    serving.load_sorted(tables.conform_episodes(episodes), spark, serving.table_name(database, "episodes"),
                        schemas.EPISODES_PARTITIONS, schemas.EPISODES_SORT_KEY, overwrite=replace)


def refresh_genre_decade_stats(spark: SparkSession, database: str) -> DataFrame:
    """Replace the rollup with per-genre, per-decade stats of the rated serving titles."""
    stats = serving.table_name(database, "genre_decade_stats")
    serving.replace_rollup(analytics.genre_decade_stats(serving.read_titles(spark, database)), spark, stats)
    return spark.table(stats)


def lake_to_serving(spark: SparkSession, lake_dir: str, database: str, location: str,
                    mode: str = "append") -> DataFrame:
    """Create serving tables if absent, load both tables, rebuild the rollup, count rows."""
    serving.create_serving_tables(spark, database, location)
    load_serving(spark, lake_dir, database, mode)
    refresh_genre_decade_stats(spark, database)
    names = ["titles", "episodes", "genre_decade_stats"]
    return _counts(spark, [(n, serving.row_count(spark, serving.table_name(database, n))) for n in names])


def build_release(spark: SparkSession, database: str, release: int, titles: DataFrame, episodes: DataFrame, ordered: bool = False) -> None:
    """Builds all serving tables of one release from lake rows, beside the live ones.

    Rows out of unsigned ranges go to the quarantine tables instead, once each.  For
    ``ordered`` see ``releases.load_release``.
    """
    for name, key, rejected in (("titles", "tconst", tables.titles_quarantine(titles)), ("episodes", "episode_tconst", tables.episodes_quarantine(episodes))):
        quarantine = serving.table_name(database, f"{name}_quarantine")
        serving.insert(serving.quarantine_rows(rejected, key).subtract(spark.table(quarantine)), spark, quarantine)
    releases.load_release(spark, database, "titles", release, tables.conform_titles(titles), ordered)
    releases.load_release(spark, database, "episodes", release, tables.conform_episodes(episodes), ordered)
    loaded = lake.with_empty_types(spark.table(releases.released(database, "titles")).where(F.col("release") == release))
    releases.load_release(spark, database, "genre_decade_stats", release, analytics.genre_decade_stats(loaded))


def publish_rated_releases(spark: SparkSession, database: str, titles: DataFrame, episodes: DataFrame, ratings: Sequence[DataFrame]) -> None:
    """Builds and publishes one release after the other, from 1, each with its own ``ratings``.

    Releases differ in ratings only, which decide neither a row's place nor its order.  So clean
    titles and episodes are joined with all ratings and put in order once, and kept for all releases.
    """
    values = ["average_rating", "num_votes"]
    rated = reduce(lambda a, b: a.join(b, "tconst", "full"), (r.select("tconst", F.struct(*values).alias(f"r{i}")) for i, r in enumerate(ratings, 1)))
    every = rated.select("tconst", *(F.struct(*(F.col(f"r{i}.{v}").alias(f"r{i}") for i in range(1, len(ratings) + 1))).alias(v) for v in values))
    titles, every = (df.persist(StorageLevel.MEMORY_AND_DISK) for df in (titles, every))
    rows = [lake.sort_for_write(tables.build_titles(titles, every), schemas.TITLES_PARTITIONS, schemas.TITLES_SORT_KEY),
            lake.sort_for_write(tables.build_episodes(episodes, titles, every), schemas.EPISODES_PARTITIONS, schemas.EPISODES_SORT_KEY)]
    rows = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in rows]
    try:
        for release in range(1, len(ratings) + 1):
            of_titles, of_episodes = (df.withColumns({v: F.col(f"{v}.r{release}") for v in values}) for df in rows)
            build_release(spark, database, release, of_titles.withColumn("has_rating", F.col("average_rating").isNotNull()), of_episodes, ordered=True)
            releases.publish(spark, database, release)
    finally:
        for df in (titles, every, *rows):
            df.unpersist()


def lake_roundtrip(spark: SparkSession, titles: DataFrame, path: str) -> DataFrame:
    """Write titles partitioned by (title_type, decade) and read them back by schema."""
    lake.write_partitioned(titles, path, schemas.TITLES_PARTITIONS)
    return lake.read_table(spark, path, schemas.LAKE_TITLES)


def overwrite_partitions(df: DataFrame, path: str, partitions: Sequence[str] = schemas.TITLES_PARTITIONS) -> None:
    """Rewrite the partitions present in ``df``; every other partition stays as it was."""
    lake.write_partitioned(df, path, partitions, mode="overwrite", replace_partitions=True)


def write_clustered(spark: SparkSession, serving_titles: DataFrame, path: str) -> DataFrame:
    """Store titles partitioned by (type, decade), id-ordered in every file; report layout."""
    lake.write_sorted(serving_titles, path, schemas.TITLES_PARTITIONS, schemas.TITLES_SORT_KEY)
    layout = lake.file_layout(spark, path, schemas.SERVING_TITLES, schemas.TITLES_PARTITIONS, "tconst")
    return lake.with_empty_types(layout)


def stage_rating_upsert(spark: SparkSession, lake_dir: str, latest: DataFrame) -> DataFrame:
    """Writes down what ``upsert_lake_ratings`` will exchange; returns the partitions."""
    path, parts = f"{lake_dir.rstrip('/')}/titles", list(schemas.TITLES_PARTITIONS)
    before = lake.read_titles(spark, lake_dir)
    # Only titles the feed mentions can change, and only in what it tells of them.
    touched = feed.rerated_titles(before, latest).select(*parts).distinct().checkpoint(eager=True)
    known, others = split_by_match(before.where(lake.in_partitions(touched, parts)), latest, "tconst")
    rewrite.stage(feed.merge_latest_ratings(known, latest), path, parts, touched, unmoved=others)
    return touched


def upsert_lake_ratings(spark: SparkSession, lake_dir: str, latest: DataFrame) -> DataFrame:
    """Merge the newest feed rating of each title into the titles lake, in place.

    Only partitions holding a changed title are rewritten.  Returns the partitions
    rewritten.  Running it again with the same feed changes nothing, and after a stop it
    first finishes what was begun.
    """
    finish_rewrites(spark, lake_dir)
    touched = stage_rating_upsert(spark, lake_dir, latest)
    finish_rewrites(spark, lake_dir)
    return touched


def refresh_partitions(
    spark: SparkSession,
    path: str,
    schema,
    partitions: Sequence[str],
    after: DataFrame,
    candidates: DataFrame | None = None,
    within: Column | None = None,
    unmoved: DataFrame | None = None,
) -> DataFrame:
    """Bring the partitioned table at ``path`` to ``after``, rewriting only partitions
    whose rows change.

    A partition changes when its multiset of rows differs; ``candidates`` (ids whose
    rows may differ) limits the comparison to those ids.  ``within``, a condition on partition columns,
    says which partitions ``after`` covers; others aren't read.  ``unmoved`` are further rows of
    ``after`` that stay where they are in the table.  Partitions left with no
    rows are emptied.  Returns one row per changed partition with counts before and
    after.  Running it again with the same ``after`` changes nothing.
    """
    parts = list(partitions)
    rewrite.finish(spark, path, schema, parts)
    before = lake.read_table(spark, path, schema)
    if within is not None:
        before = before.where(within)
    # compared, counted and stored below, but made only once
    made = rewrite.store(after, parts, unmoved)
    after = lake.read_table(spark, made, schema)
    changed = revisions.changed_partitions(before, after, parts, candidates).checkpoint(eager=True)
    rewrite.stage_stored(made, schema, path, parts, changed)
    rewrite.finish(spark, path, schema, parts)
    return changed


def refresh_changed_partitions(
    spark: SparkSession, lake_dir: str, after: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Bring the titles lake to ``after`` by rewriting only partitions whose rows change."""
    return refresh_partitions(
        spark, f"{lake_dir.rstrip('/')}/titles", schemas.LAKE_TITLES, schemas.TITLES_PARTITIONS, after, candidates
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB) for the row counts the batch jobs report.

_ALL_CTES = EPISODES_CTES + [BUILD_TITLES_CTE, CONFORM_TITLES_CTE, CONFORM_EPISODES_CTE]

RAW_TO_LAKE_SQL = with_ctes(_ALL_CTES, """
SELECT 'titles' AS table_name, (SELECT count(*) FROM build_titles) AS row_count
UNION ALL SELECT 'episodes', (SELECT count(*) FROM build_episodes)""")

LAKE_TO_SERVING_SQL = with_ctes(_ALL_CTES, """
SELECT 'titles' AS table_name, (SELECT count(*) FROM conform_titles) AS row_count
UNION ALL SELECT 'episodes', (SELECT count(*) FROM conform_episodes)
UNION ALL SELECT 'genre_decade_stats', (SELECT count(*) FROM (SELECT DISTINCT unnest(genres) AS g, decade
                                        FROM conform_titles WHERE has_rating = 1))""")

LAKE_TO_SERVING_RELOAD_SQL = with_ctes(_ALL_CTES, """
SELECT 'titles' AS table_name, 2 * (SELECT count(*) FROM conform_titles) AS row_count
UNION ALL SELECT 'episodes', 2 * (SELECT count(*) FROM conform_episodes)
UNION ALL SELECT 'genre_decade_stats', (SELECT count(*) FROM (SELECT DISTINCT unnest(genres) AS g, decade
                                        FROM conform_titles WHERE has_rating = 1))""")
