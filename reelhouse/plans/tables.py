"""Clean the raw dumps and build the lake and serving tables.

Every function is ``DataFrame -> DataFrame`` and lazy; nothing here reads or writes.

Shuffle plan: cleaning aggregates by id, so cleaned titles, ratings and episodes
come out hash-partitioned on their id.  The joins on that id reuse the partitioning
(no extra exchange); only the parent lookup of episodes shuffles again, on the
parent id.  That key is skewed (one long-running show parents a large share of all
episodes), so every parent's episodes are dealt to several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.parsing import decade_of, lenient_float, lenient_int, parse_flag, split_list
from reelhouse.operators import conform
from reelhouse.operators.dedup import keep_one_per_key
from reelhouse.operators.joins import spread_lookup


def clean_titles(raw_basics: DataFrame) -> DataFrame:
    """Drop rows without id or primary title, keep one row per id, type every field."""
    return type_basics(keep_one_per_key(valid_basics(raw_basics), ["tconst"]))


def valid_basics(raw_basics: DataFrame) -> DataFrame:
    """Raw title rows that carry both an id and a primary title."""
    return raw_basics.where(F.col("tconst").isNotNull() & F.col("primaryTitle").isNotNull())


def type_basics(one: DataFrame) -> DataFrame:
    """Typed clean-title columns from raw title rows that are already one per id."""
    start_year = lenient_int("startYear")
    return one.select(
        F.col("tconst"),
        F.col("titleType").alias("title_type"),
        F.col("primaryTitle").alias("primary_title"),
        F.col("originalTitle").alias("original_title"),
        parse_flag("isAdult").alias("is_adult"),
        start_year.alias("start_year"),
        lenient_int("endYear").alias("end_year"),
        lenient_int("runtimeMinutes").alias("runtime_minutes"),
        split_list("genres").alias("genres"),
        decade_of(start_year).alias("decade"),
    )


def clean_ratings(raw_ratings: DataFrame) -> DataFrame:
    """One row per id; rating and votes parsed leniently, with no range check."""
    one = keep_one_per_key(raw_ratings, ["tconst"])
    return one.select(
        F.col("tconst"),
        lenient_float("averageRating").alias("average_rating"),
        lenient_int("numVotes").alias("num_votes"),
    )


def clean_episodes(raw_episodes: DataFrame) -> DataFrame:
    """Drop rows without a parent, keep one row per episode id, parse the numbering."""
    valid = raw_episodes.where(F.col("parentTconst").isNotNull())
    one = keep_one_per_key(valid, ["tconst"])
    return one.select(
        F.col("tconst").alias("episode_tconst"),
        F.col("parentTconst").alias("parent_tconst"),
        lenient_int("seasonNumber").alias("season_number"),
        lenient_int("episodeNumber").alias("episode_number"),
    )


def build_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every clean title with its rating and votes; ratings without a title are lost."""
    joined = titles.join(ratings, "tconst", "left")
    return joined.select(
        *[F.col(c) for c in schemas.CLEAN_TITLES.names],
        F.col("average_rating"),
        F.col("num_votes"),
        F.col("average_rating").isNotNull().alias("has_rating"),
    )


def build_episodes(episodes: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each clean episode with its own title and rating and its series' title, year, decade.

    Orphans stay with NULLs.  ``decade`` is the series' decade.
    """
    own_title = titles.select(
        F.col("tconst").alias("episode_tconst"), F.col("primary_title").alias("episode_title")
    )
    own_rating = ratings.select(F.col("tconst").alias("episode_tconst"), "average_rating", "num_votes")
    parent = titles.select(
        F.col("tconst").alias("parent_tconst"),
        F.col("primary_title").alias("series_title"),
        F.col("start_year").alias("series_start_year"),
        F.col("decade"),
    )
    own = episodes.join(own_title, "episode_tconst", "left").join(own_rating, "episode_tconst", "left")
    joined = spread_lookup(own, parent, "parent_tconst", "episode_tconst", used=episodes)
    return joined.select(*schemas.LAKE_EPISODES.names)


def check_titles(lake_titles: DataFrame) -> DataFrame:
    """Lake titles with the list of out-of-range columns per row."""
    return conform.with_violations(lake_titles, schemas.TITLES_RANGES)


def check_episodes(lake_episodes: DataFrame) -> DataFrame:
    return conform.with_violations(lake_episodes, schemas.EPISODES_RANGES)


def conform_titles(lake_titles: DataFrame) -> DataFrame:
    """Serving titles: defaults for non-nullable columns, 0/1 flags, range-checked rows."""
    return conform.accepted(check_titles(lake_titles), schemas.SERVING_TITLES, schemas.TITLES_DEFAULTS)


def conform_episodes(lake_episodes: DataFrame) -> DataFrame:
    """Serving episodes: 0 for unknown season, episode and decade; range-checked rows."""
    return conform.accepted(
        check_episodes(lake_episodes), schemas.SERVING_EPISODES, schemas.EPISODES_DEFAULTS
    )


def titles_quarantine(lake_titles: DataFrame) -> DataFrame:
    """Titles rejected by ``conform_titles``: tconst, offending column, its value."""
    return conform.quarantined(check_titles(lake_titles), "tconst", schemas.TITLES_RANGES)


def episodes_quarantine(lake_episodes: DataFrame) -> DataFrame:
    return conform.quarantined(check_episodes(lake_episodes), "episode_tconst", schemas.EPISODES_RANGES)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB) for the builders above, over the raw dumps registered as
# views under their table names.  Each ``*_CTE`` is a WITH-list entry; the report
# SQL elsewhere composes them.  Dedup keeps the smallest row, NULL first, like
# ``keep_one_per_key``.

WS = r"[\t\n\v\f\r ]"


def sql_int(c: str) -> str:
    return rf"TRY_CAST(regexp_extract({c}, '^{WS}*([+-]?[0-9]+){WS}*$', 1) AS INTEGER)"


def sql_float(c: str) -> str:
    pattern = (
        rf"^{WS}*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity){WS}*$"
    )
    return f"CASE WHEN regexp_matches({c}, '{pattern}') THEN TRY_CAST(regexp_extract({c}, '{pattern}', 1) AS FLOAT) END"


def sql_decade(c: str) -> str:
    return f"TRY_CAST(CAST({c} AS BIGINT) - ((CAST({c} AS BIGINT) % 10) + 10) % 10 AS INTEGER)"


def _first_row(table: str, key: str, others: list[str], where: str = "TRUE") -> str:
    order = ", ".join(f'"{c}" ASC NULLS FIRST' for c in others)
    return (
        f"(SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY {order}) AS __rn FROM {table} WHERE {where}) WHERE __rn = 1)"
    )


_BASICS_REST = ["titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
                "runtimeMinutes", "genres"]

CLEAN_TITLES_CTE = f"""clean_titles AS (
  SELECT tconst, titleType AS title_type, primaryTitle AS primary_title,
         originalTitle AS original_title, isAdult = '1' AS is_adult,
         {sql_int('startYear')} AS start_year, {sql_int('endYear')} AS end_year,
         {sql_int('runtimeMinutes')} AS runtime_minutes,
         CASE WHEN genres IS NULL THEN []::VARCHAR[] ELSE string_split(genres, ',') END AS genres,
         {sql_decade(sql_int('startYear'))} AS decade
  FROM {_first_row('title_basics', 'tconst', _BASICS_REST, 'tconst IS NOT NULL AND primaryTitle IS NOT NULL')}
)"""

CLEAN_RATINGS_CTE = f"""clean_ratings AS (
  SELECT tconst, {sql_float('averageRating')} AS average_rating, {sql_int('numVotes')} AS num_votes
  FROM {_first_row('title_ratings', 'tconst', ['averageRating', 'numVotes'])}
)"""

CLEAN_EPISODES_CTE = f"""clean_episodes AS (
  SELECT tconst AS episode_tconst, parentTconst AS parent_tconst,
         {sql_int('seasonNumber')} AS season_number, {sql_int('episodeNumber')} AS episode_number
  FROM {_first_row('title_episode', 'tconst', ['parentTconst', 'seasonNumber', 'episodeNumber'], 'parentTconst IS NOT NULL')}
)"""

BUILD_TITLES_CTE = """build_titles AS (
  SELECT t.*, r.average_rating, r.num_votes, r.average_rating IS NOT NULL AS has_rating
  FROM clean_titles t LEFT JOIN clean_ratings r USING (tconst)
)"""

BUILD_EPISODES_CTE = """build_episodes AS (
  SELECT e.episode_tconst, e.parent_tconst, et.primary_title AS episode_title,
         p.primary_title AS series_title, e.season_number, e.episode_number,
         p.start_year AS series_start_year, p.decade, r.average_rating, r.num_votes
  FROM clean_episodes e
  LEFT JOIN clean_titles et ON et.tconst = e.episode_tconst
  LEFT JOIN clean_ratings r ON r.tconst = e.episode_tconst
  LEFT JOIN clean_titles p ON p.tconst = e.parent_tconst
)"""

CONFORM_TITLES_CTE = """conform_titles AS (
  SELECT tconst, coalesce(title_type, '') AS title_type, primary_title,
         coalesce(original_title, '') AS original_title,
         CAST(coalesce(CAST(is_adult AS INTEGER), 0) AS TINYINT) AS is_adult,
         start_year, end_year, runtime_minutes, genres, coalesce(decade, 0) AS decade,
         average_rating, num_votes, CAST(CAST(has_rating AS INTEGER) AS TINYINT) AS has_rating
  FROM build_titles
  WHERE NOT (coalesce(start_year NOT BETWEEN 0 AND 65535, FALSE)
          OR coalesce(end_year NOT BETWEEN 0 AND 65535, FALSE)
          OR coalesce(decade NOT BETWEEN 0 AND 65535, FALSE)
          OR coalesce(runtime_minutes < 0, FALSE)
          OR coalesce(num_votes < 0, FALSE))
)"""

CONFORM_EPISODES_CTE = """conform_episodes AS (
  SELECT coalesce(episode_tconst, '') AS episode_tconst, parent_tconst, episode_title, series_title,
         coalesce(season_number, 0) AS season_number, coalesce(episode_number, 0) AS episode_number,
         series_start_year, coalesce(decade, 0) AS decade, average_rating, num_votes
  FROM build_episodes
  WHERE NOT (coalesce(season_number < 0, FALSE)
          OR coalesce(episode_number < 0, FALSE)
          OR coalesce(num_votes < 0, FALSE)
          OR coalesce(series_start_year NOT BETWEEN 0 AND 65535, FALSE)
          OR coalesce(decade NOT BETWEEN 0 AND 65535, FALSE))
)"""

_TITLES_CTES = [CLEAN_TITLES_CTE, CLEAN_RATINGS_CTE, BUILD_TITLES_CTE]
_EPISODES_CTES = [CLEAN_TITLES_CTE, CLEAN_RATINGS_CTE, CLEAN_EPISODES_CTE, BUILD_EPISODES_CTE]


def with_ctes(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


TITLES_CTES = _TITLES_CTES
SERVING_TITLES_CTES = _TITLES_CTES + [CONFORM_TITLES_CTE]
EPISODES_CTES = _EPISODES_CTES
SERVING_EPISODES_CTES = _EPISODES_CTES + [CONFORM_EPISODES_CTE]

CLEAN_TITLES_SQL = with_ctes([CLEAN_TITLES_CTE], "SELECT * FROM clean_titles")
CLEAN_RATINGS_SQL = with_ctes([CLEAN_RATINGS_CTE], "SELECT * FROM clean_ratings")
CLEAN_EPISODES_SQL = with_ctes([CLEAN_EPISODES_CTE], "SELECT * FROM clean_episodes")
BUILD_TITLES_SQL = with_ctes(TITLES_CTES, "SELECT * FROM build_titles")
BUILD_EPISODES_SQL = with_ctes(EPISODES_CTES, "SELECT * FROM build_episodes")
CONFORM_TITLES_SQL = with_ctes(SERVING_TITLES_CTES, "SELECT * FROM conform_titles")
CONFORM_EPISODES_SQL = with_ctes(SERVING_EPISODES_CTES, "SELECT * FROM conform_episodes")
