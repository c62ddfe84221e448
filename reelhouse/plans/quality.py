"""Data-quality reports on the raw dumps: row checks with reasons, duplicate ids,
and ratings that never reach the titles table.

Row checks emit one quarantine row per (raw row, failed check); they are narrow
projections plus, for episodes, two lookups against the clean titles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.parsing import lenient_float, lenient_int
from reelhouse.operators.joins import spread_lookup
from reelhouse.plans.tables import (
    CLEAN_RATINGS_CTE,
    CLEAN_TITLES_CTE,
    sql_float,
    sql_int,
    with_ctes,
)
from reelhouse.schemas import RAW_SCHEMAS, SERIES_TYPES


def _reasons(*checks: tuple[str, Column]) -> Column:
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(arr, lambda x: x.isNotNull())


def _explode_reasons(df: DataFrame, reasons: Column) -> DataFrame:
    return df.select("tconst", F.explode(reasons).alias("reason"))


def _unparsed(raw: str, parsed: Column) -> Column:
    return F.col(raw).isNotNull() & parsed.isNull()


def validate_basics(raw_basics: DataFrame) -> DataFrame:
    """Failing raw title rows with each reason: ids, titles, types, flags, numbers, genres."""
    reasons = _reasons(
        ("missing_id", F.col("tconst").isNull()),
        ("missing_title", F.col("primaryTitle").isNull()),
        ("missing_type", F.col("titleType").isNull()),
        ("bad_adult", F.col("isAdult").isNotNull() & ~F.col("isAdult").isin("0", "1")),
        ("bad_start_year", _unparsed("startYear", lenient_int("startYear"))),
        ("bad_end_year", _unparsed("endYear", lenient_int("endYear"))),
        ("bad_runtime", _unparsed("runtimeMinutes", lenient_int("runtimeMinutes"))),
        ("empty_genre", F.col("genres").isNotNull() & F.array_contains(F.split("genres", ",", -1), "")),
    )
    return _explode_reasons(raw_basics, reasons)


def validate_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Failing raw rating rows with each reason, including ratings outside 1..10."""
    rating = lenient_float("averageRating")
    votes = lenient_int("numVotes")
    reasons = _reasons(
        ("missing_rating", F.col("averageRating").isNull()),
        ("bad_rating", _unparsed("averageRating", rating)),
        ("rating_out_of_range", rating.isNotNull() & (F.isnan(rating) | (rating < 1.0) | (rating > 10.0))),
        ("missing_votes", F.col("numVotes").isNull()),
        ("bad_votes", _unparsed("numVotes", votes)),
        ("negative_votes", votes < 0),
    )
    return _explode_reasons(raw_ratings, reasons)


def validate_episodes(raw_episodes: DataFrame, clean_titles: DataFrame) -> DataFrame:
    """Failing raw episode rows with each reason, orphans and non-series parents included."""
    parents = clean_titles.select(
        F.col("tconst").alias("parentTconst"),
        F.col("title_type").alias("__parent_type"),
        F.lit(True).alias("__parent_found"),
    )
    own = clean_titles.select(F.col("tconst"), F.lit(True).alias("__own_found"))
    season = lenient_int("seasonNumber")
    episode = lenient_int("episodeNumber")
    # One long-running show parents a large share of episodes.
    joined = spread_lookup(raw_episodes, parents, "parentTconst", "tconst", used=raw_episodes).join(own, "tconst", "left")
    found = F.col("__parent_found").isNotNull()
    reasons = _reasons(
        ("missing_parent", F.col("parentTconst").isNull()),
        ("orphan_parent", F.col("parentTconst").isNotNull() & ~found),
        ("parent_not_series", found & ~F.coalesce(F.col("__parent_type").isin(*SERIES_TYPES), F.lit(False))),
        ("untitled_episode", F.col("__own_found").isNull()),
        ("bad_season", _unparsed("seasonNumber", season)),
        ("bad_episode", _unparsed("episodeNumber", episode)),
        ("negative_number", F.coalesce(season < 0, F.lit(False)) | F.coalesce(episode < 0, F.lit(False))),
    )
    return _explode_reasons(joined, reasons)


def duplicate_ids(raw: DataFrame, table_name: str) -> DataFrame:
    """Ids on two or more rows of one dump, with how many different whole rows they have.

    Whole rows are grouped first (NULL equals NULL), so the count of distinct rows is
    a second small aggregation and no id's rows are ever gathered in one place.
    """
    per_row = raw.where(F.col("tconst").isNotNull()).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy("tconst")
        .agg(F.sum("__n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
        .select(
            F.lit(table_name).alias("table_name"),
            "tconst",
            "row_count",
            "distinct_rows",
            (F.col("distinct_rows") > 1).alias("conflicting"),
        )
    )


def duplicate_id_report(basics: DataFrame, ratings: DataFrame, episodes: DataFrame) -> DataFrame:
    return (
        duplicate_ids(basics, "title_basics")
        .unionByName(duplicate_ids(ratings, "title_ratings"))
        .unionByName(duplicate_ids(episodes, "title_episode"))
    )


def unmatched_ratings(clean_ratings: DataFrame, clean_titles: DataFrame, raw_basics: DataFrame) -> DataFrame:
    """Rating ids with no clean title, and whether the id is in the raw basics at all."""
    lost = clean_ratings.select("tconst").join(clean_titles.select("tconst"), "tconst", "left_anti")
    raw_ids = raw_basics.where(F.col("tconst").isNotNull()).select("tconst").distinct()
    return lost.join(raw_ids.withColumn("in_raw_basics", F.lit(True)), "tconst", "left").select(
        "tconst", F.coalesce("in_raw_basics", F.lit(False)).alias("in_raw_basics")
    )


def profile_column(dump: DataFrame, table_name: str, column: str) -> DataFrame:
    """The profile of one text column; an empty dump has a row, too.

    Equal values are counted first, so a value that fills the column is no harder than others.
    """
    values = dump.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    known = F.col("value").isNotNull()
    profile = values.agg(
        total(F.lit(True)).alias("row_count"),
        total(~known).alias("null_count"),
        total(F.col("value") == "").alias("empty_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max(F.char_length("value")).alias("max_length"),
        total(lenient_int("value").isNotNull()).alias("integer_count"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value"))).alias("top"),
    )
    return profile.select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), *(c for c in profile.columns if c != "top"),
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).cast("long").alias("top_count"),
    )


def profile_columns(dumps: dict[str, DataFrame]) -> DataFrame:
    """One row for every column of the named dumps, all of text columns: missing, empty and
    distinct values, extremes, whole numbers and the most common value.

    Each column is read and counted by itself, so a task holds values of one column only and
    none are sorted.
    """
    return reduce(DataFrame.unionByName, (profile_column(df, name, c) for name, df in dumps.items() for c in df.columns))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB).

def _reason_rows(table: str, checks: list[tuple[str, str]], source: str | None = None) -> str:
    parts = [f"SELECT tconst, '{name}' AS reason FROM {source or table} WHERE {cond}" for name, cond in checks]
    return "\nUNION ALL\n".join(parts)


VALIDATE_BASICS_SQL = _reason_rows("title_basics", [
    ("missing_id", "tconst IS NULL"),
    ("missing_title", "primaryTitle IS NULL"),
    ("missing_type", "titleType IS NULL"),
    ("bad_adult", "isAdult IS NOT NULL AND isAdult NOT IN ('0', '1')"),
    ("bad_start_year", f"startYear IS NOT NULL AND {sql_int('startYear')} IS NULL"),
    ("bad_end_year", f"endYear IS NOT NULL AND {sql_int('endYear')} IS NULL"),
    ("bad_runtime", f"runtimeMinutes IS NOT NULL AND {sql_int('runtimeMinutes')} IS NULL"),
    ("empty_genre", "genres IS NOT NULL AND list_contains(string_split(genres, ','), '')"),
])

_RATING = sql_float("averageRating")
VALIDATE_RATINGS_SQL = _reason_rows("title_ratings", [
    ("missing_rating", "averageRating IS NULL"),
    ("bad_rating", f"averageRating IS NOT NULL AND {_RATING} IS NULL"),
    ("rating_out_of_range", f"{_RATING} IS NOT NULL AND (isnan({_RATING}) OR {_RATING} < 1.0 OR {_RATING} > 10.0)"),
    ("missing_votes", "numVotes IS NULL"),
    ("bad_votes", f"numVotes IS NOT NULL AND {sql_int('numVotes')} IS NULL"),
    ("negative_votes", f"{sql_int('numVotes')} < 0"),
])

VALIDATE_EPISODES_SQL = with_ctes([CLEAN_TITLES_CTE, """ep AS (
  SELECT e.*, p.tconst AS p_id, p.title_type AS p_type, o.tconst AS o_id
  FROM title_episode e LEFT JOIN clean_titles p ON p.tconst = e.parentTconst
  LEFT JOIN clean_titles o ON o.tconst = e.tconst)"""], _reason_rows("ep", [
    ("missing_parent", "parentTconst IS NULL"),
    ("orphan_parent", "parentTconst IS NOT NULL AND p_id IS NULL"),
    ("parent_not_series", "p_id IS NOT NULL AND coalesce(p_type NOT IN ('tvSeries', 'tvMiniSeries'), TRUE)"),
    ("untitled_episode", "o_id IS NULL"),
    ("bad_season", f"seasonNumber IS NOT NULL AND {sql_int('seasonNumber')} IS NULL"),
    ("bad_episode", f"episodeNumber IS NOT NULL AND {sql_int('episodeNumber')} IS NULL"),
    ("negative_number", f"coalesce({sql_int('seasonNumber')} < 0, FALSE) OR coalesce({sql_int('episodeNumber')} < 0, FALSE)"),
]))


def _dup_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, tconst, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS n FROM {table} WHERE tconst IS NOT NULL GROUP BY ALL)
GROUP BY tconst HAVING sum(n) >= 2"""


DUPLICATE_ID_REPORT_SQL = "\nUNION ALL\n".join(_dup_sql(t) for t in ("title_basics", "title_ratings", "title_episode"))

UNMATCHED_RATINGS_SQL = with_ctes([CLEAN_TITLES_CTE, CLEAN_RATINGS_CTE], """
SELECT r.tconst, r.tconst IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL) AS in_raw_basics
FROM clean_ratings r WHERE r.tconst NOT IN (SELECT tconst FROM clean_titles)""")

_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{c}' AS column_name, "{c}" AS v FROM {table}"""
    for table in ("title_basics", "title_ratings", "title_episode") for c in RAW_SCHEMAS[table].names
)
PROFILE_RAW_DUMPS_SQL = f"""
WITH counted AS (SELECT table_name, column_name, v, count(*) AS n FROM ({_CELLS}) GROUP BY ALL)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (v = ''), 0)::BIGINT AS empty_count, count(v) AS distinct_count, min(v) AS min_value,
       max(v) AS max_value, max(length(v)) AS max_length,
       coalesce(sum(n) FILTER ({sql_int('v')} IS NOT NULL), 0)::BIGINT AS integer_count,
       first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM counted GROUP BY ALL"""
