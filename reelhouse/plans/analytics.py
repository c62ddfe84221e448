"""Ranking, trend and bucketing reports over the lake and serving tables.

Each report is ``DataFrame -> DataFrame``.  Aggregations group on low-cardinality
keys (type, decade, genre, bucket) and are all algebraic (count, sum, mean), so
Spark combines partially on the map side and the shuffle carries one row per group
per task; skewed groups (``tvEpisode`` titles, the ``Drama`` genre) cost nothing
extra.  Means are rounded half to even on the binary value where a report asks for
two decimals, before any sort on them.  NULLs sort last, and ties are broken on a
stated key so results repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numeric import round_half_even, runtime_bucket
from reelhouse.operators.ranking import top_k, top_n_per_group
from reelhouse.plans.tables import (
    EPISODES_CTES,
    SERVING_EPISODES_CTES,
    SERVING_TITLES_CTES,
    TITLES_CTES,
    with_ctes,
)


def rating_by_type_decade(lake_titles: DataFrame) -> DataFrame:
    """Unrounded mean rating and count of rated titles per type and decade (lake)."""
    return (
        lake_titles.where(F.col("has_rating"))
        .groupBy("title_type", "decade")
        .agg(F.avg("average_rating").alias("avg_rating"), F.count(F.lit(1)).alias("title_count"))
        .orderBy(F.asc_nulls_last("title_type"), F.asc_nulls_last("decade"))
    )


def rating_by_type_decade_serving(serving_titles: DataFrame) -> DataFrame:
    """The same over serving titles, where an unknown decade is 0 and type ''."""
    return (
        serving_titles.where(F.col("has_rating") == 1)
        .groupBy("title_type", "decade")
        .agg(F.avg("average_rating").alias("avg_rating"), F.count(F.lit(1)).alias("title_count"))
        .orderBy("title_type", "decade")
    )


def top_movies_per_decade(serving_titles: DataFrame, min_votes: int = 1000, n: int = 10) -> DataFrame:
    """The n best-rated movies of each decade among those with at least ``min_votes``."""
    movies = serving_titles.where(
        (F.col("title_type") == "movie") & (F.col("num_votes") >= min_votes)
    ).select("tconst", "decade", "primary_title", "average_rating", "num_votes")
    best = top_n_per_group(
        movies, ["decade"], [F.desc_nulls_last("average_rating"), F.asc("tconst")], n
    )
    return best.orderBy(
        F.desc("decade"), F.desc_nulls_last("average_rating"), F.asc("tconst")
    ).select("decade", "primary_title", "average_rating", "num_votes")


def rating_trend(serving_titles: DataFrame) -> DataFrame:
    """Rounded mean rating and count of rated titles per type and known decade."""
    return (
        serving_titles.where((F.col("has_rating") == 1) & (F.col("decade") != 0))
        .groupBy("title_type", "decade")
        .agg(F.avg("average_rating").alias("mean"), F.count(F.lit(1)).alias("title_count"))
        .select("title_type", "decade", round_half_even("mean").alias("avg_rating"), "title_count")
        .orderBy("title_type", "decade")
    )


def genre_decade_stats(serving_titles: DataFrame) -> DataFrame:
    """Per genre element and decade over rated titles: count, Float32 mean, vote sum.

    A title counts once per list element (twice if a genre is listed twice).
    """
    return (
        serving_titles.where(F.col("has_rating") == 1)
        .select(F.explode("genres").alias("genre"), "decade", "average_rating", "num_votes")
        .groupBy("genre", "decade")
        .agg(
            F.count(F.lit(1)).alias("title_count"),
            F.avg("average_rating").cast("float").alias("avg_rating"),
            F.coalesce(F.sum("num_votes"), F.lit(0)).cast("long").alias("total_votes"),
        )
    )


def genre_popularity(stats: DataFrame, k: int = 20) -> DataFrame:
    """The k genres with most rated titles, with the rounded mean of per-decade means."""
    per_genre = stats.groupBy("genre").agg(
        F.sum("title_count").alias("titles"), F.avg(F.col("avg_rating").cast("double")).alias("mean")
    )
    return top_k(
        per_genre.select("genre", "titles", round_half_even("mean").alias("avg_rating")),
        [F.desc("titles"), F.asc("genre")],
        k,
    )


def _episode_rating_groups(rated: DataFrame, keys: list[str], extra=()) -> DataFrame:
    return rated.groupBy(*keys).agg(
        *extra,
        F.count(F.lit(1)).alias("episode_count"),
        round_half_even(F.avg("average_rating")).alias("avg_episode_rating"),
        F.sum("num_votes").cast("long").alias("total_votes"),
    )


def best_series(serving_episodes: DataFrame, min_episodes: int = 10, k: int = 20) -> DataFrame:
    """Series titles whose rated episodes have the best rounded mean (same titles merge)."""
    rated = serving_episodes.where(F.col("average_rating").isNotNull())
    groups = _episode_rating_groups(rated, ["series_title"]).where(F.col("episode_count") >= min_episodes)
    return top_k(
        groups.select("series_title", "episode_count", "avg_episode_rating", "total_votes"),
        [F.desc_nulls_last("avg_episode_rating"), F.asc_nulls_last("series_title")],
        k,
    )


def best_series_by_id(serving_episodes: DataFrame, min_episodes: int = 10, k: int = 20) -> DataFrame:
    """As ``best_series`` but one group per parent id, so same-named series stay apart."""
    rated = serving_episodes.where(F.col("average_rating").isNotNull())
    groups = _episode_rating_groups(
        rated, ["parent_tconst"], extra=[F.first("series_title", ignorenulls=True).alias("series_title")]
    ).where(F.col("episode_count") >= min_episodes)
    return top_k(
        groups.select("parent_tconst", "series_title", "episode_count", "avg_episode_rating", "total_votes"),
        [F.desc_nulls_last("avg_episode_rating"), F.asc_nulls_last("parent_tconst")],
        k,
    )


def season_trend(serving_episodes: DataFrame, series_tconst: str = "tt0000004") -> DataFrame:
    """Rounded mean episode rating and episode count of each season of one series.

    The equality filter on ``parent_tconst`` is pushed into the Parquet scan; serving
    episodes are stored sorted on it, so row-group statistics skip most of the data.
    """
    return (
        serving_episodes.where(F.col("parent_tconst") == F.lit(series_tconst))
        .groupBy("season_number")
        .agg(F.avg("average_rating").alias("mean"), F.count(F.lit(1)).alias("episode_count"))
        .select("season_number", round_half_even("mean").alias("avg_rating"), "episode_count")
        .orderBy("season_number")
    )


def season_trend_all_series(serving_episodes: DataFrame) -> DataFrame:
    """``season_trend`` for every parent id at once."""
    return (
        serving_episodes.groupBy("parent_tconst", "season_number")
        .agg(F.avg("average_rating").alias("mean"), F.count(F.lit(1)).alias("episode_count"))
        .select("parent_tconst", "season_number", round_half_even("mean").alias("avg_rating"), "episode_count")
    )


def runtime_buckets(serving_titles: DataFrame) -> DataFrame:
    """Rounded mean rating and count of rated movies in five runtime buckets."""
    return (
        _rated_movies_with_bucket(serving_titles)
        .groupBy("runtime_bucket")
        .agg(F.avg("average_rating").alias("mean"), F.count(F.lit(1)).alias("title_count"))
        .select("runtime_bucket", round_half_even("mean").alias("avg_rating"), "title_count")
        .orderBy(F.desc_nulls_last("avg_rating"), F.asc("runtime_bucket"))
    )


def runtime_buckets_by_decade(serving_titles: DataFrame) -> DataFrame:
    """``runtime_buckets`` split by decade (0 = unknown)."""
    return (
        _rated_movies_with_bucket(serving_titles)
        .groupBy("decade", "runtime_bucket")
        .agg(F.avg("average_rating").alias("mean"), F.count(F.lit(1)).alias("title_count"))
        .select("decade", "runtime_bucket", round_half_even("mean").alias("avg_rating"), "title_count")
        .orderBy("decade", "runtime_bucket")
    )


def _rated_movies_with_bucket(serving_titles: DataFrame) -> DataFrame:
    return serving_titles.where(
        (F.col("title_type") == "movie")
        & (F.col("has_rating") == 1)
        & F.col("runtime_minutes").isNotNull()
    ).select("decade", "average_rating", runtime_bucket("runtime_minutes").alias("runtime_bucket"))


def _genre_members(titles: DataFrame, *cols: str) -> DataFrame:
    """One row per (title, distinct genre element of its list)."""
    return titles.select(*cols, F.explode(F.array_distinct("genres")).alias("genre"))


def genre_rating_summary(lake_titles: DataFrame) -> DataFrame:
    """Per genre: rated titles, title-weighted mean rating, vote total, share of rated."""
    rated = lake_titles.where(F.col("has_rating"))
    total = rated.agg(F.count(F.lit(1)).alias("__rated"))
    per_genre = (
        _genre_members(rated, "average_rating", "num_votes")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("title_count"),
            F.avg("average_rating").alias("mean_rating"),
            F.coalesce(F.sum("num_votes"), F.lit(0)).cast("long").alias("total_votes"),
        )
    )
    # ``total`` is a single row by construction, so broadcasting it is bounded.
    return per_genre.crossJoin(F.broadcast(total)).select(
        "genre",
        "title_count",
        "mean_rating",
        "total_votes",
        (F.col("title_count") / F.col("__rated")).alias("share_of_rated"),
    )


def genre_pair_counts(lake_titles: DataFrame) -> DataFrame:
    """Titles holding both genres of every co-occurring unordered pair, all and rated.

    Pairs are formed within one title's own genre set (a few elements), never across
    titles, so the work is linear in the number of titles.
    """
    sets = lake_titles.select(F.array_sort(F.array_distinct("genres")).alias("g"), "has_rating")
    a = F.posexplode("g")
    pairs = (
        sets.select("g", "has_rating", a.alias("i", "genre_a"))
        .select("has_rating", "genre_a", F.explode(F.slice("g", F.col("i") + 2, F.size("g"))).alias("genre_b"))
        .where(F.col("genre_b").isNotNull())
    )
    return pairs.groupBy("genre_a", "genre_b").agg(
        F.count(F.lit(1)).alias("title_count"),
        F.count(F.when(F.col("has_rating"), F.lit(1))).alias("rated_count"),
    )


def rating_coverage(lake_titles: DataFrame) -> DataFrame:
    """Per type and decade: titles, rated titles, rated share and vote total."""
    return (
        lake_titles.groupBy("title_type", "decade")
        .agg(
            F.count(F.lit(1)).alias("titles"),
            F.count(F.when(F.col("has_rating"), F.lit(1))).alias("rated"),
            F.coalesce(F.sum("num_votes"), F.lit(0)).cast("long").alias("total_votes"),
        )
        .select(
            "title_type", "decade", "titles", "rated",
            (F.col("rated") / F.col("titles")).alias("rated_share"), "total_votes",
        )
    )


def median_rating_by_genre(lake_titles: DataFrame) -> DataFrame:
    """Exact median rating of the rated titles of each genre.

    ``median`` keeps a value -> count map per group and merges maps across tasks,
    so memory is bounded by distinct ratings per genre, not by titles.
    """
    rated = lake_titles.where(F.col("has_rating") & ~F.isnan("average_rating"))
    return (
        _genre_members(rated, "average_rating")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.median(F.col("average_rating").cast("double")).alias("median_rating"),
        )
    )


def top_titles_per_genre(lake_titles: DataFrame, min_votes: int = 1000, n: int = 10) -> DataFrame:
    """The n best-rated titles of each genre among those with at least ``min_votes``."""
    eligible = lake_titles.where(
        F.col("has_rating") & ~F.isnan("average_rating") & (F.col("num_votes") >= min_votes)
    )
    members = _genre_members(eligible, "tconst", "primary_title", "average_rating", "num_votes")
    best = top_n_per_group(members, ["genre"], [F.desc("average_rating"), F.asc("tconst")], n)
    return best.select("genre", "tconst", "primary_title", "average_rating", "num_votes")


def weighted_rating_top(lake_titles: DataFrame, m: int = 1000, k: int = 250) -> DataFrame:
    """Top k movies by v/(v+m)*R + m/(v+m)*C, C the mean rating of all rated movies."""
    movies = lake_titles.where(
        (F.col("title_type") == "movie") & F.col("has_rating") & ~F.isnan("average_rating")
    )
    mean = movies.agg(F.avg("average_rating").alias("__c"))
    v = F.col("num_votes").cast("double")
    r = F.col("average_rating").cast("double")
    weighted = (v / (v + m)) * r + (F.lit(float(m)) / (v + m)) * F.col("__c")
    # ``mean`` is one row, so the broadcast is bounded.
    scored = (
        movies.where(F.col("num_votes") >= m)
        .crossJoin(F.broadcast(mean))
        .select("tconst", "primary_title", "num_votes", "average_rating", weighted.alias("weighted_rating"))
    )
    return top_k(scored, [F.desc("weighted_rating"), F.asc("tconst")], k)


def series_summary(lake_episodes: DataFrame) -> DataFrame:
    """One profile row per parent id: title, year, counts, top episode number, rating."""
    return lake_episodes.groupBy("parent_tconst").agg(
        F.first("series_title", ignorenulls=True).alias("series_title"),
        F.first("series_start_year", ignorenulls=True).alias("series_start_year"),
        F.count(F.lit(1)).alias("episode_count"),
        F.count("average_rating").alias("rated_episodes"),
        F.count_distinct("season_number").alias("season_count"),
        F.max("episode_number").alias("max_episode_number"),
        F.avg("average_rating").alias("mean_rating"),
        F.sum("num_votes").cast("long").alias("total_votes"),
    )


def episode_numbering_gaps(lake_episodes: DataFrame) -> DataFrame:
    """Per series season: episode numbers missing below the highest, and reused ones."""
    numbered = lake_episodes.where(
        F.col("season_number").isNotNull() & (F.col("episode_number") >= 1)
    )
    # Count per number first: a partial aggregation on the finest key, so a long
    # season is reduced before it reaches one task.
    per_number = numbered.groupBy("parent_tconst", "season_number", "episode_number").agg(
        F.count(F.lit(1)).alias("uses")
    )
    return (
        per_number.groupBy("parent_tconst", "season_number")
        .agg(
            F.sum("uses").cast("long").alias("episodes"),
            F.max("episode_number").alias("max_episode"),
            F.count(F.lit(1)).alias("distinct_numbers"),
        )
        .select(
            "parent_tconst", "season_number", "episodes", "max_episode", "distinct_numbers",
            (F.col("max_episode") - F.col("distinct_numbers")).cast("long").alias("missing"),
            (F.col("episodes") - F.col("distinct_numbers")).cast("long").alias("reused"),
        )
    )


def titles_per_year_type(lake_titles: DataFrame) -> DataFrame:
    """Titles, adult titles and rated titles per start year and type."""
    return lake_titles.groupBy("title_type", "start_year").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count(F.when(F.col("is_adult"), F.lit(1))).alias("adult_titles"),
        F.count(F.when(F.col("has_rating"), F.lit(1))).alias("rated_titles"),
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB) over the raw dumps; the rounding is round_even(x*100)/100.

def _r2(x: str) -> str:
    return f"round_even(({x}) * 100.0, 0) / 100.0"


RATING_BY_TYPE_DECADE_SQL = with_ctes(TITLES_CTES, """
SELECT title_type, decade, avg(CAST(average_rating AS DOUBLE)) AS avg_rating, count(*) AS title_count
FROM build_titles WHERE has_rating GROUP BY title_type, decade
ORDER BY title_type NULLS LAST, decade NULLS LAST""")

RATING_BY_TYPE_DECADE_SERVING_SQL = with_ctes(SERVING_TITLES_CTES, """
SELECT title_type, decade, avg(CAST(average_rating AS DOUBLE)) AS avg_rating, count(*) AS title_count
FROM conform_titles WHERE has_rating = 1 GROUP BY title_type, decade ORDER BY title_type, decade""")

RATING_TREND_SQL = with_ctes(SERVING_TITLES_CTES, f"""
SELECT title_type, decade, {_r2('avg(CAST(average_rating AS DOUBLE))')} AS avg_rating, count(*) AS title_count
FROM conform_titles WHERE has_rating = 1 AND decade <> 0
GROUP BY title_type, decade ORDER BY title_type, decade""")

GENRE_DECADE_STATS_SQL = with_ctes(SERVING_TITLES_CTES, """
SELECT genre, decade, count(*) AS title_count, CAST(avg(CAST(average_rating AS DOUBLE)) AS FLOAT) AS avg_rating,
       CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes
FROM (SELECT unnest(genres) AS genre, decade, average_rating, num_votes FROM conform_titles WHERE has_rating = 1)
GROUP BY genre, decade""")

RUNTIME_BUCKETS_SQL = with_ctes(SERVING_TITLES_CTES, f"""
SELECT runtime_bucket, {_r2('avg(CAST(average_rating AS DOUBLE))')} AS avg_rating, count(*) AS title_count
FROM (SELECT average_rating, CASE WHEN runtime_minutes < 60 THEN '<60m' WHEN runtime_minutes < 90 THEN '60-90m'
             WHEN runtime_minutes < 120 THEN '90-120m' WHEN runtime_minutes < 180 THEN '120-180m' ELSE '180m+' END
             AS runtime_bucket
      FROM conform_titles WHERE title_type = 'movie' AND has_rating = 1 AND runtime_minutes IS NOT NULL)
GROUP BY runtime_bucket ORDER BY avg_rating DESC""")

RUNTIME_BUCKETS_BY_DECADE_SQL = with_ctes(SERVING_TITLES_CTES, f"""
SELECT decade, runtime_bucket, {_r2('avg(CAST(average_rating AS DOUBLE))')} AS avg_rating, count(*) AS title_count
FROM (SELECT decade, average_rating, CASE WHEN runtime_minutes < 60 THEN '<60m' WHEN runtime_minutes < 90 THEN '60-90m'
             WHEN runtime_minutes < 120 THEN '90-120m' WHEN runtime_minutes < 180 THEN '120-180m' ELSE '180m+' END
             AS runtime_bucket
      FROM conform_titles WHERE title_type = 'movie' AND has_rating = 1 AND runtime_minutes IS NOT NULL)
GROUP BY decade, runtime_bucket ORDER BY decade, runtime_bucket""")

SEASON_TREND_SQL = with_ctes(SERVING_EPISODES_CTES, f"""
SELECT season_number, {_r2('avg(CAST(average_rating AS DOUBLE))')} AS avg_rating, count(*) AS episode_count
FROM conform_episodes WHERE parent_tconst = 'tt0000004' GROUP BY season_number ORDER BY season_number""")

SEASON_TREND_ALL_SERIES_SQL = with_ctes(SERVING_EPISODES_CTES, f"""
SELECT parent_tconst, season_number, {_r2('avg(CAST(average_rating AS DOUBLE))')} AS avg_rating,
       count(*) AS episode_count
FROM conform_episodes GROUP BY parent_tconst, season_number""")

GENRE_RATING_SUMMARY_SQL = with_ctes(TITLES_CTES, """
SELECT genre, count(*) AS title_count, avg(CAST(average_rating AS DOUBLE)) AS mean_rating,
       CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes,
       count(*) / (SELECT count(*) FROM build_titles WHERE has_rating) AS share_of_rated
FROM (SELECT unnest(list_distinct(genres)) AS genre, average_rating, num_votes FROM build_titles WHERE has_rating)
GROUP BY genre""")

GENRE_PAIR_COUNTS_SQL = with_ctes(
    TITLES_CTES
    + ["sets AS (SELECT tconst, has_rating, unnest(list_distinct(genres)) AS genre FROM build_titles)"],
    """
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS title_count,
       count(*) FILTER (WHERE a.has_rating) AS rated_count
FROM sets a JOIN sets b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY a.genre, b.genre""",
)

RATING_COVERAGE_SQL = with_ctes(TITLES_CTES, """
SELECT title_type, decade, count(*) AS titles, count(*) FILTER (WHERE has_rating) AS rated,
       CAST(count(*) FILTER (WHERE has_rating) AS DOUBLE) / count(*) AS rated_share,
       CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes
FROM build_titles GROUP BY title_type, decade""")

MEDIAN_RATING_BY_GENRE_SQL = with_ctes(TITLES_CTES, """
SELECT genre, count(*) AS n, quantile_cont(CAST(average_rating AS DOUBLE), 0.5) AS median_rating
FROM (SELECT unnest(list_distinct(genres)) AS genre, average_rating FROM build_titles
      WHERE has_rating AND NOT isnan(average_rating))
GROUP BY genre""")

SERIES_SUMMARY_SQL = with_ctes(EPISODES_CTES, """
SELECT parent_tconst, any_value(series_title) AS series_title, any_value(series_start_year) AS series_start_year,
       count(*) AS episode_count, count(average_rating) AS rated_episodes,
       count(DISTINCT season_number) AS season_count, max(episode_number) AS max_episode_number,
       avg(CAST(average_rating AS DOUBLE)) AS mean_rating, CAST(sum(num_votes) AS BIGINT) AS total_votes
FROM build_episodes GROUP BY parent_tconst""")

EPISODE_NUMBERING_GAPS_SQL = with_ctes(EPISODES_CTES, """
SELECT parent_tconst, season_number, count(*) AS episodes, max(episode_number) AS max_episode,
       count(DISTINCT episode_number) AS distinct_numbers,
       CAST(max(episode_number) - count(DISTINCT episode_number) AS BIGINT) AS missing,
       CAST(count(*) - count(DISTINCT episode_number) AS BIGINT) AS reused
FROM build_episodes WHERE season_number IS NOT NULL AND episode_number >= 1
GROUP BY parent_tconst, season_number""")

TITLES_PER_YEAR_TYPE_SQL = with_ctes(TITLES_CTES, """
SELECT title_type, start_year, count(*) AS titles, count(*) FILTER (WHERE is_adult) AS adult_titles,
       count(*) FILTER (WHERE has_rating) AS rated_titles
FROM build_titles GROUP BY title_type, start_year""")


# Ranked reports, with the same tie-breaks as the Spark plans (ties at a cut are
# otherwise open).

TOP_MOVIES_PER_DECADE_SQL = with_ctes(SERVING_TITLES_CTES, """
SELECT decade, primary_title, average_rating, num_votes FROM (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY average_rating DESC NULLS LAST, tconst) AS rnk
  FROM conform_titles WHERE title_type = 'movie' AND num_votes >= 1000)
WHERE rnk <= 10 ORDER BY decade DESC, average_rating DESC NULLS LAST, tconst""")

GENRE_POPULARITY_SQL = with_ctes(SERVING_TITLES_CTES + ["""stats AS (
  SELECT genre, decade, count(*) AS title_count, CAST(avg(CAST(average_rating AS DOUBLE)) AS FLOAT) AS avg_rating
  FROM (SELECT unnest(genres) AS genre, decade, average_rating FROM conform_titles WHERE has_rating = 1)
  GROUP BY genre, decade)"""], f"""
SELECT genre, CAST(sum(title_count) AS BIGINT) AS titles, {_r2('avg(CAST(avg_rating AS DOUBLE))')} AS avg_rating
FROM stats GROUP BY genre ORDER BY titles DESC, genre LIMIT 20""")

BEST_SERIES_SQL = with_ctes(SERVING_EPISODES_CTES, f"""
SELECT series_title, count(*) AS episode_count, {_r2('avg(CAST(average_rating AS DOUBLE))')} AS avg_episode_rating,
       CAST(sum(num_votes) AS BIGINT) AS total_votes
FROM conform_episodes WHERE average_rating IS NOT NULL GROUP BY series_title HAVING count(*) >= 10
ORDER BY avg_episode_rating DESC NULLS LAST, series_title NULLS LAST LIMIT 20""")

BEST_SERIES_BY_ID_SQL = with_ctes(SERVING_EPISODES_CTES, f"""
SELECT parent_tconst, any_value(series_title) AS series_title, count(*) AS episode_count,
       {_r2('avg(CAST(average_rating AS DOUBLE))')} AS avg_episode_rating, CAST(sum(num_votes) AS BIGINT) AS total_votes
FROM conform_episodes WHERE average_rating IS NOT NULL GROUP BY parent_tconst HAVING count(*) >= 10
ORDER BY avg_episode_rating DESC NULLS LAST, parent_tconst NULLS LAST LIMIT 20""")

TOP_TITLES_PER_GENRE_SQL = with_ctes(TITLES_CTES, """
SELECT genre, tconst, primary_title, average_rating, num_votes FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY average_rating DESC, tconst) AS rnk
  FROM (SELECT unnest(list_distinct(genres)) AS genre, tconst, primary_title, average_rating, num_votes
        FROM build_titles WHERE has_rating AND NOT isnan(average_rating) AND num_votes >= 1000))
WHERE rnk <= 10""")

WEIGHTED_RATING_TOP_SQL = with_ctes(TITLES_CTES + ["""movies AS (
  SELECT * FROM build_titles WHERE title_type = 'movie' AND has_rating AND NOT isnan(average_rating))"""], """
SELECT tconst, primary_title, num_votes, average_rating,
       (CAST(num_votes AS DOUBLE) / (CAST(num_votes AS DOUBLE) + 1000)) * CAST(average_rating AS DOUBLE)
       + (1000.0 / (CAST(num_votes AS DOUBLE) + 1000)) * (SELECT avg(CAST(average_rating AS DOUBLE)) FROM movies)
       AS weighted_rating
FROM movies WHERE num_votes >= 1000 ORDER BY weighted_rating DESC, tconst LIMIT 250""")


# ---------------------------------------------------------------------------
# Further catalogue reports.

def genre_trend_by_decade(serving_titles: DataFrame) -> DataFrame:
    """Per genre and known decade: rated titles and their rounded, title-weighted mean.

    Each title counts once per distinct genre of its list; unknown decades (0) are
    left out.  This is the time-series view behind ``genre_popularity``, without the
    mean of per-decade means.
    """
    rated = serving_titles.where((F.col("has_rating") == 1) & (F.col("decade") != 0))
    return (
        _genre_members(rated, "decade", "average_rating")
        .groupBy("genre", "decade")
        .agg(F.count(F.lit(1)).alias("title_count"), F.avg("average_rating").alias("mean"))
        .select("genre", "decade", "title_count", round_half_even("mean").alias("avg_rating"))
        .orderBy("genre", "decade")
    )


def episode_rating_spread(serving_episodes: DataFrame) -> DataFrame:
    """Per series id with two or more rated episodes: how far its episode ratings spread.

    rated_episodes, the lowest and highest rating, their difference, and the
    unrounded mean; NaN ratings are left out.
    """
    rated = serving_episodes.where(F.col("average_rating").isNotNull() & ~F.isnan("average_rating"))
    return (
        rated.groupBy("parent_tconst")
        .agg(
            F.first("series_title", ignorenulls=True).alias("series_title"),
            F.count(F.lit(1)).alias("rated_episodes"),
            F.min("average_rating").alias("min_rating"),
            F.max("average_rating").alias("max_rating"),
            F.avg("average_rating").alias("mean_rating"),
        )
        .where(F.col("rated_episodes") >= 2)
        .select(
            "parent_tconst", "series_title", "rated_episodes", "min_rating", "max_rating",
            (F.col("max_rating").cast("double") - F.col("min_rating").cast("double")).alias("rating_range"),
            "mean_rating",
        )
    )


GENRE_TREND_BY_DECADE_SQL = with_ctes(SERVING_TITLES_CTES, f"""
SELECT genre, decade, count(*) AS title_count, {_r2('avg(CAST(average_rating AS DOUBLE))')} AS avg_rating
FROM (SELECT unnest(list_distinct(genres)) AS genre, decade, average_rating FROM conform_titles
      WHERE has_rating = 1 AND decade <> 0)
GROUP BY genre, decade ORDER BY genre, decade""")

EPISODE_RATING_SPREAD_SQL = with_ctes(SERVING_EPISODES_CTES, """
SELECT parent_tconst, any_value(series_title) AS series_title, count(*) AS rated_episodes,
       min(average_rating) AS min_rating, max(average_rating) AS max_rating,
       CAST(max(average_rating) AS DOUBLE) - CAST(min(average_rating) AS DOUBLE) AS rating_range,
       avg(CAST(average_rating AS DOUBLE)) AS mean_rating
FROM conform_episodes WHERE average_rating IS NOT NULL AND NOT isnan(average_rating)
GROUP BY parent_tconst HAVING count(*) >= 2""")


def title_rating_percentile(lake_titles: DataFrame) -> DataFrame:
    """Each rated title's percentile rank of rating within its type and decade.

    percentile = (titles of the group rated strictly lower) / (group size - 1), 0 for
    a group of one; ties share a rank.  Counts per distinct rating are a partial
    aggregation and the running counts run over distinct ratings only, so a group
    holding most titles is never ranked row by row in one task.
    """
    rated = lake_titles.where(F.col("has_rating") & ~F.isnan("average_rating"))
    keys = ["title_type", "decade"]
    per_value = rated.groupBy(*keys, "average_rating").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*keys).orderBy("average_rating")
    ranks = per_value.select(
        *[F.col(k).alias(f"__{k}") for k in keys],
        F.col("average_rating").alias("__rating"),
        (F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("__below"),
        F.sum("__n").over(Window.partitionBy(*keys)).alias("__size"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys] + [F.col("average_rating") == F.col("__rating")]
    joined = rated.join(ranks, cond, "inner")
    pct = F.when(F.col("__size") > 1, F.coalesce("__below", F.lit(0)) / (F.col("__size") - 1)).otherwise(
        F.lit(0.0)
    )
    return joined.select("tconst", "title_type", "decade", "average_rating", pct.cast("double").alias("percentile"))


def series_completion(lake_episodes: DataFrame) -> DataFrame:
    """Per series: numbered seasons, seasons with no missing or reused episode number,
    and the complete share, from ``episode_numbering_gaps``."""
    gaps = episode_numbering_gaps(lake_episodes)
    complete = (F.col("missing") == 0) & (F.col("reused") == 0)
    return (
        gaps.groupBy("parent_tconst")
        .agg(F.count(F.lit(1)).alias("seasons"), F.count(F.when(complete, F.lit(1))).alias("complete_seasons"))
        .select("parent_tconst", "seasons", "complete_seasons",
                (F.col("complete_seasons") / F.col("seasons")).alias("complete_share"))
    )


TITLE_RATING_PERCENTILE_SQL = with_ctes(TITLES_CTES, """
SELECT tconst, title_type, decade, average_rating,
       CASE WHEN count(*) OVER g > 1
            THEN CAST((rank() OVER (PARTITION BY title_type, decade ORDER BY average_rating) - 1) AS DOUBLE)
                 / (count(*) OVER g - 1)
            ELSE 0.0 END AS percentile
FROM build_titles WHERE has_rating AND NOT isnan(average_rating)
WINDOW g AS (PARTITION BY title_type, decade)""")

SERIES_COMPLETION_SQL = with_ctes(EPISODES_CTES + ["""gaps AS (
  SELECT parent_tconst, season_number, count(*) - count(DISTINCT episode_number) AS reused,
         max(episode_number) - count(DISTINCT episode_number) AS missing
  FROM build_episodes WHERE season_number IS NOT NULL AND episode_number >= 1
  GROUP BY parent_tconst, season_number)"""], """
SELECT parent_tconst, count(*) AS seasons, count(*) FILTER (WHERE missing = 0 AND reused = 0) AS complete_seasons,
       CAST(count(*) FILTER (WHERE missing = 0 AND reused = 0) AS DOUBLE) / count(*) AS complete_share
FROM gaps GROUP BY parent_tconst""")


def genre_cooccurrence_lift(lake_titles: DataFrame) -> DataFrame:
    """Per co-occurring genre pair: how much more often the two share a title than
    their separate frequencies predict.

    lift = titles(a and b) * titles / (titles(a) * titles(b)), over all titles, with
    genre sets as in ``genre_pair_counts``; 1 means independent, above 1 related.
    """
    pairs = genre_pair_counts(lake_titles).select("genre_a", "genre_b", "title_count")
    singles = _genre_members(lake_titles).groupBy("genre").agg(F.count(F.lit(1)).alias("__n"))
    total = lake_titles.agg(F.count(F.lit(1)).alias("__total"))
    a = singles.select(F.col("genre").alias("genre_a"), F.col("__n").alias("__na"))
    b = singles.select(F.col("genre").alias("genre_b"), F.col("__n").alias("__nb"))
    # ``total`` is one row.
    joined = pairs.join(a, "genre_a").join(b, "genre_b").crossJoin(F.broadcast(total))
    lift = (F.col("title_count") * F.col("__total")).cast("double") / (
        F.col("__na").cast("double") * F.col("__nb").cast("double")
    )
    return joined.select(
        "genre_a", "genre_b", "title_count",
        F.col("__na").alias("titles_a"), F.col("__nb").alias("titles_b"), lift.alias("lift"),
    )


GENRE_COOCCURRENCE_LIFT_SQL = with_ctes(
    TITLES_CTES
    + ["sets AS (SELECT tconst, unnest(list_distinct(genres)) AS genre FROM build_titles)",
       "singles AS (SELECT genre, count(*) AS n FROM sets GROUP BY genre)",
       """pairs AS (SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS title_count
                   FROM sets a JOIN sets b ON a.tconst = b.tconst AND a.genre < b.genre GROUP BY 1, 2)"""],
    """
SELECT p.genre_a, p.genre_b, p.title_count, sa.n AS titles_a, sb.n AS titles_b,
       CAST(p.title_count * (SELECT count(*) FROM build_titles) AS DOUBLE) / (CAST(sa.n AS DOUBLE) * CAST(sb.n AS DOUBLE))
         AS lift
FROM pairs p JOIN singles sa ON sa.genre = p.genre_a JOIN singles sb ON sb.genre = p.genre_b""",
)

FIND_TITLES_BY_GENRE_SQL = with_ctes(SERVING_TITLES_CTES, """
SELECT tconst, title_type, primary_title, start_year, genres, average_rating, num_votes
FROM conform_titles WHERE list_contains(genres, 'Film-Noir')""")


def rating_cube(lake_titles: DataFrame) -> DataFrame:
    """Rated titles, mean rating and votes for every combination of type, decade and genre, and all subtotals.

    A column that is summed over is NULL and its ``all_`` flag true; an unknown type or decade
    is a value of its own.  A title counts once in every row, however many genres it has.
    """
    rated = lake_titles.where("has_rating")
    sums = [F.count("*").alias("n"), F.sum(F.col("average_rating").cast("double")).alias("ratings"), F.coalesce(F.sum("num_votes"), F.lit(0)).alias("votes")]
    # subtotals are made from few sums, not from titles
    by_genre = rated.withColumn("genre", F.explode(F.array_distinct("genres"))).groupBy("title_type", "decade", "genre").agg(*sums)
    whole = rated.groupBy("title_type", "decade").agg(*sums)

    def subtotals(cells: DataFrame, fixed: list[str]) -> DataFrame:
        sets = [[F.col(c) for c in [*some, *fixed]] for some in (["title_type", "decade"], ["title_type"], ["decade"], [])]
        flags = [(F.grouping(c) == 1).alias(f"all_{c.removeprefix('title_')}s") for c in ("title_type", "decade")]
        return cells.groupingSets(sets, "title_type", "decade", *fixed).agg(
            *flags, F.sum("n").alias("title_count"), (F.sum("ratings") / F.sum("n")).alias("avg_rating"), F.sum("votes").cast("long").alias("total_votes"))

    rows = subtotals(by_genre, ["genre"]).withColumn("all_genres", F.lit(False))
    rows = rows.unionByName(subtotals(whole, []).withColumns({"genre": F.lit(None).cast("string"), "all_genres": F.lit(True)}))
    return rows.select("title_type", "decade", "genre", "all_types", "all_decades", "all_genres", "title_count", "avg_rating", "total_votes")


_CUBE_SUMS = """count(*) AS title_count, avg(CAST(average_rating AS DOUBLE)) AS avg_rating, CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes"""
RATING_CUBE_SQL = with_ctes([*TITLES_CTES, """by_genre AS (
  SELECT title_type, decade, average_rating, num_votes, unnest(list_distinct(genres)) AS genre FROM build_titles WHERE has_rating)"""], f"""
SELECT title_type, decade, genre, grouping(title_type) = 1 AS all_types, grouping(decade) = 1 AS all_decades, FALSE AS all_genres, {_CUBE_SUMS}
FROM by_genre GROUP BY GROUPING SETS ((title_type, decade, genre), (title_type, genre), (decade, genre), (genre))
UNION ALL
SELECT title_type, decade, NULL, grouping(title_type) = 1, grouping(decade) = 1, TRUE, {_CUBE_SUMS}
FROM build_titles WHERE has_rating GROUP BY GROUPING SETS ((title_type, decade), (title_type), (decade), ()) HAVING count(*) > 0""")
