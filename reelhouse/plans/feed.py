"""Rating feed: later rating snapshots, landed in arrival order with late rows.

Snapshots are ordered by when they were taken (``dumped_at``), never by arrival,
so a late snapshot cannot replace a newer one.  Exact re-delivered repeats count
once.  Per-title picks (newest, first, last) are partial aggregations of a struct,
and the history and late-row reports find each snapshot's neighbours with the
segmented operators of ``operators.sequence``: all stay balanced for titles with
very many snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.parsing import lenient_float, lenient_int
from reelhouse.operators.dedup import latest_per_key
from reelhouse.operators.ranking import top_k
from reelhouse.operators.sequence import later_minimum, with_neighbour
from reelhouse.plans.tables import TITLES_CTES, sql_float, sql_int, with_ctes

DAY_MICROS = 24 * 3600 * 1_000_000


def _micros(c: str) -> Column:
    """Microseconds since the epoch of a timestamp without time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})")


def parse_snapshot(feed: DataFrame) -> DataFrame:
    """Feed rows with rating and votes parsed by the lenient rating rules."""
    return feed.select(
        "tconst",
        lenient_float("averageRating").alias("average_rating"),
        lenient_int("numVotes").alias("num_votes"),
        "dumped_at",
        "loaded_at",
        "source_file",
    )


def latest_feed_ratings(feed: DataFrame) -> DataFrame:
    """The newest snapshot of every title: latest ``dumped_at``, then latest ``loaded_at``.

    A junk rating or vote text still wins and gives NULL.
    """
    newest = latest_per_key(
        feed,
        ["tconst"],
        ["dumped_at", "loaded_at"],
        ["averageRating", "numVotes", "dumped_at", "loaded_at"],
    )
    return newest.select(
        "tconst",
        lenient_float("averageRating").alias("average_rating"),
        lenient_int("numVotes").alias("num_votes"),
        "dumped_at",
        "loaded_at",
    )


def merge_latest_ratings(lake_titles: DataFrame, latest: DataFrame) -> DataFrame:
    """Titles with rating, votes and rated flag replaced by the newest feed values.

    Titles the feed does not mention keep their values; feed ids with no title add
    nothing.  Merging the same feed again changes nothing.
    """
    feed = latest.select(
        "tconst",
        F.col("average_rating").alias("__rating"),
        F.col("num_votes").alias("__votes"),
        F.lit(True).alias("__hit"),
    )
    hit = F.col("__hit").isNotNull()
    rating = F.when(hit, F.col("__rating")).otherwise(F.col("average_rating"))
    votes = F.when(hit, F.col("__votes")).otherwise(F.col("num_votes"))
    return lake_titles.join(feed, "tconst", "left").select(
        *[c for c in schemas.CLEAN_TITLES.names],
        rating.alias("average_rating"),
        votes.alias("num_votes"),
        rating.isNotNull().alias("has_rating"),
    )


def current_ratings(ratings: DataFrame, latest: DataFrame) -> DataFrame:
    """The newest feed rating of every title that has one, else its clean rating."""
    return latest.select("tconst", "average_rating", "num_votes").unionByName(ratings.join(latest.select("tconst"), "tconst", "left_anti"))


def rerated_titles(lake_titles: DataFrame, latest: DataFrame) -> DataFrame:
    """The titles that ``merge_latest_ratings`` changes: id and partition.

    Reads only those columns and the ones that a merge sets.
    """
    new = latest.select("tconst", F.col("average_rating").alias("__rating"), F.col("num_votes").alias("__votes"))
    same = (F.col("average_rating").eqNullSafe(F.col("__rating")) & F.col("num_votes").eqNullSafe(F.col("__votes"))
            & F.col("has_rating").eqNullSafe(F.col("__rating").isNotNull()))
    return lake_titles.join(new, "tconst").where(~same).select("tconst", *schemas.TITLES_PARTITIONS)


def rating_history(feed: DataFrame) -> DataFrame:
    """Validity intervals of every title's successive distinct (rating, votes) versions.

    Each snapshot is compared with the previous one of its title, and each version
    start with the next start; both neighbours come from ``with_neighbour``, which
    stays balanced when one title holds most of the feed.
    """
    order = ["dumped_at", "loaded_at", "average_rating", "num_votes"]
    snaps = (
        parse_snapshot(feed.distinct())
        .where(F.col("average_rating").isNotNull())
        .select("tconst", "average_rating", "num_votes", "dumped_at", "loaded_at")
    )
    linked = with_neighbour(snaps, "tconst", order, ["average_rating", "num_votes"], previous=True, prefix="prev_")
    same = F.col("average_rating").eqNullSafe(F.col("prev_average_rating")) & F.col("num_votes").eqNullSafe(
        F.col("prev_num_votes")
    )
    starts = linked.where(~F.col("prev_exists") | ~same).select(*snaps.columns)
    versions = with_neighbour(starts, "tconst", order, ["dumped_at"], previous=False, prefix="next_")
    return versions.select(
        "tconst",
        "average_rating",
        "num_votes",
        F.col("dumped_at").alias("valid_from"),
        F.col("next_dumped_at").alias("valid_to"),
        F.col("next_dumped_at").isNull().alias("is_current"),
    )


def feed_rating_drift(feed: DataFrame) -> DataFrame:
    """Per title with two or more rating versions: the largest single-step jump.

    Versions are those of ``rating_history``; NaN ratings are left out of the steps.
    Output: versions, the largest absolute rating change between successive
    versions, and the dump time of the version where it happened.
    """
    versions = rating_history(feed).where(~F.isnan("average_rating"))
    order = ["valid_from", "average_rating", "num_votes"]
    linked = with_neighbour(versions, "tconst", order, ["average_rating"], previous=True, prefix="prev_")
    steps = linked.where(F.col("prev_exists")).select(
        "tconst",
        "valid_from",
        F.abs(F.col("average_rating").cast("double") - F.col("prev_average_rating").cast("double")).alias("jump"),
    )
    per_title = steps.groupBy("tconst").agg(
        F.count(F.lit(1)).alias("steps"), F.max(F.struct("jump", "valid_from")).alias("top")
    )
    return per_title.select(
        "tconst",
        (F.col("steps") + 1).alias("versions"),
        F.col("top.jump").alias("max_jump"),
        F.col("top.valid_from").alias("max_jump_at"),
    )


def rating_movers(feed: DataFrame) -> DataFrame:
    """Change in rating and votes between each title's first and last snapshot."""
    snaps = (
        parse_snapshot(feed)
        .where(F.col("average_rating").isNotNull() & ~F.isnan("average_rating"))
        .select(
            "tconst",
            F.struct("dumped_at", "loaded_at", "average_rating", "num_votes").alias("s"),
        )
    )
    per_title = snaps.groupBy("tconst").agg(F.min("s").alias("first"), F.max("s").alias("last"))
    return per_title.where(F.col("first.dumped_at") < F.col("last.dumped_at")).select(
        "tconst",
        F.col("first.dumped_at").alias("first_dumped_at"),
        F.col("last.dumped_at").alias("last_dumped_at"),
        F.col("first.average_rating").alias("first_rating"),
        F.col("last.average_rating").alias("last_rating"),
        (F.col("last.average_rating").cast("double") - F.col("first.average_rating").cast("double")).alias(
            "rating_change"
        ),
        (F.col("last.num_votes").cast("long") - F.col("first.num_votes").cast("long")).alias("votes_gained"),
    )


def late_feed_rows(feed: DataFrame, max_delay_micros: int = DAY_MICROS) -> DataFrame:
    """Rows that landed late, or after a newer snapshot of the same title had landed.

    A row is superseded when some row of its title has a later ``dumped_at`` and an
    earlier ``loaded_at``: the smallest ``loaded_at`` among strictly later dumps of
    the title, from ``later_minimum`` (balanced even for a title holding most rows).
    """
    delay = _micros("loaded_at") - _micros("dumped_at")
    marked = later_minimum(feed, "tconst", _micros("dumped_at"), "loaded_at", "__later_loaded").select(
        "tconst",
        "dumped_at",
        "loaded_at",
        F.floor(delay / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
        (delay > max_delay_micros).alias("late"),
        F.coalesce(F.col("__later_loaded") < F.col("loaded_at"), F.lit(False)).alias("superseded"),
    )
    return marked.where(F.col("late") | F.col("superseded"))


def votes_velocity_leaders(feed: DataFrame, days: int = 28, k: int = 20) -> DataFrame:
    """The ``k`` titles that gain the most votes a day over the feed's last ``days`` days.

    A title's gain lies between its first and last snapshot with 0 or more votes in that
    window, which must be a day apart at least.
    """
    latest = feed.agg(F.max("dumped_at")).scalar()
    votes = lenient_int("numVotes")
    snaps = feed.where(F.col("dumped_at") >= latest - F.expr(f"INTERVAL {days} DAYS")).select("tconst", "dumped_at", "loaded_at", votes.alias("votes"))
    ends = snaps.where("votes >= 0").groupBy("tconst").agg(
        F.min(F.struct("dumped_at", (-_micros("loaded_at")).alias("landed"), (-F.col("votes")).alias("votes"))).alias("first"),
        F.max(F.struct("dumped_at", "loaded_at", "votes")).alias("last"),
    )
    micros = F.expr("timestampdiff(MICROSECOND, first.dumped_at, last.dumped_at)")
    gained = F.col("last.votes").cast("long") + F.col("first.votes")
    rates = ends.where(micros >= DAY_MICROS).select(
        "tconst",
        F.col("first.dumped_at").alias("first_dumped_at"),
        F.col("last.dumped_at").alias("last_dumped_at"),
        (-F.col("first.votes")).alias("first_votes"),
        F.col("last.votes").alias("last_votes"),
        gained.alias("votes_gained"),
        (gained / (micros / DAY_MICROS)).alias("votes_per_day"),
    )
    return top_k(rates, [F.desc("votes_per_day"), F.asc("tconst")], k)


def month_end_ratings(feed: DataFrame) -> DataFrame:
    """Every title's rating and votes at the end of each month, from its first rated one on.

    A month without a snapshot carries the last one forward.  Snapshots are first reduced
    to one a title and month, so no title has more rows to order than there are months.
    """
    month = lambda c: F.trunc(F.to_date(c), "month")
    final = feed.agg(F.max(month("dumped_at"))).scalar()
    snaps = feed.select("tconst", "dumped_at", "loaded_at", lenient_float("averageRating").alias("rating"), lenient_int("numVotes").alias("votes"))
    newest = (
        snaps.where(F.col("rating").isNotNull() & ~F.isnan("rating"))
        .groupBy("tconst", month("dumped_at").alias("since"))
        .agg(F.max(F.struct("dumped_at", "loaded_at", "rating", "votes")).alias("s"))
    )
    following = F.lead("since").over(Window.partitionBy("tconst").orderBy("since"))
    spans = newest.withColumn("until", F.coalesce(F.add_months(following, -1), final))
    months = F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")
    return spans.select("tconst", months, F.col("s.rating").alias("average_rating"), F.col("s.votes").alias("num_votes"), "since").select(
        "tconst", "month", "average_rating", "num_votes", (F.col("month") > F.col("since")).alias("carried")
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB).

LATEST_FEED_CTE = f"""latest_feed AS (
  SELECT tconst, {sql_float('averageRating')} AS average_rating, {sql_int('numVotes')} AS num_votes,
         dumped_at, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY dumped_at DESC, loaded_at DESC,
               averageRating DESC NULLS LAST, numVotes DESC NULLS LAST) AS rn FROM rating_feed) WHERE rn = 1
)"""

LATEST_FEED_RATINGS_SQL = with_ctes([LATEST_FEED_CTE], "SELECT * FROM latest_feed")

UPSERT_TITLES_RATINGS_SQL = with_ctes(TITLES_CTES + [LATEST_FEED_CTE], """
SELECT t.tconst, t.title_type, t.primary_title, t.original_title, t.is_adult, t.start_year, t.end_year,
       t.runtime_minutes, t.genres, t.decade,
       CASE WHEN f.tconst IS NULL THEN t.average_rating ELSE f.average_rating END AS average_rating,
       CASE WHEN f.tconst IS NULL THEN t.num_votes ELSE f.num_votes END AS num_votes,
       (CASE WHEN f.tconst IS NULL THEN t.average_rating ELSE f.average_rating END) IS NOT NULL AS has_rating
FROM build_titles t LEFT JOIN latest_feed f USING (tconst)""")

_SNAPS = f"""snaps AS (
  SELECT DISTINCT tconst, {sql_float('averageRating')} AS average_rating, {sql_int('numVotes')} AS num_votes,
         dumped_at, loaded_at, source_file
  FROM rating_feed
)"""

RATING_HISTORY_SQL = with_ctes([_SNAPS, """ordered AS (
  SELECT tconst, average_rating, num_votes, dumped_at,
         row_number() OVER w AS rn,
         lag(average_rating) OVER w AS pr, lag(num_votes) OVER w AS pv
  FROM snaps WHERE average_rating IS NOT NULL
  WINDOW w AS (PARTITION BY tconst ORDER BY dumped_at, loaded_at, average_rating NULLS FIRST, num_votes NULLS FIRST)
)"""], """
SELECT tconst, average_rating, num_votes, valid_from, valid_to, valid_to IS NULL AS is_current FROM (
  SELECT tconst, average_rating, num_votes, dumped_at AS valid_from,
         lead(dumped_at) OVER (PARTITION BY tconst ORDER BY dumped_at, rn) AS valid_to
  FROM ordered
  WHERE rn = 1 OR average_rating IS DISTINCT FROM pr OR num_votes IS DISTINCT FROM pv)""")

RATING_MOVERS_SQL = with_ctes([_SNAPS, """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY dumped_at, loaded_at, average_rating,
                                                          num_votes NULLS FIRST) AS up,
            row_number() OVER (PARTITION BY tconst ORDER BY dumped_at DESC, loaded_at DESC, average_rating DESC,
                                                          num_votes DESC NULLS LAST) AS down
  FROM snaps WHERE average_rating IS NOT NULL AND NOT isnan(average_rating)
)"""], """
SELECT f.tconst, f.dumped_at AS first_dumped_at, l.dumped_at AS last_dumped_at,
       f.average_rating AS first_rating, l.average_rating AS last_rating,
       CAST(l.average_rating AS DOUBLE) - CAST(f.average_rating AS DOUBLE) AS rating_change,
       CAST(l.num_votes AS BIGINT) - CAST(f.num_votes AS BIGINT) AS votes_gained
FROM ranked f JOIN ranked l ON f.tconst = l.tconst AND f.up = 1 AND l.down = 1
WHERE f.dumped_at < l.dumped_at""")

LATE_FEED_ROWS_SQL = """
SELECT tconst, dumped_at, loaded_at, delay_seconds, late, superseded FROM (
  SELECT a.tconst, a.dumped_at, a.loaded_at,
         CAST(floor(date_diff('microsecond', a.dumped_at, a.loaded_at) / 1000000.0) AS BIGINT) AS delay_seconds,
         date_diff('microsecond', a.dumped_at, a.loaded_at) > 86400000000 AS late,
         EXISTS (SELECT 1 FROM rating_feed b WHERE b.tconst = a.tconst AND b.dumped_at > a.dumped_at
                 AND b.loaded_at < a.loaded_at) AS superseded
  FROM rating_feed a)
WHERE late OR superseded"""

FEED_RATING_DRIFT_SQL = f"""WITH hist AS ({RATING_HISTORY_SQL}),
steps AS (
  SELECT tconst, valid_from,
         abs(CAST(average_rating AS DOUBLE) - CAST(lag(average_rating) OVER w AS DOUBLE)) AS jump,
         row_number() OVER w AS rn
  FROM hist WHERE NOT isnan(average_rating)
  WINDOW w AS (PARTITION BY tconst ORDER BY valid_from, average_rating, num_votes NULLS FIRST)
),
per_title AS (SELECT tconst, count(*) AS steps, max(jump) AS max_jump FROM steps WHERE rn > 1 GROUP BY tconst)
SELECT p.tconst, p.steps + 1 AS versions, p.max_jump,
       (SELECT max(s.valid_from) FROM steps s WHERE s.tconst = p.tconst AND s.rn > 1 AND s.jump = p.max_jump)
         AS max_jump_at
FROM per_title p"""

VOTES_VELOCITY_LEADERS_SQL = f"""
WITH snaps AS (
  SELECT tconst, dumped_at, loaded_at, {sql_int('"numVotes"')} AS votes FROM rating_feed
  WHERE dumped_at >= (SELECT max(dumped_at) FROM rating_feed) - INTERVAL 28 DAYS),
ends AS (
  SELECT tconst, first(struct_pack(d := dumped_at, v := votes) ORDER BY dumped_at, loaded_at DESC, votes DESC) AS a,
         first(struct_pack(d := dumped_at, v := votes) ORDER BY dumped_at DESC, loaded_at DESC, votes DESC) AS b
  FROM snaps WHERE votes >= 0 GROUP BY tconst)
SELECT tconst, a.d AS first_dumped_at, b.d AS last_dumped_at, a.v AS first_votes, b.v AS last_votes,
       CAST(b.v AS BIGINT) - a.v AS votes_gained,
       (CAST(b.v AS BIGINT) - a.v) / (date_diff('microsecond', a.d, b.d) / 86400000000.0::DOUBLE) AS votes_per_day
FROM ends WHERE b.d - a.d >= INTERVAL 24 HOURS ORDER BY votes_per_day DESC, tconst LIMIT 20"""

MONTH_END_RATINGS_SQL = f"""
WITH snaps AS (
  SELECT tconst, dumped_at, loaded_at, {sql_float('"averageRating"')} AS rating, {sql_int('"numVotes"')} AS votes
  FROM rating_feed),
good AS (SELECT * FROM snaps WHERE rating IS NOT NULL AND NOT isnan(rating)),
months AS (
  SELECT tconst, unnest(generate_series(date_trunc('month', min(dumped_at)),
    (SELECT date_trunc('month', max(dumped_at)) FROM rating_feed)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month
  FROM good GROUP BY tconst)
SELECT tconst, month, arg.rating AS average_rating, arg.votes AS num_votes, arg.at < month AS carried
FROM (SELECT m.tconst, m.month, first(struct_pack(rating := rating, votes := votes, "at" := dumped_at)
        ORDER BY dumped_at DESC, loaded_at DESC, rating DESC, votes DESC NULLS LAST) AS arg
      FROM months m JOIN good g ON g.tconst = m.tconst AND g.dumped_at < m.month + INTERVAL 1 MONTH GROUP BY ALL)"""


def weekly_top_chart(feed: DataFrame, k: int = 100, min_votes: int = 1000) -> DataFrame:
    """The ``k`` best-rated titles of every week, with last week's place and weeks on the chart.

    Weeks start on Monday.  A title stands as its newest snapshot before the week's end says,
    however old; titles with fewer than ``min_votes`` votes have no place.  Snapshots without a
    rating from 1 to 10 or without a number of votes don't count.
    """
    rating, votes, week = lenient_float("averageRating"), lenient_int("numVotes"), F.date_trunc("week", "dumped_at").cast("date")
    rows = feed.select("tconst", "dumped_at", "loaded_at", rating.alias("rating"), votes.alias("votes"), week.alias("week"))
    rows = rows.where("rating between 1 and 10 and votes is not null")
    newest = rows.groupBy("tconst", "week").agg(F.max(F.struct("dumped_at", "loaded_at", "rating", "votes")).alias("last"))
    newest = newest.select("tconst", "week", F.col("last.rating").alias("average_rating"), F.col("last.votes").alias("num_votes"))
    # a standing holds until the week of the title's next snapshot, or to the end
    until = F.lead("week").over(Window.partitionBy("tconst").orderBy("week"))
    last_week = F.lit(rows.agg(F.max("week")).first()[0]).cast("date")
    held = newest.withColumn("until", until).where(F.col("num_votes") >= min_votes)
    weeks = F.sequence("week", F.coalesce(F.date_sub("until", 7), last_week), F.expr("interval 7 days"))
    standing = held.select("tconst", "average_rating", "num_votes", F.explode(weeks).alias("week"))
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("average_rating"), F.desc("num_votes"), "tconst"))
    chart = standing.withColumn("place", place).where(F.col("place") <= k)
    own = Window.partitionBy("tconst").orderBy("week")
    before = F.when(F.lag("week").over(own) == F.date_sub("week", 7), F.lag("place").over(own))
    return chart.select("week", "place", "tconst", "average_rating", "num_votes", before.alias("last_place"), F.row_number().over(own).alias("weeks_on_chart"))


WEEKLY_TOP_CHART_SQL = f"""
WITH rows_in AS (SELECT * FROM (
  SELECT tconst, dumped_at, loaded_at, {sql_float('averageRating')} AS average_rating, {sql_int('numVotes')} AS num_votes,
         CAST(date_trunc('week', dumped_at) AS DATE) AS week FROM rating_feed) WHERE average_rating BETWEEN 1 AND 10 AND num_votes IS NOT NULL),
weeks AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM rows_in),
standing AS (
  SELECT w.week, r.tconst, r.average_rating, r.num_votes FROM weeks w JOIN rows_in r ON r.week <= w.week
  QUALIFY row_number() OVER (PARTITION BY w.week, r.tconst ORDER BY dumped_at DESC, loaded_at DESC, average_rating DESC, num_votes DESC) = 1),
chart AS (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY average_rating DESC, num_votes DESC, tconst) AS place
  FROM standing WHERE num_votes >= 1000 QUALIFY place <= 100)
SELECT c.week, CAST(c.place AS INTEGER) AS place, c.tconst, c.average_rating, c.num_votes, CAST(p.place AS INTEGER) AS last_place,
       CAST(row_number() OVER (PARTITION BY c.tconst ORDER BY c.week) AS INTEGER) AS weeks_on_chart
FROM chart c LEFT JOIN chart p ON p.tconst = c.tconst AND p.week = c.week - 7"""
