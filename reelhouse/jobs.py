"""Runnable jobs over landed raw dumps.

Every function here takes ``(spark, raw_dir)``: ``raw_dir`` is the folder holding
the landed dumps as Parquet tables named ``title_basics``, ``title_ratings``,
``title_episode``, ``rating_feed`` and ``basics_revisions``.  Each job builds its
inputs from the raw dumps as lazy DataFrames (the same plans the batch pipeline
writes to the lake) and returns the report DataFrame without running it.
Jobs that write (batch jobs, sinks, streams) put their output in a fresh folder
under the session's ``spark.checkpoint.dir``, which on a cluster names shared
storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import analytics, approximate, batch, daily, feed, modeling, quality, revisions, search, tables
from reelhouse import schemas
from reelhouse.schemas import RAW_SCHEMAS, SERVING_TITLES
from reelhouse.sources import blocks, compaction, jdbc, lake, releases, storage
from reelhouse.sources import raw as raw_source
from reelhouse.sources.raw import read_dump
from reelhouse.streaming import feeds


def raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return read_dump(spark, raw_dir, name)


def clean_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tables.clean_titles(raw(spark, raw_dir, "title_basics"))


def clean_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tables.clean_ratings(raw(spark, raw_dir, "title_ratings"))


def clean_episodes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tables.clean_episodes(raw(spark, raw_dir, "title_episode"))


def build_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tables.build_titles(clean_titles(spark, raw_dir), clean_ratings(spark, raw_dir))


def build_episodes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tables.build_episodes(
        clean_episodes(spark, raw_dir), clean_titles(spark, raw_dir), clean_ratings(spark, raw_dir)
    )


def conform_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tables.conform_titles(build_titles(spark, raw_dir))


def conform_episodes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tables.conform_episodes(build_episodes(spark, raw_dir))


def rating_by_type_decade(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.rating_by_type_decade(build_titles(spark, raw_dir))


def rating_by_type_decade_serving(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.rating_by_type_decade_serving(conform_titles(spark, raw_dir))


def top_movies_per_decade(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_movies_per_decade(conform_titles(spark, raw_dir))


def rating_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.rating_trend(conform_titles(spark, raw_dir))


def refresh_genre_decade_stats_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.genre_decade_stats(conform_titles(spark, raw_dir))


def genre_popularity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.genre_popularity(analytics.genre_decade_stats(conform_titles(spark, raw_dir)))


def best_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.best_series(conform_episodes(spark, raw_dir))


def best_series_by_id(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.best_series_by_id(conform_episodes(spark, raw_dir))


def season_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.season_trend(conform_episodes(spark, raw_dir))


def season_trend_all_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.season_trend_all_series(conform_episodes(spark, raw_dir))


def runtime_buckets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.runtime_buckets(conform_titles(spark, raw_dir))


def runtime_buckets_by_decade(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.runtime_buckets_by_decade(conform_titles(spark, raw_dir))


def genre_rating_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.genre_rating_summary(build_titles(spark, raw_dir))


def genre_pair_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.genre_pair_counts(build_titles(spark, raw_dir))


def rating_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.rating_coverage(build_titles(spark, raw_dir))


def median_rating_by_genre(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.median_rating_by_genre(build_titles(spark, raw_dir))


def top_titles_per_genre(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_titles_per_genre(build_titles(spark, raw_dir))


def weighted_rating_top(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.weighted_rating_top(build_titles(spark, raw_dir))


def series_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.series_summary(build_episodes(spark, raw_dir))


def episode_numbering_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.episode_numbering_gaps(build_episodes(spark, raw_dir))


def titles_per_year_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.titles_per_year_type(build_titles(spark, raw_dir))


def rating_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.rating_cube(build_titles(spark, raw_dir))


def genre_trend_by_decade(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.genre_trend_by_decade(conform_titles(spark, raw_dir))


def episode_rating_spread(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.episode_rating_spread(conform_episodes(spark, raw_dir))


def title_rating_percentile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.title_rating_percentile(build_titles(spark, raw_dir))


def genre_cooccurrence_lift(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.genre_cooccurrence_lift(build_titles(spark, raw_dir))


def series_completion(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.series_completion(build_episodes(spark, raw_dir))


# -- data quality -------------------------------------------------------------

def _set_aside(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows a job sets aside to a side table and return what was stored."""
    path = storage.fresh_dir(spark, name)
    lake.write_side_table(rows, path)
    return lake.read_side_table(spark, path, rows.schema)


def validate_basics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantine failing raw title rows with their reasons; returns the quarantine."""
    return _set_aside(spark, quality.validate_basics(raw(spark, raw_dir, "title_basics")), "basics_quarantine")


def validate_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _set_aside(spark, quality.validate_ratings(raw(spark, raw_dir, "title_ratings")), "ratings_quarantine")


def validate_episodes(spark: SparkSession, raw_dir: str) -> DataFrame:
    rows = quality.validate_episodes(raw(spark, raw_dir, "title_episode"), clean_titles(spark, raw_dir))
    return _set_aside(spark, rows, "episodes_quarantine")


def conform_titles_with_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Serving titles; rows outside unsigned ranges are written to a quarantine first."""
    lake_titles = build_titles(spark, raw_dir)
    lake.write_side_table(tables.titles_quarantine(lake_titles), storage.fresh_dir(spark, "titles_quarantine"))
    return tables.conform_titles(lake_titles)


def conform_episodes_with_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake_episodes = build_episodes(spark, raw_dir)
    lake.write_side_table(tables.episodes_quarantine(lake_episodes), storage.fresh_dir(spark, "episodes_quarantine"))
    return tables.conform_episodes(lake_episodes)


def duplicate_id_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.duplicate_id_report(
        raw(spark, raw_dir, "title_basics"),
        raw(spark, raw_dir, "title_ratings"),
        raw(spark, raw_dir, "title_episode"),
    )


def unmatched_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.unmatched_ratings(
        clean_ratings(spark, raw_dir), clean_titles(spark, raw_dir), raw(spark, raw_dir, "title_basics")
    )


# -- rating feed and basics revisions -------------------------------------------

def latest_feed_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return feed.latest_feed_ratings(raw(spark, raw_dir, "rating_feed"))


def rating_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return feed.rating_history(raw(spark, raw_dir, "rating_feed"))


def feed_rating_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    return feed.feed_rating_drift(raw(spark, raw_dir, "rating_feed"))


def rating_movers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return feed.rating_movers(raw(spark, raw_dir, "rating_feed"))


def votes_velocity_leaders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return feed.votes_velocity_leaders(raw(spark, raw_dir, "rating_feed"))


def weekly_top_chart(spark: SparkSession, raw_dir: str) -> DataFrame:
    return feed.weekly_top_chart(raw(spark, raw_dir, "rating_feed"))


def month_end_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return feed.month_end_ratings(raw(spark, raw_dir, "rating_feed"))


def profile_raw_dumps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A profile of every column of the three full dumps, to read before a load."""
    return quality.profile_columns({t: raw(spark, raw_dir, t) for t in ("title_basics", "title_ratings", "title_episode")})


def late_feed_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Set late or superseded feed rows aside in a side table; returns the side table."""
    return _set_aside(spark, feed.late_feed_rows(raw(spark, raw_dir, "rating_feed")), "late_feed_rows")


def apply_basics_revisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revisions.apply_basics_revisions(
        raw(spark, raw_dir, "title_basics"), raw(spark, raw_dir, "basics_revisions")
    )


def revision_churn_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revisions.revision_churn_by_type(raw(spark, raw_dir, "basics_revisions"))


# -- search -------------------------------------------------------------------

def find_titles_by_name(spark: SparkSession, raw_dir: str) -> DataFrame:
    return search.find_titles_by_name(build_titles(spark, raw_dir))


def same_name_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return search.same_name_titles(clean_titles(spark, raw_dir))


# -- approximate ----------------------------------------------------------------

def approx_rating_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_rating_quantiles(build_titles(spark, raw_dir))


def approx_vote_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_vote_percentiles(build_titles(spark, raw_dir))


def approx_daily_active_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_daily_active_titles(raw(spark, raw_dir, "rating_feed"))


def approx_frequent_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_frequent_titles(clean_titles(spark, raw_dir))


def late_feed_delay_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.late_feed_delay_profile(raw(spark, raw_dir, "rating_feed"))


def sample_titles_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.sample_titles_by_type(build_titles(spark, raw_dir))


# -- batch jobs and sinks (write under the session's shared checkpoint folder) ----

def raw_to_lake(spark: SparkSession, raw_dir: str) -> DataFrame:
    return batch.raw_to_lake(spark, raw_dir, storage.fresh_dir(spark, "lake"))


def raw_to_lake_rerun(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the raw-to-lake job twice into one lake; the rerun leaves it complete."""
    lake_dir = storage.fresh_dir(spark, "lake")
    batch.raw_to_lake(spark, raw_dir, lake_dir)
    return batch.raw_to_lake(spark, raw_dir, lake_dir)


def _serving_database(spark: SparkSession) -> tuple[str, str]:
    location = storage.fresh_dir(spark, "serving")
    return "serving_" + location.rsplit("-", 1)[-1], location


def lake_to_serving(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake_dir = storage.fresh_dir(spark, "lake")
    batch.raw_to_lake(spark, raw_dir, lake_dir)
    database, location = _serving_database(spark)
    return batch.lake_to_serving(spark, lake_dir, database, location)


def lake_to_serving_reload(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the same lake twice into one serving database; returns the second counts."""
    lake_dir = storage.fresh_dir(spark, "lake")
    batch.raw_to_lake(spark, raw_dir, lake_dir)
    database, location = _serving_database(spark)
    batch.lake_to_serving(spark, lake_dir, database, location)
    return batch.lake_to_serving(spark, lake_dir, database, location)


def refresh_genre_decade_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake_dir = storage.fresh_dir(spark, "lake")
    batch.raw_to_lake(spark, raw_dir, lake_dir)
    database, location = _serving_database(spark)
    batch.lake_to_serving(spark, lake_dir, database, location)
    return batch.refresh_genre_decade_stats(spark, database)


def daily_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load lake and serving tables, then apply all change records and feed ratings to them."""
    lake_dir = storage.fresh_dir(spark, "lake")
    batch.raw_to_lake(spark, raw_dir, lake_dir)
    database, location = _serving_database(spark)
    batch.lake_to_serving(spark, lake_dir, database, location)
    changes, snapshots, ratings = (raw(spark, raw_dir, name) for name in ("basics_revisions", "rating_feed", "title_ratings"))
    return daily.daily_refresh(spark, lake_dir, database, location, changes, snapshots, ratings)


def lake_roundtrip(spark: SparkSession, raw_dir: str) -> DataFrame:
    return batch.lake_roundtrip(spark, build_titles(spark, raw_dir), storage.fresh_dir(spark, "titles"))


def write_clustered(spark: SparkSession, raw_dir: str) -> DataFrame:
    return batch.write_clustered(spark, conform_titles(spark, raw_dir), storage.fresh_dir(spark, "clustered"))


def publish_serving_release(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish a first serving release, then one with current ratings; both stay stored."""
    location = storage.fresh_dir(spark, "releases")
    database = f"releases_{location.rsplit('-', 1)[-1]}"
    releases.create_release_tables(spark, database, location)
    titles, episodes, first = clean_titles(spark, raw_dir), clean_episodes(spark, raw_dir), clean_ratings(spark, raw_dir)
    batch.publish_rated_releases(spark, database, titles, episodes, [first, feed.current_ratings(first, latest_feed_ratings(spark, raw_dir))])
    return releases.release_totals(spark, database, [1, 2])


def store_serving_blocks(spark: SparkSession, raw_dir: str, block_rows: int = 32768) -> DataFrame:
    """Store serving titles and episodes in blocks; one row per block with its id, rating and vote ranges."""
    root = storage.fresh_dir(spark, "blocks")
    titles = blocks.write_blocks(conform_titles(spark, raw_dir), f"{root}/titles", f"{root}/titles_index",
                                 schemas.TITLES_PARTITIONS, schemas.TITLES_SORT_KEY, block_rows)
    episodes = blocks.write_blocks(conform_episodes(spark, raw_dir), f"{root}/episodes", f"{root}/episodes_index",
                                   schemas.EPISODES_PARTITIONS, schemas.EPISODES_SORT_KEY, block_rows)
    both = lake.with_empty_types(titles).withColumn("table_name", F.lit("titles")).unionByName(episodes.withColumn("table_name", F.lit("episodes")))
    return both.select("table_name", "title_type", "decade", "first_id", "last_id", "row_count", "min_rating", "max_rating", "min_votes", "max_votes")


def find_titles_by_genre(spark: SparkSession, raw_dir: str, genre: str = "Film-Noir") -> DataFrame:
    """Store the serving titles with an index of their blocks, then list one genre through it."""
    root = storage.fresh_dir(spark, "blocks")
    titles = conform_titles(spark, raw_dir)
    blocks.write_blocks(titles, f"{root}/titles", f"{root}/titles_index", schemas.TITLES_PARTITIONS, schemas.TITLES_SORT_KEY, 32768)
    found = blocks.titles_of_genre(spark, f"{root}/titles", f"{root}/titles_index", SERVING_TITLES, genre)
    return found.select("tconst", "title_type", "primary_title", "start_year", "genres", "average_rating", "num_votes")


def compact_feed_lake(spark: SparkSession, lake_path: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the small files of a stored feed lake; rows, votes and files of each dump date."""
    count = lambda name: compaction.partition_files(spark, lake_path, feeds.FEED_STORE, ["dump_date"]).select("dump_date", F.col("files").alias(name))
    before = count("files_before").checkpoint()
    compaction.compact(spark, lake_path, feeds.FEED_STORE, ["dump_date"], target_bytes)
    rows = feeds.read_feed_lake(spark, lake_path).groupBy("dump_date")
    rows = rows.agg(F.count("*").alias("row_count"), F.coalesce(F.sum("num_votes"), F.lit(0)).cast("long").alias("total_votes"))
    return rows.join(before, "dump_date").join(count("files_after"), "dump_date")


def _lake_of_titles(spark: SparkSession, raw_dir: str) -> str:
    lake_dir = storage.fresh_dir(spark, "lake")
    lake.write_titles(build_titles(spark, raw_dir), lake_dir)
    return lake_dir


def upsert_titles_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake_dir = _lake_of_titles(spark, raw_dir)
    batch.upsert_lake_ratings(spark, lake_dir, feed.latest_feed_ratings(raw(spark, raw_dir, "rating_feed")))
    return lake.read_titles(spark, lake_dir)


def refresh_changed_partitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake_dir = _lake_of_titles(spark, raw_dir)
    revs = raw(spark, raw_dir, "basics_revisions")
    after = revisions.revised_titles(raw(spark, raw_dir, "title_basics"), revs, clean_ratings(spark, raw_dir))
    return batch.refresh_changed_partitions(spark, lake_dir, after, candidates=revs)


# -- streams (read the landed table as a file stream) -----------------------------

def _stream_source(spark: SparkSession, raw_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path = feeds.single_file_glob(f"{raw_dir.rstrip('/')}/{name}.parquet")
    return feeds.read_stream(spark, path, RAW_SCHEMAS[name], max_files_per_trigger)


def feed_ingest_to_lake(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake_path = storage.fresh_dir(spark, "feed_lake")
    feeds.ingest_feed_to_lake(
        _stream_source(spark, raw_dir, "rating_feed"), lake_path, storage.fresh_dir(spark, "feed_ingest_ckpt")
    )
    return feeds.read_feed_lake(spark, lake_path)


def stream_feed_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    out = storage.fresh_dir(spark, "feed_dedup")
    feeds.dedup_feed(_stream_source(spark, raw_dir, "rating_feed"), out, storage.fresh_dir(spark, "feed_dedup_ckpt"))
    return feeds.read_deduped(spark, out)


def stream_latest_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    log = storage.fresh_dir(spark, "latest_log")
    feeds.track_latest_ratings(
        _stream_source(spark, raw_dir, "rating_feed"), log, storage.fresh_dir(spark, "latest_ckpt")
    )
    return feeds.latest_ratings_view(spark, log)


def stream_daily_feed_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    log = storage.fresh_dir(spark, "daily_log")
    feeds.track_daily_counts(
        _stream_source(spark, raw_dir, "rating_feed"), log, storage.fresh_dir(spark, "daily_ckpt")
    )
    return feeds.daily_counts_view(spark, log)


def stream_genre_decade_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake_dir = _lake_of_titles(spark, raw_dir)
    rollup = storage.fresh_dir(spark, "genre_rollup")
    feeds.track_genre_stats(
        _stream_source(spark, raw_dir, "rating_feed"),
        lake.read_titles(spark, lake_dir),
        rollup,
        storage.fresh_dir(spark, "genre_rollup_ckpt"),
    )
    return feeds.genre_stats_view(spark, rollup)


def stream_revisions_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    titles_path = storage.fresh_dir(spark, "upserted_titles")
    feeds.upsert_revisions(
        _stream_source(spark, raw_dir, "basics_revisions"),
        raw(spark, raw_dir, "title_basics"),
        titles_path,
        storage.fresh_dir(spark, "revisions_ckpt"),
    )
    return feeds.read_upserted_titles(spark, titles_path)


# -- learned reports --------------------------------------------------------------

def predict_missing_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return modeling.predict_missing_ratings(build_titles(spark, raw_dir))


def title_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    return modeling.title_clusters(build_titles(spark, raw_dir))


def votes_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return modeling.votes_forecast(raw(spark, raw_dir, "rating_feed"))


# -- sinks and raw readers driven by explicit locations ------------------------------

def export_serving_jdbc(spark: SparkSession, raw_dir: str, url: str, table: str = "SERVING_TITLES",
                        mode: str = "overwrite", properties: dict | None = None,
                        special_floats_as_text: bool = False) -> DataFrame:
    """Copy conformed serving titles to ``table`` over JDBC and read them back."""
    jdbc.export_jdbc(conform_titles(spark, raw_dir), url, table, mode=mode, properties=properties,
                     special_floats_as_text=special_floats_as_text)
    back = jdbc.read_jdbc(spark, url, table, properties)
    return back.select(*[F.col(f.name).cast(f.dataType if f.name != "genres" else "string").alias(f.name)
                         for f in SERVING_TITLES.fields])


def sync_serving_jdbc(spark: SparkSession, raw_dir: str, url: str, table: str = "SERVING_TITLES",
                      properties: dict | None = None, special_floats_as_text: bool = False,
                      text_type: str | None = None) -> DataFrame:
    """Apply basics revisions to the titles that ``export_serving_jdbc`` left in an external table."""
    current = tables.build_titles(apply_basics_revisions(spark, raw_dir), clean_ratings(spark, raw_dir))
    lake.write_side_table(tables.titles_quarantine(current), storage.fresh_dir(spark, "titles_quarantine"))
    titles = tables.conform_titles(current)
    jdbc.sync_jdbc(titles, url, table, "tconst", properties, special_floats_as_text, text_type)
    back = jdbc.read_jdbc_by_ranges(spark, url, table, "tconst", titles, properties=properties, text_type=text_type)
    return back.select(*[F.col(f.name).cast(f.dataType if f.name != "genres" else "string").alias(f.name)
                         for f in SERVING_TITLES.fields])


def read_raw_dumps(spark: SparkSession, tsv_dir: str) -> DataFrame:
    """The basics dump read from gzip TSV (``title_basics.tsv.gz`` under ``tsv_dir``)."""
    return read_dump(spark, tsv_dir, "title_basics", fmt="tsv")


def load_damaged_dump(spark: SparkSession, tsv_path: str) -> DataFrame:
    """Every line of a basics dump; those with too few or too many fields are set aside, too."""
    lines = raw_source.read_tsv_lines(spark, tsv_path, RAW_SCHEMAS["title_basics"])
    raw_source.set_damaged_aside(lines, storage.fresh_dir(spark, "damaged_lines"))
    return lines
