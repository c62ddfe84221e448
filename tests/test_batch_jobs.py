"""Lake and serving writes: round trips, reruns, reloads, partition rewrites, layout."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelhouse import jobs, schemas
from reelhouse.plans import batch, feed, tables
from reelhouse.sources import lake, serving
from tests.helpers import counting, multiset, spark_rows

MOVIE = ("movie", "Title", "Title", "0", "1994", None, "90", "Drama")


def _lake_titles(spark, rows, ratings=()):
    b = spark.createDataFrame(rows, schemas.RAW_BASICS)
    r = spark.createDataFrame(list(ratings), schemas.RAW_RATINGS)
    return tables.build_titles(tables.clean_titles(b), tables.clean_ratings(r))


def test_roundtrip_keeps_null_partitions_and_int_decade(spark, scratch):
    rows = [("tt1", None, "A", "A", "0", None, None, None, None),
            ("tt2", "movie", "B", "B", "0", "1994", None, "90", "Drama,Comedy"),
            ("tt3", "", "C", "C", "1", None, None, None, "")]
    titles = _lake_titles(spark, rows, [("tt2", "7.5", "10")])
    back = batch.lake_roundtrip(spark, titles, os.path.join(scratch, "t"))
    assert back.schema["decade"].dataType.simpleString() == "int"
    got = {r.tconst: r for r in back.collect()}
    assert got["tt1"].title_type is None and got["tt1"].decade is None
    # An empty type and a NULL type share the default partition and read back as NULL.
    assert got["tt3"].title_type is None
    assert got["tt2"].genres == ["Drama", "Comedy"] and got["tt2"].average_rating == 7.5


def test_roundtrip_all_null_decade_stays_int(spark, scratch):
    titles = _lake_titles(spark, [("tt1", "movie", "A", "A", "0", None, None, None, None)])
    back = batch.lake_roundtrip(spark, titles, os.path.join(scratch, "t"))
    assert back.schema["decade"].dataType.simpleString() == "int"
    assert back.collect()[0].decade is None


def test_overwrite_partitions_replaces_only_present_partitions(spark, scratch):
    rows = [("tt1", *MOVIE), ("tt2", "short", "S", "S", "0", "2012", None, "9", "Drama"),
            ("tt3", "movie", "M", "M", "0", "2015", None, "90", "Drama")]
    titles = _lake_titles(spark, rows, [("tt1", "5.0", "5"), ("tt3", "6.0", "7")])
    path = os.path.join(scratch, "t")
    lake.write_partitioned(titles, path, schemas.TITLES_PARTITIONS)
    second = titles.where(F.col("tconst") == "tt3").withColumn("num_votes", F.lit(0))
    batch.overwrite_partitions(second, path)
    batch.overwrite_partitions(second, path)
    got = {r.tconst: r.num_votes for r in lake.read_table(spark, path, schemas.LAKE_TITLES).collect()}
    assert got == {"tt1": 5, "tt2": None, "tt3": 0}


def test_raw_to_lake_rerun_is_complete_and_counts(spark, small_dir, scratch):
    lake_dir = os.path.join(scratch, "lake")
    first = dict(spark_rows(batch.raw_to_lake(spark, small_dir, lake_dir)))
    # A stopped run leaves only hidden staging output, which readers ignore.
    os.makedirs(os.path.join(lake_dir, "titles", ".spark-staging-stopped", "title_type=movie"))
    with open(os.path.join(lake_dir, "titles", ".spark-staging-stopped", "title_type=movie", "part.parquet"), "w") as f:
        f.write("partial")
    second = dict(spark_rows(batch.raw_to_lake(spark, small_dir, lake_dir)))
    assert first == second
    want = jobs.build_titles(spark, small_dir)
    got = lake.read_titles(spark, lake_dir)
    assert got.count() == second["titles"] == want.count()
    assert multiset(spark_rows(got)) == multiset(spark_rows(want))
    assert multiset(spark_rows(lake.read_episodes(spark, lake_dir))) == multiset(
        spark_rows(jobs.build_episodes(spark, small_dir)))


def test_rerun_keeps_partitions_of_other_input(spark, scratch):
    lake_dir = os.path.join(scratch, "lake")
    old = _lake_titles(spark, [("tt9", "tvShort", "Old", "Old", "0", "1950", None, None, None)])
    lake.write_titles(old, lake_dir)
    new = _lake_titles(spark, [("tt1", *MOVIE)])
    assert lake.write_titles(new, lake_dir) == 1
    got = sorted(r.tconst for r in lake.read_titles(spark, lake_dir).collect())
    assert got == ["tt1", "tt9"]


def test_lake_to_serving_reload_doubles_loads_and_replaces_rollup(spark, small_dir, scratch):
    lake_dir = os.path.join(scratch, "lake")
    batch.raw_to_lake(spark, small_dir, lake_dir)
    loc = os.path.join(scratch, "serving")
    first = dict(spark_rows(batch.lake_to_serving(spark, lake_dir, "serving_reload_test", loc)))
    stats1 = multiset(spark_rows(spark.table("serving_reload_test.genre_decade_stats")
                                 .select("genre", "decade", "avg_rating")))
    second = dict(spark_rows(batch.lake_to_serving(spark, lake_dir, "serving_reload_test", loc)))
    assert second["titles"] == 2 * first["titles"] and second["episodes"] == 2 * first["episodes"]
    assert second["genre_decade_stats"] == first["genre_decade_stats"]
    stats2 = multiset(spark_rows(spark.table("serving_reload_test.genre_decade_stats")
                                 .select("genre", "decade", "avg_rating")))
    assert stats1 == stats2
    assert first["titles"] == jobs.conform_titles(spark, small_dir).count()


def test_serving_files_are_in_key_order(spark, small_dir, scratch):
    layout = batch.write_clustered(spark, jobs.conform_titles(spark, small_dir), os.path.join(scratch, "c"))
    rows = layout.collect()
    assert rows and all(r.all_sorted for r in rows)
    assert sum(r.row_count for r in rows) == jobs.conform_titles(spark, small_dir).count()


def test_refresh_empties_a_partition_left_without_rows(spark, scratch):
    lake_dir = os.path.join(scratch, "lake")
    before = _lake_titles(spark, [("tt1", *MOVIE), ("tt2", "tvPilot", "P", "P", "0", "1931", None, None, None)])
    lake.write_titles(before, lake_dir)
    after = _lake_titles(spark, [("tt1", *MOVIE)])
    changed = {(r.title_type, r.decade): (r.rows_before, r.rows_after)
               for r in batch.refresh_changed_partitions(spark, lake_dir, after).collect()}
    assert changed == {("tvPilot", 1930): (1, 0)}
    assert [r.tconst for r in lake.read_titles(spark, lake_dir).collect()] == ["tt1"]


def test_refresh_empties_partitions_with_null_values(spark, scratch):
    # Made-up titles: one stays, three leave partitions that have a NULL type, decade or both.
    leaving = [("tt2", None, "A", "A", "0", "1994", None, None, None), ("tt3", "movie", "B", "B", "0", None, None, None, None),
               ("tt4", None, "C", "C", "0", None, None, None, None)]
    lake_dir = os.path.join(scratch, "lake")
    lake.write_titles(_lake_titles(spark, [("tt1", *MOVIE), *leaving]), lake_dir)
    changed = batch.refresh_changed_partitions(spark, lake_dir, _lake_titles(spark, [("tt1", *MOVIE)])).collect()
    assert {(r.title_type, r.decade, r.rows_after) for r in changed} == {(None, 1990, 0), ("movie", None, 0), (None, None, 0)}
    assert [r.tconst for r in lake.read_titles(spark, lake_dir).collect()] == ["tt1"]


def test_an_unknown_type_stays_an_empty_text(spark, scratch):
    lake_dir = os.path.join(scratch, "lake")
    titles = _lake_titles(spark, [("tt1", *MOVIE), ("tt2", None, "A", "A", "0", "1994", None, None, None)])
    lake.write_titles(titles, lake_dir)
    lake.write_episodes(spark.createDataFrame([], schemas.LAKE_EPISODES), lake_dir)
    batch.lake_to_serving(spark, lake_dir, "untyped_test", os.path.join(scratch, "serving"))
    served = serving.read_titles(spark, "untyped_test")
    assert multiset(spark_rows(served.select(titles_columns := served.columns))) == multiset(spark_rows(tables.conform_titles(titles).select(titles_columns)))
    assert {r.title_type for r in batch.write_clustered(spark, tables.conform_titles(titles), os.path.join(scratch, "c")).collect()} == {"", "movie"}
    plan = served.where("title_type = 'movie'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(coalesce(title_type" in plan


def test_upsert_ratings_in_place_is_idempotent(spark, small_dir, scratch):
    lake_dir = os.path.join(scratch, "lake")
    lake.write_titles(jobs.build_titles(spark, small_dir), lake_dir)
    latest = feed.latest_feed_ratings(jobs.raw(spark, small_dir, "rating_feed"))
    batch.upsert_lake_ratings(spark, lake_dir, latest)
    once = multiset(spark_rows(lake.read_titles(spark, lake_dir)))
    touched = batch.upsert_lake_ratings(spark, lake_dir, latest)
    assert touched.count() == 0
    assert multiset(spark_rows(lake.read_titles(spark, lake_dir))) == once
    want = feed.merge_latest_ratings(jobs.build_titles(spark, small_dir), latest)
    assert once == multiset(spark_rows(want))


def test_serving_overwrite_mode_replaces_instead_of_doubling(spark, small_dir, scratch):
    lake_dir = os.path.join(scratch, "lake")
    batch.raw_to_lake(spark, small_dir, lake_dir)
    loc = os.path.join(scratch, "serving")
    first = dict(spark_rows(batch.lake_to_serving(spark, lake_dir, "serving_overwrite_test", loc)))
    again = dict(spark_rows(batch.lake_to_serving(spark, lake_dir, "serving_overwrite_test", loc,
                                                      mode="overwrite")))
    assert again == first


def test_refresh_makes_the_new_rows_once(spark, small_dir, scratch):
    titles = jobs.build_titles(spark, small_dir)
    lake.write_titles(titles, scratch)
    after, made = counting(titles.where("decade <> 1990"))
    changed = batch.refresh_changed_partitions(spark, scratch, after)
    assert {row.decade for row in changed.collect()} == {1990, None}
    assert made.value == lake.read_titles(spark, scratch).count()


def test_rerated_titles_are_found_without_reading_their_texts(spark, small_dir, scratch):
    lake.write_titles(jobs.build_titles(spark, small_dir), scratch)
    titles, latest = lake.read_titles(spark, scratch), jobs.latest_feed_ratings(spark, small_dir)
    found = feed.rerated_titles(titles, latest)
    assert "primary_title" not in found._jdf.queryExecution().executedPlan().toString()
    want = feed.merge_latest_ratings(titles, latest).subtract(titles).select("tconst")
    assert multiset(spark_rows(found.select("tconst"))) == multiset(spark_rows(want))
