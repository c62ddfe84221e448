"""New episodes are added once, beside files that stay, without moving the stored lookups."""

from __future__ import annotations

import os

from reelhouse import jobs, schemas
from reelhouse.plans import episodes, tables
from reelhouse.sources import lake, storage
from tests.helpers import multiset, spark_rows
from tests.test_daily import files


def test_new_episodes_join_the_lake(spark, data_dir):
    raw_dir = os.path.join(data_dir, "odd")
    location = storage.fresh_dir(spark, "by_id")
    database, lake_dir = f"by_id_{location[-12:]}", f"{location}/lake"
    whole, clean = jobs.build_episodes(spark, raw_dir), jobs.clean_episodes(spark, raw_dir)
    lake.write_episodes(whole.where("hash(episode_tconst) % 3 <> 0"), lake_dir)
    old = files(f"{lake_dir}/episodes")
    for name, rows in (("titles", jobs.clean_titles(spark, raw_dir)), ("ratings", jobs.clean_ratings(spark, raw_dir))):
        episodes.store_by_id(rows, database, name, location, buckets=8)
    titles, ratings = spark.table(f"{database}.titles"), spark.table(f"{database}.ratings")
    for _ in range(2):
        episodes.add_new_episodes(spark, lake_dir, clean, titles, ratings)
        assert multiset(spark_rows(lake.read_episodes(spark, lake_dir))) == multiset(spark_rows(whole))
    assert old.items() <= files(f"{lake_dir}/episodes").items()


def test_lookup_moves_no_stored_row(spark, scratch):
    rows = spark.range(100).selectExpr("cast(id as string) as tconst", "'x' as primary_title", "1 as start_year", "0 as decade", "1.0f as average_rating", "1 as num_votes")
    episodes.store_by_id(rows, f"plain_{os.path.basename(scratch)}".replace("-", "_"), "titles", f"{scratch}/db", buckets=8)
    stored = spark.table(f"`plain_{os.path.basename(scratch)}`.titles".replace("-", "_"))
    some = spark.createDataFrame([("1", "2", 1, 1)], "episode_tconst string, parent_tconst string, season_number int, episode_number int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = episodes.look_up(some, stored, stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "Bucketed: true" in line]
    assert len(scans) == 3
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    for at in scans:
        joined, level = None, depth(lines[at])
        for line in reversed(lines[:at]):  # up to the join that reads this table
            if depth(line) < level:
                joined, level = line, depth(line)
                if "Join" in line:
                    break
                assert "Exchange" not in line
        assert "SortMergeJoin" in joined


def test_clean_titles_move_once_to_be_stored_by_id(spark):
    titles = tables.clean_titles(spark.createDataFrame([("tt1", *["1"] * 8)], schemas.RAW_BASICS))
    plan = episodes.deal_by_id(titles, episodes.default_buckets(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
