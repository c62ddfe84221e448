"""Physical plans: filters reach the Parquet scan, partitions are pruned, top-n is a
group limit, scans read only what a report uses, and SQL reports run no Python."""

from __future__ import annotations

import os

import pytest

from reelhouse import jobs, schemas
from reelhouse.plans import analytics, batch
from reelhouse.sources import lake


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lake_dir(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("lake"))
    batch.raw_to_lake(spark, small_dir, out)
    return out


@pytest.fixture(scope="module")
def serving_db(spark, lake_dir, tmp_path_factory):
    loc = str(tmp_path_factory.mktemp("serving"))
    batch.lake_to_serving(spark, lake_dir, "serving_plan_test", loc)
    return "serving_plan_test"


def test_series_filter_is_pushed_into_the_scan(spark, serving_db):
    p = plan(analytics.season_trend(spark.table(f"{serving_db}.episodes"), "tt0000004"))
    assert "PushedFilters: [IsNotNull(parent_tconst), EqualTo(parent_tconst,tt0000004)]" in p


def test_type_filter_prunes_lake_partitions(spark, lake_dir):
    titles = lake.read_titles(spark, lake_dir)
    p = plan(titles.where("title_type = 'movie' AND decade = 1990").select("tconst"))
    assert "PartitionFilters: [isnotnull(title_type" in p and "(title_type" in p and "(decade" in p


def test_rating_trend_reads_only_needed_columns(spark, serving_db):
    p = plan(analytics.rating_trend(spark.table(f"{serving_db}.titles")))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<average_rating:float,has_rating:tinyint>" in scan
    assert "PartitionFilters: [isnotnull(decade" in scan


def test_top_movies_use_group_limit(spark, serving_db):
    p = plan(analytics.top_movies_per_decade(spark.table(f"{serving_db}.titles")))
    assert "WindowGroupLimit" in p
    assert "PushedFilters: [IsNotNull(num_votes), GreaterThanOrEqual(num_votes,1000)]" in p


@pytest.mark.parametrize("name", ["rating_by_type_decade", "rating_trend", "best_series", "genre_popularity",
                                  "validate_basics", "latest_feed_ratings", "apply_basics_revisions"])
def test_sql_reports_run_no_python(spark, small_dir, name):
    p = plan(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


def test_raw_scan_pushes_required_columns(spark, small_dir):
    p = plan(jobs.clean_episodes(spark, small_dir))
    assert "PushedFilters: [IsNotNull(parentTconst)]" in p


def test_serving_tables_are_partitioned_as_declared(spark, serving_db):
    parts = {r.partition.split("/")[0].split("=")[0] for r in spark.sql(f"SHOW PARTITIONS {serving_db}.titles").collect()}
    assert parts == {"title_type"}
    assert spark.table(f"{serving_db}.titles").columns[-2:] == list(schemas.TITLES_PARTITIONS)


def test_titles_join_reuses_the_dedup_partitioning(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(jobs.build_titles(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "SortMergeJoin" in p
    # One shuffle per dedup, both on the id; the join adds none.
    assert p.count("Exchange hashpartitioning(tconst") == 2
    assert p.count("Exchange ") == 2
