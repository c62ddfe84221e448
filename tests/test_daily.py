"""Restartable partition exchanges and the daily refresh, on small made-up tables."""

from __future__ import annotations

import os
import shutil

import pytest

from reelhouse import jobs
from reelhouse.plans import batch, daily
from reelhouse.sources import lake, rewrite, serving, storage
from tests.helpers import duckdb_rows, multiset, spark_rows


class Stopped(Exception):
    """Stands for the end of a driver in the middle of a job."""


def stop_after(monkeypatch, module, name, calls=1):
    """Lets ``module.name`` run ``calls`` times and then ends the job."""
    original, made = getattr(module, name), []

    def run(*args, **kwargs):
        made.append(1)
        if len(made) > calls:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, run)


def files(path: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_rewrite_survives_a_stop_between_delete_and_move(spark, scratch):
    path = f"{scratch}/titles"
    schema = "id long, kind string, decade int"
    rows = spark.createDataFrame([(1, "a", 1990), (2, "a", None), (3, None, 1990), (4, "b", 2000)], schema)
    lake.write_partitioned(rows, path, ["kind", "decade"])
    untouched = files(f"{path}/kind=b")
    stored = lake.read_table(spark, path, rows.schema)
    new = stored.where("kind = 'a' and decade = 1990").selectExpr("id + 10 as id", "kind", "decade")
    touched = stored.where("id in (1, 2)").select("kind", "decade")
    rewrite.stage(new, path, ["kind", "decade"], touched)
    assert sorted(r.id for r in lake.read_table(spark, path, rows.schema).collect()) == [1, 2, 3, 4]
    shutil.rmtree(f"{path}/kind=a/decade=1990")  # the old partition is gone, the new one not there yet
    for _ in range(2):
        rewrite.finish(spark, path, rows.schema, ["kind", "decade"])
        assert sorted(r.id for r in lake.read_table(spark, path, rows.schema).collect()) == [3, 4, 11]
    assert files(f"{path}/kind=b") == untouched


def test_stopped_rating_upsert_is_finished_by_the_next_start(spark, small_dir, monkeypatch):
    want = multiset(spark_rows(jobs.upsert_titles_ratings(spark, small_dir)))
    lake_dir = storage.fresh_dir(spark, "lake")
    lake.write_titles(jobs.build_titles(spark, small_dir), lake_dir)
    latest = jobs.latest_feed_ratings(spark, small_dir)
    with monkeypatch.context() as patch:
        stop_after(patch, lake, "write_partitioned", calls=0)
        with pytest.raises(Stopped):
            batch.upsert_lake_ratings(spark, lake_dir, latest)
    changed = next(iter(files(f"{lake_dir}/titles")))
    shutil.rmtree(os.path.dirname(changed))
    batch.upsert_lake_ratings(spark, lake_dir, latest)
    assert multiset(spark_rows(lake.read_titles(spark, lake_dir))) == want


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def refreshed(request, spark, data_dir):
    """(raw folder, lake, database, location, job) after one daily run that was stopped on the way."""
    raw_dir = os.path.join(data_dir, request.param)
    lake_dir = storage.fresh_dir(spark, "lake")
    batch.raw_to_lake(spark, raw_dir, lake_dir)
    database, location = jobs._serving_database(spark)
    batch.lake_to_serving(spark, lake_dir, database, location)
    news = [jobs.raw(spark, raw_dir, name) for name in ("basics_revisions", "rating_feed", "title_ratings")]
    run = lambda: daily.daily_refresh(spark, lake_dir, database, location, *news)
    patch = pytest.MonkeyPatch()
    for module, name, calls in ((rewrite, "finish", 3), (daily, "reload_serving", 0), (daily, "reload_serving", 1)):
        stop_after(patch, module, name, calls)
        with pytest.raises(Stopped):
            run()
        patch.undo()
    return raw_dir, lake_dir, database, run


def test_daily_refresh_equals_a_full_rebuild(spark, refreshed):
    raw_dir, lake_dir, database, run = refreshed
    want, columns = duckdb_rows(raw_dir, daily.DAILY_REFRESH_SQL)
    got = run()
    assert got.columns == columns and multiset(spark_rows(got)) == multiset(want)
    body = "SELECT 'lake' AS layer"
    ctes = daily.DAILY_REFRESH_SQL[: daily.DAILY_REFRESH_SQL.index(body)]
    tables = {
        "build_titles": lake.read_titles(spark, lake_dir), "build_episodes": lake.read_episodes(spark, lake_dir),
        "conform_titles": serving.read_titles(spark, database), "conform_episodes": spark.table(serving.table_name(database, "episodes")),
    }
    for name, rows in tables.items():
        rows_wanted, columns = duckdb_rows(raw_dir, f"{ctes} SELECT * FROM {name}")
        assert multiset(spark_rows(rows.select(*columns))) == multiset(rows_wanted), name


def test_second_daily_refresh_rewrites_nothing(spark, refreshed):
    _, lake_dir, database, run = refreshed
    first = multiset(spark_rows(run()))
    before = files(lake_dir)
    quarantined = spark.table(serving.table_name(database, "titles_quarantine")).count()
    assert multiset(spark_rows(run())) == first and files(lake_dir) == before
    assert spark.table(serving.table_name(database, "titles_quarantine")).count() == quarantined


def test_serving_load_moves_no_lake_row(spark, scratch, monkeypatch):
    loaded = []
    monkeypatch.setattr(serving, "insert", lambda df, *_, **__: loaded.append(df))
    rows = spark.createDataFrame([(2, "a"), (1, "a"), (3, "b")], "id long, kind string")
    lake.write_partitioned(rows, f"{scratch}/rows", ["kind"])
    serving.load_sorted(lake.read_table(spark, f"{scratch}/rows", rows.schema), spark, "rows", ["kind"], ["id"])
    assert "Exchange" not in loaded[0]._jdf.queryExecution().executedPlan().toString()


def test_rows_staged_unmoved_fill_their_partitions(spark, scratch):
    path, parts = f"{scratch}/titles", ["kind"]
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "b")], "id long, kind string")
    lake.write_partitioned(rows, path, parts)
    stored = lake.read_table(spark, path, rows.schema)
    new = spark.createDataFrame([(11, "a"), (13, "")], "id long, kind string")
    rewrite.stage(new, path, parts, stored.where("id <> 4").select("kind"), unmoved=stored.where("id = 2"))
    rewrite.finish(spark, path, rows.schema, parts)
    assert multiset(spark_rows(stored.sparkSession.read.schema(rows.schema).parquet(path).select("id", "kind"))) == multiset([(2, "a"), (11, "a"), (13, None), (4, "b")])
