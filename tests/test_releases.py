"""Releases of the serving tables: all tables switch together, and back again."""

from __future__ import annotations

import os

import pytest

from reelhouse import jobs, schemas
from reelhouse.plans import batch, tables
from reelhouse.sources import releases, storage
from tests.helpers import counting, multiset, spark_rows
from tests.test_daily import Stopped, stop_after


def live(spark, database):
    return {name: multiset(spark_rows(spark.table(f"{database}.{name}"))) for name in releases.TABLES}


def test_releases_switch_as_a_whole(spark, data_dir, monkeypatch):
    raw_dir = os.path.join(data_dir, "odd")
    location = storage.fresh_dir(spark, "releases")
    database = f"releases_{location[-12:]}"
    releases.create_release_tables(spark, database, location)
    titles, episodes = jobs.build_titles(spark, raw_dir), jobs.build_episodes(spark, raw_dir)
    assert releases.live_release(spark, database) is None and not any(live(spark, database).values())
    batch.build_release(spark, database, 1, titles, episodes)
    releases.publish(spark, database, 1)
    first = live(spark, database)
    assert first["titles"] == multiset(spark_rows(jobs.conform_titles(spark, raw_dir)))

    doubled = titles.where("title_type <> 'movie'").withColumn("num_votes", titles["num_votes"] * 2)
    with monkeypatch.context() as patch:
        stop_after(patch, releases, "load_release", calls=1)
        with pytest.raises(Stopped):
            batch.build_release(spark, database, 2, titles, episodes)
    assert live(spark, database) == first
    batch.build_release(spark, database, 2, doubled, episodes)
    assert live(spark, database) == first
    releases.publish(spark, database, 2)
    second = live(spark, database)
    assert all(second[name] != first[name] for name in ("titles", "genre_decade_stats"))
    assert not spark.table(f"{database}.titles").where("title_type = 'movie'").count()
    releases.publish(spark, database, 1)
    assert live(spark, database) == first


def test_releases_with_their_own_ratings_share_titles_and_episodes(spark):
    location = storage.fresh_dir(spark, "releases")
    database = f"releases_{location[-12:]}"
    releases.create_release_tables(spark, database, location)
    basics = [("tt1", "tvSeries", "S", "S", "0", "1994", None, None, "Drama"), ("tt2", "tvEpisode", "E", "E", "0", "1995", None, "30", "Drama"),
              ("tt3", "movie", "M", "M", "0", None, None, "90", None), ("tt4", None, "N", None, None, "2001", None, None, "Crime,Drama")]
    titles = tables.clean_titles(spark.createDataFrame(basics, schemas.RAW_BASICS))
    episodes = tables.clean_episodes(spark.createDataFrame([("tt2", "tt1", "1", "1"), ("tt9", "tt8", "1", None)], schemas.RAW_EPISODES))
    first = tables.clean_ratings(spark.createDataFrame([("tt1", "7.5", "10"), ("tt2", "6.0", "5"), ("tt9", "5.0", "3")], schemas.RAW_RATINGS))
    second = spark.createDataFrame([("tt1", 8.0, 20), ("tt2", None, None), ("tt3", 4.0, -1), ("tt4", 3.0, 2)], first.schema)
    counted, made = counting(titles)
    batch.publish_rated_releases(spark, database, counted, episodes, [first, second])
    assert made.value == len(basics)
    assert releases.live_release(spark, database) == 2
    for release, ratings in ((2, second), (1, first)):
        releases.publish(spark, database, release)
        stored = live(spark, database)
        assert stored["titles"] == multiset(spark_rows(tables.conform_titles(tables.build_titles(titles, ratings))))
        assert stored["episodes"] == multiset(spark_rows(tables.conform_episodes(tables.build_episodes(episodes, titles, ratings))))
