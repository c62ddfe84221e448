"""Stored blocks, files that a genre search leaves unread, and merged small files."""

from __future__ import annotations

import glob
import math
import os

import pytest

from reelhouse import jobs, schemas
from reelhouse.sources import blocks, compaction, lake, rewrite
from tests.helpers import multiset, spark_rows
from tests.test_daily import Stopped, files, stop_after


def scan_metric(df, name: str) -> int:
    """A figure of the first scan in an executed plan without shuffles."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.collectLeaves().head().metrics().apply(name).value()


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("blocks"))
    titles = jobs.conform_titles(spark, os.path.join(data_dir, "sf0.001")).cache()
    index = blocks.write_blocks(titles, f"{root}/titles", f"{root}/index", schemas.TITLES_PARTITIONS, schemas.TITLES_SORT_KEY, 20)
    return titles, f"{root}/titles", f"{root}/index", index


def test_blocks_are_bounded_and_their_ranges_right(spark, stored):
    titles, path, _, index = stored
    assert multiset(spark_rows(lake.with_empty_types(lake.read_table(spark, path, titles.schema)))) == multiset(spark_rows(titles))
    held = {}
    for row in titles.collect():
        held.setdefault((row.title_type or None, row.decade), []).append(row)
    found = {}
    for row in index.collect():
        found.setdefault((row.title_type, row.decade), []).append(row)
    assert held.keys() == found.keys()
    for place, parts in found.items():
        rows = sorted(held[place], key=lambda r: r.tconst)
        for part in sorted(parts, key=lambda r: r.first_id):
            mine, rows = rows[: part.row_count], rows[part.row_count :]
            ratings = [r.average_rating for r in mine if r.average_rating is not None and not math.isnan(r.average_rating)] or [None]
            votes = [r.num_votes for r in mine if r.num_votes is not None] or [None]
            assert part.row_count <= 20 and (part.first_id, part.last_id) == (mine[0].tconst, mine[-1].tconst)
            assert (part.min_rating, part.max_rating, part.min_votes, part.max_votes) == (min(ratings), max(ratings), min(votes), max(votes))
        assert not rows


def test_filters_skip_blocks_and_files(spark, stored):
    titles, path, index_path, index = stored
    most = max(r.max_votes or 0 for r in index.collect())
    popular = lake.read_table(spark, path, titles.schema).where(f"num_votes >= {most}")
    assert 0 < scan_metric(popular, "numOutputRows") < titles.count() / 2
    for genre in ("Film-Noir", "Drama", "drama", "", "no such genre"):
        found = blocks.titles_of_genre(spark, path, index_path, titles.schema, genre)
        assert multiset(spark_rows(found)) == multiset(r for r in spark_rows(titles) if genre in r[8])
    all_files = len(glob.glob(f"{path}/*/*/*.parquet"))
    assert scan_metric(blocks.titles_of_genre(spark, path, index_path, titles.schema, "Film-Noir"), "numFiles") < all_files / 2


def test_files_that_came_after_the_index_are_read(spark, stored, scratch):
    titles, _, _, _ = stored
    some = titles.where("array_contains(genres, 'Film-Noir')")
    blocks.write_blocks(titles.subtract(some), f"{scratch}/t", f"{scratch}/i", schemas.TITLES_PARTITIONS, schemas.TITLES_SORT_KEY, 50)
    assert blocks.titles_of_genre(spark, f"{scratch}/t", f"{scratch}/i", titles.schema, "Film-Noir").isEmpty()
    lake.write_sorted(some, f"{scratch}/t", schemas.TITLES_PARTITIONS, schemas.TITLES_SORT_KEY, mode="append")
    assert blocks.titles_of_genre(spark, f"{scratch}/t", f"{scratch}/i", titles.schema, "Film-Noir").count() == some.count()


def test_compaction_survives_a_stop(spark, scratch, monkeypatch):
    rows = spark.range(4000).selectExpr("id", "sha2(string(id), 256) as text", "int(id % 3) as day")
    path, schema = f"{scratch}/small", rows.schema
    for k in range(8):
        rows.where(f"id % 8 = {k} and (day < 2 or {k} = 0)").repartition("day").write.mode("append").partitionBy("day").parquet(path)
    want = multiset(spark_rows(lake.read_table(spark, path, schema)))
    whole = {f for f in files(path) if "day=2" in f}
    with monkeypatch.context() as patch:
        stop_after(patch, rewrite, "empty_partitions", calls=0)
        with pytest.raises(Stopped):
            compaction.compact(spark, path, schema, ["day"], target_bytes=50_000)
    compaction.compact(spark, path, schema, ["day"], target_bytes=50_000)
    assert multiset(spark_rows(lake.read_table(spark, path, schema))) == want
    now = files(path)
    for day in range(3):
        mine = [os.path.getsize(f) for f in now if f"day={day}" in f]
        assert 1 <= len(mine) <= -(-sum(mine) // 50_000)
    assert {f for f in now if "day=2" in f} == whole and len(now) < 12
    compaction.compact(spark, path, schema, ["day"], target_bytes=50_000)
    assert files(path) == now
