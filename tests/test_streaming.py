"""Streams over sharded inputs, with a stop and restart halfway, equal their batch jobs."""

from __future__ import annotations

import datetime
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs, schemas
from reelhouse.plans import analytics, feed
from reelhouse.sources import lake
from reelhouse.streaming import feeds
from tests.helpers import multiset, spark_rows

SHARDS = 6


def _shards(spark, df, order_col, folder):
    """Write ``df`` as shard files in ``order_col`` order, return them in that order."""
    df.repartitionByRange(SHARDS, order_col).sortWithinPartitions(order_col).write.parquet(folder)
    return sorted(glob.glob(os.path.join(folder, "part-*.parquet")))


def _land(files, source, start):
    """Copy shards into the source folder with increasing modification times (landing order)."""
    for i, f in enumerate(files):
        target = shutil.copy(f, source)
        os.utime(target, (start + i, start + i))


def _run_in_two_stops(files, source, run):
    """Land the first half of the shards, run; land the rest, run again from saved progress."""
    os.makedirs(source, exist_ok=True)
    half = len(files) // 2
    _land(files[:half], source, 1_700_000_000)
    run()
    _land(files[half:], source, 1_700_000_000 + half)
    run()


@pytest.fixture(scope="module")
def feed_shards(spark, small_dir, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("feed"))
    raw = jobs.raw(spark, small_dir, "rating_feed")
    return raw, _shards(spark, raw, "loaded_at", os.path.join(base, "all"))


def _stream(spark, source, schema=schemas.RATING_FEED):
    return feeds.read_stream(spark, source, schema, max_files_per_trigger=1)


def test_latest_ratings_stream_equals_batch(spark, feed_shards, scratch):
    raw, files = feed_shards
    source, log, ckpt = (os.path.join(scratch, x) for x in ("src", "log", "ckpt"))
    _run_in_two_stops(files, source, lambda: feeds.track_latest_ratings(_stream(spark, source), log, ckpt))
    got = feeds.latest_ratings_view(spark, log)
    assert multiset(spark_rows(got)) == multiset(spark_rows(feed.latest_feed_ratings(raw)))


def test_ingest_writes_each_distinct_row_once(spark, feed_shards, scratch):
    raw, files = feed_shards
    source, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    _run_in_two_stops(files, source, lambda: feeds.ingest_feed_to_lake(_stream(spark, source), out, ckpt))
    got = feeds.read_feed_lake(spark, out)
    assert multiset(spark_rows(got)) == multiset(spark_rows(feeds.typed_feed(raw.distinct())))
    assert {p.split("=")[0] for p in os.listdir(out) if not p.startswith(("_", "."))} == {"dump_date"}


def test_ingest_does_not_depend_on_landing_order(spark, feed_shards, scratch):
    raw, files = feed_shards
    source, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    # Shards land newest first: every row is late relative to the ones before it.
    _run_in_two_stops(list(reversed(files)), source,
                      lambda: feeds.ingest_feed_to_lake(_stream(spark, source), out, ckpt))
    got = feeds.read_feed_lake(spark, out)
    assert multiset(spark_rows(got)) == multiset(spark_rows(feeds.typed_feed(raw.distinct())))


def test_replayed_batch_writes_nothing_twice(spark, feed_shards, scratch):
    raw, files = feed_shards
    source, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    os.makedirs(source)
    _land(files, source, 1_700_000_000)
    # Two runs with separate progress folders see the same input twice, as a replay would.
    feeds.ingest_feed_to_lake(_stream(spark, source), out, os.path.join(scratch, "ckpt1"))
    feeds.ingest_feed_to_lake(_stream(spark, source), out, os.path.join(scratch, "ckpt2"))
    got = feeds.read_feed_lake(spark, out)
    assert multiset(spark_rows(got)) == multiset(spark_rows(feeds.typed_feed(raw.distinct())))


def test_dedup_passes_each_distinct_row_once(spark, feed_shards, scratch):
    raw, files = feed_shards
    source, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    _run_in_two_stops(files, source, lambda: feeds.dedup_feed(_stream(spark, source), out, ckpt))
    assert multiset(spark_rows(feeds.read_deduped(spark, out))) == multiset(spark_rows(raw.distinct()))


def test_daily_counts_count_late_rows_in_their_day(spark, feed_shards, scratch):
    raw, files = feed_shards
    source, log, ckpt = (os.path.join(scratch, x) for x in ("src", "log", "ckpt"))
    _run_in_two_stops(list(reversed(files)), source, lambda: feeds.track_daily_counts(_stream(spark, source), log, ckpt))
    late = F.expr("timestampdiff(MICROSECOND, dumped_at, loaded_at)") > 86_400_000_000
    want = raw.groupBy(F.to_date("dumped_at").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.count_distinct("tconst").alias("distinct_titles"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )
    assert multiset(spark_rows(feeds.daily_counts_view(spark, log))) == multiset(spark_rows(want))


def test_genre_stats_stream_equals_batch_rollup(spark, small_dir, feed_shards, scratch):
    raw, files = feed_shards
    titles_lake = os.path.join(scratch, "lake")
    lake.write_titles(jobs.build_titles(spark, small_dir), titles_lake)
    titles = lake.read_titles(spark, titles_lake)
    source, rollup, ckpt = (os.path.join(scratch, x) for x in ("src", "rollup", "ckpt"))
    _run_in_two_stops(files, source,
                      lambda: feeds.track_genre_stats(_stream(spark, source), titles, rollup, ckpt))
    merged = feed.merge_latest_ratings(titles, feed.latest_feed_ratings(raw))
    serving_like = merged.withColumn("has_rating", F.col("has_rating").cast("tinyint")).withColumn(
        "decade", F.coalesce("decade", F.lit(0)))
    want = analytics.genre_decade_stats(serving_like)
    assert multiset(spark_rows(feeds.genre_stats_view(spark, rollup))) == multiset(spark_rows(want))


def test_only_titles_with_a_newer_snapshot_change(spark, scratch, monkeypatch):
    monkeypatch.setattr(feeds, "FOLD_EVERY", 2)
    day = lambda k: datetime.datetime(2025, 1, k)
    batches = [[("tt1", 2, "7.0"), ("tt2", 2, "6.0")], [("tt1", 1, "9.0"), ("tt3", 1, None)], [("tt2", 3, "n/a")],
               [("tt1", 2, "7.0"), ("tt3", 2, "5.0")], [("tt2", 2, "6.0"), ("tt1", 4, "8.0")]]
    changed = []
    for k, rows in enumerate(batches):
        batch = spark.createDataFrame([(t, r, "1", day(d), day(d), "f") for t, d, r in rows], schemas.RATING_FEED)
        newer = feeds.newer_snapshots(batch, scratch, k)
        assert "Python" not in newer._jdf.queryExecution().toString()
        changed.append({(r.tconst, r.old and r.old.averageRating, r.new.averageRating) for r in newer.collect()})
    assert changed == [{("tt1", None, "7.0"), ("tt2", None, "6.0")}, {("tt3", None, None)}, {("tt2", "6.0", "n/a")},
                       {("tt3", None, "5.0")}, {("tt1", "7.0", "8.0")}]
