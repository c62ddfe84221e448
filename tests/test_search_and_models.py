"""Name search and duplicate candidates against brute force; the rating model against
its held-out bound; clusters and forecasts against their own definitions."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs, schemas
from reelhouse.functions.text import normalize_text
from reelhouse.plans import modeling, search, tables
from tests.helpers import counting


def _titles(spark, rows):
    b = spark.createDataFrame(rows, schemas.RAW_BASICS)
    r = spark.createDataFrame([], schemas.RAW_RATINGS)
    return tables.build_titles(tables.clean_titles(b), tables.clean_ratings(r))


def test_find_titles_ignores_case_space_and_composition(spark):
    rows = [
        ("tt1", "tvEpisode", "Episode #1.1", None, "0", "2001", None, None, None),
        ("tt2", "tvEpisode", "EPISODE   #1.1", "x", "0", "2001", None, None, None),
        ("tt3", "tvEpisode", "Other", " episode #1.1\t", "0", "2001", None, None, None),
        ("tt4", "movie", "Café", "Café", "0", "2001", None, None, None),
        ("tt5", "movie", "Cafe", "Cafe", "0", "2001", None, None, None),
        ("tt6", "movie", "Episode #1.10", None, "0", "2001", None, None, None),
    ]
    titles = _titles(spark, rows)
    assert sorted(r.tconst for r in search.find_titles_by_name(titles).collect()) == ["tt1", "tt2", "tt3"]
    assert sorted(r.tconst for r in search.find_titles_by_name(titles, "CAFÉ").collect()) == ["tt4"]
    assert search.find_titles_by_name(titles, "   ").count() == 0


def test_find_titles_matches_brute_force(spark, small_dir):
    titles = jobs.build_titles(spark, small_dir)
    key = normalize_text("  episode #1.1 ")
    want = sorted(r.tconst for r in titles.collect()
                  if normalize_text(r.primary_title) == key or normalize_text(r.original_title) == key)
    assert sorted(r.tconst for r in search.find_titles_by_name(titles).collect()) == want


def test_same_name_titles_match_brute_force(spark, small_dir):
    clean = jobs.clean_titles(spark, small_dir)
    groups = defaultdict(set)
    for r in clean.where(F.col("start_year").isNotNull()).collect():
        groups[(normalize_text(r.primary_title), r.title_type, r.start_year)].add(r.tconst)
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {(r.name_key, r.title_type, r.start_year): (r.title_count, r.tconsts)
           for r in search.same_name_titles(clean).collect()}
    assert got == {k: (len(v), v) for k, v in want.items()}


def test_rating_model_beats_mean_on_holdout(spark, data_dir):
    titles = jobs.build_titles(spark, os.path.join(data_dir, "sf0.01")).cache()
    pred = modeling.predict_missing_ratings(titles)
    assert pred.count() == titles.count()
    bad = pred.where((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 10)).count()
    assert bad == 0
    (q,) = modeling.holdout_rmse(pred, titles).collect()
    assert q.holdout_titles > 0 and q.model_rmse <= 0.97 * q.mean_rmse
    titles.unpersist()


def test_clusters_cover_every_title(spark, small_dir):
    titles = jobs.build_titles(spark, small_dir)
    clusters = modeling.title_clusters(titles, k=5)
    assert clusters.count() == titles.count()
    assert clusters.select("tconst").distinct().count() == titles.count()
    assert {r.cluster for r in clusters.collect()} <= set(range(5))


@pytest.mark.parametrize("field, values", [("average_rating", (3.0, 9.0)), ("num_votes", (10, 100_000)), ("runtime_minutes", (5, 180)),
                                           ("start_year", (1930, 2020)), ("genres", (["War"], ["Music"]))])
def test_clusters_tell_titles_apart_by_each_field(spark, field, values):
    alike = dict(average_rating=6.0, num_votes=500, runtime_minutes=90, start_year=2000, genres=["Drama"])
    rows = [(f"tt{i}", *{**alike, field: values[i % 2]}.values()) for i in range(20)]
    titles = spark.createDataFrame(rows, "tconst string, average_rating float, num_votes int, runtime_minutes int, start_year int, genres array<string>")
    found = {r.tconst: r.cluster for r in modeling.title_clusters(titles, k=2).collect()}
    assert len({found[f"tt{i}"] for i in range(0, 20, 2)}) == len({found[f"tt{i}"] for i in range(1, 20, 2)}) == 1
    assert found["tt0"] != found["tt1"]


def test_votes_forecast_follows_a_straight_line(spark):
    # Made-up feed rows for the test: votes grow by exactly 10 a day.
    rows = [("tt1", "7.0", str(100 + 10 * d), f"2025-01-{1 + d:02d} 06:00:00", f"2025-01-{1 + d:02d} 07:00:00", "s")
            for d in range(5)] + [("tt2", "7.0", "50", "2025-01-01 06:00:00", "2025-01-01 07:00:00", "s")]
    feed = spark.createDataFrame(rows, "tconst string, averageRating string, numVotes string, d string, l string, "
                                       "source_file string").select(
        "tconst", "averageRating", "numVotes", F.to_timestamp_ntz("d").alias("dumped_at"),
        F.to_timestamp_ntz("l").alias("loaded_at"), "source_file")
    got = {r.tconst: r for r in modeling.votes_forecast(feed, weeks_ahead=1).collect()}
    assert got["tt1"].forecast_votes == 140 + 70 and abs(got["tt1"].votes_per_day - 10) < 1e-6
    assert got["tt2"].forecast_votes == 50 and got["tt2"].snapshots == 1


@pytest.mark.parametrize("learn", [modeling.title_clusters, lambda titles: modeling.predict_missing_ratings(titles, max_iter=2)])
def test_titles_are_built_once_for_all_learning_steps(spark, small_dir, learn):
    titles, made = counting(jobs.build_titles(spark, small_dir))
    rows = learn(titles).count()
    assert made.value == rows > 0
