"""The main reports on small made-up serving tables, with results worked out by hand."""

from __future__ import annotations

import math

import pytest

from reelhouse import schemas
from reelhouse.plans import analytics, quality


def serving(spark, schema, rows, **defaults):
    return spark.createDataFrame([tuple((defaults | row).get(name) for name in schema.names) for row in rows], schema)


def movies(spark, *rows):
    return serving(spark, schemas.SERVING_TITLES, [{"tconst": f"tt{i:03}"} | row for i, row in enumerate(rows)], title_type="movie", primary_title="M",
                   original_title="", is_adult=0, decade=1990, genres=[], has_rating=1, average_rating=7.0, num_votes=1000)


def episodes(spark, *rows):
    return serving(spark, schemas.SERVING_EPISODES, [{"episode_tconst": f"tt{i:03}"} | row for i, row in enumerate(rows)], parent_tconst="tt9",
                   season_number=1, episode_number=1, decade=1990)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_movies_cut_ties_by_id_and_need_a_thousand_votes(spark):
    shelf = [dict(primary_title=f"m{i}", average_rating=8.0) for i in range(11)]
    other = [dict(primary_title="few", average_rating=9.9, num_votes=999), dict(primary_title="show", title_type="tvSeries"),
             dict(primary_title="undated", decade=0, average_rating=None, has_rating=0)]
    got = rows(analytics.top_movies_per_decade(movies(spark, *shelf, *other)))
    assert [r[:2] for r in got] == [(1990, f"m{i}") for i in range(10)] + [(0, "undated")]


def test_trend_rounds_halves_to_even_and_leaves_unknown_decades_out(spark):
    table = movies(spark, dict(average_rating=7.0), dict(average_rating=7.25), dict(decade=0), dict(decade=2000, average_rating=math.nan),
                   dict(decade=2010, has_rating=0, average_rating=None))
    first, second = rows(analytics.rating_trend(table))
    assert first == ("movie", 1990, 7.12, 2)  # the mean is 7.125
    assert second[1] == 2000 and math.isnan(second[2])


def test_genre_popularity_is_a_mean_of_decade_means(spark):
    table = movies(spark, dict(genres=["War"], average_rating=4.0), dict(genres=["War", "Sea"], average_rating=6.0),
                   dict(genres=["War"], decade=0, average_rating=8.0), dict(genres=["Sea"], has_rating=0, average_rating=None))
    assert rows(analytics.genre_popularity(analytics.genre_decade_stats(table))) == [("War", 3, 6.5), ("Sea", 1, 6.0)]


def test_best_series_need_ten_rated_episodes_and_keep_orphans_together(spark):
    ten = [dict(series_title="Ten", average_rating=8.0, num_votes=5)] * 10
    nine = [dict(series_title="Nine", average_rating=9.0, num_votes=5)] * 9 + [dict(series_title="Nine")]
    orphans = [dict(parent_tconst=f"tt8{i}", average_rating=8.0, num_votes=None) for i in range(10)]
    assert rows(analytics.best_series(episodes(spark, *ten, *nine, *orphans))) == [("Ten", 10, 8.0, 50), (None, 10, 8.0, None)]


def test_season_trend_counts_unrated_episodes(spark):
    table = episodes(spark, dict(average_rating=6.0), dict(), dict(season_number=0), dict(parent_tconst="tt8", average_rating=1.0))
    assert rows(analytics.season_trend(table, "tt9")) == [(0, None, 1), (1, 6.0, 2)]


def test_type_and_decade_means_are_not_rounded(spark):
    table = movies(spark, dict(average_rating=7.0), dict(average_rating=7.25), dict(decade=0), dict(title_type="", average_rating=5.0))
    assert rows(analytics.rating_by_type_decade_serving(table)) == [("", 1990, 5.0, 1), ("movie", 0, 7.0, 1), ("movie", 1990, 7.125, 2)]


@pytest.mark.parametrize("minutes", [(59, 60), (89, 90), (119, 120), (179, 180)])
def test_runtime_buckets_part_at_their_bounds(spark, minutes):
    table = movies(spark, *(dict(runtime_minutes=m) for m in minutes), dict(runtime_minutes=None))
    assert [r[2] for r in rows(analytics.runtime_buckets(table))] == [1, 1]


def test_columns_of_an_empty_dump_are_profiled(spark):
    empty = spark.createDataFrame([], "tconst string, name string")
    rows = quality.profile_columns({"one": empty}).collect()
    assert {(r.column_name, r.row_count, r.null_count, r.distinct_count, r.top_value, r.top_count) for r in rows} == {("tconst", 0, 0, 0, None, 0), ("name", 0, 0, 0, None, 0)}


def test_values_are_profiled_without_sorting_them(spark):
    plan = quality.profile_columns({"one": spark.createDataFrame([("a", "b")], "tconst string, name string")})._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" not in plan
