"""What cleaning, building and conforming promise, on a made-up catalogue of odd rows."""

from __future__ import annotations

import pytest

from reelhouse import schemas
from reelhouse.plans import tables

#: A harbour soap with its episodes, among them one without a title row and one without a series.
SOAP = [
    dict(tconst="tt700", titleType="tvSeries", primaryTitle="Harbour Lights", startYear="1979", genres="Soap,Drama"),
    dict(tconst="tt701", titleType="tvEpisode", primaryTitle="Low Tide", startYear="1981"),
]
EPISODES = [
    dict(tconst="tt701", parentTconst="tt700", seasonNumber=" 3", episodeNumber="20417"),
    dict(tconst="tt702", parentTconst="tt700", seasonNumber="S3", episodeNumber="2147483648"),
    dict(tconst="tt703", parentTconst="tt799", seasonNumber="1", episodeNumber="1"),
    dict(tconst="tt704", seasonNumber="1", episodeNumber="2"),
]


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def titles(spark, *rows):
    return tables.clean_titles(frame(spark, schemas.RAW_BASICS, rows))


def by_id(df, key="tconst"):
    return {row[key]: row for row in df.collect()}


@pytest.mark.parametrize("text, number", [("+2001", 2001), ("\t88\n", 88), ("-5", -5), ("007", 7), ("90.0", None), ("1h30", None),
                                          ("", None), ("2147483647", 2147483647), ("2147483648", None), ("88\u0085", None)])
def test_runtime_is_read_as_a_whole_number_or_not_at_all(spark, text, number):
    row = titles(spark, dict(tconst="tt5", primaryTitle="Salt", runtimeMinutes=text)).first()
    assert row.runtime_minutes == number


def test_titles_need_an_id_and_a_name_but_nothing_else(spark):
    got = titles(spark, dict(tconst="tt10", primaryTitle=""), dict(tconst="tt11", originalTitle="Sal"), dict(primaryTitle="Nobody's"))
    (row,) = got.collect()
    assert row.asDict() == dict.fromkeys(schemas.CLEAN_TITLES.names) | {"tconst": "tt10", "primary_title": "", "genres": []}


def test_one_row_stays_of_each_id_whatever_the_order(spark):
    rows = [dict(tconst="tt20", primaryTitle=name, startYear=year) for name, year in (("Ebb", "1960"), ("Flow", "1961"), (None, "1962"), ("Ebb", "1960"))]
    (one,), (other,) = titles(spark, *rows).collect(), titles(spark, *reversed(rows)).collect()
    assert one == other and one.primary_title in ("Ebb", "Flow")


def test_episodes_take_names_and_decade_from_their_series(spark):
    ratings = tables.clean_ratings(frame(spark, schemas.RAW_RATINGS, [dict(tconst="tt702", averageRating="6.4", numVotes="1,234")]))
    cleaned = tables.clean_episodes(frame(spark, schemas.RAW_EPISODES, EPISODES))
    got = by_id(tables.build_episodes(cleaned, titles(spark, *SOAP), ratings), "episode_tconst")
    assert set(got) == {"tt701", "tt702", "tt703"}
    seen = {k: (r.episode_title, r.series_title, r.decade, r.season_number, r.episode_number) for k, r in got.items()}
    assert seen == {
        "tt701": ("Low Tide", "Harbour Lights", 1970, 3, 20417),
        "tt702": (None, "Harbour Lights", 1970, None, None),
        "tt703": (None, None, None, 1, 1),
    }
    assert got["tt702"].average_rating == pytest.approx(6.4) and got["tt702"].num_votes is None


def test_serving_titles_have_defaults_and_rejects_name_their_column(spark):
    rows = [dict(tconst="tt30", primaryTitle="Plain"), dict(tconst="tt31", primaryTitle="Future", endYear="65536"),
            dict(tconst="tt32", primaryTitle="Edge", endYear="65535", isAdult="1")]
    ratings = tables.clean_ratings(frame(spark, schemas.RAW_RATINGS, [dict(tconst="tt32", averageRating="NaN", numVotes="0")]))
    lake = tables.build_titles(titles(spark, *rows), ratings)
    served = by_id(tables.conform_titles(lake))
    assert [(f.name, f.dataType) for f in tables.conform_titles(lake).schema] == [(f.name, f.dataType) for f in schemas.SERVING_TITLES]
    assert {k: (r.title_type, r.original_title, r.decade, r.is_adult, r.has_rating) for k, r in served.items()} == {
        "tt30": ("", "", 0, 0, 0), "tt32": ("", "", 0, 1, 1)}
    assert [(r.tconst, r.column) for r in tables.titles_quarantine(lake).collect()] == [("tt31", "end_year")]
