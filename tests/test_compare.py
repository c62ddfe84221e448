"""Comparing two versions of a table by key."""

from __future__ import annotations

from reelhouse.plans import compare


def test_change_records(spark):
    old = spark.createDataFrame(
        [("same", "x", None), ("same", "x", None), ("gone", "x", "1"), ("edited", None, "1"), ("two", "a", "1"),
         ("two", "b", "2"), ("crossed", "a", "1"), ("crossed", "b", "2"), (None, "x", "1")], "id string, b string, a string")
    new = spark.createDataFrame(
        [("1", "two", "a"), ("2", "two", "b"), ("2", "two", "b"), (None, "same", "x"), ("2", "edited", ""),
         ("1", "added", None), ("2", "crossed", "a"), ("1", "crossed", "b")], "a string, id string, b string")
    got = {r.id: (r.change, r.changed_columns) for r in compare.change_records(old, new, "id").collect()}
    assert got == {"gone": ("delete", []), "added": ("insert", []), "edited": ("update", ["b", "a"]), "crossed": ("update", [])}
    assert compare.change_records(old.limit(0), new.limit(0), "id").count() == 0


def test_disagreements(spark):
    nan, kind = float("nan"), "id string, votes int, rating float, genres array<string>"
    expected = spark.createDataFrame(
        [("same", None, nan, ["a", "b"]), ("missing", 1, 1.0, []), ("repeated", 1, 1.0, None), ("zero", None, nan, []),
         ("order", 1, None, ["a", "b"])], kind)
    stored = spark.createDataFrame(
        [("same", None, nan, ["a", "b"]), ("repeated", 1, 1.0, None), ("repeated", 2, 1.0, None), ("zero", 0, None, []),
         ("order", 1, None, ["b", "a"]), ("left over", 1, 1.0, [])], kind)
    got = {r.id: tuple(r)[1:] for r in compare.disagreements(expected, stored, "id").collect()}
    assert got == {
        "missing": (1, 0, []), "left over": (0, 1, []), "repeated": (1, 2, ["votes"]),
        "zero": (1, 1, ["votes", "rating"]), "order": (1, 1, ["genres"]),
    }
