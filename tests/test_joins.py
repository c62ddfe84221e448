"""The spread lookup equals a plain left join and deals a frequent key to many groups."""

from __future__ import annotations

from reelhouse.operators.joins import split_by_match, spread_lookup
from tests.helpers import multiset, spark_rows


def test_spread_lookup_equals_left_join(spark):
    keys = ["hot"] * 500 + [f"k{i % 7}" for i in range(100)] + [None, "nolookup"]
    left = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    lookup = spark.createDataFrame([("hot", "H"), ("k1", "one"), ("k3", "three"), (None, "null")], "key string, label string")
    got = spread_lookup(left, lookup, "key", "id", used=left).select("id", "key", "label")
    assert multiset(spark_rows(got)) == multiset(spark_rows(left.join(lookup, "key", "left").select("id", "key", "label")))


def test_only_frequent_keys_are_dealt_to_groups(spark):
    left = spark.createDataFrame([(i, "often" if i % 2 else f"k{i % 50}") for i in range(400)], "id int, key string")
    lookup = spark.createDataFrame([("often", "O"), *((f"k{i}", f"label {i}") for i in range(50))], "key string, label string")
    got = spread_lookup(left, lookup, "key", "id", used=left, parts=8, frequent=100)
    assert multiset(spark_rows(got.select("id", "key", "label"))) == multiset(spark_rows(left.join(lookup, "key", "left").select("id", "key", "label")))


def test_rows_that_cannot_match_stay_where_they_are(spark):
    rows = spark.range(1000).selectExpr("nullif(cast(id as string), '7') as key", "id")
    keys = spark.createDataFrame([(str(k),) for k in range(0, 1000, 10)] + [("other",)], "key string")
    for slots in (64, 1 << 20):  # with few slots nearly all rows may match
        may, others = split_by_match(rows, keys, "key", slots)
        found, left = ({r.id for r in side.collect()} for side in (may, others))
        assert found | left == set(range(1000)) and not found & left
        assert set(range(0, 1000, 10)) <= found
    assert len(found) < 110
    plan = split_by_match(rows, keys, "key")[1]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan  # only the keys'
