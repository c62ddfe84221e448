"""Segmented neighbour operators against brute force, with one key holding most rows
so that it spans several tasks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelhouse.operators.sequence import later_minimum, segments, with_neighbour


def _rows(seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(3000):  # the hot key
        rows.append(("hot", rng.randrange(500), rng.randrange(1000), rng.choice([None, 1, 2])))
    for k in range(40):
        for i in range(rng.randrange(1, 6)):
            rows.append((f"k{k}", rng.randrange(500), rng.randrange(1000), rng.choice([None, 1, 2])))
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "key string, t int, u int, v int")


def test_hot_key_spans_several_segments(spark):
    tagged = segments(_df(spark, _rows()), "key", ["t", "u"])
    spans = tagged.where(F.col("key") == "hot").select("__seg").distinct().count()
    assert spans > 1


def test_previous_and_next_match_brute_force(spark):
    rows = _rows()
    df = _df(spark, rows)
    # Distinct (t, u) per key so the order is total.
    df = df.dropDuplicates(["key", "t", "u"])
    got_prev = {(r.key, r.t, r.u): (r.prev_exists, r.prev_v, r.prev_t)
                for r in with_neighbour(df, "key", ["t", "u"], ["v", "t"]).collect()}
    got_next = {(r.key, r.t, r.u): (r.next_exists, r.next_v)
                for r in with_neighbour(df, "key", ["t", "u"], ["v"], previous=False, prefix="next_").collect()}
    seen = {}
    for r in df.collect():
        seen[(r.key, r.t, r.u)] = r.v
    for key in {k for k, _, _ in seen}:
        ordered = sorted((t, u, v) for (k, t, u), v in seen.items() if k == key)
        for i, (t, u, v) in enumerate(ordered):
            prev = ordered[i - 1] if i > 0 else None
            nxt = ordered[i + 1] if i + 1 < len(ordered) else None
            assert got_prev[(key, t, u)] == ((True, prev[2], prev[0]) if prev else (False, None, None))
            assert got_next[(key, t, u)] == ((True, nxt[2]) if nxt else (False, None))


def test_later_minimum_matches_brute_force(spark):
    rows = _rows(5)
    df = _df(spark, rows)
    got = later_minimum(df, "key", F.col("t"), "u", "later_u").collect()
    assert len(got) == len(rows)
    for r in got:
        later = [u for k, t, u, _ in rows if k == r.key and t > r.t]
        assert r.later_u == (min(later) if later else None)
