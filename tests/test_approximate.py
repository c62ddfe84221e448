"""Approximate reports within their stated bounds, checked against exact brute force."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import approximate


@pytest.fixture(scope="module")
def mid_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _check_quantiles(groups, result, key, probs, names):
    assert {r[key] for r in result} == set(groups)
    for r in result:
        values = sorted(groups[r[key]])
        n = len(values)
        assert r["n"] == n
        for p, name in zip(probs, names):
            q = r[name]
            assert q in values
            if n < 100:
                assert q == values[max(1, math.ceil(p * n - 1e-9)) - 1]
            else:
                assert sum(v <= q for v in values) >= (p - 0.01) * n
                assert sum(v >= q for v in values) >= (1 - p - 0.01) * n


def test_rating_quantiles_within_rank_error(spark, mid_dir):
    titles = jobs.build_titles(spark, mid_dir)
    rated = titles.where(F.col("has_rating") & ~F.isnan("average_rating")).select("title_type", "average_rating")
    groups = defaultdict(list)
    for t, v in rated.collect():
        groups[t].append(v)
    result = [r.asDict() for r in approximate.approx_rating_quantiles(titles).collect()]
    _check_quantiles(groups, result, "title_type", [0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"])


def test_vote_percentiles_within_rank_error(spark, mid_dir):
    titles = jobs.build_titles(spark, mid_dir)
    groups = defaultdict(list)
    for d, v in titles.where(F.col("num_votes").isNotNull()).select("decade", "num_votes").collect():
        groups[d].append(v)
    result = [r.asDict() for r in approximate.approx_vote_percentiles(titles).collect()]
    _check_quantiles(groups, result, "decade", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def test_small_groups_are_exact_nearest_rank(spark):
    rows = [("a", float(v)) for v in [5, 1, 3, 2, 4]] + [("b", 7.0)] + [(None, 2.0), (None, 9.0)]
    df = spark.createDataFrame(rows, "title_type string, average_rating float").select(
        "*", F.lit(True).alias("has_rating"))
    got = {r.title_type: r for r in approximate.approx_rating_quantiles(df).collect()}
    assert (got["a"].p25, got["a"].p50, got["a"].p75, got["a"].p90) == (2.0, 3.0, 4.0, 5.0)
    assert (got["b"].n, got["b"].p50) == (1, 7.0)
    assert (got[None].p25, got[None].p50, got[None].p90) == (2.0, 2.0, 9.0)


def test_daily_active_titles(spark, mid_dir):
    feed = jobs.raw(spark, mid_dir, "rating_feed")
    exact = defaultdict(set)
    rows = Counter()
    for t, d in feed.select("tconst", F.to_date("dumped_at")).collect():
        exact[d].add(t)
        rows[d] += 1
    got = approximate.approx_daily_active_titles(feed).collect()
    assert {r.dump_date for r in got} == set(exact)
    for r in got:
        true = len(exact[r.dump_date])
        assert r.rows == rows[r.dump_date]
        if true < 1000:
            assert r.approx_titles == true
        else:
            assert abs(r.approx_titles - true) <= 0.05 * true


def test_frequent_titles_bounds(spark, mid_dir):
    titles = jobs.clean_titles(spark, mid_dir)
    counts = Counter(r[0] for r in titles.select("primary_title").collect())
    n = sum(counts.values())
    got = {r.primary_title: r.approx_count for r in approximate.approx_frequent_titles(titles).collect()}
    for text, c in counts.items():
        if c > 0.001 * n:
            assert text in got
        if c < 0.0005 * n:
            assert text not in got
    for text, approx in got.items():
        assert counts[text] - 0.0005 * n <= approx <= counts[text]


def test_frequent_items_with_tiny_summary(spark):
    # Many partitions and a summary far smaller than the distinct count.
    from reelhouse.operators.sketches import frequent_items

    items = ["hot"] * 400 + ["warm"] * 150 + [f"cold{i}" for i in range(450)]
    df = spark.createDataFrame([(x,) for x in items], "primary_title string").repartition(7)
    got = {r.primary_title: r.approx_count for r in frequent_items(df, "primary_title", 9).collect()}
    n = len(items)
    assert 400 - n / 10 <= got["hot"] <= 400
    assert 150 - n / 10 <= got.get("warm", 0) <= 150


def _binomial_interval(m, p, mass=0.999):
    logs = [math.lgamma(m + 1) - math.lgamma(k + 1) - math.lgamma(m - k + 1)
            + (k * math.log(p) if k else 0.0) + ((m - k) * math.log1p(-p) if m - k else 0.0)
            for k in range(m + 1)]
    cdf, lo, hi, tail = 0.0, None, m, (1 - mass) / 2
    for k, lp in enumerate(logs):
        cdf += math.exp(lp)
        if lo is None and cdf > tail:
            lo = k
        if cdf >= 1 - tail:
            hi = k
            break
    return lo, hi


def test_sample_sizes_within_binomial_bounds_and_repeatable(spark, mid_dir):
    titles = jobs.build_titles(spark, mid_dir)
    sizes = Counter(r[0] for r in titles.select("title_type").collect())
    sample = approximate.sample_titles_by_type(titles, 0.01, seed=42)
    kept = Counter(r[0] for r in sample.select("title_type").collect())
    for t, m in sizes.items():
        lo, hi = _binomial_interval(m, 0.01)
        assert lo <= kept.get(t, 0) <= hi, (t, m, kept.get(t, 0))
    again = approximate.sample_titles_by_type(titles.repartition(3), 0.01, seed=42)
    assert sorted(r.tconst for r in sample.collect()) == sorted(r.tconst for r in again.collect())
    source = {r.tconst: r for r in titles.collect()}
    for r in sample.collect():
        assert r == source[r.tconst]


def test_delay_profile_within_rank_error(spark, mid_dir):
    feed = jobs.raw(spark, mid_dir, "rating_feed")
    delay = F.floor(F.expr("timestampdiff(MICROSECOND, dumped_at, loaded_at)") / 1_000_000).cast("long")
    groups = defaultdict(list)
    for d, v in feed.select(F.to_date("dumped_at"), delay).collect():
        groups[d].append(v)
    result = [dict(r.asDict(), n=r["rows"]) for r in approximate.late_feed_delay_profile(feed).collect()]
    _check_quantiles(groups, result, "dump_date", [0.5, 0.9, 0.99], ["p50_delay", "p90_delay", "p99_delay"])
