"""Approximate aggregates with stated error.

* ``grouped_quantiles``: Spark's ``percentile_approx`` (a Greenwald-Khanna summary,
  merged across tasks) with rank error 1/accuracy; small groups come out exact.
* ``distinct_per_group``: theta sketches, which count exactly until they are full.
* ``frequent_items``: Misra-Gries summaries built per partition and merged, with a
  count error of at most N/(k+1) and no false negatives above that error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grouped_quantiles(
    df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Per group: n and one value per probability, each a value present in the group."""
    found = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, list(probs), accuracy).alias("__q")
    )
    return found.select(*group, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])


def distinct_per_group(df: DataFrame, group: Sequence[str], item: str, log_size: int = 15) -> DataFrame:
    """Per group: row count and distinct-item estimate, exact up to 2^``log_size`` items."""
    sketch = F.theta_sketch_agg(item, log_size)
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"), F.theta_sketch_estimate(sketch).cast("long").alias("approx_count")
    )


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Reduce exact counts to at most k counters, each undercounting by the same amount."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def frequent_items(df: DataFrame, item: str, k: int) -> DataFrame:
    """Per-item lower-bound counts from merged Misra-Gries summaries of size k.

    Each partition keeps at most k counters; the summaries are summed by item in a
    shuffle of at most k rows per partition.  Every returned count is at most the
    true count and at least the true count minus N/(k+1).
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for pdf in batches:
            vc = pdf[item].value_counts(dropna=True)
            total = vc if total is None else total.add(vc, fill_value=0)
            if len(total) > 4 * k:
                total = _misra_gries(total, k)
        if total is None or total.empty:
            return
        reduced = _misra_gries(total, k)
        yield pd.DataFrame({item: reduced.index.astype(object), "count": reduced.values.astype("int64")})

    schema = f"`{item}` string, count long"
    summaries = df.select(item).where(F.col(item).isNotNull()).mapInPandas(summarize, schema)
    return summaries.groupBy(item).agg(F.sum("count").cast("long").alias("approx_count"))


def bernoulli_sample(df: DataFrame, key: Column, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row key and the seed, so it does not depend on how the
    input is partitioned or on task retries: the same seed gives the same sample.
    """
    bits = 1 << 53
    u = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(bits)).cast("double")) / float(bits)
    return df.where(u < F.lit(float(fraction)))
