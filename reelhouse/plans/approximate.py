"""Approximate reports with stated error bounds, and a seeded title sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators import sketches


def approx_rating_quantiles(lake_titles: DataFrame) -> DataFrame:
    """Per type: n and ratings at the 25/50/75/90th percentile, rank error within 1%."""
    rated = lake_titles.where(F.col("has_rating") & ~F.isnan("average_rating"))
    return sketches.grouped_quantiles(
        rated, ["title_type"], "average_rating", [0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"]
    ).select("title_type", "n", "p25", "p50", "p75", "p90")


def approx_vote_percentiles(lake_titles: DataFrame) -> DataFrame:
    """Per decade: n and vote counts at the 50/90/99th percentile, rank error within 1%."""
    voted = lake_titles.where(F.col("num_votes").isNotNull())
    return sketches.grouped_quantiles(
        voted, ["decade"], "num_votes", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    ).select("decade", "n", "p50", "p90", "p99")


def approx_daily_active_titles(feed: DataFrame) -> DataFrame:
    """Per dump day: rows and distinct titles (a theta sketch, exact up to 32,768 titles)."""
    days = feed.select(F.to_date("dumped_at").alias("dump_date"), "tconst")
    return sketches.distinct_per_group(days, ["dump_date"], "tconst").select(
        "dump_date", "rows", F.col("approx_count").alias("approx_titles")
    )


def approx_frequent_titles(clean_titles: DataFrame, report_share: float = 0.001,
                           floor_share: float = 0.0005) -> DataFrame:
    """Primary titles used by more than ``report_share`` of titles, with lower-bound counts.

    The summary size k makes the count error at most ``floor_share`` of N, and only
    texts whose lower bound exceeds ``floor_share`` of N are reported, so nothing
    under that share appears and everything over ``report_share`` does.
    """
    k = int(1.0 / floor_share)
    n = clean_titles.agg(F.count(F.lit(1)).alias("__n"))
    counts = sketches.frequent_items(clean_titles, "primary_title", k)
    # ``n`` is a single row by construction.
    return (
        counts.crossJoin(F.broadcast(n))
        .where(F.col("approx_count") > F.col("__n") * floor_share)
        .select("primary_title", "approx_count")
    )


def sample_titles_by_type(lake_titles: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each title kept independently with probability ``fraction``, whole and unchanged."""
    return sketches.bernoulli_sample(lake_titles, F.col("tconst"), fraction, seed)


def late_feed_delay_profile(feed: DataFrame) -> DataFrame:
    """Per dump day: rows, and arrival delay (whole seconds) at the 50/90/99th percentile.

    Rank error within 1% of the day's rows, exact nearest rank for days under 100
    rows; a day of the feed's lateness at a glance, next to ``late_feed_rows``.
    """
    delay = F.expr("timestampdiff(MICROSECOND, dumped_at, loaded_at)")
    rows = feed.select(
        F.to_date("dumped_at").alias("dump_date"),
        F.floor(delay / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )
    return sketches.grouped_quantiles(
        rows, ["dump_date"], "delay_seconds", [0.5, 0.9, 0.99], ["p50_delay", "p90_delay", "p99_delay"]
    ).select(F.col("dump_date"), F.col("n").alias("rows"), "p50_delay", "p90_delay", "p99_delay")
