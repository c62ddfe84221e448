"""Judge pages by URL rules and, where no rule fits, by trust spread over the host graph.

Hosts are linked when a page of one links to a page of the other, and when one is a
subdomain of the other (a site vouches for its own subdomains and they for it).  Trust
starts at hosts with pages that a rule allows and follows links forward; distrust starts
at hosts with blocked pages and follows links backward, since linking to a bad host
speaks against the page that links.  Both are personalised PageRank.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import spread_lookup

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


class Rule(NamedTuple):
    """A policy for a host, all its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, in lower case; '' without one."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    after = F.substring(url, F.char_length(rest) + 4, F.char_length(url))
    return F.coalesce(F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' if the URL is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    after = F.substring(url, F.char_length(rest) + 4, F.char_length(url))
    return F.coalesce(F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text and as verdict; both null if none fits."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct (src, dst, weight) between hosts.

    ``pages`` has ``host`` and ``html``.  A host's parent is its name without the first
    label, as long as two labels remain.
    """
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("link"))
    absolute = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    linked = links.select(F.col("host").alias("src"), url_host(absolute).alias("dst")).groupBy("src", "dst").count()
    hosts = pages.select("host").distinct()
    parent = F.expr("substring(host, instr(host, '.') + 1)")
    owned = hosts.where(F.size(F.split("host", r"\.")) > 2).select(F.col("host").alias("src"), parent.alias("dst"))
    owned = owned.union(owned.select("dst", "src")).withColumn("count", F.lit(1))
    both = linked.union(owned).where("src <> dst and src <> '' and dst <> ''")
    return both.groupBy("src", "dst").agg(F.log1p(F.sum("count")).alias("weight"))


#: A task of the spread takes so many links.
LINKS_PER_TASK = 200_000


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, settled: float = 0.001) -> DataFrame:
    """Personalised PageRank of several kinds at once.

    ``edges``: kind, src, dst, weight.  ``seeds``: kind, host, start (sums to 1 in each
    kind).  Returns kind, host, score.  Rounds go on until no further host is reached and
    scores change by no more than ``settled`` in all.  Ranks are checkpointed every third
    round, so plans stay short and a lost executor costs three rounds at most.  Every task of
    every round leaves files behind, so there are only as many tasks as the links need.
    """
    out = edges.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    shares = edges.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("weight") / F.col("total")).alias("share"))
    shares = shares.checkpoint()
    tasks = 1 + shares.count() // LINKS_PER_TASK
    shares, seeds = shares.coalesce(tasks), seeds.coalesce(tasks)
    home = seeds.select("kind", "host", ((1 - damping) * F.col("start")).alias("score"))
    ranks = seeds.withColumnRenamed("start", "score")
    while True:
        before = ranks
        for _ in range(3):
            moved = shares.join(ranks.withColumnRenamed("host", "src"), ["kind", "src"]).select(
                "kind", F.col("dst").alias("host"), (damping * F.col("share") * F.col("score")).alias("score")
            )
            ranks = moved.union(home).groupBy("kind", "host").agg(F.sum("score").alias("score")).coalesce(tasks)
        ranks = ranks.checkpoint()
        both = ranks.union(before.select("kind", "host", -F.col("score"))).groupBy("kind", "host").agg(F.sum("score").alias("change"), F.count("*").alias("times"))
        moved, reached = both.agg(F.sum(F.abs("change")), F.count_if(F.col("times") < 2)).first()
        if not reached and (moved or 0.0) <= settled:
            return ranks


def judge_urls(pages: DataFrame, rules: list[Rule], block_over: float = 0.5) -> DataFrame:
    """Each page's host, path, fitting rule and verdict (``allow`` or ``block``).

    ``pages`` needs ``page_id``, ``url`` and ``html``; any may be null.  A rule's verdict
    holds where one fits, the longest first.  Other pages are blocked when distrust makes
    up more than ``block_over`` of what their host gathered; a host that neither trust nor
    distrust reaches is allowed.  Repeated pages are judged alike and all kept.
    """
    parts = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumns({"rule": rule, "ruled": verdict})

    forward = host_edges(parts)
    edges = forward.withColumn("kind", F.lit("allow")).unionByName(
        forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight", F.lit("block").alias("kind"))
    )
    seeds = judged.where("ruled is not null and host <> ''").groupBy(F.col("ruled").alias("kind"), "host").count()
    totals = seeds.groupBy("kind").agg(F.sum("count").alias("total"))
    seeds = seeds.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("count") / F.col("total")).alias("start"))
    scores = (
        spread(edges, seeds.checkpoint())
        .groupBy("host")
        .agg(
            F.sum(F.when(F.col("kind") == "block", F.col("score")).otherwise(0.0)).alias("distrust"),
            F.sum(F.when(F.col("kind") == "allow", F.col("score")).otherwise(0.0)).alias("trust"),
        )
    )
    bad = F.col("distrust") > block_over * (F.col("distrust") + F.col("trust"))
    # a host may have a large part of all pages
    return spread_lookup(judged.drop("html"), scores, "host", "page_id", used=judged).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(bad, "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
