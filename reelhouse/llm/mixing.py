"""Weight documents so that domains reach target shares of all tokens.

Documents don't belong to one domain: a classifier, trained on a labelled table, gives each
a share in every domain.  Rates, how often a document is to be drawn, then solve a
least-squares problem: the expected tokens of each domain should match its target, and no
rate may fall below 0.  It is solved by projected gradient steps that start at rate 1, so
rates stay as even as the targets permit.  A step needs one number for each domain from all
documents.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.storage import fresh_dir


def domain_shares(docs: DataFrame, labelled: DataFrame, features: int = 1 << 14, sharpness: float = 20.0) -> tuple[DataFrame, list[str]]:
    """``docs`` with ``tokens`` and ``shares``, and the domains in the shares' order.

    ``labelled`` has text and domain.  Naive Bayes treats words as independent, so its
    certainty grows with a text's length; scores are divided such that no text counts for
    more than ``sharpness`` words.
    """
    steps = Tokenizer(inputCol="text", outputCol="words"), HashingTF(inputCol="words", outputCol="features", numFeatures=features)
    counted = lambda rows: reduce(lambda df, step: step.transform(df), steps, rows)
    known = labelled.where("domain is not null").select(F.coalesce("text", F.lit("")).alias("text"), "domain")
    index = StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc").fit(known)
    model = NaiveBayes(smoothing=0.1).fit(counted(index.transform(known)).select("label", "features"))
    tokens = F.size(F.filter("words", lambda word: word != "")).cast("double")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    scored = model.transform(counted(rows)).select(
        "row", tokens.alias("tokens"), vector_to_array("rawPrediction").alias("raw")
    )
    top, scale = F.array_max("raw"), F.least(F.lit(1.0), sharpness / F.greatest(F.col("tokens"), F.lit(1.0)))
    odds = scored.withColumns({"top": top, "scale": scale}).withColumn("odds", F.transform("raw", lambda x: F.exp((x - F.col("top")) * F.col("scale"))))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    shares = odds.withColumn("total", total).select("row.*", "tokens", F.transform("odds", lambda x: x / F.col("total")).alias("shares"))
    return shares, list(index.labels)


def fit_rates(shares: DataFrame, targets: list[float], steps: int = 25, close: float = 1e-4) -> Column:
    """A rate of 0 or more for each row of ``shares``, as an expression over its columns.

    ``targets`` are the domains' shares of all tokens.  Distances are measured relative to
    what a domain has at rate 1, which keeps a step of 1 stable.  Ends once all domains are
    within ``close`` of all tokens.  If ``steps`` steps don't get there, a warning says by how
    much targets are missed.
    """
    share = [F.col("shares")[k] for k in range(len(targets))]
    rate = F.lit(1.0)
    base: list[float] = []
    for _ in range(steps):
        sums = shares.agg(*(F.coalesce(F.sum(rate * F.col("tokens") * s), F.lit(0.0)) for s in share)).first()
        base = base or list(sums)
        total = sum(base)
        over = [(now - goal * total) / had if had > 0 else 0.0 for now, goal, had in zip(sums, targets, base, strict=True)]
        if total == 0 or all(abs(o * had) <= close * total for o, had in zip(over, base, strict=True)):
            return rate
        rate = F.greatest(F.lit(0.0), rate - reduce(lambda a, b: a + b, (s * o for s, o in zip(share, over, strict=True))))
    missed = max(abs(o * had) for o, had in zip(over, base, strict=True)) / total
    warnings.warn(f"after {steps} steps a domain is still off its target by {missed:.2%} of all tokens", stacklevel=2)
    return rate


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` with ``tokens``, likeliest ``domain`` and ``rate``, the expected number of draws.

    ``targets`` gives domains their parts of all tokens, in any unit; a domain of
    ``labelled`` that isn't named gets 0, and one that no labelled row has is left out.
    Null and empty texts have no tokens and a rate like any other's.  Without labelled rows
    nothing can be told apart: the domain is null and every rate 1.  Rates are 1, too, where
    no domain of ``labelled`` has a target.  Tokens are words between white space.  Columns of ``docs``
    with the names of new ones are replaced.

    Classified rows are written once: the steps read only their tokens and shares, and no
    later filter on the rate can make Spark classify a text again.
    """
    docs = docs.drop("tokens", "domain", "rate", "shares")
    if labelled.where("domain is not null").isEmpty():
        tokens = F.coalesce(F.size(F.filter(F.split("text", r"\s+"), lambda word: word != "")), F.lit(0)).cast("double")
        return docs.select("*", tokens.alias("tokens"), F.lit(None).cast("string").alias("domain"), F.lit(1.0).alias("rate"))
    classified, domains = domain_shares(docs, labelled)
    path = fresh_dir(docs.sparkSession, "classified")
    classified.write.parquet(path)
    stored = docs.sparkSession.read.schema(classified.schema).parquet(path)
    wanted = [max(0.0, targets.get(d, 0.0)) for d in domains]
    rate = fit_rates(stored.select("tokens", "shares"), [w / sum(wanted) for w in wanted]) if sum(wanted) else F.lit(1.0)
    best = F.array_position("shares", F.array_max("shares")).cast("int")
    return stored.withColumns({"domain": F.element_at(F.lit(domains), best), "rate": rate}).drop("shares")
