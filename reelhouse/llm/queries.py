"""The operators of this package applied to whole tables of one folder.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` holds the
tables as Parquet, each under its name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import collocations, host_trust, language_id, leaks, main_content, mixing, near_duplicates, near_vectors, neighbours, repeated_lines, toxicity

#: Which hosts and paths to crawl, for all subdomains too; the longest rule that fits wins.
URL_RULES = [
    host_trust.Rule("block", "net"),
    host_trust.Rule("allow", "example.net", "/en/"),
    host_trust.Rule("block", "example.com", "/de/"),
    host_trust.Rule("allow", "org", "/fr/"),
]

#: Parts of all tokens by language and quality.
DOMAIN_TARGETS = {
    "en/good": 0.55, "de/good": 0.14, "es/good": 0.11, "fr/good": 0.14,
    "en/poor": 0.03, "de/poor": 0.01, "es/poor": 0.01, "fr/poor": 0.01,
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of each document, from 0 to ``folds`` - 1."""
    return F.crc32(doc_id.cast("string")) % folds


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's line counts and a digest of its text without lines found in 10 documents or more."""
    kept = repeated_lines.drop_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language; one of four folds is held out of learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    profiles = language_id.learn_profiles(docs.where(~held_out))
    return language_id.identify_language(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity; one of five folds is held out of learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    grammar = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, grammar)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's main text and its length in characters."""
    texts = main_content.extract_main_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host, path, fitting URL rule and verdict."""
    return host_trust.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies: 80 % of 4-word shingles in common."""
    return near_duplicates.link_near_duplicates(table(spark, data_dir, "documents"), words=4)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark passage in each document, with its place and its edits."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = leaks.find_leaks(docs, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def labelled_domains(docs: DataFrame, labels: DataFrame, sample_rows: int = 5000) -> DataFrame:
    """(text, domain) of at most ``sample_rows`` labelled documents: language and whether they read well."""
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    grade = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    known = docs.select("doc_id", "text", "lang").join(F.broadcast(picked.select("doc_id", "quality")), "doc_id")
    return known.select("text", F.concat("lang", F.lit("/"), grade).alias("domain"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to draw each document, for a corpus with set shares of languages and quality."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    mixed = mixing.mix_to_targets(docs, labelled_domains(docs, table(spark, data_dir, "labels")), DOMAIN_TARGETS)
    return mixed.select("doc_id", "tokens", "domain", "rate")


#: Columns that the filters below know; all others pass through them packed into one.
KNOWN = ["doc_id", "text", "lang", "source", "n_chars"]


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with unknown columns in one, so that none can clash with what a filter adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in KNOWN]
    return docs.select(*(c for c in docs.columns if c in KNOWN), F.struct(*others).alias("other_columns")) if others else docs


def unpacked(rows: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """The columns of ``docs`` from filtered ``packed`` rows, and those ``added`` to them."""
    columns = [F.col(c) if c in KNOWN else F.col("other_columns")[c].alias(c) for c in docs.columns if c not in added]
    return rows.select(*columns, *added)


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are likelier toxic than not; labels come from ``data_dir``."""
    grammar = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels"))
    return unpacked(toxicity.score_toxicity(packed(docs), grammar).where("score < 0.5"), docs)


def keep_rare_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves lines found in 10 documents or more only in the first of them; documents left without text go."""
    kept = repeated_lines.drop_repeated_lines(packed(docs), keep_first=True)
    return unpacked(kept.where("n_dropped = 0 or trim(text) <> ''").withColumn("n_chars", F.char_length("text").cast("long")), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Different texts under one id all stay, and so do texts without an id, unless each of
    them is a copy of one that has an id.
    """
    kept = near_duplicates.link_near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    same = docs["doc_id"].eqNullSafe(kept["kept_id"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return unpacked(leaks.find_leaks(packed(docs), table(spark, data_dir, "benchmark")).where(F.size("leaks") == 0), docs)


def keep_rated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the likeliest ``domain`` of each document and the ``rate`` at which to draw it; those never to be drawn go."""
    labelled = labelled_domains(docs, table(spark, data_dir, "labels"))
    return unpacked(mixing.mix_to_targets(packed(docs), labelled, DOMAIN_TARGETS).where("rate > 0"), docs, "domain", "rate")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's group of near copies within its label, and how many it is linked with."""
    return near_vectors.link_near_vectors(table(spark, data_dir, "embeddings"))


def telling_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two or three words that belong together most, in each language."""
    return collocations.find_collocations(table(spark, data_dir, "documents").select("lang", "text"))
