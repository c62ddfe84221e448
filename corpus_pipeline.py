"""Turn a crawl's documents into a training corpus, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps.  ``run``
writes every stage's result as Parquet and reads it back for the next, so a failure
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import queries
from reelhouse.sources.storage import fresh_dir

STAGES = [
    ("toxicity", queries.keep_civil),
    ("line_dedup", queries.keep_rare_lines),
    ("near_dedup", queries.keep_one_of_each),
    ("decontamination", queries.keep_unleaked),
    ("mixing", queries.keep_rated),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stages over ``documents`` of ``data_dir``, one after another."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
