"""Every filter of the corpus pipeline on small tables.  All texts are made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_documents import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, leaks string, tokens string, n_lines string, other string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """(folder of tables, rows): clean texts, insults, near copies, a repeated line and a leaked passage."""
    rng = random.Random(21)
    passage = words(rng, 40)
    texts = {k: words(rng, 60) for k in range(40)}
    toxic = {k: f"{words(rng, 20)} you wretched grumblefoot. {words(rng, 20)}" for k in range(40, 80)}
    texts |= toxic | {80: texts[0], 81: f"{texts[1]} more", 82: f"{words(rng, 9)} {passage} end", 83: None, 84: ""}
    texts |= {k: f"Made-up footer line\n{words(rng, 50)}" for k in range(90, 105)}
    rows = [(k, t, "en", "s", len(t or ""), "score", "leaks", "tokens", "lines", None) for k, t in texts.items()]
    rows += [rows[2], (None, words(rng, 30), None, None, None, "score", "leaks", "tokens", "lines", None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, k % 2, int(k in toxic)) for k in texts if k not in (45, 55)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, set(toxic)


def test_pipeline_keeps_what_is_clean_with_all_its_columns(spark, corpus):
    folder, rows, toxic = corpus
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [field.split()[0] for field in SCHEMA.split(", ")] + ["domain", "rate"]
    kept = result.collect()
    ids = Counter(r.doc_id for r in kept)
    clean = {r[0] for r in rows} - toxic - {80, 81, 82}
    assert set(ids) <= clean and len(clean - set(ids)) <= 3 and max(ids.values()) == 1
    assert {(r.score, r.leaks, r.tokens, r.n_lines, r.other) for r in kept} == {("score", "leaks", "tokens", "lines", None)}
    assert sum("footer" in (r.text or "") for r in kept) == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, corpus, name, stage):
    docs = spark.createDataFrame([], SCHEMA)
    got = stage(spark, docs, corpus[0])
    assert got.columns[: len(docs.columns)] == docs.columns and got.count() == 0
