"""Operators on documents, against brute force, planted cases and held-out rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from reelhouse.llm import language_id, leaks, mixing, near_duplicates, queries, repeated_lines, toxicity
from reelhouse.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, block string, row string, score string"


def documents(spark, texts):
    """With extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "b", "r", "s") for i, t in enumerate(texts)], SCHEMA)


def words(rng, n, kinds=3000):
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2), np.uint64)
    keys[:100, 0] = 7  # the halves may repeat, only pairs may not
    places = repeated_lines.PerfectHash.build(keys)
    assert sorted(places.index(keys)) == list(range(5000))
    assert list(repeated_lines.PerfectHash.build(keys[:0]).index(keys[:3])) == [-1, -1, -1]


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(3)
    common = ["All rights reserved", "  ALL rights reserved\t", "", "é", "Read more"]
    texts = ["\n".join(rng.choice(common) if rng.random() < 0.4 else words(rng, 3, 12) for _ in range(rng.randrange(1, 9))) for _ in range(300)]
    texts += [None, "", "\n\n", "x" * 200_000, "same", "same"]
    held = Counter(k for t in texts for k in {line.strip(" \t\n\x0b\x0c\r").lower() for line in (t or "").split("\n")} if k)
    want = []
    for i, t in enumerate(texts):
        kept = [line for line in (t or "").split("\n") if held[line.strip(" \t\n\x0b\x0c\r").lower()] < 10]
        n = len((t or "").split("\n"))
        want.append((i, None if t is None else "\n".join(kept), n, n - len(kept), "b", "r"))
    got = repeated_lines.drop_repeated_lines(documents(spark, texts), block_docs=32, shard_lines=50)
    assert got.columns == ["doc_id", "text", "block", "row", "score", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.select("doc_id", "text", "n_lines", "n_dropped", "block", "row").collect())) == want
    assert repeated_lines.drop_repeated_lines(documents(spark, []).limit(0)).count() == 0


def test_one_of_many_copies_keeps_its_lines(spark):
    rows = [(i, "a b c\nd e f") for i in range(30, 5, -1)] + [(3, "D E F\nalone"), (None, "a b c")] + [(None, "no id")] * 12
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = queries.keep_rare_lines(spark, docs, "")
    assert Counter((r.doc_id, r.text, r.n_chars) for r in kept.collect()) == {(3, "D E F\nalone", 11): 1, (6, "a b c", 5): 1, (None, "no id", 5): 12}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts: list = [None, "", "one two", "ONE two", " \n"]
    for _ in range(12):
        base = words(rng, 60).split()
        for k in range(rng.randrange(1, 14)):
            copy = base[:]
            for at in rng.sample(range(60), k % 5):
                copy[at] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = [set(s.tolist()) for s in shingle_sets(texts, 4)]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    got = near_duplicates.link_near_duplicates(documents(spark, texts), words=4).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in got} == {i: (g, len(sets[i]), i == g) for i, g in enumerate(group)}
    assert near_duplicates.link_near_duplicates(documents(spark, []).limit(0)).count() == 0


def test_pairs_in_a_crowd_of_similar_texts_are_found(spark):
    rng = random.Random(11)
    shared, texts = words(rng, 103), []
    for _ in range(300):
        own = words(rng, 10, 10**6)
        texts += [f"{shared} {own} {words(rng, 10, 10**6)}" for _ in range(2)]
    # without rounds of hubs, every link has to come from the exact join
    got = near_duplicates.link_near_duplicates(documents(spark, texts), words=4, rounds=0).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(600)}


def test_sketches_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(2)
    shared, gaps = rng.integers(0, 2**63, 800, np.uint64), []
    for _ in range(20):
        one, two = (np.concatenate([shared, rng.integers(0, 2**63, 100, np.uint64)]) for _ in range(2))
        sketch = near_duplicates.sketches([one, two, one[:1]])
        assert (sketch < 2**64 - 1).all()
        gaps.append((sketch[0] == sketch[1]).mean() - 0.8)
    assert abs(np.mean(gaps)) < 0.03


def test_leaks_are_found_with_and_without_edits(spark):
    rng = random.Random(7)
    items = [(i, words(rng, 30)) for i in range(20)] + [(90, None), (91, "tiny")]
    edited = list(items[3][1])
    for at in rng.sample(range(len(edited)), 6):
        edited[at] = "#"
    far = "".join(c if i % 3 else "#" for i, c in enumerate(items[4][1]))
    texts = [f"{words(rng, 50)} {items[2][1].upper()} {words(rng, 9)}", "".join(edited), far, words(rng, 5000), None, "", items[5][1].replace(" ", "\n")]
    got = leaks.find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), block_items=8)
    assert {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in got.collect()} == {0: [(2, 0)], 1: [(3, 6)], 2: [], 3: [], 4: [], 5: [], 6: [(5, 0)]}


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    profiles = language_id.learn_profiles(docs.where("doc_id % 4 <> 2"))
    held = docs.where("doc_id % 4 = 2").select("doc_id", "text", "lang")
    found = language_id.identify_language(held, profiles).join(held, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * held.count()
    odd = language_id.identify_language(documents(spark, [None, "", "123 %%", "a" * 100_000]), profiles).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False] and all(0 <= r.score <= 1 for r in odd)


def test_toxicity_of_held_out_documents_and_of_clauses(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    grammar = toxicity.fit_toxicity(docs, labels.where("doc_id % 5 <> 0"))
    rows = toxicity.score_toxicity(docs.join(labels.where("doc_id % 5 = 0"), "doc_id"), grammar).select("toxic", "score").collect()
    assert np.mean([r.score >= 0.5 for r in rows if r.toxic]) > 0.85
    assert np.mean([r.score >= 0.5 for r in rows if not r.toxic]) < 0.02

    made = toxicity.Grammar({"idio": 2.0})
    weight = lambda clause: made.clause_weight(clause.split(), {"idiots": 2.0})
    assert weight("not idiots") < weight("idiots") < weight("you idiots")
    assert weight("someone wrote idiots") < weight("idiots")
    assert weight("we will hurt you") > 0 == weight("we will hurt")
    assert 0 <= made.score(None) == made.score("") <= 1


def test_rates_reach_targets(spark):
    rng = random.Random(9)
    kinds = {"sea": "wave tide boat gull".split(), "hill": "rock peak goat pine".split()}
    rows = [(i, " ".join(rng.choices(kinds["sea" if i % 4 else "hill"], k=30))) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(t, "sea" if i % 4 else "hill") for i, t in rows[:80]], "text string, domain string")
    mixed = mixing.mix_to_targets(docs, labelled, {"sea": 1, "hill": 1})
    assert mixed.where("rate < 0").isEmpty() and mixed.count() == 402
    drawn = {r.domain: r.tokens for r in mixed.groupBy("domain").agg({"tokens": "sum"}).withColumnRenamed("sum(tokens)", "tokens").collect()}
    assert drawn == {"sea": 9000, "hill": 3000}
    weighted = {r.domain: r.n for r in mixed.selectExpr("domain", "rate * tokens as t").groupBy("domain").agg({"t": "sum"}).withColumnRenamed("sum(t)", "n").collect()}
    assert weighted["sea"] == pytest.approx(6000, rel=0.02) and weighted["hill"] == pytest.approx(6000, rel=0.02)
    assert {r.rate for r in mixing.mix_to_targets(docs, labelled.limit(0), {"sea": 1}).collect()} == {1.0}


def fewest_edits(passage: str, text: str) -> tuple[int, int]:
    """(edits, start) of the best place for the passage, by trying every alignment."""
    row = [(0, i) for i in range(len(text) + 1)]
    for char in passage:
        new = [(row[0][0] + 1, row[0][1])]
        for i, other in enumerate(text):
            new.append(min((row[i][0] + (other != char), row[i][1]), (row[i + 1][0] + 1, row[i + 1][1]), (new[i][0] + 1, new[i][1])))
        row = new
    return min(row)


def test_leaks_match_every_alignment():
    rng = random.Random(11)
    passages = [(k, words(rng, 14, 500)) for k in range(12)] + [(12, "-" * 60), (13, "made-up table " + "=" * 50 + " of results from the year")]
    search = leaks.Passages(passages, 0.15)
    for _ in range(60):
        item, passage = rng.choice(passages)
        changed = list(passage)
        for at in sorted(rng.sample(range(len(changed)), rng.randrange(len(changed) // 6)), reverse=True):
            changed[at : at + 1] = rng.choice(["", "#", changed[at] + "#"])
        text = f"{words(rng, 5)} {''.join(changed)} {words(rng, 5)}"
        found = {leak["item_id"]: (leak["edits"], leak["start"]) for leak in search.find(text)}
        edits, start = fewest_edits(passage, text)
        allowed = min(int(len(passage) * 0.15), (len(passage) - 7) // 7)
        assert (item in found) == (edits <= allowed)
        if item in found:
            assert found[item][0] == edits and abs(found[item][1] - start) <= edits
    assert search.find("-" * 200_000 + " end")[0]["edits"] == 0


def test_what_comes_first_decides_what_a_clause_weighs():
    """All clauses are made up for the test."""
    grammar = toxicity.Grammar({"idiot$": 1.0})
    weigh = lambda clause: grammar.clause_weight(toxicity.WORD.findall(clause), {"idiot": 1.0})
    assert weigh("you idiot") > weigh("idiot you") > weigh("no idiot you") > 0
    assert weigh("you are an idiot he said") > weigh("he said you are an idiot") > weigh("he said you aren't an idiot")
    assert weigh("i will kill you") > weigh("i won't kill you") > weigh("you will kill time") == 0


def test_mixing_counts_words_and_says_when_targets_are_missed(spark):
    docs = spark.createDataFrame([(1, "a  b\n\n\nc", "x"), (2, " d ", "y"), (3, None, "z"), (4, "", "z")], "doc_id long, text string, tokens string")
    labelled = spark.createDataFrame([("a b c", "one"), ("d e f", "two")], "text string, domain string")
    with pytest.warns(UserWarning, match="off its target"):
        mixed = mixing.mix_to_targets(docs, labelled, {"one": 0.9, "two": 0.0001})
        mixed = mixing.fit_rates(mixed.selectExpr("tokens", "array(0.5D, 0.5D) as shares"), [1.0, 0.0])
    same = mixing.mix_to_targets(docs, labelled, {"three": 1.0})
    assert {r.doc_id: (r.tokens, r.rate) for r in same.collect()} == {1: (3.0, 1.0), 2: (1.0, 1.0), 3: (0.0, 1.0), 4: (0.0, 1.0)}
