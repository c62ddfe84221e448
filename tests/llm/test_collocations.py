"""Frequent phrases against brute force.  All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from reelhouse.llm import collocations


def brute_force(rows, longest, least, most, covered):
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        held = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            held.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, held in counts.items():
        found = []
        frequent = [p for p, a in held.items() if len(p) > 1 and a >= least]
        for p in frequent:
            a = held[p]
            if any(len(q) > len(p) and p in [q[i : i + len(p)] for i in range(len(q))] and 100 * held[q] >= covered * a for q in frequent):
                continue
            score, k = min((10**6 * a * a // (held[p[:k]] * held[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        n = sum(a for p, a in held.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def test_phrases_match_brute_force(spark):
    rng = random.Random(8)
    vocabulary = ["New", "york", "city", "the", "a", "é", "🙂", "of", "x-ray", " ", " "] + [f"w{k}" for k in range(25)]
    ends = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ; ", "\x0b", "\x1c"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice(ends) for _ in range(rng.randrange(120))) for _ in range(150)]
    texts += ["New York City, " * 40, "all the same " * 500, "the " * 1000, None, "", " ", ".", "one", "end \t"] + texts[:20] * 3
    rows = [(rng.choice(["en", "de", None]), t) for t in texts]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, chunk string, a long")
    got = collocations.find_collocations(docs, most=60)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 3, 10, 60, 50)
    longer = collocations.find_collocations(docs, longest=5, least=4, covered=80)
    assert sorted(map(tuple, longer.collect())) == brute_force(rows, 5, 4, 2000, 80)
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def test_copies_share_their_chunks():
    passage = " ".join(f"word{k}" for k in range(300))
    one, two = (set(collocations.chunks_of([f"{lead} {passage}"], 2)[0]) for lead in ("alone", "after other words"))
    assert len(one ^ two) <= 2 < len(one & two)
