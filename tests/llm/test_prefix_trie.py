"""The trie of shared beginnings against brute force.  All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from reelhouse.llm import prefix_trie


def brute_force(said: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    inner = {path[:-1] for path in members if path}
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(path))
        rows.append((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below), len(set(below) - inner),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("least_container", [1000, 5, 1])
def test_trie_matches_brute_force(spark, least_container):
    rng = random.Random(2)
    said = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "hi there", "é🙂", ""])) for _ in range(rng.randrange(6))] for c in range(120)}
    said |= {c: [("user", "same"), ("assistant", "copy")] for c in range(200, 260)} | {500: [("user", "long")] * 300, 501: []}
    rows = [(c, k or None, r or None, t or None, "x") for c, turns in said.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "x")], "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in [*said, None]], "conv_id long")
    got = prefix_trie.build_prefix_trie(turns, ids, least_container=least_container)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(said)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.build_prefix_trie(none, none.select("conv_id")).count() == 0
