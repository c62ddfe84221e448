"""Groups of near vectors against brute force.  All vectors are made up for these tests."""

from __future__ import annotations

import numpy as np

from reelhouse.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node long, component string"


def brute_force(rows: list[tuple], least: float) -> list[tuple]:
    good = [(i, v, label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([v for _, v, _ in good], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    labels, ids = np.array([r[2] for r in good]), np.array([r[0] for r in good])
    linked = (x @ x.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = ids.copy()
    while True:
        low = np.minimum(component, np.where(linked, component, ids.max() + 1).min(1))
        if (low == component).all():
            break
        component = low
    found = {i: (int(n), int(c)) for i, n, c in zip(ids.tolist(), linked.sum(1), component, strict=True)}
    return sorted((i, *found.get(i, (0, i)), found.get(i, (0, i))[1] == i) for i, _, _ in rows)


def made_vectors(seed: int, groups: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    made = []
    for size in [*rng.integers(1, 7, groups).tolist(), 700]:
        base, spread = rng.standard_normal(24), rng.choice([0, 0.1, 0.25, 0.35])
        made += [(base + spread * rng.standard_normal(24)) * rng.choice([1, 50]) for _ in range(size)]
    order = rng.permutation(len(made))
    return [(int(i), made[k].astype(np.float32).tolist(), int(rng.integers(3)) if k % 5 == 0 else 1) for i, k in enumerate(order)]


def test_groups_match_brute_force(spark):
    rows = made_vectors(1, 300)
    odd = [None, [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None] * 24, [1e-30] * 24, [1e30] * 24]
    rows += [(5000 + k, v, 1) for k, v in enumerate(odd)] + [(6000, rows[0][1], None), (6001, rows[0][1], rows[0][2])]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows + rows[:50]] + [(None, rows[0][1], 1, 7, "x")], SCHEMA)
    got = near_vectors.link_near_vectors(table, sample=5000)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 0.93)


def test_search_misses_little_without_an_exhaustive_audit(spark):
    rows = made_vectors(2, 1500)
    got = near_vectors.link_near_vectors(spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA), sample=50)
    want = brute_force(rows, 0.93)
    assert sum(a == b for a, b in zip(sorted(map(tuple, got.collect())), want, strict=True)) >= 0.99 * len(want)


def test_no_vectors(spark):
    assert near_vectors.link_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
