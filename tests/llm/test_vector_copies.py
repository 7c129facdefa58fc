"""Near-duplicate vectors against a comparison of all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from gtmflow.llm import vector_copies

COLUMNS = "vec_id long, embedding array<float>, id long, component string"


def all_pairs(rows, least=0.9):
    """n_links, component_id and kept of every id."""
    ids = [i for i, _ in rows]
    x = np.array([v for _, v in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    match = x @ x.T >= least
    np.fill_diagonal(match, False)
    component = np.array(ids)
    while True:
        lower = np.array([min(component[match[i]].min(initial=component[i]), component[i]) for i in range(len(ids))])
        if (lower == component).all():
            return {i: (int(m.sum()), c, c == i) for i, m, c in zip(ids, match, component, strict=True)}
        component = lower


def groups(seed, copies=(1, 30), n=150, size=24):
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        centre = rng.standard_normal(size)
        spread = rng.choice([0, 0.01, 0.05, 0.25])
        rows += [(centre + rng.standard_normal(size) * spread) * rng.uniform(0.1, 9) for _ in range(rng.integers(*copies))]
    return [(int(i), rows[k].tolist()) for i, k in enumerate(rng.permutation(len(rows)))]


def result(spark, rows):
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], COLUMNS)
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_copies.near_vectors(table).collect()}


@pytest.mark.parametrize("block", [2048, 50])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_copies, "MISSED", 1e-9)
    monkeypatch.setattr(vector_copies, "BLOCK", block)
    rows = groups(1)
    assert result(spark, rows) == all_pairs(rows)


def test_misses_few_pairs_at_the_threshold(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(4000):
        a, b = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
        rows += [(2 * i, a.tolist()), (2 * i + 1, (0.901 * a + np.sqrt(1 - 0.901**2) * b).tolist())]
    assert sum(r[0] for r in result(spark, rows).values()) > 0.985 * len(rows)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (5, [2.0, 0.1]), (None, [1.0, 0.0]), (6, None), (7, []), (8, [0.0, 0.0]), (9, [nan, 1.0]),
            (10, [inf, 1.0]), (11, [None, 1.0]), (12, [1.0, 0.0, 0.0]), (3, [-1.0, 0.0]), (4, [0.0, 1e-30])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((tuple(r) for r in vector_copies.near_vectors(table).collect()), key=str)
    linked = [(1, 2, 1, True), (1, 2, 1, True), (5, 2, 1, False)]
    assert got == sorted(linked + [(i, 0, i, True) for i in (3, 4, None, 6, 7, 8, 9, 10, 11, 12)], key=str)
    assert vector_copies.near_vectors(table.limit(0)).count() == 0
