"""Hard negatives against a ranking of all rows, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gtmflow.llm import hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, id long, score string"


def ranked(rows, is_anchor, scale=256):
    """All results, by scoring every row with every anchor."""
    rows = [(i, [math.floor(scale * float(np.float32(c))) for c in v], label) for i, v, label in rows]
    out = set()
    for anchor, a, label in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(p * q for p, q in zip(a, v)), i, other) for i, v, other in rows if i != anchor)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            out |= {(anchor, p, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize(("block", "anchors", "coarse", "large"), [(16_384, 1024, 0, 1), (100, 7, 1, 1), (100, 1024, 0, 9000)])
def test_matches_a_full_ranking(spark, monkeypatch, block, anchors, coarse, large):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    rng = np.random.default_rng(block)
    x = rng.standard_normal((900, 12)) * 0.3 + rng.standard_normal((3, 12)).repeat(300, 0) * 0.3
    x = np.round(x * 4) / 4 if coarse else x * large  # rounded vectors have many ties
    x[[0, 5]] = 0
    rows = [(int(i), v.tolist(), int(label)) for i, v, label in zip(rng.permutation(900), x, rng.integers(0, 4, 900) ** 2 % 5, strict=True)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS)
    got = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == ranked(rows, lambda i: i % 20 == 0)


def test_odd_rows(spark):
    good = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 0.1], 2)]
    bad = [(3, None, 2), (4, [None, 1.0], 2), (5, [float("nan"), 1.0], 2), (6, [float("inf"), 0.0], 2), (7, [0.9, 0.0], None), (None, [0.9, 0.0], 2), (8, [0.9], 2), (2, [0.9, 0.1], 2)]
    table = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
