"""Removal of repeated passages against a search of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from gtmflow.llm.repeats import without_repeats


def all_windows(texts, length):
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for r in raws:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(r), sum(gone), runs, bytes(b for b, g in zip(r, gone, strict=True) if not g)))
    return out


def passages(seed):
    """Texts made up for the test that share passages of many lengths, also with themselves."""
    rng = random.Random(seed)
    noise = lambda n: "".join(rng.choices("abcdefgé \n", k=n))
    shared = [noise(n) for n in (30, 39, 40, 41, 60, 90, 200, 500)]
    texts = []
    for _ in range(70):
        parts = []
        for _ in range(rng.randint(1, 5)):
            p = rng.choice(shared)
            a = rng.randint(0, 25) if rng.random() < 0.5 else 0
            parts += [noise(rng.choice([0, 3, 50])), p[a:len(p) - rng.choice([0, 0, 7])]]
        texts.append("".join(parts))
    return texts + [texts[3], texts[3], None, "", "abab" * 60, "x" * 41, "y" * 40, "ab" * 25 + "c", noise(39)]


@pytest.mark.parametrize(("seed", "length"), [(1, 40), (2, 150)])
def test_matches_all_windows(spark, seed, length):
    texts = passages(seed)
    docs = spark.createDataFrame([(i, t, 1, "p") for i, t in enumerate(texts)], "doc_id long, text string, id int, place string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, length=length).collect()}
    assert got == dict(enumerate(all_windows(texts, length)))


def test_words_null_ids_repeated_rows_and_an_empty_table(spark):
    # Texts made up for the test.
    run = " ".join(f"w{i}" for i in range(50))
    rows = [(1, f"start  {run}\nend"), (2, f"{run} x"), (None, "alone " + run[:-4]), (3, "short"), (3, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), bytes(r.kept).decode()) for r in without_repeats(docs, unit="words", length=50).collect())
    assert got == [("1", "start  end"), ("2", "x"), ("3", "short"), ("3", "short"), ("None", "alone " + run[:-4])]
    assert without_repeats(docs.limit(0)).count() == 0
