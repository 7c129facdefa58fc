"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from gtmflow.llm.minhash import near_duplicates


def all_pairs(rows, words, percent):
    sets, parent = {}, {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
        parent[i] = i

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def variants(seed=3):
    """Texts made up for the test: copies, chains of small edits, short and odd ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 300))) for _ in range(60)]
    for base in texts[:12]:
        words = base.split()
        for _ in range(rng.randint(1, 25)):
            if rng.random() < 0.5:
                words = words[:]
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words).upper() if rng.random() < 0.2 else " ".join(words))
    texts += [None, "", " \n\t ", "one", "ONE", "one two", "é x", "É x", "a " * 5000]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[k]) for i, k in enumerate(order)]


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_matches_all_pairs(spark, words, percent):
    rows = variants()
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in rows], "doc_id long, text string, id string, family string")
    got = near_duplicates(docs, words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == all_pairs(rows, words, percent)
    assert len(got) == len(rows)


def test_blocks_of_a_large_family(spark, monkeypatch):
    monkeypatch.setattr("gtmflow.llm.minhash.BLOCK", 2000)
    rows = variants(5)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs, words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: x[1] for i, x in all_pairs(rows, 3, 85).items()}


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    assert near_duplicates(docs.limit(0)).count() == 0
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(2, 2, True), (4, 2, False), (4, 2, False), (None, None, True)]


def test_finds_pairs_at_the_threshold(spark):
    pairs = 5000
    rows = [(2 * p + k, " ".join(f"{p}.{i}" for i in range(10 * k, 90 + 10 * k))) for p in range(pairs) for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    assert near_duplicates(docs, words=1, percent=80).where("NOT kept").count() > 0.998 * pairs
