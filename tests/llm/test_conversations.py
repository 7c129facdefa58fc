"""Repaired conversations against a search through all edits. The turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from gtmflow.llm import conversations

COLUMNS = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """Cost and edits of (role initial, fault) turns, by uniform-cost search over all edits."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, i, roles = heapq.heappop(heap)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        options = [(2, "I", i, r) for r in "ua"]
        if i < len(turns):
            role, fault = turns[i]
            options.append((3, "D", i + 1, ""))
            if fault not in ("blank", "duplicate"):
                left = fault == "truncated"
                options += [(left, "K", i + 1, role), *((2 + left, "R", i + 1, r) for r in "ua")]
        for more, edit, at, role in options:
            heapq.heappush(heap, (cost + more, audit + edit, at, roles + role))


def expected(turns):
    """Report and transcript of one conversation's (turn, role, text) rows."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    seen, faults = set(), []
    for _, role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "none" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    cost, audit = cheapest([(r[:1] or "-", f) for (_, r, _), f in zip(turns, faults, strict=True)])
    lines, rest = [], iter(turns)
    for edit in audit:
        _, role, text = next(rest) if edit != "I" else (None, "", "")
        if edit in "RI":
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit), "\n".join(lines)


def compare(spark, rows):
    report, repaired = conversations.repair(spark.createDataFrame([(*r, "x", 1) for r in rows], COLUMNS + ", text2 string, at long"))
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    digests = {r.conv_id: r.sha256 for r in conversations.transcript_digests(repaired).collect()}
    wanted = {c: expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert got == {c: w[0] for c, w in wanted.items()}
    assert digests == {c: hashlib.sha256(w[1].encode()).hexdigest() for c, w in wanted.items() if w[1]}


def test_matches_a_search_of_all_edits(spark):
    rng = random.Random(4)
    texts = ["Hello.", "Why?", "cut off", "", " \n", "Fine! ", "ünï…", None, "Hello."]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    rows = [(c if c else None, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts))
            for c in range(400) for _ in range(rng.randint(1, 6))]
    compare(spark, rows)


def test_copies_and_a_long_conversation(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(9000)]
    report, repaired = conversations.repair(spark.createDataFrame(rows + [(1, 70, "user", "Turn 70.")] * 5000, COLUMNS))
    row = report.first()
    assert (row.gaps, row.duplicate, row.illegal, row.cost) == (0, 5000, 5000, 15000)
    assert row.audit == "K" * 71 + "D" * 5000 + "K" * 8929
    assert [r.text for r in repaired.orderBy("place").collect()] == [r[3] for r in rows]


def test_frequent_neighbours_become_rules():
    sequences = [b"F" * n + b"JF" * n + b"D" for n in range(40)]
    alone = [conversations.cheapest_edits([s])[0] for s in sequences]
    assert conversations.cheapest_edits(sequences) == alone


def test_empty_table(spark):
    report, repaired = conversations.repair(spark.createDataFrame([], COLUMNS))
    assert report.count() == repaired.count() == conversations.transcript_digests(repaired).count() == 0
