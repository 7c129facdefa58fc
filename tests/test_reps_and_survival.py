"""Loads of sales reps against a count at every instant, and a survival curve worked by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from gtmflow.operators.reps import rep_concurrent_load
from gtmflow.operators.survival import time_to_win_curve

DEAL = "opportunity_id string, stage_name string, created_date date, close_date date"


def test_loads_equal_a_count_at_every_hour(spark):
    rng = random.Random(6)
    first = dt.datetime(2024, 1, 30, tzinfo=dt.timezone.utc)
    day = lambda: (first + dt.timedelta(days=rng.randrange(70))).date()
    stages = ["CLOSED WON", "CLOSED LOST - PRICE", "DISCOVERY", None]
    deals = [(f"o{rng.randrange(25)}", rng.choice(stages), rng.choice([day(), day(), None]), rng.choice([day(), day(), None])) for _ in range(60)]
    log = list({(o, t): (o, r, t) for o, r, t in (
        (f"o{rng.randrange(25)}", rng.choice(["a", "b", None]), first + dt.timedelta(hours=rng.choice([24, 1]) * rng.randrange(60))) for _ in range(90))}.values())

    def open_at(row, at):
        _, stage, created, close = row
        closed = (stage or "").startswith("CLOSED")
        return created and (close or not closed) and created <= at.date() and (not closed or at.date() <= max(created, close))

    want, last = {}, max(t for *_, t in log)
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    while (at.year, at.month) <= (last.year, last.month):
        holders = {o: max((t, r or "") for p, r, t in log if p == o and t <= at)[1] for o, _, s in log if s <= at}
        for rep in "ab":
            load = sum(holders.get(o) == rep and any(row[0] == o and open_at(row, at) for row in deals) for o in {d[0] for d in deals})
            peak, _ = want.get((rep, at.date().replace(day=1)), (0, 0))
            want[rep, at.date().replace(day=1)] = (max(peak, load), load)
        at += dt.timedelta(hours=1)
    reps = spark.createDataFrame(log + log[:20], "opportunity_id string, rep_id string, assigned_at timestamp")
    got = {(r.rep_id, r.month): (r.peak_open, r.open_at_end) for r in rep_concurrent_load(reps, spark.createDataFrame(deals, DEAL)).collect()}
    assert got == {k: v for k, v in want.items() if v[0]}


def test_curve_worked_by_hand(spark):
    start = dt.date(2025, 6, 1)
    after = lambda n: start + dt.timedelta(days=n)
    rows = [("CLOSED WON", start, after(5)), ("CLOSED LOST", start, after(5)), ("CLOSED WON", start, after(10)), ("DEMO SET", after(19), None),
            ("CLOSED WON", start, after(60)), ("CLOSED WON", start, None), ("CLOSED LOST", None, after(1)), (None, after(40), None)]
    deals = spark.createDataFrame([(*r, "GOOGLE") for r in rows], "stage_name string, created_date date, close_date date, source_channel string")
    got = [tuple(r) for r in time_to_win_curve(deals).orderBy("days").collect()]
    # Five deals are at risk at day 5. The one created on 20 June is 10 days old, the one won in July still open.
    assert got == [("SEARCH", 5, 5, 1, 1, pytest.approx(0.6), pytest.approx(0.2)), ("SEARCH", 10, 3, 1, 0, pytest.approx(0.4), pytest.approx(0.4))]
