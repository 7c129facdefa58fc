"""Frequent sets and paths against plain counting, shifts against every way to cut, and reach
against exact counts. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gtmflow.operators.attribution import channel_touches
from gtmflow.operators.patterns import marketplace_bundles, stage_path_patterns
from gtmflow.operators.reach import daily_reach, reach_between, rolling_reach
from gtmflow.operators.shifts import funnel_change_points, steady_runs
from gtmflow.sources.raw import read_source

UTC = dt.timezone.utc
LEADS = "lead_id string, marketplaces_used string, online_ordering_used string"
UPDATES = "opportunity_id string, system_modstamp timestamp, stage_name string, is_deleted boolean"


def test_bundles_equal_counting_every_set(spark):
    rng = random.Random(3)
    tools = ["Uber Eats", "DoorDash", "Grubhub", "étoile", "Own site"]
    rows, baskets = [], {}
    for i in range(60):
        for _ in range(rng.choice([1, 1, 2])):
            first, second = (rng.sample(tools, rng.randrange(4)) for _ in range(2))
            rows += [(f"l{i}", str(first), rng.choice([str(second), "nan", None]))]
            baskets.setdefault(f"l{i}", set()).update(first + (second if rows[-1][2] == str(second) else []))
    baskets = [b for b in baskets.values() if b]
    holding = lambda items: sum(b >= set(items) for b in baskets)
    want = {}
    for size in range(2, 6):
        for group in itertools.combinations(tools, size):
            if holding(group) >= 5:
                for item in group:
                    rest = tuple(sorted(set(group) - {item}))
                    confidence = holding(group) / holding(rest)
                    want[rest, item] = pytest.approx((holding(group), confidence, confidence / (holding([item]) / len(baskets))))
    got = marketplace_bundles(spark.createDataFrame(rows + rows[:9], LEADS)).collect()
    assert len(got) == len(want) > 20
    assert {(tuple(r.antecedent), r.consequent): (r.leads, r.confidence, r.lift) for r in got} == want
    assert marketplace_bundles(spark.createDataFrame([("l", "['a', 'b']", None)], LEADS)).collect() == []
    assert marketplace_bundles(spark.createDataFrame([], LEADS)).collect() == []


def test_paths_equal_counting_every_pattern(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows, paths = [], []
    for i in range(40):
        stages = [rng.choice(["DEMO SET", "DISCOVERY", "CLOSED WON", None]) for _ in range(rng.randrange(1, 7))]
        rows += [(f"o{i}", start + dt.timedelta(hours=15 * n), s and rng.choice([s, f" {s.lower()} "]), False) for n, s in enumerate(stages)]
        paths.append([s for s, _ in itertools.groupby(stages) if s])
    paths = [p for p in paths if p]
    contained = [{c for n in range(2, len(p) + 1) for c in itertools.combinations(p, n)} for p in paths]
    counts = {c: sum(c in x for x in contained) for c in set().union(*contained)}
    want = {c: (n, pytest.approx(n / len(paths))) for c, n in counts.items() if n >= 5}
    rows += rows[:30]
    rng.shuffle(rows)
    got = stage_path_patterns(spark.createDataFrame(rows, UPDATES)).collect()
    assert len(got) == len(want) > 10
    assert {tuple(r.pattern): (r.opportunities, r.share) for r in got} == want
    assert stage_path_patterns(spark.createDataFrame([], UPDATES)).collect() == []


def test_runs_are_the_cheapest_cut():
    def cost(total, reached):
        n, k = sum(total), sum(reached)
        return -2 * sum(x * math.log(x / n) for x in (k, n - k) if x)

    rng = random.Random(5)
    for _ in range(20):
        total = [rng.randrange(1, 90) for _ in range(8)]
        reached = [round(n * rng.choice([0, 0.2, 0.2, 0.7, 1])) for n in total]
        ways = [[0, *cuts, 8] for size in range(8) for cuts in itertools.combinations(range(1, 8), size)]
        sums = [15 * (len(w) - 2) + sum(cost(total[a:b], reached[a:b]) for a, b in itertools.pairwise(w)) for w in ways]
        found = steady_runs(np.array(total), np.array(reached))
        assert sums[ways.index([0, *[end for _, end in found]])] == pytest.approx(min(sums))


def test_planted_shift_is_found_and_noise_is_not(spark):
    months = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(24) if m != 7]
    rows = [(m, g, 200, 100, 60 + i % 3, 40 if g and m >= dt.date(2024, 3, 1) else 10, 0) for i, m in enumerate(months) for g in ("SEARCH", None)]
    rows += [(None, "SEARCH", 900, 0, 0, 900, 0)]
    monthly = spark.createDataFrame(rows, "month date, channel_group string, opp_created bigint, demos_set bigint, demos_held bigint, closed_won bigint, closed_lost bigint")
    got = {(r.channel_group, r.measure, r.from_month): tuple(r)[3:] for r in funnel_change_points(monthly).collect()}
    whole, shift = (months[0], months[-1]), dt.date(2024, 3, 1)
    assert len(got) == 9
    assert got["SEARCH", "closed_won", months[0]] == (dt.date(2024, 2, 1), 2600, 130, 0.05)
    assert got["SEARCH", "closed_won", shift] == (whole[1], 2000, 400, 0.2)
    assert got[None, "closed_won", whole[0]] == (whole[1], 4600, 230, 0.05)


def test_reach_is_close_to_exact_counts(spark, sf001):
    touches = read_source(spark, "lead_touches", sf001)
    summaries = daily_reach(touches).checkpoint()
    exact = channel_touches(touches).select("lead_id", "channel_group", F.to_date("touched_at").alias("touch_day")).toPandas()
    rolled = {(r.day, r.channel_group): (r.touches, r.leads) for r in rolling_reach(summaries).collect()}
    last, groups = exact["touch_day"].max(), exact.groupby("channel_group", dropna=False)
    windows = {}
    for group, rows in groups:
        day = rows["touch_day"].min()
        while day <= last:
            inside = rows[(rows["touch_day"] <= day) & (rows["touch_day"] > day - dt.timedelta(days=28))]
            if len(inside):
                windows[day, group if isinstance(group, str) else None] = (len(inside), inside["lead_id"].nunique())
            day += dt.timedelta(days=1)
    assert rolled.keys() == windows.keys()
    for key, (count, leads) in windows.items():
        assert rolled[key][0] == count
        assert abs(rolled[key][1] - leads) <= max(0.05 * leads, 2 if leads < 40 else 0)
    start, end = dt.date(2023, 2, 3), dt.date(2024, 9, 17)
    inside = exact[(exact["touch_day"] >= start) & (exact["touch_day"] <= end)]
    for row in reach_between(summaries, start, end).where("channel_group IS NOT NULL").collect():
        rows = inside[inside["channel_group"] == row.channel_group]
        assert row.touches == len(rows)
        assert row.leads == pytest.approx(rows["lead_id"].nunique(), rel=0.05)
