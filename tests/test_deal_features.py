"""Features of deals against a search through every log, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from gtmflow.operators.deal_features import deal_features_as_of

UTC = dt.timezone.utc


def features(spark, updates, reps, touches, leads):
    frames = (
        spark.createDataFrame(updates, "opportunity_id string, system_modstamp timestamp, stage_name string"),
        spark.createDataFrame(reps, "opportunity_id string, assigned_at timestamp, rep_id string"),
        spark.createDataFrame(touches, "lead_id string, touched_at timestamp"),
        spark.createDataFrame(leads, "lead_id string, converted_opportunity_id string"),
    )
    utc = lambda v: v.astimezone(UTC) if isinstance(v, dt.datetime) else v
    return {tuple(utc(v) for v in r) for r in deal_features_as_of(*frames).collect()}


def made_up_logs():
    rng = random.Random(4)
    start = dt.datetime(2024, 2, 1, tzinfo=UTC)
    at = lambda: start + dt.timedelta(hours=rng.choice([1, 12, 24]) * rng.randrange(200))
    deal = lambda: f"o{rng.randrange(6)}"
    log = lambda n, key, values: [(*k, rng.choice(values)) for k in sorted({(key(), at()) for _ in range(n)})]
    updates = log(90, deal, ["Demo Set", " demo set", "Discovery", None, "Closed Won", "Closed Lost - Price"])
    touches = sorted({(f"l{rng.randrange(9)}", at()) for _ in range(120)})
    leads = [(f"l{i}", f"o{i % 4}") for i in range(8)] + [("l1", "o3"), ("l1", "o3"), ("l2", None)]
    return updates, log(30, deal, ["a", "b", None]), touches, leads


def test_equal_a_search_through_the_logs(spark):
    updates, reps, touches, leads = made_up_logs()
    entries, last = [], {}
    for deal, at, stage in updates:
        stage = stage and stage.strip().upper()
        if deal not in last or last[deal] != stage:
            entries.append((deal, at, stage))
        last[deal] = stage
    end, span = max(at for _, at, _ in updates), dt.timedelta(days=90)
    want = set()
    for deal, at, stage in entries:
        if (stage or "").startswith("CLOSED"):
            continue
        seen = [t for lead, t in touches if t <= at and (lead, deal) in leads]
        holders = sorted((t, rep) for o, t, rep in reps if o == deal and t <= at)[-1:]
        won = any(o == deal and s == "CLOSED WON" and at < t <= at + span for o, t, s in entries)
        before = sum(o == deal and t < at for o, t, _ in entries)
        want.add((deal, at, stage, before, holders[0][1] if holders else None, len(seen), max(seen, default=None), won or (False if at + span <= end else None)))
    assert {row[-1] for row in want} == {True, False, None}
    assert features(spark, updates + updates[:9], reps + reps[:9], touches + touches[:9], leads) == want


def test_later_rows_alter_only_the_outcome(spark):
    *logs, leads = made_up_logs()
    now = dt.datetime(2024, 4, 1, tzinfo=UTC)
    whole = {row[:-1] for row in features(spark, *logs, leads) if row[1] <= now}
    assert whole == {row[:-1] for row in features(spark, *[[r for r in log if r[1] <= now] for log in logs], leads)}
