"""Touches and changes of stage that arrive late, twice and in any order still pair up. The rows
are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from gtmflow.streaming import jobs

TOUCH = "lead_id string, touched_at timestamp, channel string"
VERSION = "opportunity_id string, system_modstamp timestamp, stage_name string"


def test_pairs_whatever_the_arrival(spark, tmp_path):
    rng = random.Random(8)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    day = lambda: start + dt.timedelta(days=rng.randrange(90))
    touches = list({(f"l{rng.randrange(8)}", day()) for _ in range(60)})
    versions = list({(f"o{rng.randrange(5)}", day()): None for _ in range(50)})
    versions = [(*v, rng.choice(["Demo Set", " DEMO SET", "Discovery", None])) for v in versions]
    links = [(f"l{i}", f"o{i % 4}") for i in range(7)] + [("l1", "o3"), ("l1", "o3"), ("l2", None), ("l9", "o1")]

    want, last = set(), {}
    for deal, at, stage in sorted(versions, key=lambda v: v[:2]):
        stage = stage and stage.strip().upper()
        if deal not in last or last[deal] != stage:
            want |= {(lead, seen, "SEARCH", deal, at, stage) for lead, seen in touches
                     if (lead, deal) in links and dt.timedelta(0) <= at - seen <= dt.timedelta(days=30)}
        last[deal] = stage

    rng.shuffle(touches)
    rng.shuffle(versions)
    folders = [str(tmp_path / name) for name in ("touches", "versions")]
    for i in range(3):  # every run starts anew and finds one more file on each side
        streams = []
        for folder, schema, rows in zip(folders, (TOUCH, VERSION), ([(*t, " google") for t in touches], versions), strict=True):
            spark.createDataFrame(rows[i::3] + rows[:5], schema).coalesce(1).write.mode("append").parquet(folder)
            streams.append(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder))
        pairs = jobs.touches_before_changes(spark, *streams, spark.createDataFrame(links, "lead_id string, opportunity_id string"), jobs.StreamPaths(str(tmp_path / "stream")))
    got = [(r[0], r[1].astimezone(dt.timezone.utc), *r[2:4], r[4].astimezone(dt.timezone.utc), r[5]) for r in jobs.current_pairs(pairs).collect()]
    assert len(got) == len(want) > 30
    assert set(got) == want


def test_a_busy_deal_is_stored_once(spark, tmp_path):
    """Sixty leads of one deal that keeps changing stage have far more pairs than rows."""
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    touches = [(f"l{i}", start + dt.timedelta(minutes=i), "google") for i in range(60)]
    versions = [("o1", start + dt.timedelta(hours=2 + i), f"Stage {i}") for i in range(50)]
    links = spark.createDataFrame([(f"l{i}", "o1") for i in range(60)], "lead_id string, opportunity_id string")
    streams = []
    for name, schema, rows in (("touches", TOUCH, touches), ("versions", VERSION, versions)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / name))
        streams.append(spark.readStream.schema(schema).parquet(str(tmp_path / name)))
    pairs = jobs.touches_before_changes(spark, *streams, links, jobs.StreamPaths(str(tmp_path / "stream")))
    assert jobs.current_pairs(pairs).count() == 60 * 50
    tables = [path for path in (tmp_path / "stream").iterdir() if not path.name.startswith("_")]
    assert sum(spark.read.parquet(str(path)).count() for path in tables) <= len(touches) + 2 * len(versions)
