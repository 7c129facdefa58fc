"""Visits of leads, in one go and as touches stream in. The touches are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from compare import normalise
from gtmflow.operators.sessions import touch_sessions
from gtmflow.streaming import jobs
from gtmflow.streaming.sinks import ChangeLogTable

SCHEMA = "lead_id string, touched_at timestamp, channel string"


def made_up_touches():
    rng = random.Random(2)
    start = dt.datetime(2024, 5, 1, 23, 0, tzinfo=dt.timezone.utc)
    rows = {(f"l{rng.randrange(6)}", start + dt.timedelta(minutes=10 * rng.randrange(300))): rng.choice([" Google ", "ig", "\tReferral", None]) for _ in range(500)}
    return [(lead, at, channel) for (lead, at), channel in rows.items()]


def test_visits_end_after_half_an_hour(spark):
    rows = made_up_touches()
    want, last = [], {}
    for lead, at, channel in sorted(rows, key=lambda r: r[:2]):
        if lead not in last or at - last[lead][2] >= dt.timedelta(minutes=30):
            group = {" Google ": "SEARCH", "ig": "PAID_SOCIAL", "\tReferral": "REFERRAL", None: None}[channel]
            last[lead] = [lead, at, at, 0, group]
            want.append(last[lead])
        last[lead][2:4] = at, last[lead][3] + 1
    got = touch_sessions(spark.createDataFrame(rows + rows[:50], SCHEMA))
    zone = dt.timezone.utc
    assert sorted((r.lead_id, r.session_start.astimezone(zone), r.session_end.astimezone(zone), r.touches, r.entry_channel) for r in got.collect()) == sorted(map(tuple, want))


def test_late_touches_join_visits_already_reported(spark, tmp_path):
    rows = made_up_touches()
    random.Random(3).shuffle(rows)
    folder = str(tmp_path / "touches")
    for i in range(4):  # every run starts anew and finds one more file
        spark.createDataFrame(rows[i::4] + rows[:20], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        visits = jobs.touch_sessions(spark, stream, jobs.StreamPaths(str(tmp_path / "stream")))
    want = touch_sessions(spark.createDataFrame(rows, SCHEMA))
    assert normalise(jobs.current_sessions(visits).select(want.columns).collect()) == normalise(want.collect())


def test_touches_are_not_joined_to_themselves(spark):
    """Each join or further sort would hold a task's touches in memory once more."""
    plan = touch_sessions(spark.createDataFrame(made_up_touches(), SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Window") <= 4


def test_a_bucket_is_one_file(spark, tmp_path):
    log = ChangeLogTable(spark, str(tmp_path / "log"), ["lead_id", "touched_at"], spark.createDataFrame([], SCHEMA).schema, buckets=4)
    log.write_batch(spark.createDataFrame(made_up_touches(), SCHEMA).repartition(8), 0)
    assert len(spark.read.parquet(str(tmp_path / "log")).inputFiles()) <= 4
