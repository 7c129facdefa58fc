"""Streams give the batch result whatever the arrival order, batch size or restarts."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import normalise
from gtmflow.operators import changefeed
from gtmflow.plans.models import Models
from gtmflow.sources.raw import read_source, require_columns
from gtmflow.streaming import jobs
from gtmflow.streaming.sinks import read_stream


def shuffled_feed(spark, location: str, parts: int) -> tuple[str, list]:
    """Write the change feed's rows, shuffled, as ``parts`` files; return the folder and files."""
    rows = read_source(spark, "opportunity_updates", location).collect()
    random.Random(7).shuffle(rows)
    folder = tempfile.mkdtemp(prefix="gtmflow-feed-")
    schema = read_source(spark, "opportunity_updates", location).schema
    chunks = [rows[i::parts] for i in range(parts)]
    staging = os.path.join(folder, "_staging")
    files = []
    for i, chunk in enumerate(chunks):
        out = os.path.join(staging, f"part{i}")
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(out)
        files.append(out)
    return folder, files


def publish(spark, folder: str, files: list[str]) -> None:
    """Move staged chunks into the stream's folder (as an upstream writer would deliver)."""
    target = os.path.join(folder, "opportunity_updates")
    os.makedirs(target, exist_ok=True)
    for f in files:
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.rename(os.path.join(f, name), os.path.join(target, f"{os.path.basename(f)}-{name}"))


def stream(spark, folder: str, schema):
    return require_columns(read_stream(spark, "opportunity_updates", folder, schema, max_files_per_trigger=1), "opportunity_updates")


@pytest.fixture(scope="module")
def feed(spark, sf001):
    folder, files = shuffled_feed(spark, sf001, 5)
    schema = read_source(spark, "opportunity_updates", sf001, check=False).schema
    return folder, files, schema


def test_state_and_events_survive_restart(spark, sf001, feed):
    folder, files, schema = feed
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="gtmflow-stream-"))
    publish(spark, folder, files[:2])
    jobs.opportunity_state(spark, stream(spark, folder, schema), paths)
    jobs.stage_change_events(spark, stream(spark, folder, schema), paths)
    jobs.deleted_records(spark, stream(spark, folder, schema), paths)
    publish(spark, folder, files[2:])
    state = jobs.current_opportunities(jobs.opportunity_state(spark, stream(spark, folder, schema), paths))
    events = jobs.latest_events(jobs.stage_change_events(spark, stream(spark, folder, schema), paths))
    deletes = jobs.deleted_records(spark, stream(spark, folder, schema), paths)
    updates = read_source(spark, "opportunity_updates", sf001)
    latest = changefeed.latest_versions(updates).where(~F.col("is_deleted")).drop("is_deleted")
    assert normalise(state.select(*latest.columns).collect()) == normalise(latest.collect())
    assert normalise(events.collect()) == normalise(changefeed.stage_changes(updates).collect())
    assert normalise(deletes.collect()) == normalise(changefeed.deletes(updates).collect())


def test_live_funnel_equals_batch_after_updates(spark, sf001):
    folder, files = shuffled_feed(spark, sf001, 4)
    schema = read_source(spark, "opportunity_updates", sf001, check=False).schema
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="gtmflow-stream-"))
    snapshot = read_source(spark, "opportunities", sf001)
    publish(spark, folder, files[:1])
    jobs.funnel_daily_live(spark, snapshot, stream(spark, folder, schema), paths)
    publish(spark, folder, files[1:])
    live = jobs.funnel_daily_live(spark, snapshot, stream(spark, folder, schema), paths)
    m = Models(spark, sf001)
    merged = changefeed.opportunity_upsert(m.opportunities, m.opportunity_updates).drop("system_modstamp")
    batch = Models(spark, sf001, overrides={"opportunities": merged}).funnel_daily
    assert normalise(live.collect()) == normalise(batch.collect())
    stored = spark.read.parquet(paths.table("funnel_daily"))
    assert normalise(stored.collect()) == normalise(batch.collect())


def test_lead_counts_per_day(spark, sf001):
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="gtmflow-stream-"))
    schema = read_source(spark, "leads", sf001, check=False).schema
    leads = require_columns(read_stream(spark, "leads", sf001, schema), "leads")
    first = jobs.leads_per_day(spark, leads, paths)
    again = jobs.leads_per_day(spark, require_columns(read_stream(spark, "leads", sf001, schema), "leads"), paths)
    assert normalise(first.collect()) == normalise(again.collect())
    raw = read_source(spark, "leads", sf001)
    from gtmflow.functions.cleaning import repair_date

    exact = raw.groupBy(repair_date("form_submission_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("lead_id").alias("leads")
    )
    assert normalise(again.collect()) == normalise(exact.collect())


def test_compaction_keeps_current_values_and_prunes_old_batches(spark):
    from gtmflow.streaming.sinks import ChangeLogTable

    schema = spark.createDataFrame([], "k string, v bigint").schema
    table = ChangeLogTable(spark, tempfile.mkdtemp(prefix="gtmflow-log-") + "/t", ["k"], schema)
    # Made-up keys and values for the test.
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    table.write_batch(spark.createDataFrame([("a", 2)], schema), 1)
    table.compact(1)
    table.write_batch(spark.createDataFrame([("b", 3), ("c", 1)], schema), 2)
    table.write_batch(spark.createDataFrame([("b", 3), ("c", 1)], schema), 2)
    assert sorted(tuple(r) for r in table.current().collect()) == [("a", 2), ("b", 3), ("c", 1)]
    assert sorted(tuple(r) for r in table.current(before=2).collect()) == [("a", 2), ("b", 1)]
    assert table.log().agg(F.min("batch_id")).first()[0] == 1


def test_bucketed_reads_prune_to_touched_buckets(spark):
    import contextlib
    import io

    from gtmflow.streaming.sinks import ChangeLogTable

    schema = spark.createDataFrame([], "k string, v bigint").schema
    table = ChangeLogTable(spark, tempfile.mkdtemp(prefix="gtmflow-log-") + "/t", ["k"], schema, buckets=16)
    # Made-up keys and values for the test.
    table.write_batch(spark.createDataFrame([(f"k{i}", i) for i in range(200)], schema), 0)
    table.write_batch(spark.createDataFrame([("k7", 70)], schema), 1)
    wanted = spark.createDataFrame([("k7",), ("k9",)], "k string")
    got = table.current(only=wanted)
    assert sorted(tuple(r) for r in got.collect()) == [("k7", 70), ("k9", 9)]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        table.rows_for(wanted).explain("formatted")
    import re

    assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ (IN \(|= )", out.getvalue())
