"""Applying the change feed month by month equals rebuilding the fact from merged rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from compare import normalise
from gtmflow.operators import changefeed
from gtmflow.plans.incremental import apply_feed, write_months
from gtmflow.plans.models import Models
from gtmflow.sources.store import ModelStore, write_model


def rebuilt(spark, snapshot, updates):
    merged = changefeed.opportunity_upsert(snapshot, updates).drop("system_modstamp")
    return Models(spark, "unused", overrides={"opportunities": merged}).fact_opportunity


def test_apply_feed_twice(spark, odd):
    m = Models(spark, odd)
    store = ModelStore(spark, tempfile.mkdtemp(prefix="gtmflow-models-"))
    first = normalise(apply_feed(spark, store, m.opportunities, m.opportunity_updates).collect())
    assert first == normalise(rebuilt(spark, m.opportunities, m.opportunity_updates).collect())
    second = normalise(apply_feed(spark, store, m.opportunities, m.opportunity_updates).collect())
    assert second == first


def test_month_emptied_by_deletions(spark, sf001):
    m = Models(spark, sf001)
    snapshot = m.opportunities
    store = ModelStore(spark, tempfile.mkdtemp(prefix="gtmflow-models-"))
    apply_feed(spark, store, snapshot, m.opportunity_updates.limit(0))
    month = snapshot.select(F.trunc(F.to_date(F.col("created_date").try_cast("timestamp_ntz")), "month").alias("m")) \
        .where("m IS NOT NULL").groupBy("m").count().orderBy("count", "m").first().m
    in_month = snapshot.where(F.trunc(F.to_date(F.col("created_date").try_cast("timestamp_ntz")), "month") == F.lit(month))
    # A made-up feed that deletes every record created in one month.
    stamp = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    deletions = in_month.withColumn("system_modstamp", F.lit(stamp)).withColumn("is_deleted", F.lit(True))
    got = apply_feed(spark, store, snapshot, deletions)
    assert normalise(got.collect()) == normalise(rebuilt(spark, snapshot, deletions).collect())
    assert got.where(F.trunc("created_date", "month") == F.lit(month)).count() == 0


def test_stored_rows_are_not_staged_again(spark, sf001, tmp_path):
    """Once the fact is stored, a feed is applied without working through the snapshot."""
    m = Models(spark, sf001)
    seen = spark.sparkContext.accumulator(0)

    def note(value):
        seen.add(1)
        return value

    snapshot = m.opportunities.withColumn("stage_name", F.udf(note, "string")("stage_name"))
    store = ModelStore(spark, str(tmp_path / "models"))
    apply_feed(spark, store, snapshot, m.opportunity_updates.limit(0)).count()
    staged = seen.value
    assert staged > 0
    got = apply_feed(spark, store, snapshot, m.opportunity_updates)
    assert normalise(got.collect()) == normalise(rebuilt(spark, m.opportunities, m.opportunity_updates).collect())
    assert seen.value == staged


def test_a_month_is_one_file(spark, tmp_path):
    """Rows made up for the test: three months, spread over eight tasks."""
    rows = [(i, dt.date(2024, 1 + i % 3, 1)) for i in range(240)]
    df = spark.createDataFrame(rows, "n int, created_month date").repartition(8)
    write_months(df, str(tmp_path / "months"))
    write_model(df, str(tmp_path / "model"), ["created_month"])
    for name in ("months", "model"):
        stored = spark.read.parquet(str(tmp_path / name))
        assert len(stored.inputFiles()) == 3 and stored.count() == 240
