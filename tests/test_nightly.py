"""The nightly run leaves the models of a full refresh over the merged opportunities."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_close, normalise
from gtmflow.operators import changefeed
from gtmflow.plans import nightly
from gtmflow.plans.incremental import MONTH
from gtmflow.plans.refresh import MODEL_NAMES, refresh
from gtmflow.sources.raw import OPPORTUNITY_COLUMNS, RAW_COLUMNS, read_source
from gtmflow.sources.store import ModelStore


def stored(spark, store):
    """Every model's rows, without months recorded as cleared."""
    frames = {n: nightly.read_fact(spark, store, n, spark.read.parquet(store.path(n)).schema) if n in nightly.created_month() else store.read(n) for n in MODEL_NAMES}
    return {n: [tuple(r) for r in df.drop(MONTH).collect()] for n, df in frames.items()}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_nightly_run_equals_full_refresh(spark, tmp_path, request, tables):
    location = request.getfixturevalue(tables)
    updates = read_source(spark, "opportunity_updates", location)
    if tables == "odd":  # made up for the test: every deal of one month is deleted
        month = F.substring("created_date", 1, 7)
        deals = read_source(spark, "opportunities", location)
        doomed = deals.where(month == deals.where("created_date IS NOT NULL").groupBy(month.alias("m")).count().orderBy("count", "m").first().m)
        stamp = F.lit(dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
        updates = updates.unionByName(doomed.withColumns({"system_modstamp": stamp, "is_deleted": F.lit(True)}))

    merged = str(tmp_path / "merged")
    for name in RAW_COLUMNS:
        raw = read_source(spark, name, location)
        (changefeed.opportunity_upsert(raw, updates).drop("system_modstamp") if name == "opportunities" else raw).write.parquet(f"{merged}/{name}")
    full = ModelStore(spark, str(tmp_path / "full"))
    refresh(spark, merged, full)

    store = ModelStore(spark, str(tmp_path / "nightly"))
    nightly.start(spark, location, store)
    before = stored(spark, store)
    report = {r.model: r[1:] for r in nightly.apply_updates(spark, store, updates).collect()}
    after, want = stored(spark, store), stored(spark, full)
    assert list(report) == MODEL_NAMES
    for name, (rows, added, removed) in report.items():
        assert_close(after[name], want[name])
        assert rows == len(after[name]) == len(before[name]) + added - removed, name
        if name != "cac_ltv":
            old, new = normalise(before[name]), normalise(after[name])
            assert (added, removed) == ((new - old).total(), (old - new).total()), name
    assert report["fact_opportunity"][1] > 0 and report["cac_ltv"][1] > 0

    again = nightly.apply_updates(spark, store, updates)
    assert {r.model: r[1:] for r in again.collect()} == {name: (rows, 0, 0) for name, (rows, _, _) in report.items()}


def test_run_that_stopped_before_the_merged_records_is_repeated(spark, tmp_path, sf001, monkeypatch):
    """Models are made from the one before, and the repeated run still finds what the feed changes."""
    updates, gathered = read_source(spark, "opportunity_updates", sf001), {}
    store, write = ModelStore(spark, str(tmp_path / "models")), nightly.write_months
    nightly.start(spark, sf001, store)

    def stopping(rows, path, gather=True):
        gathered[path.rsplit("/", 1)[1]] = gather
        if path == store.path("opportunities"):
            raise RuntimeError("stopped for the test")
        write(rows, path, gather)

    with monkeypatch.context() as patched:
        patched.setattr(nightly, "write_months", stopping)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            nightly.apply_updates(spark, store, updates)
    # Only the merged records and their first staging have to be brought together by month.
    assert gathered == {"stg_opportunities": True, "stg2_opportunities": False, "fact_opportunity": False, "opportunities": True}
    again = {r.model: r for r in nightly.apply_updates(spark, store, updates).collect()}
    assert all(again[name].added > 0 and again[name].removed > 0 for name in ("stg_opportunities", "stg2_opportunities", "fact_opportunity"))


def test_staged_changes_compare_rows_after_their_repeats_are_dropped(spark):
    def deals(*rows):  # made up for the test: (id, demo-set date)
        schema = ", ".join(f"{c} {'boolean' if c == 'demo_held' else 'string'}" for c in OPPORTUNITY_COLUMNS)
        return spark.createDataFrame([tuple({"opportunity_id": k, "demo_set_date": day}.get(c) for c in OPPORTUNITY_COLUMNS) for k, day in rows], schema)

    old = deals(("a", "0024-03-05"), ("a", "2024-03-05"), ("b", "2024-03-05"), ("c", None))
    new = deals(("a", "2024-03-05"), ("b", "2024-03-06"), ("d", None))
    found = {(r.opportunity_id, str(r.demo_set_date), r.now) for r in nightly.staged_changes(old, new).collect()}
    assert found == {("b", "2024-03-05", False), ("b", "2024-03-06", True), ("c", "None", False), ("d", "None", True)}


def test_doubles_as_good_as_equal_are_the_same(spark):
    schema = "k string, x double, y double"
    old = [("a", 1.0, 5.0), ("a", 1.0, 5.0), ("b", None, 1.0), ("c", 3.0, 1.0), ("d", float("nan"), 0.0)]
    new = [("a", 1.0 + 1e-12, 5.0), ("b", None, 1.0), ("c", 3.00001, 1.0), ("d", float("nan"), 0.0), (None, None, None)]
    assert nightly.difference(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)) == (2, 2)
