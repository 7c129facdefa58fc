"""Stored results follow an extract that is replaced under its old name."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from compare import normalise
from gtmflow.plans import queries
from gtmflow.plans.models import Models
from gtmflow.plans.refresh import refresh
from gtmflow.sources.store import ModelStore


def test_results_equal_a_fresh_build(spark, sf001, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    for name in os.listdir(sf001):
        os.symlink(os.path.join(sf001, name), raw / name)
    location = str(raw)
    store = ModelStore(spark, str(tmp_path / "models"))
    refresh(spark, location, store)
    queries.fact_opportunity_after_updates(spark, location).count()

    fewer = pq.read_table(raw / "opportunities.parquet").slice(0, 200)
    pq.write_table(fewer, tmp_path / "new.parquet")
    os.replace(tmp_path / "new.parquet", raw / "opportunities.parquet")

    again = refresh(spark, location, store, resume=True)
    assert "fact_opportunity" in again.written and "stg_leads" not in again.written
    assert set(again.checks) == {"qa_held_exceeds_set", "qa_no_show_with_time", "qa_start_before_created"}
    fresh = Models(spark, location).fact_opportunity
    assert normalise(store.read("fact_opportunity").select(fresh.columns).collect()) == normalise(fresh.collect())
    merged = queries._after_updates(Models(spark, location)).fact_opportunity
    got = queries.fact_opportunity_after_updates(spark, location)
    assert normalise(got.select(merged.columns).collect()) == normalise(merged.collect())


STREAMS = ["leads_daily_stream", "opportunity_state_stream", "stage_change_stream", "deletes_stream", "funnel_daily_stream", "touch_sessions"]


@pytest.mark.parametrize("name", STREAMS)
def test_streams_follow_added_and_replaced_files(spark, sf001, tmp_path, name):
    extract = {"leads_daily_stream": "leads", "touch_sessions": "lead_touches"}.get(name, "opportunity_updates")
    rows = pq.read_table(os.path.join(sf001, f"{extract}.parquet"))

    def folder(label: str, *parts) -> str:
        target = tmp_path / label
        (target / extract).mkdir(parents=True, exist_ok=True)
        if name == "funnel_daily_stream" and not (target / "opportunities.parquet").exists():
            os.symlink(os.path.join(sf001, "opportunities.parquet"), target / "opportunities.parquet")
        for file, part in parts:
            pq.write_table(part, tmp_path / "new.parquet")
            os.replace(tmp_path / "new.parquet", target / extract / file)
        return str(target)

    def result(location: str):
        return normalise(getattr(queries, name)(spark, location).collect())

    first, second, other = rows.slice(0, 100), rows.slice(100, 100), rows.slice(150, 40)
    result(folder("fed", ("a.parquet", first)))
    added = result(folder("fed", ("b.parquet", second)))
    if name == "leads_daily_stream":  # counts would show rows read twice
        assert added == result(folder("both", ("a.parquet", first), ("b.parquet", second)))
    assert result(folder("fed", ("a.parquet", other))) == result(folder("swapped", ("a.parquet", other), ("b.parquet", second)))
