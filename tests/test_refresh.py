"""Full refresh is idempotent; resuming an interrupted refresh reaches the same end state."""

from __future__ import annotations

import tempfile


from compare import normalise
from gtmflow.plans.refresh import MODEL_GRAPH, MODEL_NAMES, refresh
from gtmflow.sources.raw import read_source
from gtmflow.sources.store import ModelStore, write_model


def stored(store):
    return {n: normalise(store.read(n).collect()) for n in MODEL_NAMES}


def test_refresh_twice_is_idempotent(spark, sf001):
    store = ModelStore(spark, tempfile.mkdtemp(prefix="gtmflow-models-"))
    first = refresh(spark, sf001, store)
    assert first.checks["qa_held_exceeds_set"].count() == 0
    assert first.checks["qa_start_before_created"].first()[0] >= 0
    assert spark.table("funnel_period").count() == 1
    report = normalise(first.report.collect())
    before = stored(store)
    second = refresh(spark, sf001, store)
    assert normalise(second.report.collect()) == report
    assert stored(store) == before


def test_resume_rewrites_missing_and_downstream(spark, sf001):
    full = ModelStore(spark, tempfile.mkdtemp(prefix="gtmflow-models-"))
    refresh(spark, sf001, full)
    store = ModelStore(spark, tempfile.mkdtemp(prefix="gtmflow-models-"))
    refresh(spark, sf001, store, models=MODEL_NAMES[:6])
    name, inputs, build = MODEL_GRAPH[6]
    frames = {u: read_source(spark, u[4:], sf001) if u.startswith("raw:") else store.read(u) for u in inputs}
    write_model(build(frames).limit(3), store.path(name))
    assert not store.is_complete(name)
    resumed = refresh(spark, sf001, store, resume=True)
    assert set(resumed.written) == set(MODEL_NAMES[6:])
    assert stored(store) == stored(full)
    again = refresh(spark, sf001, store, resume=True)
    assert again.written == []


def test_monthly_partitions_replace_only_their_months(spark, sf001):
    from gtmflow.plans import queries

    first = normalise(queries.leads_monthly_partitions(spark, sf001).collect())
    second = normalise(queries.leads_monthly_partitions(spark, sf001).collect())
    assert first == second
    total = sum(r[1] for r in queries.leads_monthly_partitions(spark, sf001).collect())
    assert total == queries.fact_lead(spark, sf001).count()
    assert any(r[0] is None for r in first)


def test_marts_from_stored_models_equal_marts_from_raw(spark, sf001):
    from gtmflow.plans.models import Models

    store = ModelStore(spark, tempfile.mkdtemp(prefix="gtmflow-models-"))
    refresh(spark, sf001, store)
    stored = Models.from_store(spark, sf001, store)
    raw = Models(spark, sf001)
    assert "stg_leads" in stored.__dict__ and "fact_opportunity" in stored.__dict__
    for mart in ("funnel_monthly", "cac_ltv", "spend_cac", "loss_reasons", "won_ltv"):
        assert normalise(getattr(stored, mart).collect()) == normalise(getattr(raw, mart).collect()), mart
