"""Spend allocation adds up; the forecast and the scores stay within their bounds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gtmflow.operators import changefeed, revenue
from gtmflow.operators.forecast import deal_forecast
from gtmflow.operators.scoring import SPLIT_DATE, lead_conversion_score, lead_features
from gtmflow.plans.models import Models


@pytest.fixture(scope="module", params=["sf001", "odd"])
def models(request, spark):
    return Models(spark, request.getfixturevalue(request.param))


def test_allocation_adds_up_to_monthly_spend(models):
    alloc = revenue.spend_allocation(models.fact_opportunity, models.fact_gtm_spend)
    got = {r.month: r.total for r in alloc.groupBy("month").agg(F.sum("allocated_spend").alias("total")).collect()}
    want = {r.month_date: float(r.total) for r in models.fact_gtm_spend.groupBy("month_date").agg(
        F.sum("total_spend").alias("total")).collect() if r.month_date is not None}
    assert set(got) >= set(want)
    assert all(abs(got[k] - want.get(k, 0)) < 0.01 for k in got)
    outbound = alloc.where("channel_group = 'OUTBOUND' AND opportunities > 0 AND allocated_spend > 0").select("month", "allocated_spend").collect()
    pay = {r.month_date: float(r.p) for r in models.fact_gtm_spend.groupBy("month_date").agg(F.sum("outbound_comp").alias("p")).collect()}
    assert all(abs(r.allocated_spend - pay[r.month]) < 0.01 for r in outbound)


def test_allocation_keeps_every_win(models):
    alloc = revenue.spend_allocation(models.fact_opportunity, models.fact_gtm_spend)
    assert alloc.agg(F.sum("wins")).first()[0] == models.fact_opportunity.where("stage_name = 'CLOSED WON'").count()


@pytest.mark.slow
def test_forecast_of_open_and_later_closed_deals(spark, sf01):
    m = Models(spark, sf01)
    merged = changefeed.opportunity_upsert(m.opportunities, m.opportunity_updates).drop("system_modstamp")
    after = Models(spark, sf01, overrides={"opportunities": merged})
    forecast = deal_forecast(after.fact_opportunity, after.stg_opportunities, after.fact_lead)
    rows = {r.opportunity_id: r for r in forecast.collect()}

    deals, revenue = {}, {}
    for r in after.fact_opportunity.collect():
        won, lost, created = deals.get(r.opportunity_id, (False, False, None))
        stage = r.stage_name or ""
        deals[r.opportunity_id] = (won or stage == "CLOSED WON", lost or stage.startswith("CLOSED LOST"), min(filter(None, (created, r.created_date)), default=None))
    for r in after.fact_lead.where("converted_opportunity_id IS NOT NULL").collect():
        revenue.setdefault(r.converted_opportunity_id, []).append(500 + 0.05 * (r.predicted_sales_with_owner or 0))
    is_open = {i: not (won or lost) for i, (won, lost, _) in deals.items()}
    assert {i: r.is_open for i, r in rows.items()} == {i: is_open[i] for i, (*_, c) in deals.items() if is_open[i] or c and c >= SPLIT_DATE}
    for i, r in rows.items():
        assert 0 <= r.win_probability <= 1
        assert r.est_monthly_rev == pytest.approx(sum(revenue.get(i, [500])) / len(revenue.get(i, [500])))
        assert r.expected_monthly_rev == pytest.approx(r.win_probability * r.est_monthly_rev)

    later = [(r.win_probability, deals[i][0]) for i, r in rows.items() if not r.is_open]
    won = [p for p, w in later if w]
    lost = [p for p, w in later if not w]
    assert len(later) >= 500
    assert abs(sum(p for p, _ in later) - len(won)) <= 0.25 * len(won)
    assert sum((a > b) + (a == b) / 2 for a in won for b in lost) / len(won) / len(lost) >= 0.53


@pytest.mark.slow
def test_lead_scores_cover_later_leads(spark, sf01):
    m = Models(spark, sf01)
    scored = lead_conversion_score(m.stg_leads)
    later = lead_features(m.stg_leads).where(F.col("submitted") >= F.lit(SPLIT_DATE)).select("lead_id")
    assert scored.count() == later.count() == scored.select("lead_id").distinct().count()
    lo, hi = scored.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= lo <= hi <= 1.0
    assert SPLIT_DATE == dt.date(2025, 1, 1)
