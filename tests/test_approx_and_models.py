"""Approximate aggregates within their bounds, and held-out quality of the models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gtmflow.functions.cleaning import repair_date
from gtmflow.operators import accounts, revenue
from gtmflow.operators.conformed import with_channel_group
from gtmflow.operators.scoring import auc, lead_conversion_score, lead_features, opportunity_features, win_probability
from gtmflow.plans.models import Models


def within(estimate, exact):
    return abs(estimate - exact) <= 2 if exact < 40 else abs(estimate - exact) <= 0.05 * exact


def test_approx_distinct_leads(spark, sf01):
    m = Models(spark, sf01)
    exact = {r.month: r.n for r in m.leads.groupBy(F.trunc(repair_date("form_submission_date"), "month").alias("month"))
             .agg(F.count_distinct("lead_id").alias("n")).collect()}
    got = {r.month: r.leads for r in accounts.approx_distinct_leads_by_month(m.leads).collect()}
    assert set(got) == set(exact)
    assert all(within(got[k], exact[k]) for k in exact)


def test_approx_distinct_accounts(spark, sf01):
    m = Models(spark, sf01)
    rows = with_channel_group(m.fact_opportunity)
    exact = {(r.month, r.channel_group): r.n for r in rows.groupBy(
        F.trunc("opp_start_date", "month").alias("month"), "channel_group").agg(F.count_distinct("account_id").alias("n")).collect()}
    got = {(r.month, r.channel_group): r.accounts for r in accounts.distinct_accounts_by_channel_month(m.fact_opportunity).collect()}
    assert all(within(got[k], exact[k]) for k in exact)


def test_quantiles_within_rank_bound(spark, sf01):
    m = Models(spark, sf01)
    wins = with_channel_group(m.fact_opportunity.where("stage_name = 'CLOSED WON' AND created_date IS NOT NULL AND close_date IS NOT NULL"))
    days: dict = {}
    for r in wins.select("channel_group", F.datediff("close_date", "created_date").alias("d")).collect():
        days.setdefault(r.channel_group, []).append(r.d)
    for r in revenue.days_to_close_quantiles(m.fact_opportunity).collect():
        values = sorted(days[r.channel_group])
        n = len(values)
        tolerance = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - target) <= tolerance for rank in ranks)


@pytest.mark.slow
def test_lead_conversion_auc(spark, sf01):
    m = Models(spark, sf01)
    scored = lead_conversion_score(m.stg_leads)
    labels = lead_features(m.stg_leads).select("lead_id", "label")
    assert scored.agg(F.min("score"), F.max("score")).first()[0] >= 0
    assert auc(scored.join(labels, "lead_id"), "score", "label") >= 0.56


@pytest.mark.slow
def test_win_probability_auc(spark, sf01):
    m = Models(spark, sf01)
    scored = win_probability(m.fact_opportunity, m.stg_opportunities)
    labels = opportunity_features(m.fact_opportunity, m.stg_opportunities).where("label IS NOT NULL").select("opportunity_id", "label")
    assert scored.select("opportunity_id").distinct().count() == scored.count()
    assert auc(scored.join(labels, "opportunity_id"), "win_probability", "label") >= 0.65
