"""Laws that hold for any input, checked on the small and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gtmflow.operators import funnel, quality, revenue
from gtmflow.plans.models import Models


@pytest.fixture(scope="module", params=["sf001", "odd"])
def models(request, spark):
    return Models(spark, request.getfixturevalue(request.param))


def test_daily_rolls_up_to_monthly(models):
    assert funnel.funnel_rollup_check(models.funnel_daily, models.funnel_monthly).count() == 0


def test_held_never_exceeds_set(models):
    assert quality.qa_held_exceeds_set_all_grains(
        models.funnel_daily, models.funnel_monthly, models.funnel_period
    ).count() == 0


def test_dimension_keys_unique(models):
    for r in quality.dim_key_uniqueness(models.dim_channel, models.dim_reason).collect():
        assert r.rows == r.distinct_keys


def test_fact_keeps_typed_row_count(models):
    assert models.fact_opportunity.count() == models.stg2_opportunities.count()
    assert models.fact_lead.count() == models.stg2_leads.count()


def test_window_wins_reconcile(models):
    r = quality.wins_reconciliation(models.wins_by_source, models.spend_cac).first()
    assert r.matches


def test_true_loss_counts_sum_to_window_losses(models):
    true_counts = revenue.loss_reasons(models.fact_opportunity, models.dim_reason, fan_out=False)
    total = true_counts.agg(F.sum("closed_lost")).first()[0] or 0
    lost = models.fact_opportunity.where(funnel.is_lost() & funnel.in_period("close_date")).count()
    assert total == lost


def test_dimension_lookup_equals_rule(models):
    by_rule = models.fact_opportunity
    from gtmflow.operators.conformed import fact_opportunity

    by_join = fact_opportunity(models.stg2_opportunities, models.dim_reason)
    assert by_rule.exceptAll(by_join).count() == 0 and by_join.exceptAll(by_rule).count() == 0


def test_cac_ltv_matches_row_level_definition(models):
    """The pre-aggregated CAC/LTV equals grouping the win-lead pairs joined to spend rows."""
    pairs = models.won_ltv.join(models.fact_gtm_spend, F.col("month") == F.col("month_date"), "left")
    direct = pairs.groupBy("month", "channel_group", "total_spend").agg(
        F.count(F.lit(1)).alias("wins"), F.avg("est_ltv_12m").alias("avg_ltv_12m")
    )
    fast = models.cac_ltv.select("month", "channel_group", F.col("total_spend_month").alias("total_spend"), "wins", "avg_ltv_12m")
    a = {(r.month, r.channel_group, r.total_spend): (r.wins, round(r.avg_ltv_12m, 6)) for r in direct.collect()}
    b = {(r.month, r.channel_group, r.total_spend): (r.wins, round(r.avg_ltv_12m, 6)) for r in fast.collect()}
    assert a == b
