"""Known results on the hand-made dataset."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from golden import golden_tables
from gtmflow.operators import quality, revenue, staging
from gtmflow.plans.models import Models

D = dt.date


@pytest.fixture(scope="module")
def models(spark):
    return Models(spark, "unused", overrides=golden_tables(spark))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_funnel_monthly(models):
    expected = [
        (D(2023, 12, 1), None, 1, 1, 0, 1, 0),
        (D(2024, 1, 1), "PAID_SOCIAL", 1, 1, 1, 1, 0),
        (D(2024, 1, 1), "SEARCH", 1, 1, 1, 1, 0),
        (D(2024, 2, 1), "OUTBOUND", 1, 1, 0, 0, 1),
        (D(2024, 3, 1), "OTHER", 1, 1, 1, 0, 1),
        (D(2024, 4, 1), "REFERRAL", 1, 0, 0, 0, 1),
        (D(2024, 6, 1), "PAID_SOCIAL", 1, 0, 0, 0, 1),
        (D(2024, 7, 1), "PAID_SOCIAL", 1, 1, 1, 0, 0),
    ]
    got = [tuple(r) for r in models.funnel_monthly.collect()]
    assert got == expected


def test_cac_ltv_and_ratio(models):
    got = {(r.month, r.channel_group): r for r in revenue.ltv_cac_ratio(models.cac_ltv).collect()}
    assert set(got) == {(D(2024, 1, 1), "PAID_SOCIAL"), (D(2024, 1, 1), "SEARCH"), (D(2024, 2, 1), None)}
    paid = got[(D(2024, 1, 1), "PAID_SOCIAL")]
    assert (paid.wins, paid.total_spend_month) == (2, Decimal("6000.00"))
    assert paid.avg_ltv_12m == pytest.approx(7200.15)
    assert paid.naive_cac == pytest.approx(3000)
    assert paid.ltv_cac_ratio == pytest.approx(2.40005)
    search = got[(D(2024, 1, 1), "SEARCH")]
    assert (search.wins, search.avg_ltv_12m, search.naive_cac, search.ltv_cac_ratio) == (1, 6000.0, 6000.0, 1.0)
    feb = got[(D(2024, 2, 1), None)]
    assert (feb.wins, feb.avg_ltv_12m, feb.total_spend_month, feb.naive_cac) == (1, 6000.0, Decimal("2000.00"), 2000.0)


def test_cac_ltv_variants(models):
    m = models
    distinct = {(r.month, r.channel_group): r for r in revenue.cac_ltv(
        m.fact_opportunity, m.fact_lead, m.fact_gtm_spend, distinct_wins=True).collect()}
    paid = distinct[(D(2024, 1, 1), "PAID_SOCIAL")]
    assert (paid.wins, paid.naive_cac) == (1, 6000.0)
    assert paid.avg_ltv_12m == pytest.approx(7200.15)
    company = {(r.month, r.channel_group): r for r in revenue.cac_ltv(
        m.fact_opportunity, m.fact_lead, m.fact_gtm_spend, distinct_wins=True, cac_scope="company").collect()}
    assert company[(D(2024, 1, 1), "PAID_SOCIAL")].naive_cac == 3000.0
    assert company[(D(2024, 1, 1), "SEARCH")].naive_cac == 3000.0


def test_total_spend(models):
    got = {r.month_date: r.total_spend for r in models.stg2_spend.collect()}
    assert got == {D(2024, 1, 1): Decimal("6000.00"), D(2024, 2, 1): Decimal("2000.00"),
                   D(2024, 3, 1): Decimal("500.00"), D(2024, 7, 1): Decimal("700.00")}


def test_funnel_period(models):
    r = models.funnel_period.first()
    assert tuple(r)[:6] == (3, 6, 4, 3, 2, 4)
    assert r.win_rate_from_demo == pytest.approx(2 / 3)


def test_window_reports(models):
    assert rows(models.wins_by_source) == rows_of([("PAID_SOCIAL", "FACEBOOK", 1), ("SEARCH", "GOOGLE", 1), (None, None, 1)])
    assert rows(models.loss_reasons) == rows_of([("PRICE", "PRICE", 2), ("NO_SHOW", "NO_SHOW", 1), (None, "OTHER", 1)])
    true_counts = revenue.loss_reasons(models.fact_opportunity, models.dim_reason, fan_out=False)
    assert rows(true_counts) == rows_of([("PRICE", "PRICE", 1), ("NO_SHOW", "NO_SHOW", 1), (None, "OTHER", 1)])
    cac = models.spend_cac.first()
    assert (cac.total_spend, cac.wins) == (Decimal("8500.00"), 3)
    assert cac.naive_cac == pytest.approx(8500 / 3)


def rows_of(values):
    return sorted(values, key=repr)


def test_empty_window(spark):
    m = Models(spark, "unused", start=D(2030, 1, 1), end=D(2030, 6, 30), overrides=golden_tables(spark))
    assert tuple(m.funnel_period.first()) == (0, 0, None, None, None, None, None)
    assert tuple(m.spend_cac.first()) == (None, 0, None)


def test_quality_checks(models):
    assert models.funnel_monthly.where("demos_held > demos_set").count() == 0
    assert quality.qa_no_show_with_time(models.stg2_opportunities).first()[0] == 1
    assert quality.qa_start_before_created(models.fact_opportunity).first()[0] == 1


def test_held_exceeds_set_catches_a_planted_violation(spark):
    planted = spark.createDataFrame([(D(2024, 1, 1), "X", 1, 1, 2, 0, 0)],
                                    "month date, channel_group string, opp_created long, demos_set long, demos_held long, closed_won long, closed_lost long")
    assert quality.qa_held_exceeds_set(planted).count() == 1


def test_dedupe_is_whole_row(models):
    assert models.stg_opportunities.where("opportunity_id = 'O1'").count() == 1
    assert models.fact_opportunity.count() == 8
    assert staging.stg_leads(models.leads).count() == 5
