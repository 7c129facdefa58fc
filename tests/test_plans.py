"""Physical plans: no Python evaluation, no cartesian products, filters pushed to Parquet."""

from __future__ import annotations

import contextlib
import io

import pytest

from gtmflow.plans import queries

PLANNED = ["funnel_daily", "funnel_monthly", "funnel_period", "wins_by_source", "spend_cac", "cac_ltv",
           "won_ltv", "loss_reasons", "opportunity_upsert", "stage_history", "account_opportunity_counts"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian(spark, sf001, name):
    plan = plan_of(getattr(queries, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert node not in plan, (name, node)


def test_window_filter_and_pruning_reach_the_scan(spark, sf001):
    from gtmflow.operators.revenue import spend_cac
    from gtmflow.plans.models import Models

    stored_fact = queries.fact_opportunity(spark, sf001)
    m = Models(spark, sf001, overrides={"fact_opportunity": stored_fact})
    plan = plan_of(spend_cac(m.fact_opportunity, m.fact_gtm_spend))
    assert "EqualTo(stage_name,CLOSED WON)" in plan
    assert "GreaterThanOrEqual(close_date,2024-01-01)" in plan
    assert "ReadSchema: struct<stage_name:string,close_date:date>" in plan
