"""Attribution, reps, restated funnels, the open book and response times: laws on the test
tables and hand-made rows, invented for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gtmflow.operators import attribution, funnel, reps
from gtmflow.plans import queries

DAY = dt.date(2024, 3, 10)
FACT = "opportunity_id string, stage_name string, close_date date"


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 3, day, 12)


@pytest.fixture(scope="module")
def small(spark):
    touches = [("a", at(1), "Google"), ("a", at(1), "Google"), ("a", at(2), None), ("a", at(20), "media"), ("b", at(3), " facebook "), ("c", at(4), "google")]
    leads = [("a", "won", 0.0), ("b", "lost", 0.0), ("d", "alone", 100.0)]
    facts = [("won", "CLOSED WON", DAY), ("won", "CLOSED WON", DAY), ("alone", "CLOSED WON", DAY), ("lost", "CLOSED LOST", DAY)]
    return (spark.createDataFrame(touches, "lead_id string, touched_at timestamp, channel string"),
            spark.createDataFrame(leads, "lead_id string, converted_opportunity_id string, predicted_sales_with_owner double"),
            spark.createDataFrame(facts, FACT))


def test_credit_of_small_rows(small):
    got = {r.channel_group: (r.first_touch_wins, r.last_touch_wins, r.linear_wins, r.linear_value) for r in attribution.channel_attribution(*small).collect()}
    assert got == {"SEARCH": (1, 0, 0.5, 3000), None: (0, 1, 0.5, 3000), "NO_TOUCH": (1, 1, 1, 6060)}


def test_removal_effect_of_small_rows(small):
    # Paths: START SEARCH null WON, START PAID_SOCIAL NONE, START SEARCH NONE.
    got = {r.channel_group: r for r in attribution.channel_removal_effect(*small).collect()}
    assert {c: (r.touches, round(r.removal_effect, 9), round(r.credited_wins, 9)) for c, r in got.items()} == {
        "SEARCH": (2, 1, 0.5), None: (1, 1, 0.5), "PAID_SOCIAL": (1, 0, 0)}
    touches, leads, facts = small
    unwon = attribution.channel_removal_effect(touches, leads, facts.limit(0)).collect()
    assert all(r.removal_effect is None and r.credited_wins is None for r in unwon)
    assert attribution.channel_removal_effect(touches.limit(0), leads, facts).count() == 0


def test_reps_keep_what_they_won(spark):
    facts = spark.createDataFrame(
        [("x", "CLOSED WON", DAY, None, dt.date(2024, 3, 2), "OTHER"), ("y", "OPEN", None, None, None, "OTHER")],
        FACT + ", demo_set_date date, demo_held_date date, loss_reason_group string")
    log = spark.createDataFrame([("x", "r1", at(1)), ("x", "r2", at(5)), ("x", "r3", at(20)), ("x", "r3", at(20))], "opportunity_id string, rep_id string, assigned_at timestamp")
    got = {r.rep_id: (r.opportunities, r.demos, r.wins) for r in reps.rep_productivity(log, facts).collect()}
    assert got == {"r1": (0, 1, 0), "r2": (0, 0, 1), "r3": (1, 0, 0), None: (1, 0, 0)}


def test_open_book_of_small_rows(spark):
    rows = [("GOOGLE", "OPEN", dt.date(2024, 1, 5), None), ("GOOGLE", "CLOSED LOST - X", dt.date(2024, 1, 9), dt.date(2024, 3, 1)),
            (None, "CLOSED WON", dt.date(2024, 2, 9), dt.date(2024, 1, 1)), (None, "CLOSED WON", dt.date(2020, 2, 9), None)]
    facts = spark.createDataFrame(rows, "source_channel string, stage_name string, created_date date, close_date date")
    got = {(r.month.month, r.channel_group): (r.opened, r.closed, r.open_at_end) for r in funnel.open_deals_by_month(facts).collect()}
    assert got == {(1, "SEARCH"): (2, 0, 2), (2, "SEARCH"): (0, 0, 2), (3, "SEARCH"): (0, 1, 1),
                   (1, None): (0, 0, 0), (2, None): (1, 1, 0), (3, None): (0, 0, 0)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_totals_on_tables(request, spark, folder):
    folder = request.getfixturevalue(folder)

    def total(df, *columns):
        return [round(x, 6) for x in df.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in columns]).first()]

    facts = queries.Models(spark, folder).fact_opportunity
    wins = facts.where("stage_name = 'CLOSED WON'").select("opportunity_id").distinct().count()
    assert total(queries.channel_attribution(spark, folder), "first_touch_wins", "last_touch_wins", "linear_wins") == [wins] * 3
    assert total(queries.rep_productivity(spark, folder), "opportunities", "wins") == [facts.select("opportunity_id").distinct().count(), wins]
    counts = ("leads", "converted", "won")
    assert total(queries.lead_response_time(spark, folder), *counts) == total(queries.lead_conversion_by_month(spark, folder), *counts)
    changes = {r.measure: r.change for r in queries.funnel_restatement(spark, folder).groupBy("measure").agg(F.sum("change").alias("change")).collect()}
    before, after = (total(q(spark, folder), *funnel.MEASURES) for q in (queries.funnel_monthly, queries.funnel_monthly_after_updates))
    assert [changes.get(m, 0) for m in funnel.MEASURES] == [b - a for a, b in zip(before, after, strict=True)]
