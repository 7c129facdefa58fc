"""Training passes over its rows several times; the rows behind the features are worked out once.
All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gtmflow.operators.scoring import lead_conversion_score, score_deals

DAYS = [dt.date(2024, 6, 1) + dt.timedelta(days=10 * i) for i in range(40)]


def counted(spark, df, column):
    """``df`` with a count of how often a value of ``column`` is worked out."""
    seen = spark.sparkContext.accumulator(0)

    def note(value):
        seen.add(1)
        return value

    return df.withColumn(column, F.udf(note, "string")(column)), seen


def test_leads_are_staged_once(spark):
    rows = [(f"l{i}", day, 1000.0 * (i % 7), 1 + i % 3, "true", ["a"], [], ["b"], i % 5, 0, 1, None, None, f"o{i}" if i % 3 == 0 else None) for i, day in enumerate(DAYS)]
    leads, seen = counted(spark, spark.createDataFrame(rows, """lead_id string, form_submission_date date, predicted_sales_with_owner double, location_count bigint,
        connected_with_decision_maker string, marketplaces_used array<string>, online_ordering_used array<string>, cuisine_types array<string>, sales_call_count bigint,
        sales_text_count bigint, sales_email_count bigint, first_meeting_booked_date string, last_sales_activity_date string, converted_opportunity_id string"""), "connected_with_decision_maker")
    assert len(lead_conversion_score(leads).collect()) == sum(day >= dt.date(2025, 1, 1) for day in DAYS)
    assert seen.value == len(rows)


def test_deals_are_staged_once(spark):
    stages = ["CLOSED WON", "CLOSED LOST", "CLOSED LOST", "DISCOVERY"]
    rows = [(f"o{i}", f"a{i % 5}", stages[i % 4], ["GOOGLE", "IG"][i % 2], day, day, None, day, day, "OTHER") for i, day in enumerate(DAYS)]
    deals, seen = counted(spark, spark.createDataFrame(rows, """opportunity_id string, account_id string, stage_name string, source_channel string, created_date date,
        demo_set_date date, demo_held_date date, close_date date, opp_start_date date, loss_reason_group string"""), "source_channel")
    staged = spark.createDataFrame([(r[0], True) for r in rows], "opportunity_id string, demo_held boolean")
    scored = score_deals(deals, staged).collect()
    assert {r.opportunity_id for r in scored if r.is_open} == {f"o{i}" for i in range(3, 40, 4)}
    assert seen.value == len(rows)
