"""Reports on unreadable text, on rows made up for the test."""

from __future__ import annotations

import pytest

from compare import assert_close
from gtmflow.operators import quality
from gtmflow.sources.raw import RAW_COLUMNS


def table(spark, name, rows):
    """A raw extract whose unnamed columns are null."""
    columns = RAW_COLUMNS[name]
    return spark.createDataFrame([[r.get(c) for c in columns] for r in rows], ", ".join(f"{c} string" for c in columns))


def test_parse_failure_report(spark):
    leads = table(spark, "leads", [
        {"predicted_sales_with_owner": "12,5", "location_count": "3.0", "marketplaces_used": "['a'] ['b']", "cuisine_types": "[]"},
        {"predicted_sales_with_owner": "unknown", "location_count": "n/a", "marketplaces_used": "['a']", "cuisine_types": "nan"},
        {"marketplaces_used": "['Joe's']", "online_ordering_used": "\t['x']\n"},
    ])
    advertising = table(spark, "expenses_advertising", [{"advertising": "US$1,50"}, {"advertising": "n/a"}])
    salary = table(spark, "expenses_salary_and_commissions", [{"outbound_sales_team": ""}, {"inbound_sales_team": "US$12,345.67"}])
    got = {r.column_name: (r.raw_values, r.failed) for r in quality.parse_failure_report(leads, advertising, salary).collect()}
    assert got == {
        "predicted_sales_with_owner": (2, 1), "location_count": (2, 1), "marketplaces_used": (3, 2), "online_ordering_used": (1, 0),
        "cuisine_types": (2, 0), "advertising": (2, 1), "outbound_sales_team": (1, 1), "inbound_sales_team": (1, 1)}


def test_date_quarantine(spark):
    leads = table(spark, "leads", [
        {"lead_id": "a", "form_submission_date": "0024-03-05"}, {"lead_id": "b", "form_submission_date": "0024-02-30"},
        {"lead_id": "c", "first_meeting_booked_date": "2024-01"}, {"lead_id": "c", "first_meeting_booked_date": "2024-01"}, {"lead_id": "d"}])
    bad = {(r.table_name, r.record_id, r.column_name, r.raw_value) for r in quality.date_quarantine(leads, "leads").collect()}
    assert bad == {("leads", "b", "form_submission_date", "0024-02-30"), ("leads", "c", "first_meeting_booked_date", "2024-01")}
    assert [r.lead_id for r in quality.readable_rows(leads, "leads").orderBy("lead_id").collect()] == ["a", "d"]


def test_comparison_notices_small_errors():
    assert_close([("a", 1000.0), ("a", 2.0)], [("a", 2.0 + 1e-12), ("a", 1000.0)])
    for other in ([("a", 1001.0)], [("b", 1000.0)], [("a", None)], []):
        with pytest.raises(AssertionError):
            assert_close([("a", 1000.0)], other)
