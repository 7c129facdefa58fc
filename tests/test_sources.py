"""Raw reads: case-insensitive column checks and the schema report."""

from __future__ import annotations

import pytest

from gtmflow.sources.raw import MissingColumnsError, assert_schema_ok, raw_schema_check, require_columns


def test_columns_match_case_insensitively(spark):
    df = spark.createDataFrame([("Jan-24", "US$1,00", "x")], "MONTH string, Advertising string, extra string")
    out = require_columns(df, "expenses_advertising")
    assert out.columns == ["month", "advertising"]


def test_missing_column_is_reported_and_stops(spark):
    tables = {
        "leads": spark.createDataFrame([("L1",)], "lead_id string"),
        "opportunities": spark.createDataFrame([("O1", True)], "OPPORTUNITY_ID string, demo_held boolean"),
        "expenses_advertising": spark.createDataFrame([("Jan-24", "1")], "month string, advertising string"),
        "expenses_salary_and_commissions": spark.createDataFrame([("Jan-24",)], "month string"),
    }
    report = {(r.table_name, r.column_name): (r.present, r.found_type) for r in raw_schema_check(spark, tables).collect()}
    assert len(report) == 37
    assert report[("opportunities", "opportunity_id")] == (True, "string")
    assert report[("opportunities", "demo_held")] == (True, "boolean")
    assert report[("leads", "status")] == (False, None)
    with pytest.raises(MissingColumnsError):
        assert_schema_ok(raw_schema_check(spark, tables))
    with pytest.raises(MissingColumnsError):
        require_columns(tables["leads"], "leads")
