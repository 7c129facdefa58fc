"""A small hand-made dataset with known results (made up for the tests, not real CRM data)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gtmflow.sources.raw import LEAD_COLUMNS, OPPORTUNITY_COLUMNS

NBSP = "\u00a0"

OPPORTUNITIES = [
    dict(opportunity_id="O1", stage_name="Closed Won", how_did_you_hear_about_us_c="Facebook", created_date="2024-01-03 09:00:00",
         demo_set_date="0024-01-05", demo_time="2024-01-08 15:00:00", close_date="0024-01-20"),
    dict(opportunity_id="O1", stage_name="Closed Won", how_did_you_hear_about_us_c="Facebook", created_date="2024-01-03 09:00:00",
         demo_set_date="0024-01-05", demo_time="2024-01-08 15:00:00", close_date="0024-01-20"),
    dict(opportunity_id="O2", stage_name=" closed won ", how_did_you_hear_about_us_c="Google", created_date="2024-01-10 09:00:00",
         demo_time="2024-01-12 10:00:00", close_date="0024-01-31"),
    dict(opportunity_id="O3", stage_name="Closed Won", created_date="2023-12-20 09:00:00", demo_set_date="0023-12-28",
         close_date="0024-02-02"),
    dict(opportunity_id="O4", stage_name="Closed Lost", lost_reason_c="No Demo Held", how_did_you_hear_about_us_c="Cold Call",
         created_date="2024-02-01 09:00:00", demo_set_date="0024-02-02", demo_time="2024-02-05 11:00:00", close_date="0024-02-10"),
    dict(opportunity_id="O5", stage_name="Closed Lost - Nurture", lost_reason_c="Price", how_did_you_hear_about_us_c="Instagram",
         created_date="2024-03-10 09:00:00", demo_set_date="0024-03-08", demo_time="2024-03-12 11:00:00", close_date="0024-06-30"),
    dict(opportunity_id="O6", stage_name="Closed Lost", lost_reason_c="Lost to Competitor - Price",
         how_did_you_hear_about_us_c="Google Campaign", created_date="2024-06-30 23:59:59", close_date="0024-07-01"),
    dict(opportunity_id="O7", stage_name="Closed Lost", how_did_you_hear_about_us_c="Referral", created_date="2024-04-01 09:00:00",
         close_date="0024-04-15"),
    dict(opportunity_id="O8", stage_name="Demo Set", how_did_you_hear_about_us_c="Facebook", created_date="2024-06-28 09:00:00",
         demo_set_date="0024-07-01", demo_time="2024-07-03 10:00:00"),
]

LEADS = [
    dict(lead_id="L1", form_submission_date="0024-01-02", predicted_sales_with_owner="1000,5", location_count="2", converted_opportunity_id="O1"),
    dict(lead_id="L2", form_submission_date="0024-01-04", predicted_sales_with_owner="3000", converted_opportunity_id="O1"),
    dict(lead_id="L3", form_submission_date="0023-12-15", predicted_sales_with_owner="abc", location_count="x", converted_opportunity_id="O3"),
    dict(lead_id="L4", form_submission_date="0024-06-30", location_count="1"),
    dict(lead_id="L5", predicted_sales_with_owner="500", location_count="3", converted_opportunity_id="O4"),
]

ADVERTISING = [("Jan-24", f"US$1{NBSP}000,50"), ("Feb-24", f"US$2{NBSP}000,00"), ("Jul-24", "US$700,00")]
SALARY = [("Jan-24", f"US$3{NBSP}000,00", f"US$1{NBSP}999,50"), ("Mar-24", "US$500,00", "n/a")]

LEAD_TYPES = {"sales_call_count": "bigint", "sales_text_count": "bigint", "sales_email_count": "bigint"}


def _frame(spark: SparkSession, rows: list[dict], columns: list[str], types: dict[str, str]) -> DataFrame:
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "leads": _frame(spark, LEADS, LEAD_COLUMNS, LEAD_TYPES),
        "opportunities": _frame(spark, OPPORTUNITIES, OPPORTUNITY_COLUMNS, {"demo_held": "boolean"}),
        "expenses_advertising": spark.createDataFrame(ADVERTISING, "month string, advertising string"),
        "expenses_salary_and_commissions": spark.createDataFrame(
            SALARY, "month string, outbound_sales_team string, inbound_sales_team string"
        ),
    }
