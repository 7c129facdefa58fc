"""Staging models: the first (cleaning) and second (typing) layers over the raw extracts.

First staging keeps the raw column names and order, retypes the cleaned columns and drops rows
identical in every column. The dedupe is whole-row and comes before label normalisation, so one
id can survive on several rows; it is never keyed by id. Second staging projects typed ids,
timestamps, defaults and normalised labels without further dedupe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmflow.functions.cleaning import (
    coerce_timestamp,
    normalize_label,
    normalize_list,
    parse_money,
    parse_month,
)
from gtmflow.operators import cleansing
from gtmflow.operators.cleansing import dedupe_rows
from gtmflow.sources.raw import LEAD_COLUMNS, OPPORTUNITY_COLUMNS

LIST_COLUMNS = ["marketplaces_used", "online_ordering_used", "cuisine_types"]


def clean_leads(leads: DataFrame, strict: bool = True) -> DataFrame:
    """Per-row cleaning of raw leads, before the dedupe (the stacked projections collapse into
    one)."""
    df = leads.select(LEAD_COLUMNS)
    df = cleansing.repair_dates(df, ["form_submission_date"], strict)
    df = cleansing.parse_decimal_comma(df, ["predicted_sales_with_owner"])
    df = cleansing.parse_counts(df, ["location_count"])
    return cleansing.parse_lists(df, LIST_COLUMNS)


def stg_leads(leads: DataFrame, strict: bool = True) -> DataFrame:
    """19 raw columns: repaired submission date, parsed sales, count and lists; whole-row dedupe."""
    return dedupe_rows(clean_leads(leads, strict))


def clean_opportunities(opportunities: DataFrame, strict: bool = True) -> DataFrame:
    """Per-row cleaning of raw opportunities: repair demo-set and close dates."""
    return cleansing.repair_dates(opportunities.select(OPPORTUNITY_COLUMNS), ["demo_set_date", "close_date"], strict)


def stg_opportunities(opportunities: DataFrame, strict: bool = True) -> DataFrame:
    """13 raw columns with demo-set and close dates repaired; whole-row dedupe."""
    return dedupe_rows(clean_opportunities(opportunities, strict))


def stg_expenses_advertising(raw: DataFrame) -> DataFrame:
    """Month label to a date and the advertising amount to decimal(12,2); every row kept."""
    return raw.select(
        parse_month("month").alias("month"),
        parse_money("advertising").alias("advertising"),
    )


def stg_expenses_salary(raw: DataFrame) -> DataFrame:
    """Month label to a date and the two team pay amounts to decimal(12,2); every row kept."""
    return raw.select(
        parse_month("month").alias("month"),
        parse_money("outbound_sales_team").alias("outbound_sales_team"),
        parse_money("inbound_sales_team").alias("inbound_sales_team"),
    )


def stg2_leads(stg_leads_df: DataFrame, strict: bool = True) -> DataFrame:
    """Typed leads: string ids, three timestamps, defaults, normalised labels and list texts."""
    return stg_leads_df.select(
        F.col("lead_id").cast("string").alias("lead_id"),
        F.col("form_submission_date").cast("timestamp_ntz").alias("form_submission_ts"),
        coerce_timestamp("first_meeting_booked_date", strict).alias("first_meeting_booked_ts"),
        coerce_timestamp("last_sales_activity_date", strict).alias("last_sales_activity_ts"),
        F.coalesce("predicted_sales_with_owner", F.lit(0.0)).alias("predicted_sales_with_owner"),
        normalize_label("status").alias("status"),
        normalize_label("connected_with_decision_maker").alias("connected_with_dm"),
        normalize_list("marketplaces_used").alias("marketplaces_used_raw"),
        normalize_list("online_ordering_used").alias("online_ordering_raw"),
        normalize_list("cuisine_types").alias("cuisine_raw"),
        F.coalesce("location_count", F.lit(1).cast("bigint")).alias("location_count"),
        F.col("converted_opportunity_id").cast("string").alias("converted_opportunity_id"),
    )


def stg2_opportunities(stg_opportunities_df: DataFrame, strict: bool = True) -> DataFrame:
    """Typed opportunities: normalised stage, reason and source text and four timestamps.

    ``demo_held_ts`` is the demo time, whatever the rep-ticked ``demo_held`` flag says.
    """
    return stg_opportunities_df.select(
        F.col("opportunity_id").cast("string").alias("opportunity_id"),
        normalize_label("stage_name").alias("stage_name"),
        normalize_label("lost_reason_c").alias("lost_reason"),
        normalize_label("how_did_you_hear_about_us_c").alias("source_channel"),
        coerce_timestamp("created_date", strict).alias("created_ts"),
        F.col("demo_set_date").cast("timestamp_ntz").alias("demo_set_ts"),
        coerce_timestamp("demo_time", strict).alias("demo_held_ts"),
        F.col("close_date").cast("timestamp_ntz").alias("close_ts"),
        F.col("account_id").cast("string").alias("account_id"),
    )


def stg2_spend(advertising: DataFrame, salary: DataFrame) -> DataFrame:
    """Monthly spend: months from either sheet, each advertising row paired with every pay row
    of its month, missing amounts as 0, and an exact total.

    Both sheets hold one row per month, so the full outer join is tiny; Spark plans it as a
    sort-merge join whatever the hints say.
    """
    adv = advertising.select(
        F.trunc("month", "month").alias("month_date"),
        F.coalesce("advertising", F.lit(0).cast("decimal(12,2)")).alias("advertising"),
    )
    comp = salary.select(
        F.trunc("month", "month").alias("month_date"),
        F.coalesce("outbound_sales_team", F.lit(0).cast("decimal(12,2)")).alias("outbound_comp"),
        F.coalesce("inbound_sales_team", F.lit(0).cast("decimal(12,2)")).alias("inbound_comp"),
    )
    zero = F.lit(0).cast("decimal(12,2)")
    joined = adv.join(comp, "month_date", "full")
    advertising_c = F.coalesce("advertising", zero)
    outbound_c = F.coalesce("outbound_comp", zero)
    inbound_c = F.coalesce("inbound_comp", zero)
    return joined.select(
        "month_date",
        advertising_c.alias("advertising"),
        outbound_c.alias("outbound_comp"),
        inbound_c.alias("inbound_comp"),
        (advertising_c + outbound_c + inbound_c).cast("decimal(14,2)").alias("total_spend"),
    )
