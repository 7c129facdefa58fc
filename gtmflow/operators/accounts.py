"""Lead, account and list-column analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmflow.functions.cleaning import coerce_timestamp, parse_list, repair_date
from gtmflow.operators.conformed import with_channel_group
from gtmflow.operators.funnel import is_won


def account_opportunity_counts(fact_opportunity_df: DataFrame) -> DataFrame:
    """Per account: distinct opportunities, distinct won opportunities, first creation date.

    Distinct counts are planned as a two-level aggregation (account, id) then account, with
    map-side partial aggregation, so one franchise account holding many opportunities does not
    gather its rows in one task before reducing them."""
    won_id = F.when(F.coalesce(is_won(), F.lit(False)), F.col("opportunity_id"))
    return fact_opportunity_df.groupBy("account_id").agg(
        F.count_distinct("opportunity_id").alias("opportunities"),
        F.count_distinct(won_id).alias("wins"),
        F.min("created_date").alias("first_created"),
    )


def lead_lists(leads: DataFrame, column: str) -> DataFrame:
    """One row per lead id: the distinct items over all its rows (``items``) and whether any of
    them has a converted opportunity. Reads raw leads: repeated rows change neither."""
    rows = leads.select("lead_id", parse_list(column).alias("items"), F.col("converted_opportunity_id").isNotNull().alias("converted"))
    return rows.groupBy("lead_id").agg(
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"), F.max("converted").alias("converted"))


def marketplace_usage(leads: DataFrame) -> DataFrame:
    """Per marketplace item: distinct leads listing it on any row, and how many of those
    leads have a converted opportunity on any of their rows."""
    listed = lead_lists(leads, "marketplaces_used").select(F.explode("items").alias("marketplace"), "converted")
    return listed.groupBy("marketplace").agg(F.count(F.lit(1)).alias("leads"), F.count_if("converted").alias("converted"))


def ltv_by_cuisine(leads: DataFrame, won_ltv_df: DataFrame) -> DataFrame:
    """Wins and average lifetime value per cuisine of the converting lead.

    A lead's cuisines are the distinct items over all its rows. Win rows are first reduced to
    (count, value sum) per lead, so the join meets one row per lead."""
    per_lead = won_ltv_df.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("est_ltv_12m").alias("_v")
    )
    cuisines = lead_lists(leads.join(per_lead, "lead_id", "left_semi"), "cuisine_types").select("lead_id", F.explode("items").alias("cuisine"))
    out = cuisines.join(per_lead, "lead_id").groupBy("cuisine").agg(F.sum("_n").alias("wins"), F.sum("_v").alias("_v"))
    return out.select("cuisine", F.col("wins").cast("bigint").alias("wins"), (F.col("_v") / F.col("wins")).alias("avg_ltv_12m"))


def conversions(leads: DataFrame, fact_opportunity_df: DataFrame, *keys: str) -> DataFrame:
    """Leads per ``keys``, how many reference an existing opportunity and how many a won one.

    Leads are counted per converted id before the join, so an id that very many leads share, or
    the missing one, is a single row per group by then. Opportunities are one row per id."""
    ids = fact_opportunity_df.groupBy(F.col("opportunity_id").alias("_id")).agg(
        F.max(F.coalesce(is_won(), F.lit(False)).cast("int")).alias("_won")
    )
    counted = leads.groupBy(*keys, "converted_opportunity_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = counted.join(ids, counted["converted_opportunity_id"] == ids["_id"], "left")
    return joined.groupBy(*keys).agg(
        F.sum("_n").alias("leads"),
        F.sum(F.when(F.col("_id").isNotNull(), F.col("_n")).otherwise(0)).alias("converted"),
        F.sum(F.when(F.col("_won") == 1, F.col("_n")).otherwise(0)).alias("won"),
    )


def lead_conversion_by_month(fact_lead_df: DataFrame, fact_opportunity_df: DataFrame) -> DataFrame:
    """Leads per submission month, how many converted and how many of those were won."""
    leads = fact_lead_df.withColumn("month", F.trunc("form_submission_date", "month"))
    return conversions(leads, fact_opportunity_df, "month")


def lead_response_time(stg_leads_df: DataFrame, fact_opportunity_df: DataFrame) -> DataFrame:
    """Leads, conversions and wins per submission month and days from the web form to the first
    call or text (negative if contact came first, NULL without contact or submission date)."""
    contact = F.least(coerce_timestamp("first_sales_call_date"), coerce_timestamp("first_text_sent_date"))
    leads = stg_leads_df.select(
        F.trunc("form_submission_date", "month").alias("month"),
        F.datediff(F.to_date(contact), "form_submission_date").alias("response_days"), "converted_opportunity_id",
    )
    return conversions(leads, fact_opportunity_df, "month", "response_days")


def approx_distinct_leads_by_month(leads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Raw rows and an estimate of distinct lead ids per repaired submission month.

    HyperLogLog++ keeps a fixed-size sketch per month, merged map-side, so the estimate costs
    the same for a hot month as for a quiet one."""
    month = F.trunc(repair_date("form_submission_date"), "month")
    return leads.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("lead_id", rsd).alias("leads"),
    )


def distinct_accounts_by_channel_month(
    fact_opportunity_df: DataFrame, dim_channel_df: DataFrame | None = None, rsd: float = 0.01
) -> DataFrame:
    """Opportunities and an estimate of distinct accounts per start month and channel group."""
    rows = with_channel_group(fact_opportunity_df, dim_channel_df)
    return rows.groupBy(F.trunc("opp_start_date", "month").alias("month"), "channel_group").agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.approx_count_distinct("account_id", rsd).alias("accounts"),
    )
