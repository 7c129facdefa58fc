"""Forecast of the open opportunity book, deal by deal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmflow.operators.revenue import LTV_BASE, LTV_RATE
from gtmflow.operators.scoring import score_deals


def deal_forecast(fact_opportunity_df: DataFrame, stg_opportunities_df: DataFrame, fact_lead_df: DataFrame) -> DataFrame:
    """One row per open deal, with the chance of winning it learned from closed deals and the
    monthly revenue of a win as its leads let expect. Sums over open deals are the forecast.

    Closed deals too young to be learned from are scored as well (``is_open`` false), to compare
    the forecast with what became of them. Leads are averaged per deal before the join, so one
    deal with very many leads is a single row."""
    scored = score_deals(fact_opportunity_df, stg_opportunities_df)
    revenue = F.lit(LTV_BASE) + F.lit(LTV_RATE) * F.coalesce("predicted_sales_with_owner", F.lit(0.0))
    per_deal = fact_lead_df.where("converted_opportunity_id IS NOT NULL").groupBy(
        F.col("converted_opportunity_id").alias("opportunity_id")).agg(F.avg(revenue).alias("est_monthly_rev"))
    out = scored.join(per_deal, "opportunity_id", "left").withColumn("est_monthly_rev", F.coalesce("est_monthly_rev", F.lit(LTV_BASE)))
    return out.select(
        "opportunity_id", "is_open", "win_probability", "est_monthly_rev", (F.col("win_probability") * F.col("est_monthly_rev")).alias("expected_monthly_rev"))
