"""Dimensions and facts.

The two dimensions hold one row per distinct normalised text, classified by ordered substring
rules. Because each dimension is built from the very rows the facts are built from, a lookup
of a fact's text in its dimension always finds the key and yields the rule's group. The fact
jobs therefore apply the rule expression directly when no dimension is passed, which spares a
join whose build side grows with the number of distinct free-text values. Passing a dimension
(for example one maintained elsewhere) switches to a real left join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmflow.functions.rules import CHANNEL_RULES, DEFAULT_GROUP, REASON_RULES, Rules, classify
from gtmflow.operators.joins import lookup_join


def dim_channel(stg2_opportunities_df: DataFrame, rules: Rules = CHANNEL_RULES) -> DataFrame:
    """One row per distinct non-NULL source text, with its channel group."""
    keys = stg2_opportunities_df.select(F.col("source_channel").alias("channel_key"))
    keys = keys.where(F.col("channel_key").isNotNull()).distinct()
    return keys.select("channel_key", classify("channel_key", rules).alias("channel_group"))


def dim_reason(stg2_opportunities_df: DataFrame, rules: Rules = REASON_RULES) -> DataFrame:
    """One row per distinct non-NULL loss-reason text, with its reason group."""
    keys = stg2_opportunities_df.select(F.col("lost_reason").alias("reason_key"))
    keys = keys.where(F.col("reason_key").isNotNull()).distinct()
    return keys.select("reason_key", classify("reason_key", rules).alias("reason_group"))


def channel_group_of(source: str = "source_channel", rules: Rules = CHANNEL_RULES):
    """Channel group of a source text; NULL for a NULL source."""
    return F.when(F.col(source).isNotNull(), classify(source, rules))


def with_channel_group(
    df: DataFrame,
    dim: DataFrame | None = None,
    rules: Rules = CHANNEL_RULES,
    source: str = "source_channel",
) -> DataFrame:
    """Add ``channel_group`` of each row's source text (NULL when the source is NULL)."""
    if dim is None:
        return df.withColumn("channel_group", channel_group_of(source, rules))
    d = dim.select(F.col("channel_key").alias("_channel_key"), "channel_group")
    return lookup_join(df, d, F.col(source) == F.col("_channel_key")).drop("_channel_key")


def fact_lead(stg2_leads_df: DataFrame) -> DataFrame:
    """One row per typed lead, with the submission day."""
    return stg2_leads_df.select(
        "lead_id",
        F.to_date("form_submission_ts").alias("form_submission_date"),
        "status",
        "connected_with_dm",
        "location_count",
        "predicted_sales_with_owner",
        "converted_opportunity_id",
    )


def fact_opportunity(
    stg2_opportunities_df: DataFrame,
    dim: DataFrame | None = None,
    rules: Rules = REASON_RULES,
) -> DataFrame:
    """One row per typed opportunity: lifecycle dates, the start-date anchor (demo-set date,
    else created date) and the loss-reason group (``OTHER`` when there is none)."""
    base = stg2_opportunities_df
    if dim is None:
        group = F.when(F.col("lost_reason").isNotNull(), classify("lost_reason", rules))
    else:
        d = dim.select(F.col("reason_key").alias("_reason_key"), F.col("reason_group"))
        base = lookup_join(base, d, F.col("lost_reason") == F.col("_reason_key"))
        group = F.col("reason_group")
    demo_set = F.to_date("demo_set_ts")
    created = F.to_date("created_ts")
    return base.select(
        "opportunity_id",
        "account_id",
        "stage_name",
        "source_channel",
        created.alias("created_date"),
        demo_set.alias("demo_set_date"),
        F.to_date("demo_held_ts").alias("demo_held_date"),
        F.to_date("close_ts").alias("close_date"),
        F.coalesce(demo_set, created).alias("opp_start_date"),
        F.coalesce(group, F.lit(DEFAULT_GROUP)).alias("loss_reason_group"),
    )


def fact_gtm_spend(stg2_spend_df: DataFrame) -> DataFrame:
    """The monthly company-wide spend rows, passed through (repeated months stay repeated)."""
    return stg2_spend_df.select("month_date", "advertising", "outbound_comp", "inbound_comp", "total_spend")
