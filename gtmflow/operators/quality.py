"""Data-quality checks and reconciliations.

Each check returns the offending rows (expected empty) or a one-row count. They read the same
models the marts read, so they run after a refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmflow.functions.cleaning import (
    coerce_timestamp,
    parse_count,
    parse_decimal_comma,
    parse_list,
    parse_money,
    repair_date,
)
from gtmflow.functions.rules import DEFAULT_GROUP, REASON_RULES, CHANNEL_RULES, Rules, classify
from gtmflow.operators.funnel import DEFAULT_START, is_lost, is_won


def qa_held_exceeds_set(funnel_df: DataFrame) -> DataFrame:
    """Funnel rows with more demos held than set; held implies set, so expected empty."""
    return funnel_df.where(F.col("demos_held") > F.col("demos_set"))


def qa_held_exceeds_set_all_grains(
    funnel_daily_df: DataFrame,
    funnel_monthly_df: DataFrame,
    funnel_period_df: DataFrame,
    start: dt.date = DEFAULT_START,
) -> DataFrame:
    """The held-versus-set check at day, month and window grain in one result."""
    cols = ["grain", "period_start", "channel_group", "demos_set", "demos_held"]
    day = funnel_daily_df.select(F.lit("day").alias("grain"), F.col("dt").alias("period_start"), "channel_group", "demos_set", "demos_held")
    month = funnel_monthly_df.select(F.lit("month").alias("grain"), F.col("month").alias("period_start"), "channel_group", "demos_set", "demos_held")
    window = funnel_period_df.select(
        F.lit("window").alias("grain"), F.lit(start).alias("period_start"),
        F.lit(None).cast("string").alias("channel_group"), "demos_set", "demos_held",
    )
    return qa_held_exceeds_set(day.unionByName(month).unionByName(window)).select(cols)


def qa_no_show_with_time(stg2_opportunities_df: DataFrame) -> DataFrame:
    """One row: opportunities with a demo time although their reason says no demo was held."""
    hit = F.col("demo_held_ts").isNotNull() & F.col("lost_reason").contains("NO DEMO HELD")
    return stg2_opportunities_df.agg(F.count_if(hit).alias("rows_time_but_no_demo"))


def qa_start_before_created(fact_opportunity_df: DataFrame) -> DataFrame:
    """One row: opportunities starting before their creation date (NULL dates do not count)."""
    hit = F.col("opp_start_date") < F.col("created_date")
    return fact_opportunity_df.agg(F.count_if(hit).alias("opp_start_lt_created"))


def dim_key_uniqueness(dim_channel_df: DataFrame, dim_reason_df: DataFrame) -> DataFrame:
    """Rows and distinct keys per dimension; equal for a correct dimension."""
    def one(df: DataFrame, name: str, key: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("dim_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(key).alias("distinct_keys"),
        )
    return one(dim_channel_df, "dim_channel", "channel_key").unionByName(one(dim_reason_df, "dim_reason", "reason_key"))


def duplicate_id_report(stg_leads_df: DataFrame, stg_opportunities_df: DataFrame) -> DataFrame:
    """Ids still on two or more rows after the whole-row dedupe, with their row counts."""
    def dupes(df: DataFrame, table: str, key: str) -> DataFrame:
        counts = df.groupBy(F.col(key).alias("record_id")).agg(F.count(F.lit(1)).alias("rows"))
        return counts.where(F.col("rows") >= 2).select(F.lit(table).alias("table_name"), "record_id", "rows")
    return dupes(stg_leads_df, "stg_leads", "lead_id").unionByName(
        dupes(stg_opportunities_df, "stg_opportunities", "opportunity_id")
    )


def orphan_lead_references(fact_lead_df: DataFrame, fact_opportunity_df: DataFrame) -> DataFrame:
    """Distinct (lead, referenced id) pairs whose id matches no opportunity exactly."""
    refs = fact_lead_df.where(F.col("converted_opportunity_id").isNotNull()).select(
        "lead_id", "converted_opportunity_id"
    ).distinct()
    ids = fact_opportunity_df.select(F.col("opportunity_id").alias("converted_opportunity_id")).distinct()
    return refs.join(ids, "converted_opportunity_id", "left_anti").select("lead_id", "converted_opportunity_id")


def won_ids(fact_opportunity_df: DataFrame) -> DataFrame:
    """Distinct ids with at least one row whose stage is exactly ``CLOSED WON``."""
    return fact_opportunity_df.where(is_won()).select("opportunity_id").distinct()


def multi_lead_wins(fact_opportunity_df: DataFrame, fact_lead_df: DataFrame) -> DataFrame:
    """Won ids that two or more lead rows point at, with lead rows and distinct leads."""
    per_id = fact_lead_df.where(F.col("converted_opportunity_id").isNotNull()).groupBy(
        F.col("converted_opportunity_id").alias("opportunity_id")
    ).agg(F.count(F.lit(1)).alias("lead_rows"), F.count_distinct("lead_id").alias("distinct_leads"))
    out = won_ids(fact_opportunity_df).join(per_id.where(F.col("lead_rows") >= 2), "opportunity_id", "inner")
    return out.select("opportunity_id", "lead_rows", "distinct_leads")


def wins_without_lead(fact_opportunity_df: DataFrame, fact_lead_df: DataFrame) -> DataFrame:
    """Won ids that no lead row points at."""
    linked = fact_lead_df.where(F.col("converted_opportunity_id").isNotNull()).select(
        F.col("converted_opportunity_id").alias("opportunity_id")
    ).distinct()
    return won_ids(fact_opportunity_df).join(linked, "opportunity_id", "left_anti")


def spend_month_reconciliation(stg_advertising_df: DataFrame, stg_salary_df: DataFrame) -> DataFrame:
    """Months missing from one spend sheet or repeated in either, with both row counts."""
    adv = stg_advertising_df.groupBy("month").agg(F.count(F.lit(1)).alias("advertising_rows"))
    sal = stg_salary_df.groupBy("month").agg(F.count(F.lit(1)).alias("salary_rows"))
    both = adv.join(sal, adv["month"].eqNullSafe(sal["month"]), "full").select(
        F.coalesce(adv["month"], sal["month"]).alias("month"),
        F.coalesce("advertising_rows", F.lit(0)).cast("bigint").alias("advertising_rows"),
        F.coalesce("salary_rows", F.lit(0)).cast("bigint").alias("salary_rows"),
    )
    return both.where((F.col("advertising_rows") != 1) | (F.col("salary_rows") != 1))


def wins_reconciliation(wins_by_source_df: DataFrame, spend_cac_df: DataFrame) -> DataFrame:
    """One row: window wins summed over sources, the CAC wins, and whether they agree."""
    by_source = wins_by_source_df.agg(F.coalesce(F.sum("wins"), F.lit(0)).cast("bigint").alias("by_source"))
    out = by_source.crossJoin(spend_cac_df.select(F.col("wins").alias("cac_wins")))
    return out.withColumn("matches", F.col("by_source") == F.col("cac_wins"))


def empty_list_form(c: str):
    """Raw list text that stands for an empty list: NULL, ``nan``, ``null``, ``[]``, ``['']``."""
    raw = F.col(c)
    squeezed = F.regexp_replace(raw, r"\s", "")
    return raw.isNull() | F.lower(F.trim(raw)).isin("nan", "null") | squeezed.isin("[]", "['']")


def parse_failure_report(leads: DataFrame, advertising: DataFrame, salary: DataFrame) -> DataFrame:
    """Per leniently parsed raw column: non-NULL raw values and how many the cleaning loses
    (NULL, or an empty list from text that is not an empty-list form). Over raw rows."""
    def scalar(c: str, parsed):
        return F.struct(
            F.lit(c).alias("column_name"),
            F.count(c).alias("raw_values"),
            F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias("failed"),
        )

    def listed(c: str):
        lost = F.col(c).isNotNull() & (F.size(parse_list(c)) == 0) & ~empty_list_form(c)
        return F.struct(F.lit(c).alias("column_name"), F.count(c).alias("raw_values"), F.count_if(lost).alias("failed"))

    def stack(df: DataFrame, table: str, structs) -> DataFrame:
        one = df.agg(F.array(*structs).alias("s"))
        return one.select(F.lit(table).alias("table_name"), F.explode("s").alias("x")).select(
            "table_name", "x.column_name", "x.raw_values", "x.failed"
        )

    lead_stats = [
        scalar("predicted_sales_with_owner", parse_decimal_comma("predicted_sales_with_owner")),
        scalar("location_count", parse_count("location_count")),
        listed("marketplaces_used"),
        listed("online_ordering_used"),
        listed("cuisine_types"),
    ]
    adv_stats = [scalar("advertising", parse_money("advertising"))]
    sal_stats = [
        scalar("outbound_sales_team", parse_money("outbound_sales_team")),
        scalar("inbound_sales_team", parse_money("inbound_sales_team")),
    ]
    return (
        stack(leads, "leads", lead_stats)
        .unionByName(stack(advertising, "expenses_advertising", adv_stats))
        .unionByName(stack(salary, "expenses_salary_and_commissions", sal_stats))
    )


DATE_CHECKS = {
    "leads": ("lead_id", {"form_submission_date": "date", "first_meeting_booked_date": "ts", "last_sales_activity_date": "ts"}),
    "opportunities": ("opportunity_id", {"demo_set_date": "date", "close_date": "date", "created_date": "ts", "demo_time": "ts"}),
}


def _unreadable(c: str, kind: str):
    parsed = repair_date(c, strict=False) if kind == "date" else coerce_timestamp(c, strict=False)
    return F.col(c).isNotNull() & parsed.isNull()


def date_quarantine(raw: DataFrame, table: str) -> DataFrame:
    """Distinct (table, record id, column, raw text) whose date or timestamp text is unreadable."""
    key, checks = DATE_CHECKS[table]
    found = F.array(*[
        F.when(_unreadable(c, kind), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value")))
        for c, kind in checks.items()
    ])
    bad = raw.select(F.col(key).alias("record_id"), F.explode(F.filter(found, lambda x: x.isNotNull())).alias("x"))
    return bad.select(F.lit(table).alias("table_name"), "record_id", "x.column_name", "x.raw_value").distinct()


def readable_rows(raw: DataFrame, table: str) -> DataFrame:
    """The raw rows whose checked date and timestamp texts are all readable (or NULL)."""
    _, checks = DATE_CHECKS[table]
    bad = None
    for c, kind in checks.items():
        p = _unreadable(c, kind)
        bad = p if bad is None else bad | p
    return raw.where(~bad)


def unmapped_sources(fact_opportunity_df: DataFrame, rules: Rules = CHANNEL_RULES) -> DataFrame:
    """Channel keys the rules leave as ``OTHER``, with opportunity and win counts.

    The channel dimension holds exactly the distinct non-NULL sources of these rows, so
    grouping the fact by source and keeping the ``OTHER`` ones yields its ``OTHER`` keys."""
    rows = fact_opportunity_df.where(F.col("source_channel").isNotNull())
    rows = rows.where(classify("source_channel", rules) == F.lit(DEFAULT_GROUP))
    return rows.groupBy(F.col("source_channel").alias("channel_key")).agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.count_if(F.coalesce(is_won(), F.lit(False))).alias("wins"),
    )


def unmapped_reasons(stg2_opportunities_df: DataFrame, rules: Rules = REASON_RULES) -> DataFrame:
    """Reason keys the rules leave as ``OTHER``, with loss and row counts."""
    rows = stg2_opportunities_df.where(F.col("lost_reason").isNotNull())
    rows = rows.where(classify("lost_reason", rules) == F.lit(DEFAULT_GROUP))
    return rows.groupBy(F.col("lost_reason").alias("reason_key")).agg(
        F.count_if(F.coalesce(is_lost(), F.lit(False))).alias("losses"),
        F.count(F.lit(1)).alias("rows"),
    )
