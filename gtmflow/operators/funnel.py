"""Funnel marts: flags per opportunity and counts per day, month and reporting window.

The four flags are defined once here. Counts anchor on the opportunity's start date
(demo-set date, else created date). Aggregations run as partial (map-side) then final hash
aggregates, so a hot day or channel only grows one small partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gtmflow.functions.rules import CHANNEL_RULES, DEFAULT_GROUP, rule_groups
from gtmflow.operators.conformed import with_channel_group

MEASURES = ["opp_created", "demos_set", "demos_held", "closed_won", "closed_lost"]
FLAGS = ["demo_set_flag", "demo_held_flag", "closed_won_flag", "closed_lost_flag"]

DEFAULT_START = dt.date(2024, 1, 1)
DEFAULT_END = dt.date(2024, 6, 30)


def _flag(p: Column) -> Column:
    return F.when(p, F.lit(1)).otherwise(F.lit(0))


def is_won(stage: str = "stage_name") -> Column:
    """Stage equals ``CLOSED WON`` exactly."""
    return F.col(stage) == F.lit("CLOSED WON")


def is_lost(stage: str = "stage_name") -> Column:
    """Stage starts with ``CLOSED LOST``."""
    return F.col(stage).startswith("CLOSED LOST")


def flag_columns() -> dict[str, Column]:
    held_guard = F.coalesce(F.col("loss_reason_group"), F.lit(DEFAULT_GROUP)) != F.lit("NO_SHOW")
    return {
        "demo_set_flag": _flag(F.col("demo_set_date").isNotNull() | F.col("demo_held_date").isNotNull()),
        "demo_held_flag": _flag(F.col("demo_held_date").isNotNull() & held_guard),
        "closed_won_flag": _flag(F.coalesce(is_won(), F.lit(False))),
        "closed_lost_flag": _flag(F.coalesce(is_lost(), F.lit(False))),
    }


def with_funnel_flags(fact_opportunity_df: DataFrame) -> DataFrame:
    """Every fact column plus the four 0/1 flags."""
    return fact_opportunity_df.withColumns(flag_columns())


def funnel_flags(fact_opportunity_df: DataFrame) -> DataFrame:
    """One row per fact row: id, stage, start and close dates and the four flags."""
    flagged = with_funnel_flags(fact_opportunity_df)
    return flagged.select("opportunity_id", "stage_name", "opp_start_date", "close_date", *FLAGS)


def _funnel_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("opp_created"),
        F.sum("demo_set_flag").cast("bigint").alias("demos_set"),
        F.sum("demo_held_flag").cast("bigint").alias("demos_held"),
        F.sum("closed_won_flag").cast("bigint").alias("closed_won"),
        F.sum("closed_lost_flag").cast("bigint").alias("closed_lost"),
    ]


def funnel_by(fact_opportunity_df: DataFrame, period: Column, name: str, dim_channel_df: DataFrame | None = None) -> DataFrame:
    """Funnel counts per (period, channel group) over all history, sorted, NULLs last."""
    flagged = with_channel_group(with_funnel_flags(fact_opportunity_df), dim_channel_df)
    out = flagged.groupBy(period.alias(name), "channel_group").agg(*_funnel_aggs())
    return out.orderBy(F.asc_nulls_last(name), F.asc_nulls_last("channel_group"))


def funnel_daily(fact_opportunity_df: DataFrame, dim_channel_df: DataFrame | None = None) -> DataFrame:
    """Opportunities started, demos set and held, won and lost per start date and channel group."""
    return funnel_by(fact_opportunity_df, F.col("opp_start_date"), "dt", dim_channel_df)


def funnel_monthly(fact_opportunity_df: DataFrame, dim_channel_df: DataFrame | None = None) -> DataFrame:
    """The same per start month, computed from the fact (not from the daily mart)."""
    return funnel_by(fact_opportunity_df, F.trunc("opp_start_date", "month"), "month", dim_channel_df)


def in_period(c: str | Column, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> Column:
    """Date (or timestamp, by its date) in the window, both ends inclusive; NULL is outside."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("date").between(F.lit(start), F.lit(end))


def funnel_period(
    fact_opportunity_df: DataFrame,
    stg2_leads_df: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Always one row: leads submitted in the window, opportunities started in it, the four flag
    sums (NULL when none started) and the win rate from held demos (won / held, may exceed 1)."""
    leads = stg2_leads_df.where(in_period("form_submission_ts", start, end)).agg(
        F.count(F.lit(1)).alias("leads")
    )
    flagged = with_funnel_flags(fact_opportunity_df).where(in_period("opp_start_date", start, end))
    opps = flagged.agg(
        F.count(F.lit(1)).alias("opps"),
        F.sum("demo_set_flag").cast("bigint").alias("demos_set"),
        F.sum("demo_held_flag").cast("bigint").alias("demos_held"),
        F.sum("closed_won_flag").cast("bigint").alias("closed_won"),
        F.sum("closed_lost_flag").cast("bigint").alias("closed_lost"),
    )
    rate = F.try_divide(F.col("closed_won").cast("double"), F.col("demos_held").cast("double"))
    return leads.crossJoin(opps).select(
        "leads", "opps", "demos_set", "demos_held", "closed_won", "closed_lost",
        rate.alias("win_rate_from_demo"),
    )


def funnel_monthly_rollup(funnel_monthly_df: DataFrame) -> DataFrame:
    """Monthly funnel with a subtotal per month and a grand total (``level`` tells which).

    ``rollup`` computes all three levels in one aggregation; ``grouping()`` tells a subtotal's
    NULL apart from a NULL month or channel in the detail."""
    sums = [F.sum(m).cast("bigint").alias(m) for m in MEASURES]
    out = funnel_monthly_df.rollup("month", "channel_group").agg(
        *sums, F.grouping("month").alias("_gm"), F.grouping("channel_group").alias("_gc")
    )
    level = F.when(F.col("_gm") == 1, "all").when(F.col("_gc") == 1, "month").otherwise("month_channel")
    return out.select(level.alias("level"), "month", "channel_group", *MEASURES)


PIVOT_COLUMNS = {group: group.lower() for group in rule_groups(CHANNEL_RULES)}


def funnel_monthly_pivot(funnel_monthly_df: DataFrame) -> DataFrame:
    """Opportunities started per month, one column per channel group plus ``no_channel`` for
    the NULL group and a ``total``; missing combinations give 0.

    The pivot values are the rule list's groups, fixed in advance, so Spark needs no extra pass
    to discover them."""
    keyed = funnel_monthly_df.select(
        "month", F.coalesce("channel_group", F.lit("__none__")).alias("_g"), "opp_created"
    )
    values = list(PIVOT_COLUMNS) + ["__none__"]
    wide = keyed.groupBy("month").pivot("_g", values).agg(F.sum("opp_created"))
    names = list(PIVOT_COLUMNS.values()) + ["no_channel"]
    cols = [F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(n) for v, n in zip(values, names)]
    out = wide.select("month", *cols)
    return out.withColumn("total", sum((F.col(n) for n in names), F.lit(0)).cast("bigint"))


def funnel_rollup_check(funnel_daily_df: DataFrame, funnel_monthly_df: DataFrame) -> DataFrame:
    """Rows where the daily funnel summed by month differs from the monthly funnel, one per
    (month, channel group, measure); a side without the row counts 0. Expected empty."""
    daily = funnel_daily_df.groupBy(F.trunc("dt", "month").alias("month"), "channel_group").agg(
        *[F.sum(m).cast("bigint").alias(f"d_{m}") for m in MEASURES]
    )
    monthly = funnel_monthly_df.select(
        "month", "channel_group", *[F.col(m).alias(f"m_{m}") for m in MEASURES]
    )
    on = daily["month"].eqNullSafe(monthly["month"]) & daily["channel_group"].eqNullSafe(monthly["channel_group"])
    both = daily.join(monthly, on, "full").select(
        F.coalesce(daily["month"], monthly["month"]).alias("month"),
        F.coalesce(daily["channel_group"], monthly["channel_group"]).alias("channel_group"),
        *[F.coalesce(F.col(f"d_{m}"), F.lit(0)).alias(f"d_{m}") for m in MEASURES],
        *[F.coalesce(F.col(f"m_{m}"), F.lit(0)).alias(f"m_{m}") for m in MEASURES],
    )
    stacked = both.select(
        "month",
        "channel_group",
        F.explode(
            F.array(*[
                F.struct(F.lit(m).alias("measure"), F.col(f"d_{m}").alias("daily_sum"), F.col(f"m_{m}").alias("monthly_value"))
                for m in MEASURES
            ])
        ).alias("x"),
    )
    out = stacked.select("month", "channel_group", "x.measure", "x.daily_sum", "x.monthly_value")
    return out.where(F.col("daily_sum") != F.col("monthly_value"))


def demo_show_rate(funnel_monthly_df: DataFrame) -> DataFrame:
    """Per start month and channel group: demos set, demos held and the share held (NULL
    when none was set); a low share points at no-shows."""
    rate = F.try_divide(F.col("demos_held").cast("double"), F.col("demos_set").cast("double"))
    return funnel_monthly_df.select("month", "channel_group", "demos_set", "demos_held", rate.alias("show_rate"))


def funnel_restatement(reported: DataFrame, restated: DataFrame) -> DataFrame:
    """Figures of the monthly funnel that differ from those reported earlier, one row per month,
    channel group and measure; a group missing on one side counts 0 there."""
    pairs = ", ".join(f"'{m}', {m}" for m in MEASURES)

    def figures(funnel: DataFrame, side: str) -> DataFrame:
        long = funnel.select("month", "channel_group", F.expr(f"stack({len(MEASURES)}, {pairs}) AS (measure, value)"))
        return long.select("month", "channel_group", "measure", *[(F.col("value") if s == side else F.lit(0)).cast("bigint").alias(s) for s in ("reported", "restated")])

    both = figures(reported, "reported").unionByName(figures(restated, "restated"))
    out = both.groupBy("month", "channel_group", "measure").agg(F.sum("reported").alias("reported"), F.sum("restated").alias("restated"))
    return out.where("reported != restated").withColumn("change", F.col("restated") - F.col("reported"))


def open_deals_by_month(fact_opportunity_df: DataFrame) -> DataFrame:
    """Deals opened and closed per month and channel group, and those open at the month's end.

    Every group has a row for every month from the first opening to the last event. A deal
    that closed before it was created closes in its creation month. Rows without a creation
    date and closed rows without a close date are left out. The running sum goes over monthly
    counts, never over deals."""
    closed = F.coalesce(is_won() | is_lost(), F.lit(False))
    deals = with_channel_group(fact_opportunity_df).where(F.col("created_date").isNotNull() & (~closed | F.col("close_date").isNotNull()))
    ended = F.when(closed, F.trunc(F.greatest("created_date", "close_date"), "month"))
    events = deals.select("channel_group", F.inline(F.array(
        F.struct(F.trunc("created_date", "month").alias("month"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(ended.alias("month"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    ))).where("month IS NOT NULL")
    monthly = events.groupBy("month", "channel_group").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    # One row of bounds, and one row per channel group of the rule list.
    months = monthly.agg(F.expr("explode(sequence(min(month), max(month), interval 1 month))").alias("month"))
    every = monthly.select("channel_group").distinct().crossJoin(months).select("month", "channel_group", F.lit(0).alias("opened"), F.lit(0).alias("closed"))
    full = monthly.unionByName(every).groupBy("month", "channel_group").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("channel_group").orderBy("month")
    return full.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(so_far))
