"""Win, loss, acquisition-cost and lifetime-value marts.

Window reports anchor on the close date; the funnel anchors on the start date, so funnel wins
and CAC wins differ by design. Money stays decimal through the sums and becomes double only
for ratios. Spend is company-wide per month: it repeats on each channel row and is never summed
across channels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gtmflow.functions.rules import CHANNEL_RULES, Rules
from gtmflow.operators.conformed import channel_group_of, with_channel_group
from gtmflow.operators.funnel import DEFAULT_END, DEFAULT_START, in_period, is_lost, is_won

LTV_BASE = 500.0  # estimated monthly revenue of every win
LTV_RATE = 0.05  # plus this share of the lead's predicted monthly sales
LTV_MONTHS = 12  # months of revenue in the lifetime value


def won_rows(fact_opportunity_df: DataFrame) -> DataFrame:
    """Fact rows whose stage is exactly ``CLOSED WON`` (repeated rows stay repeated)."""
    return fact_opportunity_df.where(is_won())


def wins_by_source(
    fact_opportunity_df: DataFrame,
    dim_channel_df: DataFrame | None = None,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Wins closed in the window per channel group and source text, most wins first."""
    wins = won_rows(fact_opportunity_df).where(in_period("close_date", start, end))
    grouped = with_channel_group(wins, dim_channel_df).groupBy("channel_group", "source_channel")
    out = grouped.agg(F.count(F.lit(1)).alias("wins"))
    return out.orderBy(F.desc("wins"), F.asc_nulls_last("channel_group"), F.asc_nulls_last("source_channel"))


def loss_reasons(
    fact_opportunity_df: DataFrame,
    dim_reason_df: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    fan_out: bool = True,
) -> DataFrame:
    """Losses closed in the window per loss-reason group, most first.

    With ``fan_out=True`` (the default) each group's count is multiplied by the number of
    distinct reason texts of that group in the dimension, as a join on the (repeating) reason
    group does; a group absent from the dimension counts once under a NULL ``reason_group``.
    ``fan_out=False`` counts each loss once.
    """
    lost = fact_opportunity_df.where(is_lost() & in_period("close_date", start, end))
    counts = lost.groupBy("loss_reason_group").agg(F.count(F.lit(1)).alias("_c"))
    # One row per reason group: bounded by the rule list, so broadcasting it is always safe.
    keys = dim_reason_df.groupBy("reason_group").agg(F.count(F.lit(1)).alias("_k"))
    joined = counts.join(F.broadcast(keys), counts["loss_reason_group"] == keys["reason_group"], "left")
    factor = F.coalesce(F.col("_k"), F.lit(1)) if fan_out else F.lit(1)
    out = joined.select(
        "reason_group",
        "loss_reason_group",
        (F.col("_c") * factor).cast("bigint").alias("closed_lost"),
    )
    return out.orderBy(F.desc("closed_lost"), F.asc_nulls_last("loss_reason_group"))


def spend_cac(
    fact_opportunity_df: DataFrame,
    fact_gtm_spend_df: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Always one row: spend of the months starting in the window, wins closed in it and spend
    per win (NULL without wins or spend)."""
    spend = fact_gtm_spend_df.where(in_period("month_date", start, end)).agg(
        F.sum("total_spend").alias("total_spend")
    )
    wins = won_rows(fact_opportunity_df).where(in_period("close_date", start, end)).agg(
        F.count(F.lit(1)).alias("wins")
    )
    cac = F.try_divide(F.col("total_spend").cast("double"), F.col("wins").cast("double"))
    return spend.crossJoin(wins).select("total_spend", "wins", cac.alias("naive_cac"))


def _win_keys(fact_opportunity_df: DataFrame, dim_channel_df: DataFrame | None, rules: Rules) -> DataFrame:
    wins = won_rows(fact_opportunity_df)
    wins = with_channel_group(wins, dim_channel_df, rules) if dim_channel_df is not None else wins.withColumn(
        "channel_group", channel_group_of("source_channel", rules)
    )
    return wins.select(F.trunc("close_date", "month").alias("month"), "channel_group", "opportunity_id")


def won_ltv(
    fact_opportunity_df: DataFrame,
    fact_lead_df: DataFrame,
    dim_channel_df: DataFrame | None = None,
    base: float = LTV_BASE,
    rate: float = LTV_RATE,
    months: int = LTV_MONTHS,
    rules: Rules = CHANNEL_RULES,
) -> DataFrame:
    """One row per win and matching lead; a win with no lead keeps one row at the base value.

    Estimated monthly revenue = base + rate x predicted sales (missing counts as 0); the
    lifetime value is that times ``months``. Leads match by exact id. The pairing is an inner
    join plus an anti join rather than one outer join: adaptive execution can then split a hot
    opportunity id (one bulk import may hold a large share of all leads) on the lead side, and
    the anti join only meets each distinct converted id once.
    """
    wins = _win_keys(fact_opportunity_df, dim_channel_df, rules)
    leads = fact_lead_df.where(F.col("converted_opportunity_id").isNotNull()).select(
        "converted_opportunity_id", "lead_id", "predicted_sales_with_owner"
    )
    matched = wins.join(leads, wins["opportunity_id"] == leads["converted_opportunity_id"], "inner").select(
        "month", "channel_group", "opportunity_id", "lead_id", "predicted_sales_with_owner"
    )
    linked_ids = leads.select(F.col("converted_opportunity_id").alias("opportunity_id")).distinct()
    alone = wins.join(linked_ids, "opportunity_id", "left_anti").select(
        "month",
        "channel_group",
        "opportunity_id",
        F.lit(None).cast("string").alias("lead_id"),
        F.lit(None).cast("double").alias("predicted_sales_with_owner"),
    )
    rev = F.lit(base) + F.lit(rate) * F.coalesce("predicted_sales_with_owner", F.lit(0.0))
    return matched.unionByName(alone).select(
        "month",
        "channel_group",
        "opportunity_id",
        "lead_id",
        rev.alias("est_monthly_rev"),
        (F.lit(float(months)) * rev).alias("est_ltv_12m"),
    )


def lead_value_by_opportunity(fact_lead_df: DataFrame) -> DataFrame:
    """Per converted opportunity id: number of lead rows and the sum of their predicted sales.

    Pre-aggregating the leads collapses a hot opportunity id to one row map-side, so the marts
    that only need totals never shuffle or join per-lead rows."""
    return (
        fact_lead_df.where(F.col("converted_opportunity_id").isNotNull())
        .groupBy(F.col("converted_opportunity_id").alias("opportunity_id"))
        .agg(
            F.count(F.lit(1)).alias("_leads"),
            F.sum(F.coalesce("predicted_sales_with_owner", F.lit(0.0))).alias("_sales"),
        )
    )


def _win_value_units(
    fact_opportunity_df: DataFrame,
    fact_lead_df: DataFrame,
    dim_channel_df: DataFrame | None,
    base: float,
    rate: float,
    months: int,
    rules: Rules,
) -> DataFrame:
    """Per win row: the number of win-lead pairs it yields and the sum of their values."""
    wins = _win_keys(fact_opportunity_df, dim_channel_df, rules)
    joined = wins.join(lead_value_by_opportunity(fact_lead_df), "opportunity_id", "left")
    pairs = F.greatest(F.coalesce("_leads", F.lit(0)), F.lit(1))
    value = F.lit(float(months)) * (F.lit(base) * pairs + F.lit(rate) * F.coalesce("_sales", F.lit(0.0)))
    return joined.select("month", "channel_group", "opportunity_id", pairs.alias("pairs"), value.alias("value"))


def _spend_by_month(fact_gtm_spend_df: DataFrame) -> DataFrame:
    """Distinct (month, total) spend rows with their multiplicity: a few rows per calendar
    month, which Spark broadcasts by its size (adaptive execution checks it at runtime)."""
    return fact_gtm_spend_df.groupBy("month_date", "total_spend").agg(F.count(F.lit(1)).alias("_m"))


def _with_spend(df: DataFrame, fact_gtm_spend_df: DataFrame) -> DataFrame:
    spend = _spend_by_month(fact_gtm_spend_df)
    return df.join(spend, df["month"] == spend["month_date"], "left").drop("month_date")


def cac_ltv(
    fact_opportunity_df: DataFrame,
    fact_lead_df: DataFrame,
    fact_gtm_spend_df: DataFrame,
    dim_channel_df: DataFrame | None = None,
    distinct_wins: bool = False,
    cac_scope: str = "channel",
    base: float = LTV_BASE,
    rate: float = LTV_RATE,
    months: int = LTV_MONTHS,
    rules: Rules = CHANNEL_RULES,
) -> DataFrame:
    """Per close month, channel group and month spend total, over all history: wins, average
    lifetime value, the company's spend that month and spend per win.

    By default ``wins`` counts win-lead pairs (a win with two leads counts twice) times
    identical spend rows, and CAC divides the whole company's monthly spend by one channel's
    wins. ``distinct_wins=True`` counts each won opportunity once, averaging its lead values
    first. ``cac_scope="company"`` (with distinct wins) divides by all of the month's wins.
    Months without wins have no row; months without spend keep NULL spend and CAC.
    """
    units = _win_value_units(fact_opportunity_df, fact_lead_df, dim_channel_df, base, rate, months, rules)
    if not distinct_wins:
        per_group = units.groupBy("month", "channel_group").agg(
            F.sum("pairs").alias("_pairs"), F.sum("value").alias("_value")
        )
        joined = _with_spend(per_group, fact_gtm_spend_df)
        wins = (F.col("_pairs") * F.coalesce("_m", F.lit(1))).cast("bigint")
        avg = F.col("_value") / F.col("_pairs")
    else:
        per_opp = units.groupBy("month", "channel_group", "opportunity_id").agg(
            (F.sum("value") / F.sum("pairs")).alias("_unit")
        )
        per_group = per_opp.groupBy("month", "channel_group").agg(
            F.count(F.lit(1)).alias("_n"), F.avg("_unit").alias("_avg")
        )
        joined = _with_spend(per_group, fact_gtm_spend_df)
        wins = F.col("_n").cast("bigint")
        avg = F.col("_avg")
    out = joined.select(
        "month",
        "channel_group",
        wins.alias("wins"),
        avg.alias("avg_ltv_12m"),
        F.col("total_spend").alias("total_spend_month"),
    )
    if cac_scope == "company":
        month_wins = F.sum("wins").over(Window.partitionBy("month", "total_spend_month"))
        divisor = month_wins.cast("double")
    elif cac_scope == "channel":
        divisor = F.col("wins").cast("double")
    else:
        raise ValueError(f"cac_scope must be 'channel' or 'company', not {cac_scope!r}")
    cac = F.try_divide(F.col("total_spend_month").cast("double"), divisor)
    return out.withColumn("naive_cac", cac)


def ltv_cac_ratio(cac_ltv_df: DataFrame) -> DataFrame:
    """Average lifetime value over acquisition cost at the grain of ``cac_ltv``."""
    return cac_ltv_df.withColumn("ltv_cac_ratio", F.try_divide(F.col("avg_ltv_12m"), F.col("naive_cac")))


def payback_months(cac_ltv_df: DataFrame, months: int = LTV_MONTHS) -> DataFrame:
    """Months of estimated revenue needed to recover acquisition cost."""
    monthly = F.col("avg_ltv_12m") / F.lit(float(months))
    return cac_ltv_df.select(
        "month", "channel_group", "total_spend_month",
        F.try_divide(F.col("naive_cac"), monthly).alias("payback_months"),
    )


def cumulative_wins(fact_opportunity_df: DataFrame, dim_channel_df: DataFrame | None = None) -> DataFrame:
    """Wins per close month and channel group, with the running total within each group.

    The window runs over the monthly aggregate (months x groups rows), never over fact rows."""
    wins = won_rows(fact_opportunity_df).where(F.col("close_date").isNotNull())
    monthly = with_channel_group(wins, dim_channel_df).groupBy(
        F.trunc("close_date", "month").alias("month"), "channel_group"
    ).agg(F.count(F.lit(1)).alias("wins"))
    to_date = Window.partitionBy("channel_group").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("wins_to_date", F.sum("wins").over(to_date).cast("bigint"))


def trailing_cac_3m(fact_opportunity_df: DataFrame, fact_gtm_spend_df: DataFrame) -> DataFrame:
    """Per spend month: spend of it and the two calendar months before, wins closed in those
    three months and their ratio. Every input is first reduced to one row per month."""
    spend = fact_gtm_spend_df.groupBy(F.col("month_date").alias("m")).agg(F.sum("total_spend").alias("_s"))
    wins = won_rows(fact_opportunity_df).where(F.col("close_date").isNotNull()).groupBy(
        F.trunc("close_date", "month").alias("m")
    ).agg(F.count(F.lit(1)).alias("_w"))
    months = fact_gtm_spend_df.select(F.col("month_date").alias("month")).where(F.col("month").isNotNull()).distinct()
    trailing = months.select("month", F.explode(F.array(*[F.add_months("month", -i) for i in range(3)])).alias("m"))
    joined = trailing.join(spend, "m", "left").join(wins, "m", "left")
    out = joined.groupBy("month").agg(
        F.sum("_s").cast("decimal(24,2)").alias("spend_3m"),
        F.coalesce(F.sum("_w"), F.lit(0)).cast("bigint").alias("wins_3m"),
    )
    cac = F.try_divide(F.col("spend_3m").cast("double"), F.col("wins_3m").cast("double"))
    return out.withColumn("cac_3m", cac)


def spend_mix_by_month(fact_gtm_spend_df: DataFrame) -> DataFrame:
    """Exact monthly sums of each spend component and the advertising share of the total."""
    out = fact_gtm_spend_df.groupBy("month_date").agg(
        F.sum("advertising").alias("advertising"),
        F.sum("outbound_comp").alias("outbound_comp"),
        F.sum("inbound_comp").alias("inbound_comp"),
        F.sum("total_spend").alias("total_spend"),
    )
    share = F.try_divide(F.col("advertising").cast("double"), F.col("total_spend").cast("double"))
    return out.withColumn("advertising_share", share)


def _won_cycles(fact_opportunity_df: DataFrame, dim_channel_df: DataFrame | None) -> DataFrame:
    wins = won_rows(fact_opportunity_df).where(F.col("created_date").isNotNull() & F.col("close_date").isNotNull())
    return with_channel_group(wins, dim_channel_df).withColumn("days", F.datediff("close_date", "created_date"))


def days_to_close_by_channel(fact_opportunity_df: DataFrame, dim_channel_df: DataFrame | None = None) -> DataFrame:
    """Sales-cycle length of won deals per close month and channel group."""
    cycles = _won_cycles(fact_opportunity_df, dim_channel_df)
    return cycles.groupBy(F.trunc("close_date", "month").alias("month"), "channel_group").agg(
        F.count(F.lit(1)).alias("wins"),
        F.avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
    )


def days_to_close_quantiles(
    fact_opportunity_df: DataFrame, dim_channel_df: DataFrame | None = None, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of days to close per channel group.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about 1/accuracy of the
    group size), so a hot channel costs no more memory than a small one."""
    cycles = _won_cycles(fact_opportunity_df, dim_channel_df)
    return cycles.groupBy("channel_group").agg(
        F.count(F.lit(1)).alias("wins"),
        F.percentile_approx("days", 0.5, accuracy).alias("p50_days"),
        F.percentile_approx("days", 0.9, accuracy).alias("p90_days"),
    )


def top_sources_by_wins(fact_opportunity_df: DataFrame, n: int = 10, rules: Rules = CHANNEL_RULES) -> DataFrame:
    """The ``n`` source texts with the most wins over all history, ties by source text.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n and a merge of those, so no task
    ever sorts all sources; the rank is numbered over the ``n`` survivors only."""
    wins = won_rows(fact_opportunity_df).where(F.col("source_channel").isNotNull())
    per_source = wins.groupBy("source_channel").agg(F.count(F.lit(1)).alias("wins"))
    top = per_source.orderBy(F.desc("wins"), F.asc("source_channel")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("wins"), F.asc("source_channel")))
    return top.select(
        rank.alias("rank"), "source_channel", channel_group_of("source_channel", rules).alias("channel_group"), "wins"
    )


def spend_allocation(fact_opportunity_df: DataFrame, fact_gtm_spend_df: DataFrame) -> DataFrame:
    """Company spend split across channel groups per month, and channel-level CAC.

    Outbound team pay goes to ``OUTBOUND``. Advertising and inbound team pay go to the other
    channel groups (the NULL group included) in proportion to the opportunities they started
    that month. A month whose side has no opportunities to carry it keeps that amount on a row
    with ``channel_group`` ``UNALLOCATED``, so the allocation always adds up to the month's
    spend. Wins are those closed in the month, also of groups that started nothing in it
    and of months without spend (allocated spend 0); CAC is allocated spend per win."""
    spend = fact_gtm_spend_df.groupBy(F.col("month_date").alias("month")).agg(
        F.sum("outbound_comp").alias("_outbound"),
        (F.sum("advertising") + F.sum("inbound_comp")).alias("_inbound"),
    )
    with_group = with_channel_group(fact_opportunity_df)
    started = with_group.groupBy(F.trunc("opp_start_date", "month").alias("month"), "channel_group").agg(
        F.count(F.lit(1)).alias("opportunities")
    )
    won = with_channel_group(won_rows(fact_opportunity_df)).groupBy(
        F.trunc("close_date", "month").alias("month"), "channel_group"
    ).agg(F.count(F.lit(1)).alias("wins"))
    outbound = F.coalesce(F.col("channel_group"), F.lit("")) == F.lit("OUTBOUND")
    side = started.withColumn("_side", F.when(outbound, "outbound").otherwise("inbound"))
    side_total = side.groupBy("month", "_side").agg(F.sum("opportunities").alias("_side_opps"))
    basis = side.join(side_total, ["month", "_side"], "inner")
    allocated = basis.join(spend, "month", "inner").select(
        "month", "channel_group", "opportunities",
        (F.when(F.col("_side") == "outbound", F.col("_outbound")).otherwise(F.col("_inbound")).cast("double")
         * F.col("opportunities") / F.col("_side_opps")).alias("allocated_spend"),
    )
    has_side = side_total.groupBy("month").agg(
        F.max((F.col("_side") == "outbound").cast("int")).alias("_has_out"),
        F.max((F.col("_side") == "inbound").cast("int")).alias("_has_in"),
    )
    leftover = spend.join(has_side, "month", "left").select(
        "month",
        F.lit("UNALLOCATED").alias("channel_group"),
        F.lit(0).cast("bigint").alias("opportunities"),
        (F.when(F.coalesce("_has_out", F.lit(0)) == 0, F.col("_outbound").cast("double")).otherwise(0.0)
         + F.when(F.coalesce("_has_in", F.lit(0)) == 0, F.col("_inbound").cast("double")).otherwise(0.0)).alias("allocated_spend"),
    ).where(F.col("allocated_spend") != 0)
    out = allocated.unionByName(leftover)
    on = out["month"].eqNullSafe(won["month"]) & out["channel_group"].eqNullSafe(won["channel_group"])
    on_spend = out["allocated_spend"].isNotNull()
    joined = out.join(won, on, "full").select(
        F.when(on_spend, out["month"]).otherwise(won["month"]).alias("month"),
        F.when(on_spend, out["channel_group"]).otherwise(won["channel_group"]).alias("channel_group"),
        F.coalesce("opportunities", F.lit(0)).cast("bigint").alias("opportunities"),
        F.coalesce("allocated_spend", F.lit(0.0)).alias("allocated_spend"),
        F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins"),
    )
    return joined.withColumn("channel_cac", F.try_divide(F.col("allocated_spend"), F.col("wins").cast("double")))


def win_rate_by_channel(fact_opportunity_df: DataFrame, dim_channel_df: DataFrame | None = None) -> DataFrame:
    """Closed deals per close month and channel group: won, lost and won / (won + lost)."""
    closed = fact_opportunity_df.where(F.col("close_date").isNotNull() & F.coalesce(is_won() | is_lost(), F.lit(False)))
    out = with_channel_group(closed, dim_channel_df).groupBy(
        F.trunc("close_date", "month").alias("month"), "channel_group"
    ).agg(F.count_if(is_won()).alias("won"), F.count_if(is_lost()).alias("lost"))
    rate = F.col("won").cast("double") / (F.col("won") + F.col("lost")).cast("double")
    return out.withColumn("win_rate", rate)


def sales_velocity(fact_opportunity_df: DataFrame, fact_lead_df: DataFrame, dim_channel_df: DataFrame | None = None) -> DataFrame:
    """Days from a won deal's first lead submission to its close, per close month and channel.

    Leads are reduced to the earliest submission date per converted id before the join, so a
    bulk-import opportunity with very many leads is one row. Wins without a dated lead are left
    out of the averages but counted in ``wins``."""
    first_lead = fact_lead_df.where(F.col("converted_opportunity_id").isNotNull()).groupBy(
        F.col("converted_opportunity_id").alias("opportunity_id")
    ).agg(F.min("form_submission_date").alias("_first"))
    wins = with_channel_group(won_rows(fact_opportunity_df).where(F.col("close_date").isNotNull()), dim_channel_df)
    joined = wins.join(first_lead, "opportunity_id", "left")
    days = F.datediff("close_date", "_first")
    return joined.groupBy(F.trunc("close_date", "month").alias("month"), "channel_group").agg(
        F.count(F.lit(1)).alias("wins"),
        F.count(days).alias("wins_with_lead"),
        F.avg(days).alias("avg_lead_to_close_days"),
    )
