"""What each sales representative worked on, held at once and won."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gtmflow.operators.changefeed import with_previous
from gtmflow.operators.funnel import is_lost, is_won, with_funnel_flags

DAY = 86_400_000_000  # microseconds


def rep_productivity(opportunity_reps: DataFrame, fact_opportunity_df: DataFrame) -> DataFrame:
    """Per rep: opportunities, demos held, wins and wins per held demo.

    An opportunity belongs to the rep it was last assigned to; a demo or a win belongs to the rep
    who had the record on that day, so later handovers do not move it (without a day: the last
    one). The NULL rep holds what was in the queue or not assigned yet. Ids count once each."""
    deals = with_funnel_flags(fact_opportunity_df).groupBy("opportunity_id").agg(
        F.max("demo_held_flag").alias("demo"), F.max(F.when(F.col("demo_held_flag") == 1, F.col("demo_held_date"))).alias("demo_day"),
        F.max("closed_won_flag").alias("won"), F.max(F.when(F.col("closed_won_flag") == 1, F.col("close_date"))).alias("won_day"),
    )

    def holder(day: str) -> Column:
        known = F.col(day).isNull() | (F.to_date("assigned_at") <= F.col(day))
        return F.max_by("rep_id", F.when(known, F.col("assigned_at")))

    held = deals.join(opportunity_reps, "opportunity_id", "left").groupBy("opportunity_id").agg(
        F.max_by("rep_id", "assigned_at").alias("owner"), holder("demo_day").alias("demo_rep"), holder("won_day").alias("won_rep"),
        F.max("demo").alias("demo"), F.max("won").alias("won"),
    )
    credits = held.select(F.inline(F.array(*[
        F.struct(F.col(rep).alias("rep_id"), *[(F.col(n) if n == measure else F.lit(0)).alias(n) for n in ("demo", "won")], F.lit(int(rep == "owner")).alias("one"))
        for rep, measure in (("owner", None), ("demo_rep", "demo"), ("won_rep", "won"))
    ])))
    out = credits.groupBy("rep_id").agg(F.sum("one").alias("opportunities"), F.sum("demo").alias("demos"), F.sum("won").alias("wins"))
    return out.where("opportunities + demos + wins > 0").withColumn("wins_per_demo", F.try_divide(F.col("wins").cast("double"), F.col("demos").cast("double")))


def _merged_spans(spans: DataFrame) -> DataFrame:
    """Disjoint (opportunity_id, start, end) spans covering the same instants; NULL end: for good."""
    in_order = Window.partitionBy("opportunity_id").orderBy("start", "end")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    ends = spans.distinct().withColumn("end", F.coalesce("end", F.lit(2**62)))
    opens = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True))
    numbered = ends.withColumn("opens", opens.cast("int")).withColumn("span", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("opportunity_id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("span")


def rep_concurrent_load(opportunity_reps: DataFrame, fact_opportunity_df: DataFrame) -> DataFrame:
    """Per rep and month: the most open deals held at one instant and those open at its end.

    A deal is open from its creation day on, and if closed until the end of the later of that and
    its close day. A rep holds it from one assignment to the next. Both spans meet in a join by
    deal; where they overlap, the rep's load rises at the start and falls at the end. Loads are
    summed within each day first and then over the days, so no rep's events, which may be a large
    part of all, are put in order in one task. Months end with that of the last assignment."""
    closed = F.coalesce(is_won() | is_lost(), F.lit(False))
    created, last_day = F.unix_date("created_date").cast("bigint"), F.unix_date(F.greatest("created_date", "close_date")).cast("bigint")
    open_spans = _merged_spans(fact_opportunity_df.where(F.col("created_date").isNotNull() & (~closed | F.col("close_date").isNotNull())).select(
        "opportunity_id", (created * DAY).alias("start"), F.when(closed, (last_day + 1) * DAY).alias("end")))

    assigned = opportunity_reps.dropDuplicates(["opportunity_id", "assigned_at"]).withColumn("since", F.unix_micros("assigned_at"))
    held = with_previous(assigned, "since", ts="assigned_at", reverse=True).where("rep_id IS NOT NULL").select(
        "opportunity_id", "rep_id", "since", F.when(F.col("has_prev"), F.col("prev_since")).alias("until"))
    both = held.join(open_spans, "opportunity_id").select("rep_id", F.greatest("since", "start").alias("start"), F.least("until", "end").alias("end")).where("start < end")
    events = both.select("rep_id", F.inline(F.expr("array(struct(start AS at, 1L AS change), struct(end AS at, -1L AS change))"))).where(f"at < {2**62}")

    moments = events.groupBy("rep_id", "at").agg(F.sum("change").alias("change")).withColumn("day", F.expr(f"at div {DAY}"))
    so_far = F.sum("change").over(Window.partitionBy("rep_id", "day").orderBy("at"))
    days = moments.withColumn("load", so_far).groupBy("rep_id", "day").agg(
        F.sum("change").alias("change"), F.max("load").alias("top"), F.min("at").alias("first"))
    by_day = Window.partitionBy("rep_id").orderBy("day")
    after = F.sum("change").over(by_day)
    last = opportunity_reps.agg(F.trunc(F.date_from_unix_date(F.expr(f"cast(unix_micros(max(assigned_at)) div {DAY} as int)")), "month").alias("last"))
    loads = days.select("rep_id", "day", after.alias("after"), (after - F.col("change") + F.col("top")).alias("top"), F.lead("first").over(by_day).alias("next")).join(
        F.broadcast(last))  # one row

    # A day's last load goes on until the rep's next event, maybe months later.
    month = F.trunc(F.date_from_unix_date(F.col("day").cast("int")), "month")
    until = F.least(F.trunc(F.date_from_unix_date(F.expr(f"cast((next - 1) div {DAY} as int)")), "month"), "last")
    months = loads.withColumn("start", month).where("start <= last").select(
        "rep_id", "day", "start", "after", "top", F.explode(F.sequence("start", until, F.expr("interval 1 month"))).alias("month"))
    return months.groupBy("rep_id", "month").agg(
        F.max(F.when(F.col("month") == F.col("start"), F.col("top")).otherwise(F.col("after"))).alias("peak_open"), F.max_by("after", "day").alias("open_at_end"),
    ).where("peak_open > 0")
