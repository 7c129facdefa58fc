"""What was known of a deal when it entered a stage: the table to learn deal outcomes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gtmflow.operators.changefeed import KEY, STAMP, stage_changes

OUTCOME_DAYS = 90  # a deal counts as won if it was within so many days of 24 hours


def deal_features_as_of(updates: DataFrame, opportunity_reps: DataFrame, lead_touches: DataFrame, fact_lead_df: DataFrame) -> DataFrame:
    """One row per open stage that a deal entered, with the stages before it, the rep who held the
    deal, the touches of its leads and the latest of them, all up to that instant.

    ``won_within_90d`` is the outcome to learn, and the only column that looks ahead: null where
    the feed ends before the time is up. Stage changes, assignments and touches are laid on one
    timeline per deal. Its running values are taken within each day and carried on from a summary
    of the days, so the deal of a bulk import, with a large part of all touches, is spread over
    its days."""
    entries = stage_changes(updates).select(KEY, F.col(STAMP).alias("at"), F.struct(F.col("to_stage").alias("stage")).alias("entry"))
    held = opportunity_reps.select(KEY, F.col("assigned_at").alias("at"), F.struct("assigned_at", "rep_id").alias("held"))
    links = fact_lead_df.select("lead_id", F.col("converted_opportunity_id").alias(KEY)).where(F.col(KEY).isNotNull()).distinct()
    touches = lead_touches.join(links, "lead_id").select(KEY, "lead_id", F.col("touched_at").alias("at")).distinct()
    touches = touches.groupBy(KEY, "at").agg(F.count(F.lit(1)).alias("touches"))
    timeline = entries.unionByName(held, allowMissingColumns=True).unionByName(touches, allowMissingColumns=True)
    moments = timeline.groupBy(KEY, "at").agg(F.max("entry").alias("entry"), F.max("held").alias("held"), F.sum("touches").alias("touches")).select(
        KEY, "at", F.date_trunc("day", "at").alias("day"), "entry", "held", F.coalesce("touches", F.lit(0)).alias("touches"),
        F.col("entry").isNotNull().cast("bigint").alias("stages"), F.when(F.col("touches") > 0, F.col("at")).alias("last_touch_at"),
        F.when(F.col("entry.stage") == "CLOSED WON", F.col("at")).alias("won_at"))

    known = {"stages": F.sum, "touches": F.sum, "held": F.max, "last_touch_at": F.max}
    day = Window.partitionBy(KEY, "day")
    rows = moments.select(
        KEY, "at", "day", "entry", *[f(c).over(day.orderBy("at")).alias(c) for c, f in known.items()],
        F.min("won_at").over(day.orderBy(F.desc("at"))).alias("won_at"),
    ).where("entry IS NOT NULL AND (entry.stage IS NULL OR NOT startswith(entry.stage, 'CLOSED'))")

    days = moments.groupBy(KEY, "day").agg(*[f(c).alias(c) for c, f in known.items()], F.min("won_at").alias("won_at"))
    deal = Window.partitionBy(KEY)
    before, after = (deal.orderBy(order("day")).rowsBetween(Window.unboundedPreceding, -1) for order in (F.asc, F.desc))
    days = days.select(KEY, "day", *[f(c).over(before).alias(f"{c}_before") for c, f in known.items()], F.min("won_at").over(after).alias("won_later"))

    total = lambda c: F.col(c) + F.coalesce(f"{c}_before", F.lit(0))
    span = OUTCOME_DAYS * 86_400_000_000
    at, won_at = F.unix_micros("at"), F.unix_micros(F.coalesce("won_at", "won_later"))
    end = F.unix_micros(updates.select(F.max(STAMP)).scalar())
    return rows.join(days, [KEY, "day"]).select(
        KEY, F.col("at").alias("entered_at"), "entry.stage", (total("stages") - 1).alias("stages_before"),
        F.coalesce("held", "held_before")["rep_id"].alias("rep_id"), total("touches").alias("touches"),
        F.coalesce("last_touch_at", "last_touch_at_before").alias("last_touch_at"),
        F.when(won_at - at <= span, True).when(at + span <= end, False).alias("won_within_90d"))
