"""How long deals take to be won, with deals still open counted fairly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gtmflow.operators.conformed import with_channel_group
from gtmflow.operators.funnel import is_lost, is_won

DEFAULT_AS_OF = dt.date(2025, 6, 30)


def time_to_win_curve(fact_opportunity_df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of deals won within so many days of creation, per channel group.

    A plain share of wins among closed deals leaves out the slow ones, which are still open. Here
    every deal counts as at risk up to the age at which it was won or lost, or that it has reached
    by ``as_of`` (Kaplan-Meier, with wins and losses as competing ends): ``still_open`` is the
    share neither won nor lost by that age, ``won_share`` the share won.

    Deals are counted per group and age before anything is put in order, so the running values go
    over at most one row per group and day."""
    won, lost = (F.coalesce(c, F.lit(False)) for c in (is_won(), is_lost()))
    end = F.greatest("created_date", "close_date")
    usable = (F.col("created_date") <= F.lit(as_of)) & (~(won | lost) | F.col("close_date").isNotNull())
    ended = (won | lost) & (end <= F.lit(as_of))
    deals = with_channel_group(fact_opportunity_df.where(usable)).select(
        "channel_group", F.datediff(F.when(ended, end).otherwise(F.lit(as_of)), "created_date").alias("days"),
        (won & ended).alias("won"), (lost & ended).alias("lost"))
    ages = deals.groupBy("channel_group", "days").agg(
        F.count(F.lit(1)).alias("deals"), F.count_if("won").alias("won"), F.count_if("lost").alias("lost"))

    by_age = Window.partitionBy("channel_group").orderBy("days")
    at_risk = F.sum("deals").over(by_age.rowsBetween(0, Window.unboundedFollowing))
    ends = ages.withColumn("at_risk", at_risk).where("won + lost > 0").withColumn("stays", 1 - (F.col("won") + F.col("lost")) / F.col("at_risk"))
    open_after = ends.withColumn("still_open", F.product("stays").over(by_age))
    open_before = F.coalesce(F.lag("still_open").over(by_age), F.lit(1.0))
    won_then = open_after.withColumn("_won", open_before * F.col("won") / F.col("at_risk"))
    return won_then.select("channel_group", "days", "at_risk", "won", "lost", "still_open", F.sum("_won").over(by_age).alias("won_share"))
