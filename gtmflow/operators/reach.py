"""How many different leads each channel group reached, from small daily summaries.

Distinct counts of single days can't be added up, as a lead touched on two days would count
twice. A daily summary therefore holds a HyperLogLog sketch of its leads. Sketches merge, so any
window of days is answered from the summaries, without the touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gtmflow.operators.attribution import channel_touches

SKETCH_BITS = 14  # 2**14 registers: a standard error of 0.8%, in 16 KB a summary at most


def daily_reach(lead_touches: DataFrame) -> DataFrame:
    """One summary per day (UTC) and channel group: its touches and the sketch of its leads."""
    touches = channel_touches(lead_touches)
    return touches.groupBy(F.to_date("touched_at").alias("day"), "channel_group").agg(
        F.count(F.lit(1)).alias("touches"), F.hll_sketch_agg("lead_id", SKETCH_BITS).alias("sketch"))


def reach_between(summaries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Touches and different leads per channel group from ``start`` to ``end``, both included."""
    days = summaries.where(F.col("day").between(F.lit(start), F.lit(end)))
    return days.groupBy("channel_group").agg(
        F.sum("touches").alias("touches"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("leads"))


def rolling_reach(summaries: DataFrame, days: int = 28) -> DataFrame:
    """The same for the ``days`` days that end with each day, up to the last day summarised.

    A channel group has one summary a day at most, so its window goes over a calendar, not over
    touches. Days without touches get a row as long as the window behind them holds any."""
    last = summaries.agg(F.max("day").alias("last_day"))
    spans = summaries.groupBy("channel_group").agg(F.min("day").alias("first"), F.max("day").alias("latest")).join(F.broadcast(last))
    until = F.least(F.date_add("latest", days - 1), "last_day")
    calendar = spans.select(F.col("channel_group").alias("_group"), F.explode(F.sequence("first", until)).alias("_day"))
    same = F.col("_group").eqNullSafe(F.col("channel_group")) & (F.col("_day") == F.col("day"))
    dated = calendar.join(summaries, same, "left").withColumn("_number", F.unix_date("_day"))
    window = Window.partitionBy("_group").orderBy("_number").rangeBetween(1 - days, 0)
    rolled = dated.select(
        F.col("_day").alias("day"), F.col("_group").alias("channel_group"), F.sum("touches").over(window).alias("touches"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias("leads"))
    return rolled.where("touches > 0")
