"""Visits: runs of marketing touches of one lead with short pauses between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gtmflow.functions.cleaning import normalize_label
from gtmflow.operators.conformed import channel_group_of

PAUSE = dt.timedelta(minutes=30)  # a pause this long or longer ends a visit


def touch_sessions(touches: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """One row per visit: its first and last touch, how many there were and the channel group of
    the first. Repeated rows count once.

    Visits are made up within each day first and joined from day to day afterwards, so a visitor id
    that very many touches share is not put in order in one task. Rows are dealt out by lead and
    day before anything else: each task then puts its share in order once."""
    rows = touches.select("lead_id", "touched_at", "channel", F.date_trunc("day", "touched_at").alias("day")).repartition("lead_id", "day")
    rows = rows.dropDuplicates(["lead_id", "day", "touched_at"]).select(
        "lead_id", "day", F.col("touched_at").alias("first"), F.col("touched_at").alias("last"), F.lit(1).cast("bigint").alias("touches"), "channel")
    visits = _joined(_joined(rows, ["lead_id", "day"], pause), ["lead_id"], pause)
    return visits.select(
        "lead_id", F.col("first").alias("session_start"), F.col("last").alias("session_end"), "touches", normalize_label("channel").alias("source_channel"),
    ).withColumn("entry_channel", channel_group_of()).drop("source_channel")


def _joined(stays: DataFrame, keys: list[str], pause: dt.timedelta) -> DataFrame:
    """Runs of stays (first, last, touches, channel) of the same ``keys`` with short pauses, each as one."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    before = F.lag("last").over(in_order)
    opens = before.isNull() | (F.col("first") - before >= F.lit(pause))
    marked = stays.withColumn("opened", F.when(opens, F.col("first")))
    marked = marked.withColumn("opened", F.max("opened").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy(*keys, "opened").agg(
        F.max("last").alias("last"), F.sum("touches").alias("touches"), F.min_by("channel", "first").alias("channel"),
    ).withColumnRenamed("opened", "first")
