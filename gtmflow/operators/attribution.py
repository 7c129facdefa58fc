"""Which marketing channels earned the wins, from the touches of the leads behind them."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmflow.functions.cleaning import normalize_label
from gtmflow.operators.changefeed import with_previous
from gtmflow.operators.conformed import with_channel_group
from gtmflow.operators.revenue import LTV_BASE, LTV_MONTHS, LTV_RATE, lead_value_by_opportunity, won_rows

NO_TOUCH = "NO_TOUCH"  # channel group of wins whose leads were never touched


def distinct_wins(fact_opportunity_df: DataFrame) -> DataFrame:
    """One row per won id with its latest close date (NULL if any of its rows has none)."""
    return won_rows(fact_opportunity_df).groupBy("opportunity_id").agg(latest_close().alias("close_date"))


def latest_close():
    return F.when(F.count_if(F.col("close_date").isNull()) == 0, F.max("close_date"))


def channel_touches(lead_touches: DataFrame) -> DataFrame:
    """One row per lead and time, with the channel group of the touch; repeated rows count once."""
    touches = lead_touches.dropDuplicates(["lead_id", "touched_at"]).withColumn("channel", normalize_label("channel"))
    return with_channel_group(touches, source="channel").select("lead_id", "touched_at", "channel_group")


def won_leads(fact_lead_df: DataFrame, wins: DataFrame) -> DataFrame:
    """Each lead and the wins it points at."""
    pairs = fact_lead_df.select("lead_id", F.col("converted_opportunity_id").alias("opportunity_id")).distinct()
    return pairs.join(wins, "opportunity_id")


def channel_attribution(lead_touches: DataFrame, fact_lead_df: DataFrame, fact_opportunity_df: DataFrame) -> DataFrame:
    """Wins and their twelve-month value per close month and channel group, under three rules:
    all credit to the first touch, all to the last, or an equal part to every touch.

    The touches of a win are those of all its leads up to the day it closed. Wins without any
    go to ``NO_TOUCH``, so each rule's wins sum to the number of won opportunities. Touches are
    summed up per win and channel before anything is shared out: an opportunity with very many
    leads is a few rows from then on."""
    wins = distinct_wins(fact_opportunity_df)
    touches = channel_touches(lead_touches).join(won_leads(fact_lead_df, wins), "lead_id")
    touches = touches.where("close_date IS NULL OR to_date(touched_at) <= close_date")
    at = F.struct("touched_at", "lead_id")
    by_channel = touches.groupBy("opportunity_id", "channel_group").agg(
        F.count(F.lit(1)).alias("n"), F.min(at).alias("first"), F.max(at).alias("last")
    )
    by_win = by_channel.groupBy("opportunity_id").agg(
        F.sum("n").alias("total"), F.min("first").alias("first_of_all"), F.max("last").alias("last_of_all")
    )
    shares = by_channel.join(by_win, "opportunity_id")
    value = LTV_MONTHS * (LTV_BASE + LTV_RATE * F.coalesce(F.col("_sales") / F.col("_leads"), F.lit(0.0)))
    valued = wins.join(lead_value_by_opportunity(fact_lead_df), "opportunity_id", "left").select("opportunity_id", "close_date", value.alias("value"))
    credit = {
        "first_touch": (F.col("first") == F.col("first_of_all")).cast("double"),
        "last_touch": (F.col("last") == F.col("last_of_all")).cast("double"),
        "linear": F.col("n") / F.col("total"),
    }
    rows = valued.join(shares, "opportunity_id", "left").select(
        F.trunc("close_date", "month").alias("month"), F.when(F.col("total").isNull(), NO_TOUCH).otherwise(F.col("channel_group")).alias("channel_group"),
        "value", *[F.coalesce(share, F.lit(1.0)).alias(rule) for rule, share in credit.items()],
    )
    return rows.groupBy("month", "channel_group").agg(
        *[F.sum(rule).alias(f"{rule}_wins") for rule in credit], *[F.sum(F.col(rule) * F.col("value")).alias(f"{rule}_value") for rule in credit]
    )


def chance_of_win(steps: dict[tuple, int], removed: tuple | None = None) -> float:
    """Probability that a walk over the counted steps gets from START to WON; every step into
    the ``removed`` state fails."""
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n
    place = {state: i for i, state in enumerate(leaving)}
    onward, won = np.eye(len(place)), np.zeros(len(place))
    for (a, b), n in steps.items():
        if b == "WON":
            won[place[a]] += n / leaving[a]
        elif b in place and b != removed:
            onward[place[a], place[b]] -= n / leaving[a]
    return float(np.linalg.solve(onward, won)[place["START"]])


def channel_removal_effect(lead_touches: DataFrame, fact_lead_df: DataFrame, fact_opportunity_df: DataFrame) -> DataFrame:
    """Per channel group: its touches, the share of wins lost without it, and the won leads
    credited to it in proportion to that share.

    Every lead's touches in time order form a path that ends in a win or not; a won lead's path
    stops on the day of its latest win. The steps of all paths are counted by Spark; only these
    counts, at most one per pair of channel groups, are solved as a Markov chain here. Without
    any won path, effect and credit are NULL."""
    won = won_leads(fact_lead_df, distinct_wins(fact_opportunity_df)).groupBy("lead_id").agg(latest_close().alias("last_close"), F.lit(True).alias("won"))
    touches = channel_touches(lead_touches).join(won, "lead_id", "left")
    touches = touches.where("last_close IS NULL OR to_date(touched_at) <= last_close").drop("last_close").checkpoint()
    moves = with_previous(touches, "channel_group", key="lead_id", ts="touched_at")
    moves = moves.groupBy("has_prev", "prev_channel_group", "channel_group").count().collect()
    ends = touches.groupBy("lead_id").agg(F.max_by("channel_group", "touched_at").alias("channel_group"), F.max("won").alias("won"))
    ends = ends.groupBy("channel_group", "won").count().collect()
    # A channel group is a state of its own, also the missing one: (group,).
    steps: Counter = Counter()
    for r in moves:
        steps[(r.prev_channel_group,) if r.has_prev else "START", (r.channel_group,)] += r["count"]
    for r in ends:
        steps[(r.channel_group,), "WON" if r.won else "NONE"] += r["count"]
    won_paths = sum(n for (_, b), n in steps.items() if b == "WON")
    seen: Counter = Counter()
    for (_, b), n in steps.items():
        if isinstance(b, tuple):
            seen[b] += n
    effects = {c: 1 - chance_of_win(steps, c) / chance_of_win(steps) if won_paths else None for c in seen}
    total = sum(effects.values()) if won_paths else None
    rows = [(c[0], n, effects[c], won_paths * effects[c] / total if won_paths else None) for c, n in seen.items()]
    return lead_touches.sparkSession.createDataFrame(rows, "channel_group string, touches bigint, removal_effect double, credited_wins double")
