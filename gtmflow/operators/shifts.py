"""Months in which funnel rates shifted for good, apart from month-to-month noise."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmflow.operators.funnel import MEASURES

PENALTY = 15.0  # what a further cut must gain in fit (twice the log likelihood)
SCHEMA = "channel_group string, measure string, from_month date, to_month date, opportunities bigint, reached bigint, share double"


def misfit(total: np.ndarray, reached: np.ndarray) -> np.ndarray:
    """Minus twice the log likelihood of ``reached`` out of ``total`` at their own share."""
    missed = total - reached
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(n > 0, n * np.log(n / total), 0.0) for n in (reached, missed)]
    return -2 * (parts[0] + parts[1])


def steady_runs(total: np.ndarray, reached: np.ndarray, penalty: float = PENALTY) -> list[tuple[int, int]]:
    """Cut a series into runs [start, end) so that misfit and penalties sum to the least; of equal
    sums, the one with the fewest cuts."""
    n, k = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (total, reached))
    best = [(-penalty, 0, 0)]  # per end: the least sum, its runs and where its last run starts
    for end in range(1, len(n)):
        fits = misfit(n[end] - n[:end], k[end] - k[:end])
        best.append(min((round(best[start][0] + fits[start] + penalty, 9), best[start][1] + 1, start) for start in range(end)))
    runs, end = [], len(total)
    while end:
        runs.append((best[end][2], end))
        end = best[end][2]
    return runs[::-1]


def funnel_change_points(funnel_monthly_df: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Runs of months in which a channel group's share of opportunities that reached a funnel
    step stayed the same, but for noise. Each run after a series' first starts with a shift.

    A series has one row a month, so each fits one call; months without a row are skipped."""
    steps = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("reached")) for m in MEASURES[1:]]))
    series = funnel_monthly_df.where(F.col("month").isNotNull()).select("channel_group", "month", F.col("opp_created").alias("total"), steps.alias("step"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        total, reached = rows["total"].to_numpy(), rows["reached"].to_numpy()
        out = []
        for start, end in steady_runs(total, reached, penalty):
            n, k = int(total[start:end].sum()), int(reached[start:end].sum())
            out.append((rows["channel_group"].iloc[0], rows["measure"].iloc[0], rows["month"].iloc[start], rows["month"].iloc[end - 1], n, k, k / n))
        return pd.DataFrame(out, columns=[c.split()[0] for c in SCHEMA.split(", ")])

    return series.select("channel_group", "month", "total", "step.*").groupBy("channel_group", "measure").applyInPandas(cut, SCHEMA)
