"""Published views: the monthly funnel and the four reporting-window reports.

The window reports are temporary views written in Spark SQL that read the session variables
``gtm_window_start`` and ``gtm_window_end`` at query time, so changing the window with
``set_window`` changes what the next read of every window view returns. They sit on base views
of the stored (or lazily built) facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gtmflow.operators.conformed import with_channel_group
from gtmflow.operators.funnel import DEFAULT_END, DEFAULT_START, with_funnel_flags
from gtmflow.sources.store import publish_view

WINDOW_VIEWS = ["funnel_period", "wins_by_source", "loss_reasons", "spend_cac"]

FUNNEL_PERIOD_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW funnel_period AS
SELECT l.leads, o.opps, o.demos_set, o.demos_held, o.closed_won, o.closed_lost,
       try_divide(CAST(o.closed_won AS DOUBLE), CAST(o.demos_held AS DOUBLE)) AS win_rate_from_demo
FROM (SELECT count(*) AS leads FROM gtm_stg2_leads
      WHERE CAST(form_submission_ts AS DATE) BETWEEN gtm_window_start AND gtm_window_end) l
CROSS JOIN (
      SELECT count(*) AS opps,
             CAST(sum(demo_set_flag) AS BIGINT) AS demos_set,
             CAST(sum(demo_held_flag) AS BIGINT) AS demos_held,
             CAST(sum(closed_won_flag) AS BIGINT) AS closed_won,
             CAST(sum(closed_lost_flag) AS BIGINT) AS closed_lost
      FROM gtm_funnel_rows
      WHERE opp_start_date BETWEEN gtm_window_start AND gtm_window_end) o
"""

WINS_BY_SOURCE_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW wins_by_source AS
SELECT channel_group, source_channel, count(*) AS wins
FROM gtm_funnel_rows
WHERE stage_name = 'CLOSED WON' AND close_date BETWEEN gtm_window_start AND gtm_window_end
GROUP BY channel_group, source_channel
ORDER BY wins DESC, channel_group ASC NULLS LAST, source_channel ASC NULLS LAST
"""

LOSS_REASONS_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW loss_reasons AS
WITH lost AS (
  SELECT loss_reason_group, count(*) AS c
  FROM gtm_funnel_rows
  WHERE startswith(stage_name, 'CLOSED LOST') AND close_date BETWEEN gtm_window_start AND gtm_window_end
  GROUP BY loss_reason_group),
keys AS (SELECT reason_group, count(*) AS k FROM gtm_dim_reason GROUP BY reason_group)
SELECT /*+ BROADCAST(keys) */ keys.reason_group, lost.loss_reason_group,
       CAST(lost.c * coalesce(keys.k, 1) AS BIGINT) AS closed_lost
FROM lost LEFT JOIN keys ON lost.loss_reason_group = keys.reason_group
ORDER BY closed_lost DESC, loss_reason_group ASC NULLS LAST
"""

SPEND_CAC_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW spend_cac AS
SELECT s.total_spend, w.wins,
       try_divide(CAST(s.total_spend AS DOUBLE), CAST(w.wins AS DOUBLE)) AS naive_cac
FROM (SELECT sum(total_spend) AS total_spend FROM gtm_fact_gtm_spend
      WHERE month_date BETWEEN gtm_window_start AND gtm_window_end) s
CROSS JOIN (SELECT count(*) AS wins FROM gtm_funnel_rows
      WHERE stage_name = 'CLOSED WON' AND close_date BETWEEN gtm_window_start AND gtm_window_end) w
"""


def set_window(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> None:
    """Declare (or reset) the session's reporting window, both ends inclusive."""
    spark.sql(f"DECLARE OR REPLACE VARIABLE gtm_window_start DATE DEFAULT DATE'{start.isoformat()}'")
    spark.sql(f"DECLARE OR REPLACE VARIABLE gtm_window_end DATE DEFAULT DATE'{end.isoformat()}'")


VIEW_SQL = {
    "funnel_period": FUNNEL_PERIOD_VIEW,
    "wins_by_source": WINS_BY_SOURCE_VIEW,
    "loss_reasons": LOSS_REASONS_VIEW,
    "spend_cac": SPEND_CAC_VIEW,
}

# The base views each published view reads.
VIEW_INPUTS = {
    "funnel_monthly": [],
    "funnel_period": ["gtm_funnel_rows", "gtm_stg2_leads"],
    "wins_by_source": ["gtm_funnel_rows"],
    "loss_reasons": ["gtm_funnel_rows", "gtm_dim_reason"],
    "spend_cac": ["gtm_funnel_rows", "gtm_fact_gtm_spend"],
}

ALL_VIEWS = ["funnel_monthly", *WINDOW_VIEWS]


def publish_views(
    spark: SparkSession,
    models,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    names: list[str] | None = None,
    dim_channel: bool = False,
) -> list[str]:
    """Publish ``funnel_monthly`` and the four window views (or only ``names``).

    ``models`` supplies ``fact_opportunity``, ``stg2_leads``, ``dim_reason``,
    ``fact_gtm_spend`` and ``dim_channel`` as attributes; only those the requested views read
    are touched, so a lazy model graph builds nothing else. With ``dim_channel`` the channel
    group is looked up in the stored dimension instead of applying the rules."""
    from gtmflow.operators.funnel import funnel_monthly

    names = names or ALL_VIEWS
    set_window(spark, start, end)
    dim = models.dim_channel if dim_channel else None
    base = {
        "gtm_funnel_rows": lambda: with_channel_group(with_funnel_flags(models.fact_opportunity), dim),
        "gtm_stg2_leads": lambda: models.stg2_leads,
        "gtm_dim_reason": lambda: models.dim_reason,
        "gtm_fact_gtm_spend": lambda: models.fact_gtm_spend,
    }
    needed = sorted({b for n in names for b in VIEW_INPUTS[n]})
    for b in needed:
        publish_view(base[b](), b)
    for n in names:
        if n == "funnel_monthly":
            publish_view(funnel_monthly(models.fact_opportunity, dim), n)
        else:
            spark.sql(VIEW_SQL[n])
    return names


def period_readout(spark: SparkSession) -> DataFrame:
    """One row: the window funnel followed by the window's spend, CAC wins and CAC, read from
    the published views."""
    return spark.sql(
        "SELECT f.*, c.total_spend, c.wins AS cac_wins, c.naive_cac FROM funnel_period f CROSS JOIN spend_cac c"
    )
