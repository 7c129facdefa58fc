"""Applying the opportunity change feed to a stored opportunity fact, month by month.

The fact is stored partitioned by creation month. Applying a feed rewrites only the months
that hold a changed record before or after the merge: the stored rows of the changed ids say
where they were, their merged versions say where they go. In those months the rows of the
changed ids are replaced and the others kept as stored (first staging's whole-row dedupe never
crosses ids), with dynamic partition overwrite; other months are not touched. A month left with
no rows at all is recorded in the manifest as cleared and skipped on read. While months are
being replaced the model is marked incomplete, so an interrupted run is redone in full next
time. Applying the same feed again rewrites the same months with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gtmflow.operators import changefeed, conformed, staging
from gtmflow.operators.changefeed import KEY
from gtmflow.sources.raw import OPPORTUNITY_COLUMNS
from gtmflow.sources.store import ModelStore

MONTH = "created_month"
NULL_MONTH = "null"  # stands for the partition of rows without a creation date


def month_fact(raw: DataFrame) -> DataFrame:
    """The opportunity fact of raw opportunity rows, with its creation month."""
    fact = conformed.fact_opportunity(staging.stg2_opportunities(staging.stg_opportunities(raw)))
    return fact.withColumn(MONTH, F.trunc("created_date", "month"))


def write_months(df: DataFrame, path: str, gather: bool = True) -> None:
    """Replace the months that ``df`` has rows of. ``gather``: rows of a month meet first, else
    every task would write a file for each month; not needed if they are read from such months."""
    (
        (df.hint("rebalance", MONTH) if gather else df).sortWithinPartitions(MONTH).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
    )


def read_fact(spark: SparkSession, store: ModelStore, model: str, schema) -> DataFrame:
    """The stored fact without the months recorded as cleared."""
    manifest = store.manifest(model)
    cleared = manifest.extra.get("cleared", []) if manifest else []
    fact = spark.read.schema(schema).parquet(store.path(model))
    months = [dt.date.fromisoformat(d) for d in cleared if d != NULL_MONTH]
    if months:
        fact = fact.where(F.col(MONTH).isNull() | ~F.col(MONTH).isin(months))
    if NULL_MONTH in cleared:
        fact = fact.where(F.col(MONTH).isNotNull())
    return fact


def month_key(month: dt.date | None) -> str:
    return NULL_MONTH if month is None else month.isoformat()


def apply_feed(spark: SparkSession, store: ModelStore, snapshot: DataFrame, updates: DataFrame,
               model: str = "fact_opportunity") -> DataFrame:
    """Bring the stored fact up to date with the feed and return it (without the month
    column). A store without a complete fact first gets the snapshot's fact in full."""
    path = store.path(model)
    base = month_fact(snapshot)
    if not store.is_complete(model):
        write_months(base, path)
        store.commit(model, extra={"cleared": []})
    stored = read_fact(spark, store, model, base.schema)
    # Rows of ids the feed does not name are in the store already; only the named ones are staged.
    latest = changefeed.latest_versions(updates)
    changed = updates.select(KEY).distinct()
    fresh = month_fact(latest.where(~F.col("is_deleted")).select(OPPORTUNITY_COLUMNS)).checkpoint()
    old = stored.join(changed, KEY, "left_semi")
    touched = {r[MONTH] for r in old.select(MONTH).unionByName(fresh.select(MONTH)).distinct().collect()}
    in_touched = F.col(MONTH).isin([m for m in touched if m]) | (F.col(MONTH).isNull() & F.lit(None in touched))
    rewritten = stored.where(in_touched).join(changed, KEY, "left_anti").unionByName(fresh).checkpoint()
    live = {month_key(r[MONTH]) for r in rewritten.select(MONTH).distinct().collect()}
    prior = set(store.manifest(model).extra.get("cleared", []))
    cleared = sorted((prior | {month_key(m) for m in touched}) - live)
    store.mark_writing(model)
    write_months(rewritten, path)
    store.commit(model, extra={"cleared": cleared})
    return read_fact(spark, store, model, base.schema).drop(MONTH)
