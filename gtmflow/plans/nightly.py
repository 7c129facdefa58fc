"""The nightly run: all stored models brought up to date with the opportunity change feed.

Models with a row per opportunity are stored by creation month. The months in which records of the
feed lay or now lie are merged once and written anew, each model from the one before it; other
months are left as stored. What was added and removed is told from the named records alone.
Dimensions, funnel and unit economics are then summed up anew from those stored models, and models
that read no opportunities are not touched at all.

Applying a feed again changes nothing, and the merged records are stored last, so a run that stopped
between two models is just repeated.
One that stopped while it wrote a model leaves that model incomplete; ``start`` then rebuilds it
and all that depends on it from the extracts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gtmflow.functions.cleaning import coerce_timestamp
from gtmflow.operators import changefeed, staging
from gtmflow.operators.changefeed import KEY
from gtmflow.plans.incremental import MONTH, month_key, read_fact, write_months
from gtmflow.plans.refresh import MODEL_GRAPH, RAW, refresh
from gtmflow.sources.raw import OPPORTUNITY_COLUMNS, read_source
from gtmflow.sources.store import ModelStore

MERGED = "opportunities"  # the raw opportunities with the feed merged into them
TOLERANCE = 1e-9  # doubles that differ by less, as a share, are the same


def created_month() -> dict[str, Column]:
    """Creation month of a row, for each model that has a row per opportunity."""
    created = {MERGED: coerce_timestamp("created_date", strict=False), "stg_opportunities": coerce_timestamp("created_date", strict=False),
               "stg2_opportunities": F.col("created_ts"), "fact_opportunity": F.col("created_date")}
    return {model: F.trunc(at, "month") for model, at in created.items()}


def start(spark: SparkSession, location: str, store: ModelStore) -> None:
    """Store the models of the extracts as they are; those that still hold them are kept."""
    months = created_month()
    refresh(spark, location, store, resume=True, partitions={model: {MONTH: month} for model, month in months.items() if model != MERGED})
    raw = read_source(spark, MERGED, location).select(OPPORTUNITY_COLUMNS).distinct()
    store.write(MERGED, raw.withColumn(MONTH, months[MERGED]), partition_by=[MONTH])


def difference(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """How many rows of ``new`` have no counterpart in ``old``, and the reverse. Whole rows are
    compared and repeats counted; nulls equal each other."""
    both = old.withColumn("_change", F.lit(-1)).unionByName(new.withColumn("_change", F.lit(1)))
    same = [c for c, kind in new.dtypes if kind != "double"]
    for c in (c for c, kind in new.dtypes if kind == "double"):
        # Values in order get one number as long as each is as good as equal to the one before.
        in_order = Window.partitionBy(*same).orderBy(c)
        both = both.withColumn("_before", F.lag(c).over(in_order))
        apart = ~F.col(c).eqNullSafe(F.col("_before")) & F.coalesce(F.abs(F.col(c) - F.col("_before")) > TOLERANCE * F.abs(c), F.lit(True))
        both = both.withColumn(f"_{c}", F.sum(apart.cast("int")).over(in_order)).drop("_before")
        same.append(f"_{c}")
    changes = both.groupBy(*same).agg(F.sum("_change").alias("n"))
    added, removed = changes.agg(F.sum(F.greatest("n", F.lit(0))), F.sum(F.greatest(-F.col("n"), F.lit(0)))).first()
    return added or 0, removed or 0


def named_months(stored: DataFrame, latest: DataFrame, fresh: DataFrame) -> set:
    """The months in which records of the feed lay or now lie."""
    before = stored.select(KEY, MONTH).join(latest.select(KEY), KEY, "left_semi").select(MONTH)
    return {r[0] for r in before.union(fresh.select(MONTH)).distinct().collect()}


def within(months: set) -> Column:
    return F.col(MONTH).isin([m for m in months if m]) | (F.col(MONTH).isNull() & F.lit(None in months))


def staged_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Staged rows that only ``old`` (before) or only ``new`` (now) has, out of raw rows."""
    both = staging.clean_opportunities(old).withColumn("now", F.lit(False)).unionByName(staging.clean_opportunities(new).withColumn("now", F.lit(True)))
    found = both.groupBy(OPPORTUNITY_COLUMNS).agg(F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before"))
    return found.where("now != before")


def replace_months(spark: SparkSession, store: ModelStore, model: str, rows: DataFrame, touched: set, live: set, gather: bool, **commit) -> int:
    """Put ``rows`` in place of the ``touched`` months, of which only the ``live`` ones have rows;
    return the model's rows."""
    cleared = set(store.manifest(model).extra.get("cleared", [])) | {month_key(m) for m in touched}
    store.mark_writing(model)
    write_months(rows, store.path(model), gather)
    store.commit(model, extra={"cleared": sorted(cleared - {month_key(m) for m in live})}, **commit)
    return read_fact(spark, store, model, rows.schema).count()


def apply_updates(spark: SparkSession, store: ModelStore, updates: DataFrame) -> DataFrame:
    """Bring the models in ``store`` up to date with the feed. One row per model: its rows now, and
    how many were added and removed (a changed row counts as both)."""
    run_id = uuid.uuid4().hex
    store.write("latest_versions", changefeed.latest_versions(updates), run_id)
    latest = store.read("latest_versions", verified=True)
    months = created_month()
    fresh = latest.where(~F.col("is_deleted")).select(OPPORTUNITY_COLUMNS).withColumn(MONTH, months[MERGED])
    stored = read_fact(spark, store, MERGED, fresh.schema)
    touched = named_months(stored, latest, fresh)

    # The rows of those months, each with whether the feed names its record.
    marked = stored.where(within(touched)).join(latest.select(KEY, F.lit(True).alias("named")), KEY, "left")
    store.write("touched_opportunities", marked, run_id)
    marked = store.read("touched_opportunities", verified=True)
    merged = marked.where("named IS NULL").drop("named").unionByName(fresh)
    live = {r[0] for r in merged.select(MONTH).distinct().collect()}
    store.write("staged_changes", staged_changes(marked.where("named"), fresh), run_id)
    changes = store.read("staged_changes", verified=True)
    before, now = ({"stg_opportunities": changes.where(side).select(OPPORTUNITY_COLUMNS)} for side in ("before", "now"))

    manifests = store.manifests()
    runs = {RAW + MERGED: run_id} | {name: manifests[name].run_id for name, _, _ in MODEL_GRAPH}
    current, report = {RAW + MERGED: merged}, []
    for name, inputs, build in MODEL_GRAPH:
        upstream = {i: runs.get(i) for i in inputs}
        if name in months:
            source = inputs[0]
            if source in months:
                before[name], now[name] = build(before), build(now)
                added, removed = difference(before[name], now[name])
            else:
                added, removed = now[name].count(), before[name].count()
            rows = build({source: current[source].where(within(touched)) if source in months else merged}).withColumn(MONTH, months[name])
            # Staged rows of a month lie together already, and stay so in the models made from them.
            counts = replace_months(spark, store, name, rows, touched, live, source not in months, run_id=run_id, upstream=upstream), added, removed
            current[name] = read_fact(spark, store, name, rows.schema)
        elif any(i in current for i in inputs):
            new = build({i: current[i].drop(MONTH) if i in current else store.read(i, verified=True) for i in inputs}).checkpoint()
            added, removed = difference(store.read(name, verified=True), new)
            counts = store.write(name, new, run_id, upstream), added, removed
            current[name] = store.read(name, verified=True)
        else:
            report.append((name, manifests[name].rows, 0, 0))
            continue
        runs[name] = run_id
        report.append((name, *counts))
    # Last, so that a run that stopped before finds the records as they were.
    replace_months(spark, store, MERGED, merged, touched, live, True, run_id=run_id)
    return spark.createDataFrame(report, "model string, rows bigint, added bigint, removed bigint")
