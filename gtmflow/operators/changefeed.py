"""Opportunity change feed: latest versions, merge into the snapshot, histories.

Each feed row is one full version of a record, stamped with ``system_modstamp``. Rows equal in
(id, stamp) are redelivered copies, so the version with the greatest stamp is well defined
whatever the arrival order. Latest-version selection is a ``max_by`` aggregation, which Spark
computes partially on each task before the shuffle: a record with very many versions costs one
partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gtmflow.functions.cleaning import normalize_label
from gtmflow.sources.raw import OPPORTUNITY_COLUMNS

KEY = "opportunity_id"
STAMP = "system_modstamp"

# 2024-12-31 23:59:59.999999 UTC: the default instant of the as-of report.
DEFAULT_AS_OF = dt.datetime(2024, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)


def stage_of(c: str = "stage_name") -> Column:
    """Stage text with ASCII spaces trimmed and upper-cased; NULL stays NULL."""
    return normalize_label(c)


def latest_versions(updates: DataFrame) -> DataFrame:
    """One row per id: its version with the greatest stamp (13 columns, stamp, deletion flag)."""
    payload = F.struct(*[F.col(c) for c in OPPORTUNITY_COLUMNS if c != KEY], F.col(STAMP), F.col("is_deleted"))
    latest = updates.groupBy(KEY).agg(F.max_by(payload, F.col(STAMP)).alias("v"))
    return latest.select(KEY, "v.*")


def opportunity_upsert(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the feed into the snapshot: an id in the feed becomes its latest version (or
    disappears when that version is a deletion); ids only in the snapshot keep their distinct
    snapshot rows with a NULL stamp. Applying the same feed again gives the same rows."""
    latest = latest_versions(updates)
    kept = latest.where(~F.col("is_deleted")).select(*OPPORTUNITY_COLUMNS, STAMP)
    feed_ids = latest.select(KEY)
    untouched = snapshot.select(*OPPORTUNITY_COLUMNS).distinct().join(feed_ids, KEY, "left_anti")
    untouched = untouched.withColumn(STAMP, F.lit(None).cast("timestamp"))
    return kept.unionByName(untouched)


def merge_audit(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Number of ids per outcome of the merge: inserted, updated, deleted, deleted_unknown,
    unchanged."""
    snap_ids = snapshot.select(KEY).distinct().withColumn("_in_snap", F.lit(True))
    latest = latest_versions(updates).select(KEY, F.col("is_deleted").alias("_deleted"))
    both = snap_ids.join(latest, KEY, "full")
    in_snap = F.coalesce("_in_snap", F.lit(False))
    outcome = (
        F.when(F.col("_deleted").isNull(), "unchanged")
        .when(F.col("_deleted") & in_snap, "deleted")
        .when(F.col("_deleted"), "deleted_unknown")
        .when(in_snap, "updated")
        .otherwise("inserted")
    )
    return both.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))


def opportunity_state_as_of(updates: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each id's stage as it stood at ``as_of``: its latest version not after that instant,
    unless that version is a deletion."""
    upto = updates.where(F.col(STAMP) <= F.lit(as_of))
    latest = latest_versions(upto).where(~F.col("is_deleted"))
    return latest.select(KEY, stage_of().alias("stage"), STAMP)


def distinct_versions(updates: DataFrame) -> DataFrame:
    """One row per (id, stamp): redelivered copies count once."""
    return updates.dropDuplicates([KEY, STAMP])


def with_previous(df: DataFrame, value: str, key: str = KEY, ts: str = STAMP, reverse: bool = False) -> DataFrame:
    """Add ``prev_<value>`` and ``has_prev``: the value of the neighbouring row of the same key
    in ``ts`` order (the previous one, or with ``reverse`` the next one).

    A plain window partitioned by key would put every version of a hot record in one task.
    Here rows are windowed per (key, day); the first row of a day then takes its neighbour from
    a summary of the record's days (one row per key and day), so the work of a hot record is
    spread over its days."""
    order = F.desc(ts) if reverse else F.asc(ts)
    bucket = F.date_trunc("day", F.col(ts))
    rows = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(key, "_bucket").orderBy(order)
    rows = rows.withColumns({
        "_prev_in": F.lag(value).over(within),
        "_first_in": F.row_number().over(within) == 1,
    })
    edge = F.min_by(F.col(value), F.col(ts)) if reverse else F.max_by(F.col(value), F.col(ts))
    days = df.groupBy(key, bucket.alias("_bucket")).agg(edge.alias("_edge"))
    across = Window.partitionBy(key).orderBy(F.desc("_bucket") if reverse else F.asc("_bucket"))
    days = days.select(
        key, "_bucket",
        F.lag("_edge").over(across).alias("_prev_day"),
        F.lag("_bucket").over(across).isNotNull().alias("_has_prev_day"),
    )
    joined = rows.join(days, [key, "_bucket"], "inner")
    return joined.withColumns({
        f"prev_{value}": F.when(F.col("_first_in"), F.col("_prev_day")).otherwise(F.col("_prev_in")),
        "has_prev": F.when(F.col("_first_in"), F.col("_has_prev_day")).otherwise(F.lit(True)),
    }).drop("_bucket", "_prev_in", "_first_in", "_prev_day", "_has_prev_day")


def stage_changes(updates: DataFrame) -> DataFrame:
    """One event per version whose normalised stage differs from the previous version's (the
    first version always; NULL is a stage of its own). Deleted versions count as versions."""
    versions = distinct_versions(updates).select(KEY, STAMP, stage_of().alias("stage"))
    linked = with_previous(versions, "stage")
    changed = ~F.col("has_prev") | ~F.col("prev_stage").eqNullSafe(F.col("stage"))
    return linked.where(changed).select(
        KEY,
        STAMP,
        F.when(F.col("has_prev"), F.col("prev_stage")).alias("from_stage"),
        F.col("stage").alias("to_stage"),
    )


def stage_history(updates: DataFrame) -> DataFrame:
    """One row per maximal run of consecutive versions in the same stage: when the record
    entered it, when it left (the next run's first stamp, NULL for the last) and the hours."""
    starts = stage_changes(updates).select(KEY, F.col(STAMP).alias("entered_at"), F.col("to_stage").alias("stage"))
    nxt = with_previous(starts.withColumn("_at", F.col("entered_at")), "_at", ts="entered_at", reverse=True)
    left_at = F.when(F.col("has_prev"), F.col("prev__at"))
    hours = (F.unix_micros(left_at) - F.unix_micros(F.col("entered_at"))) / F.lit(3_600_000_000.0)
    return nxt.select(KEY, "stage", "entered_at", left_at.alias("left_at"), hours.alias("hours"))


def deletes(updates: DataFrame) -> DataFrame:
    """Per id with a deleted version: distinct deleted versions, the last deletion stamp and
    whether the latest version overall is a deletion."""
    deleted_stamp = F.when(F.col("is_deleted"), F.col(STAMP))
    out = updates.groupBy(KEY).agg(
        F.count_distinct(deleted_stamp).alias("deletions"),
        F.max(deleted_stamp).alias("last_deleted_at"),
        F.max_by(F.col("is_deleted"), F.col(STAMP)).alias("still_deleted"),
    )
    return out.where(F.col("deletions") > 0)


def stage_transitions(updates: DataFrame) -> DataFrame:
    """Moves between consecutive stages across the feed: per (from, to) stage pair, how many
    moves, how many records made it and the average hours spent in the stage left."""
    segments = stage_history(updates)
    moves = with_previous(segments.select(KEY, "stage", "entered_at", "hours"), "stage", ts="entered_at", reverse=True)
    moves = moves.where(F.col("has_prev"))
    return moves.groupBy(F.col("stage").alias("from_stage"), F.col("prev_stage").alias("to_stage")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct(KEY).alias("records"),
        F.avg("hours").alias("avg_hours"),
    )
