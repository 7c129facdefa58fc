"""Streaming jobs.

Every job reads its extract with ``readStream``, keeps what must survive between micro-batches
in Spark's checkpointed state store or in a ``ChangeLogTable``, and exposes its final result
as a batch read of the stored table. Arrival order and batch boundaries do not change a final
result: latest versions are chosen by stamp, and sequences are recomputed per touched record.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gtmflow.functions.cleaning import repair_date
from gtmflow.operators import changefeed, conformed, funnel, sessions, staging
from gtmflow.operators.attribution import channel_touches
from gtmflow.operators.changefeed import KEY, STAMP
from gtmflow.sources.raw import OPPORTUNITY_COLUMNS, UPDATE_COLUMNS
from gtmflow.streaming.sinks import BATCH, COMPACT_EVERY, ChangeLogTable, run_available, state_sink


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and tables (on shared storage)."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def _select(schema: StructType, columns: list[str]) -> StructType:
    by_name = {f.name: f for f in schema.fields}
    return StructType([by_name[c] for c in columns])


def _latest_payload() -> list:
    return [F.col(c) for c in OPPORTUNITY_COLUMNS if c != KEY] + [F.col(STAMP), F.col("is_deleted")]


def latest_versions_stream(updates: DataFrame) -> DataFrame:
    """Streaming aggregation: per id, the version with the greatest stamp seen so far.

    The state store holds one row per id; a version older than the stored one never wins, and
    a redelivered copy changes nothing."""
    agg = updates.groupBy(KEY).agg(F.max_by(F.struct(*_latest_payload()), F.col(STAMP)).alias("v"))
    return agg.select(KEY, "v.*")


def opportunity_state(spark: SparkSession, updates: DataFrame, paths: StreamPaths) -> ChangeLogTable:
    """Maintain the current version of every record; return the table it is kept in."""
    table = ChangeLogTable(spark, paths.table("opportunity_state"), [KEY], _select(updates.schema, UPDATE_COLUMNS))
    run_available(latest_versions_stream(updates), state_sink(table), paths.checkpoint("opportunity_state"))
    return table


def current_opportunities(table: ChangeLogTable) -> DataFrame:
    """Records whose latest version is not a deletion: 13 columns and the stamp."""
    return table.current().where(~F.col("is_deleted")).select(*OPPORTUNITY_COLUMNS, STAMP)


def _stage_change_log(spark: SparkSession, updates: DataFrame, paths: StreamPaths) -> tuple[ChangeLogTable, Callable[[DataFrame, int], None]]:
    """The table of stage-change events, and what brings it up to date with a batch of versions."""
    versions = ChangeLogTable(
        spark, paths.table("stage_versions"), [KEY, STAMP],
        StructType([updates.schema[KEY], updates.schema[STAMP], updates.schema["stage_name"]]),
        buckets=VERSION_BUCKETS,
    )
    event_schema = spark.createDataFrame([], "opportunity_id string, system_modstamp timestamp, from_stage string, to_stage string").schema
    events = ChangeLogTable(spark, paths.table("stage_events"), [KEY, STAMP], event_schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = changefeed.distinct_versions(batch).select(KEY, STAMP, "stage_name")
        versions.write_batch(fresh, batch_id)
        stored = versions.rows_for(fresh.select(KEY), before=batch_id + 1)
        events.write_batch(changefeed.stage_changes(stored.drop(BATCH)), batch_id)

    return events, sink


def stage_change_events(spark: SparkSession, updates: DataFrame, paths: StreamPaths) -> ChangeLogTable:
    """Stage-change events kept current as versions arrive in any order.

    Each batch appends its distinct versions to a version log, then recomputes the events of
    the records it touched from all their stored versions, so a late version lands in its
    place by stamp and corrects events emitted before. Events of a record are taken from the
    latest batch that touched it."""
    events, sink = _stage_change_log(spark, updates, paths)
    run_available(updates, sink, paths.checkpoint("stage_events"), output_mode="append")
    return events


def latest_events(events: ChangeLogTable) -> DataFrame:
    """For each record, the events written by the latest batch that touched it."""
    log = events.log()
    last = log.groupBy(KEY).agg(F.max(BATCH).alias("_last"))
    joined = log.join(last, KEY, "inner").where(F.col(BATCH) == F.col("_last"))
    return joined.select(KEY, STAMP, "from_stage", "to_stage")


def touch_sessions(spark: SparkSession, touches: DataFrame, paths: StreamPaths) -> ChangeLogTable:
    """Visits of every lead, kept current as touches arrive in any order.

    Each batch adds its touches to a log, then works out the visits of the leads it touched from
    all their touches, so a late touch extends a visit already reported or joins two. As a visit
    can vanish that way, a lead's visits are those of the latest batch that touched it."""
    log = ChangeLogTable(spark, paths.table("touches"), ["lead_id", "touched_at"], _select(touches.schema, ["lead_id", "touched_at", "channel"]), buckets=VERSION_BUCKETS)
    visits = ChangeLogTable(spark, paths.table("sessions"), ["lead_id", "session_start"], spark.createDataFrame(
        [], "lead_id string, session_start timestamp, session_end timestamp, touches bigint, entry_channel string").schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, batch_id)
        visits.write_batch(sessions.touch_sessions(log.rows_for(batch.select("lead_id"), before=batch_id + 1)), batch_id)

    run_available(touches, sink, paths.checkpoint("sessions"), output_mode="append")
    return visits


def current_sessions(visits: ChangeLogTable) -> DataFrame:
    """Each lead's visits as of the latest batch that touched it."""
    log = visits.log()
    last = log.groupBy("lead_id").agg(F.max(BATCH).alias(BATCH))
    return log.join(last, ["lead_id", BATCH]).select(visits.schema.fieldNames())


TOUCH_SPAN = dt.timedelta(days=30)  # how long before a change of stage a touch still counts
SLICES = 3  # parts of that span by which touches and changes are dealt out for pairing


@dataclass
class TouchesAndChanges:
    """What ``touches_before_changes`` keeps: the touches, each record's changes of stage, and
    the links and span by which they pair."""

    touches: ChangeLogTable
    changes: ChangeLogTable
    links: DataFrame
    span: dt.timedelta


def touches_before_changes(
    spark: SparkSession, touches: DataFrame, updates: DataFrame, links: DataFrame, paths: StreamPaths, span: dt.timedelta = TOUCH_SPAN
) -> TouchesAndChanges:
    """Touches and changes of stage at most ``span`` later, kept current as both arrive in any
    order. ``links`` names each lead's opportunities (lead_id, opportunity_id).

    One query reads both streams. A batch adds its touches and record versions to their logs, then
    works out anew the changes of the records with a new version. So late rows find partners
    however late they are, and changes that a late version undoes go. What is stored grows with
    what arrives; ``current_pairs`` pairs it. A deal with very many leads and versions has far more
    pairs than both together, and storing them would write them all again with its next version."""
    touch_log = ChangeLogTable(spark, paths.table("touches"), ["lead_id", "touched_at"], _select(touches.schema, ["lead_id", "touched_at", "channel"]))
    changes, add_versions = _stage_change_log(spark, updates, paths)

    def sink(batch: DataFrame, batch_id: int) -> None:
        touch_log.write_batch(batch.where(F.col("lead_id").isNotNull()), batch_id)
        add_versions(batch.where(F.col(KEY).isNotNull()), batch_id)

    both = touches.select("lead_id", "touched_at", "channel").unionByName(updates.select(KEY, STAMP, "stage_name"), allowMissingColumns=True)
    run_available(both, sink, paths.checkpoint("touch_changes"), output_mode="append")
    return TouchesAndChanges(touch_log, changes, links, span)


def current_pairs(kept: TouchesAndChanges) -> DataFrame:
    """Every touch with each change of stage that follows it within the span.

    Both sides are dealt out by opportunity and slice of time, a change to each slice from which a
    touch can reach it, so a deal with very many of both is paired in many tasks."""
    width = int(kept.span / dt.timedelta(microseconds=1)) // SLICES + 1

    def slice_of(at: str) -> Column:
        return F.expr(f"(unix_micros({at}) - pmod(unix_micros({at}), {width})) div {width}")

    links = kept.links.select("lead_id", KEY).dropna().distinct()
    touches = channel_touches(kept.touches.log()).join(links, "lead_id").withColumn("slice", slice_of("touched_at"))
    changes = latest_events(kept.changes).drop("from_stage")
    changes = changes.withColumn("slice", F.explode(F.sequence(slice_of(STAMP) - SLICES, slice_of(STAMP))))
    near = (F.col(STAMP) >= F.col("touched_at")) & (F.col(STAMP) - F.col("touched_at") <= F.lit(kept.span))
    return touches.join(changes, [KEY, "slice"]).where(near).select("lead_id", "touched_at", "channel_group", KEY, STAMP, "to_stage")


def leads_per_day(spark: SparkSession, leads: DataFrame, paths: StreamPaths) -> DataFrame:
    """Rows and distinct lead ids per repaired submission day over the lead stream.

    The stream keeps a row count per (day, lead id) in the state store; no watermark, so no
    row is dropped as late. Days are summed from that exact per-pair state at read time."""
    keyed = leads.select(repair_date("form_submission_date").alias("day"), "lead_id")
    counts = keyed.groupBy("day", "lead_id").agg(F.count(F.lit(1)).alias("rows"))
    table = ChangeLogTable(spark, paths.table("lead_day_counts"), ["day", "lead_id"],
                           spark.createDataFrame([], "day date, lead_id string, rows bigint").schema)
    run_available(counts, state_sink(table), paths.checkpoint("lead_day_counts"))
    per_pair = table.current()
    return per_pair.groupBy("day").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("leads")
    )


def deleted_records(spark: SparkSession, updates: DataFrame, paths: StreamPaths) -> DataFrame:
    """Per record with a deleted version: distinct deleted versions, the last deletion stamp
    and whether its latest version is a deletion.

    Redelivered copies are dropped by a streaming dedupe on (id, stamp) before counting."""
    distinct = updates.dropDuplicates([KEY, STAMP])
    deleted_stamp = F.when(F.col("is_deleted"), F.col(STAMP))
    agg = distinct.groupBy(KEY).agg(
        F.sum(F.col("is_deleted").cast("bigint")).alias("deletions"),
        F.max(deleted_stamp).alias("last_deleted_at"),
        F.max_by(F.col("is_deleted"), F.col(STAMP)).alias("still_deleted"),
    )
    table = ChangeLogTable(spark, paths.table("deletes"), [KEY], spark.createDataFrame(
        [], "opportunity_id string, deletions bigint, last_deleted_at timestamp, still_deleted boolean").schema)
    run_available(agg, state_sink(table), paths.checkpoint("deletes"))
    return table.current().where(F.col("deletions") > 0)


VERSION_BUCKETS = 64  # hash buckets of the version log, pruned to those a batch touches
SNAPSHOT_BATCH = -1  # the delta partition holding the snapshot's own funnel
FUNNEL_SCHEMA = "dt date, channel_group string, opp_created bigint, demos_set bigint, demos_held bigint, closed_won bigint, closed_lost bigint"


def _contributions(raw_rows: DataFrame) -> DataFrame:
    """Funnel rows (day, channel group, flag counts) of raw opportunity rows, deduped as in
    first staging (whole rows, after date repair)."""
    fact = conformed.fact_opportunity(staging.stg2_opportunities(staging.stg_opportunities(raw_rows)))
    flagged = conformed.with_channel_group(funnel.with_funnel_flags(fact))
    return flagged.select(
        F.col("opp_start_date").alias("dt"), "channel_group",
        F.lit(1).cast("bigint").alias("opp_created"),
        *[F.col(f).cast("bigint").alias(m) for f, m in zip(funnel.FLAGS, funnel.MEASURES[1:])],
    )


def _summed(rows: DataFrame, sign: int = 1) -> DataFrame:
    return rows.groupBy("dt", "channel_group").agg(*[(F.lit(sign) * F.sum(m)).cast("bigint").alias(m) for m in funnel.MEASURES])


def funnel_daily_live(spark: SparkSession, snapshot: DataFrame, updates: DataFrame, paths: StreamPaths) -> DataFrame:
    """The daily funnel over the snapshot merged with the change feed, kept current per batch.

    The snapshot's funnel is stored once as the base (the first run writes it; later runs find
    it). Each micro-batch carries the new latest
    version of the records it changed; their previous state (the stored latest version, else
    their snapshot rows) is subtracted and the new version added, as one delta partition per
    batch, replaced on replay. The stored daily funnel is then rewritten from the base and the
    deltas, so it is current after every batch."""
    state = ChangeLogTable(spark, paths.table("funnel_state"), [KEY], _select(updates.schema, UPDATE_COLUMNS))
    deltas = ChangeLogTable(spark, paths.table("funnel_deltas"), ["dt", "channel_group"],
                            spark.createDataFrame([], FUNNEL_SCHEMA).schema)
    snap = snapshot.select(*OPPORTUNITY_COLUMNS)
    table_path = paths.table("funnel_daily")

    def current_funnel() -> DataFrame:
        out = _summed(deltas.log().drop(BATCH))
        return out.where(" OR ".join(f"{m} <> 0" for m in funnel.MEASURES))

    if deltas.log().where(F.col(BATCH) == SNAPSHOT_BATCH).limit(1).count() == 0:
        deltas.write_batch(_summed(_contributions(snap)), SNAPSHOT_BATCH)

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(KEY).distinct()
        prev_feed = state.current(before=batch_id, only=changed)
        prev_live = prev_feed.where(~F.col("is_deleted")).select(*OPPORTUNITY_COLUMNS)
        prev_snap = snap.join(changed, KEY, "left_semi").join(prev_feed.select(KEY), KEY, "left_anti")
        new_live = batch.where(~F.col("is_deleted")).select(*OPPORTUNITY_COLUMNS)
        delta = _summed(_contributions(new_live)).unionByName(_summed(_contributions(prev_live.unionByName(prev_snap)), -1))
        deltas.write_batch(_summed(delta), batch_id)
        state.write_batch(batch, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            state.compact(batch_id)
        current_funnel().write.mode("overwrite").parquet(table_path)

    run_available(latest_versions_stream(updates), sink, paths.checkpoint("funnel_daily"))
    return current_funnel()
