"""Stream sources and an exactly-once keyed sink.

``ChangeLogTable`` is a Parquet table maintained by a streaming query through
``foreachBatch``. Each micro-batch writes the new absolute values of the keys it changed into
its own ``batch_id`` partition, replacing that partition when Spark replays the batch after a
failure; the current value of a key is the one from the latest batch that wrote it. Replays
therefore never double count, and a restarted query resumes from its checkpoint.

``compact`` writes the current value of every key as a base partition (``kind=base``); reads
then start at the latest base, so partition pruning skips every older batch and the cost of a
read no longer grows with the number of batches. Older partitions stay on storage untouched
(retention is left to the storage's lifecycle rules).
"""

from __future__ import annotations

from collections.abc import Callable

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"
KIND = "kind"
BUCKET = "bucket"


def read_stream(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of one raw extract: a folder ``<location>/<name>.parquet`` or
    ``<location>/<name>`` of arriving files, or a single ``<location>/<name>.parquet`` file."""
    base = location.rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    candidate = f"{base}/{name}.parquet"
    try:
        files = spark.read.parquet(candidate).inputFiles()
    except AnalysisException:
        return reader.parquet(f"{base}/{name}")
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(candidate)


def stream_folder(spark: SparkSession, root: str, files: DataFrame) -> str:
    """Folder under ``root`` for the checkpoint and tables of a stream over ``files`` (path,
    length, modificationTime).

    A file source never reads a known name again, so once a file it may have read was replaced or
    removed, the stream starts over in a new folder. While files are only added, it resumes."""
    consumed = f"{root}/consumed"
    try:
        seen = spark.read.schema("path string, length bigint, modificationTime timestamp, run int").parquet(consumed)
    except AnalysisException:
        seen = spark.createDataFrame([], "path string, length bigint, modificationTime timestamp, run int")
    run = seen.agg(F.max("run")).first()[0] or 0
    known = seen.where(F.col("run") == run).drop("run")
    if not known.exceptAll(files).isEmpty():
        run, known = run + 1, known.limit(0)
    added = files.join(known, files.columns, "left_anti")
    if not added.isEmpty():
        added.withColumn("run", F.lit(run)).write.mode("append").parquet(consumed)
    return f"{root}/run-{run}"


class ChangeLogTable:
    """A keyed table written per micro-batch; see the module docstring."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: StructType, buckets: int | None = None):
        """``buckets`` additionally partitions the rows by a hash of the first key, so reads for
        a set of keys (``rows_for``) touch only the buckets those keys live in."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.keys[0])), F.lit(self.buckets)).cast("int")

    def _write(self, df: DataFrame, batch_id: int, kind: str) -> None:
        rows = df.select(*self.schema.fieldNames()).withColumns(
            {KIND: F.lit(kind), BATCH: F.lit(batch_id).cast("bigint")}
        )
        parts = [KIND, BATCH]
        if self.buckets:
            # Rows of a bucket meet first, else every task would write a file for each bucket.
            rows = rows.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET)
            parts = [KIND, BUCKET, BATCH]
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(self.path)
        )

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Store the batch's rows as partition ``batch_id``, replacing it on replay."""
        self._write(df, batch_id, "batch")

    def _all(self) -> DataFrame:
        extra = [StructField(KIND, StringType()), StructField(BATCH, LongType())]
        if self.buckets:
            extra.append(StructField(BUCKET, IntegerType()))
        full = StructType(self.schema.fields + extra)
        try:
            return self.spark.read.schema(full).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], full)

    def _base_id(self, before: int | None) -> int | None:
        """The latest base batch, read from the file listing (no rows are scanned)."""
        files = [f for f in self._all().inputFiles() if f"/{KIND}=base/" in f]
        ids = [int(m.group(1)) for f in files if (m := re.search(rf"/{BATCH}=(-?\d+)/", f))]
        ids = [i for i in ids if before is None or i < before]
        return max(ids) if ids else None

    def log(self, before: int | None = None) -> DataFrame:
        """Stored rows with their batch id from the latest base on (optionally only from
        batches before ``before``)."""
        rows = self._all()
        if before is not None:
            rows = rows.where(F.col(BATCH) < before)
        base = self._base_id(before)
        if base is not None:
            rows = rows.where(F.col(BATCH) >= base)
        return rows.drop(KIND, BUCKET)

    def rows_for(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Stored rows of the given keys (as ``log``). With buckets, only the buckets of those
        keys are read: their numbers (at most ``buckets`` of them) are listed first and become
        a partition filter."""
        rows = self.log(before) if not self.buckets else None
        if self.buckets:
            wanted = [r[0] for r in keys.select(self._bucket()).distinct().collect()]
            full = self._all().where(F.col(BUCKET).isin(wanted))
            if before is not None:
                full = full.where(F.col(BATCH) < before)
            base = self._base_id(before)
            if base is not None:
                full = full.where(F.col(BATCH) >= base)
            rows = full.drop(KIND, BUCKET)
        return rows.join(keys.select(*self.keys[:1]).distinct(), self.keys[:1], "left_semi")

    def current(self, before: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The latest stored value of every key (or of the keys in ``only``, narrowed by a
        semi join before the aggregation)."""
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        rows = self.log(before) if only is None else self.rows_for(only, before)
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH)).alias("v")
        )
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])

    def compact(self, batch_id: int) -> None:
        """Write every key's current value as a base at ``batch_id`` (the last batch written);
        later reads start there. Only for tables whose rows are each key's absolute latest
        value: not for event or delta logs. The base is computed from the log, so it is
        checkpointed first to keep the write from reading what it replaces; a replay of the
        batch recomputes the same base."""
        current = self.current(before=batch_id + 1).checkpoint()
        self._write(current, batch_id, "base")


COMPACT_EVERY = 100  # batches between two bases of a state table


def state_sink(table: ChangeLogTable, every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing a state table and compacting it every ``every``
    batches."""

    def sink(df: DataFrame, batch_id: int) -> None:
        table.write_batch(df, batch_id)
        if batch_id % every == every - 1:
            table.compact(batch_id)

    return sink


def run_available(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
) -> None:
    """Process everything available now, then stop; the checkpoint lets a later run resume."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
