"""Model storage: Parquet tables replaced in full, with a manifest per model.

Models live under a root folder on shared storage. By default the root is a subfolder of the
session's ``spark.checkpoint.dir`` (the cluster's shared folder); pass another root to keep
models elsewhere. A write replaces the model in full with ``mode("overwrite")``. Around every
write the store records a manifest row, first ``writing`` and then ``done`` with the row count,
so a model whose write was interrupted is never taken as complete.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# Version of the folder layout under the shared root; a new layout gets a new folder.
LAYOUT = "v4"

MANIFEST_SCHEMA = "model string, state string, run_id string, rows bigint, upstream string, extra string"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def dataset_key(location: str) -> str:
    """A stable folder name for the models built from one input location."""
    absolute = os.path.abspath(location) if "://" not in location else location
    digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:12]
    tail = os.path.basename(absolute.rstrip("/")) or "input"
    return f"{tail}-{digest}"


def input_folder(spark: SparkSession, location: str, namespace: str) -> str:
    """Folder on shared storage for what one job keeps about the input at ``location``."""
    return f"{shared_root(spark)}/gtmflow/{LAYOUT}/{dataset_key(location)}/{namespace}"


def write_model(df: DataFrame, target: str, partition_by: list[str] | None = None, gather: bool = True) -> None:
    """Replace the Parquet table at ``target`` in full. ``gather``: rows of a partition meet first,
    else every task would write a file for each; not needed if they are read from such partitions."""
    if partition_by:
        (df.hint("rebalance", *partition_by) if gather else df).write.mode("overwrite").partitionBy(*partition_by).parquet(target)
    else:
        df.write.mode("overwrite").parquet(target)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a lazy query; it is evaluated again on each read."""
    df.createOrReplaceTempView(name)
    return df


@dataclass
class Manifest:
    model: str
    state: str
    run_id: str
    rows: int | None
    upstream: dict[str, str]
    extra: dict = field(default_factory=dict)


def _manifest_of(r) -> Manifest:
    return Manifest(r.model, r.state, r.run_id, r.rows, json.loads(r.upstream or "{}"), json.loads(r.extra or "{}"))


class ModelStore:
    """Parquet models under one root folder, each with a manifest.

    The manifest of a model is a one-row table in ``<model>/_manifest`` (an underscore folder,
    which Parquet readers skip). Overwriting a model deletes the folder's contents before the
    new files are written, manifest included, and the manifest is written again only after the
    data is committed; a model without a manifest is therefore incomplete, and an interrupted
    rewrite can never pass for a finished one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, location: str, namespace: str = "models") -> ModelStore:
        """Store for models built from the raw tables at ``location``, under the shared root."""
        return cls(spark, input_folder(spark, location, namespace))

    def path(self, model: str) -> str:
        return f"{self.root}/{model}"

    def _manifest_path(self, model: str) -> str:
        return f"{self.path(model)}/_manifest"

    def manifests(self) -> dict[str, Manifest]:
        """Every model's manifest, read in one scan."""
        try:
            rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/*/_manifest").collect()
        except AnalysisException:
            return {}
        out = {}
        for r in rows:
            out[r.model] = _manifest_of(r)
        return out

    def manifest(self, model: str) -> Manifest | None:
        try:
            rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self._manifest_path(model)).collect()
        except AnalysisException:
            return None
        if len(rows) != 1:
            return None
        return _manifest_of(rows[0])

    def _set_manifest(self, m: Manifest) -> None:
        row = [(m.model, m.state, m.run_id, m.rows, json.dumps(m.upstream, sort_keys=True), json.dumps(m.extra, sort_keys=True))]
        frame = self.spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1)
        frame.write.mode("overwrite").parquet(self._manifest_path(m.model))

    def is_complete(self, model: str) -> bool:
        m = self.manifest(model)
        return m is not None and m.state == "done"

    def write(
        self,
        model: str,
        df: DataFrame,
        run_id: str | None = None,
        upstream: dict[str, str] | None = None,
        partition_by: list[str] | None = None,
        gather: bool = True,
    ) -> int:
        """Replace ``model`` with ``df``; return the number of rows stored."""
        write_model(df, self.path(model), partition_by, gather)
        return self.commit(model, run_id, upstream)

    def mark_writing(self, model: str) -> None:
        """Mark a model that is about to be changed in place as incomplete until ``commit``."""
        m = self.manifest(model) or Manifest(model, "writing", uuid.uuid4().hex, None, {})
        self._set_manifest(Manifest(model, "writing", m.run_id, m.rows, m.upstream, m.extra))

    def commit(self, model: str, run_id: str | None = None, upstream: dict[str, str] | None = None,
               extra: dict | None = None) -> int:
        """Record ``model`` as completely written (with its row count); return the count."""
        rows = self.spark.read.parquet(self.path(model)).count()
        self._set_manifest(Manifest(model, "done", run_id or uuid.uuid4().hex, rows, upstream or {}, extra or {}))
        return rows

    def read(self, model: str, verified: bool = False) -> DataFrame:
        """The stored rows of a completely written model (``verified`` skips the check when
        the caller has just read the manifest)."""
        if not verified and not self.is_complete(model):
            raise RuntimeError(f"model {model} is not completely written under {self.root}")
        return self.spark.read.parquet(self.path(model))
