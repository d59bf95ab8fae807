"""Shared pieces of the streaming jobs.

* :func:`drain` runs a query with the ``availableNow`` trigger: everything
  present at start is processed, possibly in several micro-batches, then the
  query stops. Progress and state live in the checkpoint folder, so calling
  it again later resumes exactly where the previous run stopped.
* :class:`VersionedTable` is a ``foreachBatch`` sink that writes one full
  version of a table per micro-batch. A replayed batch rewrites the same
  version from the same base, so reruns after a failure never double count.
* :class:`Heartbeat` is an end-of-input marker for bounded replays of
  event-time jobs: one marker row, far enough after the last event, moves
  the watermark past every open window so they close and are emitted. The
  marker is flagged and never reaches any output. Jobs carry the flag as an
  aggregate (``max``), not a grouping key: a filter on a grouping key would
  be pushed below the aggregation and drop the marker before it moves the
  watermark.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from batchworks.sources.tables import TABLE_SCHEMAS
from batchworks.sources.workspace import path_exists

HEARTBEAT = "__heartbeat"


def drain(writer: DataStreamWriter, checkpoint: str, timeout_seconds: float | None = None) -> None:
    """Start ``writer`` with the ``availableNow`` trigger and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()


def table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of table ``name`` under folder ``path`` as a stream, in
    file order, with the table's declared schema. A table stored as a single
    local file is streamed from its folder with a file-name filter."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        folder, file_name = os.path.split(local)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


class VersionedTable:
    """A table kept as numbered full versions ``v=<n>`` under ``path``, with
    ``_log`` listing committed versions. Version n is written by micro-batch
    n; readers see the highest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame | None:
        log = f"{self.path}/_log"
        return self.spark.read.parquet(log) if path_exists(self.spark, log) else None

    def latest_version(self, below: int | None = None) -> int | None:
        log = self._log()
        if log is None:
            return None
        if below is not None:
            log = log.where(F.col("version") < below)
        return log.agg(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={v}")

    def base_for(self, batch_id: int) -> DataFrame | None:
        """The version a micro-batch builds on: the latest one committed by
        an earlier batch (a replayed batch ignores its own earlier write)."""
        v = self.latest_version(below=batch_id)
        return None if v is None else self.read(v)

    def commit(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/v={batch_id}")
        self.spark.createDataFrame([(batch_id,)], "version long").write.mode("append").parquet(
            f"{self.path}/_log"
        )


def upsert(base: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``base`` with rows whose key (NULL equal to NULL) appears in
    ``updates`` replaced by those rows."""
    if base is None:
        return updates
    cond = None
    for k in keys:
        c = base[k].eqNullSafe(updates[k])
        cond = c if cond is None else cond & c
    kept = base.join(updates, cond, "left_anti")
    return kept.unionByName(updates)


class Heartbeat:
    """Control folder whose rows are unioned into an event stream."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, time_col: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = f"{schema}, {HEARTBEAT} boolean"
        self.time_col = time_col

    def prepare(self) -> None:
        """Create the (empty) control folder before the stream starts. A run
        whose windows were closed for good cannot take more rows."""
        if path_exists(self.spark, self.folder) and self.spark.read.schema(self.schema).parquet(self.folder).where(HEARTBEAT).limit(1).count():
            raise RuntimeError("this run was closed at the end of its input; start a new one")
        self.spark.createDataFrame([], self.schema).write.mode("append").parquet(self.folder)

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(self.folder)

    def send(self, at: Column) -> None:
        """Write one marker row whose time column is ``at``."""
        schema = StructType.fromDDL(self.schema)
        values = []
        for f in schema.fields:
            if f.name == self.time_col:
                values.append(at.cast(f.dataType).alias(f.name))
            elif f.name == HEARTBEAT:
                values.append(F.lit(True).alias(f.name))
            else:
                values.append(F.lit(None).cast(f.dataType).alias(f.name))
        self.spark.range(1).select(*values).write.mode("append").parquet(self.folder)


def with_heartbeats(events: DataFrame, heartbeat: Heartbeat) -> DataFrame:
    """``events`` plus the control stream, with a ``__heartbeat`` flag."""
    return events.withColumn(HEARTBEAT, F.lit(False)).unionByName(heartbeat.stream())
