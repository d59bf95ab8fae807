"""A stored table that is updated by key, rewriting only what a batch touches.

Rows lie in buckets by the hash of their key. A batch reads and rewrites the
buckets that its keys fall into, as version ``v=<batch>`` of these buckets, and
leaves all others alone. A small log says which buckets each version holds; a
bucket counts in its latest logged version. A batch that is run again after a
stop builds on what lay there before it, so it changes nothing.

Within a bucket's files, rows are sorted by key, and Parquet's own statistics
let a search skip most of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchworks.sources.workspace import path_exists

BUCKET = "__bucket"


class KeyedTable:
    """A table of ``schema`` under ``path``, with its rows found by ``keys``
    (null is a value like any other). ``buckets`` is fixed when the table is
    created; choose it so that a bucket is a few files at most."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], buckets: int = 16):
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path.rstrip("/"), schema, list(keys), buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def versions(self, below: int | None = None) -> dict[int, int]:
        """The latest version of each bucket that has rows."""
        log = f"{self.path}/_log"
        if not path_exists(self.spark, log):
            return {}
        entries = self.spark.read.schema("bucket int, filled boolean, v long").parquet(log)
        if below is not None:
            entries = entries.where(F.col("v") < below)
        latest = entries.groupBy("bucket").agg(F.max(F.struct("v", "filled")).alias("last")).collect()
        return {r["bucket"]: r["last"]["v"] for r in latest if r["last"]["filled"]}

    def read(self, below: int | None = None, buckets: Sequence[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets, as of the last batch or of the
        last one ``below`` a batch number."""
        found = self.versions(below)
        paths = [f"{self.path}/v={v}/{BUCKET}={b}" for b, v in sorted(found.items()) if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def touched(self, changes: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``changes``."""
        return sorted(r[0] for r in changes.select(self.bucket().alias("b")).distinct().collect())

    def stored(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """The rows that lay in the buckets of ``changes`` before this batch."""
        return self.read(batch_id, self.touched(changes))

    def merge(self, changes: DataFrame, batch_id: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Rewrite the touched buckets with ``combine(stored rows, changes)``,
        which must keep every row in the bucket of its key."""
        buckets = self.touched(changes)
        if not buckets:
            return
        rows = combine(self.read(batch_id, buckets), changes).select(*self.spark.createDataFrame([], self.schema).columns)
        version = f"{self.path}/v={batch_id}"
        placed = rows.withColumn(BUCKET, self.bucket()).repartition(len(buckets), BUCKET).sortWithinPartitions(BUCKET, *self.keys)
        placed.write.mode("overwrite").partitionBy(BUCKET).parquet(version)
        filled = [path_exists(self.spark, f"{version}/{BUCKET}={b}") for b in buckets]
        log = self.spark.createDataFrame(list(zip(buckets, filled, strict=True)), "bucket int, filled boolean")
        log.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/_log/v={batch_id}")

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Put ``rows`` in the place of all stored rows with their keys."""

        def swapped(stored: DataFrame, new: DataFrame) -> DataFrame:
            keys = new.select(*[F.col(k).alias(f"__new_{k}") for k in self.keys]).distinct()
            same = [F.col(k).eqNullSafe(F.col(f"__new_{k}")) for k in self.keys]
            return stored.join(keys, same, "left_anti").unionByName(new)

        self.merge(rows, batch_id, swapped)
