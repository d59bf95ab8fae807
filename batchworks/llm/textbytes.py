"""Texts of an Arrow batch as one flat byte array, and tables kept between steps.

The operators that read every byte of every text work on numpy views of the
Arrow buffers, so no Python string is made per row.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Parquet keeps a row group in memory until it is full. With its own 128 MB,
#: eight tasks that write texts at once fill a heap of 1 GB.
ROW_GROUP_BYTES = 4 << 20


def flat_utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column end to end, and each
    row's start with the total length last. Null counts as empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def row_groups(starts: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``limit`` bytes each; a longer row is a
    range of its own."""
    first, rows = 0, len(starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, "right")) - 1)
        yield first, last
        first = last


def use_checkpoints(spark: SparkSession) -> None:
    """Point ``checkpoint()`` at the session's ``spark.checkpoint.dir``. Only a
    single-machine session may do without that setting."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local[") and context.master != "local":
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)


def kept(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder."""
    use_checkpoints(df.sparkSession)
    return df.checkpoint()


def write_texts(df: DataFrame, path: str) -> None:
    """``df`` as Parquet files in row groups of :data:`ROW_GROUP_BYTES`."""
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)


def written(df: DataFrame, only_use: bool = False) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder. Unlike a
    checkpoint, the new plan knows nothing of the old one's filters, which
    otherwise pile up over many steps. With ``only_use``, which says that ``df``
    is not run again, Spark removes its shuffle files as soon as it is written,
    and not when the driver's memory happens to be collected."""
    spark = df.sparkSession
    use_checkpoints(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    if only_use:
        before = spark.conf.get(SHUFFLE_CLEANUP)
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            write_texts(df, path)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    else:
        write_texts(df, path)
    return spark.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """``df`` stored in the shared checkpoint folder in buckets by ``key``, so
    that a join on it moves only the other side. Map tasks write the buckets
    directly; nothing is shuffled."""
    spark = df.sparkSession
    use_checkpoints(spark)
    name = f"bucketed_{uuid.uuid4().hex}"
    path = f"{spark.sparkContext.getCheckpointDir()}/{name}"
    df.write.bucketBy(buckets, key).option("path", path).format("parquet").saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the catalog's entry; the files stay
    return table


def hashed_sample(df: DataFrame, group: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each value of ``group`` (all, if it has fewer),
    chosen by the hash of ``doc_id`` while the table is read. ``group`` must
    have few values."""
    counts = df.groupBy(group).count().collect()
    point = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = F.lit(False)
    for value, count in counts:
        chosen = chosen | ((F.col(group) == F.lit(value)) & (point < int((1 << 30) * min(1.0, rows / count))))
    return df.where(chosen)
