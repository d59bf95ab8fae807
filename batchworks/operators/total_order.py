"""Sessions of events that are numbered in a total order, also among events of
one time and among those without a time.

Rows that are equal in every column are interchangeable, so they are one entry
with a count. Entries are dealt to partitions by ranges of the whole order, with
splitters that Spark samples, so a user with very many events is spread over
many ranges. Each range is numbered by itself, and counts of the ranges before
it give its first number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchworks.operators.sessions import _CH, _UK, _UN, _keyed, _numbered_points
from batchworks.sources.workspace import checkpoint_root

#: Copies of one row that are written out together.
BLOCK = 4096


def sessionize_in_order(events: DataFrame, user_col: str, ts: Column, gap_seconds: int = 1800) -> DataFrame:
    """``events`` with ``event_ts``, ``is_new_session``, ``session_number`` and
    ``session_id`` under the rule of ``sessions.sessionize``.

    A user's rows are ordered by time and then by their columns from left to
    right, NULL first. The first row of a session opens it, and rows without a
    time take a user's first numbers in that order. The result is the same for
    every order of the input. Ranges are stored once in the checkpoint folder,
    because their splitters may differ when they are sampled again.
    """
    if gap_seconds < 0:
        raise ValueError("the inactivity gap must not be negative")
    checkpoint_root(events.sparkSession)
    columns = [f"`{c}`" for c in events.columns]
    entries = _keyed(events, user_col, ts).groupBy(_UK, _UN, "event_ts", *columns).agg(F.count("*").alias("__n"))
    order = [F.desc(_UN), F.asc(_UK), F.asc_nulls_first("event_ts"), *[F.asc_nulls_first(c) for c in columns]]
    ranged = entries.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = ranged.select(
        "*",
        F.spark_partition_id().cast("long").alias(_CH),
        F.monotonically_increasing_id().alias("__split"),
        F.lit(0).alias("__t"),
        F.col("event_ts").isNull().alias("__untimed"),
    ).checkpoint()
    numbered = _numbered_points(placed, gap_seconds)
    few = numbered.where(F.col("__n") <= BLOCK).withColumn("__copy", F.explode(F.sequence(F.lit(0), F.col("__n") - 1)))
    blocks = numbered.where(F.col("__n") > BLOCK).withColumn("__block", F.explode(F.sequence(F.lit(0), F.floor((F.col("__n") - 1) / BLOCK))))
    first = F.col("__block") * BLOCK
    copies = F.explode(F.sequence(first, F.least(F.col("__n"), first + BLOCK) - 1))
    many = blocks.repartition("__split", "__block").withColumn("__copy", copies).drop("__block")
    number = F.when(F.col("__untimed"), F.col("session_number") - F.col("__n") + 1 + F.col("__copy")).otherwise(F.col("session_number"))
    opens = F.col("__untimed") | ((F.col("__point_opens") == 1) & (F.col("__copy") == 0))
    return few.unionByName(many).select(
        *columns,
        "event_ts",
        F.when(opens, 1).otherwise(0).alias("is_new_session"),
        number.cast("bigint").alias("session_number"),
        F.concat_ws("-", F.col(user_col), number.cast("bigint").cast("string")).alias("session_id"),
    )
