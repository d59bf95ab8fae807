"""Running totals per key that stay parallel when one key is hot.

A cumulative sum over ``Window.partitionBy(key).orderBy(...)`` sorts all of a
key's rows in one task. Here rows are first cut into chunks by a column that
never decreases along the order (for example a date), each chunk is summed in
its own window partition, and a small per-chunk table adds the totals of all
earlier chunks of the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(
    df: DataFrame,
    key_col: str,
    order: Sequence[Column],
    value: Column,
    chunk: Column | Sequence[Column],
    chunk_nulls_first: bool = True,
    out_col: str = "running_sum",
) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` (NULL counted as 0) over the row
    and all rows of the same key before it under ``order``.

    ``chunk`` is one integer expression, or several compared left to right,
    that never decreases under ``order`` (NULL parts sort first when
    ``chunk_nulls_first``). Rows equal in every ``order`` column get
    successive running values in an unspecified order among themselves.
    """
    parts = [chunk] if isinstance(chunk, Column) else list(chunk)
    v = F.coalesce(value, F.lit(0))
    flags = [f"__cn{i}" for i in range(len(parts))]
    values = [f"__c{i}" for i in range(len(parts))]
    base = df.select(
        "*",
        F.coalesce(F.col(key_col).cast("string"), F.lit("")).alias("__k"),
        F.col(key_col).isNull().alias("__kn"),
        *[p.isNull().alias(f) for p, f in zip(parts, flags)],
        *[F.coalesce(p.cast("bigint"), F.lit(0)).alias(c) for p, c in zip(parts, values)],
        v.alias("__v"),
    )
    keys = ["__k", "__kn", *[x for pair in zip(flags, values) for x in pair]]
    # Within each part, NULL comes first: order by (not null-flag, value).
    chunk_order = []
    for f, c in zip(flags, values):
        chunk_order += [F.col(f).desc() if chunk_nulls_first else F.col(f).asc(), F.col(c)]
    totals = base.groupBy(*keys).agg(F.sum("__v").alias("__total"))
    w_chunks = (
        Window.partitionBy("__k", "__kn")
        .orderBy(*chunk_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(*keys, F.coalesce(F.sum("__total").over(w_chunks), F.lit(0)).alias("__off"))
    w_rows = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        base.join(offsets, keys, "inner")
        .withColumn(out_col, (F.col("__off") + F.sum("__v").over(w_rows)).cast("bigint"))
        .drop(*keys, "__v", "__off")
    )
