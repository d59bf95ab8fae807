"""Latest record per key as an aggregation.

``max(struct(order..., payload...))`` per key picks the greatest row under
the struct's field order (NULL fields lose), with partial aggregation before
the shuffle, so a key holding a third of all rows sends one row per map task
instead of all its rows to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[Column | str],
    payload: Sequence[str],
    smallest: bool = False,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (or smallest with
    ``smallest``), comparing left to right, NULL below any value; remaining
    ties go to the greatest ``payload``. Returns ``key_cols + payload``."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"__o{i}" for i in range(len(order_cols))]
    packed = F.struct(
        *[c.alias(n) for c, n in zip(order_cols, names)],
        *[F.col(f"`{p}`").alias(f"__p_{p}") for p in payload],
    )
    agg = F.min(packed) if smallest else F.max(packed)
    best = df.groupBy(*key_cols).agg(agg.alias("__best"))
    return best.select(*key_cols, *[F.col(f"__best.__p_{p}").alias(p) for p in payload])
