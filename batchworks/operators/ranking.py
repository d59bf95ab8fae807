"""Top-k operators: global top-k and top-k within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based position.

    ``order`` must be total for the result to be unique. Spark plans the
    sort-plus-limit as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so the full table is never sorted.
    """
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so one partition is fine.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    dense: bool = False,
) -> DataFrame:
    """Rows ranked 1..k within each group under ``order``.

    With ``dense`` equal values share a rank and the next rank is one more,
    so a group may return more than ``k`` rows. Spark filters each input
    partition to its local top-k before the shuffle (``WindowGroupLimit``),
    which keeps a hot group from flooding one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    rank_fn = F.dense_rank() if dense else F.row_number()
    return df.withColumn(rank_col, rank_fn.over(w)).where(F.col(rank_col) <= k)
