"""Bounded-memory frequency sketch (Misra-Gries summaries, merged).

Each Spark task folds its tokens into at most ``capacity`` counters; the
per-task summaries are then merged with one more shuffle of at most
``capacity`` rows per task. A summary underestimates every count by at most
``N / (capacity + 1)`` where N is the number of tokens summarized, and the
bound survives merging (Agarwal et al., "Mergeable Summaries", 2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchworks.operators.graph import ensure_checkpoint_dir


def _truncate(counts: pd.Series, capacity: int) -> pd.Series:
    """Keep at most ``capacity`` counters: subtract the (capacity+1)-th
    largest count from all and drop those that fall to zero or below."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summarize(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            tokens = batch["token"]
            seen += len(tokens)
            local = tokens.value_counts()
            summary = summary.add(local, fill_value=0).astype("int64")
            summary = _truncate(summary, capacity)
        out = pd.DataFrame(
            {"token": summary.index.astype(str), "count": summary.values.astype("int64")}
        )
        # One extra row carries the number of tokens this task summarized.
        total = pd.DataFrame({"token": [None], "count": [seen]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def misra_gries(tokens: DataFrame, token_col: str, capacity: int) -> DataFrame:
    """Merged Misra-Gries summary of ``token_col``.

    Returns ``token, count_estimate, total`` where ``total`` is the exact
    number of tokens and each estimate is at most ``total / (capacity + 1)``
    below the true count. Every token whose true count exceeds that bound is
    present.
    """
    per_task = tokens.select(F.col(token_col).alias("token")).mapInPandas(
        _summarize(capacity), "token string, count long"
    )
    # The merged summaries (at most ``capacity`` rows per task) are written
    # once, so the text is read in a single pass although three results
    # are taken from them.
    ensure_checkpoint_dir(tokens)
    merged = per_task.groupBy("token").agg(F.sum("count").alias("count")).checkpoint(eager=True)
    counters = merged.where(F.col("token").isNotNull())
    total = merged.where(F.col("token").isNull()).agg(F.sum("count")).scalar()
    # The merge of summaries is truncated once more to ``capacity`` counters:
    # subtract the (capacity+1)-th largest merged count.
    cut = (
        counters.orderBy(F.desc("count"))
        .limit(capacity + 1)
        .agg(F.when(F.count("*") > capacity, F.min("count")).otherwise(F.lit(0)))
        .scalar()
    )
    return counters.select(
        "token",
        (F.col("count") - cut).alias("count_estimate"),
        total.alias("total"),
    ).where(F.col("count_estimate") > 0)
