"""Implicit-feedback recommendations with Spark ML's ALS.

String keys are mapped to the integer ids ALS needs with ``zipWithIndex``
(a distributed numbering: one pass to count partition sizes, no shuffle),
and mapped back with joins. The mapping is written to the checkpoint folder
once, so a recomputed task can never renumber keys.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def index_keys(keys: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Distinct ``key_col`` values numbered 0..n-1 in ``id_col`` (int).

    Rows are sorted within their hash partitions so a recomputed partition
    numbers its keys the same way, and the mapping is checkpointed so every
    later use (ratings, and mapping results back) reads the same ids."""
    distinct = keys.select(key_col).distinct().sortWithinPartitions(key_col)
    schema = StructType([StructField(key_col, StringType()), StructField(id_col, LongType())])
    numbered = distinct.rdd.zipWithIndex().map(lambda kv: (kv[0][0], kv[1]))
    mapping = keys.sparkSession.createDataFrame(numbered, schema).withColumn(id_col, F.col(id_col).cast("int"))
    return mapping.checkpoint(eager=True)


def recommend_top_k(
    interactions: DataFrame,
    user_col: str,
    item_col: str,
    strength_col: str,
    k: int = 10,
    rank: int = 16,
    max_iter: int = 10,
    reg: float = 0.05,
    alpha: float = 10.0,
    seed: int = 17,
) -> DataFrame:
    """Top ``k`` items per user from implicit strengths: ``user, rank, item,
    score`` with rank 1..k by descending predicted preference."""
    from batchworks.operators.graph import ensure_checkpoint_dir

    ensure_checkpoint_dir(interactions)
    users = index_keys(interactions, user_col, "__u")
    items = index_keys(interactions, item_col, "__i")
    ratings = interactions.join(users, user_col).join(items, item_col).select(
        "__u", "__i", F.col(strength_col).cast("float").alias("__r")
    )
    als = ALS(
        userCol="__u",
        itemCol="__i",
        ratingCol="__r",
        implicitPrefs=True,
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        alpha=alpha,
        seed=seed,
        coldStartStrategy="drop",
        checkpointInterval=5,
    )
    model = als.fit(ratings)
    recs = model.recommendForAllUsers(k).select(
        "__u", F.posexplode("recommendations").alias("pos", "rec")
    )
    return (
        recs.join(users, "__u")
        .join(items, recs["rec.__i"] == items["__i"])
        .select(
            F.col(user_col),
            (F.col("pos") + 1).cast("int").alias("rank"),
            F.col(item_col),
            F.col("rec.rating").cast("double").alias("score"),
        )
    )
