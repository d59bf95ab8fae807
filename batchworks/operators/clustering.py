"""k-means clustering that ends at a true local optimum.

Spark ML's ``KMeans`` (k-means|| seeding, distributed Lloyd rounds) finds the
centres; its model can stop one update short of a fixed point, so a few more
Lloyd rounds run as plain DataFrame aggregations until no member changes
cluster. Each round ships only the k centres to the executors and writes the
assignment to the checkpoint folder, counting moved members on the way.
"""

from __future__ import annotations

import uuid

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from batchworks.operators.graph import ensure_checkpoint_dir


def _nearest(features: Sequence[str], centres: list[list[float]]) -> Column:
    dists = [
        F.aggregate(
            F.array(*[(F.col(f) - F.lit(c[i])) * (F.col(f) - F.lit(c[i])) for i, f in enumerate(features)]),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        for c in centres
    ]
    best = F.struct(dists[0].alias("d"), F.lit(0).alias("k"))
    for k, d in enumerate(dists[1:], start=1):
        cand = F.struct(d.alias("d"), F.lit(k).alias("k"))
        best = F.when(cand["d"] < best["d"], cand).otherwise(best)
    return best["k"]


def kmeans_assign(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = 7,
    max_rounds: int = 100,
    id_col: str = "id",
) -> DataFrame:
    """``id_col, cluster`` for every row, at a local optimum of squared
    Euclidean k-means: every cluster's centre is the mean of its members and
    every row is nearest its own centre. Empty clusters are dropped and
    numbers compacted to 0..k'-1. Raises an error if members still move after
    ``max_rounds``."""
    vec = VectorAssembler(inputCols=list(features), outputCol="__features").transform(df)
    model = KMeans(k=k, seed=seed, featuresCol="__features", maxIter=50, tol=0.0).fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    ensure_checkpoint_dir(df)
    assigned = df.select(id_col, *features).withColumn("cluster", _nearest(features, centres))
    assigned = assigned.checkpoint(eager=True)
    for round_no in range(max_rounds):
        stats = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in features]).collect()
        new_centres = [[float(r[f]) for f in features] for r in sorted(stats, key=lambda r: r["cluster"])]
        nearest = _nearest(features, new_centres)
        # Members keep their cluster's position in ``new_centres`` so that an
        # unchanged assignment compares equal.
        position = {r["cluster"]: i for i, r in enumerate(sorted(stats, key=lambda r: r["cluster"]))}
        renumber = F.create_map(*[x for k, v in position.items() for x in (F.lit(k), F.lit(v))])
        moved = Observation(f"kmeans_{uuid.uuid4().hex}_{round_no}")
        assigned = (
            assigned.select(id_col, *features, renumber[F.col("cluster")].alias("__old"), nearest.alias("cluster"))
            .observe(moved, F.count(F.when(F.col("cluster") != F.col("__old"), 1)).alias("moved"))
            .drop("__old")
            .checkpoint(eager=True)
        )
        if moved.get["moved"] == 0:
            break
    else:
        raise RuntimeError(f"members still change cluster after {max_rounds} rounds")
    return assigned.select(id_col, F.col("cluster").cast("int"))
