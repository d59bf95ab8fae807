"""Exact top-k search: every query vector against every candidate vector.

Both sides are cut into blocks of bounded size and each pair of blocks is one
tile: a matrix product and a partial selection in numpy. The tiles' short
lists are then merged per query in a tree, so no task ever sees all lists of
one query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchworks.llm.textbytes import kept

#: Vectors in a block of queries and in a block of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 2048
#: Short lists merged by one step of the tree.
FAN_IN = 16


def quantized(vectors: DataFrame, levels: int = 256) -> DataFrame:
    """``vec_id, vector``: each component x as the whole number
    ``floor(levels * x)``. Vectors that are null, or hold a null or non-finite
    component, are left out. Of rows that repeat a ``vec_id`` the greatest
    vector counts."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (
        vectors.select(F.col("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.coalesce(finite, F.lit(False)))
        .select("vec_id", F.transform("vector", lambda x: F.floor(x * levels)).alias("vector"))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _blocks(vectors: DataFrame, count: int, name: str) -> DataFrame:
    """``count`` blocks of (id, vector) lists, numbered in column ``name``."""
    return vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(name)).agg(
        F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias(f"{name}_rows")
    )


def _matrix(rows: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of one block; shorter vectors are padded with zeros."""
    ids = rows.values.field("vec_id").to_numpy()
    lists = rows.values.field("vector")
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(ids), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return ids, out


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whole-number inner products of all rows. Runs in double precision,
    which is exact while the sums stay under 2**53, else in integers."""
    width = max(left.shape[1], right.shape[1])
    left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
    if float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def tile_top(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of each query's ``k`` best candidates in a tile.
    ``ids`` ascend, so the column number settles ties; a query's own id is
    left out."""
    count = len(ids)
    order = scores * count + np.arange(count - 1, -1, -1)
    if np.abs(scores).max(initial=0) >= 2**62 // max(count, 1):  # ranks in place of scores that big
        distinct, rank = np.unique(scores, return_inverse=True)
        order = rank.reshape(scores.shape) * count + np.arange(count - 1, -1, -1)
    own = query_ids[:, None] == ids[None, :]
    order[own] = -np.iinfo(np.int64).max
    k = min(k, count)
    best = np.argpartition(-order, k - 1, axis=1)[:, :k] if k < count else np.tile(np.arange(count), (len(query_ids), 1))
    rows = np.repeat(np.arange(len(query_ids)), k)
    keep = ~own[rows, best.ravel()]
    return rows[keep], best.ravel()[keep]


def top_k_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` candidates of the
    highest whole-number inner product, ties to the smaller ``vec_id``.

    Both inputs are ``vec_id, vector`` as made by :func:`quantized`. A
    candidate with the query's own id is never returned; a query with fewer
    than ``k`` candidates returns them all; empty inputs give no rows.
    """
    queries, candidates = kept(queries), kept(candidates)
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    candidate_blocks = max(1, -(-candidates.count() // CANDIDATE_BLOCK))
    lanes = min(candidate_blocks, int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Each block of candidates meets each block of queries once. The lane
    # spreads the candidates that one block of queries meets over many tasks.
    left = _blocks(queries, query_blocks, "q").withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    right = (
        _blocks(candidates, candidate_blocks, "c")
        .withColumn("lane", F.col("c") % lanes)
        .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                query_ids, query_rows = _matrix(batch["q_rows"][at])
                ids, rows = _matrix(batch["c_rows"][at])
                scores = inner_products(query_rows, rows)
                row, column = tile_top(query_ids, ids, scores, k)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(query_ids[row]),
                        pa.array(ids[column]),
                        pa.array(scores[row, column]),
                        pa.array(np.full(len(row), batch["c"][at].as_py(), np.int32)),
                    ],
                    ["query_id", "vec_id", "score", "list"],
                )

    lists = (
        left.join(right, ["q", "lane"])
        .select("q_rows", "c_rows", "c")
        .mapInArrow(score, "query_id long, vec_id long, score long, list int")
    )
    best_first = [F.desc("score"), F.asc("vec_id")]
    while True:
        candidate_blocks = -(-candidate_blocks // FAN_IN)
        lists = lists.withColumn("list", F.floor(F.col("list") / FAN_IN).cast("int"))
        ranked = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "list").orderBy(*best_first)))
        lists = ranked.where(F.col("rank") <= k)
        if candidate_blocks == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
