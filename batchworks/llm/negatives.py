"""Hard negatives: for an anchor and one of its positives, the rows of other
labels that score nearly as high as the positive.

Anchors are taken in blocks of bounded size. A block is sent to the tasks that
hold the candidates, which are read from storage and never shuffled. Each task
multiplies tiles of anchors and candidates by Strassen's recursion and keeps
one short list per anchor, or per anchor and positive; lists of different tiles
and tasks merge into lists of the same length. The first pass finds the
positives; the second one, which needs their scores, the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchworks.llm.textbytes import kept, written
from batchworks.llm.top_k import inner_products

#: Bytes of the anchors that are sent out at once, and rows on a tile's sides.
BLOCK_BYTES, TILE = 1 << 23, 1024
#: Sides up to this are multiplied directly.
LEAF = 256
NONE = np.iinfo(np.int64).min


def strassen(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices with seven half-size products instead
    of eight. Odd sides get a row or column of zeros. Only whole numbers are
    added, so the result is exact as long as it fits 64 bits."""
    rows, inner, columns = *left.shape, right.shape[1]
    if min(rows, columns) <= LEAF or inner < 2:
        return inner_products(left, right.T)
    left = np.pad(left, ((0, rows % 2), (0, inner % 2)))
    right = np.pad(right, ((0, inner % 2), (0, columns % 2)))
    r, i, c = left.shape[0] // 2, left.shape[1] // 2, right.shape[1] // 2
    a11, a12, a21, a22 = left[:r, :i], left[:r, i:], left[r:, :i], left[r:, i:]
    b11, b12, b21, b22 = right[:i, :c], right[:i, c:], right[i:, :c], right[i:, c:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


class Lists:
    """The best ``size`` entries of each key: highest score first, then the
    least id. Entries wait until there are many and are then cut together."""

    def __init__(self, size: int) -> None:
        self.size, self.waiting, self.settled = size, 0, 0
        self.parts: list[np.ndarray] = []

    def add(self, keys: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self.parts.append(np.stack([keys, scores, ids]))
        self.waiting += len(keys)
        if self.waiting > max(1 << 18, self.settled):
            self.settled, self.waiting = self.best().shape[1], 0

    def best(self) -> np.ndarray:
        """Rows of keys, scores and ids, in order."""
        every = np.concatenate([np.zeros((3, 0), np.int64), *self.parts], axis=1)
        every = every[:, np.lexsort((every[2], ~every[1], every[0]))]
        new = np.flatnonzero(np.append(True, every[0][1:] != every[0][:-1]))[: every.shape[1]]
        place = np.arange(every.shape[1]) - np.repeat(new, np.diff(np.append(new, every.shape[1])))
        self.parts = [every[:, place < self.size]]
        return self.parts[0]


def best_allowed(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of at least the ``k`` best allowed entries of each row,
    with all that tie with the last of them."""
    masked = np.where(allowed, scores, NONE)
    if k < masked.shape[1]:
        least = np.partition(masked, masked.shape[1] - k, axis=1)[:, -k]
        return np.nonzero(allowed & (masked >= least[:, None]))
    return np.nonzero(allowed)


def labelled_vectors(vectors: DataFrame, levels: int = 256) -> DataFrame:
    """``vec_id, label, vector``: each component x as ``floor(levels * x)``.
    Rows with a null id or label, or a vector that is null or holds a null or
    non-finite component, are left out. Of rows that repeat a ``vec_id`` the one
    with the greatest vector, then label, counts."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    whole = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.coalesce(finite, F.lit(False)))
    best = F.max(F.struct(F.transform("vector", lambda x: F.floor(x * levels)).alias("vector"), "label")).alias("row")
    return whole.groupBy("vec_id").agg(best).select("vec_id", "row.label", "row.vector")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, the shorter ones filled with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


Chooser = Callable[[np.ndarray, np.ndarray, slice], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def _scan(candidates: DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, bounds: tuple[np.ndarray, np.ndarray] | None, k: int) -> DataFrame:
    """``slot, vec_id, score``: each task's best candidates for one block of
    anchors. Without ``bounds`` a slot is an anchor and wants rows of its label.
    With them (slots x 2 scores, and each slot's anchor) it wants rows of other
    labels whose hundredfold score lies between the two."""
    shared = candidates.sparkSession.sparkContext.broadcast((ids, labels, vectors, bounds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, bounds = shared.value
        lists = Lists(k)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE):
                tile = batch.slice(at, TILE)
                own, label = tile["vec_id"].to_numpy(), tile["label"].to_numpy()
                rows = _matrix(tile["vector"], vectors.shape[1])
                for first in range(0, len(ids), TILE):
                    some = slice(first, first + TILE)
                    anchors = np.pad(vectors[some], ((0, 0), (0, rows.shape[1] - vectors.shape[1])))
                    scores = strassen(anchors, np.ascontiguousarray(rows.T))
                    same = labels[some, None] == label
                    if bounds is None:
                        row, column = best_allowed(scores, same & (ids[some, None] != own), k)
                        lists.add(first + row, scores[row, column], own[column])
                        continue
                    limits, anchor = bounds
                    slots = np.arange(*np.searchsorted(anchor, [first, first + TILE]))
                    for part in np.array_split(slots, max(1, len(slots) // TILE)):
                        score, limit = scores[anchor[part] - first], limits[part]
                        near = ~same[anchor[part] - first] & (score * 100 >= limit[:, :1]) & (score * 100 <= limit[:, 1:])
                        row, column = best_allowed(score, near, k)
                        lists.add(part[row], score[row, column], own[column])
        slot, score, vec_id = lists.best()
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(vec_id), pa.array(score)], ["slot", "vec_id", "score"])

    found = candidates.mapInArrow(run, "slot long, vec_id long, score long")
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    anchors: DataFrame, candidates: DataFrame, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score`` for every anchor.

    Scores are whole-number inner products; the higher one comes first, ties by
    the smaller ``vec_id``. An anchor's positives are its first ``positives``
    other rows of the same label. Each gets the first ``negatives`` rows of
    another label whose score is from ``low_percent`` to ``high_percent`` of its
    own; a positive without any has no row. Both inputs are as made by
    :func:`labelled_vectors`; an empty one gives no rows. Scores must stay
    under 2**56.
    """
    candidates = written(candidates)
    anchors = kept(anchors)
    count, width = anchors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    blocks = -(-count * max(width or 0, 1) * 8 // BLOCK_BYTES)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))
    results = []
    for number in range(blocks):
        table = anchors.where(block == number).orderBy("vec_id").toArrow().combine_chunks()
        if not table.num_rows:
            continue
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        vectors = _matrix(table["vector"].combine_chunks(), width)
        found = _scan(candidates, ids, labels, vectors, None, positives).orderBy("slot", "rank").toArrow()
        anchor, positive, score = (found[c].to_numpy() for c in ("slot", "vec_id", "score"))
        limits = np.stack([score * low_percent, score * high_percent], axis=1)
        slots = pa.table({"slot": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score})
        near = _scan(candidates, ids, labels, vectors, (limits, anchor), negatives)
        named = near.join(F.broadcast(anchors.sparkSession.createDataFrame(slots)), "slot")
        results.append(
            named.select(
                "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            )
        )
    if not results:
        return anchors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    return reduce(DataFrame.unionByName, results)
