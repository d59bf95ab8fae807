"""Hard negatives against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from batchworks.llm import negatives
from batchworks.llm.negatives import hard_negatives, labelled_vectors, strassen

SCHEMA = "vec_id long, embedding array<double>, label int, score string, slot string"


@pytest.mark.parametrize("shape", [(700, 65, 513), (1, 3, 2), (600, 1, 600), (0, 4, 5)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(1)
    left, right = rng.integers(-(2**27), 2**27, shape[:2]), rng.integers(-(2**27), 2**27, shape[1:])
    assert (strassen(left, right) == left @ right).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_BYTES", 600)
    monkeypatch.setattr(negatives, "TILE", 16)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0.3, 0.3, 4).round(1).tolist(), int(rng.integers(3))) for i in range(150)]
    rows += [(i + 1000, rows[i][1], rows[i][2]) for i in range(20)]  # equal vectors
    odd = [(500, None, 1), (501, [None] * 4, 1), (502, [float("nan")] * 4, 1), (503, [1.0] * 4, None), (None, [1.0] * 4, 1), (504, [9.0], 7), rows[5]]
    vectors = labelled_vectors(spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA))
    anchors = vectors.where("vec_id % 3 = 0")
    got = sorted(map(tuple, hard_negatives(anchors, vectors, 3, 4).collect()))
    whole = {i: (np.floor(np.pad(v, (0, 4 - len(v))) * 256).astype(int), label) for i, v, label in [*rows, odd[5]]}
    want = []
    for anchor in [i for i in whole if i % 3 == 0]:
        ranked = sorted((-int(whole[anchor][0] @ v), i, label) for i, (v, label) in whole.items() if i != anchor)
        same = [r for r in ranked if r[2] == whole[anchor][1]][:3]
        for score, positive, label in same:
            near = [r for r in ranked if r[2] != label and -30 * score <= -100 * r[0] <= -90 * score][:4]
            want += [(anchor, positive, n + 1, r[1], -score, -r[0]) for n, r in enumerate(near)]
    assert got == sorted(want) and len(got) > 100
    assert hard_negatives(anchors.limit(0), vectors).count() == 0
    assert hard_negatives(anchors, vectors.limit(0)).count() == 0
