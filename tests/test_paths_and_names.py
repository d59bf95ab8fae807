"""Frequent page paths and similar names against counting and comparing everything."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from batchworks.operators.set_similarity import character_runs, similar_sets
from batchworks.plans.products import similar_product_names
from batchworks.sources.tables import TABLE_SCHEMAS


def test_similar_sets_equal_all_pairs(spark):
    pick = random.Random(7)
    texts = sorted({"".join(pick.choice("ab") for _ in range(pick.randrange(1, 12))) for _ in range(150)} | {"é😀a", "é😀ab"})
    parts = {t: {t[i : i + 3] for i in range(max(len(t) - 2, 1))} for t in texts}
    sets = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("parts", character_runs(F.col("text")))
    assert {r["text"]: set(r["parts"]) for r in sets.collect()} == parts
    for least in (0.5, 0.7, 1.0):
        want = {(a, b): len(parts[a] & parts[b]) / len(parts[a] | parts[b]) for a, b in itertools.combinations(texts, 2)}
        found = similar_sets(sets, "text", "parts", least).collect()
        assert {(r[0], r[1]): r[2] for r in found} == {k: v for k, v in want.items() if v >= least}
        assert len(found) == len({(r[0], r[1]) for r in found})


def test_names_of_products(spark):
    rows = [("p2", " Blue Kettle"), ("p10", "blue kettle"), ("p10", "blue kettles"), ("p3", "red cup"), ("p4", " "), ("p5", None), ("p6", "x"), ("p7", "X")]
    products = spark.createDataFrame([(i, n, None, None) for i, n in rows], TABLE_SCHEMAS["product_catalog"])
    assert sorted(map(tuple, similar_product_names(products).collect())) == [("p10", "p2", 1.0), ("p6", "p7", 1.0)]
