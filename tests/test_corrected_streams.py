"""Streams that late rows correct: fed in parts, stopped, restarted and sent
rows twice, against a single pass over all rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from batchworks.sources.tables import TABLE_SCHEMAS, read_table
from batchworks.streaming import corrected
from batchworks.streaming.keyed_table import KeyedTable
from tests.compare import assert_same, duck_connection


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _in_runs(spark, job, rows, part, scratch, **last):
    """Write ``rows`` part by part, running the job after each, then send the
    first part again under another file name."""
    folder, run = os.path.join(scratch, "source"), os.path.join(scratch, "run")
    stored = rows.withColumn("__part", part).persist()
    parts = sorted(r[0] for r in stored.select("__part").distinct().collect())
    for number in [*parts, parts[0]]:
        stored.where(F.col("__part") == number).drop("__part").coalesce(1).write.mode("append").parquet(folder)
        job(spark, folder, run, max_files_per_trigger=1)
    stored.unpersist()
    return job(spark, folder, run, **last)


def _hashed(column, parts):
    return F.pmod(F.xxhash64(column), F.lit(parts))


def test_versions_of_hours_after_each_upload(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    uploads = read_table(spark, tables, "click_uploads")
    # The middle third of the uploads comes last.
    part = F.when(F.col("upload_no") % 9 < 3, 2).otherwise(F.col("upload_no") % 2)
    got = _in_runs(spark, corrected.window_corrections, uploads, part, scratch_dir)
    assert_same(got, duck_connection(tables), corrected.WINDOW_CORRECTIONS_SQL)


CART = [
    # Made-up clicks, one list per upload.
    [("u1", "2026-03-01T10:00:00", "add_to_cart"), ("u2", "2026-03-01T11:00:00", "add_to_cart"), (None, "2026-03-01T11:00:00", "add_to_cart")],
    [("u1", "2026-03-02T10:00:00", "purchase"), ("u1", "2026-03-02T10:00:01", "purchase"), ("u3", "2026-03-02T10:30:00", "add_to_cart")],
    [("u4", "2026-03-02T11:00:01", "view"), ("u2", "bad", "purchase")],
    [("u2", "2026-03-02T09:00:00", "purchase"), ("u1", "2026-03-01T10:00:00", "purchase")],
]


def test_carts_are_abandoned_after_a_day_and_answered_late(spark, scratch_dir):
    folder, run = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "run")
    reported = []
    for number, upload in enumerate(CART):
        rows = [(number * 10 + i, number, *click, "home") for i, click in enumerate(upload)]
        spark.createDataFrame(rows, TABLE_SCHEMAS["click_uploads"]).coalesce(1).write.mode("append").parquet(folder)
        found = corrected.cart_outcomes(spark, folder, run).collect()
        reported.append({(r["user_id"], r["purchase_time"] and r["purchase_time"].strftime("%d %H:%M:%S")) for r in found})
    answered = ("u1", "02 10:00:00")  # exactly a day later
    assert reported == [set(), {answered}, {answered, ("u2", None)}, {("u1", "01 10:00:00"), ("u2", "02 09:00:00")}]
    assert corrected.cart_outcomes(spark, folder, run, close_at_end=True).count() == 3


def test_carts_equal_a_single_pass(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    uploads = read_table(spark, tables, "click_uploads")
    got = _in_runs(spark, corrected.cart_outcomes, uploads, _hashed("delivery_id", 3), scratch_dir, close_at_end=True)
    assert_same(got, duck_connection(tables), corrected.CART_OUTCOMES_SQL)


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, scratch_dir):
    table = KeyedTable(spark, os.path.join(scratch_dir, "table"), "key string, value int", ["key"], buckets=64)
    rows = lambda keys, value: spark.createDataFrame([(k, value) for k in keys], "key string, value int")
    everyone = [None, "", *map(str, range(500))]
    table.replace(rows(everyone, 0), 0)
    first = table.versions()
    table.replace(rows([None, *map(str, range(9))], 1), 1)
    after = table.versions()
    assert 0 < sum(after[b] != first[b] for b in first) <= 10
    expected = {k: int(k is None or k in map(str, range(9))) for k in everyone}
    assert dict(map(tuple, table.read().collect())) == expected and table.read().count() == len(everyone)
    table.replace(rows([None, *map(str, range(9))], 1), 1)  # the same batch once more, as after a stop
    assert table.versions() == after and dict(map(tuple, table.read().collect())) == expected
    table.merge(rows(everyone, 0), 2, lambda stored, _: stored.where("false"))
    assert table.read().count() == 0 and table.read(below=2).count() == len(everyone)
