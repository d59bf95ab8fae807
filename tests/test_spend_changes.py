"""The spend report after corrections, against a run over the lines as they are."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from batchworks.plans.retail import customer_spend
from batchworks.plans.spend_changes import SpendReport
from batchworks.sources.tables import TABLE_SCHEMAS

LINES = [
    (1, "c1", "p1", 2, 1.125, None),
    (1, "c1", "p1", 2, 1.125, None),  # a separate line
    (2, "c1", "p2", 1, 5.0, None),
    (3, None, "p1", None, 3.0, None),
    (4, "c9", "p1", -1, None, None),
    (5, "c2", None, 4, 0.005, None),
]


@pytest.fixture()
def shop(spark):
    customers = spark.createDataFrame([("c1", "Ann", "EMEA", "team"), ("c2", None, None, None)], TABLE_SCHEMAS["shop_customers"])
    products = spark.createDataFrame([("p1", "cup", "kitchen", 1.0), ("p2", "pen", "office", 5.0)], TABLE_SCHEMAS["product_catalog"])
    return customers, products


def _lines(spark, rows, change=1):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["retail_orders"]).withColumn("change", F.lit(change))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_report_follows_corrections(spark, shop, scratch_dir):
    report = SpendReport(spark, os.path.join(scratch_dir, "report"), buckets=4)
    now = list(LINES)

    def deliver(name, old, new):
        changes = _lines(spark, old, -1).unionByName(_lines(spark, new))
        for row in old:
            now.remove(row)
        now.extend(new)
        assert report.apply(name, changes, *shop)
        assert _rows(report.read()) == _rows(customer_spend(_lines(spark, now).drop("change"), *shop))
        assert not report.apply(name, changes, *shop)
        assert _rows(report.read()) == _rows(customer_spend(_lines(spark, now).drop("change"), *shop))

    report.apply("first", _lines(spark, LINES), *shop)
    deliver("one of two equal lines goes", [LINES[0]], [])
    deliver("the customer's last line in a group goes", [LINES[2]], [(2, "c1", "p1", 1, 5.0, None)])
    deliver("all lines of a group go", [LINES[5]], [])
    deliver("a quantity becomes known", [LINES[3]], [(3, None, "p1", 7, 3.0, None)])
    deliver("nothing", [], [])


def test_a_stopped_delivery_comes_first(spark, shop, scratch_dir, monkeypatch):
    report = SpendReport(spark, os.path.join(scratch_dir, "report"), buckets=4)
    report.apply("first", _lines(spark, LINES[:3]), *shop)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(report.members, "merge", stop)
        with pytest.raises(RuntimeError):
            report.apply("second", _lines(spark, LINES[3:]), *shop)
    with pytest.raises(ValueError):
        report.apply("third", _lines(spark, LINES[:1]), *shop)
    assert report.apply("second", _lines(spark, LINES[3:]), *shop)
    assert _rows(report.read()) == _rows(customer_spend(_lines(spark, LINES).drop("change"), *shop))
