"""Order files with differing layouts, on small made-up files."""

from __future__ import annotations

import csv
import io
import os
from datetime import date

from batchworks.plans.order_files import load_order_files, order_lines

# Made up for the test, faults included.
FILES = {
    "a": "order_id,customer_id,product_id,quantity,unit_price,order_date\r\n1,c1,p1,2,9.50,2026-03-01\r\n\r\n2,,p1,-1,3,\r\n",
    "b": 'note,quantity,order_id\n"a, ""b""",4,3\n"open,4,4\nx"y",4,5\n,,6\n,4\n,4,7,8\n,99999999999,8\n,4,\n,"5","9"',
    "c": "order_id,order_date,unit_price\n1,2026-02-30,1\n2,2026-2-3,1\n3,,1,5\n4,,1.\n5,,-1.25\n \n99999999999999999999,,1",
    "d": "order_id,quantity\n",
    "e": "",
}


def test_good_lines_are_typed_and_others_set_aside(spark, scratch_dir):
    files = spark.createDataFrame([*FILES.items(), ("f", None)], "file_name string, content string")
    orders, bad = os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "bad")
    for _ in range(2):
        load_order_files(files, orders, bad)
    got = sorted(tuple(r) for r in spark.read.parquet(orders).collect())
    assert got == [
        ("a", 2, 1, "c1", "p1", 2, 9.5, date(2026, 3, 1)),
        ("a", 4, 2, None, "p1", -1, 3.0, None),
        ("b", 2, 3, None, None, 4, None, None),
        ("b", 5, 6, None, None, None, None, None),
        ("b", 10, 9, None, None, 5, None, None),
        ("c", 6, 5, None, None, None, -1.25, None),
    ]
    left = sorted((r.file_name, r.line_no) for r in spark.read.parquet(bad).collect())
    assert left == [("b", n) for n in (3, 4, 6, 7, 8, 9)] + [("c", n) for n in (2, 3, 4, 5, 7, 8)]


def test_fields_equal_the_csv_module(spark, data_root):
    """Every good line of the stored files reads as Python's parser reads it."""
    files = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_files.parquet"))
    texts = {r.file_name: r.content.split("\n") for r in files.collect()}
    rows = order_lines(files).collect()
    assert len(rows) > 100
    for row in rows:
        header, fields = (next(csv.reader(io.StringIO(texts[row.file_name][n].rstrip("\r")))) for n in (0, row.line_no - 1))
        want = dict(zip(header, fields, strict=True))
        assert (str(row.order_id), row.customer_id or "", row.product_id or "") == (
            want["order_id"],
            want.get("customer_id", ""),
            want.get("product_id", ""),
        )
