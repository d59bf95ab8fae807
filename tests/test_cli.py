"""The command line runner writes a job's result as headed CSV."""

from __future__ import annotations

import os

from batchworks.cli import available_jobs, main


def test_cli_writes_csv(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "sales")
    for _ in range(2):
        main(["sales_by_category", "--tables", os.path.join(data_root, "sf0.001"), "--out", out])
    back = spark.read.csv(out, header=True)
    assert back.columns == ["category", "gross_revenue", "units_sold", "average_unit_price"]
    assert back.count() > 0


def test_cli_lists_every_job():
    names = set(available_jobs())
    assert {"word_count", "customer_spend", "stream_word_count", "page_rank"} <= names
