"""Jobs run from raw text, CSV and JSON Lines files to headed CSV."""

from __future__ import annotations

import os

import pytest

from batchworks.cli import main

# Made up for the test.
INPUTS = {
    "text_lines.txt": "Red fish, red\n\nBLUE fish\n",
    "category_orders.csv": "item,category,order_id,unit_price,quantity\npen,Toys,1,2.5,2\ncup,Toys,2,x,1\n",
    "order_files.csv": "order_id,product_id,customer_id,unit_price,quantity\n1,p1,c1,2.5,2\nx,p1,c1,1,1\n",
    "retail_orders.csv": "product_id,order_id,customer_id,quantity,unit_price,order_date\np1,1,c1,2,2.5,2026-03-01\n",
    "shop_customers.csv": "customer_id,customer_name,region,segment\nc1,Ann,NA,team\n",
    "product_catalog.csv": "product_id,product_name,category,base_price\np1,Pen,Toys,3\n",
    "user_events.csv": "user_id,event_time,event_type,page\nu1,2026-03-01T10:00:00,view,home\nu1,2026-03-01T10:20:00,view,cart\n",
    "profile_updates.csv": "user_id,email,city,status,updated_at,source\nu1,A@x.org,oslo,ACTIVE,2026-03-01 00:00:00,Web\n",
    "app_events.jsonl": '{"event_id":"e1","event_time":"2026-03-01T10:00:00","user_id":"u1","event_type":"open","device":"web","tags":["a","b"]}\n',
}
SPEND = ["NA,team,Toys,5.0,2,1,5.0"]
RESULTS = [
    ("word_count", [], ["blue,1", "fish,2", "red,2"]),
    ("line_frequency", [], ['"red fish, red",1', "blue fish,1"]),
    ("sales_by_category", [], ["Toys,5.0,3,2.5"]),
    ("customer_spend", [], SPEND),
    ("customer_spend_from_files", [], SPEND),
    ("user_sessions", [], ["u1,u1-1,2026-03-01T10:00:00.000Z,2026-03-01T10:20:00.000Z,2"]),
    ("user_sessions", ["--gap-minutes", "19"], [f"u1,u1-{n},{t},{t},1" for n, t in ((1, "2026-03-01T10:00:00.000Z"), (2, "2026-03-01T10:20:00.000Z"))]),
    ("latest_profiles", [], ["u1,a@x.org,Oslo,active,web,2026-03-01 00:00:00"]),
    ("event_tag_metrics", [], None),
]


@pytest.mark.parametrize(("job", "settings", "want"), RESULTS)
def test_job_reads_raw_files(spark, scratch_dir, job, settings, want):
    for name, text in INPUTS.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as file:
            file.write(text)
    out = os.path.join(scratch_dir, "out")
    for _ in range(2):
        main([job, "--tables", scratch_dir, "--out", out, *settings])
    rows = sorted(r.value for r in spark.read.text(out).distinct().collect())
    header = ",".join(spark.read.csv(out, header=True).columns)
    rows.remove(header)
    assert len(rows) == 2 if want is None else rows == sorted(want)


def test_gap_is_refused_by_other_jobs(scratch_dir):
    with pytest.raises(SystemExit):
        main(["word_count", "--tables", scratch_dir, "--out", scratch_dir, "--gap-minutes", "5"])
