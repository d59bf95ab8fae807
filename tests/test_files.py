"""File readers and writers: round trips through fresh folders."""

from __future__ import annotations

import os

from batchworks.plans import clicks, text
from batchworks.sources import files
from batchworks.plans.feed import read_feed_files


def test_text_to_word_count_csv(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in.txt")
    with open(src, "w") as f:
        f.write("Spark jobs, spark data\n\nDATA to jobs\n")
    df = files.read_text(spark, src, with_file_name=True).selectExpr("0L AS line_id", "file_name", "0 AS line_no", "value")
    out = os.path.join(scratch_dir, "out")
    for _ in range(2):
        files.write_csv(text.word_count(df), out)
    back = files.read_csv(spark, out, schema="value string, count bigint")
    assert {(r.value, r["count"]) for r in back.collect()} == {("spark", 2), ("jobs", 2), ("data", 2), ("to", 1)}


def test_csv_bound_by_header_name(spark, scratch_dir):
    src = os.path.join(scratch_dir, "events.csv")
    with open(src, "w") as f:
        # made-up rows: columns reordered, a quoted comma, an empty field and a space
        f.write('page,event_type,event_time,user_id\n"a,b",view,2026-03-01T00:00:00,u1\n,view,2026-03-01T00:10:00, \n')
    df = files.read_csv(spark, src, schema="user_id string, event_time string, event_type string, page string")
    rows = df.collect()
    assert rows[0].page == "a,b" and rows[0].user_id == "u1"
    assert rows[1].page is None and rows[1].user_id == " "
    sessions = clicks.user_sessions(df).collect()
    assert len(sessions) == 2


def test_header_only_csv(spark, scratch_dir):
    src = os.path.join(scratch_dir, "empty.csv")
    with open(src, "w") as f:
        f.write("order_id,category,item,quantity,unit_price\n")
    df = files.read_csv(spark, src, schema="order_id bigint, category string, item string, quantity int, unit_price double")
    assert df.count() == 0


def test_json_lines_declared_schema(spark, scratch_dir):
    src = os.path.join(scratch_dir, "events.jsonl")
    with open(src, "w") as f:
        f.write('{"event_id":"e1","tags":["a"],"metadata":{"plan":"pro"}}\nnot json\n')
    df = files.read_json_lines(spark, src, "event_id string, tags array<string>, metadata struct<country:string,plan:string>")
    assert df.count() == 2
    feed_lines = read_feed_files(spark, src)
    assert feed_lines.count() == 2


def test_partitioned_overwrite_keeps_other_dates(spark, scratch_dir):
    out = os.path.join(scratch_dir, "clicks")
    a = spark.createDataFrame([("u1", "2026-03-01T00:00:00", "view", "p")], "user_id string, event_time string, event_type string, page string")
    b = spark.createDataFrame([("u2", "2026-03-02T00:00:00", "view", "p")], a.schema)
    files.write_partitioned(clicks.click_log_typed(a), out, ["event_date"])
    files.write_partitioned(clicks.click_log_typed(b), out, ["event_date"])
    files.write_partitioned(clicks.click_log_typed(b), out, ["event_date"])
    assert sorted(r.user_id for r in spark.read.parquet(out).collect()) == ["u1", "u2"]
