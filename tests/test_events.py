"""Tag explosion, event metrics and feed parsing on made-up events."""

from __future__ import annotations

import datetime as dt
from batchworks.plans import feed

EVENTS = (
    "event_id string, event_time string, user_id string, event_type string, device string, "
    "tags array<string>, metadata struct<country:string,plan:string>, received_at timestamp"
)
T0 = dt.datetime(2026, 5, 2, 10, 0, 0)


def _events(spark):
    rows = [
        # made-up app events
        ("e1", "2026-05-02T10:00:00", "u1", "page_view", "web", ["a", "a", None], ("NO", None), T0),
        ("e2", "2026-05-02T10:00:00", "u1", "page_view", "web", [], None, T0),
        ("e3", "bad", None, "click", "Web", None, ("FR", ""), T0),
        ("e1", "2026-05-02T10:00:00", "u1", "page_view", "web", ["a", "a", None], ("NO", None), T0 + dt.timedelta(hours=1)),
    ]
    return spark.createDataFrame(rows, EVENTS)


def test_feed_classification(spark):
    # made-up feed lines, some deliberately malformed
    values = [
        '{"event_id":"f1","user_id":42,"tags":["caf\\u00e9",null],"metadata":{"plan":"pro"},"app_version":"9"}',
        '{"event_id": "f2", "tags": "solo"}',
        '{"event_id":"f3","metadata":{"plan":5}}',
        '{"event_id":"f4",}',
        "event upload failed: retry later",
        '{"event_id":"f5","user_id":1.5}',
        "   ",
        "",
        '{"event_id":"f6","event_time":"2026-03-01T00:00:00"',
        '{"event_id":"f7","tags":[],"metadata":null}',
        '{"event_id":"f8"}{"event_id":"f9"}',
        '{"event_id":"f10"} trailing',
    ]
    lines = spark.createDataFrame([(i, "feed.jsonl", v) for i, v in enumerate(values)], "line_id bigint, file_name string, value string")
    good = {r.line_id: r for r in feed.ingest_event_feed(lines).collect()}
    bad = {r.line_id for r in feed.quarantine_event_feed(lines).collect()}
    assert set(good) == {0, 9}
    assert bad == {1, 2, 3, 4, 5, 8, 10, 11}
    assert good[0].user_id == "42" and good[0].tags == ["café", None] and good[0].metadata.plan == "pro"
    metrics = feed.event_feed_tag_metrics(lines).collect()
    nulls = [r for r in metrics if r.event_date is None and r.device is None and r.event_type is None and r.plan == "free"]
    assert sum(r.event_count for r in nulls if r.tag == "untagged") == 8 + 1
