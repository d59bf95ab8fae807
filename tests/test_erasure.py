"""Erasing users from the stored click log."""

from __future__ import annotations

import os

from batchworks.plans.erasure import PART, ErasableClicks, closed_accounts
from batchworks.sources.tables import TABLE_SCHEMAS


def _files(folder):
    return {os.path.join(place, f) for place, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_only_parts_with_erased_clicks_are_rewritten(spark, scratch_dir):
    path = os.path.join(scratch_dir, "log")
    users = [None, "", "u1", " u1 ", "U1", *[f"v{i}" for i in range(40)]]
    rows = [(u, t, "view", "home") for u in users for t in ("2026-03-01T10:00:00", "bad")]
    log = ErasableClicks(spark, path, parts=512)
    log.store(spark.createDataFrame(rows, TABLE_SCHEMAS["user_events"]))
    before = _files(path)
    gone = spark.createDataFrame([("u1",), ("v3",), ("nobody",), (None,)], "user_id string")
    touched = log.erase(gone)
    after = _files(path)
    assert len(touched) == 2
    assert {f for f in before if any(f"{PART}={p}/" in f for p in touched)} == before - after
    left = sorted(map(tuple, log.read().collect()), key=repr)
    assert left == sorted([r for r in rows if r[0] not in ("u1", " u1 ", "v3")], key=repr)
    on_disk = spark.read.parquet(*after)
    assert on_disk.where("trim(user_id) in ('u1', 'v3')").count() == 0
    assert log.erase(gone) == [] and _files(path) == after


def test_accounts_that_were_opened_again_stay(spark):
    rows = [
        ("a", "closed", "2026-03-01 10:00:00", "web"),
        (" a", "active", "2026-03-02 10:00:00", "web"),
        ("b", "active", "2026-03-01 10:00:00", "web"),
        ("b ", " CLOSED", "2026-03-01 10:00:00", "web"),
        ("c", "closed", None, None),
        ("d", "closed", "2026-03-01 10:00:00", "app"),
        ("d", "active", "2026-03-01 10:00:00", "web"),
        (None, "closed", "2026-03-01 10:00:00", "web"),
    ]
    changes = spark.createDataFrame([(u, None, None, s, t, o) for u, s, t, o in rows], TABLE_SCHEMAS["profile_updates"])
    assert sorted(r[0] for r in closed_accounts(changes).collect()) == ["b", "c"]


def test_an_empty_log(spark, scratch_dir):
    log = ErasableClicks(spark, os.path.join(scratch_dir, "none"))
    assert log.erase(spark.createDataFrame([("u",)], "user_id string")) == [] and log.read().count() == 0
