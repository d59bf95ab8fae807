"""Profile cleansing, latest record and history on made-up change rows."""

from __future__ import annotations

from batchworks.plans import profiles

SCHEMA = "user_id string, email string, city string, status string, updated_at string, source string"

ROWS = [
    # made-up profile changes; not real people or addresses
    ("u1", " Ann@Example.ORG ", " saint-vrel ", "ACTIVE ", "2026-03-01 10:00:00", " Web"),
    ("u1", None, "OSLO", None, "2026-03-02 10:00:00", "api"),
    ("u2", " ", " ", " ", "2026-03-01 00:00:00", "KIOSK "),
    ("u2", "b@x.test", "\tduneholm", "closed", "2026-03-01 00:00:00", "import"),
    ("u3", "c@x.test", "city", "active", "not-a-time", "web"),
    ("u3", "d@x.test", "town", "active", "2026-03-01T00:00:00", "web"),
    (None, "e@x.test", "z", "z", "2026-03-05 00:00:00", "web"),
    ("u4", "same@x.test", "a", "a", "2026-03-01 00:00:00", "web"),
    ("u4", "same@x.test", "b", "a", "2026-03-01 00:00:00", "web"),
]


def test_cleanse_rules(spark):
    rows = profiles.cleanse_profiles(spark.createDataFrame(ROWS, SCHEMA)).collect()
    first = rows[0]
    assert (first.email, first.city, first.status, first.source) == ("ann@example.org", "Saint-vrel", "active", "web")
    blank = rows[2]
    assert (blank.email, blank.city, blank.status, blank.source) == (None, "", "unknown", "kiosk")
    assert rows[3].city == "\tduneholm"
    assert rows[4].updated_ts is None and rows[5].updated_ts is None


def test_latest_keeps_whole_row_without_backfill(spark):
    latest = {r.user_id: r for r in profiles.latest_profiles(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert latest["u1"].email is None and latest["u1"].city == "Oslo" and latest["u1"].status == "unknown"
    assert latest["u2"].source == "kiosk"
    assert latest["u3"].updated_at is None
    assert latest[None].email == "e@x.test"
    assert latest["u4"].city == "B"


def test_latest_is_idempotent(spark):
    once = profiles.latest_profiles(spark.createDataFrame(ROWS, SCHEMA))
    twice = profiles.latest_profiles(once.select("user_id", "email", "city", "status", "updated_at", "source"))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_history_intervals(spark):
    hist = profiles.profile_history_scd2(spark.createDataFrame(ROWS, SCHEMA), chunk_days=1).collect()
    u1 = sorted((r for r in hist if r.user_id == "u1"), key=lambda r: r.valid_from)
    assert len(u1) == 2 and u1[0].valid_to == u1[1].valid_from and u1[1].valid_to is None
    assert [r.is_current for r in u1] == [False, True]


def test_shared_emails_and_clusters(spark):
    rows = ROWS + [("u5", "SAME@x.test ", "q", "q", "2026-03-09 00:00:00", "web"), ("u6", "c@x.test", None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    shared = {r.email: (r.users, r.rows) for r in profiles.shared_emails(df).collect()}
    assert shared == {"same@x.test": (2, 3), "c@x.test": (2, 2)}
    clusters = {r.user_id: (r.cluster_id, r.cluster_size) for r in profiles.identity_clusters(df).collect()}
    assert clusters["u5"] == ("u4", 2) and clusters["u6"] == ("u3", 2) and clusters["u1"] == ("u1", 1)
    assert None not in clusters


def test_clusters_chain_transitively(spark):
    # made-up chain: u1-u2 share e1, u2-u3 share e2, u3-u4 share e3
    rows = [(u, e, None, None, None, None) for u, e in [("u1", "e1"), ("u2", "e1"), ("u2", "e2"), ("u3", "e2"), ("u3", "e3"), ("u4", "e3"), ("u9", None)]]
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in profiles.identity_clusters(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"u1": ("u1", 4), "u2": ("u1", 4), "u3": ("u1", 4), "u4": ("u1", 4), "u9": ("u9", 1)}


def test_a_long_chain_of_users_is_one_cluster(spark):
    # made-up chain: each user shares one address with the next
    rows = [(f"u{i:03}", f"e{i + j}", None, None, None, None) for i in range(300) for j in (0, 1)]
    got = profiles.identity_clusters(spark.createDataFrame(rows, SCHEMA)).select("cluster_id", "cluster_size").distinct().collect()
    assert [tuple(r) for r in got] == [("u000", 300)]
