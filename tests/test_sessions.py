"""Sessionization and per-user ordered scans, against a plain Python model
of the rule on small made-up click rows."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from hypothesis import strategies as st
from batchworks.plans import clicks as click_jobs

SCHEMA = "user_id string, event_time string, event_type string, page string"
BASE = dt.datetime(2026, 3, 1, 23, 0, 0)


def _t(seconds: int) -> str:
    return (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S")


def plain_sessions(rows, gap):
    """Sessions per user by the plain rule: sort by time (NULL first), open on
    the first row, a NULL time on either side, or a gap above ``gap``."""
    out = []
    key = lambda r: (r[0] is None, r[0] or "")
    for user, group in itertools.groupby(sorted(rows, key=key), key=lambda r: r[0]):
        times = []
        for r in group:
            try:
                t = dt.datetime.strptime(r[1], "%Y-%m-%dT%H:%M:%S") if r[1] is not None else None
            except ValueError:
                t = None
            if t is not None and r[1] != t.strftime("%Y-%m-%dT%H:%M:%S"):
                t = None
            times.append(t)
        times.sort(key=lambda t: (t is not None, t or BASE))
        n, prev, sessions = 0, None, []
        for i, t in enumerate(times):
            if i == 0 or t is None or prev is None or (t - prev).total_seconds() > gap:
                n += 1
                sessions.append([n, t, t, 0])
            s = sessions[-1]
            s[2] = t
            s[3] += 1
            prev = t
        for n, start, end, count in sessions:
            sid = f"{user}-{n}" if user is not None else str(n)
            out.append((user, sid, start, end, count))
    return sorted(out, key=repr)


EDGE_ROWS = [
    # made-up clicks for the test
    ("u1", _t(0), "view", "home"),
    ("u1", _t(1799), "view", "cart"),      # one second under the gap
    ("u1", _t(3599), "view", "cart"),      # exactly the gap
    ("u1", _t(5400), "view", "cart"),      # one second over
    ("u1", _t(5400), "buy", "cart"),       # equal time
    ("u1", "not-a-time", "view", None),    # two bad times for one user
    ("u1", "2026-03-01 23:00:00", "view", None),
    ("u2", _t(7200), "view", "home"),      # unsorted input, across midnight
    ("u2", _t(100), "view", "home"),
    (None, _t(0), "view", "home"),          # NULL users form one group
    (None, _t(10), "view", "home"),
    ("u1 ", _t(0), "view", "home"),         # trailing space is another user
    ("u3", "2026-02-30T00:00:00", "view", None),
    ("u3", "2026-03-01T23:00:00.250", "view", None),
]


click_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.integers(min_value=0, max_value=4 * 3600).map(_t), st.just("bad")),
    ),
    min_size=1,
    max_size=40,
)


def test_user_sessions_is_ordered(spark):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    rows = click_jobs.user_sessions(df).collect()
    keys = [(r.user_id is not None, r.user_id or "", r.session_start is not None, r.session_start or BASE) for r in rows]
    assert keys == sorted(keys)


def test_funnel_steps_in_order(spark):
    rows = [
        # made-up clicks: one session reaches all four steps, one stops early
        ("u1", _t(0), "view", "p"),
        ("u1", _t(10), "add_to_cart", "p"),
        ("u1", _t(20), "checkout", "p"),
        ("u1", _t(30), "purchase", "p"),
        ("u2", _t(0), "add_to_cart", "p"),
        ("u2", _t(10), "view", "p"),
        ("u2", _t(20), "checkout", "p"),
        ("u3", _t(0), "VIEW", "p"),
    ]
    res = click_jobs.conversion_funnel(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()
    assert [(r.step, r.sessions) for r in res] == [(1, 2), (2, 1), (3, 1), (4, 1)]
    assert res[1].rate == 0.5


def plain_rows(rows, gap):
    """Per-row (user, time text, session number, previous time) by the plain
    rule, as a sorted list."""
    out = []
    key = lambda r: (r[0] is None, r[0] or "")
    for user, group in itertools.groupby(sorted(rows, key=key), key=lambda r: r[0]):
        parsed = []
        for r in group:
            try:
                t = dt.datetime.strptime(r[1], "%Y-%m-%dT%H:%M:%S") if r[1] is not None else None
            except ValueError:
                t = None
            parsed.append((t, r))
        parsed.sort(key=lambda p: (p[0] is not None, p[0] or BASE))
        n, prev = 0, None
        for i, (t, r) in enumerate(parsed):
            if i == 0 or t is None or prev is None or (t - prev).total_seconds() > gap:
                n += 1
            out.append((user, r[1], n, prev))
            prev = t
    return sorted(out, key=repr)


copy_rows = st.lists(
    st.tuples(st.sampled_from(["a", None]), st.one_of(st.integers(min_value=0, max_value=3).map(lambda k: _t(k * 1000)), st.just("bad"))),
    min_size=1,
    max_size=30,
)
