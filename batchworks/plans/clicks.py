"""Click-log jobs over ``user_events`` (``user_id, event_time, event_type,
page``, all text as delivered).

``event_time`` counts only when it is exactly ``yyyy-MM-ddTHH:mm:ss`` and a
valid time (read as UTC wall time); anything else is a NULL time. User ids
are compared as written, and NULL users form one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchworks.functions.cleanse import CLICK_TIME_FORMAT, parse_strict_time
from batchworks.operators.sessions import previous_event_times, session_table, sessionize
from batchworks.operators.total_order import sessionize_in_order

FUNNEL_STEPS = ["view", "add_to_cart", "checkout", "purchase"]


def click_time():
    return parse_strict_time("event_time", CLICK_TIME_FORMAT)


def with_event_ts(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("event_ts", click_time())


def user_sessions(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per inactivity-gap session: ``user_id, session_id,
    session_start, session_end, event_count``, ordered by user and start.

    A click more than ``gap_minutes`` after the previous one opens a new
    session (exactly the gap stays); a click without a valid time is a
    session of its own with NULL bounds, numbered before the timed ones.
    """
    sessions = session_table(clicks, "user_id", click_time(), gap_seconds=gap_minutes * 60)
    return sessions.select(
        "user_id", "session_id", "session_start", "session_end", "event_count"
    ).orderBy(F.asc_nulls_first("user_id"), F.asc_nulls_first("session_start"), "session_id")


def sessionize_events(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Every click with ``event_ts``, ``is_new_session``, ``session_number``
    and ``session_id`` under the same rule as :func:`user_sessions`."""
    rows = sessionize(clicks, "user_id", click_time(), gap_seconds=gap_minutes * 60)
    return rows.select(
        "user_id",
        "event_time",
        "event_type",
        "page",
        "event_ts",
        F.col("is_new_session").cast("int"),
        "session_number",
        "session_id",
    )


def sessionize_events_ties(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Every click with its session, like :func:`sessionize_events`, but with
    clicks of one time, and those without one, in order of their text, so that
    every run labels them alike."""
    columns = clicks.select("user_id", "event_time", "event_type", "page")
    return sessionize_in_order(columns, "user_id", click_time(), gap_seconds=gap_minutes * 60)


def event_gaps(clicks: DataFrame) -> DataFrame:
    """Every click with its parsed time, the same user's previous click time
    (time order, NULL times first) and the gap in whole seconds."""
    rows = previous_event_times(clicks, "user_id", click_time())
    return rows.select(
        "user_id",
        "event_time",
        "event_ts",
        "prev_ts",
        (F.unix_seconds("event_ts") - F.unix_seconds("prev_ts")).alias("gap_seconds"),
    )


def daily_active_users(clicks: DataFrame) -> DataFrame:
    """Per calendar day: clicks and distinct users."""
    timed = with_event_ts(clicks).where(F.col("event_ts").isNotNull())
    return timed.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.count("*").alias("clicks"), F.count_distinct("user_id").alias("active_users")
    )


def approx_daily_active_users(clicks: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per calendar day: exact clicks and a HyperLogLog++ estimate of the
    distinct users (relative standard deviation ``relative_sd``)."""
    timed = with_event_ts(clicks).where(F.col("event_ts").isNotNull())
    return timed.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.count("*").alias("clicks"),
        F.approx_count_distinct("user_id", relative_sd).cast("bigint").alias("users_estimate"),
    )


def _timed_sessions(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    sessions = session_table(clicks, "user_id", click_time(), gap_seconds=gap_minutes * 60)
    return sessions.where(F.col("session_start").isNotNull()).withColumn(
        "length_seconds", F.unix_seconds("session_end") - F.unix_seconds("session_start")
    )


def daily_session_stats(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per day of session start: sessions, distinct users, mean events per
    session and mean session length in seconds."""
    sessions = _timed_sessions(clicks, gap_minutes)
    return sessions.groupBy(F.to_date("session_start").alias("session_date")).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.avg("event_count").alias("avg_events"),
        F.avg("length_seconds").alias("avg_seconds"),
    )


def approx_session_duration_quantiles(
    clicks: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of session length in seconds (rank error about
    ``1 / accuracy`` of the sessions), one row per quantile."""
    sessions = _timed_sessions(clicks)
    summary = sessions.agg(
        F.percentile_approx("length_seconds", list(quantiles), accuracy).alias("values"),
        F.count("*").alias("sessions"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return summary.select(
        F.posexplode(qs).alias("i", "q"), "values", "sessions"
    ).select("q", F.col("values")[F.col("i")].cast("bigint").alias("seconds"), "sessions")


def page_transitions(clicks: DataFrame, gap_minutes: int = 30, chunk_seconds: int = 3600) -> DataFrame:
    """Counts of moves from one page to the next within sessions.

    Within a session, clicks are ordered by time, then page, then event type
    (NULLs first). Copies of a click are collapsed first with their count:
    ``n`` identical clicks in a row make ``n - 1`` moves from their page to
    itself. The distinct clicks are cut into time chunks so a very long
    session is not sorted in one task: moves inside a chunk come from
    ``lead``, and the move across a chunk boundary joins the chunk's last
    click to the next chunk's first click.
    """
    rows = sessionize_events(clicks, gap_minutes).where(F.col("event_ts").isNotNull())
    distinct = rows.groupBy("session_id", "event_ts", "page", "event_type").agg(F.count("*").alias("__n"))
    distinct = distinct.withColumn("__chunk", F.floor(F.unix_seconds("event_ts") / F.lit(chunk_seconds)))
    w = Window.partitionBy("session_id", "__chunk").orderBy(
        "event_ts", F.asc_nulls_first("page"), F.asc_nulls_first("event_type")
    )
    inner = (
        distinct.select(
            F.col("page").alias("from_page"),
            F.lead("page").over(w).alias("to_page"),
            F.lead(F.lit(1)).over(w).alias("__has_next"),
        )
        .where(F.col("__has_next").isNotNull())
        .select("from_page", "to_page", F.lit(1).cast("bigint").alias("__w"))
    )
    repeats = distinct.where(F.col("__n") > 1).select(
        F.col("page").alias("from_page"), F.col("page").alias("to_page"), (F.col("__n") - 1).alias("__w")
    )
    ends = distinct.groupBy("session_id", "__chunk").agg(
        F.min(F.struct("event_ts", "page", "event_type")).alias("__first"),
        F.max(F.struct("event_ts", "page", "event_type")).alias("__last"),
    )
    wc = Window.partitionBy("session_id").orderBy("__chunk")
    across = (
        ends.select(
            F.col("__last.page").alias("from_page"),
            F.lead("__first").over(wc).alias("__next"),
        )
        .where(F.col("__next").isNotNull())
        .select("from_page", F.col("__next.page").alias("to_page"), F.lit(1).cast("bigint").alias("__w"))
    )
    moves = inner.unionByName(repeats).unionByName(across)
    return moves.groupBy("from_page", "to_page").agg(F.sum("__w").cast("bigint").alias("moves"))


def landing_page_sessions(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per landing page (the page of a session's first click, ordered by
    time, then page and event type with NULLs first): sessions, mean clicks
    per session and mean session length in seconds. Clicks without a valid
    time are left out."""
    rows = sessionize_events(clicks, gap_minutes).where(F.col("event_ts").isNotNull())
    first = F.min(F.struct("event_ts", "page", "event_type"))
    sessions = rows.groupBy("session_id").agg(
        first.alias("__first"),
        F.count("*").alias("__clicks"),
        (F.unix_seconds(F.max("event_ts")) - F.unix_seconds(F.min("event_ts"))).alias("__seconds"),
    )
    return sessions.groupBy(F.col("__first.page").alias("landing_page")).agg(
        F.count("*").alias("sessions"),
        F.avg("__clicks").alias("avg_clicks"),
        F.avg("__seconds").alias("avg_seconds"),
    )


def conversion_funnel(clicks: DataFrame, steps: list[str] = FUNNEL_STEPS, gap_minutes: int = 30) -> DataFrame:
    """How many sessions reach each funnel step in order: step k is reached
    when an event of type ``steps[k]`` happens at or after the step k-1
    event. ``rate`` is relative to the first step."""
    rows = sessionize_events(clicks, gap_minutes).where(
        F.col("event_ts").isNotNull() & F.col("event_type").isin(steps)
    ).select("session_id", "event_type", "event_ts")
    reached = rows.where(F.col("event_type") == steps[0]).groupBy("session_id").agg(
        F.min("event_ts").alias("t1")
    )
    for i, step in enumerate(steps[1:], start=2):
        nxt = (
            rows.where(F.col("event_type") == step)
            .join(reached.select("session_id", F.col(f"t{i - 1}").alias("__prev")), "session_id")
            .where(F.col("event_ts") >= F.col("__prev"))
            .groupBy("session_id")
            .agg(F.min("event_ts").alias(f"t{i}"))
        )
        reached = reached.join(nxt, "session_id", "left")
    counts = reached.agg(*[F.count(f"t{i}").alias(f"n{i}") for i in range(1, len(steps) + 1)])
    stacked = F.array(
        *[
            F.struct(F.lit(i).alias("step"), F.lit(s).alias("event_type"), F.col(f"n{i}").alias("sessions"))
            for i, s in enumerate(steps, start=1)
        ]
    )
    return counts.select(F.inline(stacked), F.col("n1")).select(
        F.col("step").cast("int"),
        "event_type",
        F.col("sessions").cast("bigint"),
        F.when(F.col("n1") > 0, F.col("sessions") / F.col("n1")).alias("rate"),
    )


def weekly_retention_cohorts(clicks: DataFrame) -> DataFrame:
    """Users grouped by the Monday of their first click's week, and how many
    of each cohort click in each later week."""
    timed = with_event_ts(clicks).where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    user_weeks = timed.select(
        "user_id", F.to_date(F.date_trunc("week", "event_ts")).alias("week")
    ).distinct()
    by_user = Window.partitionBy("user_id")
    with_cohort = user_weeks.withColumn("cohort_week", F.min("week").over(by_user)).withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    counts = with_cohort.groupBy("cohort_week", "week_offset").agg(F.count("*").alias("active_users"))
    by_cohort = Window.partitionBy("cohort_week")
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(by_cohort)
    return counts.withColumn("cohort_size", size)


def user_activity_summary(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per user: clicks, sessions, first and last valid click time and
    distinct pages."""
    keyed = with_event_ts(clicks).select(
        "*",
        F.coalesce("user_id", F.lit("")).alias("__k"),
        F.col("user_id").isNull().alias("__kn"),
    )
    activity = keyed.groupBy("__k", "__kn").agg(
        F.count("*").alias("clicks"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count_distinct("page").alias("pages"),
    )
    sessions = session_table(clicks, "user_id", click_time(), gap_seconds=gap_minutes * 60)
    per_user = sessions.groupBy(
        F.coalesce("user_id", F.lit("")).alias("__k"), F.col("user_id").isNull().alias("__kn")
    ).agg(F.count("*").alias("sessions"))
    user = F.when(F.col("__kn"), F.lit(None).cast("string")).otherwise(F.col("__k"))
    return activity.join(per_user, ["__k", "__kn"], "left").select(
        user.alias("user_id"),
        "clicks",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        "first_ts",
        "last_ts",
        "pages",
    )


def click_log_typed(clicks: DataFrame) -> DataFrame:
    """Clicks with a valid time as a typed table: ``user_id, event_ts,
    event_type, page, event_date``."""
    return with_event_ts(clicks).where(F.col("event_ts").isNotNull()).select(
        "user_id", "event_ts", "event_type", "page", F.to_date("event_ts").alias("event_date")
    )


def click_log_quarantine(clicks: DataFrame) -> DataFrame:
    """Clicks without a valid time, with their raw columns."""
    return with_event_ts(clicks).where(F.col("event_ts").isNull()).drop("event_ts")


# Reference SQL (DuckDB dialect) over a table named user_events.
_TS = "try_strptime(event_time, '%Y-%m-%dT%H:%M:%S')"
_STRICT = "regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')"
CLICK_TS_SQL = f"CASE WHEN {_STRICT} THEN {_TS} END"

SESSIONIZED_CLICKS_SQL = f"""
WITH e AS (
  SELECT user_id, event_time, event_type, page, {CLICK_TS_SQL} AS event_ts FROM user_events
), g AS (
  SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts NULLS FIRST) AS prev_ts FROM e
), f AS (
  SELECT *, CASE WHEN event_ts IS NULL OR prev_ts IS NULL
                   OR epoch(event_ts) - epoch(prev_ts) > {{gap}} THEN 1 ELSE 0 END AS is_new FROM g
), n AS (
  SELECT *, CAST(sum(is_new) OVER (PARTITION BY user_id ORDER BY event_ts NULLS FIRST, is_new DESC
                                  ROWS UNBOUNDED PRECEDING) AS BIGINT) AS session_number FROM f
)
"""


def _sessions_sql(gap_seconds: int) -> str:
    return SESSIONIZED_CLICKS_SQL.replace("{gap}", str(gap_seconds)) + """
SELECT user_id, concat_ws('-', user_id, CAST(session_number AS VARCHAR)) AS session_id,
       min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS event_count
FROM n GROUP BY user_id, session_number
"""


USER_SESSIONS_SQL = _sessions_sql(1800)
USER_SESSIONS_GAP10_SQL = _sessions_sql(600)

SESSIONIZE_EVENTS_SQL = SESSIONIZED_CLICKS_SQL.replace("{gap}", str(1800)) + """
SELECT user_id, event_time, event_type, page, event_ts, CAST(is_new AS INTEGER) AS is_new_session,
       session_number, concat_ws('-', user_id, CAST(session_number AS VARCHAR)) AS session_id
FROM n
"""

_TOTAL_ORDER = "event_ts NULLS FIRST, event_time NULLS FIRST, event_type NULLS FIRST, page NULLS FIRST"
SESSIONIZE_EVENTS_TIES_SQL = f"""
WITH e AS (SELECT user_id, event_time, event_type, page, {CLICK_TS_SQL} AS event_ts FROM user_events),
g AS (SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY {_TOTAL_ORDER}) AS prev_ts,
             row_number() OVER (PARTITION BY user_id ORDER BY {_TOTAL_ORDER}) AS place FROM e),
f AS (SELECT *, CASE WHEN event_ts IS NULL OR prev_ts IS NULL
                       OR epoch(event_ts) - epoch(prev_ts) > 1800 THEN 1 ELSE 0 END AS is_new_session FROM g),
n AS (SELECT *, CAST(sum(is_new_session) OVER (PARTITION BY user_id ORDER BY place) AS BIGINT) AS session_number FROM f)
SELECT user_id, event_time, event_type, page, event_ts, is_new_session, session_number,
       concat_ws('-', user_id, CAST(session_number AS VARCHAR)) AS session_id
FROM n
"""

EVENT_GAPS_SQL = f"""
WITH e AS (SELECT user_id, event_time, {CLICK_TS_SQL} AS event_ts FROM user_events)
SELECT user_id, event_time, event_ts,
       lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts NULLS FIRST) AS prev_ts,
       CAST(epoch(event_ts) - epoch(lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts NULLS FIRST)) AS BIGINT) AS gap_seconds
FROM e
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(ts AS DATE) AS event_date, count(*) AS clicks, count(DISTINCT user_id) AS active_users
FROM (SELECT user_id, {CLICK_TS_SQL} AS ts FROM user_events) WHERE ts IS NOT NULL GROUP BY 1
"""

DAILY_SESSION_STATS_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL})
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions, count(DISTINCT user_id) AS users,
       avg(event_count) AS avg_events, avg(epoch(session_end) - epoch(session_start)) AS avg_seconds
FROM s WHERE session_start IS NOT NULL GROUP BY 1
"""

PAGE_TRANSITIONS_SQL = SESSIONIZED_CLICKS_SQL.replace("{gap}", str(1800)) + """
, t AS (
  SELECT page AS from_page,
         lead(page) OVER (PARTITION BY user_id, session_number
                          ORDER BY event_ts, page NULLS FIRST, event_type NULLS FIRST) AS to_page,
         lead(1) OVER (PARTITION BY user_id, session_number
                       ORDER BY event_ts, page NULLS FIRST, event_type NULLS FIRST) AS has_next
  FROM n WHERE event_ts IS NOT NULL
)
SELECT from_page, to_page, count(*) AS moves FROM t WHERE has_next IS NOT NULL GROUP BY 1, 2
"""

CONVERSION_FUNNEL_SQL = SESSIONIZED_CLICKS_SQL.replace("{gap}", str(1800)) + """
, r AS (SELECT user_id, session_number, event_type, event_ts FROM n WHERE event_ts IS NOT NULL),
s1 AS (SELECT user_id, session_number, min(event_ts) AS t FROM r WHERE event_type = 'view' GROUP BY 1, 2),
s2 AS (SELECT r.user_id, r.session_number, min(r.event_ts) AS t FROM r JOIN s1
         ON r.user_id IS NOT DISTINCT FROM s1.user_id AND r.session_number = s1.session_number
       WHERE r.event_type = 'add_to_cart' AND r.event_ts >= s1.t GROUP BY 1, 2),
s3 AS (SELECT r.user_id, r.session_number, min(r.event_ts) AS t FROM r JOIN s2
         ON r.user_id IS NOT DISTINCT FROM s2.user_id AND r.session_number = s2.session_number
       WHERE r.event_type = 'checkout' AND r.event_ts >= s2.t GROUP BY 1, 2),
s4 AS (SELECT r.user_id, r.session_number, min(r.event_ts) AS t FROM r JOIN s3
         ON r.user_id IS NOT DISTINCT FROM s3.user_id AND r.session_number = s3.session_number
       WHERE r.event_type = 'purchase' AND r.event_ts >= s3.t GROUP BY 1, 2),
c AS (SELECT (SELECT count(*) FROM s1) AS n1, (SELECT count(*) FROM s2) AS n2,
             (SELECT count(*) FROM s3) AS n3, (SELECT count(*) FROM s4) AS n4)
SELECT 1 AS step, 'view' AS event_type, n1 AS sessions, CASE WHEN n1 > 0 THEN n1 / n1 END AS rate FROM c
UNION ALL SELECT 2, 'add_to_cart', n2, CASE WHEN n1 > 0 THEN n2 / n1 END FROM c
UNION ALL SELECT 3, 'checkout', n3, CASE WHEN n1 > 0 THEN n3 / n1 END FROM c
UNION ALL SELECT 4, 'purchase', n4, CASE WHEN n1 > 0 THEN n4 / n1 END FROM c
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH uw AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week
  FROM (SELECT user_id, {CLICK_TS_SQL} AS ts FROM user_events)
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
), c AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY 1),
cs AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((uw.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS active_users, any_value(cs.cohort_size) AS cohort_size
FROM uw JOIN c USING (user_id) JOIN cs USING (cohort_week)
GROUP BY 1, 2
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL}),
ps AS (SELECT user_id, count(*) AS sessions FROM s GROUP BY 1),
a AS (SELECT user_id, count(*) AS clicks, min(ts) AS first_ts, max(ts) AS last_ts,
             count(DISTINCT page) AS pages
      FROM (SELECT *, {CLICK_TS_SQL} AS ts FROM user_events) GROUP BY 1)
SELECT a.user_id, a.clicks, coalesce(ps.sessions, 0) AS sessions, a.first_ts, a.last_ts, a.pages
FROM a LEFT JOIN ps ON a.user_id IS NOT DISTINCT FROM ps.user_id
"""

CLICK_LOG_TO_PARQUET_SQL = f"""
SELECT user_id, ts AS event_ts, event_type, page, CAST(ts AS DATE) AS event_date
FROM (SELECT *, {CLICK_TS_SQL} AS ts FROM user_events) WHERE ts IS NOT NULL
"""


def page_rank(clicks: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """PageRank of pages over the weighted graph of in-session moves (both
    pages known; self-moves kept): ``page, rank`` summing to 1."""
    from batchworks.operators.graph import page_rank as rank_pages

    moves = page_transitions(clicks).where(F.col("from_page").isNotNull() & F.col("to_page").isNotNull())
    edges = moves.select(F.col("from_page").alias("src"), F.col("to_page").alias("dst"), F.col("moves").alias("weight"))
    return rank_pages(edges, damping=damping, tolerance=tolerance)


def new_vs_returning_users(clicks: DataFrame) -> DataFrame:
    """Per day: active users split into those on their first active day and
    returning ones (valid times and non-NULL users only)."""
    timed = with_event_ts(clicks).where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    user_days = timed.select("user_id", F.to_date("event_ts").alias("event_date")).distinct()
    first_day = F.min("event_date").over(Window.partitionBy("user_id"))
    flagged = user_days.withColumn("__new", F.col("event_date") == first_day)
    return flagged.groupBy("event_date").agg(
        F.count("*").alias("active_users"),
        F.count(F.when(F.col("__new"), 1)).alias("new_users"),
        F.count(F.when(~F.col("__new"), 1)).alias("returning_users"),
    )


NEW_VS_RETURNING_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS event_date
           FROM (SELECT user_id, {CLICK_TS_SQL} AS ts FROM user_events)
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT user_id, min(event_date) AS first_day FROM d GROUP BY 1)
SELECT event_date, count(*) AS active_users,
       count(*) FILTER (WHERE event_date = first_day) AS new_users,
       count(*) FILTER (WHERE event_date <> first_day) AS returning_users
FROM d JOIN f USING (user_id) GROUP BY 1
"""

LANDING_PAGE_SESSIONS_SQL = SESSIONIZED_CLICKS_SQL.replace("{gap}", str(1800)) + """
, s AS (
  SELECT user_id, session_number,
         first(page ORDER BY event_ts, page NULLS FIRST, event_type NULLS FIRST) AS landing,
         count(*) AS clicks, epoch(max(event_ts)) - epoch(min(event_ts)) AS seconds
  FROM n WHERE event_ts IS NOT NULL GROUP BY 1, 2
)
SELECT landing AS landing_page, count(*) AS sessions, avg(clicks) AS avg_clicks, avg(seconds) AS avg_seconds
FROM s GROUP BY 1
"""
