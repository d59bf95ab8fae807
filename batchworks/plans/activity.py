"""Reports on when users are active: sessions open at once, users over rolling
days, and session time by the profile in force.

Sessions are those of ``clicks.user_sessions`` with a start and an end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchworks.operators.as_of import join_as_of
from batchworks.operators.sessions import session_table
from batchworks.plans.clicks import CLICK_TS_SQL, USER_SESSIONS_SQL, click_time, with_event_ts
from batchworks.plans.profiles import CLICKS_WITH_PROFILE_AT_TIME_SQL, cleanse_profiles


def _sessions(clicks: DataFrame, gap_minutes: int) -> DataFrame:
    return session_table(clicks, "user_id", click_time(), gap_seconds=gap_minutes * 60).where(F.col("session_start").isNotNull())


def peak_concurrent_sessions(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``day, sessions, peak_sessions, peak_time``: per UTC day the sessions open at
    any time, the most that were open in one second, and the first such second.
    Both ends of a session count as open.

    Starts and ends are summed per second before they are shuffled. Each day is
    then swept by itself, from the number of sessions that earlier days left
    open, so no task sees more than a day's seconds.
    """
    sessions = _sessions(clicks, gap_minutes).select("session_start", "session_end")
    opened = sessions.select(F.col("session_start").alias("at"), F.lit(1).alias("step"))
    closed = sessions.select((F.col("session_end") + F.expr("INTERVAL 1 SECOND")).alias("at"), F.lit(-1).alias("step"))
    days = sessions.select(F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end"))).alias("day"))
    touched = days.groupBy("day").agg(F.count("*").alias("sessions"))
    midnights = touched.select(F.col("day").cast("timestamp").alias("at"), F.lit(0).alias("step"))
    steps = opened.unionByName(closed).unionByName(midnights).groupBy("at").agg(F.sum("step").alias("step")).withColumn("day", F.to_date("at"))
    # One row per day, so this window is small however many sessions there are.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = steps.groupBy("day").agg(F.sum("step").alias("net")).select("day", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    running = F.sum("step").over(Window.partitionBy("day").orderBy("at"))
    peak = F.max(F.struct(F.col("running").alias("open"), (-F.unix_seconds("at")).alias("before"))).alias("peak")
    peaks = steps.withColumn("running", running).groupBy("day").agg(peak)
    return touched.join(peaks, "day").join(carried, "day").select(
        "day",
        "sessions",
        (F.col("peak.open") + F.col("carried")).alias("peak_sessions"),
        F.timestamp_seconds(-F.col("peak.before")).alias("peak_time"),
    )


def rolling_active_users(clicks: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """``day, users_1d, users_7d, users_28d``: exact distinct users of the days that
    end with each day, from the first click's day to the last one's, where the
    longest span has any.

    An active day makes its user count for a span's length, or until the next
    active day takes over. Only these beginnings and ends are summed, so no
    click is copied into every span that it belongs to.
    """
    active = with_event_ts(clicks).where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    user_days = active.select("user_id", F.to_date("event_ts").alias("day")).distinct()
    following = user_days.withColumn("next", F.lead("day").over(Window.partitionBy("user_id").orderBy("day")))
    names = [f"users_{n}d" for n in spans]
    ends = [F.struct(F.least(F.date_add("day", n), "next").alias("day"), *[F.lit(-int(m == n)).alias(c) for m, c in zip(spans, names, strict=True)]) for n in spans]
    begin = F.struct("day", *[F.lit(1).alias(c) for c in names])
    steps = following.select(F.inline(F.array(begin, *ends))).groupBy("day").agg(*[F.sum(c).alias(c) for c in names])
    bounds = user_days.agg(F.min("day").alias("low"), F.max("day").alias("high")).where(F.col("low").isNotNull())
    calendar = bounds.select(F.explode(F.sequence("low", "high")).alias("day"))
    # One row per day of the calendar.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in names]
    return calendar.join(steps, "day", "left").select("day", *totals).where(F.col(names[spans.index(max(spans))]) > 0)


def sessions_by_profile_state(clicks: DataFrame, profiles: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``user_id, session_id, piece_start, piece_end, seconds, status, city``: each
    session cut where the user's profile changes, with the profile in force.

    A user's sessions do not overlap, so each profile time lies in one session at
    most: the last that starts before it. Both lookups are as-of joins, which
    spread a user with very many sessions or changes over time slots.
    """
    sessions = _sessions(clicks, gap_minutes).select("user_id", "session_id", "session_start", "session_end")
    history = cleanse_profiles(profiles).where(F.col("user_id").isNotNull() & F.col("updated_ts").isNotNull())
    changes = history.select("user_id", "updated_ts").distinct()
    placed = join_as_of(changes, sessions, "user_id", "updated_ts", "session_start", ["session_id", "session_end"])
    inside = (F.col("updated_ts") > F.col("state.session_start")) & (F.col("updated_ts") < F.col("state.session_end"))
    cuts = placed.where(inside).select("user_id", "state.session_id", F.col("updated_ts").alias("piece_start"), "state.session_end")
    starts = sessions.withColumnRenamed("session_start", "piece_start").unionByName(cuts)
    following = F.lead("piece_start").over(Window.partitionBy("user_id", "session_id").orderBy("piece_start"))
    pieces = starts.withColumn("piece_end", F.coalesce(following, "session_end"))
    found = join_as_of(pieces, history, "user_id", "piece_start", "updated_ts", ["source", "status", "city"])
    seconds = F.unix_seconds("piece_end") - F.unix_seconds("piece_start")
    return found.select("user_id", "session_id", "piece_start", "piece_end", seconds.alias("seconds"), "state.status", "state.city")


# Reference SQL (DuckDB dialect), by direct comparison of every pair.
PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH s AS (SELECT session_start AS a, session_end AS b FROM ({USER_SESSIONS_SQL}) WHERE session_start IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS TIMESTAMP) AS day FROM s),
n AS (SELECT day, count(*) AS sessions FROM d GROUP BY 1),
t AS (SELECT day AS moment FROM n UNION SELECT a FROM s),
o AS (SELECT t.moment, count(*) AS active FROM t JOIN s ON t.moment BETWEEN s.a AND s.b GROUP BY 1),
p AS (SELECT date_trunc('day', moment) AS day, max(active) AS peak_sessions, arg_max(moment, (active, -epoch(moment))) AS peak_time FROM o GROUP BY 1)
SELECT CAST(n.day AS DATE) AS day, sessions, peak_sessions, peak_time FROM n JOIN p ON n.day = p.day
"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS active FROM (SELECT user_id, {CLICK_TS_SQL} AS ts FROM user_events)
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(active), max(active), INTERVAL 1 DAY)) AS DATE) AS day FROM u)
SELECT day, count(DISTINCT user_id) FILTER (WHERE active = day) AS users_1d,
       count(DISTINCT user_id) FILTER (WHERE active > day - 7) AS users_7d, count(DISTINCT user_id) AS users_28d
FROM d JOIN u ON active <= day AND active > day - 28 GROUP BY 1
"""

_PROFILE_VERSIONS_SQL = CLICKS_WITH_PROFILE_AT_TIME_SQL[CLICKS_WITH_PROFILE_AT_TIME_SQL.index("p AS (") : CLICKS_WITH_PROFILE_AT_TIME_SQL.index("SELECT c.user_id")]
SESSIONS_BY_PROFILE_STATE_SQL = f"""
WITH {_PROFILE_VERSIONS_SQL}, s AS (SELECT * FROM ({USER_SESSIONS_SQL}) WHERE session_start IS NOT NULL),
t AS (SELECT user_id, session_id, session_start AS piece_start, session_end FROM s
      UNION SELECT s.user_id, session_id, since, session_end FROM s JOIN best USING (user_id)
      WHERE since > session_start AND since < session_end),
c AS (SELECT *, coalesce(lead(piece_start) OVER (PARTITION BY user_id, session_id ORDER BY piece_start), session_end) AS piece_end FROM t)
SELECT c.user_id, session_id, piece_start, piece_end, CAST(epoch(piece_end) - epoch(piece_start) AS BIGINT) AS seconds, b.status, b.city
FROM c ASOF LEFT JOIN best b ON c.user_id = b.user_id AND c.piece_start >= b.since
"""
