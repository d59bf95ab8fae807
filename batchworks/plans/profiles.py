"""Profile change-log jobs over ``profile_updates`` (``user_id, email, city,
status, updated_at, source``, all text as delivered).

Field rules: trimming removes outer U+0020 spaces only; email is trimmed and
lower-cased, empty becomes NULL; city is trimmed, lower-cased and capitalized
after each space; status is trimmed and lower-cased, empty or NULL becomes
``unknown``; source is trimmed and lower-cased; ``updated_at`` counts only
when exactly ``yyyy-MM-dd HH:mm:ss`` and valid. The latest record of a user
has the greatest time, then the greatest cleansed source; NULLs lose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchworks.functions.cleanse import (
    CLICK_TIME_FORMAT,
    PROFILE_TIME_FORMAT,
    lower_trim,
    nonblank_or,
    parse_strict_time,
    title_case,
)
from batchworks.operators.as_of import join_as_of
from batchworks.operators.graph import connected_components
from batchworks.operators.latest import latest_per_key

PROFILE_COLUMNS = ["user_id", "email", "city", "status", "source", "updated_at"]


def cleanse_profiles(profiles: DataFrame) -> DataFrame:
    """Apply the field rules to every row: ``user_id, email, city, status,
    source, updated_ts``. Idempotent."""
    email = lower_trim("email")
    return profiles.select(
        "user_id",
        F.when(email != "", email).alias("email"),
        title_case("city").alias("city"),
        nonblank_or("status", "unknown").alias("status"),
        lower_trim("source").alias("source"),
        parse_strict_time("updated_at", PROFILE_TIME_FORMAT).alias("updated_ts"),
    )


def render_latest(df: DataFrame) -> DataFrame:
    """Cleansed winners in the output layout, ``updated_at`` as text."""
    return df.select(
        "user_id",
        "email",
        "city",
        "status",
        "source",
        F.date_format("updated_ts", PROFILE_TIME_FORMAT).alias("updated_at"),
    )


def latest_cleansed(cleansed: DataFrame) -> DataFrame:
    """One winner per user among cleansed rows (``updated_ts`` kept). Full
    ties go to the greatest email, city and status, so reruns agree."""
    return latest_per_key(
        cleansed,
        ["user_id"],
        order=["updated_ts", "source"],
        payload=["updated_ts", "source", "email", "city", "status"],
    )


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Cleansed latest record per user, whole row (no backfill of NULLs),
    ``updated_at`` re-rendered as ``yyyy-MM-dd HH:mm:ss``; ordered by user.
    Applying it to its own output changes nothing."""
    return render_latest(latest_cleansed(cleanse_profiles(profiles))).orderBy(
        F.asc_nulls_first("user_id")
    )


def profile_change_counts(profiles: DataFrame) -> DataFrame:
    """Per user: change rows, distinct cleansed emails and cities, and the
    first and last valid update time."""
    c = cleanse_profiles(profiles)
    return c.groupBy("user_id").agg(
        F.count("*").alias("changes"),
        F.count_distinct("email").alias("emails"),
        F.count_distinct("city").alias("cities"),
        F.min("updated_ts").alias("first_update"),
        F.max("updated_ts").alias("last_update"),
    )


def shared_emails(profiles: DataFrame) -> DataFrame:
    """Cleansed emails held by two or more users: ``email, users, rows``."""
    c = cleanse_profiles(profiles).where(F.col("email").isNotNull() & F.col("user_id").isNotNull())
    return (
        c.groupBy("email")
        .agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("rows"))
        .where(F.col("users") >= 2)
    )


def identity_clusters(profiles: DataFrame) -> DataFrame:
    """Users linked, directly or through others, by sharing a cleansed email:
    ``user_id, cluster_id`` (least user id of the cluster), ``cluster_size``.

    Users and emails form one bipartite graph (ids prefixed so a user and an
    email cannot collide); its connected components are the clusters. Email
    vertices start with a label above every user label, so the least label
    of a component is always a user id. No pairs of users are ever formed,
    so an email shared by a huge number of users costs one edge per user.
    """
    c = cleanse_profiles(profiles).where(F.col("user_id").isNotNull())
    user_vertex = F.concat(F.lit("u:"), "user_id")
    users = c.select(user_vertex.alias("id"), user_vertex.alias("label"))
    edges = c.where(F.col("email").isNotNull()).select(
        user_vertex.alias("src"), F.concat(F.lit("e:"), "email").alias("dst")
    ).distinct()
    vertices = users.unionByName(edges.select(F.col("dst").alias("id"), F.lit("v").alias("label")))
    labels = connected_components(vertices, edges)
    members = labels.where(F.col("id").startswith("u:")).select(
        F.substring("id", 3, 1 << 30).alias("user_id"),
        F.substring("label", 3, 1 << 30).alias("cluster_id"),
    )
    sizes = members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return members.join(sizes, "cluster_id").select("user_id", "cluster_id", "cluster_size")


def profile_history_scd2(profiles: DataFrame, chunk_days: int = 1) -> DataFrame:
    """Each user's versions with validity intervals: one version per distinct
    valid update time (the winner at that time), ``valid_to`` the next
    version's start, ``is_current`` on the last one.

    The next start is found per (user, day) with ``lead`` and, for a day's
    last version, from a small per-day table, so a user with a very long
    history is not sorted in one task.
    """
    c = cleanse_profiles(profiles).where(F.col("updated_ts").isNotNull())
    versions = latest_per_key(
        c,
        ["user_id", "updated_ts"],
        order=["source"],
        payload=["source", "email", "city", "status"],
    ).withColumnRenamed("updated_ts", "valid_from")
    keyed = versions.select(
        "*",
        F.coalesce("user_id", F.lit("")).alias("__k"),
        F.col("user_id").isNull().alias("__kn"),
        F.floor(F.unix_date(F.to_date("valid_from")) / F.lit(chunk_days)).alias("__c"),
    )
    firsts = keyed.groupBy("__k", "__kn", "__c").agg(F.min("valid_from").alias("__first"))
    wc = Window.partitionBy("__k", "__kn").orderBy("__c")
    next_chunk = firsts.select(
        "__k", "__kn", "__c", F.lead("__first").over(wc).alias("__next_chunk_first")
    )
    wr = Window.partitionBy("__k", "__kn", "__c").orderBy("valid_from")
    valid_to = F.coalesce(F.lead("valid_from").over(wr), F.col("__next_chunk_first"))
    return (
        keyed.join(next_chunk, ["__k", "__kn", "__c"])
        .withColumn("valid_to", valid_to)
        .select(
            "user_id",
            "email",
            "city",
            "status",
            "source",
            "valid_from",
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def clicks_by_city(clicks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Clicks and distinct users per city of each user's latest profile;
    clicks of users without a profile count under a NULL city."""
    latest = latest_cleansed(cleanse_profiles(profiles)).where(F.col("user_id").isNotNull())
    per_user = clicks.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("*").alias("clicks")
    )
    return (
        per_user.join(latest.select("user_id", "city"), "user_id", "left")
        .groupBy("city")
        .agg(F.sum("clicks").cast("bigint").alias("clicks"), F.count("*").alias("users"))
    )


def users_without_profile(clicks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users who click but have no row in the change log: ``user_id, clicks``."""
    per_user = clicks.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("*").alias("clicks")
    )
    known = profiles.where(F.col("user_id").isNotNull()).select("user_id")
    return per_user.join(known, "user_id", "left_anti")


# Reference SQL (DuckDB dialect) over a table named profile_updates.
_PROFILE_STRICT = "regexp_full_match(updated_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')"
CLEANSED_PROFILES_SQL = f"""
SELECT user_id,
       nullif(lower(trim(email, ' ')), '') AS email,
       CASE WHEN city IS NULL THEN NULL ELSE array_to_string(
         [upper(w[1]) || w[2:] for w in string_split(lower(trim(city, ' ')), ' ')], ' ') END AS city,
       coalesce(nullif(lower(trim(status, ' ')), ''), 'unknown') AS status,
       lower(trim(source, ' ')) AS source,
       CASE WHEN {_PROFILE_STRICT} THEN try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') END AS updated_ts
FROM profile_updates
"""

CLEANSE_PROFILES_SQL = CLEANSED_PROFILES_SQL

LATEST_PROFILES_SQL = f"""
WITH c AS ({CLEANSED_PROFILES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_ts DESC NULLS LAST,
                                   source DESC NULLS LAST, email DESC NULLS LAST,
                                   city DESC NULLS LAST, status DESC NULLS LAST) AS rn FROM c)
SELECT user_id, email, city, status, source, strftime(updated_ts, '%Y-%m-%d %H:%M:%S') AS updated_at
FROM r WHERE rn = 1
"""

PROFILE_CHANGE_COUNTS_SQL = f"""
WITH c AS ({CLEANSED_PROFILES_SQL})
SELECT user_id, count(*) AS changes, count(DISTINCT email) AS emails, count(DISTINCT city) AS cities,
       min(updated_ts) AS first_update, max(updated_ts) AS last_update
FROM c GROUP BY user_id
"""

SHARED_EMAILS_SQL = f"""
WITH c AS ({CLEANSED_PROFILES_SQL})
SELECT email, count(DISTINCT user_id) AS users, count(*) AS rows
FROM c WHERE email IS NOT NULL AND user_id IS NOT NULL
GROUP BY email HAVING count(DISTINCT user_id) >= 2
"""

USERS_WITHOUT_PROFILE_SQL = """
SELECT user_id, count(*) AS clicks FROM user_events
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM profile_updates WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

CLICKS_BY_CITY_SQL = f"""
WITH l AS ({LATEST_PROFILES_SQL})
SELECT l.city, count(*) AS clicks, count(DISTINCT e.user_id) AS users
FROM user_events e LEFT JOIN l ON e.user_id = l.user_id
WHERE e.user_id IS NOT NULL GROUP BY l.city
"""


def status_transitions(profiles: DataFrame) -> DataFrame:
    """How often a user's status moves from one value to another between
    consecutive versions of the profile history (unchanged steps included):
    ``from_status, to_status, transitions, users``."""
    history = profile_history_scd2(profiles)
    keyed = history.select(
        "user_id",
        "valid_from",
        "valid_to",
        "status",
        F.coalesce("user_id", F.lit("")).alias("__k"),
        F.col("user_id").isNull().alias("__kn"),
    )
    prev = keyed.select("__k", "__kn", F.col("valid_to").alias("__at"), F.col("status").alias("from_status"))
    nxt = keyed.select("__k", "__kn", F.col("valid_from").alias("__at"), F.col("status").alias("to_status"), "user_id")
    steps = prev.join(nxt, ["__k", "__kn", "__at"])
    return steps.groupBy("from_status", "to_status").agg(
        F.count("*").alias("transitions"), F.count_distinct("user_id").alias("users")
    )


STATUS_TRANSITIONS_SQL = f"""
WITH c AS ({CLEANSED_PROFILES_SQL}),
v AS (SELECT user_id, updated_ts, status,
             row_number() OVER (PARTITION BY user_id, updated_ts ORDER BY source DESC NULLS LAST,
                                email DESC NULLS LAST, city DESC NULLS LAST, status DESC NULLS LAST) AS rn
      FROM c WHERE updated_ts IS NOT NULL),
h AS (SELECT user_id, status AS to_status,
             lag(status) OVER (PARTITION BY user_id ORDER BY updated_ts) AS from_status,
             lag(updated_ts) OVER (PARTITION BY user_id ORDER BY updated_ts) AS prev_ts
      FROM v WHERE rn = 1)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT user_id) AS users
FROM h WHERE prev_ts IS NOT NULL GROUP BY 1, 2
"""


def clicks_with_profile_at_time(clicks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every click with a valid time, and the user's profile as it was then:
    ``user_id, event_ts, event_type, page, profile_since, status, city``. Later
    profile changes never alter an earlier click. Clicks without a user, or
    before the user's first profile, have NULL in the last three columns."""
    timed = clicks.select("user_id", parse_strict_time("event_time", CLICK_TIME_FORMAT).alias("event_ts"), "event_type", "page")
    history = cleanse_profiles(profiles).select("user_id", "updated_ts", "source", "status", "city")
    found = join_as_of(
        timed.where(F.col("event_ts").isNotNull()), history, "user_id", "event_ts", "updated_ts", ["source", "status", "city"]
    )
    return found.select(
        "user_id", "event_ts", "event_type", "page", F.col("state.updated_ts").alias("profile_since"), "state.status", "state.city"
    )


CLICKS_WITH_PROFILE_AT_TIME_SQL = r"""
WITH c AS (
  SELECT user_id, event_type, page, CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
    THEN TRY_CAST(event_time AS TIMESTAMP) END AS event_ts
  FROM user_events
), p AS (
  SELECT user_id, CASE WHEN regexp_full_match(updated_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    THEN TRY_CAST(updated_at AS TIMESTAMP) END AS since,
    lower(trim(source, ' ')) AS source, coalesce(nullif(lower(trim(status, ' ')), ''), 'unknown') AS status,
    array_to_string(list_transform(string_split(lower(trim(city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city
  FROM profile_updates
), best AS (
  SELECT user_id, since, status, city FROM p WHERE user_id IS NOT NULL AND since IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, since
    ORDER BY source DESC NULLS LAST, status DESC NULLS LAST, city DESC NULLS LAST) = 1
)
SELECT c.user_id, c.event_ts, c.event_type, c.page, b.since AS profile_since, b.status, b.city
FROM c ASOF LEFT JOIN best b ON c.user_id = b.user_id AND c.event_ts >= b.since
WHERE c.event_ts IS NOT NULL
"""
