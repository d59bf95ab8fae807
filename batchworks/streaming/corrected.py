"""Streams whose results late rows may still correct.

Spark's own stream state drops what comes behind the watermark. These jobs keep
what they have seen in tables keyed by event, hour or user instead, so a row
counts however late it is read, and each micro-batch rewrites only the parts
that its keys touch. Spark keeps no state but the position in the input. A
micro-batch that is run again after a stop starts from the tables as they were
before it.

Each function drains what is available, then returns the result as a batch
DataFrame; calling it again with the same ``run_dir`` goes on from there.
``close_at_end`` also returns what is still open, as at the end of the stream,
without closing it for later runs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchworks.functions.cleanse import CLICK_TIME_FORMAT, parse_strict_time
from batchworks.plans import app_events
from batchworks.sources.tables import TABLE_SCHEMAS
from batchworks.sources.workspace import path_exists
from batchworks.streaming.common import drain, table_stream
from batchworks.streaming.keyed_table import KeyedTable

HOUR_COUNTS = "window_start timestamp, event_type string, user_id string, n bigint"
HOUR_REPORT = "window_start timestamp, window_end timestamp, event_type string, events bigint, users bigint"
HOUR_VISITS = "window_start timestamp, upload_no int, user_id string, clicks bigint"
HOUR_VERSIONS = "window_start timestamp, upload_no int, clicks bigint, users bigint, replaced_by int"


def _event_ts() -> Column:
    return parse_strict_time("event_time", CLICK_TIME_FORMAT)


class Clock:
    """The latest event time that earlier micro-batches have read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self, below: int | None = None) -> datetime | None:
        if not path_exists(self.spark, self.path):
            return None
        seen = self.spark.read.schema("latest timestamp, v long").parquet(self.path)
        return (seen if below is None else seen.where(F.col("v") < below)).agg(F.max("latest")).first()[0]

    def advance(self, times: DataFrame, batch_id: int) -> None:
        """``times`` has the micro-batch's event times in its only column."""
        latest = times.agg(F.max(times.columns[0]).alias("latest"))
        latest.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/v={batch_id}")


def _replaced(keys: list[str], new_rows: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Stored rows with those of the changed keys computed anew."""

    def combine(stored: DataFrame, changed: DataFrame) -> DataFrame:
        return stored.join(changed.select(*keys), keys, "left_anti").unionByName(new_rows(changed))

    return combine


def dedupe_app_events(spark: SparkSession, source: str, run_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """First arrival of each event id, as in the batch job. Later deliveries are
    checked against the stored events, so they are dropped after any time, and
    an earlier arrival that is read later takes the stored one's place."""
    events = KeyedTable(spark, f"{run_dir}/events", TABLE_SCHEMAS["app_events"], ["event_id"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        firsts = app_events.dedupe_app_events(batch).persist()
        events.merge(firsts, batch_id, lambda stored, new: app_events.dedupe_app_events(stored.unionByName(new)))
        firsts.unpersist()

    stream = table_stream(spark, source, "app_events", max_files_per_trigger)
    drain(stream.writeStream.foreachBatch(publish), f"{run_dir}/checkpoint")
    return events.read()


def _hour_report(counts: DataFrame) -> DataFrame:
    hours = counts.groupBy("window_start", "event_type").agg(F.sum("n").cast("bigint").alias("events"), F.count("user_id").alias("users"))
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    return hours.select("window_start", end.alias("window_end"), "event_type", "events", "users")


def hourly_event_counts(
    spark: SparkSession,
    source: str,
    run_dir: str,
    lateness: timedelta = timedelta(days=4),
    close_at_end: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Events and distinct users per hour and event type, each event once by its
    first arrival. An hour is published when the latest event time has passed
    its end by ``lateness``, and again whenever a later row changes it: a new
    first arrival adds to its hour and is taken from the hour of the old one."""
    events = KeyedTable(spark, f"{run_dir}/events", TABLE_SCHEMAS["app_events"], ["event_id"])
    counts = KeyedTable(spark, f"{run_dir}/counts", HOUR_COUNTS, ["window_start"])
    published = KeyedTable(spark, f"{run_dir}/windows", HOUR_REPORT, ["window_start"])
    clock = Clock(spark, f"{run_dir}/clock")

    def contributions(rows: DataFrame, sign: int) -> DataFrame:
        hour = F.date_trunc("hour", _event_ts()).alias("window_start")
        return rows.select(hour, "event_type", "user_id", F.lit(sign).cast("bigint").alias("n")).where(F.col("window_start").isNotNull())

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "event_type", "user_id").agg(F.sum("n").alias("n")).where(F.col("n") != 0)

    def passed(latest: datetime | None) -> Column:
        """Whether an hour is closed once this is the latest event time."""
        return F.lit(False) if latest is None else F.col("window_start") <= F.lit(latest - lateness - timedelta(hours=1))

    def publish(batch: DataFrame, batch_id: int) -> None:
        firsts = app_events.dedupe_app_events(batch).persist()
        before = events.stored(firsts, batch_id).join(firsts.select("event_id"), "event_id", "left_semi").persist()
        after = app_events.dedupe_app_events(before.unionByName(firsts))
        changes = summed(contributions(after, 1).unionByName(contributions(before, -1))).persist()
        counts.merge(changes, batch_id, lambda stored, new: summed(stored.unionByName(new)))
        events.merge(firsts, batch_id, lambda stored, new: app_events.dedupe_app_events(stored.unionByName(new)))
        clock.advance(firsts.select(_event_ts()), batch_id)
        old, new = clock.read(batch_id), clock.read()
        current = counts.read()
        closing = current.where(passed(new) & ~passed(old)).select("window_start")
        due = changes.where(passed(new)).select("window_start").union(closing).distinct().persist()
        published.merge(due, batch_id, _replaced(["window_start"], lambda hours: _hour_report(current.join(hours, "window_start", "left_semi"))))
        for table in (due, changes, before, firsts):
            table.unpersist()

    stream = table_stream(spark, source, "app_events", max_files_per_trigger)
    drain(stream.writeStream.foreachBatch(publish), f"{run_dir}/checkpoint")
    if not close_at_end:
        return published.read()
    return published.read().unionByName(_hour_report(counts.read().where(~passed(clock.read()))))


def window_versions(visits: DataFrame) -> DataFrame:
    """``window_start, upload_no, clicks, users, replaced_by``: what was known of
    each hour after each upload that had clicks in it. ``visits`` has one row per
    hour, upload and user, with its clicks."""
    first = visits.where(F.col("user_id").isNotNull()).groupBy("window_start", "user_id").agg(F.min("upload_no").alias("upload_no"))
    new_users = first.groupBy("window_start", "upload_no").agg(F.count("*").alias("new_users"))
    totals = visits.groupBy("window_start", "upload_no").agg(F.sum("clicks").alias("new_clicks"))
    uploads = Window.partitionBy("window_start").orderBy("upload_no")
    so_far = uploads.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.join(new_users, ["window_start", "upload_no"], "left").select(
        "window_start",
        "upload_no",
        F.sum("new_clicks").over(so_far).alias("clicks"),
        F.coalesce(F.sum("new_users").over(so_far), F.lit(0)).alias("users"),
        F.lead("upload_no").over(uploads).alias("replaced_by"),
    )


def window_corrections(spark: SparkSession, source: str, run_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly clicks and users, published anew after each upload that has clicks
    in the hour: every version, with the upload that replaced it. Clicks are
    known by ``delivery_id``, so an upload that is delivered twice changes
    nothing; one that comes out of turn takes its place among the versions."""
    deliveries = KeyedTable(spark, f"{run_dir}/deliveries", "upload_no int, delivery_id bigint", ["upload_no"])
    visits = KeyedTable(spark, f"{run_dir}/visits", HOUR_VISITS, ["window_start"])
    versions = KeyedTable(spark, f"{run_dir}/versions", HOUR_VERSIONS, ["window_start"])

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "upload_no", "user_id").agg(F.sum("clicks").alias("clicks"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        known = deliveries.stored(batch, batch_id)
        fresh = batch.dropDuplicates(["delivery_id"]).join(known.select("delivery_id"), "delivery_id", "left_anti").persist()
        hour = F.date_trunc("hour", _event_ts()).alias("window_start")
        clicks = summed(fresh.select(hour, "upload_no", "user_id", F.lit(1).alias("clicks")).where(F.col("window_start").isNotNull())).persist()
        visits.merge(clicks, batch_id, lambda stored, new: summed(stored.unionByName(new)))
        hours = clicks.select("window_start").distinct().persist()
        current = visits.read(buckets=visits.touched(hours))
        versions.merge(hours, batch_id, _replaced(["window_start"], lambda changed: window_versions(current.join(changed, "window_start", "left_semi"))))
        deliveries.merge(fresh.select("upload_no", "delivery_id"), batch_id, DataFrame.unionByName)
        for table in (hours, clicks, fresh):
            table.unpersist()

    stream = table_stream(spark, source, "click_uploads", max_files_per_trigger)
    drain(stream.writeStream.foreachBatch(publish), f"{run_dir}/checkpoint")
    return versions.read()


def next_purchases(moments: DataFrame, within: int) -> DataFrame:
    """Each cart of ``user_id, period, event_ts, purchase`` with the user's first
    purchase from its time to ``within`` seconds later. A period holds all
    purchases that can answer its carts, so it is all that one task looks at."""
    later = Window.partitionBy("user_id", "period").orderBy(F.desc("event_ts"))
    purchase = F.min(F.when(F.col("purchase"), F.col("event_ts"))).over(later)  # rows of equal time included
    in_time = F.unix_seconds("found") - F.unix_seconds("event_ts") <= within
    carts = moments.withColumn("found", purchase).where(~F.col("purchase"))
    return carts.select("user_id", "period", F.col("event_ts").alias("cart_time"), F.when(in_time, F.col("found")).alias("purchase_time"))


def cart_moments(clicks: DataFrame, within: int) -> DataFrame:
    """``user_id, period, event_ts, purchase``: distinct times at which users put
    something in the cart or bought. Periods are ``within`` seconds long; a
    purchase is listed in its own and in the one before, whose carts it may
    answer."""
    timed = clicks.select("user_id", "event_type", _event_ts().alias("event_ts")).where(
        F.col("user_id").isNotNull() & F.col("event_ts").isNotNull() & F.col("event_type").isin("add_to_cart", "purchase")
    )
    period = F.floor(F.unix_seconds("event_ts") / within)
    purchase = F.col("event_type") == "purchase"
    periods = F.when(purchase, F.array(period, period - 1)).otherwise(F.array(period))
    return timed.select("user_id", F.explode(periods).alias("period"), "event_ts", purchase.alias("purchase")).distinct()


def cart_outcomes(
    spark: SparkSession,
    source: str,
    run_dir: str,
    within: timedelta = timedelta(hours=24),
    close_at_end: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``user_id, cart_time, purchase_time``: each time a user put something in
    the cart, with the first purchase up to ``within`` later.

    An answered cart is reported at once. One without a purchase is reported,
    as abandoned, when the latest event time read so far lies more than
    ``within`` after it. A purchase that is uploaded later still answers it, and
    an earlier one takes the place of the one that was reported.
    """
    seconds = int(within.total_seconds())
    keys = ["user_id", "period"]
    moments = KeyedTable(spark, f"{run_dir}/moments", "user_id string, period bigint, event_ts timestamp, purchase boolean", keys)
    outcomes = KeyedTable(spark, f"{run_dir}/outcomes", "user_id string, period bigint, cart_time timestamp, purchase_time timestamp", keys)
    clock = Clock(spark, f"{run_dir}/clock")

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = cart_moments(batch, seconds).persist()
        moments.merge(new, batch_id, lambda stored, rows: stored.unionByName(rows).distinct())
        changed = new.select(*keys).distinct().persist()
        current = moments.read(buckets=moments.touched(changed))
        outcomes.merge(changed, batch_id, _replaced(keys, lambda own: next_purchases(current.join(own, keys, "left_semi"), seconds)))
        clock.advance(batch.select(_event_ts()), batch_id)
        changed.unpersist()
        new.unpersist()

    stream = table_stream(spark, source, "click_uploads", max_files_per_trigger)
    drain(stream.writeStream.foreachBatch(publish), f"{run_dir}/checkpoint")
    found = outcomes.read().drop("period")
    if close_at_end:
        return found
    latest = clock.read()
    over = F.lit(False) if latest is None else F.col("cart_time") < F.lit(latest - within)
    return found.where(F.col("purchase_time").isNotNull() | over)


# Reference SQL (DuckDB dialect) over a table named click_uploads.
_CLICK_TS = (
    "CASE WHEN regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') END"
)

CART_OUTCOMES_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, event_type, {_CLICK_TS} AS ts FROM click_uploads WHERE user_id IS NOT NULL)
SELECT c.user_id, c.ts AS cart_time, min(p.ts) AS purchase_time
FROM e c LEFT JOIN e p ON p.user_id = c.user_id AND p.event_type = 'purchase'
                      AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 86400 SECOND
WHERE c.event_type = 'add_to_cart' AND c.ts IS NOT NULL GROUP BY 1, 2
"""

WINDOW_CORRECTIONS_SQL = f"""
WITH e AS (SELECT upload_no, user_id, date_trunc('hour', {_CLICK_TS}) AS window_start FROM click_uploads),
v AS (SELECT DISTINCT window_start, upload_no FROM e WHERE window_start IS NOT NULL)
SELECT v.window_start, v.upload_no, count(*) AS clicks, count(DISTINCT e.user_id) AS users,
       lead(v.upload_no) OVER (PARTITION BY v.window_start ORDER BY v.upload_no) AS replaced_by
FROM v JOIN e ON e.window_start = v.window_start AND e.upload_no <= v.upload_no GROUP BY 1, 2
"""
