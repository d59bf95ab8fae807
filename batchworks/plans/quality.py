"""Data-quality reports over the raw time columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchworks.functions.cleanse import CLICK_TIME_FORMAT, PROFILE_TIME_FORMAT, parse_strict_time


def _outcomes(df: DataFrame, column: str, fmt: str, source: str) -> DataFrame:
    raw = F.col(column)
    outcome = (
        F.when(raw.isNull(), "null")
        .when(parse_strict_time(raw, fmt).isNotNull(), "parsed")
        .otherwise("unparsed")
    )
    return df.select(F.lit(source).alias("source"), outcome.alias("outcome"))


def time_parse_quality(clicks: DataFrame, profiles: DataFrame, app_events: DataFrame) -> DataFrame:
    """Rows per (source column, outcome): ``parsed`` when the text matches the
    job's format exactly and names a valid time, ``unparsed`` for other text,
    ``null`` for missing values. Zero counts are left out."""
    parts = (
        _outcomes(clicks, "event_time", CLICK_TIME_FORMAT, "user_events.event_time")
        .unionByName(_outcomes(app_events, "event_time", CLICK_TIME_FORMAT, "app_events.event_time"))
        .unionByName(_outcomes(profiles, "updated_at", PROFILE_TIME_FORMAT, "profile_updates.updated_at"))
    )
    return parts.groupBy("source", "outcome").agg(F.count("*").alias("rows"))


TIME_PARSE_QUALITY_SQL = r"""
WITH u AS (
  SELECT 'user_events.event_time' AS source,
         CASE WHEN event_time IS NULL THEN 'null'
              WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                   AND try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN 'parsed'
              ELSE 'unparsed' END AS outcome FROM user_events
  UNION ALL
  SELECT 'app_events.event_time',
         CASE WHEN event_time IS NULL THEN 'null'
              WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                   AND try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN 'parsed'
              ELSE 'unparsed' END FROM app_events
  UNION ALL
  SELECT 'profile_updates.updated_at',
         CASE WHEN updated_at IS NULL THEN 'null'
              WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'parsed'
              ELSE 'unparsed' END FROM profile_updates
)
SELECT source, outcome, count(*) AS rows FROM u GROUP BY 1, 2
"""
