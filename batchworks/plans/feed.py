"""Ingestion of raw JSON Lines event feeds (``line_id, file_name, value``).

Every non-blank line ends up in exactly one of two tables: the typed events
table or the quarantine of malformed lines. The tag metrics can run straight
from the feed, where a malformed line counts as one event with every field
NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchworks.operators.json_feed import classify_feed, malformed_lines, parsed_events
from batchworks.plans.app_events import event_tag_metrics
from batchworks.sources.files import read_text, write_table

INGEST_COLUMNS = [
    "line_id",
    "file_name",
    "event_id",
    "event_time",
    "user_id",
    "event_type",
    "device",
    "tags",
    "metadata",
]


def ingest_event_feed(lines: DataFrame) -> DataFrame:
    """Well-formed lines as a typed nested events table."""
    return parsed_events(classify_feed(lines), ["line_id", "file_name"])


def quarantine_event_feed(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not well-formed event records, unchanged."""
    return malformed_lines(classify_feed(lines), ["line_id", "file_name", "value"])


def feed_events_for_metrics(lines: DataFrame) -> DataFrame:
    """Events as the tag metrics see them: parsed lines plus one all-NULL
    event per malformed line."""
    classified = classify_feed(lines)
    good = parsed_events(classified, [])
    bad = malformed_lines(classified, []).select(
        *[F.lit(None).cast(t).alias(n) for n, t in [
            ("event_id", "string"),
            ("event_time", "string"),
            ("user_id", "string"),
            ("event_type", "string"),
            ("device", "string"),
            ("tags", "array<string>"),
            ("metadata", "struct<plan:string,country:string>"),
        ]]
    )
    return good.unionByName(bad)


def event_feed_tag_metrics(lines: DataFrame) -> DataFrame:
    """The daily tag metrics computed from raw feed lines."""
    return event_tag_metrics(feed_events_for_metrics(lines))


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON Lines files as ``line_id, file_name, value``. ``line_id`` is
    unique within one read (file order is not preserved)."""
    text = read_text(spark, path, with_file_name=True)
    return text.select(F.monotonically_increasing_id().alias("line_id"), "file_name", "value")


def ingest_to_tables(lines: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Write the events table and the quarantine, replacing earlier output so
    a rerun does not duplicate rows."""
    classified = classify_feed(lines).cache()
    try:
        write_table(parsed_events(classified, ["line_id", "file_name"]), events_path)
        write_table(malformed_lines(classified, ["line_id", "file_name", "value"]), quarantine_path)
    finally:
        classified.unpersist()


# Reference SQL (DuckDB dialect) over a table named event_feed_lines. DuckDB's
# JSON reader accepts trailing commas, which standard JSON (and Spark) reject.
_FEED_CLASSIFIED_SQL = r"""
WITH l AS (
  SELECT line_id, file_name, value,
         CASE WHEN json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]')
              THEN CAST(value AS JSON) END AS j
  FROM event_feed_lines WHERE NOT regexp_full_match(value, '\s*')
), c AS (
  SELECT *, j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND coalesce(json_type(j, '$.event_id'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(j, '$.event_time'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(j, '$.event_type'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(j, '$.device'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(j, '$.user_id'), 'NULL') IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT')
    AND (coalesce(json_type(j, '$.tags'), 'NULL') = 'NULL'
         OR (json_type(j, '$.tags') = 'ARRAY'
             AND len(list_filter(CAST(json_extract(j, '$.tags[*]') AS JSON[]),
                                 lambda t: json_type(t) NOT IN ('VARCHAR', 'NULL'))) = 0))
    AND (coalesce(json_type(j, '$.metadata'), 'NULL') = 'NULL'
         OR (json_type(j, '$.metadata') = 'OBJECT'
             AND coalesce(json_type(j, '$.metadata.plan'), 'NULL') IN ('NULL', 'VARCHAR')
             AND coalesce(json_type(j, '$.metadata.country'), 'NULL') IN ('NULL', 'VARCHAR')))
    AS ok
  FROM l
)
"""

INGEST_EVENT_FEED_SQL = _FEED_CLASSIFIED_SQL + r"""
SELECT line_id, file_name, j->>'$.event_id' AS event_id, j->>'$.event_time' AS event_time,
       j->>'$.user_id' AS user_id, j->>'$.event_type' AS event_type, j->>'$.device' AS device,
       CAST(j->'$.tags' AS VARCHAR[]) AS tags,
       CASE WHEN json_type(j, '$.metadata') = 'OBJECT'
            THEN struct_pack(plan := j->>'$.metadata.plan', country := j->>'$.metadata.country') END AS metadata
FROM c WHERE ok
"""

QUARANTINE_EVENT_FEED_SQL = _FEED_CLASSIFIED_SQL + """
SELECT line_id, file_name, value FROM c WHERE NOT ok
"""

EVENT_FEED_TAG_METRICS_SQL = _FEED_CLASSIFIED_SQL + r"""
, e AS (
  SELECT j->>'$.event_time' AS event_time, j->>'$.user_id' AS user_id, j->>'$.event_type' AS event_type,
         j->>'$.device' AS device, CAST(j->'$.tags' AS VARCHAR[]) AS tags, j->>'$.metadata.plan' AS plan
  FROM c WHERE ok
  UNION ALL
  SELECT NULL, NULL, NULL, NULL, NULL, NULL FROM c WHERE NOT ok
), x AS (
  SELECT CAST(CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') END AS DATE) AS event_date,
         device, coalesce(plan, 'free') AS plan, event_type, user_id,
         coalesce(unnest(CASE WHEN len(tags) > 0 THEN tags ELSE [NULL] END), 'untagged') AS tag
  FROM e
)
SELECT event_date, device, plan, event_type, tag, count(*) AS event_count, count(DISTINCT user_id) AS unique_users
FROM x GROUP BY ALL
"""
