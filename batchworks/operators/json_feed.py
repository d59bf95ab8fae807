"""Classify and parse raw JSON event lines, entirely with JVM expressions.

Each line is parsed once into a ``VARIANT`` (``try_parse_json``: NULL for
text that is not JSON), the type of every known field is checked with
``schema_of_variant``, and the fields are extracted with ``variant_get``.
No Python runs per line.

A line is *well formed* when it is one JSON object in which every known
field is absent, null or of its kind: ``event_id``, ``event_time``,
``event_type``, ``device`` strings; ``user_id`` a string or an integer
number (kept as its digits); ``tags`` an array of strings or nulls;
``metadata`` an object whose ``plan`` and ``country`` are strings or null.
Unknown fields are ignored. Blank lines are neither events nor malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRING_FIELDS = ["event_id", "event_time", "event_type", "device"]
EVENT_SCHEMA = (
    "event_id string, event_time string, user_id string, event_type string, device string, "
    "tags array<string>, metadata struct<plan:string,country:string>"
)


def _kind(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` (NULL when absent, VOID for null)."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _absent_or(kind: Column, *allowed: str) -> Column:
    return kind.isNull() | kind.isin("VOID", *allowed)


def is_blank(value: Column) -> Column:
    return value.isNull() | value.rlike(r"^\s*$")


def well_formed(v: Column, value: Column) -> Column:
    """True when the parsed line ``v`` is an event record (see module doc).

    Spark's JSON parser stops after the first value, so text after it would
    go unnoticed; wrapped in ``[...]`` the line must also parse as an array of
    exactly one element, which rejects a second object or trailing text, and
    as a field's value with another field behind it, which rejects a closing
    bracket that would end the array early.
    """
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    braces = F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1, F.lit(False))
    behind = F.get_json_object(F.concat(F.lit('{"v":'), value, F.lit(',"end":1}')), "$.end") == "1"
    checks = [behind, *[_absent_or(_kind(v, f"$.{f}"), "STRING") for f in STRING_FIELDS]]
    uid = _kind(v, "$.user_id")
    checks.append(uid.isNull() | uid.isin("VOID", "STRING") | uid.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"))
    checks.append(_absent_or(_kind(v, "$.tags"), "ARRAY<STRING>", "ARRAY<VOID>"))
    md = _kind(v, "$.metadata")
    md_ok = md.isNull() | (md == "VOID") | (
        md.startswith("OBJECT<")
        & _absent_or(_kind(v, "$.metadata.plan"), "STRING")
        & _absent_or(_kind(v, "$.metadata.country"), "STRING")
    )
    checks.append(md_ok)
    ok = is_object & braces
    for c in checks:
        ok = ok & F.coalesce(c, F.lit(False))
    return ok


EVENT_FIELDS = [
    ("event_id", "string"),
    ("event_time", "string"),
    ("user_id", "string"),
    ("event_type", "string"),
    ("device", "string"),
    ("tags", "array<string>"),
    ("metadata", "struct<plan:string,country:string>"),
]


def _record(v: Column, value: Column) -> Column:
    return F.struct(
        well_formed(v, value).alias("__ok"),
        *[F.try_variant_get(v, f"$.{name}", kind).alias(name) for name, kind in EVENT_FIELDS],
    )


def classify_feed(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Non-blank lines with ``__ok`` and the parsed event fields.

    Each line is parsed once: the variant is bound to a lambda variable of a
    one-element ``transform`` and the record leaves through ``inline``. A
    plain column would be substituted into every check by filter pushdown,
    parsing the line once per check.
    """
    value = F.col(value_col)
    parsed = F.transform(F.array(F.try_parse_json(value)), lambda v: _record(v, value))
    return lines.where(~is_blank(value)).select("*", F.inline(parsed))


def parsed_events(classified: DataFrame, keep: list[str]) -> DataFrame:
    """Well-formed lines as typed events: ``keep`` columns plus the event
    fields (JSON escapes decoded, numbers in ``user_id`` as digits)."""
    return classified.where(F.col("__ok")).select(*keep, *[name for name, _ in EVENT_FIELDS])


def malformed_lines(classified: DataFrame, keep: list[str]) -> DataFrame:
    """Non-blank lines that are not well formed, unchanged."""
    return classified.where(~F.col("__ok")).select(*keep)
