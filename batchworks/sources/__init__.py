"""Readers and writers: the input tables, text, CSV and JSON Lines files."""

from batchworks.sources.files import (
    read_csv,
    read_json_lines,
    read_text,
    run_sql,
    write_csv,
    write_partitioned,
    write_table,
)
from batchworks.sources.tables import TABLE_SCHEMAS, read_table

__all__ = [
    "TABLE_SCHEMAS",
    "read_csv",
    "read_json_lines",
    "read_table",
    "read_text",
    "run_sql",
    "write_csv",
    "write_partitioned",
    "write_table",
]
