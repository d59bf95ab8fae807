"""The input tables, with declared schemas.

Tables are files or folders under one directory: ``<name>.parquet``, or raw
``<name>.csv`` with headers, ``<name>.jsonl`` or ``<name>.txt``. Declaring the schema avoids an inference pass and lets the same
definition drive streaming readers, which require a schema up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchworks.sources.files import read_csv, read_json_lines, read_text
from batchworks.sources.workspace import path_exists

TABLE_SCHEMAS: dict[str, str] = {
    "text_lines": "line_id bigint, file_name string, line_no int, value string",
    "category_orders": (
        "order_id bigint, category string, item string, quantity int, unit_price double"
    ),
    "retail_orders": (
        "order_id bigint, customer_id string, product_id string, quantity int, "
        "unit_price double, order_date date"
    ),
    "shop_customers": (
        "customer_id string, customer_name string, region string, segment string"
    ),
    "product_catalog": (
        "product_id string, product_name string, category string, base_price double"
    ),
    "user_events": "user_id string, event_time string, event_type string, page string",
    "profile_updates": (
        "user_id string, email string, city string, status string, "
        "updated_at string, source string"
    ),
    "app_events": (
        "event_id string, event_time string, user_id string, event_type string, "
        "device string, tags array<string>, "
        "metadata struct<country:string,plan:string>, received_at timestamp"
    ),
    "event_feed_lines": "line_id bigint, file_name string, value string",
    "click_uploads": (
        "delivery_id bigint, upload_no int, user_id string, event_time string, "
        "event_type string, page string"
    ),
    "order_files": "file_name string, content string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read_raw(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table from raw files. Tables of lines take each line as it is, with
    no line number; tables of files take each file whole."""
    schema = TABLE_SCHEMAS[name]
    if name == "order_files":
        return spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))
    if "value string" in schema:
        return read_text(spark, path, with_file_name=True).withColumn("line_id", F.monotonically_increasing_id())
    return read_csv(spark, path, schema) if path.endswith(".csv") else read_json_lines(spark, path, schema)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table under its declared schema."""
    if name in TABLE_SCHEMAS and not path_exists(spark, table_path(tables_dir, name)):
        for path in (f"{tables_dir.rstrip('/')}/{name}.{kind}" for kind in ("csv", "jsonl", "txt")):
            if path_exists(spark, path):
                return _read_raw(spark, path, name)
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
