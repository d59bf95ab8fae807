"""Orders from headed CSV exports whose column layouts differ.

Each input row is one whole file (``file_name, content``). Lines end in LF or
CRLF and the first is the header. A field holds no double quote, or is wholly
enclosed in them; inside, commas are text and two quotes mean one. Columns are
bound by header name, in any order; absent ones and empty fields are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchworks.plans.retail import customer_spend
from batchworks.sources.files import write_table

# Type of each order column, and the pattern that its text must match.
ORDER_FIELDS = {
    "order_id": ("bigint", r"^-?[0-9]+\z"),
    "customer_id": ("string", None),
    "product_id": ("string", None),
    "quantity": ("int", r"^-?[0-9]+\z"),
    "unit_price": ("double", r"^-?[0-9]+(\.[0-9]+)?\z"),
    "order_date": ("date", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
}


def _line(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def _raw_fields(line: Column) -> Column:
    """Fields as written. Text that breaks the quoting rules is skipped, so
    joining the fields gives the line back only if it is well formed."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]++|"")*+"|[^",]*+)'), 1)


def _unquoted(field: Column) -> Column:
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def read_order_lines(files: DataFrame) -> DataFrame:
    """Every non-empty line below a header: ``file_name, line_no, line``, the
    six order columns, and ``good``, which is false if the line breaks the
    quoting rules, has another number of fields than the header, has no
    ``order_id``, or holds a value that is not of its column's type."""
    lines = files.select("file_name", F.split("content", "\n").alias("lines"))
    names = F.transform(_raw_fields(_line(F.get("lines", F.lit(0)))), _unquoted)
    numbered = lines.select("file_name", names.alias("names"), F.posexplode("lines").alias("at", "text"))
    rows = (
        numbered.select("file_name", "names", (F.col("at") + 1).alias("line_no"), _line(F.col("text")).alias("line"))
        .where((F.col("line_no") > 1) & (F.col("line") != ""))
        .withColumn("fields", _raw_fields(F.col("line")))
    )
    texts = {n: _unquoted(F.get("fields", F.array_position("names", F.lit(n)).cast("int") - 1)) for n in ORDER_FIELDS}
    found = rows.select("*", *[t.alias(f"{n}_text") for n, t in texts.items()])
    good = (F.array_join("fields", ",") == F.col("line")) & (F.size("fields") == F.size("names"))
    typed = []
    for name, (kind, pattern) in ORDER_FIELDS.items():
        text = F.col(f"{name}_text")
        value = text if pattern is None else F.when(text.rlike(pattern), text.try_cast(kind))
        typed.append(value.alias(name))
        good = good & (value.isNotNull() if name == "order_id" else text.isNull() | value.isNotNull())
    return found.select("file_name", "line_no", "line", *typed, good.alias("good"))


def order_lines(files: DataFrame) -> DataFrame:
    """The good lines: ``file_name, line_no`` and the six order columns."""
    return read_order_lines(files).where("good").select("file_name", "line_no", *ORDER_FIELDS)


def load_order_files(files: DataFrame, orders_path: str, quarantine_path: str) -> None:
    """Write the good lines to a typed table and all others, as they are, to a
    quarantine table. Both are replaced, so a rerun repeats nothing."""
    write_table(order_lines(files), orders_path)
    write_table(read_order_lines(files).where(~F.col("good")).select("file_name", "line_no", "line"), quarantine_path)


def customer_spend_from_files(files: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The customer spend report over the good lines of order files."""
    return customer_spend(order_lines(files), customers, products)
