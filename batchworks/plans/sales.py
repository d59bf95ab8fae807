"""Jobs over the flat order file ``category_orders`` (``order_id, category,
item, quantity, unit_price``).

Amounts are computed as exact decimals and rounded half-up once where a
report asks for it, so results do not depend on the order rows are summed.
Categories are taken as written: NULL, ``BOOKS`` and `` books`` are groups of
their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchworks.functions.cleanse import MONEY_TYPE, line_amount, money, money_round
from batchworks.sources.files import run_sql

# The category report as Spark SQL over a view; ``{view}`` is the view name.
SALES_BY_CATEGORY_SPARK_SQL = f"""
SELECT category,
       CAST(ROUND(SUM(CAST(quantity AS DECIMAL(12,0)) * CAST(unit_price AS {MONEY_TYPE})), 2) AS DOUBLE)
         AS gross_revenue,
       SUM(CAST(quantity AS BIGINT)) AS units_sold,
       CAST(ROUND(AVG(CAST(unit_price AS {MONEY_TYPE})), 2) AS DOUBLE) AS average_unit_price
FROM {{view}}
GROUP BY category
ORDER BY gross_revenue DESC NULLS LAST, category ASC NULLS FIRST
"""


def sales_by_category(spark: SparkSession, orders: DataFrame, view_name: str = "category_orders") -> DataFrame:
    """Revenue (rounded once, after summing), units and plain mean unit price
    per category, run as SQL over ``orders`` registered as ``view_name``.
    Nothing is filtered: re-sent rows count again and returns subtract."""
    return run_sql(spark, orders, view_name, SALES_BY_CATEGORY_SPARK_SQL.format(view=view_name))


def dedupe_category_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: rows sharing an id are re-sent copies."""
    return orders.dropDuplicates(["order_id"])


def returns_report(orders: DataFrame) -> DataFrame:
    """Per category with returns (quantity below 0): return lines, units
    returned and the refund (rounded half-up; NULL if no return has a price)."""
    returns = orders.where(F.col("quantity") < 0)
    return returns.groupBy("category").agg(
        F.count("*").alias("return_lines"),
        (-F.sum(F.col("quantity").cast("bigint"))).alias("units_returned"),
        money_round(-F.sum(line_amount("quantity", "unit_price"))).alias("refund"),
    )


def category_name_variants(orders: DataFrame) -> DataFrame:
    """Raw category spellings that normalize (trim, lower-case) to the same
    value as another spelling: ``normalized, category, rows``."""
    spellings = (
        orders.where(F.col("category").isNotNull())
        .groupBy(F.lower(F.trim("category")).alias("normalized"), "category")
        .agg(F.count("*").alias("rows"))
    )
    variants = F.count("*").over(Window.partitionBy("normalized"))
    return spellings.withColumn("__n", variants).where(F.col("__n") >= 2).drop("__n")


def approx_price_quantiles_per_category(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: priced rows and approximate median and 95th percentile
    unit price (rank error about ``1 / accuracy`` of the rows)."""
    priced = orders.where(F.col("unit_price").isNotNull())
    q = F.percentile_approx("unit_price", [0.5, 0.95], accuracy)
    return priced.groupBy("category").agg(F.count("*").alias("rows"), q.alias("__q")).select(
        "category", "rows", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95")
    )


def sample_orders_by_category(
    orders: DataFrame,
    fraction: float = 0.01,
    seed: int = 20260301,
    fractions: dict[str, float] | None = None,
) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (or
    ``fractions[category]`` where given), the same draw for every category
    by default. A fixed seed over the same input gives the same sample."""
    p = F.lit(fraction)
    if fractions:
        mapping = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(v))])
        p = F.coalesce(mapping[F.col("category")], p)
    return orders.where(F.rand(seed) < p)


# Reference SQL (DuckDB dialect) over a table named category_orders.
def duck_mean_money(col: str) -> str:
    """Exact half-up rounded mean of a money column in DuckDB, through scaled
    integers (DuckDB's decimal mean returns a double)."""
    s = f"CAST(sum(CAST({col} AS DECIMAL(24,6))) * 1000000 AS HUGEINT)"
    n = f"count({col})"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) + 10000 * {n}) // (20000 * {n})) AS DOUBLE) / 100 END"
    )


DUCK_LINE = "CAST(quantity AS DECIMAL(12,0)) * CAST(unit_price AS DECIMAL(24,6))"

SALES_BY_CATEGORY_SQL = f"""
SELECT category, CAST(round(sum({DUCK_LINE}), 2) AS DOUBLE) AS gross_revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold, {duck_mean_money('unit_price')} AS average_unit_price
FROM category_orders GROUP BY category
"""

DEDUPE_CATEGORY_ORDERS_SQL = """
SELECT DISTINCT ON (order_id) order_id, category, item, quantity, unit_price FROM category_orders
"""

RETURNS_REPORT_SQL = f"""
SELECT category, count(*) AS return_lines, CAST(-sum(quantity) AS BIGINT) AS units_returned,
       CAST(round(-sum({DUCK_LINE}), 2) AS DOUBLE) AS refund
FROM category_orders WHERE quantity < 0 GROUP BY category
"""

CATEGORY_NAME_VARIANTS_SQL = """
WITH s AS (SELECT lower(trim(category, ' ')) AS normalized, category, count(*) AS rows
           FROM category_orders WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT * FROM s WHERE normalized IN (SELECT normalized FROM s GROUP BY 1 HAVING count(*) >= 2)
"""
