"""Reports on the product catalog: products with nearly the same name, and page
views against sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchworks.functions.cleanse import line_amount, lower_trim
from batchworks.operators.set_similarity import character_runs, similar_sets
from batchworks.plans.retail import DUCK_LINE_REVENUE

PRODUCT_PAGE = "product/"


def similar_product_names(products: DataFrame, least: float = 0.7) -> DataFrame:
    """``product_a, product_b, similarity`` for pairs of products whose names share
    at least ``least`` of their runs of three characters, to spot one product
    listed under two ids.

    Case and outer spaces don't count, and blank names are left out. Names are
    compared once each, however many products bear them; a product with several
    names is judged by the most similar one.
    """
    name = lower_trim("product_name")
    named = products.select("product_id", name.alias("name")).where(F.col("name") != "").distinct()
    names = named.select("name").distinct()
    close = similar_sets(names.withColumn("parts", character_runs(F.col("name"))), "name", "parts", least)
    both_ways = close.unionByName(close.select(F.col("key_b").alias("key_a"), F.col("key_a").alias("key_b"), "similarity"))
    same = names.select(F.col("name").alias("key_a"), F.col("name").alias("key_b"), F.lit(1.0).alias("similarity"))
    left = named.select(F.col("product_id").alias("product_a"), F.col("name").alias("key_a"))
    right = named.select(F.col("product_id").alias("product_b"), F.col("name").alias("key_b"))
    pairs = both_ways.unionByName(same).join(left, "key_a").join(right, "key_b").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.max("similarity").alias("similarity"))


def product_views_to_sales(clicks: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per listed product: views of its page, who viewed it, and what was sold, to
    find products that many look at and few buy. Views and sales are summed per
    product before they meet."""
    page = F.col("page")
    views = (
        clicks.where((F.col("event_type") == "view") & page.startswith(PRODUCT_PAGE))
        .groupBy(F.substring(page, len(PRODUCT_PAGE) + 1, 1 << 30).alias("product_id"))
        .agg(F.count("*").alias("views"), F.count_distinct("user_id").alias("viewers"))
    )
    sales = orders.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(F.round(line_amount("quantity", "unit_price"), 2)).cast("double").alias("revenue"),
    )
    listed = products.select("product_id").distinct()
    report = listed.join(views, "product_id", "left").join(sales, "product_id", "left").na.fill(0)
    return report.select(
        "product_id", "views", "viewers", "orders", "units", "revenue", F.when(F.col("views") > 0, F.col("orders") / F.col("views")).alias("orders_per_view")
    )


# Reference SQL (DuckDB dialect).
SIMILAR_PRODUCT_NAMES_SQL = """
WITH n AS (SELECT DISTINCT product_id, lower(trim(product_name, ' ')) AS name FROM product_catalog WHERE trim(product_name, ' ') <> ''),
p AS (SELECT product_id, name, list_distinct([name[i:i + 2] for i in range(1, greatest(length(name) - 1, 2))]) AS parts FROM n),
s AS (SELECT a.product_id AS product_a, b.product_id AS product_b, len(list_intersect(a.parts, b.parts)) AS shared,
             len(a.parts) + len(b.parts) AS total FROM p a JOIN p b ON a.product_id < b.product_id)
SELECT product_a, product_b, max(shared / (total - shared)) AS similarity FROM s WHERE shared / (total - shared) >= 0.7::DOUBLE GROUP BY 1, 2
"""

PRODUCT_VIEWS_TO_SALES_SQL = f"""
WITH v AS (SELECT page, count(*) AS views, count(DISTINCT user_id) AS viewers FROM user_events WHERE event_type = 'view' GROUP BY 1),
s AS (SELECT product_id, count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum({DUCK_LINE_REVENUE}) AS revenue
      FROM retail_orders o GROUP BY 1)
SELECT p.product_id, coalesce(views, 0) AS views, coalesce(viewers, 0) AS viewers, coalesce(orders, 0) AS orders,
       CAST(coalesce(units, 0) AS BIGINT) AS units, CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue,
       CASE WHEN views > 0 THEN coalesce(orders, 0) / views END AS orders_per_view
FROM (SELECT DISTINCT product_id FROM product_catalog) p LEFT JOIN v ON v.page = 'product/' || p.product_id
     LEFT JOIN s ON s.product_id = p.product_id
"""
