"""Star-schema retail jobs: order lines (``retail_orders``) joined to the
customer (``shop_customers``) and product (``product_catalog``) dimensions.

Joins are left outer on exact text keys; a key listed twice in a dimension
yields one line per match, as a plain join does. Join strategy is left to
Spark: a dimension is broadcast only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``, otherwise the join is sort-merge,
and adaptive execution splits a hot customer's partition on the fact side.
Line revenue is ``quantity * unit_price`` rounded half-up to cents per line,
kept as an exact decimal for sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchworks.functions.cleanse import line_amount, money, money_round
from batchworks.operators.latest import latest_per_key
from batchworks.operators.ranking import top_k_per_group
from batchworks.operators.scan import running_sum

ENRICHED_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "customer_name",
    "region",
    "segment",
    "category",
    "product_name",
    "quantity",
    "unit_price",
    "line_revenue",
]


def enrich_orders_exact(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Enriched lines with ``line_revenue`` as an exact decimal(…, 2)."""
    o, c, p = orders.alias("o"), customers.alias("c"), products.alias("p")
    joined = o.join(c, F.col("o.customer_id") == F.col("c.customer_id"), "left").join(
        p, F.col("o.product_id") == F.col("p.product_id"), "left"
    )
    return joined.select(
        F.col("o.order_id").alias("order_id"),
        F.col("o.order_date").alias("order_date"),
        F.col("o.customer_id").alias("customer_id"),
        F.col("c.customer_name").alias("customer_name"),
        F.col("c.region").alias("region"),
        F.col("c.segment").alias("segment"),
        F.coalesce(F.col("p.category"), F.col("o.product_id").cast("string")).alias("category"),
        F.coalesce(F.col("p.product_name"), F.col("o.product_id").cast("string")).alias("product_name"),
        F.col("o.quantity").alias("quantity"),
        F.col("o.unit_price").alias("unit_price"),
        F.round(line_amount("o.quantity", "o.unit_price"), 2).alias("line_revenue"),
    )


def enrich_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with customer and product attributes and rounded line
    revenue. Unknown products fall back to the line's product id for category
    and name; unknown customers get NULL attributes."""
    lines = enrich_orders_exact(orders, customers, products)
    return lines.withColumn("line_revenue", F.col("line_revenue").cast("double"))


def customer_spend(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per (region, segment, category): revenue, units, distinct customers of
    the lines (matched or not) and mean line revenue, ordered by revenue
    descending, region, category, segment."""
    lines = enrich_orders_exact(orders, customers, products)
    return (
        lines.groupBy("region", "segment", "category")
        .agg(
            money_round(F.sum("line_revenue")).alias("gross_revenue"),
            F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
            F.count_distinct("customer_id").alias("unique_customers"),
            money_round(F.avg(F.col("line_revenue").cast("decimal(28,12)"))).alias("avg_order_line"),
        )
        .orderBy(
            F.desc_nulls_last("gross_revenue"),
            F.asc_nulls_first("region"),
            F.asc_nulls_first("category"),
            F.asc_nulls_first("segment"),
        )
    )


def discount_report(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: lines, revenue at list price, revenue at the prices paid,
    and the difference. Lines without a listed product or without a quantity
    or price are left out; a product listed twice counts its lines twice.
    Lines are summed per product before the join, so a best-seller is one row
    there. Only final sums are rounded."""
    sold = (
        orders.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("quantity").cast("bigint")).alias("units"),
            F.sum(line_amount("quantity", "unit_price")).alias("paid"),
        )
    )
    listed = products.where(F.col("base_price").isNotNull()).select("product_id", "category", "base_price")
    sums = (
        sold.join(listed, "product_id")
        .groupBy(F.coalesce("category", "product_id").alias("category"))
        .agg(
            F.sum("n").alias("order_lines"),
            F.round(F.sum(F.col("units").cast("decimal(18,0)") * money("base_price")), 2).alias("list_revenue"),
            F.round(F.sum("paid"), 2).alias("revenue"),
        )
    )
    return sums.select(
        "category",
        "order_lines",
        F.col("list_revenue").cast("double"),
        F.col("revenue").cast("double"),
        (F.col("list_revenue") - F.col("revenue")).cast("double").alias("discount"),
    )


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order line once per matching customer row, or once with NULL
    customer attributes."""
    o, c = orders.alias("o"), customers.alias("c")
    return o.join(c, F.col("o.customer_id") == F.col("c.customer_id"), "left").select(
        "o.order_id",
        "o.customer_id",
        "o.product_id",
        "o.quantity",
        "o.unit_price",
        "o.order_date",
        "c.customer_name",
        "c.region",
        "c.segment",
    )


def orphan_order_lines(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose non-NULL customer or product id is absent from its
    dimension, with a flag for each. Dimension keys are deduplicated first so
    repeated keys do not multiply lines."""
    cust = customers.select("customer_id").distinct().withColumn("__c", F.lit(True))
    prod = products.select("product_id").distinct().withColumn("__p", F.lit(True))
    flagged = orders.join(cust, "customer_id", "left").join(prod, "product_id", "left").select(
        "order_id",
        "customer_id",
        "product_id",
        (F.col("customer_id").isNotNull() & F.col("__c").isNull()).alias("missing_customer"),
        (F.col("product_id").isNotNull() & F.col("__p").isNull()).alias("missing_product"),
    )
    return flagged.where(F.col("missing_customer") | F.col("missing_product"))


def dimension_key_conflicts(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Dimension keys listed more than once: ``dimension, key_value,
    listings, versions`` (distinct whole rows, NULL equal to NULL)."""

    def conflicts(df: DataFrame, name: str, key: str) -> DataFrame:
        whole_rows = df.groupBy(*df.columns).agg(F.count("*").alias("__n"))
        return (
            whole_rows.groupBy(key)
            .agg(F.sum("__n").cast("bigint").alias("listings"), F.count("*").alias("versions"))
            .where(F.col("listings") >= 2)
            .select(F.lit(name).alias("dimension"), F.col(key).alias("key_value"), "listings", "versions")
        )

    return conflicts(customers, "shop_customers", "customer_id").unionByName(
        conflicts(products, "product_catalog", "product_id")
    )


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders, lines, units, revenue (line-rounded then
    rounded again) and first and last order date."""
    lines = orders.where(F.col("customer_id").isNotNull())
    return lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("*").alias("order_lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        money_round(F.sum(F.round(line_amount("quantity", "unit_price"), 2))).alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def daily_revenue_by_region(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per (order_date, region): revenue, units, lines and distinct orders."""
    lines = enrich_orders_exact(orders, customers, products)
    return lines.groupBy("order_date", "region").agg(
        money_round(F.sum("line_revenue")).alias("gross_revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
        F.count("*").alias("order_lines"),
        F.count_distinct("order_id").alias("orders"),
    )


def top_customers_per_region(
    orders: DataFrame, customers: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Customers with dense revenue rank up to ``k`` within each region."""
    lines = enrich_orders_exact(orders, customers, products).where(F.col("customer_id").isNotNull())
    revenue = (
        lines.groupBy("region", "customer_id")
        .agg(money_round(F.sum("line_revenue")).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    ranked = top_k_per_group(revenue, ["region"], [F.desc("revenue")], k, dense=True)
    return ranked.select("region", "customer_id", "revenue", F.col("rank").cast("int"))


def top_products_per_category(
    orders: DataFrame, customers: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """The ``k`` best-selling products by revenue within each category."""
    lines = enrich_orders_exact(orders, customers, products)
    sales = (
        lines.groupBy("category", "product_name")
        .agg(
            money_round(F.sum("line_revenue")).alias("revenue"),
            F.sum(F.col("quantity").cast("bigint")).alias("units"),
        )
        .where(F.col("revenue").isNotNull())
    )
    ranked = top_k_per_group(
        sales, ["category"], [F.desc("revenue"), F.asc_nulls_last("product_name")], k
    )
    return ranked.select("category", F.col("rank").cast("int"), "product_name", "revenue", "units")


def category_revenue_share(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each (region, category) revenue and its share of the region's total."""
    lines = enrich_orders_exact(orders, customers, products)
    rev = lines.groupBy("region", "category").agg(F.sum("line_revenue").alias("__rev"))
    region_total = F.sum("__rev").over(Window.partitionBy("region"))
    with_total = rev.withColumn("__total", region_total)
    return with_total.select(
        "region",
        "category",
        F.col("__rev").cast("double").alias("revenue"),
        F.col("__total").cast("double").alias("region_revenue"),
        # Divide as doubles: a decimal quotient would keep only six places.
        F.when(
            F.col("__total") != 0, F.col("__rev").cast("double") / F.col("__total").cast("double")
        ).alias("share"),
    )


def sales_rollup(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and distinct customers by (region, segment), by region,
    and in total; ``level`` is 2, 1 or 0, so NULL region or segment at level 2
    is a real value rather than a subtotal."""
    lines = enrich_orders_exact(orders, customers, products)
    return lines.rollup("region", "segment").agg(
        (F.lit(2) - F.grouping("region") - F.grouping("segment")).cast("int").alias("level"),
        money_round(F.sum("line_revenue")).alias("gross_revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
        F.count_distinct("customer_id").alias("unique_customers"),
    ).select("level", "region", "segment", "gross_revenue", "units_sold", "unique_customers")


def latest_order_per_customer(orders: DataFrame) -> DataFrame:
    """Each customer's latest line by order date (NULL loses), then order id."""
    return latest_per_key(
        orders.where(F.col("customer_id").isNotNull()),
        ["customer_id"],
        order=["order_date", "order_id"],
        payload=["order_id", "order_date", "product_id", "quantity", "unit_price"],
    )


def running_units_per_customer(orders: DataFrame, orders_per_chunk: int = 4096) -> DataFrame:
    """Cumulative units per customer along (order_date NULL first, order_id,
    product_id NULL first, quantity). Lines are cut into chunks by date and,
    within a date, by ranges of ``orders_per_chunk`` order ids (a key that
    never decreases along that order), so even one customer-day is summed in
    many tasks."""
    lines = orders.where(F.col("customer_id").isNotNull())
    order = [
        F.asc_nulls_first("order_date"),
        F.asc("order_id"),
        F.asc_nulls_first("product_id"),
        F.asc_nulls_first("quantity"),
    ]
    chunk = [F.unix_date("order_date"), F.floor(F.col("order_id") / F.lit(orders_per_chunk))]
    out = running_sum(lines, "customer_id", order, F.col("quantity").cast("bigint"), chunk, out_col="running_units")
    return out.select("customer_id", "order_date", "order_id", "product_id", "quantity", "running_units")


def basket_pairs(orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Unordered product pairs bought in at least ``min_orders`` orders.

    Apriori pruning first: a pair can only reach the support if each product
    alone does, so pairs are formed only among frequent products of an
    order."""
    baskets = orders.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    frequent = (
        baskets.groupBy("product_id").agg(F.count("*").alias("__n")).where(F.col("__n") >= min_orders)
    )
    kept = baskets.join(frequent.select("product_id"), "product_id")
    a, b = kept.alias("a"), kept.alias("b")
    pairs = a.join(
        b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.product_id") < F.col("b.product_id"))
    )
    return (
        pairs.groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
        .agg(F.count("*").alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


# Reference SQL (DuckDB dialect) over retail_orders, shop_customers, product_catalog.
DUCK_LINE_REVENUE = "round(CAST(o.quantity AS DECIMAL(12,0)) * CAST(o.unit_price AS DECIMAL(24,6)), 2)"

ENRICHED_LINES_SQL = f"""
SELECT o.order_id, o.order_date, o.customer_id, c.customer_name, c.region, c.segment,
       coalesce(p.category, o.product_id) AS category, coalesce(p.product_name, o.product_id) AS product_name,
       o.quantity, o.unit_price, {DUCK_LINE_REVENUE} AS line_revenue
FROM retail_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
                     LEFT JOIN product_catalog p ON o.product_id = p.product_id
"""

ENRICH_ORDERS_SQL = f"""
SELECT order_id, order_date, customer_id, customer_name, region, segment, category, product_name,
       quantity, unit_price, CAST(line_revenue AS DOUBLE) AS line_revenue FROM ({ENRICHED_LINES_SQL})
"""


def _duck_mean_cents(col: str) -> str:
    s = f"CAST(sum({col}) * 100 AS HUGEINT)"
    n = f"count({col})"
    return f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DOUBLE) / 100 END"


CUSTOMER_SPEND_SQL = f"""
SELECT region, segment, category, CAST(round(sum(line_revenue), 2) AS DOUBLE) AS gross_revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold, count(DISTINCT customer_id) AS unique_customers,
       {_duck_mean_cents('line_revenue')} AS avg_order_line
FROM ({ENRICHED_LINES_SQL}) GROUP BY 1, 2, 3
"""

DISCOUNT_REPORT_SQL = """
SELECT category, order_lines, CAST(list_revenue AS DOUBLE) AS list_revenue, CAST(revenue AS DOUBLE) AS revenue,
       CAST(list_revenue - revenue AS DOUBLE) AS discount
FROM (
  SELECT coalesce(p.category, p.product_id) AS category, count(*) AS order_lines,
         round(sum(o.quantity * CAST(p.base_price AS DECIMAL(18, 6))), 2) AS list_revenue,
         round(sum(o.quantity * CAST(o.unit_price AS DECIMAL(18, 6))), 2) AS revenue
  FROM retail_orders o JOIN product_catalog p ON o.product_id = p.product_id
  WHERE o.quantity IS NOT NULL AND o.unit_price IS NOT NULL AND p.base_price IS NOT NULL
  GROUP BY 1)
"""

ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.unit_price, o.order_date,
       c.customer_name, c.region, c.segment
FROM retail_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT * FROM (
  SELECT order_id, customer_id, product_id,
         customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers) AS missing_customer,
         product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog) AS missing_product
  FROM retail_orders) WHERE missing_customer OR missing_product
"""

DIMENSION_KEY_CONFLICTS_SQL = """
SELECT 'shop_customers' AS dimension, customer_id AS key_value, count(*) AS listings,
       count(DISTINCT (customer_id, customer_name, region, segment)) AS versions
FROM shop_customers GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'product_catalog', product_id, count(*),
       count(DISTINCT (product_id, product_name, category, base_price))
FROM product_catalog GROUP BY product_id HAVING count(*) >= 2
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT o.customer_id, count(DISTINCT o.order_id) AS orders, count(*) AS order_lines,
       CAST(sum(o.quantity) AS BIGINT) AS units, CAST(round(sum({DUCK_LINE_REVENUE}), 2) AS DOUBLE) AS revenue,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM retail_orders o WHERE o.customer_id IS NOT NULL GROUP BY 1
"""

DAILY_REVENUE_BY_REGION_SQL = f"""
SELECT order_date, region, CAST(round(sum(line_revenue), 2) AS DOUBLE) AS gross_revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold, count(*) AS order_lines, count(DISTINCT order_id) AS orders
FROM ({ENRICHED_LINES_SQL}) GROUP BY 1, 2
"""

TOP_CUSTOMERS_PER_REGION_SQL = f"""
WITH r AS (SELECT region, customer_id, CAST(round(sum(line_revenue), 2) AS DOUBLE) AS revenue
           FROM ({ENRICHED_LINES_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1, 2),
d AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY region ORDER BY revenue DESC) AS INTEGER) AS rank
      FROM r WHERE revenue IS NOT NULL)
SELECT * FROM d WHERE rank <= 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH r AS (SELECT category, product_name, CAST(round(sum(line_revenue), 2) AS DOUBLE) AS revenue,
                  CAST(sum(quantity) AS BIGINT) AS units
           FROM ({ENRICHED_LINES_SQL}) GROUP BY 1, 2),
d AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_name NULLS LAST) AS INTEGER) AS rank
      FROM r WHERE revenue IS NOT NULL)
SELECT category, rank, product_name, revenue, units FROM d WHERE rank <= 5
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH r AS (SELECT region, category, sum(line_revenue) AS rev FROM ({ENRICHED_LINES_SQL}) GROUP BY 1, 2),
t AS (SELECT *, sum(rev) OVER (PARTITION BY region) AS total FROM r)
SELECT region, category, CAST(rev AS DOUBLE) AS revenue, CAST(total AS DOUBLE) AS region_revenue,
       CASE WHEN total <> 0 THEN CAST(rev AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM t
"""

SALES_ROLLUP_SQL = f"""
SELECT CAST(2 - grouping(region) - grouping(segment) AS INTEGER) AS level, region, segment,
       CAST(round(sum(line_revenue), 2) AS DOUBLE) AS gross_revenue, CAST(sum(quantity) AS BIGINT) AS units_sold,
       count(DISTINCT customer_id) AS unique_customers
FROM ({ENRICHED_LINES_SQL}) GROUP BY ROLLUP (region, segment)
"""

RUNNING_UNITS_PER_CUSTOMER_SQL = """
SELECT customer_id, order_date, order_id, product_id, quantity,
       CAST(sum(coalesce(quantity, 0)) OVER (PARTITION BY customer_id
            ORDER BY order_date NULLS FIRST, order_id, product_id NULLS FIRST, quantity NULLS FIRST
            ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_units
FROM retail_orders WHERE customer_id IS NOT NULL
"""

BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM retail_orders WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, c.product_id AS product_b, count(*) AS orders
FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def customer_segments(orders: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Four spending segments from each customer's history: k-means on
    ``ln(1 + revenue)``, ``ln(1 + orders)`` and ``ln(1 + units)`` (negative
    totals count as 0; customers without revenue are left out)."""
    from batchworks.operators.clustering import kmeans_assign

    clv = customer_lifetime_value(orders).where(F.col("revenue").isNotNull())
    feats = clv.select(
        "customer_id",
        F.log1p(F.greatest(F.col("revenue"), F.lit(0.0))).alias("x_revenue"),
        F.log1p(F.col("orders").cast("double")).alias("x_orders"),
        F.log1p(F.greatest(F.coalesce(F.col("units"), F.lit(0)), F.lit(0)).cast("double")).alias("x_units"),
    )
    seg = kmeans_assign(feats, ["x_revenue", "x_orders", "x_units"], k, seed=seed, id_col="customer_id")
    return seg.select("customer_id", F.col("cluster").alias("segment"))


def product_recommendations(orders: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` catalog products per customer by implicit feedback (units
    bought, returns ignored), from alternating least squares:
    ``customer_id, rank, product_id, score``."""
    from batchworks.operators.recommend import recommend_top_k

    known = products.select("product_id").distinct()
    bought = (
        orders.where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0))
        .join(known, "product_id")
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    strength = bought.select("customer_id", "product_id", F.log1p("units").alias("strength"))
    return recommend_top_k(strength, "customer_id", "product_id", "strength", k=k)


def basket_pair_lift(orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Association strength of product pairs bought together in at least
    ``min_orders`` orders: support (share of orders with both), confidence
    each way and lift (support over the product of single supports)."""
    baskets = orders.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    singles = baskets.groupBy("product_id").agg(F.count("*").alias("__n"))
    n_orders = baskets.agg(F.count_distinct("order_id")).scalar()
    pairs = basket_pairs(orders, min_orders)
    a = singles.select(F.col("product_id").alias("product_a"), F.col("__n").alias("orders_a"))
    b = singles.select(F.col("product_id").alias("product_b"), F.col("__n").alias("orders_b"))
    joined = pairs.join(a, "product_a").join(b, "product_b")
    return joined.select(
        "product_a",
        "product_b",
        "orders",
        (F.col("orders") / n_orders).alias("support"),
        (F.col("orders") / F.col("orders_a")).alias("confidence_a_to_b"),
        (F.col("orders") / F.col("orders_b")).alias("confidence_b_to_a"),
        (F.col("orders") * n_orders / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
    )


BASKET_PAIR_LIFT_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM retail_orders WHERE product_id IS NOT NULL),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT count(DISTINCT order_id) AS n FROM b),
p AS ({BASKET_PAIRS_SQL})
SELECT p.product_a, p.product_b, p.orders, p.orders / t.n AS support,
       p.orders / sa.n AS confidence_a_to_b, p.orders / sb.n AS confidence_b_to_a,
       p.orders * t.n / (sa.n * sb.n) AS lift
FROM p JOIN s sa ON sa.product_id = p.product_a JOIN s sb ON sb.product_id = p.product_b, t
"""
