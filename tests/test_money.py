"""Sales and star-schema reports on small made-up order rows."""

from __future__ import annotations

import datetime as dt

from batchworks.plans import retail, sales

FLAT = "order_id bigint, category string, item string, quantity int, unit_price double"
ORDERS = "order_id bigint, customer_id string, product_id string, quantity int, unit_price double, order_date date"
CUSTOMERS = "customer_id string, customer_name string, region string, segment string"
PRODUCTS = "product_id string, product_name string, category string, base_price double"


def test_sales_by_category_rounds_once_and_keeps_groups(spark):
    rows = [
        # made-up order lines
        (1, "books", "a", 1, 72.49),
        (2, "books", "b", 1, 72.50),
        (3, "books", "c", -1, 10.0),
        (4, "books", "d", 3, None),
        (5, None, "e", 1, 1.005),
        (6, "BOOKS", "f", None, 2.0),
        (7, " books", "g", 7, 0.145),
    ]
    df = spark.createDataFrame(rows, FLAT)
    got = {r.category: (r.gross_revenue, r.units_sold, r.average_unit_price) for r in sales.sales_by_category(spark, df).collect()}
    assert got["books"] == (134.99, 4, 51.66)
    assert got[None] == (1.01, 1, 1.01)
    assert got["BOOKS"] == (None, None, 2.0)
    assert got[" books"] == (1.02, 7, 0.15)
    first = sales.sales_by_category(spark, df).first()
    assert first.category == "books"


def test_half_cent_mean_rounds_up(spark):
    df = spark.createDataFrame([(1, "k", "a", 1, 72.49), (2, "k", "b", 1, 72.50)], FLAT)
    assert sales.sales_by_category(spark, df).first().average_unit_price == 72.5


def test_returns_report(spark):
    rows = [(1, "a", "x", -2, 1.5), (2, "a", "y", -1, None), (3, "a", "z", 4, 2.0), (4, "b", "w", 1, 1.0)]
    got = [tuple(r) for r in sales.returns_report(spark.createDataFrame(rows, FLAT)).collect()]
    assert got == [("a", 2, 3, 3.0)]


def test_category_variants(spark):
    rows = [(1, "books", "x", 1, 1.0), (2, " Books", "x", 1, 1.0), (3, "books", "x", 1, 1.0), (4, "toys", "x", 1, 1.0), (5, None, "x", 1, 1.0)]
    got = sorted(tuple(r) for r in sales.category_name_variants(spark.createDataFrame(rows, FLAT)).collect())
    assert got == [("books", " Books", 1), ("books", "books", 2)]


def _star(spark):
    d = dt.date(2026, 3, 1)
    orders = spark.createDataFrame(
        [
            # made-up order lines covering unknown and NULL keys
            (1, "c1", "p1", 3, 0.335, d),
            (1, "c1", "p2", 1, 10.0, d),
            (2, "c9", "p1", 1, 1.0, d),
            (3, None, "p3", 2, 5.0, d),
            (4, "c2", "17", 1, 2.0, None),
            (5, "c2", None, 1, 2.0, d),
        ],
        ORDERS,
    )
    customers = spark.createDataFrame(
        [("c1", "Ann", "NA", "team"), ("c2", "Bo", "EMEA", "individual"), ("c2", "Bo", "emea", "individual")],
        CUSTOMERS,
    )
    products = spark.createDataFrame(
        [("p1", "pen", "office", 1.0), ("p2", "ink", None, 2.0), ("p3", "cup", "home", 3.0)], PRODUCTS
    )
    return orders, customers, products


def test_enrich_orders_fallbacks_and_duplicates(spark):
    lines = retail.enrich_orders(*_star(spark)).collect()
    assert len(lines) == 8
    by = {(r.order_id, r.product_name, r.region) for r in lines}
    assert (1, "ink", "NA") in by and (4, "17", "EMEA") in by and (4, "17", "emea") in by
    ink = [r for r in lines if r.product_name == "ink"][0]
    assert ink.category == "p2"
    pen = [r for r in lines if r.order_id == 1 and r.product_name == "pen"][0]
    assert pen.line_revenue == 1.01
    no_product = [r for r in lines if r.order_id == 5]
    assert all(r.category is None for r in no_product)


def test_customer_spend_counts_unknown_customers(spark):
    rows = {(r.region, r.segment, r.category): r for r in retail.customer_spend(*_star(spark)).collect()}
    unknown = rows[(None, None, "office")]
    assert (unknown.gross_revenue, unknown.units_sold, unknown.unique_customers) == (1.0, 1, 1)
    null_customer = rows[(None, None, "home")]
    assert null_customer.unique_customers == 0


def test_orphans_and_conflicts(spark):
    orders, customers, products = _star(spark)
    orphans = {(r.order_id, r.missing_customer, r.missing_product) for r in retail.orphan_order_lines(orders, customers, products).collect()}
    assert orphans == {(2, True, False), (4, False, True)}
    conflicts = [tuple(r) for r in retail.dimension_key_conflicts(customers, products).collect()]
    assert conflicts == [("shop_customers", "c2", 2, 2)]


def test_running_units_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    d0 = dt.date(2026, 3, 1)
    rows = [
        (rnd.randint(1, 30), rnd.choice(["c1", "c2"]), rnd.choice(["p1", "p2", None]), rnd.choice([1, 2, None, -1]),
         1.0, rnd.choice([d0 + dt.timedelta(days=rnd.randint(0, 90)), None]))
        for _ in range(200)
    ]
    df = spark.createDataFrame(rows, ORDERS)
    got = retail.running_units_per_customer(df, orders_per_chunk=4).collect()
    for cust in ["c1", "c2"]:
        mine = [r for r in rows if r[1] == cust]
        key = lambda r: (r[5] is not None, r[5] or d0, r[0], r[2] is not None, r[2] or "", r[3] is not None, r[3] or 0)
        mine.sort(key=key)
        total, expected = 0, []
        for r in mine:
            total += r[3] or 0
            expected.append((key(r), total))
        spark_side = sorted(
            ((key((r.order_id, None, r.product_id, r.quantity, None, r.order_date)), r.running_units) for r in got if r.customer_id == cust)
        )
        assert spark_side == sorted(expected)


def test_basket_pairs_brute_force(spark):
    rows = [(o, "c", p, 1, 1.0, None) for o, ps in enumerate([["a", "b", "c"], ["a", "b"], ["b", "a", "a"], ["c", "d"], ["a", "c"], ["a", "c"]]) for p in ps]
    got = {(r.product_a, r.product_b): r.orders for r in retail.basket_pairs(spark.createDataFrame(rows, ORDERS)).collect()}
    assert got == {("a", "b"): 3, ("a", "c"): 3}
