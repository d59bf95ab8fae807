"""Retail reports on small made-up rows with answers worked out by hand."""

from __future__ import annotations

from batchworks.plans import retail

ORDERS = "order_id bigint, customer_id string, product_id string, quantity int, unit_price double, order_date date"
PRODUCTS = "product_id string, product_name string, category string, base_price double"


def test_discount_report(spark):
    rows = [("p", 3, 9.995), ("p", -1, 10.0), ("p", None, 1.0), ("p", 1, None), ("q", 2, 6.0), ("r", 1, 1.0), ("s", 1, 1.0), (None, 1, 1.0), ("t", 1, 2.0)]
    orders = spark.createDataFrame([(i, "c", p, q, u, None) for i, (p, q, u) in enumerate(rows)], ORDERS)
    products = spark.createDataFrame(
        [("p", "", "Toys", 10.0), ("q", "", "Toys", 5.0), ("q", "", "Games", 5.5), ("r", "", "Toys", None), ("t", "", None, 2.005)], PRODUCTS
    )
    got = {r.category: tuple(r)[1:] for r in retail.discount_report(orders, products).collect()}
    # Toys: 2 of p at 10 and 2 of q at 5; paid 29.985 - 10 + 12 = 31.985.
    assert got == {"Toys": (3, 30.0, 31.99, -1.99), "Games": (1, 11.0, 12.0, -1.0), "t": (1, 2.01, 2.0, 0.01)}
