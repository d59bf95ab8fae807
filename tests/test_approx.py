"""Approximate jobs against exact answers on the sf0.01 tables, within the
error each job promises."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from batchworks import jobs
from batchworks.plans import clicks
from batchworks.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_daily_active_users_within_5_percent(spark, tables):
    exact = {r.event_date: r.active_users for r in jobs.daily_active_users(spark, tables).collect()}
    approx = {r.event_date: (r.clicks, r.users_estimate) for r in jobs.approx_daily_active_users(spark, tables).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day][1] - n) <= 0.05 * n


def test_price_quantiles_rank_error(spark, tables):
    orders = read_table(spark, tables, "category_orders").where(F.col("unit_price").isNotNull())
    prices = {}
    for r in orders.select("category", "unit_price").collect():
        prices.setdefault(r.category, []).append(r.unit_price)
    for r in jobs.approx_price_quantiles_per_category(spark, tables).collect():
        vals = sorted(prices[r.category])
        n = len(vals)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol


def test_session_length_quantiles(spark, tables):
    sessions = clicks.user_sessions(read_table(spark, tables, "user_events")).where(F.col("session_start").isNotNull())
    lengths = sorted(r.l for r in sessions.select((F.unix_seconds("session_end") - F.unix_seconds("session_start")).alias("l")).collect())
    n = len(lengths)
    for r in jobs.approx_session_duration_quantiles(spark, tables).collect():
        assert r.sessions == n and r.seconds in lengths
        lo = sum(1 for x in lengths if x < r.seconds)
        hi = sum(1 for x in lengths if x <= r.seconds)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, tables):
    counts = {r.value: r["count"] for r in jobs.word_count(spark, tables).collect()}
    n = sum(counts.values())
    got = {r.value: (r.count_estimate, r.total_tokens) for r in jobs.approx_heavy_hitter_words(spark, tables).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0009 * n:
            assert w not in got
    for w, (est, total) in got.items():
        assert total == n and abs(est - counts[w]) <= 0.0001 * n


def test_sample_keeps_rows_whole(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    orders = read_table(spark, tables, "category_orders")
    sample = jobs.sample_orders_by_category(spark, tables)
    assert sample.exceptAll(orders).count() == 0
    sizes = {r.category: r.n for r in orders.groupBy("category").agg(F.count("*").alias("n")).collect()}
    picked = {r.category: r.n for r in sample.groupBy("category").agg(F.count("*").alias("n")).collect()}
    for cat, n in sizes.items():
        if n >= 10000:
            assert abs(picked.get(cat, 0) - 0.01 * n) <= 0.2 * 0.01 * n
    again = jobs.sample_orders_by_category(spark, tables)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, sample.collect()), key=repr)


def test_segments_are_a_kmeans_fixed_point(spark, tables):
    from batchworks.plans.retail import customer_lifetime_value
    import math

    seg = {r.customer_id: r.segment for r in jobs.customer_segments(spark, tables).collect()}
    clv = customer_lifetime_value(read_table(spark, tables, "retail_orders")).where(F.col("revenue").isNotNull()).collect()
    feats = {r.customer_id: (math.log1p(max(r.revenue, 0.0)), math.log1p(r.orders), math.log1p(max(r.units or 0, 0))) for r in clv}
    assert set(seg) == set(feats) and set(seg.values()) == {0, 1, 2, 3}
    centres = {}
    for k in set(seg.values()):
        members = [feats[c] for c in seg if seg[c] == k]
        centres[k] = tuple(sum(x[i] for x in members) / len(members) for i in range(3))
    for c, x in feats.items():
        d = {k: sum((x[i] - m[i]) ** 2 for i in range(3)) for k, m in centres.items()}
        assert d[seg[c]] <= min(d.values()) * (1 + 1e-6) + 1e-12


def test_recommendations_beat_chance_on_held_out_orders(spark, tables):
    from batchworks.plans.retail import product_recommendations

    orders = read_table(spark, tables, "retail_orders").where(F.col("customer_id").isNotNull())
    products = read_table(spark, tables, "product_catalog")
    last = orders.groupBy("customer_id").agg(F.max("order_id").alias("last_order"))
    marked = orders.join(last, "customer_id")
    train = marked.where(F.col("order_id") != F.col("last_order")).drop("last_order")
    held = marked.where(F.col("order_id") == F.col("last_order")).select("customer_id", "product_id").distinct()
    recs = product_recommendations(train, products)
    assert recs.groupBy("customer_id").count().agg(F.max("count")).first()[0] <= 10
    hits = held.join(recs, ["customer_id", "product_id"]).select("customer_id").distinct().count()
    customers = held.join(recs.select("customer_id").distinct(), "customer_id").select("customer_id").distinct().count()
    n_products = products.select("product_id").distinct().count()
    per_customer = held.groupBy("customer_id").count().agg(F.avg("count")).first()[0]
    chance = 10 * per_customer / n_products
    assert customers > 0 and hits / customers > 3 * chance
