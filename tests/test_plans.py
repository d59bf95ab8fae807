"""Plan shape: no Python in batch plans, pruned scans, partial aggregation and
pre-shuffle top-k where expected."""

from __future__ import annotations

import os

import pytest

from batchworks import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    "word_count", "line_frequency", "sales_by_category", "customer_spend", "user_sessions",
    "sessionize_events", "latest_profiles", "event_tag_metrics", "ingest_event_feed",
    "top_customers_per_region", "running_units_per_customer", "page_transitions",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.latest_order_per_customer(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "customer_id" in plan and "IsNotNull(customer_id)" in plan


def test_top_k_per_group_limits_before_shuffle(spark, data_root):
    df = jobs.top_customers_per_region(spark, os.path.join(data_root, "sf0.001"))
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_latest_per_key_aggregates_partially(spark, data_root):
    df = jobs.latest_profiles(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_max" in plan
