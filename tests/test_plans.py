"""Plan checks: the queries stay on Spark's scalable operators."""

import re

import pytest

from salesloom.plans import analytics, conform, marts, quality, star

QUERIES = [
    conform.global_orders_build, marts.sales_by_country, marts.sales_by_quarter, star.fact_sales_order,
    analytics.customer_value, analytics.top_customers_by_country, analytics.top_models_by_quarter,
    analytics.daily_sales_running_total, analytics.brand_share_by_country, analytics.customer_cohorts,
    analytics.quarter_over_quarter_growth, quality.latest_order_status, quality.file_reconciliation,
    quality.duplicate_order_report,
]


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_row_udf_cartesian_or_global_window(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # A window's spec lists its partition expressions first; a sort item or
    # a frame in first place means the window has no partitioning.
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        first = spec.split(",")[0].strip()
        assert not re.search(r" (ASC|DESC)( NULLS (FIRST|LAST))?$", first), spec
        assert not first.startswith("specifiedwindowframe"), spec


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(marts.sales_by_country(spark, sf001))
    read_schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read_schemas
    for schema in read_schemas:
        assert "landed_at" not in schema


def test_delivered_filter_reaches_the_scan(spark, sf001):
    orders = conform.build_global_orders(spark, sf001)
    plan = _plan(marts.delivered(orders))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("EqualTo(shipping_status,Delivered)" in p for p in pushed), pushed
