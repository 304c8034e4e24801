"""Laws the queries promise, checked on the small tables."""

import math

from pyspark.sql import functions as F

from salesloom.plans import analytics, conform, quality, raw
from salesloom.sources import Landing


def test_rejected_plus_accepted_equals_raw_per_feed(spark, sf001):
    rows = raw.landed_rows(spark, Landing(sf001))
    total = {r.feed: r["count"] for r in rows.groupBy("feed").count().collect()}
    rejected = {r.feed: r["count"] for r in raw.feed_validation(spark, sf001).groupBy("feed").count().collect()}
    accepted = {r.feed: r["count"] for r in raw.accepted_rows(rows).groupBy("feed").count().collect()}
    for feed, n in total.items():
        assert rejected.get(feed, 0) + accepted.get(feed, 0) == n


def test_reconciliation_laws(spark, sf001):
    rec = quality.file_reconciliation(spark, sf001).collect()
    manifest = {r.source_file: r for r in quality.landing_manifest(spark, sf001).collect()}
    for r in rec:
        if manifest[r.source_file].valid:
            assert r.rejected_rows + r.accepted_rows == r.landed_rows
    assert sum(r.first_seen_orders for r in rec) == conform.global_orders(spark, sf001).count()


def test_order_frequency_adds_up_to_orders(spark, sf001):
    per_country = {r.country: r["count"] for r in conform.global_orders(spark, sf001).groupBy("country").count().collect()}
    sums = {}
    for r in analytics.customer_order_frequency(spark, sf001).collect():
        sums[r.country] = sums.get(r.country, 0) + r.customers * r.orders_per_customer
    assert sums == per_country


def test_shares_sum_to_one(spark, sf001):
    for df in (analytics.payment_mix_by_country(spark, sf001), analytics.brand_share_by_country(spark, sf001)):
        for r in df.groupBy("country").agg(F.sum("share").alias("s")).collect():
            assert math.isclose(r.s, 1.0, rel_tol=1e-9)


def test_rollup_levels_agree(spark, sf001):
    rows = analytics.sales_rollup(spark, sf001).collect()
    grand = [r for r in rows if r.all_countries and r.all_brands][0].sales_amount
    for level in ((False, False), (False, True), (True, False)):
        total = sum((r.sales_amount or 0) for r in rows if (r.all_countries, r.all_brands) == level)
        assert total == grand


def test_return_rate_ignores_case_and_spaces(spark, sf001):
    orders = conform.global_orders(spark, sf001).where("mobile_brand IS NOT NULL")
    exact = orders.where(F.lower(F.trim("shipping_status")) == "returned").count()
    assert sum(r.returned for r in analytics.return_rate_by_brand(spark, sf001).collect()) == exact
