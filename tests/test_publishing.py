"""Merged star schema, named tables, orders without personal data, layout
drift, restated quarters, brand switching and recommendations."""

import datetime as dt

from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.plans import publish, schema_drift, star
from salesloom.plans.conform import global_orders
from salesloom.sources import Landing, Warehouse
from salesloom.sources.feeds import read_dim_prior


def test_merge_load_keeps_old_keys_and_gives_the_same_fact(spark, odd):
    merged = star.star_schema_merge_load(spark, odd)
    plain = [c for c in schemas.FACT_COLUMNS if not c.endswith("_key")]
    rebuilt = star.fact_sales_order(spark, odd).select(plain)
    assert merged.select(plain).exceptAll(rebuilt).count() == 0 and merged.count() == rebuilt.count()
    wh = Warehouse.of(spark)
    for name, (key, attrs) in star.DIMENSIONS.items():
        prior = read_dim_prior(spark, Landing(odd), name, key, attrs)
        now = wh.read("curated", f"{name}_history")
        assert prior.exceptAll(now).count() == 0
        assert now.select(key).distinct().count() == now.count()
        assert merged.join(now, key, "left_anti").count() == 0


def test_named_tables_are_replaced_by_a_second_run(spark, sf001):
    first = publish.named_tables_publish(spark, sf001).collect()
    assert len(first) == 14
    assert sorted(publish.named_tables_publish(spark, sf001).collect()) == sorted(first)
    orders = spark.sql("SELECT * FROM Transformed.GLOBAL_SALES_ORDER")
    assert orders.columns == schemas.GLOBAL_COLUMNS and orders.count() == global_orders(spark, sf001).count()


def test_tokens_follow_customers_and_the_secret(spark):
    # Made-up customers.
    rows = [("1", "Ann", "7", "USA"), ("2", "Ann", "7", "USA"), ("3", "Ann", None, "USA"), ("4", "Ann", "", "USA"),
            ("5", "Ann", "7", "INDIA"), ("6", None, None, "USA"), ("7", None, None, "USA")]
    given = spark.createDataFrame(rows, "unique_order_id string, customer_name string, contact_number string, country string")
    orders = given.select("*", *[F.lit(None).cast("string").alias(c) for c in schemas.GLOBAL_COLUMNS if c not in given.columns])

    def tokens(secret):
        return {r.unique_order_id: r.customer_token for r in publish.pseudonymised(orders, secret).collect()}

    one = tokens("made-up secret")
    assert one == tokens("made-up secret") and not set(one.values()) & set(tokens("another one").values())
    assert one["1"] == one["2"] and one["6"] == one["7"] and len(set(one.values())) == 5
    published = publish.pseudonymised(orders, "made-up secret")
    assert not set(publish.PERSONAL) & set(published.columns)
    assert "made-up secret" not in published._jdf.queryExecution().toString()


def test_drift_names_each_change(spark):
    landed = dt.datetime(2024, 1, 1)
    layout = spark.createDataFrame(
        [(feed, i, name) for feed in ("india", "usa", "france") for i, name in enumerate(["Order ID", "Tax", "Phone"], 1)]
        + [("india", 2, "Tax")], "feed string, position int, field_name string")
    headers = spark.createDataFrame(
        [("a", "india", landed, ["\ufeffOrder ID", "Phone", None, "Tax"]), ("b", "usa", landed, ["Tax", "Loyalty Tier", "Phone"]),
         ("b", "usa", landed, ["Tax", "Loyalty Tier", "Phone"]), ("c", "usa", landed, None)],
        "source_file string, feed string, landed_at timestamp, fields array<string>")
    france = spark.createDataFrame(
        [("d", landed, '[{"order id": 1}, {"Tax": 2, "Phone": null}, 3]'), ("e", landed, "[]"), ("f", landed, '[{"Tax": 1'),
         ("g", landed, None)], "source_file string, landed_at timestamp, body string")
    got = schema_drift.drift(schema_drift.file_fields(headers, france), layout)
    assert sorted((r.source_file, r.declared_field or "", r.field_name or "", r.status) for r in got.collect()) == [
        ("a", "Order ID", "\ufeffOrder ID", "misspelt"), ("a", "Phone", "Phone", "moved"), ("a", "Tax", "Tax", "moved"),
        ("b", "", "Loyalty Tier", "unexpected"), ("b", "Order ID", "", "missing"), ("b", "Phone", "Phone", "present"),
        ("b", "Tax", "Tax", "present"),
        ("c", "Order ID", "", "missing"), ("c", "Phone", "", "missing"), ("c", "Tax", "", "missing"),
        ("d", "Order ID", "order id", "misspelt"), ("d", "Phone", "Phone", "present"), ("d", "Tax", "Tax", "present")]
