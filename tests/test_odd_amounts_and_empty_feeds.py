"""Amounts beyond ordinary widths, and feeds without any row.  All rows are
made up for these tests."""

from decimal import Decimal

import pytest

from salesloom import schemas
from salesloom.plans import conform, quality, star
from salesloom.sources import Warehouse
from salesloom.streaming import jobs
from tests.test_edge_rows import _rows


def test_amounts_are_compared_as_written(spark):
    cases = {"A": ("0.00001", "100000", "1", None), "B": ("1.00004", "100", "100", Decimal("-0.004000")),
             "C": ("100000000000", "2", "3", Decimal("-199999999997")), "D": (" 2", "1.1234567 ", "2.2469134", None),
             "E": ("2", "3.50", "7.0", None), "F": ("2", "3", "7", Decimal(1)), "G": ("1" * 50, "1", "1" * 50, None),
             "H": ("9" * 50, "9" * 50, "1", None)}
    rows = _rows(spark, [{"feed": "INDIA", "order_id": k, "quantity": q, "price_per_unit": p, "total_price": t}
                         for k, (q, p, t, _) in cases.items()]
                 + [{"feed": "USA", "order_id": "I", "tax": "-0.0000001"}, {"feed": "USA", "order_id": "J", "total_price": "1", "order_amount": "1.00000001"}])
    got = {r.order_id: (r.issue, r.difference) for r in quality.amount_issues(rows).collect()}
    assert got == {"B": ("total_mismatch", cases["B"][3]), "C": ("total_mismatch", cases["C"][3]), "F": ("total_mismatch", Decimal(1)),
                   "H": ("total_mismatch", None), "I": ("negative", None), "J": ("amount_above_total", None)}


def test_a_quantity_of_any_length_does_not_stop_the_fact(spark):
    attributes = dict(customer_name="n", contact_number="1", mobile_model="a/b/c/d/e", payment_method="m", payment_provider="p")
    rows = _rows(spark, [{"feed": "USA", "order_id": q, "quantity": q, **attributes} for q in ("7", "1" * 39)])
    orders = conform.deduplicate(conform.conform({"USA": rows}, conform.CORRECTED[1:2]))
    facts = star.fact(orders, {name: star.dimension(orders, name) for name in star.DIMENSIONS})
    assert {r.unique_order_id: r.quantity for r in facts.collect()} == {"USA7": 7, "USA" + "1" * 39: None}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    for name, schema in [("feed_india", schemas.FEED_INDIA_SCHEMA), ("feed_usa", schemas.FEED_USA_SCHEMA),
                         ("feed_france", schemas.FEED_FRANCE_SCHEMA)]:
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_without_orders_give_no_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for read in (jobs.emitted_orders, jobs.sales_totals, jobs.daily_sales, jobs.current_status, jobs.ingested_raw_rows):
        assert read(warehouse).count() == 0
    arrivals = spark.createDataFrame([], ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.CONFORMED_SCHEMA) + ", source_file string, landed_at timestamp, is_new boolean")
    jobs.totals_batch(warehouse, arrivals, 0)
    assert jobs.sales_totals(warehouse).count() == 0
