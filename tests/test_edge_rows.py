"""Hand-built edge rows for validation, conversion and France parsing.
All names, ids and amounts here are made up for the tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.plans import conform, raw
from salesloom.sources.france import parse_body


def _rows(spark, rows):
    cols = ["feed"] + schemas.RAW_FIELDS + ["source_file", "landed_at"]
    base = dict.fromkeys(cols)
    data = [tuple({**base, "source_file": "f", **r}[c] for c in cols) for r in rows]
    schema = ", ".join(f"{c} {'timestamp' if c == 'landed_at' else 'string'}" for c in cols)
    return spark.createDataFrame(data, schema)


def test_rejection_reasons_in_order(spark):
    rows = _rows(spark, [
        {"feed": "INDIA", "order_id": "  ", "quantity": "two"},
        {"feed": "INDIA", "order_id": "A", "delivery_address": "x" * 1001, "quantity": "two"},
        {"feed": "INDIA", "order_id": "B", "quantity": "two"},
        {"feed": "INDIA", "order_id": "C", "total_price": "45,999"},
        {"feed": "INDIA", "order_id": "D", "tax": ""},
        {"feed": "INDIA", "order_id": "E", "order_date": "31-02-2023"},
        {"feed": "INDIA", "order_id": "F", "order_date": "2023-1-05"},
        {"feed": "INDIA", "order_id": "G", "quantity": " 3.0", "price_per_unit": "+.5",
         "order_date": "05/01/2023"},
        {"feed": "INDIA", "order_id": "H", "price_per_unit": "5.", "order_date": "05-01-2023"},
    ])
    got = {r.order_id: r.reason for r in raw.with_reason(rows).collect()}
    assert got == {"  ": "missing_order_id", "A": "too_long", "B": "bad_number", "C": "bad_number",
                   "D": "bad_number", "E": "bad_date", "F": "bad_date", "G": None, "H": None}


def test_conversion_rounds_whole_units_first(spark):
    rows = _rows(spark, [
        {"feed": "FRANCE", "order_id": "F1", "total_price": "259.5", "tax": "43",
         "price_per_unit": " 86.5 ", "order_amount": "-0.5"},
        {"feed": "INDIA", "order_id": "I1", "total_price": "18062", "tax": "903.1"},
    ])
    by_feed = {"FRANCE": rows.where("feed = 'FRANCE'"), "INDIA": rows.where("feed = 'INDIA'")}
    out = {r.unique_order_id: r for r in conform.conform(by_feed, conform.CORRECTED[::2]).collect()}
    assert out["FRANCEF1"].total_price_usd == Decimal("302.325581")
    assert out["FRANCEF1"].tax == Decimal("50.000000")
    assert out["FRANCEF1"].price_per_unit_usd == Decimal("101.162791")
    assert out["FRANCEF1"].order_amount_usd == Decimal("-1.162791")
    assert out["INDIAI1"].total_price_usd == Decimal("200.000000")
    assert out["FRANCEF1"].promotion_code == "NA"
    written = {r.unique_order_id: r for r in conform.conform(by_feed, conform.AS_WRITTEN[::2]).collect()}
    assert written["FRANCEF1"].tax == Decimal("0.476138")


def test_model_split_keeps_parts_as_written(spark):
    rows = _rows(spark, [
        {"feed": "INDIA", "order_id": "M1", "mobile_model": "Acme / X1/Black/8GB/128GB/extra"},
        {"feed": "INDIA", "order_id": "M2", "mobile_model": "Bolt/Z"},
        {"feed": "INDIA", "order_id": "M3", "mobile_model": None},
    ])
    out = {r.order_id: r for r in conform.conform({"INDIA": rows}, conform.CORRECTED[:1]).collect()}
    assert (out["M1"].mobile_brand, out["M1"].mobile_model, out["M1"].mobile_memory) == ("Acme ", " X1", "128GB")
    assert (out["M2"].mobile_model, out["M2"].mobile_color) == ("Z", None)
    assert out["M3"].mobile_brand is None


def test_survivor_is_first_by_other_columns(spark):
    rows = _rows(spark, [
        {"feed": "INDIA", "order_id": "A1", "shipping_status": "Returned"},
        {"feed": "INDIA", "order_id": "A1", "shipping_status": "Delivered"},
        {"feed": "INDIA", "order_id": "A1", "shipping_status": None},
        {"feed": "USA", "order_id": "A1", "shipping_status": "Shipped"},
    ])
    by_feed = {"INDIA": rows.where("feed = 'INDIA'"), "USA": rows.where("feed = 'USA'")}
    out = {r.unique_order_id: r.shipping_status
           for r in conform.deduplicate(conform.conform(by_feed, conform.CORRECTED[:2])).collect()}
    assert out == {"INDIAA1": "Delivered", "USAA1": "Shipped"}


def test_france_body_parsing():
    body = ('[{"Order ID":"SO1","Quantity":2,"Price per Unit":112.80,"Tax":"9.5",'
            '"order id":"x","Payment Status":true,"Phone":{"a":[1.50,null]}}, 7, {}]')
    recs = parse_body(body)
    assert len(recs) == 3
    first = recs[0]
    assert first["order_id"] == "SO1" and first["quantity"] == "2" and first["price_per_unit"] == "112.80"
    assert first["tax"] == "9.5" and first["payment_status"] == "true"
    assert first["contact_number"] == '{"a":[1.50,null]}'
    assert first["customer_name"] is None
    assert all(v is None for v in recs[1].values())
    assert parse_body("[]") == []
    assert parse_body('[{"Order ID":"SO1"}') is None
    assert parse_body('{"Order ID":"SO1"}') is None


def test_france_records_in_spark(spark):
    df = spark.createDataFrame(
        [("a.json", '[{"Order ID":"SO1","Total Price":10.50},{"Order ID":"SO2"}]'), ("b.json", "[{"),
         ("c.json", "[]")], "source_file string, body string").withColumn("landed_at", F.current_timestamp())
    from salesloom.sources.france import france_file_status, france_order_records
    recs = france_order_records(df).collect()
    assert [(r.source_file, r.position, r.order_id, r.total_price) for r in recs] == [
        ("a.json", 1, "SO1", "10.50"), ("a.json", 2, "SO2", None)]
    status = {r.source_file: (r.order_rows, r.valid) for r in france_file_status(df).collect()}
    assert status == {"a.json": (2, True), "b.json": (None, False), "c.json": (0, True)}
