"""Versioned tables, and amounts and files made up to be odd."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from salesloom.functions import is_plain_number_sql
from salesloom.plans.quality import amount_issues
from salesloom.sources import Warehouse
from salesloom.sources.france import parse_body


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_first_result_is_readable_after_a_second_run(spark, warehouse):
    first = warehouse.overwrite(spark.range(3), "raw", "t")
    warehouse.overwrite(spark.range(5), "raw", "t")
    assert first.count() == 3 and warehouse.read("raw", "t").count() == 5


def test_failed_write_leaves_the_old_table(spark, warehouse):
    warehouse.overwrite(spark.range(3), "raw", "t")
    with pytest.raises(Exception, match="made to fail"):
        warehouse.overwrite(spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), "raw", "t")
    assert warehouse.read("raw", "t").count() == 3


def test_two_writers_at_once(spark, warehouse):
    with ThreadPoolExecutor(2) as pool:
        results = list(pool.map(lambda n: warehouse.overwrite(spark.range(n), "raw", "t"), (10, 20)))
    assert [r.count() for r in results] == [10, 20]
    assert warehouse.read("raw", "t").count() in (10, 20)


def test_empty_tables_keep_their_columns(spark, warehouse):
    assert warehouse.overwrite(spark.range(0), "raw", "t").columns == ["id"]


def test_number_before_a_line_break_is_no_number(spark):
    texts = [("3", True), (" 3.50 ", True), ("-.5", True), ("3\n", False), ("3.\r\n", False), ("3,5", False), ("", False)]
    rows = spark.createDataFrame(texts, "t string, want boolean")
    assert rows.where(f"{is_plain_number_sql('t')} <> want").count() == 0


def test_amounts_compare_exactly(spark):
    columns = "feed string, source_file string, order_id string, quantity string, price_per_unit string, " \
              "total_price string, order_amount string, tax string"
    rows = [("INDIA", "f", "small", "1", "0.00001", "0.00002", None, None),
            ("INDIA", "f", "large", "1", "100000000000000", "100000000000000", None, None)]
    assert [r.order_id for r in amount_issues(spark.createDataFrame(rows, columns)).collect()] == ["small"]


def test_odd_france_bodies():
    assert parse_body("[" * 100_000) is None
    assert parse_body('[{"Order ID": "x\\ud83d"}]')[0]["order_id"] == "x?"
