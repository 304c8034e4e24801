"""Loads that must stop rather than write wrong tables."""

import pytest
from pyspark.sql import functions as F

from salesloom.plans import refresh, star
from salesloom.plans.conform import global_orders
from salesloom.sources import Landing, Warehouse


def test_marts_stay_unwritten_when_the_star_fails(spark, sf001, tmp_path, monkeypatch):
    def fail(*_):
        raise RuntimeError("made to fail")

    monkeypatch.setattr(refresh, "build_star", fail)
    with pytest.raises(RuntimeError, match="made to fail"):
        refresh.refresh(spark, Landing(sf001), Warehouse(spark, str(tmp_path)))
    assert (tmp_path / "transformed").exists() and not (tmp_path / "curated").exists()


def test_fact_load_stops_at_an_order_without_a_key(spark, sf001):
    orders = global_orders(spark, sf001)
    dims = {name: star.dimension(orders, name) for name in star.DIMENSIONS}
    keyless = orders.withColumn("unique_order_id", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="unique_order_id is NULL"):
        star.fact(keyless, dims).collect()


def test_copy_of_orders_keeps_one_row_per_key(spark, sf001):
    orders = global_orders(spark, sf001)
    assert star.copy_of_unique(orders.union(orders)).count() == star.copy_of_unique(orders).count() == orders.count()
