"""State that the streaming jobs carry from batch to batch."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.plans.conform import conformed_with_lineage
from salesloom.plans.raw import landed_rows
from salesloom.sources import Warehouse
from salesloom.streaming import jobs


def test_first_batch_without_orders_emits_none(spark, tmp_path):
    # Made-up arrivals: the first batch brings no new order, the second one.
    warehouse = Warehouse(spark, str(tmp_path))
    arrivals = spark.createDataFrame([("USA1", "USA", True), ("USA2", "USA", False)],
                                     "unique_order_id string, country string, is_new boolean")
    assert jobs.emit_batch(warehouse, arrivals.limit(0), 0).count() == 0
    assert [r.unique_order_id for r in jobs.emit_batch(warehouse, arrivals, 1).collect()] == ["USA1"]


@pytest.mark.parametrize("batches", [[(0, 3)], [(0, 0), (1, 1), (2, 3)]])
def test_late_days_follow_landing_times_in_any_batches(spark, tmp_path, batches):
    # Made-up orders: (day the file landed, day of January 2024 ordered).
    orders = [(0, 10), (1, 20), (1, 10), (2, 12), (2, 13), (3, 12), (3, None), (3, 20)]
    for feed in ("feed_india", "feed_usa", "feed_france"):
        (tmp_path / "landing" / feed).mkdir(parents=True)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for first, last in batches:
        rows = [(datetime(2024, 2, 1, tzinfo=timezone.utc) + timedelta(days=landed), f"{n}", day and date(2024, 1, day))
                for n, (landed, day) in enumerate(orders) if first <= landed <= last]
        given = spark.createDataFrame(rows, "landed_at timestamp, order_id string, order_date date").withColumn(
            "source_file", F.lit("made-up.parquet"))
        given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schemas.FEED_USA_SCHEMA]).write.mode("append").parquet(str(tmp_path / "landing" / "feed_usa"))
        jobs.start_daily_sales_watermark(spark, str(tmp_path / "landing"), warehouse, str(tmp_path / "checkpoint"),
                                         {"availableNow": True}).awaitTermination()
    assert {(r.order_day.day, r.orders, r.sales_amount) for r in jobs.daily_sales(warehouse).collect()} == {
        (10, 2, 0), (13, 1, 0), (20, 2, 0)}
