"""Alerts for orders that stay unpaid or undelivered, over a stream of files."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.sources import Warehouse
from salesloom.streaming import jobs

START = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)

# Made-up orders: (day the file landed, order, payment status, shipping status).
FILES = [
    (0, "late-payer", "Pending", "Delivered"),
    (0, "paid-on-day-30", " PENDING ", None),
    (0, "paid-on-day-31", "Failed", ""),
    (1, "paid-before", "Paid", "Shipped"),
    (2, "paid-before", "Pending", "In Transit"),
    (2, "silent", None, " "),
    (2, "late-payer", "Pending", None),
    (30, "paid-on-day-30", "Paid", None),
    (30, "due-at-the-end", "Pending", None),
    (31, "paid-on-day-31", "Paid", None),
    (45, "late-payer", "Paid", None),
    (60, "silent", None, None),
]
WANT = {("USAlate-payer", "unpaid", 0), ("USApaid-on-day-31", "unpaid", 0), ("USApaid-before", "undelivered", 1)}


def land(spark, folder, rows):
    fields = {f.name: F.lit(None).cast(f.dataType) for f in schemas.FEED_USA_SCHEMA}
    landed = spark.createDataFrame([(START + timedelta(days=d), o, p, s) for d, o, p, s in rows],
                                   "landed_at timestamp, order_id string, payment_status string, shipping_status string")
    given = {c: F.col(c) for c in landed.columns} | {"source_file": F.lit("made-up.parquet")}
    landed.select(*[(given.get(c, v)).alias(c) for c, v in fields.items()]).coalesce(1).write.mode("append").parquet(
        f"{folder}/feed_usa")


@pytest.mark.parametrize("days_per_batch", [[(0, 60)], [(0, 0), (1, 2), (3, 30), (31, 31), (32, 45), (46, 60)]])
def test_alerts_do_not_depend_on_batches(spark, tmp_path, days_per_batch):
    for feed in ("feed_india", "feed_usa", "feed_france"):
        (tmp_path / "landing" / feed).mkdir(parents=True)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    raised = []
    for first, last in days_per_batch:
        land(spark, tmp_path / "landing", [r for r in FILES if first <= r[0] <= last])
        jobs.start_open_order_alerts(spark, str(tmp_path / "landing"), warehouse, str(tmp_path / "checkpoint"),
                                     {"availableNow": True}).awaitTermination()
        raised.append(jobs.open_order_alerts(warehouse).count())
    rows = jobs.open_order_alerts(warehouse).collect()
    days = {(r.unique_order_id, r.alert, (r.waiting_since.astimezone(timezone.utc) - START).days) for r in rows}
    assert len(rows) == len(WANT) and days == WANT
    assert all(r.due_at - r.waiting_since == timedelta(days=30) for r in rows)
    if len(raised) > 1:
        assert raised == [0, 0, 0, 2, 3, 3]  # as soon as a later file shows it


def test_replayed_batch_raises_the_same_alerts(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def batch(*rows):
        return spark.createDataFrame(
            [(f"USA{o}", "USA", *[None if d is None else START + timedelta(days=d) for d in days]) for o, *days in rows],
            "unique_order_id string, country string, newest timestamp, unpaid_since timestamp, unpaid_settled timestamp,"
            " undelivered_since timestamp, undelivered_settled timestamp")

    jobs.alerts_batch(warehouse, batch(("1", 0, 0, None, None, None)), 0)
    for _ in range(2):
        jobs.alerts_batch(warehouse, batch(("2", 31, None, 31, None, None)), 1)
        assert [r.unique_order_id for r in jobs.open_order_alerts(warehouse).collect()] == ["USA1"]


def test_a_batch_writes_one_file_for_each_due_day(spark, tmp_path):
    for feed in ("feed_india", "feed_usa", "feed_france"):
        (tmp_path / "landing" / feed).mkdir(parents=True)
    land(spark, tmp_path / "landing", [(day, f"{day}-{n}", "Pending", None) for day in (0, 1) for n in range(40)])
    jobs.start_open_order_alerts(spark, str(tmp_path / "landing"), Warehouse(spark, str(tmp_path / "warehouse")),
                                 str(tmp_path / "checkpoint"), {"availableNow": True}).awaitTermination()
    assert len(list((tmp_path / "warehouse" / "streaming" / jobs.WATCHED).glob("due_day=*/batch_id=*/*.parquet"))) == 2
