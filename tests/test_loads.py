"""Raw loads: reruns, restarts and the landed CSV reader."""

import os
import tempfile


from salesloom import schemas
from salesloom.plans import raw
from salesloom.sources import Landing, Warehouse
from salesloom.sources.csv_files import read_india_csv


def test_raw_load_rerun_replaces_rows(spark, sf001):
    first = raw.raw_load(spark, sf001).count()
    assert raw.raw_load(spark, sf001).count() == first
    assert first == raw.landed_rows(spark, Landing(sf001)).count()


def test_incremental_load_restarts_without_loss_or_doubles(spark, sf01):
    raw.raw_load(spark, sf01)
    full = raw.raw_columns(raw.landed_rows(spark, Landing(sf01))).drop("insert_dts")
    wh = Warehouse.of(spark)
    added = raw.incremental_raw_load(spark, sf01).drop("insert_dts")
    log = wh.read("raw", "load_log")
    done_before = spark.read.parquet(f"{sf01}/load_log.parquet").where("status = 'done'").select("source_file")
    assert added.join(done_before, "source_file", "left_semi").count() == 0
    assert added.count() > 0
    now = raw.union_all(raw.read_raw_table(wh, f) for f in raw.RAW_TABLES).drop("insert_dts")
    assert now.exceptAll(full).count() == 0 and full.exceptAll(now).count() == 0
    assert log.where("status = 'done'").select("source_file").distinct().count() >= added.select(
        "source_file").distinct().count()
    assert raw.load_new_files(spark, Landing(sf01), wh).count() == 0


def test_csv_reader_keeps_nulls_empty_text_and_breaks(spark):
    # Made-up rows with the awkward cases a landed CSV file holds.
    folder = tempfile.mkdtemp(prefix="salesloom-csv-")
    path = os.path.join(folder, "orders.csv")
    header = ",".join(schemas.INDIA_FIELDS)
    row1 = ['SO1', '"Ravi ""R"" Kumar"', '"Acme/X1, Pro"', '2', '', '""', 'N/A', '45999.00', '\\N',
            '2023-01-05', 'Paid', '"Delivered "', 'UPI', 'Bank', '+91 1', '"12 Main St\nFlat 3, Pune"']
    row2 = ["SO2", "é" * 1200] + [""] * 14
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n" + ",".join(row1) + "\n" + ",".join(row2) + "\n")
    rows = read_india_csv(spark, folder, partition_column=None).orderBy("order_id").collect()
    assert len(rows) == 2
    a, b = rows
    assert a.customer_name == 'Ravi "R" Kumar' and a.mobile_model == "Acme/X1, Pro"
    assert a.price_per_unit is None and a.total_price == "" and a.gst == "\\N"
    assert a.shipping_status == "Delivered " and a.delivery_address == "12 Main St\nFlat 3, Pune"
    assert len(b.customer_name) == 1200 and b.quantity is None
    assert a.source_file.endswith("orders.csv")
