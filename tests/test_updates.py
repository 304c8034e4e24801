"""Orders and marts kept up to date, against tables built anew."""

import pytest
from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.plans import conform, marts, updates
from salesloom.sources import Landing, Warehouse
from salesloom.sources.feeds import read_load_log
from tests.compare import rows_of_spark


@pytest.fixture(scope="module", params=["sf001", "odd"])
def landing(request):
    return Landing(request.getfixturevalue(request.param))


def rebuilt(spark, landing, files=None):
    rows = conform.conformed_with_lineage(spark, landing.root)
    return conform.deduplicate(rows.join(files, "source_file", "left_semi") if files else rows)


def mart_rows(warehouse):
    return {kind: rows_of_spark(warehouse.read("curated", name).drop(updates.MONTH, "insert_dts"))
            for kind, name in marts.MART_TABLES.items()}


def test_loads_build_on_each_other_and_equal_a_rebuild(spark, landing, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    done = read_load_log(spark, landing).where("status = 'done'").select("source_file").distinct()
    updates.publish_orders(landing, warehouse, done)
    old = warehouse.read("transformed", "global_sales_order").select(*schemas.CONFORMED_COLUMNS).collect()
    assert sorted(map(str, old)) == sorted(map(str, rebuilt(spark, landing, done).select(*schemas.CONFORMED_COLUMNS).collect()))
    updates.publish_marts(warehouse)

    changes = updates.load_new_orders(landing, warehouse)
    moved = updates.refresh_marts(warehouse, changes).collect()
    whole = rebuilt(spark, landing)
    new = warehouse.read("transformed", "global_sales_order").select(*schemas.CONFORMED_COLUMNS).collect()
    assert sorted(map(str, new)) == sorted(map(str, whole.select(*schemas.CONFORMED_COLUMNS).collect()))
    by_change = {c: set(changes.where(F.col("change") == c).select(*schemas.CONFORMED_COLUMNS).collect()) for c in ("added", "removed")}
    assert by_change["added"] == set(new) - set(old) and by_change["removed"] == set(old) - set(new)

    want = {kind: rows_of_spark(marts.MARTS[kind](whole).drop("insert_dts")) for kind in marts.MARTS}
    assert mart_rows(warehouse) == want
    sums = {}
    for r in moved:
        at = sums.setdefault(r.mart, [0, 0])
        at[0] += r.orders_after - r.orders_before
        at[1] += (r.amount_after or 0) - (r.amount_before or 0)
    assert len({tuple(s) for s in sums.values()}) <= 1
    assert updates.load_new_orders(landing, warehouse).count() == 0


def test_copies_merged_one_by_one_in_any_order_rewrite_few_partitions(spark, tmp_path):
    """Orders made up for this test, as conformed rows with a landing time."""
    base = dict.fromkeys(schemas.CONFORMED_COLUMNS)
    copies = [("A", "2023-01-05", "Shipped"), ("A", "2023-02-07", "Delivered"), ("B", "2023-01-09", "Delivered"),
              ("B", "2023-03-01", "Returned"), ("C", "2023-03-02", None), ("D", "2023-01-02", "Delivered"), ("A", "2023-01-05", "Shipped")]

    def rows(part):
        data = [tuple({**base, "unique_order_id": k, "order_id": k, "shipping_status": s, "country": "X"}.values()) + (day,)
                for k, day, s in part]
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CONFORMED_SCHEMA) + ", day string"
        return spark.createDataFrame(data, schema).withColumn("landed_at", F.to_timestamp("day")).drop("day")

    for nth, order in enumerate((copies, copies[::-1])):
        warehouse = Warehouse(spark, str(tmp_path / str(nth)))
        updates._write_table(warehouse, updates._first_copies(rows(order[:1]), None), "global_sales_order")
        updates.publish_marts(warehouse)
        for copy in order[1:]:
            updates.refresh_marts(warehouse, updates.merge_copies(warehouse, rows([copy])))
        got = {r.unique_order_id: r.shipping_status for r in warehouse.read("transformed", "global_sales_order").collect()}
        assert got == {"A": "Delivered", "B": "Delivered", "C": None, "D": "Delivered"}
        assert {r.unique_order_id for r in warehouse.read("curated", marts.MART_TABLES["delivered"]).collect()} == {"A", "B", "D"}
        assert [tuple(r) for r in warehouse.read("curated", marts.MART_TABLES["country"]).collect()] == [("X", None)]

    def files():
        table = warehouse.read("transformed", "global_sales_order")
        return set(map(tuple, table.select(updates.MONTH, F.input_file_name()).distinct().collect()))

    before = files()
    updates.merge_copies(warehouse, rows([("E", "2023-03-09", "Shipped")]))
    assert {month for month, _ in before ^ files()} == {"2023-03"}
