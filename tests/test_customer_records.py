"""Customer history and misspelt customers, against brute force.  Names,
numbers and orders are made up for these tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.plans import history, star
from salesloom.sources import Warehouse

COLUMNS = ["unique_order_id", "country", "contact_number", "customer_name", "delivery_address", "order_date"]


def orders_of(spark, rows):
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))
    given = {"payment_method": "m", "payment_provider": "p", "promotion_code": "NA", **dict.fromkeys(schemas.PRODUCT_ATTRS, "x")}
    return table.select(*[F.col(f.name) if f.name in COLUMNS else F.lit(given.get(f.name)).cast(f.dataType).alias(f.name)
                          for f in schemas.CONFORMED_SCHEMA])


def brute_force(rows):
    """(customer, version) to what the version should hold."""
    versions = {}
    for customer in {(r[1], r[2]) for r in rows if r[2]}:
        own = [r for r in rows if (r[1], r[2]) == customer and r[5]]
        found = []
        for day in sorted({r[5] for r in own}):
            known = []
            for column in (3, 4):
                told = [(r[5], r[0], r[column]) for r in own if r[5] <= day and r[column] is not None]
                known.append(max(told)[2] if told else None)
            key = [None if k is None else " ".join(k.lower().split()) for k in known]
            count = sum(r[5] == day for r in own)
            if found and found[-1][0] == key:
                found[-1][3] += count
            else:
                found.append([key, known, day, count])
        for nth, (_, known, day, count) in enumerate(found):
            end = dt.date.fromisoformat(found[nth + 1][2]) - dt.timedelta(1) if nth + 1 < len(found) else None
            versions[(*customer, nth + 1)] = (*known, dt.date.fromisoformat(day), end, count)
    return versions


def as_dict(table):
    return {(r.country, r.contact_number, r.version): (r.customer_name, r.delivery_address, r.valid_from, r.valid_to, r.orders)
            for r in table.collect()}


def test_history_follows_names_and_addresses_also_when_orders_arrive_late(spark, tmp_path):
    draw = random.Random(3)
    rows = [(f"X{i}", "X", draw.choice(["1", "2", "3", None]), draw.choice(["Ann Lee", "ANN  lee", "Bo", None]),
             draw.choice(["Hill 1", "hill 1 ", "Sea 2", None]), draw.choice([f"2023-01-{d:02}" for d in range(1, 20)] + [None]))
            for i in range(120)]
    warehouse, early = Warehouse(spark, str(tmp_path)), [r for i, r in enumerate(rows) if i % 3 or r[2] != "1"]
    assert as_dict(history.build_history(warehouse, orders_of(spark, early))) == brute_force(early)
    late = [r for r in rows if r not in early]
    orders = orders_of(spark, rows)
    assert as_dict(history.correct_history(warehouse, orders, orders_of(spark, late))) == brute_force(rows)

    dims = {name: star.dimension(orders, name) for name in star.DIMENSIONS}
    versions = brute_force(rows)
    facts = {r.unique_order_id: r for r in history.versioned_fact(orders, dims, warehouse.read(*history.DAYS)).collect()}
    assert len(facts) == sum(bool(r[2] and r[3]) for r in rows)
    for row in rows:
        if row[0] in facts and row[5]:
            day = dt.date.fromisoformat(row[5])
            want = [v for (c, n, v), (_, _, start, end, _) in versions.items() if (c, n) == row[1:3] and start <= day and (not end or day <= end)]
            assert [facts[row[0]].customer_version] == want


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
