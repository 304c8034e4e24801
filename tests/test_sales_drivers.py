"""Drivers of a change in sales against a search over all segments.  The
orders are made up for these tests."""

import random
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

from salesloom.plans.drivers import COLUMNS, change_drivers, quarterly_cells
from salesloom.sources.warehouse import checkpoint_root


def found_by_spark(spark, rows):
    checkpoint_root(spark)
    orders = spark.createDataFrame(rows, "order_date string, total_price_usd decimal(38,6), " + ", ".join(
        f"{c} string" for c in COLUMNS))
    got = change_drivers(quarterly_cells(orders).checkpoint()).orderBy("period", "driver").collect()
    return [(r.period, r.driver, tuple(r.given_columns), tuple(r[c] for c in COLUMNS), r.amount_before, r.amount_after,
             r.amount_change) for r in got]


def found_by_search(rows):
    sums = {}
    for day, amount, *cell in rows:
        if day:
            period = int(day[:4]) * 4 + (int(day[5:7]) - 1) // 3
            cells = sums.setdefault(period, {})
            cells[tuple(cell)] = cells.get(tuple(cell), 0) + (amount or 0)
    found = []
    for period in sorted(p for p in sums if p - 1 in sums):
        before, after = sums[period - 1], sums[period]
        left = {c: (Decimal(before.get(c, 0)), Decimal(after.get(c, 0))) for c in {*before, *after}}
        drivers = []
        for number in range(1, 6):
            segments = {}
            for cell, (old, new) in left.items():
                for size in range(1, 5):
                    for given in combinations(range(4), size):
                        change = segments.setdefault(tuple((i, cell[i]) for i in given), [0, 0])
                        change[0] += new - old
                        change[1] += abs(new - old)
            scored = [(-Fraction(c) ** 2 / Fraction(m), len(s),
                       [(0, dict(s)[i] is None, dict(s)[i] or "") if i in dict(s) else (1,) for i in range(4)], s)
                      for s, (c, m) in segments.items() if m and c]
            if not scored:
                break
            best = min(scored)[3]
            inside = [c for c in left if all(c[i] == v for i, v in best)]
            taken = [left.pop(c) for c in inside]
            drivers.append((number, best, taken))
        for number, best, taken in [(0, (), list(left.values())), *drivers]:
            old, new = sum((t[0] for t in taken), Decimal(0)), sum((t[1] for t in taken), Decimal(0))
            found.append((period, number, tuple(COLUMNS[i] for i, _ in best), tuple(dict(best).get(i) for i in range(4)),
                          old, new, new - old))
    return found


def test_drivers_equal_a_full_search(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["2024-01-05", "2024-04-09", "2024-09-30", "2025-02-01", "2025-05-01", None]),
             rng.choice([None, *map(Decimal, ("1", "2", "3", "0.000001", "100"))]),
             rng.choice("AB"), rng.choice(["x", None]), rng.choice(["m", "n", "é", None]), rng.choice(["NA", "P"]))
            for _ in range(150)]
    got = found_by_spark(spark, rows)
    assert got == found_by_search(rows) and {r[0] % 4 for r in got} == {1, 2}


def test_planted_cause_comes_first_and_parts_add_up(spark):
    rows = [(day, Decimal(100), country, brand, "m", "NA") for day in ("2024-01-01", "2024-04-01") for country in "ABC" for brand in "xyz"]
    rows += [("2024-05-01", Decimal(5000), country, "y", "m", "NA") for country in "ABC"]
    got = found_by_spark(spark, rows)
    assert got[1][2:4] == (("mobile_brand",), (None, "y", None, None))
    assert sum(r[6] for r in got) == 15000 and [r[1] for r in got] == [0, 1]


def test_no_quarter_to_compare_with(spark):
    assert found_by_spark(spark, [("2024-01-01", Decimal(1), "A", "x", "m", "NA")]) == []
    assert found_by_spark(spark, []) == []
