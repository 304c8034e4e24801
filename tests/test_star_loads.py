"""Quarterly loads of the star schema against a replay in plain Python."""

from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.plans import conform, star, star_loads
from salesloom.sources import Warehouse


def _sorting(values):
    return [(v is None, (v or "").encode()) for v in values]


def test_quarterly_loads_equal_a_replay(spark, odd):
    rows = conform.conformed_with_lineage(spark, odd).withColumn("q", F.date_trunc("quarter", "landed_at").cast("date")).collect()
    columns = [c for c in schemas.SURVIVOR_ORDER]

    def place(row):
        return [(row[c] is None, row[c].encode() if isinstance(row[c], str) else row[c] or 0) for c in columns]

    surviving, members = {}, {}
    for quarter in sorted({r.q for r in rows}):
        for r in (r for r in rows if r.q == quarter):
            held = surviving.get(r.unique_order_id)
            if held is None or place(r) < place(held):
                surviving[r.unique_order_id] = r
        for name, (_, attributes) in star.DIMENSIONS.items():
            known = members.setdefault(name.removeprefix("dim_"), {})
            new = {tuple(r[a] for a in attributes) for r in surviving.values()} - set(known)
            for values in sorted(new, key=_sorting):
                known[values] = (len(known) + 1, quarter)
    got = star_loads.star_schema_quarterly_loads(spark, odd).collect()
    assert {(r.dimension, tuple(r.attributes)): (r.member_key, r.first_load) for r in got} == {
        (name, values): found for name, known in members.items() for values, found in known.items()}
    assert len(got) == sum(map(len, members.values()))
    facts = Warehouse.of(spark).read("curated", "fct_sales_order_loads")
    products = {found[0] for values, found in members["product"].items() if None not in values}
    assert {r[0] for r in facts.select("product_key").distinct().collect()} <= products and facts.count()
