"""Laws of the star schema and the curated marts."""

from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.plans import conform, marts, star


def test_star_schema_laws(spark, sf01):
    counts = {r.table_name: r.row_count for r in star.star_schema_build(spark, sf01).collect()}
    orders = conform.global_orders(spark, sf01)
    n_orders = orders.count()
    assert counts["global_sales_order_deduped"] == n_orders
    orphans = star.fact_orphans(spark, sf01).count()
    assert counts["fct_sales_order"] + orphans == n_orders
    for name, (key, attrs) in star.DIMENSIONS.items():
        assert counts[name] == orders.select(*attrs).distinct().count()


def test_dimension_keys_unique_and_fact_keys_resolve(spark, sf01):
    fact = star.fact_sales_order(spark, sf01)
    from salesloom.sources import Warehouse
    wh = Warehouse.of(spark)
    for name, (key, attrs) in star.DIMENSIONS.items():
        dim = wh.read("curated", name)
        assert dim.where(F.col(key).isNull()).count() == 0
        assert dim.select(key).distinct().count() == dim.count()
        assert fact.join(dim, key, "left_anti").count() == 0
    assert fact.columns == schemas.FACT_COLUMNS
    assert dict(fact.dtypes)["total_price"] == "decimal(38,0)"


def test_mart_totals_agree(spark, sf01):
    rows = {r.mart: r for r in marts.curated_marts_build(spark, sf01).collect()}
    total = conform.global_orders(spark, sf01).agg(F.sum("total_price_usd")).first()[0]
    for mart in ("global_sales_order_brand", "global_sales_order_country", "global_sales_order_quarter"):
        assert rows[mart].total_sales_amount == total


def test_product_merge_keeps_existing_keys(spark, sf01):
    from salesloom.sources import Landing
    from salesloom.sources.feeds import read_dim_prior
    prior = read_dim_prior(spark, Landing(sf01), "dim_product", "product_key", schemas.PRODUCT_ATTRS)
    merged = star.product_dim_merge(spark, sf01)
    assert prior.exceptAll(merged).count() == 0
    new = merged.exceptAll(prior)
    max_prior = prior.agg(F.max("product_key")).first()[0]
    assert new.where(F.col("product_key") <= max_prior).count() == 0
    assert merged.select("product_key").distinct().count() == merged.count()
    # Every product sold is now a member (members with a NULL part match nothing,
    # so they are inserted as new rows).
    sold = conform.global_orders(spark, sf01).select(*schemas.PRODUCT_ATTRS).distinct()
    assert sold.exceptAll(merged.select(*schemas.PRODUCT_ATTRS).distinct()).count() == 0


def test_refresh_rerun_gives_same_counts(spark, sf001):
    from salesloom.plans import refresh

    first = {r.table_name: r.row_count for r in refresh.end_to_end_refresh(spark, sf001).collect()}
    second = {r.table_name: r.row_count for r in refresh.end_to_end_refresh(spark, sf001).collect()}
    assert first == second
    assert len(first) == 16
    assert first["global_sales_order"] == first["global_sales_order_deduped"]
