"""The global order pipeline against DuckDB SQL stating the same results."""

import pytest

from salesloom import schemas
from salesloom.plans import conform, marts, raw, star
from tests.compare import assert_same
from tests.conftest import duck

NO_STAMP = [c for c in schemas.GLOBAL_COLUMNS if c != "insert_dts"]


@pytest.fixture(scope="module", params=["sf01", "odd"])
def landing(request):
    return request.getfixturevalue(request.param)


def test_feed_validation(spark, landing):
    assert_same(raw.feed_validation(spark, landing), duck(landing), raw.FEED_VALIDATION_SQL)


def test_conformed_rows(spark, landing):
    assert_same(conform.conformed_rows(spark, landing), duck(landing), conform.CONFORMED_ROWS_SQL)


def test_global_orders(spark, landing):
    got = conform.global_orders_build(spark, landing)
    assert got.columns == schemas.GLOBAL_COLUMNS
    assert_same(got, duck(landing), conform.GLOBAL_ORDERS_SQL, NO_STAMP)


def test_global_orders_as_written(spark, landing):
    got = conform.global_orders_as_written(spark, landing)
    assert_same(got, duck(landing), conform.GLOBAL_ORDERS_AS_WRITTEN_SQL, NO_STAMP)


def test_as_written_usa_mirrors_india(spark, sf01):
    got = conform.global_orders(spark, sf01, conform.AS_WRITTEN)
    same = [c for c in NO_STAMP if c not in ("country", "unique_order_id")]
    india = got.where("country = 'INDIA'").select(*same)
    usa = got.where("country = 'USA'").select(*same)
    assert india.exceptAll(usa).count() == 0 and usa.exceptAll(india).count() == 0


@pytest.mark.parametrize("query,sql", [
    (marts.sales_by_brand, marts.SALES_BY_BRAND_SQL),
    (marts.sales_by_country, marts.SALES_BY_COUNTRY_SQL),
    (marts.sales_by_quarter, marts.SALES_BY_QUARTER_SQL),
    (star.fact_orphans, star.FACT_ORPHANS_SQL),
    (star.fact_sales_by_dimension, star.FACT_SALES_BY_DIMENSION_SQL),
])
def test_marts_and_star_reports(spark, landing, query, sql):
    assert_same(query(spark, landing), duck(landing), sql)


def test_delivered_orders(spark, sf01):
    got = marts.delivered_orders(spark, sf01)
    assert_same(got, duck(sf01), marts.DELIVERED_ORDERS_SQL, NO_STAMP)


def test_rerun_of_global_orders_does_not_double(spark, sf001):
    first = conform.global_orders_build(spark, sf001).count()
    assert conform.global_orders_build(spark, sf001).count() == first
