"""Reports over the global orders against DuckDB SQL stating the same results."""

import pytest

from salesloom.plans import analytics
from tests.compare import assert_same
from tests.conftest import duck

REPORTS = [
    ("monthly_sales_by_country", analytics.MONTHLY_SALES_BY_COUNTRY_SQL),
    ("top_models_by_quarter", analytics.TOP_MODELS_BY_QUARTER_SQL),
    ("customer_value", analytics.CUSTOMER_VALUE_SQL),
    ("customer_order_frequency", analytics.CUSTOMER_ORDER_FREQUENCY_SQL),
    ("promotion_effectiveness", analytics.PROMOTION_EFFECTIVENESS_SQL),
    ("payment_mix_by_country", analytics.PAYMENT_MIX_BY_COUNTRY_SQL),
    ("shipping_status_by_country", analytics.SHIPPING_STATUS_BY_COUNTRY_SQL),
    ("return_rate_by_brand", analytics.RETURN_RATE_BY_BRAND_SQL),
    ("daily_sales_running_total", analytics.DAILY_SALES_RUNNING_TOTAL_SQL),
    ("brand_share_by_country", analytics.BRAND_SHARE_BY_COUNTRY_SQL),
    ("sales_rollup", analytics.SALES_ROLLUP_SQL),
    ("quarter_over_quarter_growth", analytics.QUARTER_OVER_QUARTER_GROWTH_SQL),
    ("price_by_model_quarter", analytics.PRICE_BY_MODEL_QUARTER_SQL),
    ("top_customers_by_country", analytics.TOP_CUSTOMERS_BY_COUNTRY_SQL),
    ("customer_cohorts", analytics.CUSTOMER_COHORTS_SQL),
    ("customer_lifetime_value_by_cohort", analytics.CUSTOMER_LIFETIME_VALUE_BY_COHORT_SQL),
    ("delivered_revenue_by_country_quarter", analytics.DELIVERED_REVENUE_BY_COUNTRY_QUARTER_SQL),
    ("tax_rate_check", analytics.TAX_RATE_CHECK_SQL),
    ("payment_failure_rate", analytics.PAYMENT_FAILURE_RATE_SQL),
    ("cross_country_order_ids", analytics.CROSS_COUNTRY_ORDER_IDS_SQL),
    ("customer_name_variants", analytics.CUSTOMER_NAME_VARIANTS_SQL),
]


@pytest.mark.parametrize("name,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_duckdb(spark, odd, name, sql):
    assert_same(getattr(analytics, name)(spark, odd), duck(odd), sql)
