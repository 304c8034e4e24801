"""Load tracing and quality reports against DuckDB SQL stating the same results."""

import pytest

from salesloom.plans import quality
from tests.compare import assert_same
from tests.conftest import duck

REPORTS = [
    ("model_part_counts", quality.MODEL_PART_COUNTS_SQL),
    ("rejected_rows_summary", quality.REJECTED_ROWS_SUMMARY_SQL),
    ("late_arrivals", quality.LATE_ARRIVALS_SQL),
    ("amount_consistency_check", quality.AMOUNT_CONSISTENCY_CHECK_SQL),
    ("duplicate_order_report", quality.DUPLICATE_ORDER_REPORT_SQL),
    ("order_status_changes", quality.ORDER_STATUS_CHANGES_SQL),
    ("latest_order_status", quality.LATEST_ORDER_STATUS_SQL),
    ("landing_manifest", quality.LANDING_MANIFEST_SQL),
    ("feed_freshness", quality.FEED_FRESHNESS_SQL),
    ("file_reconciliation", quality.FILE_RECONCILIATION_SQL),
    ("as_written_comparison", quality.AS_WRITTEN_COMPARISON_SQL),
]


@pytest.mark.parametrize("name,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_quality_report_matches_duckdb(spark, odd, name, sql):
    assert_same(getattr(quality, name)(spark, odd), duck(odd), sql)
