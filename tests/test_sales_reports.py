"""Sales reports against their SQL statements over the real tables."""

from __future__ import annotations

import pytest

from adega.plans import sales_reports as r
from tests.helpers import assert_matches_sql

CASES = [
    (r.run_monthly_sales_by_state, r.MONTHLY_SALES_BY_STATE_SQL),
    (r.run_sales_by_region, r.SALES_BY_REGION_SQL),
    (r.run_top_labels_by_year, r.TOP_LABELS_BY_YEAR_SQL),
    (r.run_category_yoy_growth, r.CATEGORY_YOY_GROWTH_SQL),
    (r.run_status_mix_by_month, r.STATUS_MIX_BY_MONTH_SQL),
    (r.run_cancellation_rate_by_category, r.CANCELLATION_RATE_BY_CATEGORY_SQL),
    (r.run_running_value_ytd, r.RUNNING_VALUE_YTD_SQL),
    (r.run_moving_avg_daily_value, r.MOVING_AVG_DAILY_VALUE_SQL),
    (r.run_extraction_lag_report, r.EXTRACTION_LAG_REPORT_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, run, sql):
    assert_matches_sql(run(spark, sf001), sf001, sql)


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, data_root, run, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(run(spark, odd), odd, sql)
