"""Fact and dashboard reports against their SQL statements over the real tables."""

from __future__ import annotations

import pytest

from adega.plans import dashboard, gold_model
from tests.helpers import assert_matches_sql, rows_of

CASES = [
    (gold_model.run_completed_sales_fact, gold_model.COMPLETED_SALES_FACT_SQL, False),
    (dashboard.run_annual_sales_by_category, dashboard.ANNUAL_SALES_BY_CATEGORY_SQL, True),
    (dashboard.run_units_in_year, dashboard.UNITS_IN_YEAR_SQL, False),
    (dashboard.run_rose_value_in_year, dashboard.ROSE_VALUE_IN_YEAR_SQL, False),
    (dashboard.run_sparkling_value_in_year, dashboard.SPARKLING_VALUE_IN_YEAR_SQL, False),
    (dashboard.run_country_units_in_year, dashboard.COUNTRY_UNITS_IN_YEAR_SQL, False),
    (dashboard.run_category_share, dashboard.CATEGORY_SHARE_SQL, True),
    (dashboard.run_filtered_report, dashboard.FILTERED_REPORT_SQL, True),
    (dashboard.run_sales_rollup, dashboard.SALES_ROLLUP_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, run, sql, ordered):
    path = f"{data_root}/{folder}"
    assert_matches_sql(run(spark, path), path, sql, ordered=ordered)


def test_shares_sum_to_100(spark, sf001):
    rows = dashboard.run_category_share(spark, sf001).collect()
    assert abs(sum(r.percent for r in rows) - 100.0) < 1e-6


def test_filters_empty_list_selects_nothing(spark, sf001):
    fact = gold_model.run_completed_sales_fact(spark, sf001)
    assert dashboard.filtered_report(fact, categories=[]).count() == 0
    assert dashboard.filtered_report(fact).count() == dashboard.annual_sales_by_category(fact).count()
    only_2025 = dashboard.global_filters(fact, years=[2025])
    assert rows_of(dashboard.category_share(only_2025)) == rows_of(dashboard.category_share(fact))


def test_counters_scan_once_and_join_nothing(spark, sf0001):
    for report in (dashboard.run_units_in_year, dashboard.run_country_units_in_year):
        plan = report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and "Join" not in plan


def test_selected_years_reach_the_scan(spark, sf0001):
    plan = dashboard.run_filtered_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2
    assert "GreaterThanOrEqual(sale_date,2024-01-01)" in plan
