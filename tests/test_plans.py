"""Physical plans: no cartesian products, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from adega.plans import approx, dashboard, gold_model, quality


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _scans(plan: str) -> list[str]:
    """The detail block of every Parquet scan in a formatted plan."""
    blocks = plan.split("\n\n")
    return [b.strip() for b in blocks if b.strip().startswith("(") and "Scan parquet" in b.strip().splitlines()[0]]


def test_scan_reads_only_needed_columns_and_pushes_status(spark, sf0001):
    scans = _scans(_plan(dashboard.run_units_in_year(spark, sf0001)))
    assert scans
    completed = [s for s in scans if "EqualTo(status,concluída)" in s]
    assert completed, scans
    for s in completed:
        schema = [line for line in s.splitlines() if line.startswith("ReadSchema")][0]
        assert "customer_name" not in schema and "label" not in schema
        assert "GreaterThanOrEqual(sale_date,2025-01-01)" in s


def test_latest_row_lookup_combines_map_side(spark, sf0001):
    from adega.sources import tables

    plan = _plan(quality.dedupe_sales(tables.wine_sales(spark, sf0001)))
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2


def test_fanout_never_joins_rows_to_rows_on_category(spark, sf0001):
    plan = _plan(gold_model.run_completed_sales_fact_fanout(spark, sf0001))
    # The category weights come from an aggregate, so no join pairs sale rows with dimension rows.
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
