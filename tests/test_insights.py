"""Pricing and loyalty insights."""

from __future__ import annotations

import bisect
import collections

import pytest
from pyspark.sql import functions as F

from adega.functions.money import parse_amount
from adega.operators.latest import current_completed_sales
from adega.plans import insights
from adega.sources import tables
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_basket_mix_matches_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_matches_sql(insights.run_basket_mix_by_state(spark, path), path, insights.BASKET_MIX_BY_STATE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeat_rate_matches_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_matches_sql(insights.run_repeat_purchase_rate(spark, path), path, insights.REPEAT_PURCHASE_RATE_SQL)


def test_label_price_drift_against_brute_force(spark, sf001):
    sales = tables.wine_sales(spark, sf001)
    catalog = tables.wine_catalog(spark, sf001)
    bands = {r.label: (r.price_min, r.price_max) for r in catalog.collect()}
    cur = current_completed_sales(sales, ["sale_id", "sale_date", "label", "price"]).select(
        "label", F.trunc("sale_date", "month").alias("m"), parse_amount("price").cast("double").alias("a")
    ).where(F.col("a").isNotNull() & F.col("m").isNotNull())
    groups = collections.defaultdict(list)
    for r in cur.collect():
        if r.label in bands:
            groups[(r.label, r.m)].append(r.a)
    out = {(r.label, r.month): r for r in insights.label_price_drift(sales, catalog).collect()}
    assert out.keys() == groups.keys()
    for key, values in groups.items():
        r, lo, hi = out[key], *bands[key[0]]
        values.sort()
        assert r.sales == len(values)
        assert r.below_band == sum(v < lo for v in values) and r.above_band == sum(v > hi for v in values)
        below = bisect.bisect_left(values, r.median_price) / len(values)
        at_or_below = bisect.bisect_right(values, r.median_price) / len(values)
        assert r.median_price in values
        assert below - 0.01 <= 0.5 <= at_or_below + 0.01


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_label_seasonality_matches_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    out = insights.label_seasonality(tables.wine_sales(spark, path))
    assert_matches_sql(out, path, insights.LABEL_SEASONALITY_SQL)
