"""Offers to buyers and restated months, against SQL that takes every pair and every snapshot."""

from __future__ import annotations

import pytest

from adega.plans import recommendations, restatements
from adega.operators.latest import current_completed_sales
from adega.sources import tables
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_offers_equal_brute_force(spark, data_root, scale):
    found = recommendations.run_recommend_labels(spark, f"{data_root}/{scale}")
    assert_matches_sql(found, f"{data_root}/{scale}", recommendations.RECOMMEND_LABELS_SQL)


def test_offers_of_a_small_shop(spark):
    # Made-up buyers: everyone with a has b, one of them c; x isn't in the catalog; "all" has every label.
    bought = {"u1": "ab", "u2": "ab", "u3": "abc", "u4": "a", "u5": "x", "all": "abcd"}
    rows = [(f"{who}{k}", who, f" {label}", "concluída", k) for who, labels in bought.items() for k, label in enumerate(labels)]
    rows.append(("p", "u4", "d", "pendente", 1))
    sales = spark.createDataFrame(rows, "sale_id string, customer_id string, label string, status string, extracted_at int")
    catalog = spark.createDataFrame([(x,) for x in "abcd"], "label string")
    found = {(r.customer_id, r["rank"]): (r.label, r.score) for r in recommendations.recommend_labels(sales, catalog).collect()}
    assert found[("u4", 1)] == ("b", round(4 / 20**0.5, 6))
    assert [found[("u4", k)][0] for k in (1, 2, 3)] == ["b", "c", "d"]
    assert not [k for k in found if k[0] in ("u5", "all")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restatements_equal_snapshots(spark, data_root, scale):
    found = restatements.run_monthly_restatements(spark, f"{data_root}/{scale}")
    assert_matches_sql(found, f"{data_root}/{scale}", restatements.MONTHLY_RESTATEMENTS_SQL)


def test_changes_add_up_to_today(spark, sf001):
    changes = restatements.run_monthly_restatements(spark, sf001)
    total = changes.agg({"sales_change": "sum"}).first()[0]
    assert total == current_completed_sales(tables.wine_sales(spark, sf001)).count()
