"""True prices, what moved the value, and sales in standard spellings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from adega.functions.text import plain
from adega.plans import enrichment, prices
from adega.sources import tables
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "run, sql",
    [
        (prices.run_repair_prices, prices.REPAIR_PRICES_SQL),
        (prices.run_explain_value_change, prices.EXPLAIN_VALUE_CHANGE_SQL),
        (enrichment.run_enrich_sales, enrichment.ENRICH_SALES_SQL),
    ],
)
def test_equal_sql(spark, data_root, scale, run, sql):
    assert_matches_sql(run(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", sql)


# Made-up prices of a wine listed from 80 to 900, and in another row from 1200 to 1300.
CASES = {
    "89.90": ("89.90", "kept"), "1,250.00": ("1250.00", "kept"), "89,90": ("89.90", "repaired"), "R$ 99,5": ("99.50", "repaired"),
    " 80 ": ("80.00", "kept"), "R$1.250,00": ("1250.00", "repaired"), "1500.004": (None, "unresolved"), "99.995": ("100.00", "kept"),
    "8.99": (None, "unresolved"), "": (None, "unresolved"), None: (None, "unresolved"), "-90": (None, "unresolved"),
    "90.": (None, "unresolved"), "1,2,50": ("1250.00", "kept"), "R$ 100": ("100.00", "repaired"), "9e1": (None, "unresolved"),
}


def test_every_outcome_of_a_price(spark, tmp_path):
    sales = spark.createDataFrame(
        [(str(i), " Wine A", p, 1) for i, p in enumerate(CASES)] + [("x", "Wine B", "90", 1), ("y", None, "90", 1)],
        "sale_id string, label string, price string, extracted_at int",
    )
    catalog = spark.createDataFrame([("Wine A ", 80.0, 900.0), ("Wine A", 1200.0, 1300.0)], "label string, price_min double, price_max double")
    repaired = prices.repair_prices(sales, catalog)
    stored = prices.store_repaired_prices(repaired, f"{tmp_path}/prices", f"{tmp_path}/review")
    found = {r.sale_id: (r.amount, r.outcome) for r in stored.collect()}
    assert found.pop("x") == found.pop("y") == (None, "unresolved")
    assert found == {str(i): (a and Decimal(a), o) for i, (a, o) in enumerate(CASES.values())}
    assert spark.read.parquet(f"{tmp_path}/review").count() == sum(o == "unresolved" for _, o in CASES.values()) + 2


def test_effects_add_up(spark, sf001):
    for r in prices.run_explain_value_change(spark, sf001).collect():
        assert r.volume_effect + r.mix_effect + r.price_effect == pytest.approx(r.value_change, abs=0.02)


def test_plain_text(spark):
    # The last text has its accents as characters of their own.
    texts = [" CONCLUÍDA ", "Rosé", "Ünïcødé", "ação", "ação", None, ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(plain("t")).collect()
    assert [r[0] for r in rows] == ["concluida", "rose", "unicøde", "acao", "acao", None, ""]


def test_several_matching_lookup_rows_take_the_smallest(spark):
    day = dt.date(2025, 1, 1)
    columns = "sale_id string, sale_date date, customer_id string, state string, label string, category string, variety string, "
    sales = spark.createDataFrame(
        [("1", day, "c", "sp ", "VINHO é", "x", "y", "z", 1.0, "5", 1, "Concluida", 1), ("2", None, "d", None, None, *[None] * 6, "?", 1)],
        columns + "origin_country string, abv double, price string, quantity int, status string, extracted_at int",
    )
    wine = lambda sku, label, kind: (sku, label, kind, "v", "o", 12.0, 1.0, 9.0)
    catalog = spark.createDataFrame(
        [wine(7, "vinho e", "late"), wine(3, "Vinho É", "early")],
        "sku long, label string, category string, variety string, origin_country string, abv double, price_min double, price_max double",
    )
    states = spark.createDataFrame([("SP", "Sudeste"), ("Sp", "later")], "state_code string, region string")
    accounts = spark.createDataFrame([("c", day)], "customer_id string, signed_up_on date")
    first, second = enrichment.enrich_sales(sales, catalog, states, accounts).orderBy("sale_id").collect()
    assert (first.sku, first.label, first.category, first.state, first.region) == (3, "Vinho É", "early", "SP", "Sudeste")
    assert (first.status, first.has_account, first.signed_up_on, first.amount) == ("concluída", True, day, None)
    assert (second.sku, second.label, second.status, second.has_account) == (None, None, "?", False)


def test_no_sales(spark, sf0001):
    none = tables.wine_sales(spark, sf0001).where("false")
    catalog = tables.wine_catalog(spark, sf0001)
    assert prices.repair_prices(none, catalog).count() == prices.explain_value_change(none, catalog).count() == 0
