"""Gold loads, merges and surrogate keys."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from adega.operators.merge import MergeConflictError, merge_upsert
from adega.operators import star as _star
from adega.plans.gold_model import COMPLETED_SALES_FACT_SQL
from adega.sources import catalog


MERGE_TARGET = [(1, "a"), (2, "b"), (3, None), (4, "d"), (6, "f"), (None, "n")]
MERGE_SOURCE = [(1, "a"), (2, "B"), (3, "c"), (5, "e"), (6, None), (None, "n")]


def _merge(spark, **kw):
    t = spark.createDataFrame(MERGE_TARGET, "k int, v string")
    s = spark.createDataFrame(MERGE_SOURCE, "k int, v string")
    return sorted(map(tuple, merge_upsert(t, s, ["k"], **kw).collect()), key=lambda r: (r[0] is None, r[0] or 0))


def test_merge_sql_semantics(spark):
    assert _merge(spark) == [(1, "a"), (2, "B"), (3, None), (4, "d"), (5, "e"), (6, "f"), (None, "n"), (None, "n")]


def test_merge_null_safe(spark):
    assert _merge(spark, null_safe=True) == [(1, "a"), (2, "B"), (3, "c"), (4, "d"), (5, "e"), (6, None), (None, "n")]


def test_merge_always(spark):
    assert _merge(spark, when_matched="always") == [
        (1, "a"), (2, "B"), (3, "c"), (4, "d"), (5, "e"), (6, None), (None, "n"), (None, "n"),
    ]


def test_merge_rejects_two_source_rows_for_one_target(spark):
    t = spark.createDataFrame(MERGE_TARGET, "k int, v string")
    s = spark.createDataFrame(MERGE_SOURCE + [(2, "x")], "k int, v string")
    with pytest.raises(MergeConflictError):
        merge_upsert(t, s, ["k"]).collect()


def test_merge_empty_sides(spark):
    t = spark.createDataFrame(MERGE_TARGET, "k int, v string")
    empty = spark.createDataFrame([], "k int, v string")
    assert sorted(map(str, merge_upsert(t, empty, ["k"]).collect())) == sorted(map(str, t.collect()))
    assert merge_upsert(empty, t, ["k"]).count() == len(MERGE_TARGET)


def _eight_rows(spark):
    import datetime as dt

    # Made-up sales: s1 and s2 share a fact group, s5 has a thousands comma,
    # s7 has no status and s8 has no city.
    raw = [
        ("s1", "2025-01-10", "c1", "Ana", "ana@example.com", "Recife", "PE", "Tinto", "Red A", "Merlot", "França", 13.0, "100.00", 2, "concluída"),
        ("s2", "2025-01-10", "c1", "Ana", "ana@example.com", "Recife", "PE", "Tinto", "Red A", "Merlot", "França", 13.0, "50.50", 1, "concluída"),
        ("s3", "2025-01-10", "c2", "Bia", "bia@example.com", "Natal", "RN", "Tinto", "Red B", "Malbec", "Argentina", 14.2, "80.00", 5, "cancelada"),
        ("s4", "2025-02-01", "c2", "Bia", "bia@example.com", "Natal", "RN", "Rosé", "Pink A", "Blend", "França", 12.5, "49.50", 3, "concluída"),
        ("s5", "2025-02-01", "c3", "Caio", "caio@example.com", "Recife", "PE", "Espumante", "Fizz A", "Glera", "Itália", 11.0, "1,800.00", 1, "concluída"),
        ("s6", "2024-12-31", "c3", "Caio", "caio@example.com", "Recife", "PE", "Branco", "White A", "Riesling", "Alemanha", 11.5, "40.00", 12, "concluída"),
        ("s7", "2025-02-01", "c1", "Ana", "ana@example.com", "Recife", "PE", "Rosé", "Pink A", "Blend", "França", 12.5, "30.00", 4, None),
        ("s8", "2025-03-05", "c4", "Davi", "davi@example.com", None, "SP", "Branco", "White A", "Riesling", "Alemanha", 11.5, "60.00", 6, "concluída"),
    ]
    rows = [
        (*r[:1], dt.date.fromisoformat(r[1]), *r[2:], "Vendas Canal 01", dt.datetime(2025, 6, 1, 0, 0, i))
        for i, r in enumerate(raw)
    ]
    schema = (
        "sale_id string, sale_date date, customer_id string, customer_name string, customer_email string, "
        "city string, state string, category string, label string, variety string, origin_country string, "
        "abv double, price string, quantity int, status string, source_table string, extracted_at timestamp"
    )
    return spark.createDataFrame(rows, schema)


def test_eight_row_fact_and_fanout(spark):
    from adega.plans import dashboard
    from adega.plans.gold_model import fact_from_sales, fanout_fact_from_sales

    sales = _eight_rows(spark)

    def by_year_category(fact):
        return {(r.year, r.category): (r.q, r.v) for r in fact.groupBy("year", "category").agg(
            F.sum("quantity_sold").alias("q"), F.sum("value_sold").alias("v")).collect()}

    assert by_year_category(fact_from_sales(sales)) == {
        (2025, "Espumante"): (1.0, 1800.0), (2025, "Tinto"): (3.0, 150.5),
        (2025, "Rosé"): (3.0, 49.5), (2024, "Branco"): (12.0, 40.0),
    }
    fan = fanout_fact_from_sales(sales)
    assert by_year_category(fan) == {
        (2025, "Espumante"): (1.0, 1800.0), (2025, "Tinto"): (9.0, 451.5),
        (2025, "Rosé"): (6.0, 99.0), (2024, "Branco"): (24.0, 80.0),
    }
    assert dashboard.units_in_year(fan).first()[0] == 16.0
    assert dashboard.country_units_in_year(fan).first()[0] == 15.0
    shares = {r.category: round(r.percent, 4) for r in dashboard.category_share(fan).collect()}
    assert shares == {"Espumante": 76.5795, "Tinto": 19.2087, "Rosé": 4.2119}
    summary = {(str(r.year), r.month, r.day, r.status): (r.quantity_sold, r.value_sold)
               for r in _star.daily_summary(sales).collect()}
    assert summary[("2025", 2, 1, "concluída")] == (4.0, 1849.5)
    assert len(summary) == 5


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_split_join_equals_plain_join(spark, how):
    from adega.operators.joins import skew_split_join

    # Made-up rows: key "hot" carries a third of the left side; some keys miss on the right.
    left = spark.createDataFrame(
        [("hot", i) for i in range(3000)] + [(f"k{i % 500}", i) for i in range(6000)] + [(None, -1)],
        "k string, v int",
    )
    right = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"r{i}") for i in range(0, 500, 2)], "k string, r string")
    got = sorted(map(tuple, skew_split_join(left, right, "k", how).select("k", "v", "r").collect()), key=repr)
    expected = sorted(map(tuple, left.join(right, "k", how).select("k", "v", "r").collect()), key=repr)
    assert got == expected


def test_category_weights_move_to_the_totals(spark):
    rows = [("s1", "c1", "Tinto"), ("s2", "c1", "Tinto"), ("s3", "c2", "Branco")]
    sales = spark.createDataFrame(rows, "sale_id string, customer_id string, category string").selectExpr(
        "*", "DATE'2025-01-01' sale_date", "'x' city", "'y' state", "'z' origin_country", "'1.00' price", "2 quantity", "'concluída' status"
    )
    products = sales.select("sale_id", "category")
    customers = sales.selectExpr("customer_id", "'n' customer_name", "'e' customer_email").distinct()
    key, off = "spark.sql.autoBroadcastJoinThreshold", "-1"
    before = spark.conf.get(key)
    spark.conf.set(key, off)
    try:
        fact = _star.completed_fact_fanout(sales, None, products, customers)
        # Only the product counts are dealt out by category alone.
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"hashpartitioning\(category#\d+, ", plan)) == 1
        assert {(r.category, r.quantity_sold, r.value_sold) for r in fact.collect()} == {("Tinto", 8.0, 4.0), ("Branco", 2.0, 1.0)}
    finally:
        spark.conf.set(key, before)
