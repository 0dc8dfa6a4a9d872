"""Approximate reports checked against exact answers computed by brute force."""

from __future__ import annotations

import bisect
import collections
import math

from pyspark.sql import functions as F

from adega.functions.money import parse_amount
from adega.operators.latest import current_completed_sales
from adega.operators.sketches import frequent_values
from adega.plans import approx
from adega.sources import tables


def test_distinct_customers_within_5_percent(spark, sf001):
    sales = tables.wine_sales(spark, sf001)
    exact = {
        (r.year, r.month): r.n
        for r in sales.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    est = {(r.year, r.month): r.customers_estimate for r in approx.approx_distinct_customers_by_month(sales).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, (key, est[key], n)


def test_price_quantiles_rank_error(spark, sf001):
    sales = tables.wine_sales(spark, sf001)
    cur = current_completed_sales(sales, ["sale_id", "category", "price"]).select(
        "category", parse_amount("price").cast("double").alias("a")
    ).where(F.col("a").isNotNull())
    prices = collections.defaultdict(list)
    for r in cur.collect():
        prices[r.category].append(r.a)
    out = approx.approx_price_quantiles_by_category(sales).collect()
    assert {r.category for r in out} == set(prices)
    for r in out:
        values = sorted(prices[r.category])
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            below = bisect.bisect_left(values, v) / len(values)
            at_or_below = bisect.bisect_right(values, v) / len(values)
            assert below - 0.01 <= q <= at_or_below + 0.01, (r.category, q, v, below, at_or_below)


def test_top_customers_error_bounds(spark, sf001):
    sales = tables.wine_sales(spark, sf001)
    n = sales.count()
    counts = collections.Counter({r.customer_id: r["count"] for r in sales.groupBy("customer_id").count().collect()})
    out = approx.approx_top_customers(sales).collect()
    assert [r.rank for r in out] == list(range(1, 11))
    tenth = sorted(counts.values(), reverse=True)[9]
    assert out[0].customer_id == counts.most_common(1)[0][0]
    for r in out:
        assert abs(r.estimated_rows - counts[r.customer_id]) <= 0.001 * n
        assert counts[r.customer_id] >= tenth - 0.002 * n


def test_frequent_values_find_the_hot_one(spark):
    # A skewed column where one value holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"v{i % 700}",) for i in range(6000)] + [(None,)] * 9000
    found = frequent_values(spark.createDataFrame(rows, "v string").repartition(5), "v", 50)
    assert next(iter(found)) == "hot"
    assert abs(found["hot"] - 3000) <= 0.001 * len(rows)


def test_top_customers_fill_ten_ranks_when_most_are_tied(spark):
    ids = ["frequent"] * 50 + [f"c{i}" for i in range(40_000)]
    out = approx.approx_top_customers(spark.createDataFrame([(i,) for i in ids], "customer_id string")).collect()
    assert [r.rank for r in out] == list(range(1, 11))
    assert out[0].customer_id == "frequent"
    assert len({r.customer_id for r in out}) == 10


def test_sample_is_seeded_and_proportional(spark, sf001):
    sales = tables.wine_sales(spark, sf001)
    f = 0.1
    a = approx.sample_sales_by_source(sales, f, seed=3)
    b = approx.sample_sales_by_source(sales.repartition(7), f, seed=3)
    key = ["sale_id", "extracted_at", "source_table"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    per_source = {r.source_table: r["count"] for r in sales.groupBy("source_table").count().collect()}
    got = {r.source_table: r["count"] for r in a.groupBy("source_table").count().collect()}
    for src, n in per_source.items():
        assert abs(got.get(src, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_sample_of_a_large_copy_group_is_exact_and_spread(spark, sf001):
    sales = tables.wine_sales(spark, sf001)
    one = sales.orderBy("sale_id", "extracted_at").limit(1)
    # Made-up extract: one row repeated 25,000 times beside the real rows.
    copies = one.select("*", F.explode(F.sequence(F.lit(1), F.lit(25_000))).alias("_n")).drop("_n")
    df = sales.unionByName(copies)
    a = approx.sample_sales_by_source(df, 0.2, seed=4, block=1000)
    b = approx.sample_sales_by_source(df, 0.2, seed=4, block=100_000)
    key = ["sale_id", "extracted_at", "source_table"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    hot = one.first()
    n_hot = a.where((F.col("sale_id") == hot.sale_id) & (F.col("extracted_at") == hot.extracted_at)).count()
    n = 25_000 + sales.where((F.col("sale_id") == hot.sale_id) & (F.col("extracted_at") == hot.extracted_at)).count()
    assert abs(n_hot - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1
