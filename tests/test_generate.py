"""The seeded generator: exact size, shares, ranges and partition independence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adega.sources import tables
from adega.sources.generate import DAYS_BACK, generate_batches, generate_sales
from adega.sources.tables import BUSINESS_COLUMNS

AS_OF = dt.date(2025, 12, 31)


def test_shares_and_ranges(spark, sf0001):
    catalog = tables.wine_catalog(spark, sf0001)
    n = 120_000
    df = generate_sales(spark, catalog, n, seed=5, as_of=AS_OF).cache()
    assert df.columns == BUSINESS_COLUMNS
    assert df.count() == n
    assert df.select("sale_id").distinct().count() == n
    assert df.select("customer_id").distinct().count() == n
    for col, values in (("category", 4), ("status", 3), ("quantity", 12)):
        shares = [r["count"] / n for r in df.groupBy(col).count().collect()]
        assert len(shares) == values
        assert all(abs(s - 1 / values) <= 0.01 for s in shares), (col, shares)
    lo, hi = df.agg(F.min("sale_date"), F.max("sale_date")).first()
    assert lo >= AS_OF - dt.timedelta(days=DAYS_BACK) and hi <= AS_OF
    bands = catalog.select("label", "category", "variety", "origin_country", "abv", "price_min", "price_max")
    joined = df.join(bands, ["label", "category", "variety", "origin_country", "abv"])
    assert joined.count() == n
    amount = F.col("price").cast("decimal(18,2)")
    assert joined.where((amount < F.col("price_min")) | (amount > F.col("price_max"))).count() == 0
    assert df.where(~F.col("price").rlike(r"^[0-9]+\.[0-9]{2}$")).count() == 0
    df.unpersist()


def test_same_rows_for_any_partitioning(spark, sf0001):
    catalog = tables.wine_catalog(spark, sf0001)

    def digest(parts):
        df = generate_sales(spark, catalog, 5000, seed=9, as_of=AS_OF, partitions=parts)
        return df.agg(F.bit_xor(F.xxhash64(*BUSINESS_COLUMNS)), F.count(F.lit(1))).first()

    assert digest(1) == digest(3) == digest(8)


def test_batches_written_per_folder(spark, sf0001, scratch):
    catalog = tables.wine_catalog(spark, sf0001)
    out = generate_batches(spark, catalog, f"{scratch}/gen-batches", batches=4, rows_per_batch=500, seed=1, as_of=AS_OF)
    assert sorted(map(tuple, out.collect())) == [(b, 500) for b in range(1, 5)]
    import os

    assert sorted(d for d in os.listdir(f"{scratch}/gen-batches") if d.startswith("batch=")) == [
        f"batch={b}" for b in range(1, 5)
    ]
