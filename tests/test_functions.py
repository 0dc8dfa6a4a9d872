"""Column functions on hand-built edge cases."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from adega.functions.dates import lag_days, utc_date
from adega.functions.money import parse_amount
from adega.functions.sales import is_completed
from adega.plans.layers import typed_sales


def test_price_text_parsing(spark):
    # Made-up price texts, including deliberately malformed ones.
    texts = ["1,234.50", "12,50", "89.90", "x", "", "R$ 63,57", None, " 7.5 ", "1e3", "10.005"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r.a for r in df.select(parse_amount("p").alias("a")).collect()]
    d = decimal.Decimal
    assert got == [d("1234.50"), d("1250.00"), d("89.90"), None, None, None, None, d("7.50"), None, d("10.01")]


def test_strict_parsing_raises(spark):
    df = spark.createDataFrame([("x",)], "p string")
    with pytest.raises(Exception):
        df.select(parse_amount("p", lenient=False)).collect()


def test_status_is_exact_text(spark):
    df = spark.createDataFrame([(s,) for s in ["concluída", "concluida", "Concluída", "concluída ", None]], "status string")
    assert [r.c for r in df.select(is_completed().alias("c")).collect()] == [True, False, False, False, None]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, dt.date(2024, 12, 1))], "t timestamp, d date")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(utc_date("t").alias("u"), lag_days("t", "d").alias("lag")).first()
            assert row.u == dt.date(2025, 1, 1) and row.lag == 31
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_typed_sales_counts_unconvertible_values(spark):
    cols = ["SALE_ID", "SALE_DATE", "CUSTOMER_ID", "CATEGORY", "LABEL", "ABV", "PRICE", "QUANTITY", "STATUS",
            "SOURCE_TABLE", "EXTRACTED_AT"]
    # Made-up silver rows; s2 carries deliberately unconvertible text.
    rows = [
        ("s1", "2025-03-04", "c1", "Tinto", "L", "13.5", "1,250.00", "2", "concluída", "T", "2025-03-05T10:00:00.000001Z"),
        ("s2", "04/03/2025", "c2", "Rosé", "L", "abc", "R$ 9,90", "dois", None, "T", "ontem"),
        ("s3", None, "c3", None, None, None, None, None, None, "T", None),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    out = {r.sale_id: r for r in typed_sales(df).collect()}
    assert out["s1"].sale_date == dt.date(2025, 3, 4) and out["s1"].price == decimal.Decimal("1250.00")
    assert out["s1"].quantity == 2 and out["s1"].type_errors == 0
    assert out["s2"].sale_date is None and out["s2"].type_errors == 5
    assert out["s3"].type_errors == 0
