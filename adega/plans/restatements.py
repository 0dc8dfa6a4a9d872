"""How each month's reported sales changed after the fact.

A sale's state at the end of a month is its latest extraction by then. What a month of
extractions changed is the sum of single steps: a sale's old state leaves
the month of its sale date, and its new state joins one. Adding up these steps gives
every state ever reported, without a snapshot of all sales for each month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adega.functions.dates import utc_date
from adega.functions.money import parse_amount
from adega.functions.sales import is_completed
from adega.sources import tables


def monthly_restatements(sales: DataFrame) -> DataFrame:
    """Completed sales and their value per ``sale_month`` as known at the end of ``known_month``.

    One row for each month of extraction that changed either, with the changes against the state before.
    A null sale date is a month of its own.
    """
    versions = (
        sales.groupBy("sale_id", F.trunc(utc_date("extracted_at"), "month").alias("known_month"))
        .agg(F.max(F.struct("extracted_at", "sale_date", "status", "price")).alias("_last"))
        .select(
            "sale_id",
            "known_month",
            F.struct(
                F.trunc("_last.sale_date", "month").alias("sale_month"),
                F.coalesce(is_completed(F.col("_last.status")), F.lit(False)).alias("counts"),
                F.coalesce(parse_amount(F.col("_last.price")), F.lit(0)).alias("value"),
            ).alias("now"),
        )
    )
    # At most one row per sale and month, so these windows stay small.
    before = F.lag("now").over(Window.partitionBy("sale_id").orderBy("known_month"))
    step = lambda state, sign: F.struct(
        state["sale_month"].alias("sale_month"),
        F.lit(sign).alias("sales"),
        (state["value"] * sign).cast("decimal(38,2)").alias("value"),
        F.coalesce(state["counts"], F.lit(False)).alias("counts"),
    )
    steps = versions.withColumn("before", before).select(
        "known_month", F.explode(F.array(step(F.col("before"), -1), step(F.col("now"), 1))).alias("s")
    )
    changes = (
        steps.where("s.counts")
        .groupBy("s.sale_month", "known_month")
        .agg(F.sum("s.sales").alias("sales_change"), F.sum("s.value").alias("value_change"))
        .where("sales_change <> 0 OR value_change <> 0")
    )
    # One row per pair of months.
    so_far = Window.partitionBy("sale_month").orderBy("known_month")
    return changes.select(
        "sale_month",
        "known_month",
        F.sum("sales_change").over(so_far).alias("sales"),
        F.sum("value_change").over(so_far).cast("double").alias("value"),
        "sales_change",
        F.col("value_change").cast("double").alias("value_change"),
    )


def run_monthly_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_restatements(tables.wine_sales(spark, folder))


MONTHLY_RESTATEMENTS_SQL = """
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(extracted_at)), max(extracted_at), INTERVAL 1 MONTH))::DATE AS m
  FROM wine_sales),
known AS (
  SELECT m AS known_month, s.* FROM months JOIN wine_sales s ON s.extracted_at < (m + INTERVAL 1 MONTH)::TIMESTAMPTZ
  QUALIFY row_number() OVER (PARTITION BY m, sale_id ORDER BY extracted_at DESC) = 1),
states AS (
  SELECT date_trunc('month', sale_date)::DATE AS sale_month, known_month, count(*) AS sales,
         COALESCE(SUM(TRY_CAST(replace(price, ',', '') AS DECIMAL(18,2))), 0) AS value
  FROM known WHERE status = 'concluída' GROUP BY 1, 2),
every AS (
  SELECT s.sale_month, m AS known_month, COALESCE(t.sales, 0) AS sales, COALESCE(t.value, 0) AS value
  FROM (SELECT DISTINCT sale_month FROM states) s CROSS JOIN months
  LEFT JOIN states t ON t.sale_month IS NOT DISTINCT FROM s.sale_month AND t.known_month = m),
changes AS (
  SELECT *, sales - lag(sales, 1, 0) OVER w AS sales_change, value - lag(value, 1, 0) OVER w AS value_change
  FROM every WINDOW w AS (PARTITION BY sale_month ORDER BY known_month))
SELECT sale_month, known_month, sales::BIGINT AS sales, value::DOUBLE AS value, sales_change::BIGINT AS sales_change,
       value_change::DOUBLE AS value_change
FROM changes WHERE sales_change <> 0 OR value_change <> 0
"""
