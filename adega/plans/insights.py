"""Pricing and loyalty insights over current completed sales.

* ``label_price_drift`` follows what buyers actually paid per label and month
  against the catalog's list-price band, to catch list-price changes and
  keying slips early.
* ``repeat_purchase_rate`` measures, per month of first purchase, how many
  buyers come back for a second completed purchase within a window.
* ``basket_mix_by_state`` shows each category's share of value per buyer
  state and quarter, for regional stock planning.
* ``label_seasonality`` shows in which months each label sells, to time promotions.

All aggregate before any window: sales are reduced to one row per
(customer, day), (label, month) or (state, quarter, category) first, so no
customer's raw rows ever share one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adega.functions.money import TOTAL_TYPE, amount_sum, parse_amount
from adega.operators.joins import bounded_broadcast
from adega.operators.latest import current_completed_sales
from adega.sources import tables


def label_price_drift(sales: DataFrame, catalog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per catalog label and sale month: sales, approximate median paid price,
    the list band, and how many sales fell below or above it."""
    cur = current_completed_sales(sales, ["sale_id", "sale_date", "label", "price"]).select(
        "label", F.trunc("sale_date", "month").alias("month"), parse_amount("price").cast("double").alias("amount")
    ).where(F.col("amount").isNotNull() & F.col("month").isNotNull())
    bands = bounded_broadcast(catalog.select("label", "price_min", "price_max"))
    joined = cur.join(bands, "label")
    return (
        joined.groupBy("label", "month", "price_min", "price_max")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.percentile_approx("amount", 0.5, accuracy).alias("median_price"),
            F.count(F.when(F.col("amount") < F.col("price_min"), 1)).alias("below_band"),
            F.count(F.when(F.col("amount") > F.col("price_max"), 1)).alias("above_band"),
        )
        .select("label", "month", "sales", "median_price", "price_min", "price_max", "below_band", "above_band")
    )


def repeat_purchase_rate(sales: DataFrame, within_days: int = 90) -> DataFrame:
    """Per month of a buyer's first completed purchase: buyers, and those whose
    second completed purchase came within ``within_days`` of the first.

    Two purchases on the first day count as a repeat on day 0.
    """
    cur = current_completed_sales(sales, ["sale_id", "customer_id", "sale_date"]).where(
        F.col("sale_date").isNotNull()
    )
    per_day = cur.groupBy("customer_id", "sale_date").agg(F.count(F.lit(1)).alias("_n"))
    # At most one row per customer and calendar day reaches this window.
    order = Window.partitionBy("customer_id").orderBy("sale_date")
    ranked = per_day.select(
        "customer_id", "sale_date", "_n",
        F.row_number().over(order).alias("_k"),
        F.lead("sale_date").over(order).alias("_next_day"),
    ).where(F.col("_k") == 1)
    second = F.when(F.col("_n") >= 2, F.col("sale_date")).otherwise(F.col("_next_day"))
    gap = F.datediff(second, F.col("sale_date"))
    return ranked.groupBy(F.trunc("sale_date", "month").alias("first_month")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(gap <= within_days, 1)).alias("repeat_buyers"),
    ).withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def label_seasonality(sales: DataFrame) -> DataFrame:
    """Completed-sales value per label and calendar month over all years, to time promotions.

    ``years`` counts the years with such a sale. ``month_share`` divides by the
    label's value over all months, through a window over at most twelve rows per label; it is NULL when
    that is zero.
    """
    cur = current_completed_sales(sales, ["sale_id", "sale_date", "label", "price"]).where(
        F.col("sale_date").isNotNull() & F.col("label").isNotNull()
    )
    per = cur.groupBy("label", F.month("sale_date").alias("month")).agg(
        F.size(F.collect_set(F.year("sale_date"))).cast("bigint").alias("years"),
        F.coalesce(amount_sum(parse_amount("price")).cast("double"), F.lit(0.0)).alias("value"),
    )
    total = F.sum("value").over(Window.partitionBy("label"))
    return per.select("label", "month", "years", "value", F.when(total != 0, F.col("value") / total).alias("month_share"))


LABEL_SEASONALITY_SQL = """
WITH cur AS (
  SELECT label, sale_date, status, price FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY extracted_at DESC) AS rn FROM wine_sales) WHERE rn = 1),
per AS (
  SELECT label, month(sale_date)::INT AS month, COUNT(DISTINCT year(sale_date)) AS years,
         COALESCE(SUM(TRY_CAST(replace(price, ',', '') AS DECIMAL(18,2))), 0)::DOUBLE AS value
  FROM cur WHERE status = 'concluída' AND sale_date IS NOT NULL AND label IS NOT NULL GROUP BY ALL)
SELECT label, month, years, value,
       CASE WHEN SUM(value) OVER (PARTITION BY label) <> 0
            THEN value / SUM(value) OVER (PARTITION BY label) END AS month_share
FROM per
"""


def run_label_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return label_seasonality(tables.wine_sales(spark, folder))


def basket_mix_by_state(sales: DataFrame) -> DataFrame:
    """Each category's share of completed-sales value per buyer state and quarter.

    States and categories are exact text; NULLs form their own groups. The
    share divides by the (state, quarter) total through a window over the
    aggregated rows; it is NULL when that total is zero or NULL.
    """
    cur = current_completed_sales(sales, ["sale_id", "sale_date", "state", "category", "price"])
    per = cur.groupBy(
        "state",
        F.year("sale_date").alias("year"),
        F.quarter("sale_date").alias("quarter"),
        "category",
    ).agg(F.coalesce(amount_sum(parse_amount("price")), F.lit(0).cast(TOTAL_TYPE)).alias("_value"))
    total = F.sum("_value").over(Window.partitionBy("state", "year", "quarter"))
    return per.select(
        "state", "year", "quarter", "category",
        F.col("_value").cast("double").alias("value"),
        F.when(total != 0, F.col("_value").cast("double") / total.cast("double")).alias("share"),
    )


def run_basket_mix_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return basket_mix_by_state(tables.wine_sales(spark, folder))


def run_label_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    return label_price_drift(tables.wine_sales(spark, folder), tables.wine_catalog(spark, folder))


def run_repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_purchase_rate(tables.wine_sales(spark, folder))


REPEAT_PURCHASE_RATE_SQL = """
WITH cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY extracted_at DESC) AS rn FROM wine_sales)
  WHERE rn = 1 AND status = 'concluída' AND sale_date IS NOT NULL),
ordered AS (SELECT customer_id, sale_date,
                   row_number() OVER (PARTITION BY customer_id ORDER BY sale_date, sale_id) AS k FROM cur),
firsts AS (SELECT a.customer_id, a.sale_date AS first_day, b.sale_date AS second_day
           FROM ordered a LEFT JOIN ordered b ON a.customer_id = b.customer_id AND b.k = 2 WHERE a.k = 1)
SELECT date_trunc('month', first_day)::DATE AS first_month, COUNT(*) AS buyers,
       COUNT(*) FILTER (WHERE date_diff('day', first_day, second_day) <= 90) AS repeat_buyers,
       COUNT(*) FILTER (WHERE date_diff('day', first_day, second_day) <= 90) / COUNT(*) AS repeat_rate
FROM firsts GROUP BY 1
"""

BASKET_MIX_BY_STATE_SQL = """
WITH cur AS (SELECT *, TRY_CAST(replace(price, ',', '') AS DECIMAL(18,2)) AS amount FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY extracted_at DESC) AS rn FROM wine_sales)
  WHERE rn = 1 AND status = 'concluída'),
per AS (SELECT state, year(sale_date)::INT AS year, quarter(sale_date)::INT AS quarter, category,
               COALESCE(SUM(amount), 0) AS v FROM cur GROUP BY ALL)
SELECT state, year, quarter, category, v::DOUBLE AS value,
       CASE WHEN SUM(v) OVER (PARTITION BY state, year, quarter) <> 0
            THEN v::DOUBLE / (SUM(v) OVER (PARTITION BY state, year, quarter))::DOUBLE END AS share
FROM per
"""
