"""The gold star model computed from sale rows, without storing it.

Reports that read the completed-sales fact derive it here from the sale rows;
``adega.plans.gold`` stores the same tables in the gold layer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.operators import star
from adega.sources import tables

# The completed-sales fact over the sale rows, in DuckDB SQL. Used by the tests
# and shared by the reports that read the fact.
COMPLETED_SALES_FACT_SQL = """
WITH cust AS (
  SELECT customer_id, customer_name, customer_email FROM (
    SELECT customer_id, customer_name, customer_email,
           row_number() OVER (PARTITION BY customer_id
             ORDER BY extracted_at DESC, sale_id DESC NULLS LAST,
                      customer_name DESC NULLS LAST, customer_email DESC NULLS LAST) AS rn
    FROM wine_sales) WHERE rn = 1),
prod AS (
  SELECT sale_id, category FROM (
    SELECT sale_id, category,
           row_number() OVER (PARTITION BY sale_id
             ORDER BY extracted_at DESC, price DESC NULLS LAST, category DESC NULLS LAST,
                      label DESC NULLS LAST, variety DESC NULLS LAST, abv DESC NULLS LAST) AS rn
    FROM wine_sales) WHERE rn = 1),
loc AS (SELECT DISTINCT city, state, origin_country FROM wine_sales)
SELECT year(s.sale_date)::INT AS year, month(s.sale_date)::INT AS month, day(s.sale_date)::INT AS day,
       s.city, s.state, s.origin_country, p.category, c.customer_name, c.customer_email, s.customer_id,
       SUM(s.quantity)::DOUBLE AS quantity_sold,
       ROUND(SUM(TRY_CAST(replace(s.price, ',', '') AS DECIMAL(18,2))), 4)::DOUBLE AS value_sold
FROM wine_sales s
JOIN loc l ON s.city = l.city AND s.state = l.state AND s.origin_country = l.origin_country
JOIN prod p ON s.sale_id = p.sale_id
JOIN cust c ON s.customer_id = c.customer_id
WHERE s.status = 'concluída'
GROUP BY ALL
"""


def fact_from_sales(sales: DataFrame, year: int | None = None) -> DataFrame:
    """Completed-sales fact with the dimensions derived from the same rows.

    With ``year`` only that year's fact rows are built; the filter is a
    ``sale_date`` range on the sale rows, which the Parquet scan can use to
    skip row groups, while the dimensions still see every row.
    """
    return star.completed_fact(
        sales,
        None,
        star.sale_product_members(sales),
        star.customer_members(sales),
        rows_filter=year_range(year) if year is not None else None,
    )


def year_range(year: int) -> Column:
    """``sale_date`` within one calendar year, as a range the scan can push down."""
    return (F.col("sale_date") >= F.lit(dt.date(year, 1, 1))) & (F.col("sale_date") < F.lit(dt.date(year + 1, 1, 1)))


def fanout_fact_from_sales(sales: DataFrame) -> DataFrame:
    """The category-only-join fact with the dimensions derived from the same rows."""
    return star.completed_fact_fanout(
        sales,
        None,
        star.sale_product_members(sales),
        star.customer_members(sales),
    )


def run_completed_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    return fact_from_sales(tables.wine_sales(spark, folder))


def run_completed_sales_fact_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return fanout_fact_from_sales(tables.wine_sales(spark, folder))


def run_daily_sales_summary_frame(spark: SparkSession, folder: str) -> DataFrame:
    return star.daily_summary(tables.wine_sales(spark, folder))
