"""Sales reports over the current state of each sale.

A sale's current state is its latest extraction (``current_sales``); reports
on completed sales keep it when that state is exactly the completed status.
Windows here only ever run over aggregated rows (per day, per label, per
month), never over raw sale rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adega.functions.dates import lag_days
from adega.functions.money import TOTAL_TYPE, amount_sum, parse_amount
from adega.functions.sales import CANCELLED, is_known_status
from adega.operators.joins import bounded_broadcast
from adega.operators.latest import current_completed_sales, current_sales
from adega.session import pin
from adega.sources import tables


def _value(null_as_zero: bool = False) -> Column:
    """Exact sum of parsed prices; with ``null_as_zero`` an all-NULL sum is 0."""
    total = amount_sum(parse_amount("price"))
    if null_as_zero:
        total = F.coalesce(total, F.lit(0).cast(TOTAL_TYPE))
    return total


def monthly_sales_by_state(sales: DataFrame) -> DataFrame:
    """Completed sales, bottles and value per month and buyer state (exact text)."""
    cur = current_completed_sales(sales, ["sale_id", "sale_date", "state", "price", "quantity"])
    return cur.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "state"
    ).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").cast("bigint").alias("units"),
        _value().cast("double").alias("value"),
    )


def sales_by_region(sales: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Completed-sales value per year and macro-region via the state lookup.

    The buyer state is trimmed and upper-cased before the lookup; a state that
    matches no code (or is NULL) gives a NULL region.
    """
    cur = current_completed_sales(sales, ["sale_id", "sale_date", "state", "price", "quantity"])
    lookup = bounded_broadcast(state_codes.select(F.col("state_code").alias("_code"), "region"))
    joined = cur.join(lookup, F.upper(F.trim(F.col("state"))) == F.col("_code"), "left")
    return joined.groupBy(F.year("sale_date").alias("year"), "region").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").cast("bigint").alias("units"),
        _value().cast("double").alias("value"),
    )


def top_labels_by_year(sales: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` labels by completed-sales value in each year (ties by label)."""
    cur = current_completed_sales(sales, ["sale_id", "sale_date", "label", "price"]).where(
        F.col("sale_date").isNotNull() & F.col("label").isNotNull()
    )
    per = cur.groupBy(F.year("sale_date").alias("year"), "label").agg(_value(True).alias("_value"))
    ranking = Window.partitionBy("year").orderBy(F.col("_value").desc(), F.col("label").asc())
    return (
        per.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= top)
        .select("year", F.col("rank").cast("int"), "label", F.col("_value").cast("double").alias("value"))
    )


def category_yoy_growth(sales: DataFrame) -> DataFrame:
    """Completed-sales value per category and year with the change on year - 1.

    ``previous_value`` is the value of exactly the year before (NULL when that
    year has no row); a range frame of [-1, -1] years expresses this.
    """
    cur = current_completed_sales(sales, ["sale_id", "sale_date", "category", "price"]).where(
        F.col("sale_date").isNotNull() & F.col("category").isNotNull()
    )
    per = cur.groupBy("category", F.year("sale_date").alias("year")).agg(
        _value(True).cast("double").alias("value")
    )
    prior_year = Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    prev = F.sum("value").over(prior_year)
    return per.select(
        "category",
        "year",
        "value",
        prev.alias("previous_value"),
    ).withColumn(
        "growth_pct",
        F.when(
            F.col("previous_value") != 0,
            (F.col("value") - F.col("previous_value")) * 100.0 / F.col("previous_value"),
        ),
    )


def status_mix_by_month(sales: DataFrame) -> DataFrame:
    """Share of current sales per status group within each month."""
    cur = current_sales(sales, ["sale_id", "sale_date", "status"])
    group = (
        F.when(F.col("status").isNull(), F.lit("unknown"))
        .when(is_known_status("status"), F.col("status"))
        .otherwise(F.lit("other"))
    )
    per = cur.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), group.alias("status_group")
    ).agg(F.count(F.lit(1)).alias("sales"))
    month = Window.partitionBy("year", "month")
    return per.withColumn("share", F.col("sales") / F.sum("sales").over(month))


def cancellation_rate_by_category(sales: DataFrame) -> DataFrame:
    """Cancelled share of current sales with a known status, per category and year."""
    cur = current_sales(sales, ["sale_id", "sale_date", "status", "category"]).where(
        is_known_status("status") & F.col("sale_date").isNotNull()
    )
    return (
        cur.groupBy("category", F.year("sale_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count(F.when(F.col("status") == F.lit(CANCELLED), 1)).alias("cancelled"),
        )
        .withColumn("rate", F.col("cancelled") / F.col("sales"))
    )


def running_value_ytd(sales: DataFrame) -> DataFrame:
    """Daily completed-sales value with its running year-to-date total."""
    cur = current_completed_sales(sales, ["sale_id", "sale_date", "price"]).where(
        F.col("sale_date").isNotNull()
    )
    daily = cur.groupBy("sale_date").agg(_value(True).alias("_day"))
    ytd = Window.partitionBy(F.year("sale_date")).orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "sale_date",
        F.col("_day").cast("double").alias("day_value"),
        F.sum("_day").over(ytd).cast("double").alias("ytd_value"),
    )


def moving_avg_daily_value(
    sales: DataFrame,
    start: dt.date = dt.date(2023, 1, 1),
    end: dt.date = dt.date(2025, 12, 31),
    days: int = 7,
) -> DataFrame:
    """Trailing ``days``-day mean of daily completed-sales value per category.

    Every (category, date) of the calendar gets a row; a date without sales
    counts 0 and days before ``start`` count 0. The calendar is generated per
    category with ``sequence``/``explode``, not by a cross join.
    """
    cur = current_completed_sales(sales, ["sale_id", "sale_date", "category", "price"]).where(
        F.col("sale_date").isNotNull() & F.col("category").isNotNull()
    )
    # One row per (category, day): pinned so the calendar and the join below do
    # not each recompute the current-sale aggregation.
    daily = pin(cur.groupBy("category", "sale_date").agg(_value(True).alias("_day")))
    calendar = daily.select("category").distinct().select(
        "category",
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("sale_date"),
    )
    grid = calendar.join(daily, ["category", "sale_date"], "left").withColumn(
        "day_value", F.coalesce(F.col("_day").cast("double"), F.lit(0.0))
    )
    trailing = Window.partitionBy("category").orderBy("sale_date").rowsBetween(-(days - 1), 0)
    return grid.select(
        "category",
        "sale_date",
        "day_value",
        (F.sum("day_value").over(trailing) / F.lit(float(days))).alias("avg_7d"),
    )


def extraction_lag_report(sales: DataFrame) -> DataFrame:
    """Rows per source table and lag bucket (days from sale to UTC extraction date)."""
    lag = lag_days("extracted_at", "sale_date")
    bucket = (
        F.when(F.col("sale_date").isNull(), F.lit("unknown"))
        .when(lag < 0, F.lit("negative"))
        .when(lag <= 1, F.lit("0-1"))
        .when(lag <= 7, F.lit("2-7"))
        .when(lag <= 30, F.lit("8-30"))
        .otherwise(F.lit("31+"))
    )
    return (
        sales.select("source_table", bucket.alias("bucket"), lag.alias("_lag"))
        .groupBy("source_table", "bucket")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("_lag").cast("int").alias("max_lag_days"))
    )


def run_monthly_sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_sales_by_state(tables.wine_sales(spark, folder))


def run_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_region(tables.wine_sales(spark, folder), tables.state_codes(spark, folder))


def run_top_labels_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return top_labels_by_year(tables.wine_sales(spark, folder))


def run_category_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return category_yoy_growth(tables.wine_sales(spark, folder))


def run_status_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return status_mix_by_month(tables.wine_sales(spark, folder))


def run_cancellation_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_rate_by_category(tables.wine_sales(spark, folder))


def run_running_value_ytd(spark: SparkSession, folder: str) -> DataFrame:
    return running_value_ytd(tables.wine_sales(spark, folder))


def run_moving_avg_daily_value(spark: SparkSession, folder: str) -> DataFrame:
    return moving_avg_daily_value(tables.wine_sales(spark, folder))


def run_extraction_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    return extraction_lag_report(tables.wine_sales(spark, folder))


# Current state of each sale and its parsed amount, in DuckDB SQL.
CURRENT_SALES_SQL = """
cur AS (
  SELECT *, TRY_CAST(replace(price, ',', '') AS DECIMAL(18,2)) AS amount FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY extracted_at DESC) AS rn
    FROM wine_sales) WHERE rn = 1),
done AS (SELECT * FROM cur WHERE status = 'concluída')
"""

MONTHLY_SALES_BY_STATE_SQL = f"""
WITH {CURRENT_SALES_SQL}
SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month, state,
       COUNT(*) AS sales, SUM(quantity)::BIGINT AS units, SUM(amount)::DOUBLE AS value
FROM done GROUP BY ALL
"""

SALES_BY_REGION_SQL = f"""
WITH {CURRENT_SALES_SQL}
SELECT year(d.sale_date)::INT AS year, s.region,
       COUNT(*) AS sales, SUM(d.quantity)::BIGINT AS units, SUM(d.amount)::DOUBLE AS value
FROM done d LEFT JOIN state_codes s ON upper(trim(d.state)) = s.state_code
GROUP BY ALL
"""

TOP_LABELS_BY_YEAR_SQL = f"""
WITH {CURRENT_SALES_SQL},
per AS (SELECT year(sale_date)::INT AS year, label, COALESCE(SUM(amount), 0) AS v
        FROM done WHERE sale_date IS NOT NULL AND label IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY v DESC, label ASC) AS rank FROM per)
SELECT year, rank::INT AS rank, label, v::DOUBLE AS value FROM ranked WHERE rank <= 3
"""

CATEGORY_YOY_GROWTH_SQL = f"""
WITH {CURRENT_SALES_SQL},
per AS (SELECT category, year(sale_date)::INT AS year, COALESCE(SUM(amount), 0)::DOUBLE AS value
        FROM done WHERE sale_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT a.category, a.year, a.value, b.value AS previous_value,
       CASE WHEN b.value <> 0 THEN (a.value - b.value) * 100.0 / b.value END AS growth_pct
FROM per a LEFT JOIN per b ON a.category = b.category AND b.year = a.year - 1
"""

STATUS_MIX_BY_MONTH_SQL = f"""
WITH {CURRENT_SALES_SQL},
per AS (SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month,
               CASE WHEN status IS NULL THEN 'unknown'
                    WHEN status IN ('concluída', 'pendente', 'cancelada') THEN status
                    ELSE 'other' END AS status_group,
               COUNT(*) AS sales
        FROM cur GROUP BY ALL)
SELECT *, sales / SUM(sales) OVER (PARTITION BY year, month) AS share FROM per
"""

CANCELLATION_RATE_BY_CATEGORY_SQL = f"""
WITH {CURRENT_SALES_SQL}
SELECT category, year(sale_date)::INT AS year, COUNT(*) AS sales,
       COUNT(*) FILTER (WHERE status = 'cancelada') AS cancelled,
       COUNT(*) FILTER (WHERE status = 'cancelada') / COUNT(*) AS rate
FROM cur WHERE status IN ('concluída', 'pendente', 'cancelada') AND sale_date IS NOT NULL
GROUP BY ALL
"""

RUNNING_VALUE_YTD_SQL = f"""
WITH {CURRENT_SALES_SQL},
per AS (SELECT sale_date, COALESCE(SUM(amount), 0) AS v FROM done WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT sale_date, v::DOUBLE AS day_value,
       (SUM(v) OVER (PARTITION BY year(sale_date) ORDER BY sale_date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS ytd_value
FROM per
"""

MOVING_AVG_DAILY_VALUE_SQL = f"""
WITH {CURRENT_SALES_SQL},
d AS (SELECT category, sale_date, COALESCE(SUM(amount), 0)::DOUBLE AS v FROM done
      WHERE sale_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
cal AS (SELECT category, gs::DATE AS sale_date FROM (SELECT DISTINCT category FROM d),
        generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(gs))
SELECT c.category, c.sale_date, COALESCE(d.v, 0.0) AS day_value,
       SUM(COALESCE(d.v, 0.0)) OVER (PARTITION BY c.category ORDER BY c.sale_date
                                     ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM cal c LEFT JOIN d ON c.category = d.category AND c.sale_date = d.sale_date
"""

EXTRACTION_LAG_REPORT_SQL = """
WITH l AS (SELECT source_table, sale_date,
                  date_diff('day', sale_date, (extracted_at AT TIME ZONE 'UTC')::DATE) AS lag
           FROM wine_sales)
SELECT source_table,
       CASE WHEN sale_date IS NULL THEN 'unknown' WHEN lag < 0 THEN 'negative'
            WHEN lag <= 1 THEN '0-1' WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30'
            ELSE '31+' END AS bucket,
       COUNT(*) AS rows, MAX(lag)::INT AS max_lag_days
FROM l GROUP BY ALL
"""
