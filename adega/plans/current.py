"""The stored current sales, kept in one part per sale month.

A daily load brings new sales, and later extractions of sales from any month. It rewrites
the months that gain or lose a row; older history stays as it is on storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.sources import parts
from adega.sources.parts import PART

CURRENT_SALES_SCHEMA = (
    "sale_id string, sale_date date, customer_id string, customer_name string, customer_email string, "
    "city string, state string, category string, label string, variety string, origin_country string, "
    "abv double, price string, quantity int, status string, source_table string, extracted_at timestamp"
)


def sale_month(sale_date: str = "sale_date") -> Column:
    """First day of the month of a sale."""
    return F.trunc(sale_date, "month")


def merge_current_sales(spark: SparkSession, name: str, sales: DataFrame) -> DataFrame:
    """Merge extracted rows into the stored current sales, creating the table if missing.

    Returns ``part`` (the sale month), ``added`` and ``removed`` for each month that changed; a new
    version of a sale counts in both, each in its own month.
    """
    parts.create(spark, name, CURRENT_SALES_SCHEMA, "date")
    return parts.merge_latest(spark, name, sales, "sale_id", ["extracted_at"], sale_month())


def _month_files(spark: SparkSession, name: str) -> DataFrame:
    """Rows of each month, and a digest of the files that hold them."""
    file = F.xxhash64("file", "written_at").cast("decimal(38,0)")
    return parts.part_files(spark, name).groupBy(PART).agg(F.sum("rows").alias("sales"), F.sum(file).alias("files"))


def merge_report(spark: SparkSession, name: str, sales: DataFrame) -> DataFrame:
    """Merge extracted rows into the stored current sales and report on every month.

    ``sales`` are the month's rows afterwards, ``added`` and ``removed`` what the merge changed, and
    ``rewritten`` tells whether any of the month's files did, as read from storage.
    """
    # As large as the number of months.
    before = spark.createDataFrame(_month_files(spark, name).collect(), f"{PART} date, sales long, files decimal(38,0)")
    changes = merge_current_sales(spark, name, sales)
    after = _month_files(spark, name)
    same = lambda a, b: F.col(f"{a}.{PART}").eqNullSafe(F.col(f"{b}.{PART}"))
    both = before.select(PART, F.struct("files").alias("old")).alias("b").join(after.alias("a"), same("b", "a"), "full_outer")
    month = F.when(F.col("a.files").isNotNull(), F.col(f"a.{PART}")).otherwise(F.col(f"b.{PART}"))
    months = both.select(month.alias(PART), F.coalesce("sales", F.lit(0)).alias("sales"), "files", "old")
    joined = months.alias("m").join(changes.alias("c"), same("m", "c"), "left")
    return joined.select(
        F.col(f"m.{PART}").alias("sale_month"),
        F.col("sales").cast("long").alias("sales"),
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        (~F.col("files").eqNullSafe(F.col("old.files"))).alias("rewritten"),
    )
