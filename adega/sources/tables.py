"""Readers for the retailer's stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Readers return lazy DataFrames, so column pruning and filter pushdown reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WINE_SALES = "wine_sales"
CUSTOMER_ACCOUNTS = "customer_accounts"
WINE_CATALOG = "wine_catalog"
STATE_CODES = "state_codes"

# Column order of a sale record as extracted from a source table.
SALE_COLUMNS = [
    "sale_id",
    "sale_date",
    "customer_id",
    "customer_name",
    "customer_email",
    "city",
    "state",
    "category",
    "label",
    "variety",
    "origin_country",
    "abv",
    "price",
    "quantity",
    "status",
    "source_table",
    "extracted_at",
]

# The business columns of a sale, without extraction lineage.
BUSINESS_COLUMNS = SALE_COLUMNS[:15]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def wine_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WINE_SALES)


def customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CUSTOMER_ACCOUNTS)


def wine_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WINE_CATALOG)


def state_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATE_CODES)
