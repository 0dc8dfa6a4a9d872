"""Taking rows back out of a loaded lakehouse: faulty deliveries, and personal data of customers who have left.

Both change the stored layers from the bottom up and then bring the gold tables in line, so that
afterwards every layer is what a load of the corrected rows would have given. Running a
correction again changes nothing, and completes one that was stopped.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.functions.dates import utc_date
from adega.operators import star
from adega.operators.latest import digests_of, latest_rows, match_digests
from adega.plans import gold, layers
from adega.session import pin, work_path
from adega.sources import catalog, parts, tables
from adega.sources.catalog import Lakehouse
from adega.sources.csv import read_csv, write_csv
from adega.sources.storage import write_parquet

REMOVED_ID = "removido"

# So many ids fit in the memory of every task's process; more are joined by moving the rows.
IDS_IN_MEMORY = 2_000_000


def withdraw_delivery(spark: SparkSession, lake: Lakehouse, source_table: str, year: int) -> DataFrame:
    """Take a source table's rows extracted in ``year`` (UTC) out of every layer.

    Returns one row per sale that had one: the state that remains, and whether the sale is ``removed``, has ``reverted``
    to an earlier state or is ``unaffected``. Only this table's bronze and silver tables are rewritten, and gold changes where
    the delivery had a part in it. Delete the delivery from the landing area as well, or a later refresh loads it again.
    """
    combined = lake.table("silver", layers.COMBINED_TABLE)
    rows = layers.silver_sales_rows(spark.table(combined))
    faulty = (F.col("source_table") == source_table) & (F.year(utc_date("extracted_at")) == year)
    gone = pin(rows.where(faulty).select("sale_id", "extracted_at", "customer_id", "sale_date", *star.LOCATION_KEY))
    rest = rows.where(~F.coalesce(faulty, F.lit(False)))
    withdrawn = gone.groupBy("sale_id").agg(F.max("extracted_at").alias("_withdrawn"))
    digests = digests_of(gone, ["sale_id"])
    # Leaves few rows to be moved by the exact join.
    left = rest if digests is None else match_digests(rest, ["sale_id"], digests)
    left = left.join(withdrawn, "sale_id", "left_semi")
    remaining = pin(latest_rows(left.select("sale_id", "extracted_at", "status", "price"), ["sale_id"], ["extracted_at"]))

    def withdraw_from(name: str) -> None:
        extracted = F.col("extracted_at").try_cast("timestamp")
        found = (F.col("source_table") == source_table) & (F.year(utc_date(extracted)) == year)
        catalog.replace_table(spark.table(name).where(~F.coalesce(found, F.lit(False))), name)

    folder = layers.landing_folder(source_table)
    for name in (lake.table("bronze", folder), lake.table("silver", folder)):
        if catalog.table_exists(spark, name):
            withdraw_from(name)
    gold.withdraw_rows(spark, lake, rest, gone)
    # Last, because a run that stopped earlier finds the delivery here when it is started again.
    if not gone.isEmpty():
        withdraw_from(combined)

    outcome = (
        F.when(F.col("extracted_at").isNull(), "removed")
        .when(F.col("extracted_at") < F.col("_withdrawn"), "reverted")
        .otherwise("unaffected")
    )
    found = withdrawn.join(remaining, "sale_id", "left")
    return found.select("sale_id", outcome.alias("outcome"), "extracted_at", "status", "price")


def inactive_customers(sales: DataFrame, accounts: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Ids of customers whose sales and account were all last seen before ``cutoff``."""
    seen = sales.groupBy("customer_id").agg(F.max("extracted_at").alias("at")).unionByName(
        accounts.select("customer_id", F.col("updated_at").alias("at"))
    )
    last = seen.groupBy("customer_id").agg(F.max("at").alias("at"))
    return last.where((F.col("at") < F.lit(cutoff)) & (F.col("customer_id") != REMOVED_ID)).select("customer_id")


def without_person(rows: DataFrame, inactive: DataFrame) -> DataFrame:
    """Rows with the ids of inactive customers replaced, and their names and e-mails emptied. Column names may be in either case."""
    own = {c.lower(): c for c in rows.columns}
    marked = inactive.select(F.col("customer_id").alias("_inactive"))
    joined = rows.join(marked, F.col(own["customer_id"]) == F.col("_inactive"), "left")
    gone = F.col("_inactive").isNotNull()
    changes: dict[str, Column] = {own["customer_id"]: F.when(gone, REMOVED_ID).otherwise(F.col(own["customer_id"]))}
    changes |= {own[c]: F.when(~gone, F.col(own[c])) for c in ("customer_name", "customer_email")}
    return joined.select(*[changes.get(c, F.col(c)).alias(c) for c in rows.columns])


def _for_join(ids: DataFrame) -> DataFrame:
    """Stored ids, sent to every task if they fit there, so that the rows joined with them needn't move."""
    return F.broadcast(ids) if ids.count() <= IDS_IN_MEMORY else ids


def purge_from_gold(spark: SparkSession, lake: Lakehouse, inactive: DataFrame) -> None:
    """Replace inactive customers in the customer dimension and the fact, the gold tables that name them.

    Their fact rows are summed under the removed id. Months without one aren't rewritten.
    """
    name = lake.table("gold", gold.DIM_CUSTOMER)
    people = without_person(spark.table(name), inactive)
    removed = F.col("customer_id") == REMOVED_ID
    catalog.replace_table(people.where(~removed).unionByName(people.where(removed).distinct()), name, bucket_by=["customer_id"])

    name = lake.table("gold", gold.FACT)
    stored = spark.table(name)
    month = F.make_date("year", "month", F.lit(1)).alias(parts.PART)
    day = ["customer_id", *star.DATE_KEY]
    old = stored.join(inactive, "customer_id", "left_semi").unionByName(stored.where(removed)).select(*day, month)
    sums = without_person(stored, inactive).where(removed).groupBy(*star.FACT_KEY).agg(
        F.sum("quantity_sold").alias("quantity_sold"),
        F.sum(F.col("value_sold").cast("decimal(38,4)")).cast("double").alias("value_sold"),
    )
    parts.replace_rows(spark, name, old, sums.select("*", month), day)


def purge_from_layers(spark: SparkSession, lake: Lakehouse, inactive: DataFrame) -> None:
    """Replace inactive customers in landing, bronze, silver and gold; their sales stay in all totals."""
    inactive = _for_join(inactive)
    for folder in catalog.list_subfolders(spark, lake.landing_path):
        path = f"{lake.landing_path}/{folder}"
        # Stored first, because the folder can't be replaced while it is read.
        write_csv(pin(without_person(read_csv(spark, path), inactive)), path)
    names = layers.bronze_tables(spark, lake)
    stored = [lake.table(layer, n) for n in names for layer in ("bronze", "silver")]
    for name in [*stored, lake.table("silver", layers.COMBINED_TABLE)]:
        if catalog.table_exists(spark, name):
            catalog.replace_table(without_person(spark.table(name), inactive), name)
    purge_from_gold(spark, lake, inactive)


def find_in_layers(spark: SparkSession, lake: Lakehouse, ids: DataFrame) -> DataFrame:
    """Where any of the customer ids still is: ``place`` and number of ``rows``. Empty after a complete purge."""
    landed = read_csv(spark, f"{lake.landing_path}/*/")
    places = [("landing", landed)]
    for n in [*layers.bronze_tables(spark, lake), layers.COMBINED_TABLE]:
        places += [(layer, spark.table(lake.table(layer, n))) for layer in ("bronze", "silver") if catalog.table_exists(spark, lake.table(layer, n))]
    places += [("gold", spark.table(lake.table("gold", t))) for t in (gold.DIM_CUSTOMER, gold.FACT)]
    every = reduce(DataFrame.unionByName, [df.select(F.lit(place).alias("place"), "customer_id") for place, df in places])
    return every.join(_for_join(ids), "customer_id", "left_semi").groupBy("place").agg(F.count(F.lit(1)).alias("rows"))


def run_withdraw_delivery(spark: SparkSession, folder: str, source_table: str = "Vendas Canal 04", year: int = 2025) -> DataFrame:
    """Loads all layers, withdraws one delivery and returns what became of its sales."""
    lake = layers.loaded_lakehouse(spark, folder)
    return withdraw_delivery(spark, lake, source_table, year)


def run_purge_inactive_customers(
    spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Loads all layers, purges inactive customers from them and the register, and returns the sales afterwards."""
    sales, accounts = tables.wine_sales(spark, folder), tables.customer_accounts(spark, folder)
    lake = layers.loaded_lakehouse(spark, folder)
    inactive = pin(inactive_customers(sales, accounts, cutoff))
    purge_from_layers(spark, lake, inactive)
    write_parquet(accounts.join(inactive, "customer_id", "left_anti"), work_path(spark, "customer_register"))
    left = find_in_layers(spark, lake, inactive).collect()
    if left:
        raise RuntimeError(f"inactive customers are still stored: {left}")
    rows = layers.silver_sales_rows(spark.table(lake.table("silver", layers.COMBINED_TABLE)))
    people = rows.select("sale_id", "extracted_at", "customer_id", "customer_name", "customer_email")
    return people.withColumn("purged", F.col("customer_id") == REMOVED_ID)


WITHDRAW_DELIVERY_SQL = """
WITH marked AS (
  SELECT *, source_table = 'Vendas Canal 04' AND year(extracted_at) = 2025 AS gone FROM wine_sales),
withdrawn AS (SELECT sale_id, max(extracted_at) AS latest FROM marked WHERE gone GROUP BY 1),
remaining AS (
  SELECT * FROM marked WHERE NOT gone QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY extracted_at DESC) = 1)
SELECT sale_id, CASE WHEN r.extracted_at IS NULL THEN 'removed' WHEN r.extracted_at < w.latest THEN 'reverted'
                     ELSE 'unaffected' END AS outcome, r.extracted_at, r.status, r.price
FROM withdrawn w LEFT JOIN remaining r USING (sale_id)
"""

PURGE_INACTIVE_CUSTOMERS_SQL = """
WITH seen AS (
  SELECT customer_id, extracted_at AS seen_at FROM wine_sales
  UNION ALL SELECT customer_id, updated_at FROM customer_accounts),
inactive AS (SELECT customer_id FROM seen GROUP BY 1 HAVING max(seen_at) < TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT s.sale_id, s.extracted_at, CASE WHEN i.customer_id IS NULL THEN s.customer_id ELSE 'removido' END AS customer_id,
       CASE WHEN i.customer_id IS NULL THEN s.customer_name END AS customer_name,
       CASE WHEN i.customer_id IS NULL THEN s.customer_email END AS customer_email, i.customer_id IS NOT NULL AS purged
FROM wine_sales s LEFT JOIN inactive i USING (customer_id)
"""
