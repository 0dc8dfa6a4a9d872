"""One record per person, where people registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.operators.latest import current_completed_sales
from adega.plans.customers import customer_identity_clusters
from adega.session import work_path
from adega.sources import tables
from adega.sources.storage import write_parquet

SURVIVING = ["full_name", "email", "city", "state"]


def _surviving(column: str) -> Column:
    """The value from the account updated last among those that have one; of equally late ones, from the smallest id."""
    order = F.struct(-F.unix_micros("updated_at"), "customer_id")
    return F.min_by(column, F.when(F.col(column).isNotNull(), order)).alias(column)


def merge_duplicate_customers(clusters: DataFrame, accounts: DataFrame, sales: DataFrame) -> DataFrame:
    """One record per cluster of customer ids, under the cluster's id.

    Each column survives on its own, so a record can take its name from one account and its
    city from another. ``merged_ids`` lists the ids it stands for, ``sales`` counts their current completed sales.
    """
    # Counted per id first: the counter customer's sales never meet a join as rows.
    counts = current_completed_sales(sales, ["sale_id", "customer_id"]).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    known = accounts.select("customer_id", *SURVIVING, "signed_up_on", "updated_at")
    members = clusters.select("customer_id", "cluster_id").join(known, "customer_id", "left").join(counts, "customer_id", "left")
    return members.groupBy(F.col("cluster_id").alias("_id")).agg(
        *[_surviving(c) for c in SURVIVING],
        F.min("signed_up_on").alias("signed_up_on"),
        F.array_sort(F.collect_set("customer_id")).alias("merged_ids"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("sales"),
    ).withColumnRenamed("_id", "customer_id")


def run_merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the merged customers, and a table from every old id to its merged one; returns the customers."""
    accounts, sales = tables.customer_accounts(spark, folder), tables.wine_sales(spark, folder)
    found = customer_identity_clusters(accounts, sales).select("customer_id", "cluster_id")
    clusters = write_parquet(found, work_path(spark, "merged_customer_ids"))
    return write_parquet(merge_duplicate_customers(clusters, accounts, sales), work_path(spark, "merged_customers"))
