"""Linked order tables, and corrections that reach every layer."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from adega.plans import corrections, layers, orders
from adega.sources import tables
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_orders_equal_sql(spark, data_root, scale):
    assert_matches_sql(orders.run_split_into_orders(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", orders.SPLIT_INTO_ORDERS_SQL)


def test_broken_links_are_found(spark, sf0001):
    split = orders.split_into_orders(tables.wine_sales(spark, sf0001), tables.customer_accounts(spark, sf0001))
    buyer = split.orders.first().customer_id
    for broken in (
        orders.OrderTables(split.customers.where(F.col("customer_id") != buyer), split.orders, split.items),
        orders.OrderTables(split.customers, split.orders.where(F.col("customer_id") != buyer), split.items),
    ):
        with pytest.raises(orders.BrokenLinkError):
            broken.check_links()


def _layer_rows(spark, lake, source_table):
    folder = layers.landing_folder(source_table)
    names = [lake.table("bronze", folder), lake.table("silver", folder), lake.table("silver", layers.COMBINED_TABLE)]
    return [spark.table(n).count() for n in names]


def _sale(sale, table, day, extracted, customer, name, city="Natal", category="Tinto"):
    at = dt.datetime.fromisoformat(extracted).replace(tzinfo=dt.timezone.utc)
    return (sale, dt.date.fromisoformat(day), customer, name, None, city, "RN", category, "Serra", "Merlot", "Chile", 12.5, "10.00", 2, "concluída", table, at)


def test_sales_after_a_purge_equal_sql(spark, data_root):
    found = corrections.run_purge_inactive_customers(spark, f"{data_root}/odd")
    assert_matches_sql(found, f"{data_root}/odd", corrections.PURGE_INACTIVE_CUSTOMERS_SQL)
