"""The flat sales as linked tables: customers, their orders, and the items of each order."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.functions.money import TOTAL_TYPE, parse_amount
from adega.operators import star
from adega.operators.latest import current_completed_sales
from adega.session import work_path
from adega.sources import tables
from adega.sources.storage import write_parquet


class BrokenLinkError(ValueError):
    """An item without its order, or an order without its customer."""


@dataclasses.dataclass(frozen=True)
class OrderTables:
    """``customers``, ``orders`` (``order_id``, ``customer_id``, ``order_date``, ``order_total``) and ``items``."""

    customers: DataFrame
    orders: DataFrame
    items: DataFrame

    def check_links(self) -> None:
        """Raise unless every order has its customer and every item its order."""
        for rows, others, key in ((self.orders, self.customers, "customer_id"), (self.items, self.orders, "order_id")):
            lost = rows.join(others, key, "left_anti").select(key).limit(1).collect()
            if lost:
                raise BrokenLinkError(f"no {key} {lost[0][0]!r}")


def split_into_orders(sales: DataFrame, accounts: DataFrame) -> OrderTables:
    """Current completed sales as items of orders; a customer's sales of one day are one order.

    An order's id is its customer's id and its day, so it is the same in every run. Sales without a date
    form one order per customer. Customers are those of either table, as registered, else as on their latest sale.
    """
    wanted = ["sale_id", "customer_id", "sale_date", "label", "quantity", "price"]
    day = F.coalesce(F.date_format("sale_date", "yyyy-MM-dd"), F.lit(""))
    items = current_completed_sales(sales, wanted).select(
        F.col("sale_id").alias("item_id"),
        F.concat("customer_id", F.lit(":"), day).alias("order_id"),
        "customer_id",
        F.col("sale_date").alias("order_date"),
        F.col("label").alias("product"),
        "quantity",
        parse_amount("price").alias("unit_price"),
    )
    total = F.sum((F.col("quantity") * F.col("unit_price")).cast(TOTAL_TYPE)).alias("order_total")
    orders = items.groupBy("order_id", "customer_id", "order_date").agg(total)
    seen = star.customer_members(sales)
    registered = accounts.select("customer_id", F.struct("full_name", "email", "signed_up_on").alias("account"))
    own = lambda c, other: F.when(F.col("account").isNotNull(), F.col(f"account.{c}")).otherwise(F.col(other)).alias(c)
    customers = seen.join(registered, "customer_id", "full_outer").select(
        "customer_id", own("full_name", "customer_name"), own("email", "customer_email"), F.col("account.signed_up_on").alias("signed_up_on")
    )
    return OrderTables(customers, orders, items.drop("customer_id", "order_date"))


def run_split_into_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the three tables, checks their links and returns every item with its order."""
    split = split_into_orders(tables.wine_sales(spark, folder), tables.customer_accounts(spark, folder))
    stored = OrderTables(**{f.name: write_parquet(getattr(split, f.name), work_path(spark, f.name)) for f in dataclasses.fields(split)})
    stored.check_links()
    return stored.items.join(stored.orders, "order_id").select(
        "item_id", "order_id", "customer_id", "order_date", "product", "quantity", "unit_price", "order_total"
    )


SPLIT_INTO_ORDERS_SQL = """
WITH items AS (
  SELECT *, TRY_CAST(replace(price, ',', '') AS DECIMAL(18,2)) AS unit_price FROM (
    SELECT * FROM wine_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY extracted_at DESC) = 1)
  WHERE status = 'concluída')
SELECT sale_id AS item_id, customer_id || ':' || COALESCE(strftime(sale_date, '%Y-%m-%d'), '') AS order_id, customer_id,
       sale_date AS order_date, label AS product, quantity, unit_price,
       SUM(quantity * unit_price) OVER (PARTITION BY customer_id, sale_date)::DECIMAL(38,2) AS order_total
FROM items
"""
