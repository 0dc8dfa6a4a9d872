"""The sales star schema: dimension members and the completed-sales fact.

Dimensions are derived from every sale row:

* customer - one row per ``customer_id`` with the name and e-mail of the
  customer's latest row;
* location - each distinct (buyer city, buyer state, wine origin country);
* sale product - one row per sale with the wine attributes and the raw price
  text of the sale's latest extraction.

The fact sums completed rows (each copy counts) per day, location, category
and customer. It is planned so that rows move once: they join the per-sale
dimension on ``sale_id`` (near-unique), are dealt out by customer, and are there
aggregated to fact grain minus the customer attributes. Only the aggregated rows
meet the location and customer dimensions, the latter where they lie.

Most sales have a single row, which is then also what the per-sale dimension holds
of them. ``repeated`` (see ``latest.repeated_keys``) names the other ones, so that only their rows are
brought together by sale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adega.functions.dates import date_parts
from adega.functions.money import amount_sum, parse_amount, to_money
from adega.functions.sales import is_completed
from adega.operators.latest import latest_rows, match_digests, repeated_keys

LOCATION_KEY = ["city", "state", "origin_country"]
DATE_KEY = ["year", "month", "day"]
FACT_KEY = DATE_KEY + LOCATION_KEY + ["category", "customer_name", "customer_email", "customer_id"]
FACT_COLUMNS = FACT_KEY + ["quantity_sold", "value_sold"]
SUMMARY_COLUMNS = DATE_KEY + ["status", "quantity_sold", "value_sold"]
PRODUCT_COLUMNS = ["sale_id", "category", "label", "variety", "abv", "price"]


def tied_customer_rows(sales: DataFrame) -> DataFrame | None:
    """The customers' times with several rows, for ``customer_members``."""
    return repeated_keys(sales, "customer_id", "extracted_at")


def customer_members(sales: DataFrame, tied: DataFrame | None = None) -> DataFrame:
    """One row per customer id with the name and e-mail of its latest row.

    Ties on ``extracted_at`` go to the greatest ``sale_id``, then name, then
    e-mail, with NULLs lowest. With ``tied``, only the rows that tie carry their sale id along.
    """
    if tied is not None:
        marked = match_digests(sales, ["customer_id", "extracted_at"], tied, "left")
        sales = marked.withColumn("sale_id", F.when(F.col("_digest").isNotNull(), F.col("sale_id")))
    return latest_rows(
        sales,
        ["customer_id"],
        ["extracted_at", "sale_id", "customer_name", "customer_email"],
        ["customer_id", "customer_name", "customer_email"],
    )


def location_members(sales: DataFrame) -> DataFrame:
    """Distinct (city, state, origin_country); NULL equals NULL here."""
    return sales.select(*LOCATION_KEY).dropDuplicates(LOCATION_KEY)


def repeated_sales(sales: DataFrame) -> DataFrame | None:
    """The sales with several rows, for ``repeated``."""
    return repeated_keys(sales, "sale_id")


def sale_product_members(sales: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per sale with the wine attributes of its latest extraction.

    Ties on ``extracted_at`` go to the greatest price text (NULLs lowest).
    """
    if repeated is not None:
        single = match_digests(sales, ["sale_id"], repeated, "left_anti").select(*PRODUCT_COLUMNS)
        return single.unionByName(sale_product_members(match_digests(sales, ["sale_id"], repeated)))
    return latest_rows(
        sales,
        ["sale_id"],
        ["extracted_at", "price", "category", "label", "variety", "abv"],
        PRODUCT_COLUMNS,
    )


def daily_summary(sales: DataFrame) -> DataFrame:
    """Bottles and value per sale day and status, over every row with a status.

    Repeated rows and re-extractions each count. Status is exact text. Value
    is the sum of parsed unit prices, rounded half-up to 4 places.
    """
    return (
        sales.where(F.col("status").isNotNull())
        .groupBy(*date_parts("sale_date"), "status")
        .agg(
            F.sum("quantity").cast("double").alias("quantity_sold"),
            to_money(amount_sum(parse_amount("price"))).alias("value_sold"),
        )
        .select(*SUMMARY_COLUMNS)
    )


def _completed_rows(
    sales: DataFrame, with_category: bool, rows_filter: Column | None = None, place: Sequence[str] = LOCATION_KEY
) -> DataFrame:
    if rows_filter is not None:
        sales = sales.where(rows_filter)
    cols = [
        "sale_id",
        *date_parts("sale_date"),
        *place,
        "customer_id",
        F.col("quantity").cast("double").alias("_qty"),
        parse_amount("price").alias("_amount"),
    ]
    if with_category:
        cols.append("category")
    return sales.where(is_completed("status")).select(*cols)


def _with_product_category(rows: DataFrame, dim_sale_product: DataFrame, repeated: DataFrame | None) -> DataFrame:
    """Rows with the category that the per-sale dimension gives their sale."""
    products = dim_sale_product.select("sale_id", "category")
    if repeated is None:
        return rows.drop("category").join(products, "sale_id")
    single = match_digests(rows, ["sale_id"], repeated, "left_anti").where("sale_id IS NOT NULL")
    several = match_digests(rows, ["sale_id"], repeated).drop("category")
    return single.unionByName(several.join(match_digests(products, ["sale_id"], repeated), "sale_id"))


def _grain_totals(rows: DataFrame, place: Sequence[str] = LOCATION_KEY) -> DataFrame:
    return rows.repartition("customer_id").groupBy(*DATE_KEY, *place, "category", "customer_id").agg(
        F.sum("_qty").alias("_qty"), amount_sum("_amount").alias("_amount")
    )


def _finish(totals: DataFrame, dim_location: DataFrame | None, dim_customer: DataFrame) -> DataFrame:
    if dim_location is None:
        # The location dimension holds every triple of these rows, so matching
        # it only drops triples with a NULL part.
        located = totals.where(
            F.col("city").isNotNull() & F.col("state").isNotNull() & F.col("origin_country").isNotNull()
        )
    else:
        located = totals.join(dim_location.select(*LOCATION_KEY), LOCATION_KEY, "left_semi")
    return _named(located, dim_customer, LOCATION_KEY)


def _named(totals: DataFrame, dim_customer: DataFrame, place: Sequence[str]) -> DataFrame:
    named = totals.join(dim_customer.select("customer_id", "customer_name", "customer_email"), "customer_id")
    return named.select(
        *DATE_KEY,
        *place,
        *[c for c in FACT_KEY if c not in DATE_KEY + LOCATION_KEY],
        F.col("_qty").alias("quantity_sold"),
        to_money(F.col("_amount")).alias("value_sold"),
    )


def completed_fact(
    sales: DataFrame,
    dim_location: DataFrame | None,
    dim_sale_product: DataFrame,
    dim_customer: DataFrame,
    rows_filter: Column | None = None,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Completed-sales fact joined through the three dimensions.

    A row joins location on city, state and country (a NULL in any drops it),
    the sale-product dimension on ``sale_id`` (category comes from there) and
    the customer dimension on ``customer_id`` (name and e-mail from there).
    ``dim_location=None`` means the dimension was derived from these same
    rows. ``rows_filter`` restricts the sale rows (not the dimensions), e.g.
    to a date range that the Parquet scan can skip row groups with. ``repeated``
    may be given if the sale-product dimension was derived from these same rows.
    """
    rows = _with_product_category(_completed_rows(sales, with_category=True, rows_filter=rows_filter), dim_sale_product, repeated)
    return _finish(_grain_totals(rows), dim_location, dim_customer)


def keyed_fact(
    sales: DataFrame, dim_location: DataFrame, dim_sale_product: DataFrame, dim_customer: DataFrame, repeated: DataFrame | None = None
) -> DataFrame:
    """``completed_fact`` with the ``location_key`` in place of city, state and country, so that less has to be moved.

    ``dim_location`` must be small enough to be sent to every task.
    """
    located = sales.join(F.broadcast(dim_location.select("location_key", *LOCATION_KEY)), LOCATION_KEY)
    place = ["location_key"]
    rows = _with_product_category(_completed_rows(located, with_category=True, place=place), dim_sale_product, repeated)
    return _named(_grain_totals(rows, place), dim_customer, place)


def completed_totals(sales: DataFrame, by_category: bool = True, rows_filter: Column | None = None) -> DataFrame:
    """The fact's measures per year, state, origin country and (with ``by_category``) category.

    Equal to aggregating the fact derived from ``sales``, whose customer and location joins keep
    every row with an id and a complete location. So customers aren't joined, and
    the per-sale dimension only when its category is asked for.
    """
    rows = _completed_rows(sales, with_category=False, rows_filter=rows_filter).where(
        F.forall(F.array(*LOCATION_KEY), lambda part: part.isNotNull())
        & F.col("customer_id").isNotNull() & F.col("sale_id").isNotNull()
    )
    keys = ["year", "state", "origin_country"]
    if by_category:
        rows = rows.join(sale_product_members(sales).select("sale_id", "category"), "sale_id")
        keys.append("category")
    return rows.groupBy(*keys).agg(
        F.sum("_qty").alias("quantity_sold"), to_money(amount_sum("_amount")).alias("value_sold")
    )


def completed_fact_fanout(
    sales: DataFrame,
    dim_location: DataFrame | None,
    dim_sale_product: DataFrame,
    dim_customer: DataFrame,
) -> DataFrame:
    """The fact as a category-only product join would produce it.

    Matching the per-sale dimension on category alone pairs every sale row with
    all n_c dimension rows of its category, multiplying both measures by n_c.
    The same totals come from weighting each group by n_c, so the billions of
    paired rows are never built. Groups whose category has no dimension row
    vanish, as they would in the inner join.

    The weights, one row per category, go to every task. Moving the totals to them
    instead would gather a whole category in one task.
    """
    weights = dim_sale_product.groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
    totals = _grain_totals(_completed_rows(sales, with_category=True)).join(F.broadcast(weights), "category")
    weighted = totals.select(
        *DATE_KEY,
        *LOCATION_KEY,
        "category",
        "customer_id",
        (F.col("_qty") * F.col("_n")).alias("_qty"),
        (F.col("_amount") * F.col("_n").cast("decimal(20,0)")).alias("_amount"),
    )
    return _finish(weighted, dim_location, dim_customer)
