"""Current sales with standard spellings, true prices and what the lookups know about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.functions.sales import KNOWN_STATUSES
from adega.functions.text import plain
from adega.operators.joins import bounded_broadcast, skew_split_join
from adega.operators.latest import current_sales
from adega.plans.prices import with_amount
from adega.session import work_path
from adega.sources import tables
from adega.sources.storage import write_parquet

CATALOG_VALUES = ["category", "variety", "origin_country", "abv"]
COLUMNS = [
    "sale_id", "sale_date", "customer_id", "has_account", "signed_up_on", "state", "region", "sku", "label", "category",
    "variety", "origin_country", "abv", "amount", "quantity", "status",
]


def standard_status(status: Column | str = "status") -> Column:
    """The known status that a text means, else the text as it is."""
    col = F.col(status) if isinstance(status, str) else status
    return reduce(lambda other, known: F.when(plain(col) == plain(F.lit(known)), F.lit(known)).otherwise(other), KNOWN_STATUSES, col)


def _lookup(table: DataFrame, text: str, first: str) -> DataFrame:
    """One row of a lookup per plain form of ``text``: of several, the one smallest in ``first``. Small lookups are broadcast."""
    values = F.struct(first, *[c for c in table.columns if c != first])
    return bounded_broadcast(table.groupBy(plain(text).alias(f"_{text}")).agg(F.min(values).alias(f"_of_{text}")))


def enrich_sales(sales: DataFrame, catalog: DataFrame, states: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per sale with values in their standard spelling and from the lookups.

    Texts match whatever their case, accents and outer blanks are. Where nothing matches, the sale's own text stays,
    and what only a lookup knows is null. ``amount`` is the true price. No lookup drops or multiplies a sale.
    """
    wanted = ["sale_id", "sale_date", "customer_id", "state", "label", *CATALOG_VALUES, "price", "quantity", "status"]
    rows = with_amount(current_sales(sales, wanted), catalog)
    wines = _lookup(catalog.select("sku", "label", *CATALOG_VALUES), "label", "sku")
    places = _lookup(states.select(F.col("state_code").alias("state"), "region"), "state", "state")
    matched = rows.join(wines, plain("label") == F.col("_label"), "left").join(places, plain("state") == F.col("_state"), "left")
    known = lambda c, lookup: F.when(F.col(lookup).isNotNull(), F.col(f"{lookup}.{c}")).otherwise(F.col(c)).alias(c)
    standard = matched.select(
        "sale_id", "sale_date", "customer_id", known("state", "_of_state"), "_of_state.region", "_of_label.sku",
        *[known(c, "_of_label") for c in ("label", *CATALOG_VALUES)], "amount", "quantity", standard_status().alias("status"),
    )
    registered = accounts.select("customer_id", F.lit(True).alias("has_account"), "signed_up_on")
    joined = skew_split_join(standard, registered, "customer_id", "left")
    return joined.withColumn("has_account", F.coalesce("has_account", F.lit(False))).select(*COLUMNS)


def run_enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the enriched sales and returns them."""
    enriched = enrich_sales(
        tables.wine_sales(spark, folder), tables.wine_catalog(spark, folder),
        tables.state_codes(spark, folder), tables.customer_accounts(spark, folder),
    )
    return write_parquet(enriched, work_path(spark, "enriched_sales"))


ENRICH_SALES_SQL = """
WITH current AS (
  SELECT *, strip_accents(lower(trim(label))) AS l, strip_accents(lower(trim(state))) AS s,
         strip_accents(lower(trim(status))) AS t, regexp_replace(price, '^ *(R\\$)? *| +$', '', 'g') AS bare
  FROM wine_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY extracted_at DESC) = 1),
readings AS (
  SELECT *, TRY_CAST(replace(bare, ',', '') AS DECIMAL(18,2)) AS dot,
    CASE WHEN length(bare) - length(replace(bare, ',', '')) = 1
         THEN TRY_CAST(replace(replace(bare, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS comma FROM current)
SELECT r.sale_id, r.sale_date, r.customer_id, a.customer_id IS NOT NULL AS has_account, a.signed_up_on,
       COALESCE(p.state_code, r.state) AS state, p.region, c.sku, COALESCE(c.label, r.label) AS label,
       COALESCE(c.category, r.category) AS category, COALESCE(c.variety, r.variety) AS variety,
       COALESCE(c.origin_country, r.origin_country) AS origin_country, COALESCE(c.abv, r.abv) AS abv,
       CASE WHEN dot BETWEEN b.price_min AND b.price_max THEN dot
            WHEN comma BETWEEN b.price_min AND b.price_max THEN comma END AS amount,
       r.quantity,
       CASE t WHEN 'concluida' THEN 'concluída' WHEN 'pendente' THEN 'pendente' WHEN 'cancelada' THEN 'cancelada'
              ELSE r.status END AS status
FROM readings r LEFT JOIN wine_catalog c ON strip_accents(lower(trim(c.label))) = r.l
LEFT JOIN wine_catalog b ON trim(b.label) = trim(r.label)
LEFT JOIN state_codes p ON lower(p.state_code) = r.s LEFT JOIN customer_accounts a ON a.customer_id = r.customer_id
"""
