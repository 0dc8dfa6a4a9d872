"""Data-quality jobs: parsing audits, validation, quarantine, deduplication and
conformance with the wine catalog.

Comparisons are exact text, as the gold layer compares: ``rosé`` is not
``Rosé`` and a trailing blank makes an unknown label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.functions.money import parse_amount
from adega.functions.names import normalized_names
from adega.functions.sales import is_known_status
from adega.operators.joins import bounded_broadcast
from adega.operators.latest import current_sales, latest_rows
from adega.session import work_path
from adega.sources import catalog, tables
from adega.sources.storage import write_parquet
from adega.sources.tables import SALE_COLUMNS

CHECKS = ("bad_price", "bad_quantity", "bad_status", "missing_date")


def parse_price(sales: DataFrame) -> DataFrame:
    """Each distinct price text, how many rows carry it and what it parses to."""
    return (
        sales.groupBy("price")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("amount", parse_amount("price"))
        .withColumn("parsed", F.col("amount").isNotNull())
    )


def distinct_sales_rows(sales: DataFrame) -> DataFrame:
    """Exact repeated rows collapsed, with the number of copies of each."""
    return sales.groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_sales(sales: DataFrame) -> DataFrame:
    """Current state of each sale plus how many distinct extractions it had."""
    return latest_rows(sales, ["sale_id"], ["extracted_at"], SALE_COLUMNS, count_distinct="extracted_at")


def _row_checks() -> dict[str, Column]:
    amount = parse_amount("price")
    return {
        "missing_date": F.col("sale_date").isNull(),
        "bad_price": amount.isNull() | (amount <= 0),
        "bad_quantity": F.col("quantity").isNull() | (F.col("quantity") < 1),
        "bad_status": F.col("status").isNull() | ~is_known_status("status"),
    }


def validate_rows(sales: DataFrame) -> DataFrame:
    """Every row with the sorted list of checks it fails and a validity flag."""
    checks = _row_checks()
    reasons = F.array_compact(F.array(*[F.when(checks[name], F.lit(name)) for name in sorted(CHECKS)]))
    return sales.select(
        "sale_id",
        "source_table",
        "extracted_at",
        (F.size(reasons) == 0).alias("is_valid"),
        reasons.alias("reasons"),
    )


def quarantine_invalid_sales(sales: DataFrame, path: str) -> DataFrame:
    """Write valid rows to a clean table and the rest, with reasons, to quarantine.

    One validated pass writes both, as the ``lane=clean`` and
    ``lane=quarantine`` folders under ``path``; each folder reads as a table
    of its own. Returns their union read back, one row per input row.
    """
    checked = sales.select(*SALE_COLUMNS, *[c.alias(f"_{n}") for n, c in _row_checks().items()])
    reasons = F.array_compact(F.array(*[F.when(F.col(f"_{n}"), F.lit(n)) for n in sorted(CHECKS)]))
    marked = checked.withColumn("reasons", reasons).drop(*[f"_{n}" for n in CHECKS])
    lane = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    marked.withColumn("lane", lane).write.mode("overwrite").partitionBy("lane").parquet(path)
    spark = sales.sparkSession
    keep = ["sale_id", "source_table", "extracted_at"]
    parts = []
    for name, valid in (("clean", True), ("quarantine", False)):
        folder = f"{path.rstrip('/')}/lane={name}"
        if catalog.path_exists(spark, folder):
            table = spark.read.parquet(folder)
            parts.append(table.select(*keep, F.lit(valid).alias("is_valid"), "reasons"))
    if not parts:
        return spark.createDataFrame([], "sale_id string, source_table string, extracted_at timestamp, "
                                         "is_valid boolean, reasons array<string>")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def sales_validation_report(sales: DataFrame, state_codes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Counts of data-quality problems per source table.

    Rows are first collapsed to distinct rows with copy counts (so repeated
    rows are counted in the same pass); the two lookups are small, fixed
    tables shipped to every task after a size check.
    """
    states = bounded_broadcast(state_codes.select(F.col("state_code").alias("_state"), F.lit(True).alias("_state_ok")))
    labels = bounded_broadcast(
        catalog.select(F.col("label").alias("_label"), F.lit(True).alias("_label_ok")).dropDuplicates(["_label"])
    )
    distinct = distinct_sales_rows(sales)
    flagged = (
        distinct.join(states, F.col("state") == F.col("_state"), "left")
        .join(labels, F.col("label") == F.col("_label"), "left")
    )
    checks = _row_checks()

    def copies_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0))), F.lit(0)).cast("bigint")

    return flagged.groupBy("source_table").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        copies_where(checks["missing_date"]).alias("missing_date"),
        copies_where(checks["bad_price"]).alias("bad_price"),
        copies_where(checks["bad_quantity"]).alias("bad_quantity"),
        copies_where(checks["bad_status"]).alias("bad_status"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated"),
        copies_where(F.col("_state_ok").isNull()).alias("unknown_state"),
        copies_where(F.col("_label_ok").isNull()).alias("unknown_label"),
    )


_CONFORMED = ("abv", "category", "origin_country", "variety")


def catalog_conformance(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product descriptions on sales compared with the catalog row of their label.

    ``mismatches`` lists, in name order, the attributes that differ (a NULL on
    one side only differs); it is NULL when the label is not in the catalog.
    """
    described = sales.groupBy("label", "category", "variety", "origin_country", "abv").agg(
        F.count(F.lit(1)).alias("rows")
    )
    cat = bounded_broadcast(
        catalog.select(
            F.col("label").alias("_label"),
            "sku",
            *[F.col(c).alias(f"_cat_{c}") for c in _CONFORMED],
        )
    )
    joined = described.join(cat, F.col("label") == F.col("_label"), "left")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_cat_{c}")), F.lit(c)) for c in _CONFORMED])
    )
    return joined.select(
        "label",
        "category",
        "variety",
        "origin_country",
        "abv",
        "rows",
        "sku",
        F.when(F.col("sku").isNotNull(), diffs).alias("mismatches"),
    )


def price_band_check(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current sales priced outside their label's catalog band."""
    cur = current_sales(sales, ["sale_id", "label", "price"]).withColumn("amount", parse_amount("price"))
    bands = bounded_broadcast(catalog.select(F.col("label").alias("_label"), "price_min", "price_max"))
    joined = cur.join(bands, F.col("label") == F.col("_label"))
    side = F.when(F.col("amount") < F.col("price_min"), F.lit("below")).when(
        F.col("amount") > F.col("price_max"), F.lit("above")
    )
    return joined.where(F.col("amount").isNotNull() & side.isNotNull()).select(
        "sale_id", "label", "amount", "price_min", "price_max", side.alias("side")
    )


# Extra names the naming convention is demonstrated on: abbreviations of code,
# value, date, name, description, number and federative unit.
SAMPLE_NAMES = ["cd_item", "vl_total", "dt_envio", "nm_loja", "ds_item", "nr_nota", "sigla_uf", "lcd_size"]


def normalize_column_names(sales: DataFrame, extra_names: list[str] | None = None) -> DataFrame:
    """Each column name of the table (plus extras) with its silver name.

    Raises ``NameCollisionError`` when two names would become one.
    """
    names = list(sales.columns) + list(extra_names or [])
    pairs = normalized_names(names)
    return sales.sparkSession.createDataFrame(pairs, "original string, normalized string")


def run_parse_price(spark: SparkSession, folder: str) -> DataFrame:
    return parse_price(tables.wine_sales(spark, folder))


def run_distinct_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_sales_rows(tables.wine_sales(spark, folder))


def run_dedupe_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the current-sales table and returns it."""
    return write_parquet(dedupe_sales(tables.wine_sales(spark, folder)), work_path(spark, "current_sales"))


def run_quarantine_invalid_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_invalid_sales(tables.wine_sales(spark, folder), work_path(spark, "quarantine"))


def run_sales_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return sales_validation_report(
        tables.wine_sales(spark, folder), tables.state_codes(spark, folder), tables.wine_catalog(spark, folder)
    )


def run_catalog_conformance(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_conformance(tables.wine_sales(spark, folder), tables.wine_catalog(spark, folder))


def run_price_band_check(spark: SparkSession, folder: str) -> DataFrame:
    return price_band_check(tables.wine_sales(spark, folder), tables.wine_catalog(spark, folder))


def run_normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_column_names(tables.wine_sales(spark, folder), SAMPLE_NAMES)


_ALL = ", ".join(SALE_COLUMNS)

PARSE_PRICE_SQL = """
SELECT price, COUNT(*) AS rows, TRY_CAST(replace(price, ',', '') AS DECIMAL(18,2)) AS amount,
       TRY_CAST(replace(price, ',', '') AS DECIMAL(18,2)) IS NOT NULL AS parsed
FROM wine_sales GROUP BY price
"""

DISTINCT_SALES_ROWS_SQL = f"SELECT {_ALL}, COUNT(*) AS copies FROM wine_sales GROUP BY ALL"

DEDUPE_SALES_SQL = f"""
SELECT {_ALL}, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY extracted_at DESC) AS rn,
         COUNT(DISTINCT extracted_at) OVER (PARTITION BY sale_id) AS versions
  FROM wine_sales) WHERE rn = 1
"""

_AMOUNT = "TRY_CAST(replace(price, ',', '') AS DECIMAL(18,2))"

QUARANTINE_INVALID_SALES_SQL = f"""
WITH r AS (
  SELECT sale_id, source_table, extracted_at,
         list_filter([
           CASE WHEN {_AMOUNT} IS NULL OR {_AMOUNT} <= 0 THEN 'bad_price' END,
           CASE WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity' END,
           CASE WHEN status IS NULL OR status NOT IN ('concluída', 'pendente', 'cancelada') THEN 'bad_status' END,
           CASE WHEN sale_date IS NULL THEN 'missing_date' END], lambda x: x IS NOT NULL) AS reasons
  FROM wine_sales)
SELECT sale_id, source_table, extracted_at, len(reasons) = 0 AS is_valid, reasons FROM r
"""

SALES_VALIDATION_REPORT_SQL = f"""
WITH d AS (SELECT {_ALL}, COUNT(*) AS copies FROM wine_sales GROUP BY ALL)
SELECT source_table, SUM(copies)::BIGINT AS rows,
  COALESCE(SUM(copies) FILTER (WHERE sale_date IS NULL), 0)::BIGINT AS missing_date,
  COALESCE(SUM(copies) FILTER (WHERE {_AMOUNT} IS NULL OR {_AMOUNT} <= 0), 0)::BIGINT AS bad_price,
  COALESCE(SUM(copies) FILTER (WHERE quantity IS NULL OR quantity < 1), 0)::BIGINT AS bad_quantity,
  COALESCE(SUM(copies) FILTER (WHERE status IS NULL OR status NOT IN ('concluída', 'pendente', 'cancelada')), 0)::BIGINT AS bad_status,
  SUM(copies - 1)::BIGINT AS repeated,
  COALESCE(SUM(copies) FILTER (WHERE state IS NULL OR state NOT IN (SELECT state_code FROM state_codes)), 0)::BIGINT AS unknown_state,
  COALESCE(SUM(copies) FILTER (WHERE label IS NULL OR label NOT IN (SELECT label FROM wine_catalog)), 0)::BIGINT AS unknown_label
FROM d GROUP BY source_table
"""

CATALOG_CONFORMANCE_SQL = """
WITH d AS (SELECT label, category, variety, origin_country, abv, COUNT(*) AS rows
           FROM wine_sales GROUP BY ALL)
SELECT d.label, d.category, d.variety, d.origin_country, d.abv, d.rows, c.sku,
       CASE WHEN c.sku IS NOT NULL THEN list_filter([
         CASE WHEN d.abv IS DISTINCT FROM c.abv THEN 'abv' END,
         CASE WHEN d.category IS DISTINCT FROM c.category THEN 'category' END,
         CASE WHEN d.origin_country IS DISTINCT FROM c.origin_country THEN 'origin_country' END,
         CASE WHEN d.variety IS DISTINCT FROM c.variety THEN 'variety' END], lambda x: x IS NOT NULL) END AS mismatches
FROM d LEFT JOIN wine_catalog c ON d.label = c.label
"""

PRICE_BAND_CHECK_SQL = f"""
WITH cur AS (SELECT sale_id, label, {_AMOUNT} AS amount FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY extracted_at DESC) AS rn FROM wine_sales)
  WHERE rn = 1)
SELECT cur.sale_id, cur.label, cur.amount, c.price_min, c.price_max,
       CASE WHEN cur.amount < c.price_min THEN 'below' ELSE 'above' END AS side
FROM cur JOIN wine_catalog c ON cur.label = c.label
WHERE cur.amount IS NOT NULL AND (cur.amount < c.price_min OR cur.amount > c.price_max)
"""
