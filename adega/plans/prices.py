"""The true price of a sale, and what moved the value of sales between years.

The gold layer reads ``89,90`` as 8990, because it takes every comma for a thousands
separator. Here a price text is read both ways, and the list-price band of the sale's label
decides between them. What fits neither way is left to a person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adega.functions.money import AMOUNT_TYPE, parse_amount
from adega.operators.joins import bounded_broadcast
from adega.operators.latest import current_completed_sales, current_sales
from adega.session import work_path
from adega.sources import tables
from adega.sources.storage import write_parquet

KEPT, REPAIRED, UNRESOLVED = "kept", "repaired", "unresolved"
# Wide enough to compare a price as typed with the ends of its band.
_EXACT = "decimal(38,10)"


def price_readings(price: Column | str) -> tuple[Column, Column]:
    """A price text read with commas between thousands, and with a comma before the cents.

    A currency mark ``R$`` and outer blanks are ignored. Anything but digits with one
    decimal point at most is no reading; the second needs exactly one comma.
    """
    col = F.col(price) if isinstance(price, str) else price
    bare = F.regexp_replace(col, r"^ *(R\$)? *| +$", "")
    number = lambda text: F.when(text.rlike(r"^[0-9]+([.][0-9]+)?$"), text.try_cast(_EXACT))
    swapped = F.replace(F.replace(bare, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return number(F.replace(bare, F.lit(","), F.lit(""))), F.when(bare.rlike("^[^,]*,[^,]*$"), number(swapped))


def with_amount(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``amount``: the reading of ``price`` that lies in the band of the sale's ``label``, else null."""
    band = F.struct(F.col("price_min").cast(_EXACT).alias("low"), F.col("price_max").cast(_EXACT).alias("high"))
    bands = catalog.groupBy(F.trim("label").alias("_name")).agg(F.collect_set(band).alias("_bands"))
    found = sales.join(bounded_broadcast(bands), F.trim(sales["label"]) == F.col("_name"), "left")
    fits = lambda x: F.exists("_bands", lambda b: x.between(b["low"], b["high"]))
    first, second = price_readings("price")
    amount = F.when(fits(first), first).when(fits(second), second)
    return found.withColumn("amount", F.round(amount, 2).cast(AMOUNT_TYPE)).drop("_name", "_bands")


def repair_prices(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every current sale with its true ``amount``.

    ``outcome`` is ``kept`` where the gold layer reads the same amount, ``repaired`` where
    it doesn't, and ``unresolved`` where no reading fits the label's band.
    """
    found = with_amount(current_sales(sales, ["sale_id", "label", "price"]), catalog)
    same = parse_amount("price").eqNullSafe(F.col("amount"))
    outcome = F.when(F.col("amount").isNull(), UNRESOLVED).when(same, KEPT).otherwise(REPAIRED)
    return found.select("sale_id", "label", "price", "amount", outcome.alias("outcome"))


def store_repaired_prices(repaired: DataFrame, prices_path: str, review_path: str) -> DataFrame:
    """Write the prices, and apart from them the sales that need a person; returns the stored prices."""
    stored = write_parquet(repaired, prices_path)
    write_parquet(stored.where(F.col("outcome") == UNRESOLVED), review_path)
    return stored


def explain_value_change(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Why the value of completed sales changed against the year before, per year and catalog label.

    ``volume_effect``: all labels together sold more or less. ``mix_effect``: the label's share of
    the sales moved. ``price_effect``: it sold at other prices. They add up to ``value_change``.
    """
    done = current_completed_sales(sales, ["sale_id", "sale_date", "label", "price"]).where("sale_date IS NOT NULL")
    priced = with_amount(done, catalog).where("amount IS NOT NULL")
    year = F.year("sale_date").alias("year")
    totals = priced.groupBy(year, F.trim("label").alias("_name")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("double").alias("value")
    )
    # From here on there is one row per year and label. Each counts in its year and as the year before the next.
    none, nothing = F.lit(0).cast("long"), F.lit(0.0)
    entry = lambda *values: F.struct(*[v.alias(c) for v, c in zip(values, ("year", "n", "value", "n0", "value0"))])
    own_year = entry(F.col("year"), F.col("n"), F.col("value"), none, nothing)
    next_year = entry(F.col("year") + 1, none, nothing, F.col("n"), F.col("value"))
    both = totals.select("_name", F.explode(F.array(own_year, next_year)).alias("x")).select("_name", "x.*")
    rows = both.groupBy("year", "_name").agg(*[F.sum(c).alias(c) for c in ("n", "value", "n0", "value0")])
    every = Window.partitionBy("year")
    compared = rows.withColumns({"all": F.sum("n").over(every), "all0": F.sum("n0").over(every)}).where("all > 0 AND all0 > 0")
    own, own0 = F.try_divide("value", "n"), F.try_divide("value0", "n0")
    prices = compared.withColumns({"p": F.coalesce(own, own0), "p0": F.coalesce(own0, own), "growth": F.col("all") / F.col("all0")})
    effects = {
        "value_change": "value - value0",
        "volume_effect": "value0 * (growth - 1)",
        "mix_effect": "(n - n0 * growth) * p0",
        "price_effect": "n * (p - p0)",
    }
    names = bounded_broadcast(catalog.groupBy(F.trim("label").alias("_name")).agg(F.min("label").alias("label")))
    return prices.join(names, "_name").select("year", "label", *[F.round(F.expr(e), 2).alias(c) for c, e in effects.items()])


def run_repair_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the repaired prices and the sales to review, and returns the prices."""
    repaired = repair_prices(tables.wine_sales(spark, folder), tables.wine_catalog(spark, folder))
    return store_repaired_prices(repaired, work_path(spark, "repaired_prices"), work_path(spark, "price_review"))


def run_explain_value_change(spark: SparkSession, folder: str) -> DataFrame:
    return explain_value_change(tables.wine_sales(spark, folder), tables.wine_catalog(spark, folder))


_READINGS_SQL = """
current AS (
  SELECT *, regexp_replace(price, '^ *(R\\$)? *| +$', '', 'g') AS bare FROM wine_sales
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY extracted_at DESC) = 1),
readings AS (
  SELECT *,
    CASE WHEN regexp_full_match(replace(bare, ',', ''), '[0-9]+([.][0-9]+)?')
         THEN TRY_CAST(replace(bare, ',', '') AS DECIMAL(28,8)) END AS dot,
    CASE WHEN regexp_full_match(replace(replace(bare, '.', ''), ',', '.'), '[0-9]+([.][0-9]+)?')
          AND length(bare) - length(replace(bare, ',', '')) = 1
         THEN TRY_CAST(replace(replace(bare, '.', ''), ',', '.') AS DECIMAL(28,8)) END AS comma
  FROM current),
amounts AS (
  SELECT r.*, CASE WHEN dot BETWEEN c.price_min::DECIMAL(18,2) AND c.price_max::DECIMAL(18,2) THEN round(dot, 2)
                   WHEN comma BETWEEN c.price_min::DECIMAL(18,2) AND c.price_max::DECIMAL(18,2) THEN round(comma, 2)
              END::DECIMAL(18,2) AS amount, c.label AS known
  FROM readings r LEFT JOIN wine_catalog c ON trim(c.label) = trim(r.label))
"""

REPAIR_PRICES_SQL = f"""
WITH {_READINGS_SQL}
SELECT sale_id, label, price, amount,
       CASE WHEN amount IS NULL THEN 'unresolved'
            WHEN TRY_CAST(replace(price, ',', '') AS DECIMAL(18,2)) = amount THEN 'kept' ELSE 'repaired' END AS outcome
FROM amounts
"""

EXPLAIN_VALUE_CHANGE_SQL = f"""
WITH {_READINGS_SQL},
sold AS (
  SELECT year(sale_date)::INT AS year, known AS label, count(*)::DOUBLE AS n, sum(amount)::DOUBLE AS v FROM amounts
  WHERE status = 'concluída' AND sale_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
years AS (SELECT year, sum(n) AS total FROM sold GROUP BY 1),
compared AS (
  SELECT y.year, l.label, COALESCE(a.n, 0) AS n, COALESCE(b.n, 0) AS n0, y.total / z.total AS growth,
         COALESCE(a.v, 0) AS v, COALESCE(b.v, 0) AS v0,
         COALESCE(a.v / a.n, b.v / b.n) AS p, COALESCE(b.v / b.n, a.v / a.n) AS p0
  FROM years y JOIN years z ON z.year = y.year - 1 CROSS JOIN (SELECT DISTINCT label FROM sold) l
  LEFT JOIN sold a ON a.year = y.year AND a.label = l.label LEFT JOIN sold b ON b.year = z.year AND b.label = l.label
  WHERE a.n IS NOT NULL OR b.n IS NOT NULL)
SELECT year, label, round(v - v0, 2) AS value_change, round(v0 * (growth - 1), 2) AS volume_effect,
       round((n - n0 * growth) * p0, 2) AS mix_effect, round(n * (p - p0), 2) AS price_effect
FROM compared
"""
