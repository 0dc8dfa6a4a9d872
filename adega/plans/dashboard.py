"""Dashboard reports over the completed-sales fact.

The sales dashboard shows a bar chart of value per year and category, four
counters (bottles in a year, rosé value, sparkling value, bottles of French
wine), a pie chart of category shares and global filters on year, category
and origin country. Year, category and country are parameters here.

Values are summed as decimals so totals do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adega.functions.sales import FRANCE, ROSE, SPARKLING
from adega.operators import star
from adega.plans.gold_model import COMPLETED_SALES_FACT_SQL, year_range
from adega.sources import tables

DEFAULT_YEAR = 2025


def _value_total(col: str = "value_sold") -> Column:
    return F.sum(F.col(col).cast("decimal(38,4)")).cast("double")


def annual_sales_by_category(fact: DataFrame) -> DataFrame:
    """Value per (year, category), newest year first, then largest value."""
    return (
        fact.groupBy("year", "category")
        .agg(_value_total().alias("total_value"))
        .orderBy(
            F.col("year").desc_nulls_last(),
            F.col("total_value").desc_nulls_last(),
            F.col("category").asc_nulls_last(),
        )
    )


def filtered_total(fact: DataFrame, condition: Column, measure: str, alias: str) -> DataFrame:
    """One-row total of a measure under a filter; NULL when no row matches."""
    agg = _value_total(measure) if measure == "value_sold" else F.sum(measure).cast("double")
    return fact.where(condition).agg(agg.alias(alias))


def units_in_year(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Bottles sold in completed sales during one year; NULL when none match."""
    return filtered_total(fact, F.col("year") == F.lit(year), "quantity_sold", "total_units")


def category_value_in_year(fact: DataFrame, category: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Value of one category (exact text) in one year; NULL when none match."""
    cond = (F.col("year") == F.lit(year)) & (F.col("category") == F.lit(category))
    return filtered_total(fact, cond, "value_sold", "total_value")


def rose_value_in_year(fact: DataFrame, year: int = DEFAULT_YEAR, category: str = ROSE) -> DataFrame:
    """Value of rosé sales in one year."""
    return category_value_in_year(fact, category, year)


def sparkling_value_in_year(fact: DataFrame, year: int = DEFAULT_YEAR, category: str = SPARKLING) -> DataFrame:
    """Value of sparkling-wine sales in one year."""
    return category_value_in_year(fact, category, year)


def country_units_in_year(fact: DataFrame, year: int = DEFAULT_YEAR, origin_country: str = FRANCE) -> DataFrame:
    """Bottles of wine from one origin country (where the wine comes from)."""
    cond = (F.col("year") == F.lit(year)) & (F.col("origin_country") == F.lit(origin_country))
    return filtered_total(fact, cond, "quantity_sold", "total_units")


def category_share(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each category's value in a year and its unrounded percentage of the year.

    The grand total is a window over the aggregated rows (one per category), so
    the single-partition window only ever sees a handful of rows.
    """
    per_category = (
        fact.where(F.col("year") == F.lit(year))
        .groupBy("category")
        .agg(F.sum(F.col("value_sold").cast("decimal(38,4)")).alias("_total"))
    )
    grand = F.sum("_total").over(Window.partitionBy())
    return per_category.select(
        "category",
        F.col("_total").cast("double").alias("total_value"),
        F.when(grand != 0, F.col("_total").cast("double") * 100.0 / grand.cast("double")).alias("percent"),
    ).orderBy(F.col("total_value").desc_nulls_last(), F.col("category").asc_nulls_last())


def global_filters(
    fact: DataFrame,
    years: Sequence[int] | None = None,
    categories: Sequence[str] | None = None,
    origin_countries: Sequence[str] | None = None,
) -> DataFrame:
    """Fact rows under the dashboard's global selections, for any report.

    An absent list means no restriction; an empty list selects nothing; a NULL
    value never matches a list.
    """
    cond = F.lit(True)
    for col, values in (("year", years), ("category", categories), ("origin_country", origin_countries)):
        if values is not None:
            cond = cond & (F.col(col).isin(*values) if values else F.lit(False))
    return fact.where(F.coalesce(cond, F.lit(False)))


def filtered_report(
    fact: DataFrame,
    years: Sequence[int] | None = None,
    categories: Sequence[str] | None = None,
    origin_countries: Sequence[str] | None = None,
) -> DataFrame:
    """The year-by-category report under the dashboard's global filters."""
    return annual_sales_by_category(global_filters(fact, years, categories, origin_countries))


_LEVELS = {0: "year_category_state", 1: "year_category", 3: "year", 7: "total"}


def sales_rollup(fact: DataFrame) -> DataFrame:
    """Value and bottles by year, category and state with every subtotal level.

    ``grouping_id`` tells a subtotal's NULL apart from a genuine NULL value.
    """
    level = F.lit(None).cast("string")
    for code, name in _LEVELS.items():
        level = F.when(F.col("_gid") == code, F.lit(name)).otherwise(level)
    return (
        fact.rollup("year", "category", "state")
        .agg(
            F.grouping_id("year", "category", "state").alias("_gid"),
            F.sum(F.col("value_sold").cast("decimal(38,4)")).cast("double").alias("total_value"),
            F.sum("quantity_sold").alias("total_units"),
        )
        .select(level.alias("level"), "year", "category", "state", "total_value", "total_units")
    )


def _totals(
    spark: SparkSession, folder: str, years: Sequence[int] | None = None, by_category: bool = True
) -> DataFrame:
    """What the reports need of the fact; a selection of years reaches the scan as date ranges."""
    in_years = reduce(or_, map(year_range, years)) if years else None
    return star.completed_totals(tables.wine_sales(spark, folder), by_category, in_years)


def run_annual_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return annual_sales_by_category(_totals(spark, folder))


def run_units_in_year(spark: SparkSession, folder: str) -> DataFrame:
    return units_in_year(_totals(spark, folder, [DEFAULT_YEAR], by_category=False))


def run_rose_value_in_year(spark: SparkSession, folder: str) -> DataFrame:
    return rose_value_in_year(_totals(spark, folder, [DEFAULT_YEAR]))


def run_sparkling_value_in_year(spark: SparkSession, folder: str) -> DataFrame:
    return sparkling_value_in_year(_totals(spark, folder, [DEFAULT_YEAR]))


def run_country_units_in_year(spark: SparkSession, folder: str) -> DataFrame:
    return country_units_in_year(_totals(spark, folder, [DEFAULT_YEAR], by_category=False))


def run_category_share(spark: SparkSession, folder: str) -> DataFrame:
    return category_share(_totals(spark, folder, [DEFAULT_YEAR]))


# Selections the dashboard's global filters are exercised with.
SAMPLE_FILTERS = {
    "years": [2024, 2025],
    "categories": ["Tinto", "Rosé"],
    "origin_countries": ["França", "Chile", "Portugal"],
}


def run_filtered_report(spark: SparkSession, folder: str) -> DataFrame:
    return filtered_report(_totals(spark, folder, SAMPLE_FILTERS["years"]), **SAMPLE_FILTERS)


def run_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return sales_rollup(_totals(spark, folder))


_FACT = f"fact AS ({COMPLETED_SALES_FACT_SQL})"

ANNUAL_SALES_BY_CATEGORY_SQL = f"""
WITH {_FACT}
SELECT year, category, SUM(value_sold::DECIMAL(38,4))::DOUBLE AS total_value
FROM fact GROUP BY year, category
ORDER BY year DESC NULLS LAST, total_value DESC NULLS LAST, category ASC NULLS LAST
"""

UNITS_IN_YEAR_SQL = f"""
WITH {_FACT}
SELECT SUM(quantity_sold)::DOUBLE AS total_units FROM fact WHERE year = 2025
"""

ROSE_VALUE_IN_YEAR_SQL = f"""
WITH {_FACT}
SELECT SUM(value_sold::DECIMAL(38,4))::DOUBLE AS total_value FROM fact
WHERE year = 2025 AND category = 'Rosé'
"""

SPARKLING_VALUE_IN_YEAR_SQL = f"""
WITH {_FACT}
SELECT SUM(value_sold::DECIMAL(38,4))::DOUBLE AS total_value FROM fact
WHERE year = 2025 AND category = 'Espumante'
"""

COUNTRY_UNITS_IN_YEAR_SQL = f"""
WITH {_FACT}
SELECT SUM(quantity_sold)::DOUBLE AS total_units FROM fact
WHERE year = 2025 AND origin_country = 'França'
"""

CATEGORY_SHARE_SQL = f"""
WITH {_FACT},
per AS (SELECT category, SUM(value_sold::DECIMAL(38,4)) AS t FROM fact WHERE year = 2025 GROUP BY category)
SELECT category, t::DOUBLE AS total_value,
       CASE WHEN SUM(t) OVER () <> 0 THEN t::DOUBLE * 100.0 / (SUM(t) OVER ())::DOUBLE END AS percent
FROM per ORDER BY total_value DESC NULLS LAST, category ASC NULLS LAST
"""

FILTERED_REPORT_SQL = f"""
WITH {_FACT}
SELECT year, category, SUM(value_sold::DECIMAL(38,4))::DOUBLE AS total_value
FROM fact
WHERE year IN (2024, 2025) AND category IN ('Tinto', 'Rosé')
  AND origin_country IN ('França', 'Chile', 'Portugal')
GROUP BY year, category
ORDER BY year DESC NULLS LAST, total_value DESC NULLS LAST, category ASC NULLS LAST
"""

SALES_ROLLUP_SQL = f"""
WITH {_FACT}
SELECT CASE GROUPING(year, category, state)
         WHEN 0 THEN 'year_category_state' WHEN 1 THEN 'year_category'
         WHEN 3 THEN 'year' ELSE 'total' END AS level,
       year, category, state,
       SUM(value_sold::DECIMAL(38,4))::DOUBLE AS total_value,
       SUM(quantity_sold)::DOUBLE AS total_units
FROM fact GROUP BY ROLLUP (year, category, state)
"""
