"""Generating synthetic sales shaped like the extract, to try the chain at size.

The runners size the output from the extract itself: as many rows as it
holds, ending at its latest sale date, drawing wines from the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.session import work_path
from adega.sources import tables
from adega.sources.generate import generate_batches, generate_sales

SEED = 42


def _shape(spark: SparkSession, folder: str):
    row = tables.wine_sales(spark, folder).agg(F.count(F.lit(1)).alias("n"), F.max("sale_date").alias("d")).first()
    return int(row.n), row.d


def run_generate_sales(spark: SparkSession, folder: str) -> DataFrame:
    n, as_of = _shape(spark, folder)
    return generate_sales(spark, tables.wine_catalog(spark, folder), n, seed=SEED, as_of=as_of)


def run_generate_batches(spark: SparkSession, folder: str, batches: int = 10) -> DataFrame:
    n, as_of = _shape(spark, folder)
    return generate_batches(
        spark, tables.wine_catalog(spark, folder), work_path(spark, "generated_batches"),
        batches=batches, rows_per_batch=max(1, n // batches), seed=SEED, as_of=as_of,
    )
