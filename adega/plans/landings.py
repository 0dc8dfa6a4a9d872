"""Bronze loads that take each landed file once.

A ledger lists the files of every load. A load first writes down which files it takes,
then stores their rows as one new part of the bronze table under the load's name. Only then do the files
count as loaded: what a stopped load wrote down, or stored without finishing, is passed over by the next one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.functions.lineage import load_time
from adega.plans.layers import landing_manifest
from adega.sources import catalog, parts
from adega.sources.csv import read_csv
from adega.sources.tables import SALE_COLUMNS

LEDGER_SCHEMA = "load string, path string, size_bytes bigint"
BRONZE_SCHEMA = ", ".join(f"{c} string" for c in SALE_COLUMNS)
LINEAGE = "bronze_loaded_at timestamp, file_path string"


def loaded_files(spark: SparkSession, bronze: str, ledger: str) -> DataFrame:
    """Files whose rows are in the bronze table, with the ``load`` that took them."""
    done = parts.part_values(spark, bronze).withColumnRenamed(parts.PART, "load")
    return catalog.create_table(spark, ledger, LEDGER_SCHEMA).join(F.broadcast(done), "load", "left_semi")


def load_new_landings(
    spark: SparkSession, landing_path: str, bronze: str, ledger: str, run_time: dt.datetime | None = None, columns: str = BRONZE_SCHEMA
) -> int:
    """Append the rows of all landed CSV files that no load has taken; returns the number of files.

    Values stay text as landed. ``columns`` names the files' columns. Run one load at a time; a load that finds nothing
    new changes nothing. The paths of one load's files pass through the driver.
    """
    parts.create(spark, bronze, f"{columns}, {LINEAGE}", "string")
    landed = landing_manifest(spark, landing_path).where(F.col("path").endswith(".csv")).select("path", "size_bytes")
    new = landed.join(loaded_files(spark, bronze, ledger), "path", "left_anti").collect()
    if not new:
        return 0
    load = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    taken = spark.createDataFrame([(load, r.path, r.size_bytes) for r in new], LEDGER_SCHEMA)
    taken.coalesce(1).write.format(catalog.TABLE_FORMAT).mode("append").saveAsTable(ledger)
    rows = read_csv(spark, [r.path for r in new], schema=columns)
    stamped = rows.withColumns({"bronze_loaded_at": load_time(run_time), "file_path": F.col("_metadata.file_path")})
    parts.add_part(spark, bronze, stamped, load)
    return len(new)
