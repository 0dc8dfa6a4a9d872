"""The layer chain: landing, bronze, silver, combined silver and gold.

* ``land_tables`` copies each source table to its own headered CSV folder
  (lossless options, see ``adega.sources.csv``), several tables at once.
* ``load_bronze`` turns each landing folder into a bronze table of text with
  the load time and the file each row came from.
* ``promote_silver`` renames columns by the silver convention and swaps the
  lineage columns.
* ``combine_silver`` unions the silver batch tables by name into one table.
* ``typed_silver`` gives combined silver its real types for gold.
* ``refresh`` runs the whole chain in order, stopping at the first failure,
  with one run at a time.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.functions import lineage
from adega.functions.money import parse_amount
from adega.functions.names import normalize_columns, normalized_names
from adega.plans import gold
from adega.session import work_path
from adega.sources import catalog, tables
from adega.sources.catalog import Lakehouse
from adega.sources.csv import read_csv, write_csv
from adega.sources.jdbc import jdbc_sources
from adega.sources.tables import SALE_COLUMNS

COMBINED_TABLE = "sales_combined"
BRONZE_LINEAGE = ("bronze_loaded_at", "file_name")
LOG = logging.getLogger(__name__)

STEPS = ("setup_layers", "land_source_tables", "load_bronze", "promote_silver", "combine_silver", "build_gold")


class LandingCollisionError(ValueError):
    """Two source tables would land in the same folder."""


class RefreshInProgressError(RuntimeError):
    """Another refresh holds the lakehouse lock."""


def landing_folder(table_name: str) -> str:
    """Folder name of a source table: quotes removed, lower case, blanks to ``_``."""
    return table_name.replace('"', "").lower().replace(" ", "_")


def source_tables(sales: DataFrame, column: str = "source_table") -> dict[str, DataFrame]:
    """Split an extract that carries its source table in ``column``.

    Each table is a filter on the extract, which isn't stored a second time. Only the table names
    (a handful) reach the driver.
    """
    names = [r[0] for r in sales.select(column).distinct().orderBy(column).collect()]
    return {name: sales.where(F.col(column) == F.lit(name)) for name in names}


def land_tables(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    landing_path: str,
    parallelism: int = 4,
) -> DataFrame:
    """Copy each source table to ``landing_path/<folder>`` as headered CSV.

    Folders are replaced on rerun. Tables are landed concurrently (each is its
    own Spark job). ``rows_written`` is counted from the landed files, in one
    distributed job over all folders, so the source is read only once.
    Returns ``source_table, folder, rows_written``.
    """
    folders = {name: landing_folder(name) for name in sources}
    seen: dict[str, str] = {}
    for name, folder in folders.items():
        if folder in seen:
            raise LandingCollisionError(f"{seen[folder]!r} and {name!r} both land in {folder!r}")
        seen[folder] = name

    _each(sorted(sources), lambda name: write_csv(sources[name], f"{landing_path}/{folders[name]}"), parallelism)
    names = spark.createDataFrame(sorted(folders.items()), "source_table string, folder string")
    counts = landing_counts(spark, landing_path, sorted(folders.values()))
    return names.join(counts, "folder", "left").select(
        "source_table", "folder", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows_written")
    )


def land_jdbc_tables(
    spark: SparkSession,
    url: str,
    table_names: Sequence[str],
    properties: Mapping[str, str],
    landing_path: str,
    **partitioning,
) -> DataFrame:
    """Land named database tables: a JDBC read per table (optionally as parallel
    range reads, see ``sources.jdbc.jdbc_scan``) written to its landing folder.
    Credentials come from the caller in ``properties``."""
    return land_tables(spark, jdbc_sources(spark, url, table_names, properties, **partitioning), landing_path)


def landing_manifest(spark: SparkSession, landing_path: str) -> DataFrame:
    """Every file under the landing area: path, size in bytes, modification time.

    Uses the binary-file source without its content column, so only file
    metadata is read.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(landing_path)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )


def _folder_of(path: Column) -> Column:
    return F.regexp_extract(path, r"/([^/]+)/[^/]+$", 1)


def landing_counts(spark: SparkSession, landing_path: str, folders: Sequence[str] | None = None) -> DataFrame:
    """Rows per landing folder (all, or the given ones), read back as CSV in one job."""
    root = landing_path.rstrip("/")
    paths = [f"{root}/{f}" for f in folders] if folders is not None else [f"{root}/*/"]
    if not paths:
        return spark.createDataFrame([], "folder string, rows bigint")
    landed = read_csv(spark, paths)
    return landed.select(_folder_of(F.col("_metadata.file_path")).alias("folder")).groupBy("folder").agg(
        F.count(F.lit(1)).alias("rows")
    )


def run_time_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def load_bronze(
    spark: SparkSession, lake: Lakehouse, run_time: dt.datetime | None = None, parallelism: int = 4
) -> DataFrame:
    """One bronze table per landing folder, all text, with load time and file.

    Returns the union of the bronze tables with a ``bronze_table`` column.
    """
    run_time = run_time or run_time_now()
    names = catalog.list_subfolders(spark, lake.landing_path)

    def load(folder: str) -> None:
        landed = read_csv(spark, f"{lake.landing_path}/{folder}")
        bronze = lineage.stamp_bronze(landed, label=None, run_time=run_time)
        writer = bronze.write.format(catalog.TABLE_FORMAT).options(**catalog.COMPRESSION).mode("overwrite")
        writer.saveAsTable(lake.table("bronze", folder))

    _each(names, load, parallelism)
    return layer_union(spark, lake, "bronze", names, "bronze_table")


def _each(items: Sequence[str], action: Callable[[str], None], parallelism: int) -> None:
    """Run one Spark job per item, several at once (each job is distributed)."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(action, items))


def layer_union(spark: SparkSession, lake: Lakehouse, layer: str, names: Sequence[str], label: str) -> DataFrame:
    """Union of a layer's tables by name, each row labelled with its table."""
    frames = [spark.table(lake.table(layer, n)).select(F.lit(n).alias(label), "*") for n in names]
    return reduce(DataFrame.unionByName, frames)


def promote_table(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    bronze_table: str | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Rename a table's columns by the silver rules and swap lineage columns.

    With no destination the source table is rewritten in place (staged, then
    swapped). Raises ``NameCollisionError`` if two names would become one.
    """
    df = spark.table(source)
    renamed = normalize_columns(df)
    lineage_names = {new for _, new in normalized_names(BRONZE_LINEAGE)}
    business = renamed.select(*[f"`{c}`" for c in renamed.columns if c not in lineage_names])
    label = bronze_table or source.split(".")[-1]
    silver = lineage.stamp_silver(business, label, run_time)
    return catalog.replace_table(silver, destination or source)


def promote_silver(
    spark: SparkSession,
    lake: Lakehouse,
    names: Sequence[str] | None = None,
    run_time: dt.datetime | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Promote every bronze table (or ``names``) into a silver table of the same name."""
    run_time = run_time or run_time_now()
    names = list(names) if names is not None else bronze_tables(spark, lake)
    _each(
        names,
        lambda n: promote_table(spark, lake.table("bronze", n), lake.table("silver", n), bronze_table=n, run_time=run_time),
        parallelism,
    )
    return lineage_outside(layer_union(spark, lake, "silver", names, "_t").drop("_t"))


def lineage_outside(silver: DataFrame) -> DataFrame:
    """Silver rows with the bronze table as first column and the load time as last."""
    rest = [c for c in silver.columns if c not in ("BRONZE_TABLE", "SILVER_LOADED_AT")]
    return silver.select("BRONZE_TABLE", *rest, "SILVER_LOADED_AT")


def bronze_tables(spark: SparkSession, lake: Lakehouse) -> list[str]:
    """Names of the permanent tables of the bronze layer, sorted."""
    return sorted(r.table_name for r in catalog.show_tables(spark, lake, "bronze").collect())


def combine_silver(spark: SparkSession, lake: Lakehouse, names: Sequence[str] | None = None) -> DataFrame:
    """Union the silver batch tables by column name and store the result once.

    A column missing from any table is an error; repeated rows are kept.
    """
    names = list(names) if names is not None else bronze_tables(spark, lake)
    frames = [spark.table(lake.table("silver", n)) for n in names]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=False), frames)
    return catalog.replace_table(combined, lake.table("silver", COMBINED_TABLE))


_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def _typed(c: str, kind: str) -> Column:
    col = F.col(c)
    if kind == "date":
        return F.when(col.rlike(_DATE_TEXT), col.try_cast("date"))
    if kind == "money":
        return parse_amount(col)
    return col.try_cast(kind)


TYPED = {"SALE_DATE": "date", "ABV": "double", "QUANTITY": "int", "EXTRACTED_AT": "timestamp", "PRICE": "money"}


def typed_sales(combined: DataFrame) -> DataFrame:
    """Combined silver text with real types; unconvertible text becomes NULL.

    ``type_errors`` counts, per row, the non-NULL inputs that became NULL.
    """
    conv = {c: _typed(c, kind) for c, kind in TYPED.items()}
    errors = reduce(
        lambda a, b: a + b,
        [F.when(F.col(c).isNotNull() & conv[c].isNull(), 1).otherwise(0) for c in TYPED],
    )
    return combined.select(
        F.col("SALE_ID").alias("sale_id"),
        conv["SALE_DATE"].alias("sale_date"),
        F.col("CUSTOMER_ID").alias("customer_id"),
        F.col("CATEGORY").alias("category"),
        F.col("LABEL").alias("label"),
        conv["ABV"].alias("abv"),
        conv["PRICE"].alias("price"),
        conv["QUANTITY"].alias("quantity"),
        F.col("STATUS").alias("status"),
        F.col("SOURCE_TABLE").alias("source_table"),
        conv["EXTRACTED_AT"].alias("extracted_at"),
        errors.cast("int").alias("type_errors"),
    )


def silver_sales_rows(combined: DataFrame) -> DataFrame:
    """Combined silver as typed sale rows for gold; price stays text."""
    cols = []
    for c in SALE_COLUMNS:
        upper = c.upper()
        kind = TYPED.get(upper)
        cols.append((_typed(upper, kind) if kind and kind != "money" else F.col(upper)).alias(c))
    return combined.select(*cols)


def build_gold_from_silver(spark: SparkSession, lake: Lakehouse, rebuild: bool = True) -> DataFrame:
    """Rebuild the gold tables from the stored combined silver table."""
    combined = spark.table(lake.table("silver", COMBINED_TABLE))
    return gold.build_gold(spark, lake, silver_sales_rows(combined), rebuild=rebuild)


def refresh(
    spark: SparkSession,
    lake: Lakehouse,
    sources: Mapping[str, DataFrame],
    run_time: dt.datetime | None = None,
    fail_at: str | None = None,
    stale_lock_seconds: float = 600,
) -> DataFrame:
    """Run setup, landing, bronze, silver, combine and gold in order.

    A step runs only if every step before it succeeded; a failure stops the
    run and leaves earlier outputs in place. Each step replaces its outputs,
    so a rerun after a stop gives the same gold tables as an uninterrupted
    run. One run at a time: a lock file under the lakehouse root is taken
    and renewed for the duration; one not renewed for ``stale_lock_seconds`` was
    left by a run that was killed. ``fail_at`` names a step to fail on
    purpose, to rehearse a stop. Returns ``step, status, rows_out``.
    """
    run_time = run_time or run_time_now()
    catalog.make_dirs(spark, lake.root)
    lock = f"{lake.root}/_refresh.lock"
    results: list[tuple[str, str, int | None]] = []
    with catalog.hold_lock(spark, lock, stale_lock_seconds) as held:
        if not held:
            raise RefreshInProgressError(f"another refresh holds {lock}")
        actions: dict[str, Callable[[], int | None]] = {
            "setup_layers": lambda: (catalog.create_layers(spark, lake).collect(), None)[1],
            "land_source_tables": lambda: _total(land_tables(spark, sources, lake.landing_path), "rows_written"),
            "load_bronze": lambda: load_bronze(spark, lake, run_time).count(),
            "promote_silver": lambda: promote_silver(spark, lake, run_time=run_time).count(),
            "combine_silver": lambda: combine_silver(spark, lake).count(),
            "build_gold": lambda: _total(build_gold_from_silver(spark, lake), "row_count"),
        }
        failed = False
        for step in STEPS:
            if failed:
                results.append((step, "skipped", None))
                continue
            try:
                if step == fail_at:
                    raise RuntimeError(f"step {step} stopped on request")
                results.append((step, "succeeded", actions[step]()))
            except Exception:
                LOG.exception("refresh step %s failed", step)
                failed = True
                results.append((step, "failed", None))
    return spark.createDataFrame(results, "step string, status string, rows_out bigint")


def _total(df: DataFrame, col: str) -> int:
    return int(df.agg(F.sum(col)).first()[0] or 0)


def layer_count_reconciliation(spark: SparkSession, lake: Lakehouse, sales: DataFrame) -> DataFrame:
    """Rows per source table in the source, landing, bronze, silver and combined.

    ``ok`` is true when all five counts agree.
    """
    source = sales.groupBy("source_table").agg(F.count(F.lit(1)).alias("source_rows"))
    names = [r.source_table for r in source.select("source_table").collect()]
    folder_of = F.create_map(*[x for n in names for x in (F.lit(landing_folder(n)), F.lit(n))])
    landed = landing_counts(spark, lake.landing_path).select(
        folder_of[F.col("folder")].alias("source_table"), F.col("rows").alias("landed_rows")
    )
    existing = set(bronze_tables(spark, lake))

    def per_table(layer: str, alias: str) -> DataFrame:
        frames = [
            spark.table(lake.table(layer, landing_folder(n))).agg(F.count(F.lit(1)).alias(alias)).select(
                F.lit(n).alias("source_table"), alias
            )
            for n in names
            if landing_folder(n) in existing
        ]
        return reduce(DataFrame.unionByName, frames)

    combined = (
        spark.table(lake.table("silver", COMBINED_TABLE))
        .groupBy(F.col("SOURCE_TABLE").alias("source_table"))
        .agg(F.count(F.lit(1)).alias("combined_rows"))
    )
    out = source
    for part in (landed, per_table("bronze", "bronze_rows"), per_table("silver", "silver_rows"), combined):
        out = out.join(part, "source_table", "left")
    counts = ["landed_rows", "bronze_rows", "silver_rows", "combined_rows"]
    ok = reduce(lambda a, b: a & b, [F.coalesce(F.col(c) == F.col("source_rows"), F.lit(False)) for c in counts])
    return out.select("source_table", "source_rows", *counts, ok.alias("ok"))


def _lake(spark: SparkSession) -> Lakehouse:
    return catalog.isolated_lakehouse(work_path(spark, "lakehouse"))


def _landed(spark: SparkSession, folder: str) -> tuple[Lakehouse, DataFrame]:
    lake = _lake(spark)
    catalog.create_layers(spark, lake)
    sales = tables.wine_sales(spark, folder)
    land_tables(spark, source_tables(sales), lake.landing_path)
    return lake, sales


def _combined(spark: SparkSession, folder: str) -> tuple[Lakehouse, DataFrame]:
    lake, sales = _landed(spark, folder)
    run_time = run_time_now()
    load_bronze(spark, lake, run_time)
    promote_silver(spark, lake, run_time=run_time)
    combine_silver(spark, lake)
    return lake, sales


def loaded_lakehouse(spark: SparkSession, folder: str) -> Lakehouse:
    """A fresh lakehouse with the sales in ``folder`` taken through all layers."""
    lake, _ = _combined(spark, folder)
    build_gold_from_silver(spark, lake)
    return lake


def run_land_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Lands each source table of the sales extract in its own CSV folder."""
    lake = _lake(spark)
    catalog.create_layers(spark, lake)
    return land_tables(spark, source_tables(tables.wine_sales(spark, folder)), lake.landing_path)


def run_landing_counts(spark: SparkSession, folder: str) -> DataFrame:
    lake, _ = _landed(spark, folder)
    return landing_counts(spark, lake.landing_path)


def run_landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    lake, _ = _landed(spark, folder)
    return landing_manifest(spark, lake.landing_path)


def run_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the sales rows as CSV and reads them back as text."""
    path = work_path(spark, "csv_roundtrip")
    write_csv(tables.wine_sales(spark, folder), path)
    return read_csv(spark, path)


def run_load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    lake, _ = _landed(spark, folder)
    return load_bronze(spark, lake)


def run_promote_silver(spark: SparkSession, folder: str) -> DataFrame:
    lake, _ = _landed(spark, folder)
    run_time = run_time_now()
    load_bronze(spark, lake, run_time)
    return promote_silver(spark, lake, run_time=run_time)


def run_combine_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The stored union of all silver tables, with every column."""
    lake, _ = _combined(spark, folder)
    return lineage_outside(spark.table(lake.table("silver", COMBINED_TABLE)))


def run_typed_sales(spark: SparkSession, folder: str) -> DataFrame:
    lake, _ = _combined(spark, folder)
    return typed_sales(spark.table(lake.table("silver", COMBINED_TABLE)))


def run_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    lake, _ = _combined(spark, folder)
    return catalog.table_profile(spark, lake.table("silver", COMBINED_TABLE))


def run_build_gold(spark: SparkSession, folder: str) -> DataFrame:
    lake, _ = _combined(spark, folder)
    return build_gold_from_silver(spark, lake)


def run_refresh_lakehouse(spark: SparkSession, folder: str) -> DataFrame:
    return refresh(spark, _lake(spark), source_tables(tables.wine_sales(spark, folder)))


def run_show_layer_tables(spark: SparkSession, folder: str, layer: str = "gold") -> DataFrame:
    lake = _lake(spark)
    refresh(spark, lake, source_tables(tables.wine_sales(spark, folder)))
    return catalog.show_tables(spark, lake, layer)


def run_layer_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    lake, sales = _combined(spark, folder)
    return layer_count_reconciliation(spark, lake, sales)
