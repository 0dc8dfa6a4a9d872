"""Layer namespaces and table management on Spark's own catalog.

The lakehouse keeps four layers - landing, bronze, silver and gold - as
catalog namespaces whose managed tables live under one root folder, plus a
landing folder of raw files. Table formats without MERGE or atomic replace
are handled here: ``replace_table`` writes a staging table, drops the old one
and renames the staging table into place. That assumes a single writer per
table (one refresh at a time, see ``hold_lock``) and rewrites the whole
table. The old rows are only dropped after the new ones are fully written; if a
run stops between the drop and the rename, the next one finishes the rename.
"""

from __future__ import annotations

import contextlib
import dataclasses
import threading
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYER_COMMENTS = {
    "landing": "raw files as extracted from the source database",
    "bronze": "landed rows as text with load lineage",
    "silver": "bronze rows with normalized column names",
    "gold": "star schema and summaries for reporting",
}

TABLE_FORMAT = "parquet"
# Ids and names fill most of a sale row; this codec stores them in far less space than Spark's default.
COMPRESSION = {"compression": "zstd"}

# A table stored in parts (see ``sources.parts``) is a view over one whose name ends like this.
PARTS_SUFFIX = "__parts"
# The table that remembers the greatest key of a dimension (see ``sources.dimensions``).
MARK_SUFFIX = "__greatest_key"


@dataclasses.dataclass(frozen=True)
class Lakehouse:
    """Where a lakehouse lives: a root folder and the namespace of each layer."""

    root: str
    landing_path: str
    namespaces: dict[str, str]

    @classmethod
    def at(cls, root: str, prefix: str = "") -> Lakehouse:
        root = root.rstrip("/")
        return cls(root, f"{root}/landing", {layer: f"{prefix}{layer}" for layer in LAYER_COMMENTS})

    def table(self, layer: str, name: str) -> str:
        return f"{self.namespaces[layer]}.{name}"

    def location(self, layer: str) -> str:
        return f"{self.root}/{layer}"


def isolated_lakehouse(root: str) -> Lakehouse:
    """A lakehouse whose namespace names are unique to this run."""
    return Lakehouse.at(root, prefix=f"r{uuid.uuid4().hex[:10]}_")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (sorted)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))
    )


def acquire_lock(spark: SparkSession, path: str, stale_after_seconds: float | None = None) -> bool:
    """Take a lock file; False when another live run holds it.

    The file is created atomically and names the application holding it. A
    lock older than ``stale_after_seconds`` was left by a run that died
    without releasing it; it is taken over by rewriting it.
    """
    fs, hpath = _fs(spark, path)
    owner = spark.sparkContext.applicationId
    if fs.createNewFile(hpath):
        _write_owner(fs, hpath, owner)
        return True
    if stale_after_seconds is None:
        return False
    age_ms = spark.sparkContext._jvm.System.currentTimeMillis() - fs.getFileStatus(hpath).getModificationTime()
    if age_ms <= stale_after_seconds * 1000:
        return False
    _write_owner(fs, hpath, owner)
    return True


def _write_owner(fs, hpath, owner: str) -> None:
    out = fs.create(hpath, True)
    out.write(bytearray(owner.encode("utf-8")))
    out.close()


def release_lock(spark: SparkSession, path: str) -> None:
    """Delete a lock file this run created with ``acquire_lock``."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, False)


@contextlib.contextmanager
def hold_lock(spark: SparkSession, path: str, stale_after_seconds: float) -> Iterator[bool]:
    """Hold a lock file for as long as the block runs; yields False when another run holds it.

    A thread renews the file several times within ``stale_after_seconds``, so a
    live run keeps its lock however long it takes, and only a dead run's lock goes stale.
    """
    if not acquire_lock(spark, path, stale_after_seconds):
        yield False
        return
    done = threading.Event()

    def renew() -> None:
        while not done.wait(stale_after_seconds / 5):
            fs, hpath = _fs(spark, path)
            fs.setTimes(hpath, spark.sparkContext._jvm.System.currentTimeMillis(), -1)

    keeper = threading.Thread(target=renew, daemon=True)
    keeper.start()
    try:
        yield True
    finally:
        done.set()
        keeper.join()
        release_lock(spark, path)


def create_layers(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Create the landing folder and each layer namespace if missing.

    Existing namespaces and their tables are left untouched, so running it
    twice changes nothing. Returns one row per layer: ``layer``, ``exists``.
    """
    make_dirs(spark, lake.landing_path)
    rows = []
    for layer, comment in LAYER_COMMENTS.items():
        ns = lake.namespaces[layer]
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {ns} COMMENT '{comment}' LOCATION '{lake.location(layer)}'"
        )
        rows.append((layer, bool(spark.catalog.databaseExists(ns))))
    return spark.createDataFrame(rows, "layer string, exists boolean")


def table_exists(spark: SparkSession, name: str) -> bool:
    return bool(spark.catalog.tableExists(name))


def drop_table(spark: SparkSession, name: str) -> None:
    if table_exists(spark, name) and spark.catalog.getTable(name).tableType == "VIEW":
        spark.sql(f"DROP VIEW {name}")
        name += PARTS_SUFFIX
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def _staged(spark: SparkSession, name: str) -> list[str]:
    """Complete staging tables of ``name``; Spark lists a table only once its rows are written."""
    namespace, _, table = name.rpartition(".")
    listed = spark.sql(f"SHOW TABLES {f'IN {namespace} ' if namespace else ''}LIKE '{table}__staging_*'").collect()
    return [f"{namespace}.{r.tableName}" if namespace else r.tableName for r in listed if not r.isTemporary]


def recover_table(spark: SparkSession, name: str) -> None:
    """Finish a replacement of ``name`` that stopped after the old table was dropped."""
    if not table_exists(spark, name):
        for staging in _staged(spark, name)[:1]:
            spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")


def create_table(spark: SparkSession, name: str, schema: str) -> DataFrame:
    """Create an empty typed table if it does not exist."""
    recover_table(spark, name)
    if not table_exists(spark, name):
        spark.catalog.createTable(name, source=TABLE_FORMAT, schema=spark.createDataFrame([], schema).schema)
    return spark.table(name)


def replace_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] | None = None,
    bucket_by: Sequence[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Store ``df`` as table ``name``, which ``df`` itself may read.

    Writes a staging table first, then swaps it in by drop and rename. With
    ``bucket_by`` the table is hash-bucketed and sorted on those columns
    (``buckets`` defaults to the session's shuffle partitions), so later joins
    and merges on them do not shuffle this side.
    """
    spark = df.sparkSession
    recover_table(spark, name)
    for left_over in _staged(spark, name):
        drop_table(spark, left_over)
    # A name of its own, as a stopped run may have left files under an earlier one.
    staging = f"{name}__staging_{uuid.uuid4().hex[:12]}"
    writer = df.write.format(TABLE_FORMAT).options(**COMPRESSION).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        # One task per bucket, so each bucket is written as one file rather
        # than one file per (task, bucket) pair.
        writer = (
            df.repartition(n, *bucket_by).write.format(TABLE_FORMAT).options(**COMPRESSION).mode("overwrite")
            .bucketBy(n, *bucket_by).sortBy(*bucket_by)
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(staging)
    drop_table(spark, name)
    spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    return spark.table(name)


def show_tables(spark: SparkSession, lake: Lakehouse, layer: str) -> DataFrame:
    """Permanent tables of one layer (temporary views excluded)."""
    ns = lake.namespaces[layer]
    internal = F.col("tableName").rlike(f"({PARTS_SUFFIX}|{MARK_SUFFIX})$")
    listed = spark.sql(f"SHOW TABLES IN {ns}").where(~F.col("isTemporary") & ~internal)
    return listed.select(F.lit(layer).alias("layer"), F.col("tableName").alias("table_name"))


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """Columns of a table in declared order: position, name and SQL type."""
    fields = spark.table(name).schema.fields
    rows = [(i, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(fields, 1)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def table_format(spark: SparkSession, name: str) -> str:
    info = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Provider").collect()
    return info[0]["data_type"].lower() if info else TABLE_FORMAT


def table_profile(spark: SparkSession, name: str) -> DataFrame:
    """Format, data files holding rows, their bytes and the row count of a table.

    Files and sizes come from the scan's ``_metadata`` column, so the count is
    a distributed aggregation, not a driver-side listing.
    """
    per_file = (
        spark.table(name)
        .select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
        .groupBy("f")
        .agg(F.count(F.lit(1)).alias("n"), F.first("s").alias("s"))
    )
    return per_file.agg(
        F.count(F.lit(1)).alias("num_files"),
        F.sum("s").cast("bigint").alias("size_bytes"),
        F.sum("n").cast("bigint").alias("num_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        F.lit(table_format(spark, name)).alias("format"),
        "num_files",
        "size_bytes",
        "num_rows",
    )
