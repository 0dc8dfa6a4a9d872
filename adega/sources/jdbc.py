"""Reading source tables over JDBC.

Credentials are supplied by the caller in ``properties`` and are passed
straight to Spark's reader; nothing here logs or stores them. A table name may
need quoting (``"Vendas Canal 07"``); ``quote_identifier`` does it. With a
numeric or date partition column and bounds, Spark issues ``num_partitions``
range queries in parallel instead of one full scan; the bounds only split the
work, so every row is read once whatever they are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def quote_identifier(name: str, quote: str = '"') -> str:
    """Quote a table name unless it already is; doubled quotes escape inner ones."""
    if name.startswith(quote) and name.endswith(quote) and len(name) > 1:
        return name
    return quote + name.replace(quote, quote * 2) + quote


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole database table, optionally as parallel range reads."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", quote_identifier(table))
    reader = reader.option("fetchsize", str(fetch_size))
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def jdbc_sources(
    spark: SparkSession,
    url: str,
    table_names: Sequence[str],
    properties: Mapping[str, str],
    **partitioning,
) -> dict[str, DataFrame]:
    """One lazy JDBC DataFrame per source table, for ``land_tables``."""
    return {name: jdbc_scan(spark, url, name, properties, **partitioning) for name in table_names}
