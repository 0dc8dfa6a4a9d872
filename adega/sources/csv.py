"""Lossless CSV landing.

Spark's CSV defaults trim blanks on write, turn empty text into NULL and split
rows at embedded line breaks. The options here keep every string exactly:
blanks are not trimmed, NULL is written as a marker distinct from empty text,
quotes are escaped by doubling and files are read back in multi-line mode.
Timestamps keep their microseconds and offset. Text that looks like the NULL
marker is written with one more backslash, which reading takes off again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def _on_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    texts = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    quoted = {n: F.col(f"`{n.replace('`', '``')}`") for n in df.columns}
    return df.select(*[change(c).alias(n) if n in texts else c for n, c in quoted.items()])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write headered CSV, replacing the folder by default."""
    marked = _on_text(df, lambda c: F.regexp_replace(c, r"^(\\+N)$", r"\\$1"))
    writer = marked.write.mode(mode).options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: str | None = None) -> DataFrame:
    """Read headered CSV with every column as text (or a given schema)."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema:
        reader = reader.schema(schema)
    return _on_text(reader.csv(path), lambda c: F.regexp_replace(c, r"^\\(\\+N)$", "$1"))
