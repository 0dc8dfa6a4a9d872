"""Lineage stamps added as a table moves from one layer to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def load_time(run_time: dt.datetime | None = None) -> Column:
    """One processing time for a whole run: a supplied instant, else query time."""
    if run_time is None:
        return F.current_timestamp()
    return F.lit(run_time).cast("timestamp")


def stamp(df: DataFrame, time_column: str, label_column: str, label: str | Column | None,
          run_time: dt.datetime | None = None) -> DataFrame:
    """Append a load-time column and a label column.

    With no label, the label is the name of the file each row was read from
    (``_metadata.file_name``), which only file-based sources provide.
    """
    if label is None:
        label_col = F.col("_metadata.file_name")
    elif isinstance(label, str):
        label_col = F.lit(label)
    else:
        label_col = label
    return df.withColumns({time_column: load_time(run_time), label_column: label_col})


def stamp_bronze(df: DataFrame, label: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Append ``bronze_loaded_at`` and ``file_name`` (the file read, unless a label is given)."""
    return stamp(df, "bronze_loaded_at", "file_name", label, run_time)


def stamp_silver(df: DataFrame, bronze_table: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Append the source bronze table name and one silver load time per run."""
    return df.withColumns({"BRONZE_TABLE": F.lit(bronze_table), "SILVER_LOADED_AT": load_time(run_time)})
