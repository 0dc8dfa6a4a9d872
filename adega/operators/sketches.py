"""Frequent values of a column from Spark's own one-pass sketch."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items a sketch tracks per wanted value; counts are off by at most about 3.5 rows in so many.
TRACKED = 10_000


def frequent_values(df: DataFrame, column: str, k: int, tracked: int = TRACKED) -> dict[Any, int]:
    """Estimated number of rows of up to ``k`` of the most frequent non-null values, largest first.

    Values that stand out from the sketch's error are always found; with many equally
    frequent values there may be fewer than ``k``. Partial sketches are merged, so no
    raw value is shuffled, and at most ``k`` values reach the driver.
    """
    top = F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(max(tracked, k)))
    found = df.where(F.col(column).isNotNull()).agg(top.alias("top")).first()["top"]
    return {item["item"]: item["count"] for item in found or []}
