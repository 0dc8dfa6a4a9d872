"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adega.operators.sketches import frequent_values

# Lookups below this many rows are shipped to every task instead of shuffled.
LOOKUP_ROW_LIMIT = 100_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """Mark a lookup table for broadcast only after checking its size.

    Counts the lookup (one small job) and returns it with a broadcast hint when
    it has at most ``max_rows`` rows; otherwise returns it unchanged so the
    planner picks a shuffle join.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def skew_split_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    hot_share: float = 0.001,
    sketch_size: int = 2000,
) -> DataFrame:
    """Join ``left`` to ``right`` on ``key`` without sending a hot key to one task.

    ``right`` holds at most one row per key (a dimension or register). Keys
    carrying more than ``hot_share`` of ``left``'s rows are found with a
    one-pass sketch (at most ``sketch_size`` of them); their
    ``right`` rows - no more than the hot keys - are broadcast, so hot rows
    join where they are. All other rows take an ordinary shuffle join.
    ``how`` is ``"inner"`` or ``"left"``.
    """
    total = left.count()
    if total == 0:
        return left.join(right, key, how)
    hot = [value for value, rows in frequent_values(left, key, sketch_size).items() if rows >= hot_share * total]
    if not hot:
        return left.join(right, key, how)
    is_hot = F.col(key).isin(hot)
    hot_right = bounded_broadcast(right.where(is_hot), max(len(hot), 1))
    hot_part = left.where(is_hot).join(hot_right, key, how)
    cold_part = left.where(~is_hot | F.col(key).isNull()).join(right.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
