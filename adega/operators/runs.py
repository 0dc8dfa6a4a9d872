"""Versions of an entity: runs of consecutive equal attribute values.

Rows of one entity, in time order, are cut into versions wherever the tracked
values change (even back to earlier values). A window partitioned by entity
would put a hot entity's rows in one task, so the cut is computed over a global
sequence instead: rows get a global sequence number ordered by (entity, time)
(see ``global_rank``), each row meets its predecessor through an equi-join on
``seq - 1`` (a unique key, so no skew), version starts get their own sequence
with a running "rank of the last entity start" that numbers versions within
their entity, and the end of a version is the start of the next one through
another unique-key join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adega.operators.ordering import global_rank
from adega.session import pin


def version_runs(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    start_col: str = "valid_from",
    end_col: str = "valid_to",
    first_version: DataFrame | None = None,
) -> DataFrame:
    """One row per version: key, version, values, start, end and is_current.

    ``order`` is the time order within an entity; its first column gives a
    version's start. The end of a version is the start of the next one (NULL
    for the last, which is current). With ``first_version`` (columns key and
    ``_base``) version numbers of an entity start after that base; that join
    meets one base row per entity, and adaptive execution splits a hot
    entity's side if it is skewed.
    """
    order = list(order)
    values = list(values)
    # Exact copies never start a version; collapsing them first (combined
    # map-side) also keeps a large group of copies from sharing one range
    # partition, since identical sort keys cannot be split.
    distinct = rows.select(key, *order, *values).dropDuplicates([key, *order, *values])
    seq = global_rank(distinct, [key, *order], rank_col="_seq")
    prev = seq.select(
        (F.col("_seq") + 1).alias("_seq"),
        F.col(key).alias("_prev_key"),
        *[F.col(v).alias(f"_prev_{v}") for v in values],
    )
    joined = seq.join(prev, "_seq", "left")
    new_key = F.col("_prev_key").isNull() | (F.col("_prev_key") != F.col(key))
    differs = reduce(lambda a, b: a | b, [~F.col(v).eqNullSafe(F.col(f"_prev_{v}")) for v in values])
    starts = joined.where(new_key | differs).select(
        key, *values, F.col(order[0]).alias(start_col), new_key.alias("_key_start"), "_seq"
    )
    # Read twice below (the next-version lookup and the join), so pinned once.
    numbered = pin(
        global_rank(
            starts,
            ["_seq"],
            rank_col="_g",
            running={"_first_g": ("last_rank_where", "_key_start")},
        ).withColumn("version", (F.col("_g") - F.col("_first_g") + 1).cast("int"))
    )
    nxt = numbered.select(
        (F.col("_g") - 1).alias("_g"), F.col(key).alias("_next_key"), F.col(start_col).alias("_next_start")
    )
    out = numbered.join(nxt, "_g", "left").withColumn(
        end_col, F.when(F.col("_next_key") == F.col(key), F.col("_next_start"))
    )
    if first_version is not None:
        out = out.join(first_version, key, "left").withColumn(
            "version", (F.col("version") + F.coalesce(F.col("_base"), F.lit(0))).cast("int")
        )
    return out.select(
        key, "version", *values, start_col, end_col, F.col(end_col).isNull().alias("is_current")
    )
