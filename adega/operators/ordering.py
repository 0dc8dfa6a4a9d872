"""Global ranks and running aggregates without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition runs in one task, so it
does not scale. Here the rows are range-partitioned on the ordering, sorted
within each partition and pinned with a reliable checkpoint (range bounds are
sampled, so recomputation could move rows between partitions). The position
inside a partition comes from ``monotonically_increasing_id`` taken on the
sorted rows; per-partition summaries (one row per partition, a table bounded
by the partition count) give each partition's offset. The result equals a
global ``row_number`` / running aggregate over a total order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adega.session import pin

_PART = "_rank_part"
_POS = "_rank_pos"


def _sort_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


UNKNOWN_SIZE = 1 << 62
_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40, "p": 1 << 50}


def _bytes(text: str) -> int:
    """A Spark byte-size setting ("134217728b", "128m", "1g") in bytes."""
    t = str(text).strip().lower().removesuffix("b")
    unit = t[-1] if t and t[-1] in _UNITS else ""
    number = t[: len(t) - len(unit)] if unit else t
    return int(float(number) * _UNITS[unit])


def range_count(df: DataFrame) -> int:
    """Number of ranges for ``df``: the shuffle-partition setting, or more when
    the files it reads hold more than one scan split per range.

    Only the sizes of the file scans under the plan are used (estimates above
    joins are unreliable), so no job runs to get them.
    """
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    split = max(_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes", str(128 << 20))), 1)
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total = 0
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation":
            size = int(str(leaf.stats().sizeInBytes()))
            # Spark gives the largest long for a partitioned table whose size it doesn't know.
            total += size if size < UNKNOWN_SIZE else 0
    return max(configured, -(-total // split))


def global_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    rank_col: str = "rank",
    running: Mapping[str, tuple[str, str]] | None = None,
    partitions: int | None = None,
    ranged: bool = False,
) -> DataFrame:
    """Add a 1-based ``rank_col`` following ``order`` (should be a total order).

    String names sort ascending with NULLs first. ``running`` maps an output
    column to ``("sum" | "max", input column)``: the aggregate over all rows up
    to and including this one in the order; or to ``("last_rank_where", flag
    column)``: the rank of the latest row so far whose flag is true. Without an ``order`` rows are
    numbered where they are, in any order. ``ranged`` tells that ``df`` is already range-partitioned on
    ``order``, so its rows stay where they are.
    """
    spark = df.sparkSession
    cols = _sort_columns(order)
    running = dict(running or {})
    placed = df if ranged or not cols else df.repartitionByRange(max(partitions or range_count(df), 1), *cols)
    if cols:
        placed = placed.sortWithinPartitions(*cols)
    ordered = (
        placed.withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33) + 1)
    )
    pinned = pin(ordered)

    summary = [F.count(F.lit(1)).alias("_n")]
    for out, (fn, col) in running.items():
        if fn == "sum":
            summary.append(F.sum(col).alias(f"_p_{out}"))
        elif fn == "max":
            summary.append(F.max(col).alias(f"_p_{out}"))
        else:
            summary.append(F.max(F.when(F.col(col), F.col(_POS))).alias(f"_p_{out}"))
    sizes = pinned.groupBy(_PART).agg(*summary)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_n_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    prefix = [_PART, "_n_before"]
    for out, (fn, _) in running.items():
        if fn == "sum":
            prefix.append(F.sum(f"_p_{out}").over(before).alias(f"_b_{out}"))
        elif fn == "max":
            prefix.append(F.max(f"_p_{out}").over(before).alias(f"_b_{out}"))
        else:
            prefix.append(F.max(F.col("_n_before") + F.col(f"_p_{out}")).over(before).alias(f"_b_{out}"))
    # One row per partition: the broadcast is bounded by the partition count.
    offsets = F.broadcast(sizes.select(*prefix))
    out_df = pinned.join(offsets, _PART).withColumn(rank_col, (F.col("_n_before") + F.col(_POS)).cast("long"))
    if running:
        local = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
        for out, (fn, col) in running.items():
            prior = F.col(f"_b_{out}")
            if fn == "sum":
                here = F.sum(col).over(local)
                value = F.when(prior.isNull(), here).otherwise(prior + F.coalesce(here, F.lit(0)))
            elif fn == "max":
                value = F.greatest(prior, F.max(col).over(local))
            else:
                value = F.greatest(prior, F.max(F.when(F.col(col), F.col(rank_col))).over(local))
            out_df = out_df.withColumn(out, value)
    drop = [_PART, _POS, "_n_before"] + [f"_b_{o}" for o in running] + [f"_p_{o}" for o in running]
    return out_df.drop(*[c for c in drop if c in out_df.columns])
