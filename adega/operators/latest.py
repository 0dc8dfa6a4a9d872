"""Latest row per key.

A source table is extracted repeatedly, so one sale appears with several
``extracted_at`` values; the latest extraction is the sale's current state.
The latest row is found with a hash aggregate over ``max(struct(order, rest))``:
partial aggregation combines rows map-side, so a hot key never gathers its raw
rows in one task, and the struct ordering makes ties deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adega.functions.sales import is_completed
from adega.session import pin

# So many digests of keys fit in the memory of every task's process.
DIGESTS_IN_MEMORY = 4_000_000


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    count_distinct: str | None = None,
) -> DataFrame:
    """One row per key: the row greatest in ``order`` (then in the other columns).

    ``columns`` are the columns carried from the winning row (default: all).
    With ``count_distinct`` set, also return ``versions``: the number of
    distinct values of that column within the key.
    """
    keys = list(keys)
    carried = [c for c in (columns or df.columns) if c not in keys]
    packed = list(order) + [c for c in carried if c not in order]
    aggs = [F.max(F.struct(*packed)).alias("_latest")]
    if count_distinct:
        # The size of a set (a few versions per key) rather than COUNT(DISTINCT),
        # which would add a second shuffle on (key, value).
        aggs.append(F.size(F.collect_set(count_distinct)).cast("bigint").alias("versions"))
    out = df.groupBy(*keys).agg(*aggs)
    select = [*keys, *[F.col(f"_latest.{c}").alias(c) for c in carried]]
    if count_distinct:
        select.append("versions")
    result = out.select(*select)
    wanted = [c for c in (columns or df.columns) if c in result.columns or c in keys]
    extra = ["versions"] if count_distinct else []
    return result.select(*wanted, *extra)


def repeated_keys(df: DataFrame, *keys: str) -> DataFrame | None:
    """Digests (``_digest``) of the keys that have several rows; None if they are too many to be sent to every task.

    Only the digests move. A key that shares its digest with another one counts as repeated.
    """
    rows = df.groupBy(F.xxhash64(*keys).alias("_digest")).agg(F.count(F.lit(1)).alias("_rows"))
    return sendable(pin(rows.where("_rows > 1").select("_digest")))


def sendable(digests: DataFrame) -> DataFrame | None:
    """Stored digests for ``match_digests``, or None if they are too many."""
    return F.broadcast(digests) if digests.count() <= DIGESTS_IN_MEMORY else None


def digests_of(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Digests of the keys for ``match_digests``, or None if they are too many."""
    return sendable(pin(df.select(F.xxhash64(*keys).alias("_digest")).distinct()))


def match_digests(df: DataFrame, keys: Sequence[str], digests: DataFrame, how: str = "left_semi") -> DataFrame:
    """Join rows with the digests of their keys. No row moves."""
    return df.join(digests, F.xxhash64(*keys) == F.col("_digest"), how)


def current_sales(sales: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current state of each sale: the row with the latest ``extracted_at``.

    Rows equal in ``sale_id`` and ``extracted_at`` are copies, so any of them
    may stand for the sale.
    """
    return latest_rows(sales, ["sale_id"], ["extracted_at"], columns)


def current_completed_sales(sales: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current sales whose current status is exactly the completed status."""
    cols = list(columns) if columns else None
    if cols is not None and "status" not in cols:
        cols = cols + ["status"]
    current = current_sales(sales, cols)
    out = current.where(is_completed("status"))
    if columns is not None and "status" not in columns:
        out = out.drop("status")
    return out
