"""Change-aware upserts (type 1) as DataFrame operators.

``merge_upsert`` computes what ``MERGE INTO target USING source ON keys WHEN
MATCHED [AND changed] THEN UPDATE ... WHEN NOT MATCHED THEN INSERT ...`` leaves
in the target, for table formats without MERGE. Both sides get a presence flag
before a full outer join on the keys, because a NULL key does not mean a
missing row; "changed" is decided once per row and every updated column is
then taken from the same side. Target rows without a source row are kept,
nothing is deleted.

Keys are unique on both sides of a well-formed merge, so the join has no hot
key; a source key matching one target row several times is an error, as in
SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adega.functions.predicates import changed, keys_match

INSERTED, UPDATED, UNCHANGED, KEPT = "inserted", "updated", "unchanged", "kept"


class MergeConflictError(ValueError):
    """Several source rows match the same target row."""


def align_to(source: DataFrame, target: DataFrame) -> DataFrame:
    """Cast the source's columns to the types of same-named target columns."""
    types = {f.name: f.dataType for f in target.schema.fields}
    return source.select(
        *[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in source.columns]
    )


def check_single_match(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool) -> None:
    """Raise when a target row would be matched by more than one source row."""
    hits = source.alias("s").join(target.select(*keys).alias("t"), keys_match("t", "s", keys, null_safe), "left_semi")
    dup = hits.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise MergeConflictError(f"several source rows match one target row on {list(keys)}")


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str] | None = None,
    update_columns: Sequence[str] | None = None,
    when_matched: str = "changed",
    null_safe: bool = False,
    insert_defaults: Mapping[str, Column] | None = None,
    action_col: str | None = None,
    check_unique: bool = True,
) -> DataFrame:
    """Return the target as a MERGE would leave it.

    * ``tracked`` - columns compared to decide "changed" (default: the update
      columns).
    * ``update_columns`` - target columns overwritten from the source on update
      (default: every non-key column the source has).
    * ``when_matched`` - ``"changed"`` updates matched rows whose tracked
      columns differ, ``"always"`` updates every matched row, ``"never"``
      makes the merge insert-only.
    * ``null_safe`` - NULL keys match each other and NULL-to-value changes
      count as changes. The default is SQL semantics.
    * ``insert_defaults`` - values for target columns the source lacks.
    * ``action_col`` - name of an added column saying what happened to the row
      (inserted, updated, unchanged, kept).
    """
    keys = list(keys)
    src = align_to(source, target)
    source_cols = set(src.columns)
    if update_columns is None:
        update_columns = [c for c in target.columns if c in source_cols and c not in keys]
    tracked = list(tracked) if tracked is not None else list(update_columns)
    defaults = dict(insert_defaults or {})
    if check_unique:
        check_single_match(target, src, keys, null_safe)

    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = src.withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s, keys_match("t", "s", keys, null_safe), "full_outer")

    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    matched = in_t & in_s
    if when_matched == "always":
        update = matched
    elif when_matched == "changed":
        update = matched & changed("t", "s", tracked, null_safe)
    elif when_matched == "never":
        update = F.lit(False)
    else:
        raise ValueError(f"unknown when_matched {when_matched!r}")
    insert = ~in_t

    columns = []
    for c in target.columns:
        tc = F.col(f"t.{c}")
        if c in keys:
            value = F.when(in_t, tc).otherwise(F.col(f"s.{c}"))
        elif c in source_cols:
            take = (insert | update) if c in update_columns else insert
            value = F.when(take, F.col(f"s.{c}")).otherwise(tc)
        else:
            default = defaults.get(c, F.lit(None))
            value = F.when(insert, default.cast(target.schema[c].dataType)).otherwise(tc)
        columns.append(value.alias(c))
    if action_col:
        columns.append(
            F.when(insert, F.lit(INSERTED))
            .when(update, F.lit(UPDATED))
            .when(matched, F.lit(UNCHANGED))
            .otherwise(F.lit(KEPT))
            .alias(action_col)
        )
    return joined.select(*columns)
