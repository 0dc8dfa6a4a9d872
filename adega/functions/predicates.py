"""Predicates used by merges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def changed(target: str, source: str, columns: Sequence[str], null_safe: bool = False) -> Column:
    """True when any tracked column differs between a target and a source row.

    With ``null_safe=False`` this is SQL's ``t.a <> s.a OR ...``: a change to or
    from NULL is missed unless another column also changed. With
    ``null_safe=True`` NULL equals NULL and differs from every value.
    """
    if not columns:
        return F.lit(False)
    tests = []
    for c in columns:
        t, s = F.col(f"{target}.{c}"), F.col(f"{source}.{c}")
        tests.append(~t.eqNullSafe(s) if null_safe else F.coalesce(t != s, F.lit(False)))
    return reduce(lambda a, b: a | b, tests)


def keys_match(target: str, source: str, keys: Sequence[str], null_safe: bool = False) -> Column:
    """Join condition on key equality; SQL ``=`` never matches NULL keys."""
    tests = []
    for k in keys:
        t, s = F.col(f"{target}.{k}"), F.col(f"{source}.{k}")
        tests.append(t.eqNullSafe(s) if null_safe else t == s)
    return reduce(lambda a, b: a & b, tests)
