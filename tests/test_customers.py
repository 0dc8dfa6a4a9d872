"""Customer jobs against SQL, brute-force versions and hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adega.operators.ordering import global_rank


def test_global_rank_equals_row_number(spark):
    rows = [(i % 7, f"k{i:04d}", float(i % 13)) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, k string, v double")
    for parts in (1, 3, 11):
        out = global_rank(df, [F.col("v").desc(), F.col("k").asc()], running={"cum": ("sum", "v")}, partitions=parts)
        got = sorted((r.rank, r.k, r.cum) for r in out.collect())
        ordered = sorted(rows, key=lambda r: (-r[2], r[1]))
        cum = 0.0
        expected = []
        for i, r in enumerate(ordered, 1):
            cum += r[2]
            expected.append((i, r[1], cum))
        assert got == expected


def _brute_clusters(pairs, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for cid, email in pairs:
        by_email.setdefault(email, []).append(cid)
    for members in by_email.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    out = []
    for members in groups.values():
        root = min(members)
        out += [(m, root, len(members)) for m in members]
    return out


def test_sizing_conf_scales_with_input():
    from adega.session import sizing_conf

    assert sizing_conf(10 << 20)["spark.sql.shuffle.partitions"] == "200"
    assert int(sizing_conf(100 << 40)["spark.sql.shuffle.partitions"]) == 409_600
