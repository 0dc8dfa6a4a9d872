"""Mixing sources to target weights, against shares worked out in Python."""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.sql import functions as F

from adega.llm import mixing
from tests.llm.helpers import ODD_TEXTS, random_texts

DOCS = "doc_id long, text string, lang string, source string, turn int, size string"


def expected_targets(sizes: dict) -> dict:
    """Targets by sharing the excess again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = dict(zip(names, itertools.cycle([3, 1, 2])))
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2.0 * sizes[s] if full else weights[s] * level
        if not full:
            break
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_sources_reach_their_targets(spark, scratch):
    texts = ODD_TEXTS + random_texts(300)
    sources = ["b", "a", None, "é", "hot", "hot", "hot", "", "Z"]
    rows = [(i, t, "en", sources[i % 9] if i < 200 else "hot", 1, "x") for i, t in enumerate(texts)]
    rows += [(900, None, "en", "silent", 1, "x"), (901, " ", None, "silent", 1, "x")]
    folder = f"{scratch}/mixing"
    spark.createDataFrame(rows, DOCS).repartition(7).write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in mixing.run(spark, folder).collect()}
    sizes = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    per_source = {}
    for r in rows:
        per_source[r[3]] = per_source.get(r[3], 0) + sizes[r[0]]
    target = expected_targets(per_source)
    assert {k: r["size"] for k, r in found.items()} == sizes
    taken = dict.fromkeys(per_source, 0)
    for r in rows:
        row = found[r[0]]
        assert row.source_size == per_source[r[3]] and row.target == pytest.approx(target[r[3]])
        assert 0 <= row.taken <= 2 * row["size"] and (row.first_turn is None) == (row.taken == 0)
        taken[r[3]] += row.taken
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    again = spark.createDataFrame(rows, DOCS).repartition(3)
    again.write.parquet(f"{folder}_again/documents.parquet")
    assert {r.doc_id: r for r in mixing.run(spark, f"{folder}_again").collect()} == found


def test_order_of_training_follows_the_schedules(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc"), F.when(F.col("id") % 2 == 0, "early").otherwise("late").alias("from"), F.lit(10).alias("n")
    )
    plan = spark.createDataFrame([("early", [2.0, 0.0, 0.0]), ("late", [0.0, 0.0, 2.0])], "from string, schedule array<double>")
    mixed = mixing.mix(docs, "doc", "from", "n", plan, share=1.0, repeats=1).orderBy("turn").collect()
    assert [r.turn for r in mixed] == list(range(1, 4001)) and sum(r.taken for r in mixed) == 40_000
    assert {r["from"] for r in mixed[:2000]} == {"early"}
    # The weight falls from 2 to 0 over the first half, so a quarter of that time holds 7/16 of the words.
    assert sum(r.position < 0.125 for r in mixed) / 2000 == pytest.approx(7 / 16, abs=0.01)
    assert sum(r.position > 0.875 for r in mixed) / 2000 == pytest.approx(7 / 16, abs=0.01)


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (None, "a", 0)], "doc long, source string, n int")
    mixed = mixing.mix(docs, "doc", "source", "n", mixing.dealt_schedules(docs, "source")).collect()
    assert sorted((r.document, r.repeat, r.taken) for r in mixed if r.taken) == [(2, 0, 5), (2, 1, 5), (3, 0, 5)]
    assert len(mixed) == 4
    none = docs.where("n > 9")
    assert mixing.mix(none, "doc", "source", "n", mixing.dealt_schedules(none, "source")).count() == 0
