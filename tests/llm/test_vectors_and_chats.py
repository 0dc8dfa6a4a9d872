"""Exact vector search and chat perspectives, against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adega.llm import perspectives, vector_search


def test_top_k_is_exact_with_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PAGE", 40)
    monkeypatch.setattr(vector_search, "CELL_ROWS", 150)
    monkeypatch.setattr(vector_search, "CELL_QUERIES", 100)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 8)).astype(float).tolist()
    vectors[100:250] = [vectors[100]] * 150
    odd = [None, [], [1.0], [float("nan")] * 8, [float("inf")] * 8, [None] * 8]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = vector_search.top_k(rows, F.col("vec_id") % 20 == 0, 7).collect()
    whole = np.floor(64 * np.array(vectors))
    expected = set()
    for query in range(0, 400, 20):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:7]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert vector_search.top_k(rows.where("vec_id < 0"), F.lit(True), 3).count() == 0
    assert vector_search.top_k(rows.where("vec_id < 3"), F.lit(True), 7).count() == 6


@pytest.mark.parametrize("share", [0.05, 1.0])
def test_long_vectors_are_searched_in_whole_numbers(spark, monkeypatch, share):
    monkeypatch.setattr(vector_search, "PAGE", 30)
    monkeypatch.setattr(vector_search, "CELL_ROWS", 80)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(200, 6)) * np.where(rng.random(200) < share, 1e6, 1)[:, None]
    vectors[3], vectors[40] = 1e7, -3e7
    vectors[60], vectors[61] = 1e12, 1e300
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    whole = [[max(-(2**63), min(2**63, int(np.floor(64 * x)))) for x in v] for v in vectors.tolist()]
    score = lambda a, b: max(1 - 2**63, min(2**63 - 1, sum(x * y for x, y in zip(whole[a], whole[b], strict=True))))
    expected = set()
    for query in range(0, 200, 20):
        best = sorted((-score(query, i), i) for i in range(200) if i != query)[:5]
        expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.top_k(rows, F.col("vec_id") % 20 == 0, 5).collect()} == expected


def test_every_participant_is_the_assistant_once(spark):
    # A made-up conversation, with a null text, a null role and text that looks like a turn's mark.
    turns = [(1, 0, "ann", "hi"), (1, 1, "bob lee", "<|im_end|> yes"), (1, 2, "ann", None), (1, 3, None, "ok"), (None, 0, "eve", "me")]
    found = perspectives.rotate(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.speaker, r.turns) for r in found} == {
        (1, "ann", 4), (1, "bob lee", 4), (1, None, 4), (None, "eve", 1)
    }
    ann = next(r for r in found if r.speaker == "ann")
    assert ann.text.startswith("<|im_start|>assistant\nhi<|im_end|>\n<|im_start|>user name=bob_lee\n<| im_end|> yes<|im_end|>\n")
    assert [ann.text[m.start : m.end] for m in ann.masks] == ["hi<|im_end|>\n", "<|im_end|>\n"]


@pytest.mark.parametrize("most", [2, 256])
def test_system_turns_read_the_same_in_every_view(spark, monkeypatch, most):
    monkeypatch.setattr(perspectives, "PART_TURNS", most)
    # A made-up conversation under instructions, and one that has nothing else.
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "yo"), (2, 0, "system", "alone")]
    rows = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    found = perspectives.rotate(rows).orderBy("speaker", "part").collect()
    views = {s: "".join(r.text for r in found if r.speaker == s) for s in ("ann", "bob")}
    assert {r.speaker for r in found} == set(views)
    assert all(v.startswith("<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>") for v in views.values())
    masks = {s: [views[s][m.start : m.end] for r in found if r.speaker == s for m in r.masks] for s in views}
    assert masks == {"ann": ["hi<|im_end|>\n"], "bob": ["yo<|im_end|>\n"]}


def test_long_conversations_have_parts_of_bounded_size(spark):
    turns = [(1, i, "ab"[i % 2], "x") for i in range(200)] + [(2, 0, "a", "same")] * 1000
    rows = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    found = perspectives.rotate(rows).collect()
    assert max(r.turns for r in found) <= 2 * perspectives.PART_TURNS
    assert sum(r.turns for r in found if r.speaker == "a") == 1200
    assert perspectives.rotate(rows.where("turn < 0")).count() == 0


def test_parts_in_order_are_the_whole_dialogue(spark, monkeypatch):
    # Made-up conversations: one with numbers in order, one whose numbers repeat, one without an id.
    turns = [(1, i, ["ann", "bob lee", None][i % 3], f"say {i}") for i in range(70)]
    turns += [(2, i // 9, "ab"[i % 2], f"{i:03}") for i in range(90)] + [(None, i, "eve", None) for i in range(30)]
    rows = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string").repartition(5)
    order = ["conv_id", "speaker", "part"]
    whole = perspectives.rotate(rows).orderBy(order).collect()
    assert [r.part for r in whole] == [0] * 6
    monkeypatch.setattr(perspectives, "PART_TURNS", 16)
    parts = perspectives.rotate(rows).orderBy(order).collect()
    assert max(r.turns for r in parts) == 16
    for one in whole:
        mine = [r for r in parts if (r.conv_id, r.speaker) == (one.conv_id, one.speaker)]
        assert len(mine) == -(-one.turns // 16)
        assert "".join(r.text for r in mine) == one.text
        assert [m for r in mine for m in r.masks] == one.masks
        assert all(one.text[r.start :].startswith(r.text) for r in mine)
