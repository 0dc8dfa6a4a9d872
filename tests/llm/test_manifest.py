"""Merkle manifests, against trees built level by level in Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from adega.llm import manifest
from tests.llm.helpers import ODD_TEXTS

DOCS = "doc_id long, text string, lang string, source string, n_chars long, path string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, int]]]]:
    """Root, and per leaf its runs: every node of a run with the leaf's own position in it."""
    ways = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for way, k in zip(ways, at):
            way.append((runs[k // 2], k % 2))
        at = [k // 2 for k in at]
        nodes = [sha(*run) for run in runs]
    return nodes[0], ways


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def expected(rows: list[tuple]) -> set[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        groups[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[lang] = tree([leaf(r) for r in groups[lang]])
    root, tops = tree([trees[lang][0] for lang in langs])
    out = set()
    for lang, top in zip(langs, tops):
        for row, way in zip(groups[lang], trees[lang][1]):
            doc_id, n_chars = row[0], row[4]
            hit = doc_id is not None and n_chars is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0
            node = leaf((*row[:4], n_chars + 1)) if hit else leaf(row)
            proof = []
            for run, k in way + top:
                proof += run[:k] + run[k + 1 :]
                node = sha(*run[:k], node, *run[k + 1 :])
            out.add((doc_id, leaf(row), trees[lang][0], root, sha(*proof), node, node == root))
    return out


@pytest.mark.parametrize("height", [2, manifest.HEIGHT])
def test_manifest_equals_trees_built_level_by_level(spark, scratch, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    languages = ["en"] * 37 + ["de"] * 16 + [None] * 5 + ["fr", "", "é", "z"] + ["es"] * 9
    rows = [
        (i * 3 - 5, ODD_TEXTS[i % len(ODD_TEXTS)], lang, None if i % 5 == 0 else f"host{i % 3}", None if i % 6 == 0 else i, "x")
        for i, lang in enumerate(languages)
    ]
    rows += [rows[3], rows[3], (None, None, None, None, None, None)]
    folder = f"{scratch}/manifest{height}"
    spark.createDataFrame(rows, DOCS).repartition(5).write.parquet(f"{folder}/documents.parquet")
    found = manifest.run(spark, folder).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected(rows)
    assert any(not r.verified for r in found)


def test_few_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1, "x")], DOCS).withColumn("leaf", F.sha2("text", 256))
    assert manifest.witnessed(docs.where("doc_id < 0"), "lang", "doc_id", "leaf").count() == 0
    only = manifest.witnessed(docs, "lang", "doc_id", "leaf").first()
    assert only.leaf == only.subroot == only.root == sha("a") and only.path == []


def test_a_tree_closes_at_every_size():
    for size in range(1, 40):
        digests = [sha(str(i)) for i in range(size)]
        grown = manifest.OpenTree()
        for digest in digests:
            grown.append(digest)
        assert grown.close() == tree(digests)[0]
