"""The corpus pipeline on the small documents and on the odd ones."""

from __future__ import annotations

import pytest

import corpus_pipeline
from adega.llm import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_clean_documents(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs = tables.documents(spark, path)
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, path), name.replace(" ", "_"))
        assert docs.columns == columns
        assert 0.7 * count <= docs.count() <= count
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
