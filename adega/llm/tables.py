"""Stored tables of the corpus, and scratch tables that cut lineage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adega.session import pin, work_path
from adega.sources.tables import read_table

__all__ = ["conversations", "documents", "embeddings", "pin", "stored", "tokenizer_file"]

DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"
CONVERSATIONS = "conversations"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return read_table(spark, folder, DOCUMENTS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder in the shared work area and read it back.

    The rows survive the loss of executors and are computed once, however often
    they are read. Compressed columns take less disk than a checkpoint would,
    which matters for tables that carry texts or token ids.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors: ``vec_id``, ``embedding``, ``label``."""
    return read_table(spark, folder, EMBEDDINGS)


def conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Turns of conversations: ``conv_id``, ``turn``, ``role``, ``text``."""
    return read_table(spark, folder, CONVERSATIONS)
