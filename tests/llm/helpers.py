"""Small tables of odd texts, made up for the tests."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, spans int"

ODD_TEXTS = [
    None, "", " ", "a", "\n\n", "Hello  world\n a\t\tb", "it's they're 's x", "12345 1.5", "été İstanbul ΣΑΣ ß",
    "日本語 テキスト 👍🏽👍", "!!<|endoftext|>?? a b<|end", "x" * 3000, "the quick brown fox " * 200,
    "the quick brown fox " * 200, "word\nNext. and   more \n b",
]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(count: int, seed: int = 5) -> list[str]:
    draw = random.Random(seed)
    parts = ["a", "The", "é", "\n", " ", " ", "\t", ".", "!!", "1", "'s", "́", "word", "ing", "@x.yz"]
    return ["".join(draw.choice(parts) for _ in range(30)) for _ in range(count)]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents with two more columns whose names the operators use themselves."""
    rows = [(i, t, "en", None if i % 7 == 0 else f"host{i % 3}", len(t or ""), "extra", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
