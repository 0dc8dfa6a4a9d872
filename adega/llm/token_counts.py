"""Exact token count at every prefix of a text.

For each text the operator stores, per code point, how many tokens the text up
to and including it has. Questions about truncation ("how many tokens are in
the first 2,000 characters?") and budgets ("how much of this text fits 2,048
tokens?") are then lookups, with no further encoding.

Words are independent for the tokenizer, so the counts of a text are those of
its words, shifted by the words before. Within a word, dynamic programming over
its prefixes finds the last token of each (see ``merges``), and the count is one
more than that of the prefix before that token.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from adega.llm import tables
from adega.llm.merges import NEVER, Merges

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PART = re.compile(rf"[^{SPACE}]+[{SPACE}]?|[{SPACE}]")
_LETTERS = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_MARKS = r"!\"(),./:;?\-"
# A word of Latin letters, the punctuation after it, and a space.
_SIMPLE = re.compile(rf"([{_LETTERS}]+)([{_MARKS}]*)([{SPACE}]?)")
_WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")


# Entries of a vocabulary tree's node beside its children: the token that ends there, within a word or at its end.
INNER, FINAL = "inner", "final"


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    symbols = {b: chr(b) for b in shown}
    hidden = (b for b in range(256) if b not in symbols)
    symbols.update({b: chr(0x100 + i) for i, b in enumerate(hidden)})
    return [symbols[b] for b in range(256)]


class PrefixCounter:
    """Token counts of all prefixes for a lower-case vocabulary with word ends.

    ``path`` is a tokenizers JSON file with a BPE model whose words end in a
    suffix. Up to ``memory`` distinct words are remembered.
    """

    def __init__(self, path: str, memory: int = 600_000) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        end = model["end_of_word_suffix"]
        self._endings: dict = {}
        for token in model["vocab"]:
            node = self._endings
            for char in reversed(token.removesuffix(end)):
                node = node.setdefault(char, {})
            node[FINAL if token.endswith(end) else INNER] = token
        ranks = {tuple(pair): i for i, pair in enumerate(model["merges"])}
        self._merges = Merges(
            lambda a, b: ranks.get((a, b), NEVER),
            lambda t: [*t.removesuffix(end)[:-1], t.removesuffix(end)[-1] + end] if t.endswith(end) else list(t),
        )
        special = [t["content"] for t in spec["added_tokens"]]
        self._special = re.compile(f"({'|'.join(map(re.escape, special))})")
        # A special string of nothing but letters and plain punctuation could hide in a simple part.
        hidden = any(re.fullmatch(rf"[{_LETTERS}{_MARKS}{SPACE}]+", s) for s in special)
        self._simple = re.compile("(?!)") if hidden else _SIMPLE
        self._bytes = _byte_symbols()
        self._memory = memory
        self._forget()

    def _forget(self) -> None:
        self._words: dict[str, list[int]] = {}
        # Parts get the next number when first looked up. Their counts follow each other in the pool.
        self._parts: defaultdict[str, int] = defaultdict(count().__next__)
        self._borders = np.zeros(1, dtype=np.int64)
        self._pool = np.zeros(1 << 16, dtype=np.int32)

    def _learn_words(self, words: list[str]) -> None:
        """Counts of the prefixes of words in sorted order, which share the work on common beginnings.

        For each prefix: its last token when more letters follow, its token
        count then, and its token count as a word of its own.
        """
        border, borders, endings = self._merges.border, self._merges.borders, self._endings
        before = ""
        lasts, counts, ended = [""], [0], [0]
        for word in words:
            data = word.encode()
            text = "".join([self._bytes[b] for b in data])
            same = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                same += 1
            del lasts[same + 1 :], counts[same + 1 :], ended[same + 1 :]
            for end in range(same + 1, len(text) + 1):
                node, inner, final = endings, None, None
                for start in range(end - 1, -1, -1):
                    node = node.get(text[start])
                    if node is None:
                        break
                    last = lasts[start]
                    if inner is None and (token := node.get(INNER)):
                        stays = borders.get((last, token)) if start else True
                        if border(last, token) if stays is None else stays:
                            inner = token, counts[start] + 1
                    if final is None and (token := node.get(FINAL)):
                        stays = borders.get((last, token)) if start else True
                        if border(last, token) if stays is None else stays:
                            final = counts[start] + 1
                    if inner and final:
                        break
                lasts.append(inner[0])
                counts.append(inner[1])
                ended.append(final)
            before = text
            size = len(data)
            if size == len(word):
                self._words[word] = ended[1:]
            else:
                self._words[word] = [ended[i] for i in range(1, size + 1) if i == size or data[i] & 0xC0 != 0x80]

    def _word(self, word: str) -> list[int]:
        """Counts of the prefixes of one word of the tokenizer's split."""
        if word not in self._words:
            self._learn_words([word])
        counts = self._words[word]
        if word[0] == "'" and word[1:2].isalpha():
            # A cut inside a contraction leaves an apostrophe and letters: two words.
            return [1, *(1 + n for n in self._word(word[1:])[:-1]), counts[-1]]
        return counts

    def _plain(self, text: str) -> list[int]:
        """Counts of the prefixes of text without special strings."""
        lowered = text.lower() if text.isascii() else "".join(low := [c.lower() for c in text])
        counts: list[int] = []
        before = 0
        for m in _WORD.finditer(lowered):
            counts += [before] * (m.start() - len(counts))
            counts += [before + n for n in self._word(m[0])] if before else self._word(m[0])
            before = counts[-1]
        counts += [before] * (len(lowered) - len(counts))
        if len(lowered) == len(text):
            return counts
        return [counts[end - 1] for end in np.cumsum([len(c) for c in low])]

    def _part(self, part: str) -> list[int]:
        """Counts of the prefixes of a run of characters and the space after it."""
        counts: list[int] = []
        text, before = "", 0
        for i, piece in enumerate(self._special.split(part)):
            if i % 2:
                # Until a special string is complete, its characters are ordinary text.
                whole = self._plain(text + piece)[len(text) : -1]
                counts += [before + n for n in whole]
                before = (counts[-len(piece)] if text else before) + 1
                counts.append(before)
                text = ""
            elif piece:
                text = unicodedata.normalize("NFC", piece)
                counts += [before + n for n in self._plain(text)]
        return counts

    def _learn(self, parts: list[str]) -> None:
        """Add the counts of new parts to the pool, in order."""
        split = [m and m.groups() for m in map(self._simple.fullmatch, parts)]
        split = [s and (s[0].lower(), s[1], s[2]) for s in split]
        words = {s[0] for s in split if s} | {s[1] for s in split if s and s[1]}
        words.update(w for part, s in zip(parts, split, strict=True) if not s for w in _WORD.findall(part.lower()))
        known = self._words
        self._learn_words(sorted(w for w in words if w not in known))
        counts: list[int] = []
        ends = []
        for part, simple in zip(parts, split, strict=True):
            if simple:
                word, marks, space = simple
                counts += known[word]
                if marks:
                    before = counts[-1]
                    counts += [before + n for n in known[marks]]
                if space:
                    counts.append(counts[-1])
            else:
                counts += self._part(part)
            ends.append(len(counts))
        start = int(self._borders[-1])
        end = start + len(counts)
        if end > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros(max(end, len(self._pool)), dtype=np.int32)])
        self._pool[start:end] = counts
        self._borders = np.concatenate([self._borders, start + np.array(ends, dtype=np.int64)])

    def counts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token count after each code point (in composed form, NFC) of each text.

        All counts in one array, and where each text's counts begin (one more
        entry than texts).
        """
        if len(self._parts) > self._memory:
            self._forget()
        found = [_PART.findall(t) if t else [] for t in texts]
        parts = list(chain.from_iterable(found))
        if not parts:
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
        at = np.fromiter(map(self._parts.__getitem__, parts), dtype=np.int64, count=len(parts))
        if new := len(self._parts) + 1 - len(self._borders):
            self._learn(list(islice(reversed(self._parts), new))[::-1])
        begins, ends = self._borders[at], self._borders[at + 1]
        sizes = ends - begins
        reach = np.concatenate([[0], np.cumsum(sizes)])
        totals = np.concatenate([[0], np.cumsum(self._pool[ends - 1], dtype=np.int64)])
        texts_at = np.concatenate([[0], np.cumsum([len(f) for f in found])])
        before = totals[:-1] - np.repeat(totals[texts_at[:-1]], np.diff(texts_at))
        counts = self._pool[np.repeat(begins - reach[:-1], sizes) + np.arange(reach[-1])]
        return counts + np.repeat(before, sizes).astype(np.int32), reach[texts_at]


@functools.lru_cache(maxsize=1)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_counts(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token counts of every text and of each of its prefixes.

    ``tokenizer`` is the path of a tokenizers JSON file with a lower-case
    word-end BPE vocabulary. Result, one row per input row: the id,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``prefix_tokens``, an array whose k-th
    element is the exact token count of the first k code points.

    A null text counts as empty: no bytes, no tokens, an empty array. Repeated
    rows and null ids give one row each; other columns are ignored. Positions
    refer to the text in composed form (NFC), as the tokenizer reads it.
    """
    schema = docs.select(F.col(id_column)).schema
    schema = schema.add("n_bytes", "long").add("n_tokens", "long").add("prefix_tokens", ArrayType(IntegerType()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, sizes, texts = batch.slice(start, ROWS_AT_ONCE).columns
                counts, begins = counter.counts(texts.to_pylist())
                last = np.concatenate([[0], counts])[begins[1:]]
                totals = np.where(np.diff(begins) > 0, last, 0).astype(np.int64)
                prefixes = pa.ListArray.from_arrays(begins.astype(np.int32), counts)
                yield pa.RecordBatch.from_arrays(
                    [ids, sizes, pa.array(totals), prefixes], [id_column, "n_bytes", "n_tokens", "prefix_tokens"]
                )

    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    return docs.select(F.col(id_column), size, F.col(text_column)).mapInArrow(counted, schema)


ROWS_AT_ONCE = 256


def tokens_before(prefix_tokens: Column, characters: Column) -> Column:
    """Token count of the first ``characters`` code points, from stored prefix counts."""
    at = F.least(characters, F.size(prefix_tokens))
    return F.when(at > 0, F.element_at(prefix_tokens, at)).otherwise(0)


def longest_within(prefix_tokens: Column, budget: Column) -> Column:
    """Length of the longest prefix whose token count is at most ``budget``."""
    reach = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(reach), F.lit(0))


def run(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Size and token count of every document, and whether it exceeds ``limit`` tokens."""
    counts = prefix_counts(tables.documents(spark, folder), tables.tokenizer_file("word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
