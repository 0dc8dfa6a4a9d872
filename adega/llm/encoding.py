"""Token ids of whole texts through the tokenizers library, one word at a time.

Both kinds of vocabulary used here split a text before merging, and a single
space between two other characters always is such a split. Words repeat, so
each distinct word is encoded once per task and its ids are then looked up. Splitting,
finding the distinct words and putting ids together happen on whole Arrow columns.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_BREAK = re.compile(r" (?<=\S )(?=\S)")
# A word of Latin letters and the punctuation after it, which both vocabularies split from each other;
# then perhaps a line break and another such word.
_LETTERS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+"
_MARKS = r"[!-&(-/:-@\[-`{-~]*"
_LATIN_WORDS = f"^(?P<word>{_LETTERS})(?P<marks>{_MARKS})(?:(?P<more>\n{_LETTERS})(?P<more_marks>{_MARKS}))?\\z"
# New words are encoded so many at a time.
_AT_ONCE = 1000


class WordEncoder:
    """Encodes texts with the tokenizer in ``path``; keeps ids of up to ``memory`` words, twice."""

    def __init__(self, path: str, memory: int = 300_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._lower = self._encode("A") == self._encode("a")
        self._memory = memory
        # When the newer half is full it becomes the older one, from which words still in use come back.
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [self._encode(text) for text in texts]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words of letters, each after the same white space, many in one call."""
        encoded = []
        for first in range(0, len(words), _AT_ONCE):
            some = words[first : first + _AT_ONCE]
            found = self._tokenizer.encode("".join(some), add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4").tobytes()
            numbers = np.array(found.word_ids)
            # A line break before a word may be a word of its own.
            each = (int(numbers[-1]) + 1) // len(some)
            ends = (np.searchsorted(numbers, np.arange(1, len(some) + 1) * each) * 4).tolist()
            encoded += [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]
        return encoded

    def _look_up(self, texts: pa.Array, encode: Callable[[list[str]], list[bytes]]) -> pa.Array:
        """Ids of each text; ``encode`` gives those of the distinct ones not met before. Null and empty texts have none."""
        column = texts.dictionary_encode()
        distinct = column.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > self._memory:
            self._older, self._known = self._known, {}
        found = list(map(self._known.get, distinct))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for i in missing:
            found[i] = self._older.get(distinct[i]) if distinct[i] else b""
            if found[i] is None:
                new.append(i)
        for i, ids in zip(new, encode([distinct[i] for i in new]), strict=True):
            found[i] = ids
        self._known.update((distinct[i], found[i]) for i in missing)
        return pa.array(found, pa.large_binary()).take(column.indices).fill_null(b"")

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        """Ids of texts between single spaces, each with a space before it."""
        split = pc.extract_regex(parts, _LATIN_WORDS)
        word, marks, more, more_marks = split.flatten()
        if self._lower:
            word, more = pc.utf8_lower(word), pc.utf8_lower(more)
        other = pc.if_else(split.is_null(), parts, None)
        columns = [
            self._look_up(_after_space(word), self._encode_words), self._look_up(marks, self._encode_each),
            self._look_up(more, self._encode_words), self._look_up(more_marks, self._encode_each),
            self._look_up(_after_space(other), self._encode_each),
        ]
        return pc.binary_join_element_wise(*columns, pa.scalar(b"", pa.large_binary()))

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        if not len(texts):
            return []
        parts = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), " ")
        column = parts.flatten().dictionary_encode()
        starts = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        # A text has a word break at every space, unless a part is empty or starts with other white space.
        blank = pc.or_(pc.equal(column.dictionary, ""), pc.utf8_is_space(pc.utf8_slice_codeunits(column.dictionary, 0, 1)))
        loose = np.logical_or.reduceat(blank.to_numpy(zero_copy_only=False)[column.indices.to_numpy()], starts[:-1])
        found = self._encode_parts(column.dictionary).take(column.indices)
        _, ends, data = found.buffers()
        ends, data = np.frombuffer(ends, dtype=np.int64), memoryview(data or b"")
        firsts = column.dictionary.take(column.indices.take(pa.array(starts[:-1]))).to_pylist()
        encoded = []
        for i, first in enumerate(firsts):
            if loose[i]:
                encoded.append(self._encode_loose(texts[i].as_py()))
            else:
                encoded.append(self._encode(first) + data[ends[starts[i] + 1] : ends[starts[i + 1]]])
        return encoded

    def _encode_loose(self, text: str | None) -> bytes:
        """Ids of a text in which some spaces are no word breaks."""
        if not text:
            return b""
        first, *rest = _WORD_BREAK.split(text)
        return self._encode(first) + b"".join(self._encode_parts(pa.array(rest, pa.large_string())).to_pylist())

    def encode(self, text: str | None) -> bytes:
        """``encode_all`` for one text."""
        return self.encode_all(pa.array([text], pa.large_string()))[0]


def _after_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The task's encoder for a tokenizer file; a worker process keeps it from task to task."""
    return WordEncoder(path)
