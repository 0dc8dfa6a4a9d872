"""SentencePiece ids of texts of any length, and the texts of ids.

A byte-pair segmentation is a path: each token must stay apart from the one
before it (see ``merges``). Give such a step the score 0 and every other step
minus infinity. Then the segmentation is the one path of highest score, and
scores of paths combine by maximum and sum.

That makes giant texts parallel. A text is cut into chunks at any characters.
For each chunk alone, a scan from left to right finds which states at its start lead to which
states at its end, a state being the last token that ends at or before the
border. These transfer matrices are sparse and combine associatively. Neighbouring ones are combined
in groups, and the results again, until one is left for the text. Then the true states at the borders are
handed down the same levels, and each chunk finds its tokens alone. No task holds
all matrices of a text.

A word is never merged with the word before. So within a chunk only the two
words at its borders need the scan of all states; other words are looked up.
Texts that fit into one chunk are encoded by the sentencepiece library itself.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.llm import tables
from adega.llm.merges import NEVER, Merges

SPACE = "▁"
CHUNK = 1 << 16
# No piece of a model may have more characters than this.
LONGEST_PIECE = 64
# Matrices that are combined in one step.
GROUP = 64

_WORD = re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+$")

# A state: the end of a token, counted back from the border, and the token. The text's start has no token.
State = tuple[int, str]
START: State = (0, "")


class Pieces:
    """The pieces of a SentencePiece BPE model with byte fallback, read from ``path``."""

    def __init__(self, path: str, memory: int = 250_000) -> None:
        import sentencepiece

        model = self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        kept = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in kept}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        scores = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self._merges = Merges(lambda a, b: scores.get(a + b, NEVER))
        self.longest = max(map(len, self.ids))
        if self.longest > LONGEST_PIECE:
            raise ValueError(f"{path} has a piece of {self.longest} characters; {LONGEST_PIECE} are allowed")
        self._texts = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self._texts.update({i: bytes([b]) for b, i in enumerate(self.bytes)})
        self._memory = memory
        self._known: dict[str, tuple[bytes, str]] = {}

    def _tokens_ending(self, text: str, at: int) -> Iterator[str]:
        yield text[at - 1]
        for start in range(at - 2, max(-1, at - self.longest - 1), -1):
            if (token := text[start:at]) in self.ids:
                yield token

    def states(self, text: str, border: int) -> list[State]:
        """All states that the text allows at a border: any token ending there or shortly before."""
        if border == 0:
            return [START]
        back = range(min(self.longest, border))
        return [(b, token) for b in back for token in self._tokens_ending(text, border - b)]

    def scan(self, text: str, border: int, sources: list[State], end: int) -> dict[int, dict[str, tuple[int, int, str]]]:
        """Tokens that end after ``border`` and the sources that lead to them.

        Per end position and token: a bit set of sources, and the token before (its end and text) on the path.
        """
        border_kept = self._merges.border
        before: dict[int, dict[str, tuple[int, int, str]]] = {}
        for bit, (back, token) in enumerate(sources):
            before.setdefault(border - back, {})[token] = (1 << bit, -1, "")
        found: dict[int, dict[str, tuple[int, int, str]]] = {}
        for at in range(border + 1, end + 1):
            for token in self._tokens_ending(text, at):
                start = at - len(token)
                mask, previous = 0, ""
                for last, (reach, _, _) in (found if start > border else before).get(start, {}).items():
                    if not last or border_kept(last, token):
                        mask |= reach
                        previous = last
                if mask:
                    found.setdefault(at, {})[token] = (mask, start, previous)
        return found

    def _to_bytes(self, tokens: list[str]) -> bytes:
        ids: list[int] = []
        for token in tokens:
            known = self.ids.get(token)
            ids.extend([known] if known is not None else [self.bytes[b] for b in token.encode("utf-8", "replace")])
        return np.array(ids, dtype="<u4").tobytes()

    def path(self, text: str, border: int, source: State, end: int, token: str) -> list[str]:
        """Tokens from ``source`` to the state where ``token`` ends at ``end``."""
        found = self.scan(text, border, [source], end)
        tokens = []
        while end > border:
            tokens.append(token)
            _, end, token = found[end][token]
        return tokens[::-1]

    def _segment(self, word: str) -> list[str]:
        """Tokens of a word on its own: the last token of every prefix, then the chain back from the end."""
        ids, border, borders = self.ids, self._merges.border, self._merges.borders
        lasts = [""]
        for at in range(1, len(word) + 1):
            for start in range(at - 1, max(-1, at - self.longest - 1), -1):
                token = word[start:at]
                if token in ids or start == at - 1:
                    stays = borders.get((lasts[start], token)) if start else True
                    if border(lasts[start], token) if stays is None else stays:
                        lasts.append(token)
                        break
        tokens, at = [], len(word)
        while at:
            tokens.append(lasts[at])
            at -= len(lasts[at])
        return tokens[::-1]

    def word(self, word: str) -> tuple[bytes, str]:
        """Ids of a word on its own, and its last token."""
        known = self._known.get(word)
        if known is None:
            tokens = self._segment(word)
            if len(self._known) >= self._memory:
                self._known.clear()
            known = self._known[word] = self._to_bytes(tokens), tokens[-1]
        return known

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers; null counts as empty."""
        found = self._model.encode([text or "" for text in texts], num_threads=1)
        return [np.array(ids, dtype="<u4").tobytes() for ids in found]

    def breaks(self, text: str, border: int) -> tuple[int, int]:
        """First and last word start after ``border``; both the text's length if there is none."""
        first = re.compile(rf"(?<=[^{SPACE}]){SPACE}").search(text, border + 1)
        if not first:
            return len(text), len(text)
        last = text.rfind(SPACE)
        while text[last - 1] == SPACE:
            last -= 1
        return first.start(), last

    def transfer(self, text: str, border: int) -> list[tuple[State, State]]:
        """Pairs of states: one at ``border`` and one at the text's end that it leads to."""
        sources = self.states(text, border)
        first, last = self.breaks(text, border)
        found = self.scan(text, border, sources, first)
        if first < len(text):
            mask = 0
            for reach, _, _ in found.get(first, {}).values():
                mask |= reach
            token = self.word(_WORD.findall(text[first:last])[-1])[1] if last > first else next(iter(found[first]))
            found = {last: {token: (mask, -1, "")}} if last > first else {first: found[first]}
            tail = self.scan(text, last, [(0, t) for t in found[last]], len(text))
            masks = [m for m, _, _ in found[last].values()]
            for at, ends in tail.items():
                found[at] = {t: (functools.reduce(int.__or__, [m for i, m in enumerate(masks) if reach >> i & 1]), 0, "") for t, (reach, _, _) in ends.items()}
        return [
            (source, (len(text) - at, token))
            for at, ends in found.items() if len(text) - at < self.longest
            for token, (mask, _, _) in ends.items()
            for bit, source in enumerate(sources) if mask >> bit & 1
        ]

    def chunk(self, text: str, border: int, source: State, target: State) -> bytes:
        """Ids of the tokens between two known states."""
        end = len(text) - target[0]
        first, last = self.breaks(text[:end], border)
        if first >= end:
            return self._to_bytes(self.path(text, border, source, end, target[1]))
        found = self.scan(text, border, [source], first)[first]
        head = self.path(text, border, source, first, next(iter(found)))
        words = _WORD.findall(text[first:end])
        return self._to_bytes(head) + b"".join([self.word(w)[0] for w in words])

    def decode(self, ids: bytes) -> str:
        """The text of ids, with the space that stands before a text's first word."""
        data = b"".join([self._texts[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])
        return data.decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


_LINK = "source_back long, source string, target_back long, target string"
_LINKS = f"row long, chunk long, links array<struct<{_LINK.replace(' long', ':long').replace(' string', ':string')}>>"
_ENDS = ["source_back", "source", "target_back", "target"]


def _matrices(chunks: pd.DataFrame) -> list[list[tuple[State, State]]]:
    """The transfer matrices of neighbouring chunks in order, as pairs of states."""
    links = chunks.sort_values("chunk")["links"]
    return [[((x["source_back"], x["source"]), (x["target_back"], x["target"])) for x in matrix] for matrix in links]


def _combine(key: tuple, chunks: pd.DataFrame) -> pd.DataFrame:
    """One transfer matrix for neighbouring chunks: which state at their start leads to which at their end."""
    first, *others = _matrices(chunks)
    reach: dict[State, set[State]] = {}
    for source, target in first:
        reach.setdefault(source, set()).add(target)
    for matrix in others:
        onward: dict[State, set[State]] = {}
        for source, target in matrix:
            onward.setdefault(source, set()).add(target)
        reach = {source: set().union(*[onward.get(t, ()) for t in ends]) for source, ends in reach.items()}
    links = [dict(zip(_ENDS, (*source, *target), strict=True)) for source, ends in reach.items() for target in ends]
    return pd.DataFrame({"row": [key[0]], "chunk": [key[1]], "links": [links]})


def _resolve(key: tuple, chunks: pd.DataFrame) -> pd.DataFrame:
    """The states at the borders between neighbouring chunks, whose first and last state are known.

    From the start the reachable states are carried over the chunks; from the
    end the one path is followed back.
    """
    chunks = chunks.sort_values("chunk")
    matrices = _matrices(chunks)
    known = chunks.iloc[0]
    reachable = [{(known["source_back"], known["source"])}]
    for matrix in matrices:
        reachable.append({target for source, target in matrix if source in reachable[-1]})
    states = [(known["target_back"], known["target"])]
    for matrix, allowed in zip(reversed(matrices), reversed(reachable[:-1]), strict=True):
        states.append(next(source for source, target in matrix if target == states[-1] and source in allowed))
    states.reverse()
    rows = [(key[0], chunk, *a, *b) for chunk, a, b in zip(chunks["chunk"], states, states[1:], strict=False)]
    return pd.DataFrame(rows, columns=["row", "chunk", *_ENDS])


def border_states(matrices: DataFrame, last: int) -> DataFrame:
    """The states at both ends of every chunk, from the transfer matrices of texts with chunks up to number ``last``."""
    group = F.floor(F.col("chunk") / GROUP)
    levels = [tables.stored(matrices, "transfers")]
    while last:
        last //= GROUP
        combined = levels[-1].groupBy("row", group.alias("group")).applyInPandas(_combine, _LINKS)
        levels.append(tables.stored(combined, "transfers"))
    # A text begins without a token before it, and a token ends where it does.
    whole = F.filter("links", lambda x: (x["source_back"] == 0) & (x["source"] == "") & (x["target_back"] == 0))[0]
    states = levels.pop().select("row", "chunk", whole.alias("ends")).select("row", "chunk", "ends.*")
    for level in reversed(levels):
        members = level.withColumn("group", group).join(states.withColumnRenamed("chunk", "group"), ["row", "group"])
        states = members.groupBy("row", "group").applyInPandas(_resolve, f"row long, chunk long, {_LINK}")
    return states


def encode_texts(
    docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text", chunk: int = CHUNK
) -> DataFrame:
    """SentencePiece ids of every text: the id, ``chunk`` and ``tokens``.

    ``model`` is the path of a BPE model with byte fallback. Texts of up to ``chunk`` characters
    have one row, with chunk 0. Longer ones have a row for each chunk; the tokens in order of chunks are those of
    the whole text. ``tokens`` holds little-endian unsigned 32-bit integers. A null text is empty and has
    no tokens. Repeated rows and ids give rows of their own; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                ids, texts = batch.slice(start, 512).columns
                tokens = pa.array(pieces.encode(texts.to_pylist()), pa.binary())
                chunks = pa.array(np.zeros(len(tokens), dtype=np.int64))
                yield pa.RecordBatch.from_arrays([ids, chunks, tokens], ["id", "chunk", "tokens"])

    result = rows.select("id").schema.add("chunk", "long").add("tokens", "binary")
    short = rows.where(~is_long).mapInArrow(whole, result)

    # Chunks carry enough of the text before them to hold the tokens that end shortly before the border.
    context = 2 * LONGEST_PIECE
    marked = F.concat(F.lit(SPACE), F.translate("text", " ", SPACE))
    border = lambda k: F.least(k * chunk, F.lit(context))
    cuts = F.transform(
        F.sequence(F.lit(0).cast("long"), F.floor(F.length("marked") / chunk) - 1),
        lambda k: F.struct(
            k.alias("chunk"), border(k).alias("border"),
            # The last chunk also takes what is left after it.
            F.substring(
                "marked", (k * chunk - border(k) + 1).cast("int"),
                (border(k) + F.when((k + 2) * chunk > F.length("marked"), 2 * chunk).otherwise(chunk)).cast("int"),
            ).alias("text"),
        ),
    )
    long = rows.where(is_long).withColumn("marked", marked).withColumn("row", F.monotonically_increasing_id())
    slices = tables.stored(long.select("id", "row", F.explode(cuts).alias("cut")).select("id", "row", "cut.*"), "text_chunks")

    def transferred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for row, number, at, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                links = [dict(zip(_ENDS, (*a, *b), strict=True)) for a, b in pieces.transfer(text, at)]
                yield pa.RecordBatch.from_pylist([{"row": row, "chunk": number, "links": links}], links_type)

    one = pa.struct([("source_back", pa.int64()), ("source", pa.string()), ("target_back", pa.int64()), ("target", pa.string())])
    links_type = pa.schema([("row", pa.int64()), ("chunk", pa.int64()), ("links", pa.list_(one))])
    last = slices.agg(F.max("chunk")).first()[0]
    if last is None:
        return short.withColumnRenamed("id", id_column)
    states = border_states(slices.select("row", "chunk", "border", "text").mapInArrow(transferred, _LINKS), last)

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            ids, numbers, *rest = batch.columns
            tokens = [
                pieces.chunk(text, at, (a_back, a), (b_back, b))
                for at, text, a_back, a, b_back, b in zip(*[c.to_pylist() for c in rest], strict=True)
            ]
            yield pa.RecordBatch.from_arrays([ids, numbers, pa.array(tokens, pa.binary())], ["id", "chunk", "tokens"])

    known = slices.join(states, ["row", "chunk"]).select(
        "id", "chunk", "border", "text", "source_back", "source", "target_back", "target"
    )
    return short.unionByName(known.mapInArrow(between, result)).withColumnRenamed("id", id_column)


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """Replace ``tokens`` by the ``text`` they stand for, chunk by chunk.

    Texts come back exactly, except that the model's own mark for spaces becomes a space.
    """
    kept = [c for c in encoded.columns if c != "tokens"]
    first = kept.index("chunk")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            chunks, tokens = batch.column(first).to_pylist(), batch.column(len(kept)).to_pylist()
            texts = [pieces.decode(t)[0 if c else 1 :] for c, t in zip(chunks, tokens, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*kept, "text"])

    return encoded.select(*kept, "tokens").mapInArrow(decoded, encoded.select(*kept).schema.add("text", "string"))


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents and decode them again: tokens with their checksum, and the restored text's size."""
    model = tables.tokenizer_file("piece_bpe_32k.model")
    encoded = encode_texts(tables.documents(spark, folder), model)
    counted = encoded.withColumns(
        {"n_tokens": (F.octet_length("tokens") / 4).cast("long"), "ids_crc32": F.crc32("tokens")}
    )
    return decode_texts(counted, model).select(
        "doc_id", "chunk", "n_tokens", "ids_crc32", F.octet_length("text").cast("long").alias("n_bytes")
    )
