"""Token files: Huffman-coded ids in blocks that are read independently.

Frequent tokens get short codes. Their lengths come from the counts over all documents, are
limited to a few bits more than the vocabulary needs, and alone define the
(canonical) codes, so a file set only carries one length per token.

A file set is a folder with two Parquet tables. ``code`` has the length of each
id's code. ``blocks`` has one row per block of documents in ascending order: their
ids and sizes, the coded bits, and the bit offset of every ``STEP``-th token.
From these checkpoints a block's stretches are decoded side by side, each token
by one look into a table of all bit patterns.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adega.llm import tables
from adega.llm.token_tables import token_table
from adega.session import work_path

STEP = 128
BLOCK_TOKENS = 1 << 18
SPARE_BITS = 2


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Lengths of the best prefix code with at most ``limit`` bits, by package-merge.

    ``counts`` are positive. On each level the cheapest packages pair up and
    join the single symbols; how many symbols each level takes gives their lengths.
    """
    size = len(counts)
    if size <= 1:
        return np.ones(size, dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    single = counts[order].astype(np.float64)
    merged, levels = single, [np.ones(size, dtype=bool)]
    for _ in range(limit - 1):
        even = len(merged) // 2 * 2
        pool = np.concatenate([single, merged[:even:2] + merged[1:even:2]])
        ranks = np.argsort(pool, kind="stable")
        merged = pool[ranks]
        levels.append(ranks < size)
    lengths = np.zeros(size, dtype=np.int64)
    taken = 2 * size - 2
    for is_single in reversed(levels):
        singles = int(is_single[:taken].sum())
        lengths[order[:singles]] += 1
        taken = 2 * (taken - singles)
    return lengths


@dataclass
class Code:
    """Canonical prefix code: ``symbols`` and the ``lengths`` of their codes."""

    symbols: np.ndarray
    lengths: np.ndarray

    def __post_init__(self) -> None:
        order = np.lexsort((self.symbols, self.lengths))
        self.symbols, self.lengths = self.symbols[order], self.lengths[order]
        self.bits = int(self.lengths[-1]) if len(order) else 1
        # Codes in order of length and symbol follow each other as numbers of ``bits`` bits.
        room = np.int64(1) << (self.bits - self.lengths)
        self._first = np.cumsum(room) - room
        self._room = room

    @functools.cached_property
    def _place(self) -> np.ndarray:
        """Place of every symbol in the order of codes."""
        lookup = np.zeros(int(self.symbols.max()) + 1, dtype=np.int64)
        lookup[self.symbols] = np.arange(len(self.symbols))
        return lookup

    @functools.cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and code length for each value of the next ``bits`` bits."""
        missing = (1 << self.bits) - int(self._room.sum())
        symbol_at = np.repeat(self.symbols, self._room).astype(np.uint32)
        length_at = np.repeat(self.lengths, self._room)
        return np.pad(symbol_at, (0, missing)), np.pad(length_at, (0, missing), constant_values=1)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coded bits as big-endian 32-bit words, and the bit offset of every STEP-th id."""
        at = self._place[ids]
        sizes = self.lengths[at]
        codes = self._first[at] >> (self.bits - sizes)
        ends = np.cumsum(sizes)
        begins = ends - sizes
        # Each code lies in one word or two; different codes share no bit, so words are sums.
        shifted = codes << (64 - (begins & 31) - sizes)
        word = begins >> 5
        count = int(ends[-1] >> 5) + 3
        high = np.bincount(word, weights=(shifted >> 32) & 0xFFFFFFFF, minlength=count)
        low = np.bincount(word + 1, weights=shifted & 0xFFFFFFFF, minlength=count)
        return (high + low).astype(">u4"), begins[::STEP]

    def decode(self, words: np.ndarray, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` ids of a block, all stretches between checkpoints in step."""
        symbol_at, length_at = self._table
        words = words.astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at = checkpoints.astype(np.int64)
        found = np.zeros((STEP, len(at)), dtype=np.uint32)
        last = 32 * (len(pairs) - 1)
        for step in range(STEP):
            seen = pairs[at >> 5] >> (64 - self.bits - (at & 31)).astype(np.uint64)
            seen = (seen & np.uint64((1 << self.bits) - 1)).astype(np.int64)
            found[step] = symbol_at[seen]
            at = np.minimum(at + length_at[seen], last)
        return found.T.reshape(-1)[:count]


def _count_tokens(tokens: DataFrame, id_type: str) -> DataFrame:
    """``(symbol, n)``: how often each id occurs; each task sums its own part first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=id_type))
            small, large = sorted((total, found), key=len)
            total = large.astype(np.int64)
            total[: len(small)] += small
        symbols = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(symbols), pa.array(total[symbols])], ["symbol", "n"])

    return tokens.select("tokens").mapInArrow(counted, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n"))


def write_token_files(tokens: DataFrame, path: str, id_type: str = "<u4") -> None:
    """Write a token table (``id``, ``part``, ``row``, ``tokens`` of ``id_type``) as a file set in a new folder.

    Documents are in ascending order of id over all blocks and parts; equal ids
    keep the order of the table. An empty table gives an empty file set.
    """
    spark = tokens.sparkSession
    counts = np.array(_count_tokens(tokens, id_type).collect(), dtype=np.int64).reshape(-1, 2)
    limit = max(1, int(np.ceil(np.log2(max(2, len(counts)))))) + SPARE_BITS
    code, width = Code(counts[:, 0], code_lengths(counts[:, 1], limit)), np.dtype(id_type).itemsize
    stored = pa.table({"symbol": code.symbols, "length": code.lengths}).to_pandas()
    spark.createDataFrame(stored, "symbol long, length long").coalesce(1).write.parquet(f"{path}/code")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, first = TaskContext.get().partitionId(), 0, 0
        ids, waiting, size = [], [], 0

        def block() -> pa.RecordBatch:
            words, checkpoints = code.encode(np.frombuffer(b"".join(waiting), dtype=id_type))
            values = [part, number, first, ids, [len(w) // width for w in waiting], words.tobytes(), checkpoints.tobytes()]
            return pa.RecordBatch.from_pylist([dict(zip(BLOCK_TYPES.names, values, strict=True))], BLOCK_TYPES)

        for batch in batches:
            for doc_id, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(doc_id)
                waiting.append(tokens)
                size += len(tokens) // width
                if size >= BLOCK_TOKENS:
                    yield block()
                    number, first = number + 1, first + size
                    ids, waiting, size = [], [], 0
        if waiting:
            yield block()

    ordered = tokens.repartitionByRange("id", "part", "row").sortWithinPartitions("id", "part", "row")
    ordered.select("id", "tokens").mapInArrow(coded, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


BLOCKS = (
    "part long, number long, first long, ids array<long>, sizes array<long>, words binary, checkpoints binary"
)
BLOCK_TYPES = pa.schema(
    [("part", pa.int64()), ("number", pa.int64()), ("first", pa.int64()), ("ids", pa.list_(pa.int64())),
     ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("checkpoints", pa.binary())]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: ``id``, ``start`` (tokens of all documents before) and ``tokens``."""
    code_rows = np.array(spark.read.parquet(f"{path}/code").collect(), dtype=np.int64).reshape(-1, 2)
    code = Code(code_rows[:, 0], code_rows[:, 1])
    blocks = spark.read.parquet(f"{path}/blocks")
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.select("part", size.alias("size")).groupBy("part").agg(F.sum("size").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("_start"))
    # One row per part, so that the blocks stay where they are.
    placed = blocks.join(F.broadcast(starts), "part").withColumn("first", F.col("first") + F.col("_start"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                sizes = np.array(block["sizes"])
                ends = np.cumsum(sizes)
                words = np.frombuffer(block["words"], dtype=">u4")
                ids = code.decode(words, np.frombuffer(block["checkpoints"], dtype="<i8"), int(ends[-1]))
                data = ids.astype("<u4").tobytes()
                tokens = [data[4 * (end - size) : 4 * end] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["ids"], pa.int64()), pa.array(block["first"] + ends - sizes), pa.array(tokens, pa.binary())],
                    ["id", "start", "tokens"],
                )

    return placed.select("first", "ids", "sizes", "words", "checkpoints").mapInArrow(
        decoded, "id long, start long, tokens binary"
    )


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back each document's place, size and checksum."""
    docs = tables.documents(spark, folder)
    # Ids of this vocabulary fit into two bytes.
    tokens = token_table(docs, tables.tokenizer_file("byte_bpe_50k.json"), 2, "doc_id", "text", "<u2")
    path = work_path(spark, "token_files")
    write_token_files(tokens, path, "<u2")
    size = (F.octet_length("tokens") / 4).cast("long")
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", size.alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )
