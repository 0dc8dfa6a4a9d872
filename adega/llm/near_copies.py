"""Near copies of documents by SimHash fingerprints.

A text's fingerprint has 64 bits. Each bit is the majority over the hashes of
the text's word shingles, so texts that share most shingles differ in few bits.
Texts whose fingerprints differ in at most ``max_bits`` bits are linked, and
linked texts form groups.

Finding the links: two fingerprints that differ in d bits agree in at least
8 - d of their 8 bytes. An inverted index lists the distinct fingerprints under
the bytes at certain positions. It is keyed by pairs of byte ranges, so that
lists stay short however many documents there are. Pairs from one list are
tallied: those that agree in enough positions are compared bit by bit.

Large groups of near copies make long lists. There, comparing all pairs would
cost the square of the list's length. Instead each fingerprint of a long list is
entered under every fingerprint one bit away; two that differ in two bits meet
at the one between them. That finds the same groups, in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.llm import tables
from adega.operators.components import link_components

SHINGLE = 3
MAX_BITS = 2
SEED = 42
LONG_LIST = 64

_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of one text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    count = max(1, len(words) - shingle + 1)
    hashes = map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, runs))
    hashes = np.fromiter(hashes, dtype=">u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, _CHUNK):
        part = hashes[start : start + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(docs: DataFrame, text_column: str, shingle: int = SHINGLE) -> DataFrame:
    """Add ``fingerprint`` to ``docs``, in place of the text column."""
    kept = [c for c in docs.columns if c != text_column]
    schema = docs.select(*kept).schema.add("fingerprint", "long")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept))
            found = pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*kept, "fingerprint"])

    return docs.select(*kept, text_column).mapInArrow(hashed, schema)


def _bytes_agreeing(a: Column, b: Column) -> Column:
    """At how many of the 8 byte positions two fingerprints agree."""
    differ = a.bitwiseXOR(b)
    same = [F.when(F.shiftrightunsigned(differ, 8 * i).bitwiseAND(F.lit(255)) == 0, 1).otherwise(0) for i in range(8)]
    return sum(same[1:], same[0])


def _index_keys(value: Column, max_bits: int) -> Column:
    """One key per pair of byte ranges, of which two always agree within ``max_bits``."""
    ranges = np.array_split(np.arange(8), max_bits + 2)
    keys = []
    for number, (a, b) in enumerate(combinations(ranges, 2)):
        mask = sum(0xFF << (8 * int(i)) for i in (*a, *b))
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.struct(F.lit(number).alias("ranges"), value.bitwiseAND(F.lit(signed)).alias("bytes")))
    return F.array(*keys)


def _links_in_short_lists(lists: DataFrame, max_bits: int) -> DataFrame:
    near = lambda a, b: (_bytes_agreeing(a, b) >= 8 - max_bits) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)
    pairs = F.transform(
        "prints",
        lambda a, i: F.transform(
            F.filter(F.slice("prints", i + 2, F.size("prints")), lambda b: near(a, b)),
            lambda b: F.struct(a.alias("a"), b.alias("b")),
        ),
    )
    return lists.select(F.explode(F.flatten(pairs)).alias("link")).select("link.*")


def _links_through_variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that give the same groups as all pairs within ``max_bits`` (1 or 2) bits.

    All fingerprints at most one bit from a common variant are at most two bits
    apart, and at most 65 exist, so each variant's group is small.
    """
    flips = [1 << i for i in range(63)] + [-(1 << 63)]
    variant = F.explode(F.array(F.lit(0).cast("long"), *[F.lit(f).cast("long") for f in flips])).alias("flip")
    spread = prints.select("fingerprint", variant)
    met = spread.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant")).agg(
        F.collect_set("fingerprint").alias("prints"), F.min(F.when(F.col("flip") == 0, F.col("fingerprint"))).alias("own")
    )
    hub = F.col("own") if max_bits == 1 else F.array_min("prints")
    return met.where((F.size("prints") > 1) & hub.isNotNull()).select(hub.alias("a"), F.explode("prints").alias("b"))


def near_groups(prints: DataFrame, id_column: str, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id``: the smallest id that a row reaches over links of near fingerprints.

    ``prints`` has an id and ``fingerprint`` and is read several times, so
    store it first. ``max_bits`` is 1 or 2. Rows with equal fingerprints are always in one group.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    distinct = tables.pin(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")))
    entries = distinct.select("fingerprint", F.explode(_index_keys(F.col("fingerprint"), max_bits)).alias("key"))
    sizes = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    listed = tables.pin(entries.join(sizes, "key"))
    short = listed.where(F.col("n") <= LONG_LIST).groupBy("key").agg(F.collect_list("fingerprint").alias("prints"))
    crowded = listed.where(F.col("n") > LONG_LIST).select("fingerprint").distinct()
    links = _links_in_short_lists(short, max_bits).unionByName(_links_through_variants(crowded, max_bits))

    found = link_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(first, "component").select("fingerprint", "component_id"), "fingerprint")


def without_near_copies(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """One row of each group of near copies, with its columns as they were.

    Rows without words form one group, as their fingerprints are equal.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    numbered = packed.withColumn("number", F.monotonically_increasing_id())
    rows = tables.stored(fingerprints(numbered, "text"), "near_copies")
    groups = near_groups(rows.select("number", "fingerprint"), "number")
    first = groups.where(F.col("number") == F.col("component_id")).select("number")
    return rows.join(first, "number", "left_semi").select("row.*")


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id of its group of near copies."""
    docs = tables.documents(spark, folder).select("doc_id", "text")
    groups = near_groups(tables.pin(fingerprints(docs, "text")), "doc_id")
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
