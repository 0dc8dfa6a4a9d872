"""Packing documents into training sequences of fixed length.

Whole sequences are cut from long documents; what remains of each document is
shorter than a sequence. Which remainders share a sequence is a cutting-stock
problem. Its size depends only on the histogram of lengths, not on the
number of documents: a pattern says how many pieces of each length class fill one
sequence, and a linear program says how often to use each pattern.

The program is solved by column generation. Prices of the length classes come
from the patterns found so far, a knapsack dynamic program finds the patterns
worth most at these prices, and they join until none is worth more than a
sequence. Counts are then rounded to whole sequences.

Documents are ranked within their length. Ranks are dealt to patterns in
ranges, so every document finds its sequence by a lookup in a small table.
Documents that no full pattern takes are laid end to end and cut at the sequence length,
which leaves at most one sequence of all partly empty.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adega.llm import tables
from adega.llm.token_tables import ID_BYTES, token_table

LENGTH = 2048
# A pattern may leave this share of its sequence empty.
SLACK = 0.008
# Worth of a piece as long as a sequence above that of its length in small pieces, when leftovers are packed.
LARGE_FIRST = 0.002


def length_classes(length: int) -> np.ndarray:
    """Upper lengths of the classes: exact at first, then about 64 for each doubling."""
    tops, top, step = [], 0, 1
    while top < length - 1:
        if top >= 128 * step:
            step *= 2
        top = min(top + step, length - 1)
        tops.append(top)
    return np.array(tops)


def _best_patterns(prices: np.ndarray, sizes: np.ndarray, length: int, most: int = 24) -> np.ndarray:
    """Patterns of highest total price that fit the length, each with another first piece."""
    # Best total price for every room: each size in turn joins any number of times.
    value = np.zeros(length + 1)
    for size, price in zip(sizes.tolist(), prices.tolist(), strict=True):
        if price > 0:
            rows = -(-(length + 1) // size)
            table = np.concatenate([value, np.full(rows * size - length - 1, -np.inf)]).reshape(rows, size)
            spent = price * np.arange(rows)[:, None]
            value = (np.maximum.accumulate(table - spent, axis=0) + spent).ravel()[: length + 1]
    first = np.argsort(-(prices + value[length - sizes]))[:most]
    patterns = np.zeros((len(first), len(sizes)))
    for pattern, piece in zip(patterns, first, strict=True):
        room = length
        while True:
            pattern[piece] += 1
            room -= sizes[piece]
            fitting = np.searchsorted(sizes, room, "right")
            if value[room] <= 1e-12 or not fitting:
                break
            piece = int((prices[:fitting] + value[room - sizes[:fitting]]).argmax())
    return patterns


def solve_patterns(sizes: np.ndarray, wanted: np.ndarray, length: int, gap: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one row each) and how often to use each, for the fewest sequences.

    Revised simplex method over the patterns generated so far, until the number of
    sequences is within ``gap`` of a lower bound: the total length, or the value
    that the best prices so far prove. New patterns are sought at prices between
    these and the current ones, which keeps the prices from swinging.
    """
    count = len(sizes)
    basis = np.diag(length // sizes).astype(float)
    costs = np.ones(count)
    inverse = np.diag(1 / np.diag(basis))
    # Slightly different amounts keep the steps of the method above zero.
    amounts = inverse @ (wanted + np.linspace(1e-4, 2e-4, count))
    center = sizes / length
    bound = center @ wanted
    pool = np.zeros((0, count))
    while costs @ amounts > (1 + gap) * bound:
        prices = costs @ inverse
        worth = pool @ prices
        surplus = int(prices.argmin())
        if prices[surplus] < -1e-7:
            entering, cost = -np.eye(count)[surplus], 0.0
        elif len(pool) and worth.max() > 1 + 1e-4:
            entering, cost = pool[int(worth.argmax())], 1.0
        else:
            between = 0.7 * center + 0.3 * prices
            found = _best_patterns(between, sizes, length)
            proven = between @ wanted / max(1.0, (found @ between).max())
            better = (found @ prices).max() > 1 + 1e-4
            if proven > bound or not better:
                bound, center = max(bound, proven), between
            pool = np.concatenate([pool[worth > 0.97], found])
            if not better and np.abs(center - prices).max() < 1e-6:
                break
            continue
        change = inverse @ entering
        usable = change > 1e-9
        ratios = np.full(count, np.inf)
        ratios[usable] = np.maximum(amounts[usable], 0) / change[usable]
        leaving = int(ratios.argmin())
        step = ratios[leaving]
        amounts = amounts - step * change
        amounts[leaving] = step
        row = inverse[leaving] / change[leaving]
        inverse = inverse - np.outer(change, row)
        inverse[leaving] = row
        basis[:, leaving], costs[leaving] = entering, cost
    real = costs > 0
    return basis.T[real], amounts[real]


@dataclass
class Plan:
    """Where the documents of each length go, by rank.

    ``ranges`` has, per length: ranks from ``low`` to below ``high``; for a
    pattern the range's first rank in the class, the pattern's number of sequences and first sequence,
    and the place among its pieces; for the rest (``sequences`` 0) the first rank and its offset in the row of all rest.
    """

    ranges: list[tuple] = field(default_factory=list)
    sequences: int = 0


def plan(histogram: dict[int, int], length: int = LENGTH) -> Plan:
    """Plan for ``histogram``: number of documents by length, each below ``length``."""
    result = Plan()
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[n] for n in lengths])
    if not len(lengths):
        return result
    tops = length_classes(length)
    of_class = np.searchsorted(tops, lengths)
    used, classes = np.unique(of_class, return_inverse=True)
    sizes, wanted = tops[used], np.bincount(classes, weights=counts)
    patterns, amounts = solve_patterns(sizes, wanted, length)
    # Ranks run through the lengths of a class in order; each length has a range of them.
    ends = np.cumsum(counts)
    first_of_class = np.searchsorted(classes, np.arange(len(used)))
    ends = ends - (ends[first_of_class] - counts[first_of_class])[classes]
    begins = ends - counts

    dealt = np.zeros(len(used), dtype=np.int64)

    def use(pattern: np.ndarray, most: float) -> bool:
        """Fill up to ``most`` sequences by a pattern, as far as its classes still have documents."""
        pieces = np.flatnonzero(pattern)
        times = int(min(most, ((wanted - dealt)[pieces] // pattern[pieces]).min())) if len(pieces) else 0
        if times <= 0 or pattern @ sizes < length * (1 - SLACK):
            return False
        place = 0
        for piece in pieces:
            low, high = int(dealt[piece]), int(dealt[piece] + times * pattern[piece])
            for i in np.flatnonzero((classes == piece) & (begins < high) & (ends > low)):
                span = max(low, int(begins[i])), min(high, int(ends[i]))
                result.ranges.append((int(lengths[i]), *(x - int(begins[i]) for x in span), low - int(begins[i]), times, result.sequences, place))
            dealt[piece] = high
            place += int(pattern[piece])
        result.sequences += times
        return True

    for at in np.argsort(-amounts, kind="stable"):
        use(patterns[at].astype(np.int64), np.ceil(amounts[at] - 1e-6))
    # What rounding leaves is priced again by length, larger pieces first, as long as that fills sequences.
    while (left := wanted - dealt).any():
        prices = np.where(left > 0, sizes / length * (1 + LARGE_FIRST * sizes / length), 0.0)
        if not sum(use(pattern.astype(np.int64), np.inf) for pattern in _best_patterns(prices, sizes, length, len(sizes))):
            break
    offset = 0
    for i, size in enumerate(lengths):
        low = max(0, int(dealt[classes[i]] - begins[i]))
        if low < counts[i]:
            result.ranges.append((int(size), low, int(counts[i]), low, 0, offset, 0))
            offset += (int(counts[i]) - low) * int(size)
    return result


_RANGES = "size long, low long, high long, first long, times long, base long, place long"


def pack(
    docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = LENGTH, id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``length`` tokens.

    One row per piece: the document's id, ``start`` (its tokens before the piece), ``length``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` of the piece there, and its ``tokens`` (little-endian
    unsigned 32-bit integers). Every document ends with ``end_id``; a null text is empty and has that token
    only. Each token is in exactly one piece, and the pieces of a sequence follow each other without a gap.
    """
    spark = docs.sparkSession
    tokens = token_table(docs, tokenizer, end_id, id_column, text_column)
    size = (F.octet_length("tokens") / ID_BYTES).cast("long")
    sized = tokens.select("id", "part", "row", size.alias("doc_tokens")).withColumn("size", F.col("doc_tokens") % length)

    # Rank of every remainder among those of its length: by part, then by row within the part.
    tails = sized.where(F.col("size") > 0)
    by_part = tables.pin(tails.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n")))
    histogram = {r["size"]: r["n"] for r in by_part.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    found = plan(histogram, length)
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_part = F.row_number().over(Window.partitionBy("part", "size").orderBy("row")) - 1
    ranked = tails.withColumn("in_part", in_part).join(before, ["size", "part"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("in_part"))

    # The table of ranges has a bounded size: it depends on the lengths below one sequence only.
    ranges = F.broadcast(spark.createDataFrame(found.ranges, _RANGES).withColumnRenamed("size", "_size"))
    inside = (F.col("size") == F.col("_size")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    placed = ranked.join(ranges, inside).withColumn("at", F.col("rank") - F.col("first"))
    tail_start = (F.col("doc_tokens") - F.col("size")).alias("start")

    matched = placed.where("times > 0").select(
        "part", "row", tail_start, F.col("size").alias("length"), (F.col("base") + F.col("at") % F.col("times")).alias("sequence_id"),
        (F.col("place") + F.floor(F.col("at") / F.col("times"))).alias("place"),
    )
    left = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    matched = matched.withColumn("offset", F.coalesce(F.sum("length").over(left), F.lit(0))).drop("place")

    # The rest, end to end: a remainder lies in one sequence or in two.
    laid = placed.where("times = 0").withColumn("from", F.col("base") + F.col("at") * F.col("size"))
    room = length - F.col("from") % length
    cuts = F.filter(
        F.array(
            F.struct(F.lit(0).cast("long").alias("skip"), F.least("size", room).alias("length")),
            F.struct(room.alias("skip"), (F.col("size") - room).alias("length")),
        ),
        lambda piece: piece["length"] > 0,
    )
    rest = laid.select("part", "row", tail_start, "from", F.explode(cuts).alias("cut")).select(
        "part", "row", (F.col("start") + F.col("cut.skip")).alias("start"), F.col("cut.length").alias("length"),
        (found.sequences + F.floor((F.col("from") + F.col("cut.skip")) / length)).alias("sequence_id"),
        ((F.col("from") + F.col("cut.skip")) % length).alias("offset"),
    )

    def cut(start: Column, size: Column) -> Column:
        return F.substring("tokens", (ID_BYTES * start + 1).cast("int"), (ID_BYTES * size).cast("int"))

    whole = F.floor(size / length)
    ends = tokens.select(
        "id", "part", "row", size.alias("doc_tokens"), (whole * length).alias("cut_at"),
        cut(whole * length, size % length).alias("tokens"),
    )
    short = matched.unionByName(rest).join(ends, ["part", "row"])
    short = short.withColumn("tokens", cut(F.col("start") - F.col("cut_at"), F.col("length")))

    # Whole sequences of long documents. A document's first one is numbered by the tokens before it in its part, in
    # sequences, so that documents of a part never share a number; the part makes up the higher bits.
    blocks = F.transform(
        F.sequence(F.lit(0).cast("long"), whole - 1),
        lambda i: F.struct((i * length).alias("start"), i.alias("number"), cut(i * length, F.lit(length)).alias("tokens")),
    )
    number = F.shiftleft(F.col("part") + 1, 44) + F.floor(F.col("before") / length)
    long = tokens.where(size >= length).select("id", size.alias("doc_tokens"), number.alias("first"), F.explode(blocks).alias("b"))
    full = long.select(
        "id", "b.start", F.lit(length).cast("long").alias("length"), "doc_tokens",
        (F.col("first") + F.col("b.number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "b.tokens",
    )
    return short.select(full.columns).unionByName(full).withColumnRenamed("id", id_column)


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents and list every piece with its place and checksum."""
    packed = pack(tables.documents(spark, folder), tables.tokenizer_file("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
