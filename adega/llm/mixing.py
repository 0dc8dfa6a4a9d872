"""Mixing sources to target weights, with weights that change over training.

Every source has a schedule: its weight at evenly spaced times from the start of training
(0) to its end (1), linear in between. The area under the schedule is the source's share of
the mix. A share that asks for more repeats than allowed stops there, and the rest goes
to the other sources by weight.

A source's documents lie end to end in an order drawn by a hash, repeated as often as
needed. The schedule says how much of the source training has used by any
time, so each document's first word has a time at which its turn comes: the time when
the area under the schedule reaches that word's share of the target. Sorting by that time gives
the order of training; early on it holds more of the sources whose weights are high early.

All steps are column expressions, aggregations, joins by source and range sorts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.llm import tables
from adega.operators.joins import bounded_broadcast
from adega.operators.ordering import global_rank

# Schedules dealt to the sources in turn, in order of their names: the average weights are 3, 1 and 2.
SCHEDULES = ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0))
SHARE = 1.5
REPEATS = 2
SEED = 20


def word_count(text: Column) -> Column:
    """Number of words between blanks; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _area(schedule: Column, until: Column | None = None) -> Column:
    """Area under a schedule whose knots are one unit apart, up to knot number ``until`` (all, if none)."""
    pieces = F.zip_with(schedule, F.slice(schedule, 2, F.size(schedule)), lambda a, b: (a + b) / 2)
    whole = F.slice(pieces, 1, F.size(schedule) - 1 if until is None else until)
    return F.aggregate(whole, F.lit(0.0), lambda total, piece: total + piece)


def time_of(schedule: Column, share: Column) -> Column:
    """The time from 0 to 1 by which ``share`` of the area under a schedule is used."""
    wanted = share * _area(schedule)
    last = F.size(schedule) - 2
    # The piece that reaches the wanted area starts at the last knot before it.
    piece = F.size(F.filter(F.sequence(F.lit(0), last), lambda k: (k > 0) & (_area(schedule, k) <= wanted)))
    a, b = F.get(schedule, piece), F.get(schedule, piece + 1)
    rest = F.greatest(F.lit(0.0), wanted - _area(schedule, piece))
    # Positive root of a * t + (b - a) * t^2 / 2 = rest, in the form that also holds for b = a.
    root = F.sqrt(F.greatest(F.lit(0.0), a * a + 2 * (b - a) * rest))
    within = F.coalesce(F.try_divide(2 * rest, a + root), F.lit(0.0))
    return (piece + F.least(F.lit(1.0), within)) / (last + 1)


def dealt_schedules(sources: DataFrame, source: str, schedules: Sequence[Sequence[float]] = SCHEDULES) -> DataFrame:
    """Deal schedules to the distinct sources in turn, by code point, a null last."""
    ranked = global_rank(sources.select(source).distinct(), [F.col(source).asc_nulls_last()], "_rank")
    choices = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in schedules])
    return ranked.select(source, F.get(choices, ((F.col("_rank") - 1) % len(schedules)).cast("int")).alias("schedule"))


def targets(sizes: DataFrame, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Add each source's ``target`` to rows of ``source_size`` and ``weight`` (above 0).

    The targets add up to ``share`` of all sizes and follow the weights, but none is beyond
    ``repeats`` times its source's size. The level of words per weight at which
    that holds follows from running totals over the sources in the order in
    which they reach their limits.
    """
    # Exact sums, so that the result doesn't depend on how rows are stored.
    weight = F.col("weight").cast("decimal(20,6)")
    rows = sizes.withColumns({"_weight": weight, "_most": F.col("source_size") * repeats})
    rows = rows.withColumn("_full_at", F.col("_most") / F.col("weight"))
    total = rows.agg(F.sum("source_size"), F.sum("_weight")).first()
    wanted, weights = share * (total[0] or 0), float(total[1] or 0)
    running = {"_used": ("sum", "_most"), "_passed": ("sum", "_weight")}
    ordered = global_rank(rows, ["_full_at", "_weight"], "_rank", running=running)
    # If this source is the first that isn't full, all before it are, and the others share the rest.
    others = F.lit(weights) - (F.col("_passed") - F.col("_weight")).cast("double")
    level = (F.lit(wanted) - (F.col("_used") - F.col("_most"))) / others
    found = ordered.where(level <= F.col("_full_at")).agg(F.min_by(level, "_rank")).first()[0]
    most = F.col("_most").cast("double")
    target = most if found is None else F.least(most, F.lit(found) * F.col("weight"))
    return rows.withColumn("target", target).drop("_weight", "_most", "_full_at")


def mix(
    docs: DataFrame, key: str, source: str, size: str, schedules: DataFrame, share: float = SHARE, repeats: int = REPEATS
) -> DataFrame:
    """The mix of all documents: one row for each time that training uses one.

    ``docs`` gives every document's ``key``, ``source`` and ``size`` in words; ``schedules`` has the ``schedule`` of
    every source (two or more weights, none below 0 and not all 0). Returns ``key``, ``source``, ``size``,
    ``source_size``, ``target`` (the source's), ``document`` (a number of its own for each row of ``docs``),
    ``repeat`` (0 for the first use), ``taken`` (the words used, from the document's start), ``position`` (its time from
    0 to 1) and ``turn`` (its place in the order of training, from 1). Write the mix sorted by ``turn`` to train on it.

    The last document of a source is cut where its target is reached, so a source's words miss the
    target by less than one. A document that the mix doesn't use, such as one without words, has one row with
    0 words taken, no position and no turn. A null source is a source of its own, and repeated rows are documents
    of their own. The result depends on the rows alone, not on how they are stored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(size).cast("long").alias("size"))
    rows = rows.withColumn("_draw", F.xxhash64(F.lit(SEED), "key"))
    placed = global_rank(rows, ["source", "_draw", "key", "size"], "document", running={"_end": ("sum", "size")})
    begins = F.col("_end") - F.col("size")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min(begins).alias("_before"))
    named = schedules.select(F.col(source).alias("_named"), "schedule")
    average = _area(F.col("schedule")) / (F.size("schedule") - 1)
    weighed = sizes.join(named, F.col("source").eqNullSafe(F.col("_named"))).withColumn("weight", average)
    shares = tables.pin(targets(weighed.drop("source"), share, repeats))
    found = placed.join(bounded_broadcast(shares), F.col("source").eqNullSafe(F.col("_named")))

    start = lambda repeat: repeat * F.col("source_size") + begins - F.col("_before")
    left = lambda repeat: F.round("target").cast("long") - start(repeat)
    use = lambda repeat: F.struct(
        repeat.alias("repeat"),
        start(repeat).alias("start"),
        F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), left(repeat))).alias("taken"),
    )
    uses = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), use)
    each = found.withColumn("use", F.explode(F.filter(uses, lambda u: (u["taken"] > 0) | (u["repeat"] == 0))))
    share_before = F.try_divide(F.col("use.start").cast("double"), F.col("target"))
    position = F.when(F.col("use.taken") > 0, time_of(F.col("schedule"), share_before))
    of_source = ["source_size", "target"]
    mixed = each.select("key", "source", "size", *of_source, "document", "use.repeat", "use.taken", position.alias("position"))
    order = [F.col("position").asc_nulls_last(), F.xxhash64(F.lit(SEED), "document", "repeat"), "document", "repeat"]
    ranked = global_rank(mixed, order, "turn").withColumn("turn", F.when(F.col("taken") > 0, F.col("turn")))
    return ranked.withColumnsRenamed({"key": key, "source": source, "size": size})


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted, and the turn of its first use."""
    docs = tables.documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = tables.stored(docs, "mixing")
    mixed = mix(docs, "doc_id", "source", "size", dealt_schedules(docs, "source"))
    each = mixed.groupBy("document", "doc_id", "size", "source_size", "target")
    return each.agg(F.sum("taken").alias("taken"), F.min("turn").alias("first_turn")).drop("document")
