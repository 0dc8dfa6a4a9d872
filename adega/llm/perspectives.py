"""Conversations seen from every participant.

A conversation between several people gives one training example per person:
the same dialogue with that person's turns as the assistant's and everybody
else's as named users'. Only the assistant's turns count for the loss; their
places in the rendered text are listed beside it.

All steps are column expressions, aggregations and joins. Only conversations too long
for one row are ranked turn by turn; their parts in order are the whole dialogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adega.llm import tables
from adega.llm.columns import let, running_totals
from adega.operators.ordering import global_rank

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
ASSISTANT_HEAD = OPEN + "assistant\n"
# Turns of this role are instructions. They read the same in every view, and nobody speaks as them.
SYSTEM = "system"
# Turns in one rendered part of a conversation, at most.
PART_TURNS = 256
# Turns of the same number and role are ordered by so many characters of their texts, then by a hash.
ORDER_WIDTH = 64
ORDER = ["turn", "role", "opening", "hash"]


def _plain(text: Column) -> Column:
    """Text in which nothing can be taken for a turn's mark."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|im_(start|end)\|>", r"<\| im_$1\|>")


def _head_of_others(role: Column) -> Column:
    name = F.regexp_replace(F.coalesce(role, F.lit("unknown")), r"\s+", "_")
    named = F.concat(F.lit(OPEN + "user name="), name, F.lit("\n"))
    return F.when(role == SYSTEM, F.lit(f"{OPEN}{SYSTEM}\n")).otherwise(named)


def _rendered(turns: Column, speaker: Column, start: Column) -> Column:
    """The dialogue as ``speaker`` would continue it, with the places of that speaker's texts counted from ``start``."""
    own = lambda t: t["role"].eqNullSafe(speaker)
    head = lambda t: F.when(own(t), F.lit(ASSISTANT_HEAD)).otherwise(_head_of_others(t["role"]))
    heads, texts = F.transform(turns, head), F.transform(turns, lambda t: t["text"])

    def with_masks(pieces: Column) -> Column:
        sizes = F.transform(pieces, lambda p: F.length(p).cast("long"))

        def masks(ends: Column) -> Column:
            spans = F.transform(
                turns,
                lambda t, i: F.when(
                    own(t),
                    F.struct(
                        (start + ends[i] - F.length(t["text"]) - len(CLOSE)).alias("start"),
                        (start + ends[i]).alias("end"),
                    ),
                ),
            )
            return F.filter(spans, lambda s: s.isNotNull())

        return F.struct(F.array_join(pieces, "").alias("text"), let(running_totals(sizes), masks).alias("masks"))

    return let(F.zip_with(heads, texts, lambda h, t: F.concat(h, t, F.lit(CLOSE))), with_masks)


def _ranked(said: DataFrame) -> DataFrame:
    """Turns of long conversations with ``rank`` and ``part``: runs of ``PART_TURNS`` turns in order."""
    ranked = global_rank(said, ["id", *ORDER, "row"])
    first = ranked.groupBy("id").agg(F.min("rank").alias("first"))
    part = F.floor((F.col("rank") - F.col("first")) / PART_TURNS)
    return ranked.join(first, "id").select("id", part.alias("part"), "rank", *ORDER, "text")


def _part_starts(ranked: DataFrame, speakers: DataFrame) -> DataFrame:
    """Where each part's text starts in the whole dialogue, for every speaker.

    Works on lengths alone: one small row per part and speaker.
    """
    length = F.length(_head_of_others(F.col("role"))) + F.length("text") + len(CLOSE)
    by_role = ranked.groupBy("id", "part", F.struct("role").alias("speaker")).agg(
        F.sum(length).alias("length"), F.count(F.lit(1)).alias("own")
    )
    parts = by_role.groupBy("id", "part").agg(F.sum("length").alias("length"))
    seen = parts.join(speakers, "id").join(by_role.drop("length"), ["id", "part", "speaker"], "left")
    # The speaker's own turns have the assistant's head in place of a named user's.
    change = len(ASSISTANT_HEAD) - F.length(_head_of_others(F.col("speaker.role")))
    size = F.col("length") + F.coalesce("own", F.lit(0)) * change
    before = Window.partitionBy("id", "speaker").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return seen.select("id", "part", "speaker", F.coalesce(F.sum(size).over(before), F.lit(0)).alias("start"))


def rotate(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One rendering of every conversation per participant.

    Result: the conversation's id, ``speaker`` (whose turns are the
    assistant's), ``part``, ``turns``, ``start``, ``text``, and ``masks``: the spans (code
    points, end exclusive) that count for the loss, each with its closing mark.

    Turns go by number, then by role, then by the first ``ORDER_WIDTH`` characters of their texts and a hash. ``system``
    turns are system text in every view and have none of their own. A conversation of up to ``PART_TURNS`` turns is one
    part. A longer one is cut into runs of so many turns, so that no row grows without bound: its
    texts joined in the order of ``part`` are the whole dialogue. ``start`` is the place of a part's text in
    it, and ``masks`` are places in the whole dialogue too.

    A null role is a participant without a name; a null text is an empty turn; turns without a number
    come first; turns without a conversation id form one conversation. Repeated rows are repeated turns.
    """
    # Ids and speakers are wrapped, so that joins match nulls too.
    said = turns.select(
        F.struct(F.col(id_column).alias("value")).alias("id"), F.col(turn_column).alias("turn"),
        F.col(role_column).alias("role"), _plain(F.col(text_column)).alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    said = said.withColumns({"opening": F.substring("text", 1, ORDER_WIDTH), "hash": F.xxhash64("text")})
    counts = said.groupBy("id", F.struct("role").alias("speaker")).agg(F.count(F.lit(1)).alias("n"))
    speakers = counts.where(~F.col("speaker.role").eqNullSafe(SYSTEM)).select("id", "speaker")
    long = counts.groupBy("id").agg(F.sum("n").alias("n")).where(F.col("n") > PART_TURNS).select("id")

    ranked = _ranked(said.join(long, "id", "left_semi"))
    none = F.lit(0).cast("long")
    short = said.join(long, "id", "left_anti").select(
        "id", none.alias("part"), none.alias("rank"), *ORDER, "text"
    )
    grouped = short.unionByName(ranked).groupBy("id", "part").agg(
        F.sort_array(F.collect_list(F.struct("rank", *ORDER, "text"))).alias("turns")
    )
    whole = speakers.join(long, "id", "left_anti").select("id", none.alias("part"), "speaker", none.alias("start"))
    seen = grouped.join(whole.unionByName(_part_starts(ranked, speakers)), ["id", "part"])
    rendered = seen.withColumn("rendered", _rendered(F.col("turns"), F.col("speaker.role"), F.col("start")))
    return rendered.select(
        F.col("id.value").alias(id_column), F.col("speaker.role").alias("speaker"), "part",
        F.size("turns").alias("turns"), "start", "rendered.text", "rendered.masks",
    )


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation of the folder from the view of each participant."""
    return rotate(tables.conversations(spark, folder))
