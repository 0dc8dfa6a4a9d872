"""Quality rules for texts, and for the hosts that publish them.

Every text is measured (words, symbols, repeated lines, repeated passages) and
tested by a few rules. A host's share of failing texts says more about a text
than its own measures do, but small hosts have unreliable shares. So each
host's share is shrunk towards the mean of all hosts: a beta prior is fitted to
the hosts' shares, and hosts with few texts stay near it. Texts of a host that
most often fails a rule go, together with the texts that fail on their own.

All steps are column expressions, aggregations and one join by host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.llm import tables
from adega.llm.columns import WORD_GAP, let

WINDOW = 5
LEAST_WORDS = 10
REPEATED_PERCENT = 20
HOST_LIMIT = 0.5

# Rule name -> whether a measured text fails it.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 0 and 3 * n_dup_lines > n_lines",
}


def repeated_words(words: Column) -> Column:
    """Number of words inside five-word windows that occur at least twice in the array."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    window = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])

    def covered(places: Column) -> Column:
        """Words covered by windows at the given sorted places."""
        reach = F.transform(
            places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)))
        )
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def twice(found: Column) -> Column:
        """Places of the windows that equal a neighbour in order of their hashes."""
        same = lambda x, i: F.coalesce(F.get(found, i)["hash"] == x["hash"], F.lit(False))
        again = F.filter(found, lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))))
        return F.sort_array(F.transform(again, lambda x: x["at"]))

    def counted(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(let(ordered, twice), covered)
        )

    return F.when(F.size(words) < WINDOW, 0).otherwise(let(F.transform(starts, window), counted))


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the measures of each text in one struct column, ``measures``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` and ``n_dup_lines`` (lines with a word; those equal to an
    earlier one), ``n_repeat_words``. A null text counts as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.array_remove(F.split(text, WORD_GAP), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    of_words = let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different")))
    kept = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    found = F.struct(of_words.alias("words"), of_lines.alias("lines"))
    values = let(
        found,
        lambda x: F.struct(
            x["words"]["n"].cast("long").alias("n_words"),
            kept(WORD_GAP).cast("long").alias("word_chars"),
            kept("[^#*$%&|<>]+").cast("long").alias("n_symbols"),
            x["lines"]["n"].cast("long").alias("n_lines"),
            (x["lines"]["n"] - x["lines"]["different"]).cast("long").alias("n_dup_lines"),
            x["words"]["repeated"].cast("long").alias("n_repeat_words"),
        ),
    )
    return docs.withColumn("measures", values)


def host_rates(measured: DataFrame, host_column: str) -> DataFrame:
    """Per host: number of texts and, for each rule, the shrunk share that fails it.

    The prior of a rule is the beta distribution with the mean and variance of
    the hosts' shares, weighted by their texts. If all hosts have the same share, it
    counts as much as a hundred texts.
    """
    fails = {rule: F.avg(F.expr(test).cast("double")).alias(rule) for rule, test in RULES.items()}
    hosts = measured.select(F.col(host_column).alias("host"), "measures.*").groupBy("host")
    rates = hosts.agg(F.count(F.lit(1)).alias("texts"), *fails.values())
    share = lambda rule: F.sum(F.col(rule) * F.col("texts")) / F.sum("texts")
    spread = lambda rule: F.sum(F.col(rule) * F.col(rule) * F.col("texts")) / F.sum("texts")
    prior = rates.agg(*[f(r).alias(f"{r}_{n}") for r in RULES for n, f in (("mean", share), ("square", spread))]).first()

    shrunk = []
    for rule in RULES:
        mean, square = prior[f"{rule}_mean"] or 0.0, prior[f"{rule}_square"] or 0.0
        variance = square - mean * mean
        weight = min(100.0, max(1.0, mean * (1 - mean) / variance - 1)) if variance > 1e-9 else 100.0
        rate = (F.col(rule) * F.col("texts") + weight * mean) / (F.col("texts") + weight)
        shrunk.append(rate.alias(rule))
    return rates.select("host", "texts", *shrunk)


def judge(measured: DataFrame, host_column: str = "source", host_limit: float = HOST_LIMIT) -> DataFrame:
    """Add ``failed`` (the text's own rules) and ``kept`` (neither the text nor its host fails).

    ``measured`` comes from ``measure`` and is read twice, so store it first.
    Texts without a host form a group of their own. No row is lost.
    """
    rates = host_rates(measured, host_column)
    bad = F.greatest(*[F.col(rule) for rule in RULES]) > host_limit
    verdicts = rates.select(F.coalesce("host", F.lit("")).alias("_host"), F.struct("host").alias("_named"), bad.alias("_bad"))
    own = F.coalesce(F.col(host_column), F.lit(""))
    matched = measured.join(
        verdicts, (own == F.col("_host")) & F.col(host_column).eqNullSafe(F.col("_named.host")), "left"
    )
    failed = (F.col("measures.n_words") < LEAST_WORDS) | (
        100 * F.col("measures.n_repeat_words") > REPEATED_PERCENT * F.col("measures.n_words")
    )
    return matched.withColumns({"failed": failed, "kept": ~failed & ~F.coalesce("_bad", F.lit(False))}).drop(
        "_host", "_named", "_bad"
    )


def accepted(docs: DataFrame, text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The rows of ``docs`` whose texts and hosts pass the rules, with their columns as they were."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"), F.col(host_column).alias("host"))
    measured = tables.stored(measure(packed).drop("text"), "host_rules")
    return judge(measured, "host").where("kept").select("row.*")


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, by its own rules and those of its source."""
    docs = tables.documents(spark, folder).select("doc_id", "text", "source")
    judged = judge(tables.stored(measure(docs).drop("text"), "host_rules"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"measures.{n}" for n in names], F.col("failed").alias("base_failed"), "kept")
