"""Language of a text: first its family, then the language within the family.

Texts become counts of short byte sequences of the lower-cased text, hashed into
a fixed number of columns. Linear support vector machines separate each two
families; within the winning family, others separate each two languages. Related
languages are told apart by machines that never saw any other language, so
their weights go into the few sequences that matter.

Counting runs where the texts are. The machines are fitted on a bounded sample
of labelled texts, whose counts (not texts) come to one place.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.llm import tables

UNKNOWN = "und"
COLUMNS = 4096
SAMPLE = 400
# Texts whose language is predicted with a lower score have no recognisable one.
LEAST_SCORE = 0.5

# Language families by ISO 639-1 code; a code not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is", "af", "lb"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "mk", "bg"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz", "ky"],
    "semitic": ["ar", "he", "mt"],
    "indic": ["hi", "ur", "bn", "mr", "gu", "pa", "ne"],
    "baltic": ["lt", "lv"],
    "celtic": ["ga", "cy", "br", "gd"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

_LETTER = regex.compile(r"\p{L}")


def features(texts: list[str | None]) -> np.ndarray:
    """One row of unit length per text: hashed counts of its two- and three-byte sequences.

    Every byte of a text counts. Square roots keep frequent sequences from
    outweighing the rest.
    """
    rows = np.zeros((len(texts), COLUMNS), dtype=np.float32)
    for row, text in zip(rows, texts, strict=True):
        data = np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
        pairs = data[:-1] * np.uint32(0x9E3779B1) + data[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(5) + data[2:] * np.uint32(0xC2B2AE3D)
        for hashes in (pairs, triples):
            row += np.bincount(hashes >> np.uint32(20), minlength=COLUMNS)
    np.sqrt(rows, out=rows)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _fit_machine(rows: np.ndarray, side: np.ndarray, steps: int = 300, decay: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss) for sides -1 and 1.

    Accelerated gradient descent; rows have unit length, which bounds the step.
    """
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum()))
    weights = ahead = np.zeros(rows.shape[1])
    for step in range(steps):
        short = np.maximum(0, 1 - side * (rows @ ahead))
        slope = decay * ahead - 2 * rows.T @ (share * side * short)
        moved = ahead - slope / (2 + decay)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


@dataclass
class Vote:
    """Machines for each two of several classes; the class that wins most of its duels is chosen."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Vote:
        classes = sorted(set(labels.tolist()))
        machines = []
        for a, b in combinations(classes, 2):
            of = (labels == a) | (labels == b)
            machines.append(_fit_machine(rows[of].astype(float), np.where(labels[of] == a, 1.0, -1.0)))
        return cls(classes, np.array(machines, dtype=np.float32).reshape(len(machines), rows.shape[1]))

    def choose(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the winning class of each row, and how sure it is (0 to 1)."""
        wins = np.zeros((len(rows), len(self.classes)))
        margins = rows @ self.weights.T
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), margins.T, strict=True):
            sure = 1 / (1 + np.exp(-4.0 * margin))
            wins[:, a] += sure
            wins[:, b] += 1 - sure
        best = wins.argmax(axis=1)
        return best, wins[np.arange(len(rows)), best] / max(1, len(self.classes) - 1)


@dataclass
class LanguageModel:
    """A vote between families, and within each family a vote between its languages."""

    families: Vote
    languages: dict[str, Vote]

    @classmethod
    def fit(cls, rows: np.ndarray, labels: list[str]) -> LanguageModel:
        langs = np.array(labels)
        family = np.array([FAMILY_OF.get(x, x) for x in labels])
        within = {f: Vote.fit(rows[family == f], langs[family == f]) for f in set(family.tolist())}
        return cls(Vote.fit(rows, family), within)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text; ``und`` and 0 for one without a letter."""
        rows = features(texts)
        one_family = len(self.families.classes) == 1
        family, sure = (np.zeros(len(texts), int), np.ones(len(texts))) if one_family else self.families.choose(rows)
        names = np.full(len(texts), UNKNOWN, dtype=object)
        for number, name in enumerate(self.families.classes):
            at = np.flatnonzero(family == number)
            if len(at):
                vote = self.languages[name]
                chosen, within = vote.choose(rows[at]) if len(vote.classes) > 1 else (np.zeros(len(at), int), 1.0)
                names[at] = np.array(vote.classes, dtype=object)[chosen]
                sure[at] *= within
        unknown = np.array([not (t and _LETTER.search(t)) for t in texts], dtype=bool)
        names[unknown], sure[unknown] = UNKNOWN, 0.0
        return names.tolist(), np.clip(sure, 0, 1).tolist()


def fit(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang",
    sample: int = SAMPLE,
) -> LanguageModel | None:
    """Fit a model on about ``sample`` texts of each language (all, if there are fewer).

    Texts are drawn by the hash of their ids, so the sample doesn't depend on
    the order of rows. Rows with a null label or without a letter are not used; None if no row is left.
    """
    rows = labelled.select(F.col(label_column).alias("lang"), F.col(text_column).alias("text"), F.col(id_column)).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, sample / n))])
    drawn = rows.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column(0), batch.column(1).to_pylist()
            has_letter = [bool(_LETTER.search(t)) for t in texts]
            found = [row.tobytes() for row in features(texts).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([langs, pa.array(found, pa.binary())], ["lang", "row"]).filter(
                pa.array(has_letter, pa.bool_())
            )

    encoded = drawn.select("lang", "text").mapInArrow(counted, "lang string, row binary")
    sampled = sorted(encoded.collect())
    if not sampled:
        return None
    matrix = np.frombuffer(b"".join(r["row"] for r in sampled), dtype=np.float16).reshape(len(sampled), COLUMNS)
    return LanguageModel.fit(matrix.astype(np.float32), [r["lang"] for r in sampled])


def identify(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, in place of the text column.

    A null text, one without a letter, and every text when there is no model
    get ``und`` and 0. One row per input row.
    """
    kept = [c for c in docs.columns if c != text_column]
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                texts = batch.column(len(kept)).to_pylist()
                names, scores = sent.value.predict(texts) if sent.value else ([UNKNOWN] * len(texts), [0.0] * len(texts))
                columns = [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "lang_pred", "score"])

    return docs.select(*kept, text_column).mapInArrow(predicted, schema)


def held_out(id_column: str) -> Column:
    """Whether a row is kept from fitting: a fifth of the ids, by checksum."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def with_known_language(
    docs: DataFrame, id_column: str = "doc_id", languages: Collection[str] | None = None, least: float = LEAST_SCORE
) -> DataFrame:
    """The rows of ``docs`` whose text has a recognisable language, with their columns as they were.

    A text goes if it is null, has no letter, or its language is predicted with a score below ``least``: noise, and texts too
    short to tell. With ``languages``, texts in others go as well. The model is fitted on the rows' own labels; if they are
    too few to fit one, every text with a letter stays.
    """
    model = fit(docs.where(~F.coalesce(held_out(id_column), F.lit(True))), id_column)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    wanted = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)
    if languages is not None:
        wanted &= F.col("lang_pred").isin(*languages)
    packed = docs.select(F.struct("*").alias("row"), "text")
    return identify(packed, model).where(wanted).select("row.*")


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those that aren't held out."""
    docs = tables.documents(spark, folder)
    model = fit(docs.where(~held_out("doc_id")))
    found = identify(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
