"""Personal data in texts: patterns propose, checks confirm, context decides.

A pattern proposes spans of each kind. A check confirms them: the Luhn sum of
card numbers, the remainder modulo 97 of bank accounts, the range of address
parts, the number of digits of telephone numbers. A span's score starts from
its kind and rises when a word that usually stands beside such data is near;
spans below the least score are left out.

All steps are column expressions. The patterns take no step back within a match
(possessive quantifiers), so long runs of digits or dots cost linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.llm import tables
from adega.llm.columns import let, running_totals

LEAST_SCORE = 0.6
CONTEXT_SCORE = 0.3
CONTEXT_WIDTH = 40
# Earlier matches that can reach into a later one, at most: starts are five characters apart, matches under 50 long.
OVERLAPS = 10


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_address(match: Column) -> Column:
    return match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$")


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


def _is_account(match: Column) -> Column:
    """Whether an international bank account number leaves 1 modulo 97."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    value = lambda c: F.ascii(c) - F.when(c <= "9", 48).otherwise(55)
    add = lambda rest, c: (rest * F.when(c <= "9", 10).otherwise(100) + value(c)) % 97
    return F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: pattern, check, score without context, and words of its context."""

    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str
    hint: str  # every match contains a match of this cheap pattern
    overlapping: bool = False  # the pattern is empty and looks ahead at the match, its first group


# Card numbers in the groups they are printed in, and the longest ones, which have a fifth group.
CARD_GROUPS = (
    "[0-9]{4}[ -](?:[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}|[0-9]{6}[ -][0-9]{4,5}|[0-9]{5}[ -][0-9]{6})|[0-9]{6}[ -][0-9]{13}"
)
LONG_CARD_GROUPS = "[0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{3}"

# Countries by the length of their bank account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers as long as their country has them; any length where that doesn't fit."""
    rest = lambda n: f"(?: ?[A-Z0-9]{{4}}){{{n // 4}}}" + (f" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    known = [f"(?:{names})[0-9]{{2}}{rest(length - 4)}" for length, names in ACCOUNT_LENGTHS.items()]
    other = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{'|'.join([*known, other])})\b))"


KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True), 0.7, "mail|contact|write", "@",
    ),
    Kind(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_address, 0.6, r"\bip\b|address|host|server", r"[0-9]\.[0-9]",
    ),
    Kind("card", r"(?<![0-9])[0-9](?:[ -]?+[0-9])++", _is_card, 0.7, "card|visa|pay|account", "[0-9]"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.6, r"call|phone|mobile|\btel", r"\+[0-9]"),
    # Numbers whose neighbours the patterns above take in, which then fail their checks.
    Kind("card_number", r"(?<![0-9])[0-9]{14,19}(?![0-9])", _is_card, 0.6, "card|visa|pay|account", "[0-9]{14}"),
    Kind(
        "phone_number",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
        _is_phone, 0.6, r"call|phone|mobile|\btel", r"\+[0-9]",
    ),
    Kind(
        "iban", _account_pattern(), _is_account, 0.6, "iban|bank|account", "[A-Z]{2}[0-9]{2}", overlapping=True,
    ),
    Kind(
        "social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(?:000|666|9)"),
        0.4, r"\bssn\b|social security", "[0-9]-[0-9]",
    ),
    Kind(
        "secret", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,}+(?![A-Za-z0-9])", lambda m: m.rlike("[0-9]") & m.rlike("[A-Fa-f]"),
        0.4, "token|secret|key|password", "[0-9A-Fa-f]{32}",
    ),
    # After the bank accounts, whose groups of digits can look like a card's.
    *[
        Kind(
            "card_number", f"(?<![0-9])(?=({groups})(?![0-9]))", _is_card, 0.6, "card|visa|pay|account",
            "[0-9]{4}[ -][0-9]{4}", overlapping=True,
        )
        for groups in (LONG_CARD_GROUPS, CARD_GROUPS)
    ],
]
BASE_KINDS = [k.name for k in KINDS[:4]]


def _matches(text: Column, kind: Kind, use: Callable[[Column, Column], Column], none: Column) -> Column:
    """``use(gaps, hits)``: the texts between the kind's matches, and the matches; ``none`` without any.

    If matches may overlap, the gaps are the texts from one match's start to the next one's, and the first
    has a blank before it, as an empty match at the very start would not split the text.
    """
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(int(kind.overlapping)))
    text = F.concat(F.lit(" "), text) if kind.overlapping else text
    found = let(hits, lambda h: F.when(F.size(h) > 0, let(F.split(text, kind.pattern, -1), lambda g: use(g, h))))
    return F.coalesce(F.when(text.rlike(kind.hint), found), none)


def _in_context(kind: Kind, gaps: Column) -> Column:
    """For each match, whether a word of the kind's context is near it or near another match of its list.

    Matches with at most ``CONTEXT_WIDTH`` characters between them are a list: its heading counts for all.
    """
    count = F.size(gaps) - 1
    is_far = F.transform(F.slice(gaps, 1, count), lambda g: (F.length(g) > CONTEXT_WIDTH).cast("long"))

    def has_word(i: Column) -> Column:
        after = F.substring(F.get(gaps, i + 1), 1, CONTEXT_WIDTH)
        return F.lower(F.concat(F.right(F.get(gaps, i), F.lit(CONTEXT_WIDTH)), F.lit(" "), after)).rlike(kind.context)

    def known(lists: Column) -> Column:
        named = F.array_distinct(F.filter(lists, lambda _, i: has_word(i)))
        return let(named, lambda n: F.transform(lists, lambda number: F.array_contains(n, number)))

    return let(running_totals(is_far), known)


def _score(kind: Kind, known: Column, i: Column) -> Column:
    return F.lit(kind.score) + F.when(known[i], CONTEXT_SCORE).otherwise(0.0)


def _is_confirmed(kind: Kind, known: Column, hit: Column, i: Column) -> Column:
    confirmed = kind.check(hit)
    if kind.score >= LEAST_SCORE:
        return confirmed
    return confirmed & (_score(kind, known, i) >= LEAST_SCORE)


_SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double>>"


def _kind_spans(text: Column, rank: int, kind: Kind) -> Column:
    def spans(gaps: Column, hits: Column) -> Column:
        size = lambda g, h: (F.length(g) if kind.overlapping else F.length(g) + F.length(h)).cast("long")
        sizes = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, size)

        def placed(totals: Column) -> Column:
            ends = F.zip_with(totals, hits, lambda t, h: t - 1 + F.length(h)) if kind.overlapping else totals
            return let(ends, lambda e: let(_in_context(kind, gaps), lambda known: listed(e, known)))

        def listed(ends: Column, known: Column) -> Column:
            each = F.transform(
                hits,
                lambda hit, i: F.when(
                    _is_confirmed(kind, known, hit, i),
                    F.struct(
                        (ends[i] - F.length(hit)).alias("start"), F.lit(rank).alias("rank"), ends[i].alias("end"),
                        F.lit(kind.name).alias("kind"), _score(kind, known, i).alias("score"),
                    ),
                ),
            )
            return F.filter(each, lambda s: s.isNotNull())

        return let(running_totals(sizes), placed)

    return _matches(text, kind, spans, F.array().cast(_SPANS)).cast(_SPANS)


def find_spans(docs: DataFrame, text_column: str = "text", result: str = "spans") -> DataFrame:
    """Add ``result``: the spans of personal data in each text, by start and then kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and
    ``score``. Spans of different kinds may overlap; a number found by two
    patterns at the same place is listed once. A null or empty text has none. Every
    input row and column is kept; a column already named ``result`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    place = lambda s: s["start"] * 2**31 + s["end"]
    base = F.concat(*[_kind_spans(text, i, k) for i, k in enumerate(KINDS[:4])])
    more = F.concat(*[_kind_spans(text, i, k) for i, k in enumerate(KINDS) if i >= 4])

    def joined(found: Column) -> Column:
        taken = F.transform(found["base"], place)
        fresh = let(taken, lambda t: F.filter(found["more"], lambda s: ~F.array_contains(t, place(s))))
        return F.sort_array(F.concat(found["base"], fresh))

    return docs.withColumn(result, let(F.struct(base.alias("base"), more.alias("more")), joined))


def _mask_overlapping(kind: Kind, gaps: Column, hits: Column) -> Column:
    """The text without any character of a confirmed match; matches that overlap share one label."""

    def masked(starts: Column) -> Column:
        ends = F.zip_with(hits, starts, lambda h, s: F.when(kind.check(h), s + F.length(h)).otherwise(F.lit(0)))
        return let(ends, lambda e: F.concat(gaps[0], F.array_join(F.transform(hits, lambda h, i: shown(starts, e, i)), "")))

    def shown(starts: Column, ends: Column, i: Column) -> Column:
        first = F.greatest(i - OVERLAPS, F.lit(0))
        earlier = F.coalesce(F.array_max(F.slice(ends, first + 1, i - first)), F.lit(0))
        label = F.when((ends[i] > 0) & (earlier <= starts[i]), f"[{kind.name.upper()}]").otherwise("")
        hidden = F.greatest(ends[i] - starts[i], earlier - starts[i], F.lit(0)).cast("int")
        return F.concat(label, F.substring(gaps[i + 1], hidden + 1, F.length(gaps[i + 1])))

    sizes = F.transform(F.slice(gaps, 1, F.size(hits)), lambda g: F.length(g).cast("long"))
    return let(let(running_totals(sizes), masked), lambda t: F.substring(t, F.lit(2), F.length(t)))


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace personal data in the texts by the name of its kind in brackets.

    Kinds are replaced one after the other. Rows, other columns and texts
    without personal data stay as they are; a null text stays null.
    """
    text = F.col(text_column)
    for kind in KINDS:

        def masked(gaps: Column, hits: Column, kind: Kind = kind) -> Column:
            if kind.overlapping:
                return _mask_overlapping(kind, gaps, hits)
            label = f"[{kind.name.upper()}]"
            shown = lambda known: F.transform(
                hits, lambda h, i: F.when(_is_confirmed(kind, known, h, i), label).otherwise(h)
            )
            pairs = lambda s: F.zip_with(gaps, s, lambda gap, hit: F.concat(gap, F.coalesce(hit, F.lit(""))))
            return F.array_join(pairs(let(_in_context(kind, gaps), shown)), "")

        docs = docs.withColumn(text_column, _matches(text, kind, masked, text))
    return docs


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the main kinds, their digest, and all spans as text."""
    found = find_spans(tables.documents(spark, folder).select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
