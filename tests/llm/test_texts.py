"""Operators that judge, group or mask texts, against brute force in Python."""

from __future__ import annotations

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from adega.llm import host_rules, language, near_copies, personal_data
from tests.llm.helpers import ODD_TEXTS, documents, random_texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Personal data made up for the test.
PERSONAL = [
    "a@b.c_d@e.f 1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 4111 1111 1111 1111",
    "IBAN GB82 WEST 1234 5698 7654 32 ssn 123-45-6789 +1 (377) 555-0271 4111111111111111",
    "é@b.co 😀 x@y.zz +123456789012", "1" * 3000, "a." * 3000 + "a@b" + ".c" * 3000, "x@y.z " * 700,
]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def expected_spans(text: str | None) -> list[tuple]:
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub(r"\D", "", m[0])
            good = {
                "email": True,
                "ip": kind != "ip" or all(int(part) <= 255 for part in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def test_main_kinds_equal_brute_force(spark):
    texts = PERSONAL + ODD_TEXTS + random_texts(200)
    found = personal_data.find_spans(documents(spark, texts))
    assert found.columns == documents(spark, []).columns
    for row in found.collect():
        spans = [(s.start, s["rank"], s.end, s.kind) for s in row.spans]
        assert [s for s in spans if s[1] < 4] == expected_spans(texts[row.doc_id])


def test_context_and_checks_add_spans_and_redaction_masks_them(spark):
    docs = documents(spark, [PERSONAL[1], "number 123-45-6789 of the list", None, "clean text"])
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_spans(docs).collect()}
    assert kinds == {0: ["iban", "social_security", "phone_number", "card_number"], 1: [], 2: [], 3: []}
    masked = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert masked[0] == "IBAN [IBAN] ssn [SOCIAL_SECURITY] [PHONE_NUMBER] [CARD_NUMBER]"
    assert (masked[2], masked[3]) == (None, "clean text")


def found_and_masked(spark, texts: list[str]) -> list[tuple[set, str]]:
    docs = documents(spark, texts)
    spans = {r.doc_id: {(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans} for r in personal_data.find_spans(docs).collect()}
    return [(spans[r.doc_id], r.text) for r in personal_data.redact(docs).orderBy("doc_id").collect()]


def test_grouped_cards_are_found_beside_other_numbers(spark):
    # Card numbers made up for the test or published for testing.
    card, short = "4111 1111 1111 1111", "3782-822463-10005"
    texts = [f"{card} 12/26", f"é 2024 {card} 123", f"no 7 {short} 12", f"{card} {card}, 5", "1234 5678 9012 3456 78"]
    found = found_and_masked(spark, texts)
    assert [("card_number", short if i == 2 else card) in spans for i, (spans, _) in enumerate(found)] == [True] * 4 + [False]
    assert found[0][1] == "[CARD_NUMBER] 12/26" and found[2][1] == "no 7 [CARD_NUMBER] 12"
    assert not any("1111" in text for _, text in found[:4]) and found[4][1] == texts[4]


def test_the_heading_of_a_list_counts_for_all_its_entries(spark):
    # Numbers and secrets made up for the test.
    numbers, keys = [f"{n}-45-6789" for n in range(123, 133)], [f"{n:x}" * 8 for n in range(0xABC1, 0xABC5)]
    keys = [k + k for k in keys]
    texts = ["ssn " + ", ".join(numbers), "\n".join(keys) + " are tokens", f"ssn {numbers[0]} {'far ' * 20}{numbers[1]}"]
    found = found_and_masked(spark, texts)
    assert found[0] == ({("social_security", n) for n in numbers}, "ssn " + ", ".join(["[SOCIAL_SECURITY]"] * 10))
    assert found[1] == ({("secret", k) for k in keys}, "\n".join(["[SECRET]"] * 4) + " are tokens")
    assert found[2][0] == {("social_security", numbers[0])}


def test_bank_accounts_end_where_their_country_ends_them(spark):
    # Account numbers published as examples.
    account = "BE68 5390 0754 7034"
    texts = [f"{account} BIC: x", f"{account} {account} BANK", f"REF AB12 {account} 2024", "DE89370400440532013000 EUR"]
    found = found_and_masked(spark, texts)
    assert [{text for kind, text in spans if kind == "iban"} for spans, _ in found] == [{account}] * 3 + [{texts[3][:-4]}]
    assert [text for _, text in found] == ["[IBAN] BIC: x", "[IBAN] [IBAN] BANK", "REF AB12 [IBAN] 2024", "[IBAN] EUR"]


def measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_brute_force(spark):
    draw = random.Random(3)
    texts = ODD_TEXTS + [" ".join(draw.choices("abc", k=60)) + "\n#x\n#x" for _ in range(30)]
    for row in host_rules.measure(documents(spark, texts)).collect():
        assert tuple(row.measures) == measures(texts[row.doc_id])


def test_hosts_that_mostly_fail_go_and_small_hosts_stay(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(f"good{i % 9}", good) for i in range(900)] + [("bad", "too short")] * 300 + [("bad", good)] * 20
    rows += [("small", "too short"), ("small", good), (None, good)]
    docs = spark.createDataFrame([(i, s, t, "x") for i, (s, t) in enumerate(rows)], "doc_id int, source string, text string, kept string")
    left = collections.Counter(r.source for r in host_rules.accepted(docs).collect())
    assert left == {**{f"good{i}": 100 for i in range(9)}, "small": 1, None: 1}
    assert host_rules.accepted(docs).columns == docs.columns
    assert host_rules.accepted(docs.where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2])
def test_groups_equal_brute_force(spark, max_bits):
    draw = random.Random(4)
    center = draw.getrandbits(63)
    # One crowded neighbourhood, whose index lists are long, and fingerprints far from each other.
    prints = [center ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for _ in range(150)]
    prints += [draw.getrandbits(63) - (1 << 62) for _ in range(150)] + [0, 0, 1, -1]
    group = {p: p for p in prints}

    def root(p: int) -> int:
        while group[p] != p:
            p = group[p]
        return p

    distinct = sorted(group)
    for a in distinct:
        for b in distinct:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
                group[root(b)] = root(a)
    first: dict[int, int] = {}
    for number, p in enumerate(prints):
        first.setdefault(root(p), number)
    rows = spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long")
    found = {r.id: r.component_id for r in near_copies.near_groups(rows, "id", max_bits).collect()}
    assert found == {number: first[root(p)] for number, p in enumerate(prints)}


def test_one_document_of_each_group_stays(spark):
    texts = ["the quick brown fox jumps over the lazy dog " * 9] * 30 + ["some other words stand here"] + [None, "", " "]
    docs = documents(spark, texts)
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "").strip() for r in kept.collect()) == sorted({(t or "").strip() for t in texts})
    assert near_copies.without_near_copies(docs.where("doc_id < 0")).count() == 0


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit(docs.where(~language.held_out("doc_id")))
    held = docs.where(language.held_out("doc_id") & F.col("lang").isNotNull())
    found = language.identify(held.select("doc_id", "lang", "text"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    odd = documents(spark, [None, "", "123 !!", "the and of", "x" * 100_000])
    names = {r.doc_id: r.lang_pred for r in language.identify(odd.select("doc_id", "text"), model).collect()}
    assert [names[i] for i in range(3)] == ["und"] * 3 and "und" not in (names[3], names[4])


def test_language_without_labels(spark):
    docs = documents(spark, ["one text", None]).withColumn("lang", F.lit(None).cast("string"))
    assert language.fit(docs) is None
    assert {r.lang_pred for r in language.identify(docs.select("doc_id", "text"), None).collect()} == {"und"}


def test_texts_without_a_letter_go_without_labels_too(spark):
    docs = documents(spark, [None, "", "12 !?", "é", "two words"]).withColumn("lang", F.lit(None).cast("string"))
    left = language.with_known_language(docs)
    assert sorted(r.text for r in left.collect()) == ["two words", "é"] and left.columns == docs.columns


def test_texts_go_for_their_language(spark):
    # Made-up texts: two languages, one text in the other's words, and noise that has letters.
    english, german = "the house and the garden of this old town", "das haus und der garten in dieser alten stadt"
    texts = [f"{english} {i}" for i in range(60)] + [f"{german} {i}" for i in range(60)] + ["x"]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 60, "en").when(F.col("doc_id") < 120, "de"))
    assert {r.doc_id for r in language.with_known_language(docs).collect()} >= set(range(120))
    assert {r.doc_id for r in language.with_known_language(docs, languages=["de"], least=0.6).collect()} == set(range(60, 120))
    model = language.fit(docs)
    sure = {r.doc_id: r.score for r in language.identify(docs.select("doc_id", "text"), model).collect()}
    left = language.with_known_language(docs, least=max(sure.values()) + 0.01)
    assert left.count() == 0
