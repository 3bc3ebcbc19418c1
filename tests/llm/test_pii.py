"""Personal data: spans against plain Python patterns and checks.  All numbers and addresses are made up for the tests."""

import random
import re
import time

from cardlens.llm import pii
from tests.llm.tables import documents

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
BASE = ("email", "ip", "card", "phone")


def luhn(number):
    total = 0
    for i, d in enumerate(reversed(number)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    spans += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return [(start, BASE[kind], end) for start, kind, end in sorted(spans)]


def found(spark, texts):
    rows = pii.find_pii(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    return {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"]] for r in rows}


def test_base_kinds_match_plain_patterns(spark):
    dice = random.Random(11)
    parts = ["a@b.c", "@", ".", "x_y", "-", " ", "1.2.3.4", "256.1.1.1", "0255.000.1.2", "4111 1111 1111 1111", "41111111-11111111", "7",
             "+1 (212) 555-0100", "+", "(", "é", "😀", "\n", "79927398713000", "00", "%", "a.b@c-d.e-f.g", "5500005555555559", "+49.30.1234567"]
    texts = ["".join(dice.choices(parts, k=dice.randrange(1, 14))) for _ in range(3000)]
    texts += [None, "", "a@b.c_d@e.f@g.h", "1.2.3.4.5.6.7.8", "1 1-1  4111111111111111", "+1............. 2", "4" * 40]
    result = found(spark, texts)
    for i, text in enumerate(texts):
        assert [s for s in result[i] if s[1] in BASE] == expected(text or ""), text


def test_very_long_texts(spark):
    """Patterns that backtrack would take hours here."""
    pair = "a@b.c 10.0.0.1 "
    cases = [("1 " * 200_000, []), ("a" * 400_000, []), ("+1" + "." * 300_000, []), ("a." * 200_000 + "@", []),
             ("x@y" + ".z" * 100_000, [(0, "email", 200_003)]), ("9" * 100_000 + " a@b.c", [(100_001, "email", 100_006)]),
             (pair * 3000, [s for i in range(0, 3000 * len(pair), len(pair)) for s in ((i, "email", i + 5), (i + 6, "ip", i + 14))])]
    result = found(spark, [text for text, _ in cases])
    for i, (_, spans) in enumerate(cases):
        assert result[i] == spans, i


def test_time_grows_with_the_number_of_spans(spark):
    def seconds(count):
        docs = documents(spark, ["a@b.c 10.0.0.1 DE89370400440532013000, " * (count // 3)])
        start = time.perf_counter()
        (row,) = pii.redact_documents(docs).collect()
        assert row["text"] == "[EMAIL] [IP] [IBAN], " * (count // 3)
        return time.perf_counter() - start

    seconds(3000)
    assert seconds(120_000) < 3 * seconds(60_000) + 1


def test_account_numbers_and_context(spark):
    texts = ["Account GB82 WEST 1234 5698 7654 32 is ours", "GB82WEST12345698765433", "my SSN: 123-45-6789", "part 123-45-6789"]
    rows = {r["doc_id"]: r["spans"] for r in pii.find_pii(documents(spark, texts)).collect()}
    assert [(s["kind"], s["value"]) for s in rows[0]] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert rows[1] == []
    assert [(s["kind"], s["value"]) for s in rows[2]] == [("id", "123-45-6789")]
    assert rows[3] == []


def test_account_numbers_before_other_words(spark):
    number, spaced, other = "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    cases = [(f"{number} The end", [number]), (f"{spaced} BIC COBADEFFXXX", [spaced]), (f"{spaced} 5 items", [spaced]),
             (f"{spaced} {other} {number}", [spaced, other, number]), (f"AB12 {spaced} A", [spaced]), (f"é😀 {spaced}, {other}.", [spaced, other]),
             (f"{number}x", []), (f"{number}X", []), (f"x{number}", []), (f"{number} " + "A1 " * 40, [number])]
    for r in pii.find_pii(documents(spark, [text for text, _ in cases])).collect():
        text, numbers = cases[r["doc_id"]]
        accounts = [s for s in r["spans"] if s["kind"] == "iban"]
        assert [s["value"] for s in accounts] == numbers == [text[s["start"]:s["end"]] for s in accounts], text


def test_context_on_either_side(spark):
    texts = ["my SSN is 123-45-6789", "123-45-6789 is my SSN", "123-45-6789" + " -" * 30 + " SSN", "SSN" + " -" * 30 + " 123-45-6789"]
    assert found(spark, texts) == {0: [(10, "id", 21)], 1: [(0, "id", 11)], 2: [], 3: []}


def test_redaction_keeps_rows_and_columns(spark):
    texts = ["write to a@b.example or +1 212 555 0100.", None, "", "nothing", "1.2.3.4", "9@1.2.3.4"]
    docs = documents(spark, texts, ids=[1, 2, 2, None, 5, 6])
    redacted = pii.redact_documents(docs)
    assert redacted.schema.simpleString() == docs.schema.simpleString()
    rows = sorted((r["text"] or "", r["n_chars"], r["key"]) for r in redacted.collect())
    assert [(t, n) for t, n, _ in rows] == [(t, len(t)) for t in sorted(["write to [EMAIL] or [PHONE].", "", "", "nothing", "[IP]", "[EMAIL]"])]
    assert {k for _, _, k in rows} == {"k"}
    assert redacted.where("false").count() == 0 == pii.redact_documents(docs.limit(0)).count()
