"""Personal data: the rules against Python's own patterns, and proposals that the rules miss. All data are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest

from farebox.llm import personal_data as module

SCHEMA = "doc_id long, text string, start string, row string"
# The rules as plain patterns.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CARD = "4539578763621486"  # passes the check-digit rule


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fine = {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")), "card": 13 <= len(digits) <= 19 and luhn(digits or "1"), "phone": 9 <= len(digits) <= 15}
            if fine[kind]:
                out.append((module.KINDS.index(kind), m.start(), m.end()))
    return out


def some_texts():
    draw = np.random.default_rng(2)
    pieces = ["a@b.c", "_x@d.e", "@", ".", "+1 (415) 555-0100", "+", CARD, "4539 5787 6362 1486", "1.2.3.4", "256.1.1.1", "0010.2.3.255", "é", "😀", " ", "\n", "-", "7", "word", "12345678", "(at)"]
    odd = ["".join(draw.choice(pieces, draw.integers(1, 12))) for _ in range(600)]
    plain = [f"call +1 (415) 555-{n:04d} now, {CARD} or mail bo{n}@mail.example.org from 10.0.0.{n % 256}" for n in range(120)]
    both = f"so +1 (415) 555-0123 {CARD} it is"  # the rules read the two numbers as one
    return [*odd, *plain, both, None, "", "9" * 20000, "a" * 20000, "x@y.z " * 700, "order 12345678 and 3.5"]


@pytest.fixture(scope="module")
def found(spark):
    texts = some_texts()
    rows = spark.createDataFrame([(k, t, "clashing", "names") for k, t in enumerate(texts)] + [(0, texts[0], "repeated", "row")], SCHEMA)
    result = module.find_personal_data(rows).collect()
    assert len(result) == len(texts) + 1
    return texts, {r.doc_id: r for r in result}


def test_rules_equal_plain_patterns(found):
    texts, got = found
    for k, text in enumerate(texts):
        assert [tuple(s) for s in got[k].base] == plain_spans(text), text[:200]


def test_numbers_that_run_together_are_added(found):
    texts, got = found
    k = next(k for k, t in enumerate(texts) if t and t.startswith("so +1"))
    added = {(module.KINDS[s.kind], texts[k][s.start : s.end]) for s in got[k].spans}
    assert not got[k].base and {("card", CARD), ("phone", "+1 (415) 555-0123")} <= added
    assert all(set(r.base) <= set(r.spans) for r in got.values())
    assert not got[len(texts) - 1].spans


def test_redaction_and_text_form(spark):
    rows = spark.createDataFrame([("é a@b.c, +12 x", [(0, 2, 7), (3, 5, 12)]), ("none", [])], "text string, spans array<struct<kind:int,start:int,end:int>>")
    got = [tuple(r) for r in rows.select(module.redact("text", "spans"), module.show_spans("spans")).collect()]
    assert got == [("é [email][phone] x", "email:2:7,phone:5:12"), ("none", "")]


def test_no_documents(spark):
    assert module.find_personal_data(spark.createDataFrame([], SCHEMA)).collect() == []
