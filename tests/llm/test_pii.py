"""Spans against plain patterns; validators; rewriting.  All personal data here is made up for the tests."""

import hashlib
import os
import re

import pytest

from tierline.llm import jobs, pii

# Made up: separators that touch, invalid parts, very long runs.
TEXTS = [
    None,
    "",
    "mail a@b.c_d@e.f.g now, @x.y a@b @@ a@@b.co +%a@-.-",
    "1.2.3.4.5.6.7.8 999.1.1.1 01.002.0003.255 1.2.3 1..2.3.4",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111  1111",
    "+1 (555) 010-9999 +44 20 +49(0)30-1234567. +1234567890123456",
    "é 4111111111111111 ü a@b.cd",
    "IBAN GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32",
    "ssn 123-45-6789 but not 123-45-6789-0",
    "7" * 50_000 + "." + "a" * 50_000,
]


def plain(text):
    """The four base kinds, each by one plain pattern and a check."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and pii.luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    found = [(m.start(), i, k, m.end()) for i, (k, (p, ok)) in enumerate(kinds.items()) for m in re.finditer(p, text) if ok(m[0])]
    return [(k, s, e) for s, _, k, e in sorted(found)]


def test_base_spans_match_plain_patterns():
    for text in TEXTS[:-1]:
        found = [s[:3] for s in pii.find_spans(text) if s[0] in ("email", "ip", "card", "phone")]
        assert found == plain(text or "")


def test_long_runs_end_soon():
    assert pii.find_spans(TEXTS[-1]) == []


@pytest.mark.parametrize("number, valid", [("79927398713", True), ("79927398710", False), ("0", True)])
def test_luhn(number, valid):
    assert pii.luhn(number) is valid


def test_checksums_and_context_decide():
    assert [s[0] for s in pii.find_spans(TEXTS[7])] == ["iban"]
    assert [s[0] for s in pii.find_spans(TEXTS[8])] == ["ssn"]
    assert pii.find_spans("123-45-6789") == []
    plain_score, near_score = (pii.find_spans(t)[0][3] for t in ("x 4111111111111111", "visa 4111111111111111"))
    assert near_score > plain_score


@pytest.mark.parametrize(
    "before, number, after",
    [
        ("", "DE89 3704 0044 0532 0130 00", " BIC COBADEFFXXX"),
        ("", "DE89370400440532013000", " EUR 50"),
        ("REF AB12 ", "GB82 WEST 1234 5698 7654 32", " OR CALL"),
        ("NO93 ", "NO93 8601 1117 947", " 2024 NOK 7"),
        ("", "XX89 1234 5678 9012", " A"),
    ],
)
def test_account_numbers_among_capitals_and_digits(before, number, after):
    """Example account numbers from public documentation, and one of a made-up country."""
    found = [s[1:3] for s in pii.find_spans(before + number + after) if s[0] == "iban"]
    assert found == [(len(before), len(before) + len(number))]


def test_rewriting_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in pii.redacted(docs).collect()}
    assert len(rows) == len(TEXTS) and rows[0].text is None and rows[1].text == "" and rows[6].spans == "x"
    assert rows[6].text == "é [CARD] ü [EMAIL]"
    assert pii.redacted(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_every_document(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    texts = [(r.doc_id, r.text) for r in jobs.table(spark, folder, "documents").collect()]
    expected = []
    for doc, text in texts:
        joined = ",".join(f"{k}:{s}:{e}" for k, s, e in plain(text or ""))
        expected.append((str(doc), hashlib.sha256(joined.encode()).hexdigest()))
    found = [(str(r.doc_id), r.base_sha256) for r in jobs.personal_data_spans(spark, folder).collect()]
    assert sorted(found) == sorted(expected)


def test_context_words_are_whole_words():
    """Made-up phone number."""
    scores = [pii.find_spans(f"{before} +1 555 010 0199 00")[0][3] for before in ("Basically", "Call", "telephone:")]
    assert scores == [0.7, 0.95, 0.95]
