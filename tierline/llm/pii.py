"""Personal data in free text: patterns propose, checksums confirm, context words score.

Patterns propose spans.  Validators drop e-mail-, address-, card- and
phone-like spans that cannot be real: octets over 255, card numbers that fail
the Luhn check, phone numbers of the wrong length, account numbers that fail
mod 97.  Words shortly before a span raise its score.  A social security number
has no checksum, so it counts only next to such a word.

Positions are code points, the end exclusive.  Null counts as empty text.
Matches of one kind never overlap; different kinds may.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A digit run starts where no digit precedes it, so long runs are read once.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT_HEAD = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
_ACCOUNT_REST = re.compile(r"(?: ?[A-Z0-9]){11,30}")
_ALPHANUMERIC = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
# Characters of an account number by country.
_ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "GI IL IQ OM SO TL", 24: "AD AE CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile(r"[^0-9]")

CONTEXT_CHARS = 40
# Whole words: "basically" does not speak of a call.
_CONTEXT = {
    kind: re.compile(rf"(?<![a-z])(?:{words})(?![a-z])", re.I)
    for kind, words in {
        "email": "e?mails?|contact|write to|courriel|correo",
        "ip": "ip|address|server|host|login",
        "card": "cards?|visa|credit|payments?|(?:kredit)?karte|carte|tarjeta",
        "phone": "(?:tele)?phone|call(?:s|ed|ing)?|tel|mobile|fax|contact",
        "iban": "iban|account|bank|konto|compte|cuenta",
        "ssn": "ssn|social security|tax id",
    }.items()
}
# Score without and with a context word; a social security number needs one.
_SCORES = {"email": (0.9, 1.0), "ip": (0.6, 0.9), "card": (0.8, 1.0), "phone": (0.7, 0.95), "iban": (0.9, 1.0), "ssn": (0.0, 0.85)}


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(d // 5 + 2 * d % 10 for d in map(int, digits[-2::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number passes its mod-97 check."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, which may stand among other words of capitals and digits.

    Any end of a word may end the number; the country's own length goes before others.
    """
    done = 0
    for head in _ACCOUNT_HEAD.finditer(text):
        start = head.start()
        rest = _ACCOUNT_REST.match(text, head.end()) if start >= done else None
        if not rest:
            continue
        ends = [e for e in range(start + 15, rest.end() + 1) if text[e - 1] != " " and text[e : e + 1] not in _ALPHANUMERIC]
        numbers = [(text[start:e].replace(" ", ""), e) for e in ends]
        valid = [(len(n) == _ACCOUNT_LENGTHS.get(n[:2]), e) for n, e in numbers if len(n) >= 15 and mod_97(n)]
        if valid:
            done = max(valid)[1]
            yield start, done


def _validated(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start() <= 37:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield "card", m.start(), m.end()
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            yield "phone", m.start(), m.end()
    for start, end in _accounts(text):
        yield "iban", start, end
    for m in _SSN.finditer(text):
        yield "ssn", m.start(), m.end()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Confirmed spans of ``text`` by start, then kind: kind, start, end, score."""
    if not text:
        return []
    found = []
    for kind, start, end in _validated(text):
        near = _CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
        score = _SCORES[kind][near is not None]
        if score > 0:
            found.append((kind, start, end, score))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float32())])
SPANS = "array<struct<kind:string,start:int,end:int,score:float>>"


def _texts(batch: pa.RecordBatch) -> Iterator[str | None]:
    return (value.as_py() for value in batch["text"])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            [dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(t)] for t in _texts(batch)
        ]
        columns = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*[batch[c] for c in columns], pa.array(rows, pa.list_(_SPAN))], names=[*columns, "spans"]
        )


def personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``key`` and the confirmed ``spans`` of every row, in order; repeated rows stay."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(_find, f"key {kind}, spans {SPANS}").withColumnRenamed("key", key)


def redact(text: str | None) -> str | None:
    """``text`` with each confirmed span replaced by its kind in brackets.

    Overlapping spans become one replacement, named for the first of them.
    """
    spans = find_spans(text)
    if not spans:
        return text
    parts, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with personal data in ``text`` replaced; null stays null."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            new = pa.array([redact(value.as_py()) for value in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), new)

    return docs.mapInArrow(rewrite, docs.schema)


def span_list(spans: F.Column) -> F.Column:
    """Spans as one string: ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
