"""Edits and hashes against plain string handling; the search against comparing all pairs."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from tierline.llm import fingerprints, jobs


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_edits_and_likeness(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    docs = sorted((r.doc_id, r.text or "") for r in jobs.table(spark, folder, "documents").collect())
    rows = {r.doc_id: r for r in jobs.document_fingerprints(spark, folder).collect()}
    assert len(rows) == len(docs)
    by_text = {}
    for i, (key, text) in enumerate(docs):
        after, cut, row = docs[(i + 1) % len(docs)][1], len(text) // 4, rows[key]
        edited = text[: len(text) - cut] + after[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint and len(row.fingerprint) == 32
        assert (row.n_near is not None) == (key % 100 == 0)
    long = [r for r in rows.values() if r.n_chars > 300]
    assert sum(r.near_edited > r.near_next for r in long) > 0.97 * len(long)


def test_votes_match_plain_counting(spark):
    text = "The quick brown fox and THE quick dog"
    row = fingerprints.fingerprints(spark.createDataFrame([(1, text)], "id long, text string")).first()
    terms = text.lower().split()
    hashed = spark.createDataFrame([(t,) for t in terms], "t string").select("t", F.xxhash64("t").alias("h")).collect()
    votes = [sum((1 if r.h >> i & 1 else -1) * min(len(r.t), 10) for r in hashed) for i in range(64)]
    assert row.high & (1 << 64) - 1 == sum(1 << i for i, v in enumerate(votes) if v > 0)


def test_search_finds_all_within_radius(spark):
    draw = random.Random(2)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    values = []
    for _ in range(40):
        base = draw.getrandbits(128)
        values += [base ^ sum(1 << b for b in draw.sample(range(128), k)) for k in (0, 1, 3, 4, 5, 11, 12)]
    halves = {(signed(v >> 64), signed(v & (1 << 64) - 1)): v for v in values}
    table = spark.createDataFrame(list(halves), "high long, low long")
    for radius in (0, 3, 5, 11):
        found = {(halves[r.high, r.low], halves[r.near_high, r.near_low]) for r in fingerprints.within_radius(table, table, radius).collect()}
        assert found == {(a, b) for a in values for b in values if (a ^ b).bit_count() <= radius}


def test_near_copies_lie_within_the_radius(spark):
    """Stored texts, and copies that share at least 80 % of their five-word runs."""
    draw = random.Random(6)
    docs = jobs.table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents").where("length(text) > 300")
    rows = []
    for i, text in enumerate(r.text for r in docs.select("text").distinct().collect()):
        words = text.split()
        copy = list(words)
        for at in draw.sample(range(len(words)), max(1, len(words) // 50)):
            copy[at] = draw.choice(words)
        runs, copied = ({tuple(w[j : j + 5]) for j in range(len(w) - 4)} for w in (words, copy))
        if len(runs & copied) >= 0.8 * len(runs | copied):
            rows += [(i, 0, text), (i, 1, " ".join(copy))]
    prints = {(r.i, r.side): (r.high, r.low) for r in fingerprints.fingerprints(spark.createDataFrame(rows, "i int, side int, text string")).collect()}
    apart = lambda a, b: sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(a, b))
    numbers = sorted({i for i, _ in prints})
    assert len(numbers) > 50
    assert sum(apart(prints[i, 0], prints[i, 1]) <= fingerprints.RADIUS for i in numbers) >= 0.9 * len(numbers)
    others = [apart(prints[i, 0], prints[j, 0]) for i, j in zip(numbers, numbers[1:])]
    assert sum(bits <= fingerprints.RADIUS for bits in others) <= 0.05 * len(others)


def test_following_keys(spark):
    keys = spark.createDataFrame([(k,) for k in (5, 1, 9, 1)], "key long")
    assert {tuple(r) for r in fingerprints.following(keys).collect()} == {(1, 5), (5, 9), (9, 1)}
    assert fingerprints.following(keys.limit(0)).count() == 0
