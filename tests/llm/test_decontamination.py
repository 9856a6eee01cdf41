"""Near copies of benchmark items are found, clean texts are not; made-up texts."""

import random
import time
from collections import Counter

import numpy as np

from tierline.llm import decontamination


def test_planted_passages(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7)))
    text = lambda n: [word() for _ in range(n)]
    items = [text(n) for n in (3, 5, 15, 40, 59, 200)]
    docs, expected = [(0, None), (1, ""), (2, " ".join(text(3000)))], set()
    for i, item in enumerate(items):
        for change in range(3):
            copy = list(item)
            if change and len(item) > 50:
                copy[len(copy) // 2] = "changed"
            if change == 2:
                copy = [w.upper() + draw.choice(("", ",", "!\n")) for w in copy]
            docs.append((len(docs), " ".join([*text(30), *copy, *text(50)])))
            expected.add((docs[-1][0], i))
    docs.append((len(docs), " ".join([*text(9), *items[4][:30], *text(9)])))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (99, None), (98, "--")], "item_id long, text string")
    found = decontamination.leaks(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(r.similarity >= 0.8 and r.first_word in range(29, 32) for r in found)
    assert decontamination.leaks(frame, benchmark.limit(0)).count() == decontamination.leaks(frame.limit(0), benchmark).count() == 0


def test_several_scans_find_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "x one two three four five six y"), (2, "seven eight nine ten eleven twelve")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four five six"), (2, "seven eight nine ten eleven twelve")], "item_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 1)
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, items).collect()} == {(1, 1), (2, 2)}


def test_equals_a_comparison_of_all_windows(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    items = [draw.choices(words, k=draw.choice((6, 12, 30, 31, 80))) for _ in range(60)]
    docs = []
    for i in range(300):  # copies with so many words changed that about half still count
        copy = list(draw.choice(items))
        for at in draw.sample(range(len(copy)), round(len(copy) * draw.random() / 20)):
            copy[at] = draw.choice(words)
        docs.append((i, [*draw.choices(words, k=draw.randint(0, 40)), *copy, *draw.choices(words, k=9)]))
    runs = lambda t: Counter(tuple(t[i : i + 5]) for i in range(len(t) - 4))
    expected, asked = set(), [runs(item) for item in items]
    for key, doc in docs:
        for size in {len(item) for item in items}:
            windows = [runs(doc[i : i + size]) for i in range(len(doc) - size + 1)]
            expected |= {(key, n) for n, item in enumerate(asked) for w in windows if decontamination.similarity(w, item) >= 0.8}
    frames = [spark.createDataFrame([(k, " ".join(t)) for k, t in rows], f"{name} long, text string") for rows, name in ((docs, "doc_id"), (enumerate(items), "item_id"))]
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(*frames).collect()}
    assert found == expected and 100 < len(expected) < 300


def test_the_index_finds_all_within_the_radius_in_about_the_same_time():
    random_bits = np.random.default_rng(1)
    prints = random_bits.integers(0, 1 << 16, (20_000, 16), dtype=np.uint16)
    for i in range(0, 400, 2):  # a neighbour at a distance around the radius
        flips = np.zeros(256, np.uint8)
        flips[random_bits.choice(256, 55 + i % 16, replace=False)] = 1
        prints[i + 1] = prints[i] ^ np.packbits(flips).view(np.uint16)
    seconds = []
    for n in (400, 20_000):
        index, start = decontamination.Fingerprints(prints[:n]), time.perf_counter()
        found = [index.within_radius(p).tolist() for p in prints[:400]]
        seconds.append(time.perf_counter() - start)
        far = np.bitwise_count(prints[:400, None] ^ prints[None, :n]).sum(2, dtype=int)
        assert found == [np.flatnonzero(row <= decontamination.RADIUS).tolist() for row in far]
    assert seconds[1] < 5 * seconds[0]


def test_columns_of_any_name_come_back(spark):
    docs = spark.createDataFrame([(1, "one two three four five six", "k", "n"), (None, "seven", "k", "n")], "doc_id long, text string, _key string, name string")
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.without_leaks(docs, items).collect()] == [(None, "seven", "k", "n")]
