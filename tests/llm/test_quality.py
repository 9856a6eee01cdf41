"""Held-out text of the trusted kind is kept, noise is not; perplexities equal those of a plain model."""

import math
import os
import random
from collections import Counter
from contextlib import contextmanager
from itertools import pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from tierline.llm import quality
from tierline.llm.hashing import text_chunks, words


@pytest.fixture(scope="module")
def texts():
    """Made-up prose that chains a few words, and noise of invented ones."""
    draw = random.Random(9)
    vocabulary = ["".join(draw.choice("abcdefg") for _ in range(4)) for _ in range(60)]
    after = {w: draw.sample(vocabulary, 4) for w in vocabulary}

    def prose():
        out = [draw.choice(vocabulary)]
        while len(out) < 80:
            out.append(draw.choice(after[out[-1]]))
        return " ".join(out)

    noise = lambda: " ".join("".join(draw.choice("xyz%!") for _ in range(6)) for _ in range(80))
    return [prose() if i % 4 else noise() for i in range(400)]


def test_noise_is_dropped(spark, texts):
    docs = spark.createDataFrame([*((i, "en", t) for i, t in enumerate(texts)), (900, None, None), (901, "xx", "")], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 3)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.judged(docs, labels).collect()}
    assert len(rows) == 402 and not rows[900].keep and not rows[901].keep and rows[900].perplexity is None
    assert np.mean([rows[i].keep for i in range(400) if i % 4]) > 0.85
    assert not any(rows[i].keep for i in range(0, 400, 4))
    assert not any(r.keep for r in quality.judged(docs, labels.limit(0)).collect())
    assert quality.judged(docs.limit(0), labels).count() == 0


def plain_perplexities(trusted, texts):
    """Interpolated modified Kneser-Ney over word pairs, counted in dictionaries."""
    marked = lambda text: ["<s>", *text.lower().split(), "</s>"]
    pairs = Counter(p for t in trusted if t.split() for p in pairwise(marked(t)))
    after = Counter(b for _, b in pairs)

    def discount(counts):
        t = [sum(n == i for n in counts.values()) + 1 for i in range(1, 5)]
        y = t[0] / (t[0] + 2 * t[1])
        return lambda n: min(max(min(n, 3) - (min(n, 3) + 1) * y * t[min(n, 3)] / t[min(n, 3) - 1], 0.1), min(n, 3) - 0.1)

    d1, d2, total = discount(after), discount(pairs), len(pairs)
    floor = sum(map(d1, after.values())) / total / (len(after) + 1)
    n_context, taken = Counter(), Counter()
    for (a, _), n in pairs.items():
        n_context[a] += n
        taken[a] += d2(n)

    def probability(a, b):
        low = (after[b] - d1(after[b])) / total + floor if b in after else floor
        if a not in n_context:
            return low
        high = (pairs[a, b] - d2(pairs[a, b])) / n_context[a] if (a, b) in pairs else 0.0
        return high + taken[a] / n_context[a] * low

    logs = [[math.log(probability(a, b)) for a, b in pairwise(marked(t))] if t and t.split() else [] for t in texts]
    return [math.exp(-sum(x) / len(x)) if x else None for x in logs]


@pytest.mark.parametrize("sent", [0, 50, 1 << 20])
def test_perplexities_equal_a_plain_model(spark, texts, monkeypatch, sent):
    """However many terms are sent to the tasks instead of joined."""
    monkeypatch.setattr(quality, "SENT", sent)
    trusted = [*texts[1:200:2], "", " "]
    asked = [*texts[200:260], texts[1], texts[1], texts[1].upper(), None, "", "unseen", f"{texts[2]} unseen {texts[3]}"]
    model = quality.train(spark.createDataFrame([(t,) for t in trusted], "text string"))
    rows = quality.perplexities(spark.createDataFrame(list(enumerate(asked)), "i int, text string"), model).collect()
    assert len(rows) == len(asked)
    expected = plain_perplexities(trusted, asked)
    for r in rows:
        assert r.perplexity == (expected[r.i] if expected[r.i] is None else pytest.approx(expected[r.i], rel=1e-6))


def test_row_places_add_nothing(spark, texts):
    """A text whose terms are all sent to the tasks has nothing to join, wherever its row stands."""
    known = texts[1:4]
    model = quality.train(spark.createDataFrame([(t,) for t in known], "text string"))
    asked = spark.createDataFrame(list(enumerate(known)), "i int, text string").coalesce(1)
    rows = {r.i: r.perplexity for r in quality.perplexities(asked, model).collect()}
    assert [rows[i] for i in range(3)] == pytest.approx(plain_perplexities(known, known), rel=1e-6)


def test_disk_holds_one_part_of_the_lookups(spark, texts, monkeypatch):
    """Documents are looked up in parts of about as many rows, and the counts of pairs are gone once their values are stored."""
    parts, removed, stored, scratch = [], [], quality.stored, quality.scratch

    def seen(df, name):
        out = stored(df, name)
        if name == "perplexities":
            parts.append(out.count())
        return out

    @contextmanager
    def followed(df, name):
        with scratch(df, name) as out:
            removed.extend(urlparse(f).path for f in out.inputFiles())
            assert removed and all(map(os.path.exists, removed))
            yield out

    monkeypatch.setattr(quality, "stored", seen)
    monkeypatch.setattr(quality, "scratch", followed)
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(1, 400, 4)], "doc_id long, quality int")
    assert quality.judged(docs, labels).count() == sum(parts) == 400
    assert max(parts) < 400 / 4
    assert not any(map(os.path.exists, removed))


def test_pairs_stay_within_texts(spark):
    _, data, offsets = next(text_chunks(pa.array(["a b", "", "a"])))
    marked, pairs, first = quality.chains(data, offsets)
    a, b = words(data, offsets).hashes[:2].tolist()
    assert marked.tolist() == [1, a, b, 2, 1, a, 2] and first.tolist() == [0, 4, 4, 7]
    assert (pairs == 0).tolist() == [False, False, False, True, False, False, True] and pairs[0] == pairs[4]
    columns = spark.createDataFrame([(int(x), int(y)) for x, y in pairwise(marked.view(np.int64))], "a long, b long")
    hashes = [r[0] for r in columns.select(quality.pair_hash("a", "b")).collect()]
    assert [hashes[i] for i in (0, 1, 2, 4, 5)] == pairs.view(np.int64)[[0, 1, 2, 4, 5]].tolist()
