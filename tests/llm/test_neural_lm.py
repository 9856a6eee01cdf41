"""Unigram scores against plain counting; the network's probabilities add up and beat unigrams on unseen text."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tierline.llm import jobs, neural_lm


def plain_tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize("sent", [1 << 17, 100])
def test_counts_and_gain(spark, size, sent, monkeypatch):
    monkeypatch.setattr(neural_lm, "SENT_COUNTS", sent)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    docs = jobs.table(spark, folder, "documents").collect()
    fold = lambda d: 0 if d is None else zlib.crc32(str(d).encode()) % 5
    counts = Counter(t for r in docs if fold(r.doc_id) != 1 for t in plain_tokens(r.text))
    n, bottom = sum(counts.values()), math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    expected = []
    for r in docs:
        own = plain_tokens(r.text)
        base = sum(math.log10(counts[t] + 0.5) - bottom for t in own)
        expected.append((r.doc_id or -1, len(own), sum(t in counts for t in own), n, round(base, 4)))
    rows = jobs.language_model_scores(spark, folder).collect()
    found = [(r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows]
    assert sorted(x[:4] for x in found) == sorted(x[:4] for x in expected)
    assert np.allclose(sorted(x[4] for x in found), sorted(x[4] for x in expected), atol=1e-3)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_class_probabilities_add_up():
    network = neural_lm.Network.new(np.full(neural_lm.CLASSES, 1 / neural_lm.CLASSES))
    every = np.arange(neural_lm.CLASSES)
    before = np.full((neural_lm.CONTEXT, len(every)), 3)
    assert abs(np.exp(neural_lm.log_probabilities(network, every, before)).sum() - 1) < 1e-4


def test_empty_and_null_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a")], "doc_id long, text string")
    for training in (docs, docs.limit(0)):
        counts = neural_lm.word_counts(training)
        known = neural_lm.summarise(counts)
        rows = neural_lm.scored(docs, counts, known, neural_lm.train(training, known), ["doc_id"]).collect()
        assert sorted(r.n_tokens for r in rows) == [1, 1, 2] and all(r.score < 0 for r in rows)
