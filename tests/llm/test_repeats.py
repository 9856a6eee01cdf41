"""Removed bytes against counting every string, on given and on made-up texts."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tierline.llm import jobs, repeats


def brute_force(rows):
    size, times = repeats.LENGTH, Counter()
    data = [(key, (text or "").encode()) for key, text in rows]
    for _, d in data:
        times.update(d[i : i + size] for i in range(len(d) - size + 1))
    out = []
    for key, d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if times[d[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        spans = sum(g and not before for g, before in zip(gone, [0, *gone], strict=False))
        out.append((str(key), len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def result(frame):
    return sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in frame.collect())


def test_made_up_texts(spark):
    draw = random.Random(6)
    text = lambda n: "".join(draw.choice("abcdeé ") for _ in range(n))
    shared = [text(n) for n in (199, 200, 201, 260, 400, 900)]
    rows = [(0, None), (1, ""), (2, "a" * 1000), (3, "ab" * 300), (4, "a" * 199), (5, text(5000)), (None, shared[5])]
    for i in range(150):
        parts = [text(draw.randint(0, 300)), draw.choice(shared), text(draw.randint(0, 90)), draw.choice(shared)[draw.randint(0, 150) :]]
        rows.append((10 + i, "".join(parts[: draw.randint(1, 4)])))
    rows += rows[-3:]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert result(repeats.without_repeats(docs)) == brute_force(rows)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_one_passage_in_many_texts_spreads_over_tasks(spark):
    draw = random.Random(8)
    text = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    passage = text(215)
    texts = spark.createDataFrame([(i, text(150) + passage + text(150)) for i in range(400)], "id long, text string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = repeats.repeated_strings(texts).groupBy(F.spark_partition_id()).agg(F.sum("strings")).collect()
    finally:
        spark.conf.unset(setting)
    total = sum(r[1] for r in found)
    assert total >= 400 * 16 and max(r[1] for r in found) < total / 2


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_given_documents(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    rows = [(r.doc_id, r.text) for r in jobs.table(spark, folder, "documents").collect()]
    assert result(jobs.repeated_passages_removed(spark, folder)) == brute_force(rows)
