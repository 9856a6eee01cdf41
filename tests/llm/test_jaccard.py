"""Groups against comparing all pairs, on given documents and on made-up near copies."""

import os
import random
import re

import pytest

from tierline.llm import jaccard, jobs
from tierline.llm.components import components


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    lists = {}
    for i, s in enumerate(sets):
        for x in s:
            lists.setdefault(x, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for x in s for j in lists[x] if j > i}:
            common = len(s & sets[j])
            if 100 * common >= percent * (len(s) + len(sets[j]) - common):
                parent[top(i)] = top(j)
    groups = {}
    for i, (key, _) in enumerate(rows):
        groups.setdefault(top(i), []).append(key)
    return {key: (len(sets[i]), min(groups[top(i)])) for i, (key, _) in enumerate(rows)}


def near_copies(seed):
    """Made-up texts: copies with some words changed, shared passages, very short texts."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcde") for _ in range(draw.randint(1, 5)))
    texts, passage = [None, "", " \t", "one", "One ", "long " * 5000], " ".join(word() for _ in range(40))
    for _ in range(60):
        base = [word() for _ in range(draw.choice((3, 5, 9, 14, 17, 20, 60, 200)))]
        for _ in range(draw.randint(1, 12)):
            copy = list(base)
            for _ in range(draw.randint(0, 1 + len(base) // 25)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join([*copy, passage] if draw.random() < 0.2 else copy))
    return list(enumerate(texts))


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 60)])
def test_made_up_texts(spark, size, percent):
    rows = near_copies(size)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs, size=size, percent=percent).collect()}
    assert found == brute_force(rows, size, percent)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_given_documents(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    rows = [(r.doc_id, r.text) for r in jobs.table(spark, folder, "documents").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.near_duplicate_groups(spark, folder).collect()}
    assert found == brute_force(rows, 4, 85)


def test_empty_table_and_null_keys(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (None, None)], "doc_id long, text string")
    assert sorted(str(tuple(r)) for r in jaccard.similar_groups(docs).collect()) == ["(3, 1, 3)", "(3, 1, 3)", "(None, 0, None)", "(None, 1, 3)"]
    assert jaccard.similar_groups(docs.limit(0)).count() == 0


def test_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(tuple(r) for r in components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_own_columns_of_any_name_are_kept(spark):
    rows = [(1, "a b c d e f", "x", "y"), (2, "a b c d e f", "x", "y"), (3, "other words", "z", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Key string, component_id string")
    assert sorted(map(tuple, jaccard.one_of_each_group(docs).collect())) == [rows[0], rows[2]]
