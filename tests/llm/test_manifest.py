"""Roots, paths and proofs against a tree built list by list."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tierline.llm import manifest as module
from tierline.llm.manifest import folded, leaf, manifest, siblings


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(nodes):
    """The root of ``nodes``, and for each node its siblings on the way up."""
    found, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(places):
            run = p - p % 8
            found[i] += nodes[run:p] + nodes[p + 1 : run + 8]
        places = [p // 8 for p in places]
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], found


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([plain_leaf(r) for r in groups[g]]) for g in order}
    root, above = plain_tree([trees[g][0] for g in order])
    return sorted(
        (plain_leaf(r), trees[g][0], root, digest(*trees[g][1][i], *above[k])) for k, g in enumerate(order) for i, r in enumerate(groups[g])
    )


def found(spark, rows):
    df = spark.createDataFrame(rows, "id long, lang string, text string, hash string, rank int")
    fields = leaf(F.col("id"), F.col("lang"), F.col("text"))
    return manifest(df, fields, F.col("lang"), F.col("id"), ["id", "text"])


ROWS = {
    "lone row": [(1, "en", "a")],
    "odd rows": [(None, None, None), (1, None, ""), (1, "en", "é"), (1, "en", "é"), (2, "en", None), (None, "en", "x" * 100_000), (3, "", "-")],
    "full and broken runs": [(i, lang, f"text {i}") for lang, n in [("de", 8), ("en", 73), ("es", 9), ("fr", 64), ("it", 65)] for i in range(n)],
    "many groups": [(i, f"l{i % 70}", "") for i in range(150)],
}


@pytest.mark.parametrize("block_levels", [1, 4])
@pytest.mark.parametrize("name", ROWS)
def test_equals_a_plain_tree(spark, monkeypatch, name, block_levels):
    monkeypatch.setattr(module, "BLOCK_LEVELS", block_levels)
    rows = [(*r, "clash", 0) for r in ROWS[name]]
    proofs = found(spark, rows).select("leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256))
    assert sorted(map(tuple, proofs.collect())) == expected(ROWS[name])


def test_only_unchanged_rows_lead_to_the_root(spark):
    rows = [(i, "en" if i % 3 else "fr", f"text {i}", "", 0) for i in range(100)]
    proofs = found(spark, rows)
    changed = leaf(F.col("id"), F.lit("en"), F.col("text"))
    ends = proofs.select("id", (folded(F.col("leaf"), F.col("path")) == F.col("root")).alias("whole"), (folded(changed, F.col("path")) == F.col("root")).alias("claimed"))
    assert all(r.whole and r.claimed == (r.id % 3 != 0) for r in ends.collect())


def test_no_rows(spark):
    assert found(spark, []).collect() == []
