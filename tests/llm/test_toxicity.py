"""Held-out accuracy on made-up rude words, misspelt ones included, and odd rows."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tierline.llm import jobs, toxicity


def made_up(n: int, seed: int):
    """Texts of invented words; half of them hold a few invented insults with changing endings."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8)))
    texts, labels = [], []
    for i in range(n):
        words = [word() for _ in range(draw.randint(5, 200))]
        if i % 2:
            for _ in range(2 + len(words) // 60):
                words.insert(draw.randrange(len(words)), draw.choice(("grumbox", "zwackel")) + word()[:3])
        texts.append(" ".join(words))
        labels.append(i % 2)
    return pa.array(texts), np.array(labels)


def test_unseen_endings_are_recognised():
    model = toxicity.train(*made_up(800, 1))
    texts, labels = made_up(300, 2)
    assert np.mean((model.scores(texts) >= 0.5) == labels) > 0.95


def test_few_toxic_labels_suffice(spark, monkeypatch):
    """One in twenty labels is toxic, and only a part of the labelled texts may train."""
    monkeypatch.setattr(toxicity, "TRAINING_DOCUMENTS", 400)
    texts, labels = made_up(4000, 4)
    take = np.flatnonzero((labels == 0) | (np.arange(4000) % 40 == 1))
    rows = list(zip(take.tolist(), texts.take(pa.array(take)).to_pylist(), labels[take].tolist(), strict=True))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    texts, labels = made_up(300, 5)
    found = model.scores(texts) >= 0.5
    assert found[labels == 1].mean() > 0.5 and found[labels == 0].mean() < 0.05


def test_the_job_catches_rare_toxic_text(spark, tmp_path):
    """One in a hundred labels is toxic; documents without labels are judged as well."""
    texts, labels = made_up(12000, 6)
    take = np.concatenate([np.flatnonzero((labels == 0) | (np.arange(12000) % 200 == 1)), np.arange(300)])
    labels, n = labels[take], len(take) - 300
    ids = np.arange(len(take))
    pq.write_table(pa.table({"doc_id": ids, "text": texts.take(pa.array(take))}), tmp_path / "documents.parquet")
    pq.write_table(pa.table({"doc_id": ids[:n], "toxic": labels[:n]}), tmp_path / "labels.parquet")
    rows = sorted(jobs.toxicity_scores(spark, str(tmp_path)).collect())
    assert [r.doc_id for r in rows] == ids.tolist()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(r.predicted == (r.score >= 0.5) for r in rows)
    found = np.array([r.predicted for r in rows])
    assert found[n:][labels[n:] == 1].mean() > 0.7 and found[labels == 0].mean() < 0.02


def test_limit_equals_a_search_through_all_limits():
    draw = np.random.default_rng(7)
    for share in (0.5, 0.01):
        y = (np.arange(200) % 4 == 0).astype(int)
        x = np.round(draw.normal(2 * y, 1), 1)

        def f1(limit, x=x, y=y, share=share):
            caught, wrong = share * np.mean(x[y == 1] >= limit), (1 - share) * np.mean(x[y == 0] >= limit)
            return 2 * caught / (caught + wrong + share)

        assert np.isclose(f1(toxicity.best_limit(x, y, share)), max(map(f1, x)))


def test_odd_texts_and_labels():
    texts = pa.array([None, "", " !! ", "x", "word " * 100_000])
    for labels in (np.zeros(0, int), np.zeros(5, int), np.ones(5, int), np.array([0, 1, 0, 1, 0])):
        scores = toxicity.train(texts.slice(0, len(labels)), labels).scores(texts)
        assert len(scores) == 5 and ((scores >= 0) & (scores <= 1)).all()
        assert scores[0] == scores[1] == scores[2]


def test_fit_and_score_frames(spark):
    texts, labels = made_up(400, 3)
    rows = [(i, t, int(x), "kept") for i, (t, x) in enumerate(zip(texts.to_pylist(), labels, strict=True))]
    docs = spark.createDataFrame([*rows, (None, None, 0, "kept")], "doc_id long, text string, toxic int, score string")
    marks = docs.select("doc_id", "toxic").union(docs.select("doc_id", "toxic").limit(5))
    model = toxicity.fit(docs.drop("toxic"), marks)
    found = toxicity.scored(docs, model).collect()
    assert len(found) == 401 and np.mean([(r.score >= 0.5) == bool(r.toxic) for r in found]) > 0.95
    left = toxicity.without_toxic(docs, model).collect()
    assert left and {r.score for r in left} == {"kept"} and {r.doc_id for r in left} == {r.doc_id for r in found if r.score < 0.5}
    assert toxicity.scored(docs.limit(0), toxicity.fit(docs.limit(0).drop("toxic"), marks.limit(0))).count() == 0
