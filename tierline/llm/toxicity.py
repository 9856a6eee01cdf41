"""Toxicity of documents from averaged subword vectors and a linear softmax.

A word is the bag of its character n-grams, so a misspelt or inflected word
shares most of its vector with the word it comes from.  The vectors of a
passage's words are averaged and classified; vectors and softmax are trained
together.  A document is as toxic as its most toxic passage, since a few words
decide and would drown in the average of a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tierline.llm.columns import unused
from tierline.llm.hashing import NOT_ALPHANUMERIC, text_chunks, window_hashes, words

GRAM_SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 8
PASSAGE_WORDS = 12
#: At most so many labelled documents train the classifier, half of them toxic if there are enough.
TRAINING_DOCUMENTS = 4000
STEPS = 100
#: In the first steps all passages of a toxic document count as toxic.
WARM_STEPS = 30
#: N-grams of fewer passages count only if they are far more frequent in toxic documents.
RARE_PASSAGES = 30
#: Each part of the training documents is scored by a model of the others, to find where toxic begins.
PARTS = 3
SCALE = 32.0
RATE = 0.1
DECAY = 5e-6


@dataclass
class Bags:
    """Passages as bags of words, words as bags of n-gram buckets."""

    passage: np.ndarray  # of each distinct word in a passage
    word: np.ndarray
    share: np.ndarray  # of the passage's words
    document: np.ndarray  # of each passage
    gram: np.ndarray
    first_gram: np.ndarray  # of each word, and the end
    name: np.ndarray  # the hash of each distinct word


def _grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-gram buckets of the given words, each between two boundary marks; the whole word counts too."""
    lengths = ends - starts + 2
    first = np.concatenate([[0], np.cumsum(lengths)])
    source = np.arange(first[-1]) + np.repeat(starts - 1 - first[:-1], lengths)
    marked = data[np.clip(source, 0, len(data) - 1)]
    marked[first[:-1]], marked[first[1:] - 1] = ord("<"), ord(">")
    owner = np.repeat(np.arange(len(starts)), lengths)
    owners, buckets = [], []
    for size in GRAM_SIZES:
        h = window_hashes(marked, size)
        inside = owner[: len(h)] == owner[size - 1 :][: len(h)]
        owners.append(owner[: len(h)][inside])
        buckets.append((h[inside] % np.uint64(BUCKETS)).astype(np.int32))
    # Words shorter than an n-gram still have one bucket of their own.
    owners.append(np.arange(len(starts)))
    code = np.add.reduceat(marked.astype(np.int64) * (np.arange(len(marked)) - np.repeat(first[:-1], lengths) + 7) ** 3, first[:-1])
    buckets.append((code % BUCKETS).astype(np.int32))
    owner, bucket = np.concatenate(owners), np.concatenate(buckets)
    order = np.argsort(owner, kind="stable")
    return bucket[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(starts)))])


def bags(data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) -> Bags | None:
    """Cut each text into passages of ``PASSAGE_WORDS`` words; None if there are no words.

    Words whose hashes are ``known`` get no n-grams.
    """
    found = words(data, offsets, NOT_ALPHANUMERIC)
    if not len(found.hashes):
        return None
    counts = np.diff(found.first)
    passages = -(-counts // PASSAGE_WORDS)
    first_passage = np.concatenate([[0], np.cumsum(passages)])
    document = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(document)) - found.first[document]
    passage = first_passage[document] + place // PASSAGE_WORDS
    name, example, word = np.unique(found.hashes, return_index=True, return_inverse=True)
    both, times = np.unique(passage * len(example) + word, return_counts=True)
    of, size = both // len(example), np.bincount(passage)
    word = both % len(example)
    new = example if known is None else example[~np.isin(name, known)]
    gram, first_gram = _grams(found.data, found.starts[new], found.ends[new]) if len(new) else (np.zeros(0, np.int32), np.zeros(1, int))
    return Bags(of, word, times / size[of], np.repeat(np.arange(len(counts)), passages), gram, first_gram, name)


def all_bags(texts: pa.Array) -> Bags | None:
    """The bags of many texts, built piece by piece; each distinct word's n-grams are held once."""
    parts: list[tuple[np.ndarray, ...]] = []
    names, passages = np.zeros(0, np.uint64), 0
    for row, data, offsets in text_chunks(texts):
        found = bags(data, offsets, names)
        if found:
            new = found.name[~np.isin(found.name, names)]
            parts.append((found.passage + passages, found.name[found.word], found.share, found.document + row, found.gram, np.diff(found.first_gram)))
            names, passages = np.concatenate([names, new]), passages + len(found.document)
    if not parts:
        return None
    passage, hashes, share, document, gram, sizes = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.argsort(names)
    word = order[np.searchsorted(names, hashes, sorter=order)]
    return Bags(passage, word, share, document, gram, np.concatenate([[0], np.cumsum(sizes)]), names)


def _highest(values: np.ndarray, document: np.ndarray, documents: int) -> np.ndarray:
    """The highest value of each document's passages; -inf without any."""
    top = np.full(documents, -np.inf)
    np.maximum.at(top, document, values)
    return top


@dataclass
class Classifier:
    """``weights`` holds, for each bucket, its vector times the softmax's weights."""

    weights: np.ndarray
    slope: float
    bias: float
    empty: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probabilities of being toxic; texts without words get the share of toxic training texts."""
        logit = self.slope * self.evidence(texts) + self.bias
        return np.where(np.isfinite(logit), 1 / (1 + np.exp(-np.clip(logit, -50, 50))), self.empty)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Each text's most toxic passage; -inf for texts without words."""
        out = np.empty(len(texts))
        for row, data, offsets in text_chunks(texts):
            n = len(offsets) - 1
            top, found = np.full(n, -np.inf), bags(data, offsets)
            if found:
                by_word = np.add.reduceat(self.weights[found.gram], found.first_gram[:-1]) / np.diff(found.first_gram)
                mean = np.bincount(found.passage, by_word[found.word] * found.share, len(found.document))
                top = _highest(mean, found.document, n)
            out[row : row + n] = top
        return out


def train(texts: pa.Array, labels: np.ndarray, toxic_share: float | None = None) -> Classifier:
    """Fit vectors and softmax on all texts, and set 0.5 where it decides best.

    Each part of the texts is scored by a model of the other parts.  These scores
    give the slope, and the limit with the best F1 (the mean of recall and precision)
    becomes 0.5.  ``toxic_share`` is the share of toxic texts where the model will be
    used, by default that of ``labels``.
    """
    part = np.where(labels == 1, np.cumsum(labels == 1), np.cumsum(labels != 1)) % PARTS
    x = np.full(len(labels), -np.inf)
    for i in range(PARTS):
        held = part == i
        model = _fit(texts.filter(pa.array(~held)), labels[~held])
        x[held] = model.evidence(texts.filter(pa.array(held))) + model.bias
    model = _fit(texts, labels)
    if toxic_share is not None:
        model.empty = toxic_share
    x, y = x[np.isfinite(x)], labels[np.isfinite(x)]
    if len(set(y.tolist())) < 2 or x.std() == 0:
        return model
    limit = best_limit(x, y, y.mean() if toxic_share is None else toxic_share)
    spread = x.std()
    design = np.stack([(x - limit) / spread, np.ones(len(x))], 1)
    fitted = np.array([1.0, 0.0])
    for _ in range(50):  # Newton's method, with a weak pull to a slope of one
        p = 1 / (1 + np.exp(-np.clip(design @ fitted, -50, 50)))
        gradient = design.T @ (p - y) + 0.1 * (fitted - [1.0, 0.0])
        step = np.linalg.solve((design.T * (p * (1 - p) + 1e-6)) @ design + 0.1 * np.eye(2), gradient)
        fitted -= step / max(1.0, np.abs(step).max())
    slope = max(fitted[0] / spread, 1e-6)
    return Classifier(model.weights, slope, slope * (model.bias - limit), model.empty)


def best_limit(x: np.ndarray, y: np.ndarray, share: float) -> float:
    """The limit on ``x`` with the best F1 for labels ``y`` if ``share`` of all texts were toxic."""
    order = np.argsort(-x, kind="stable")
    x, y = x[order], y[order] == 1
    caught = np.cumsum(y) / y.sum() * share
    wrong = np.cumsum(~y) / (~y).sum() * (1 - share)
    f1 = 2 * caught / (caught + wrong + share)
    f1[:-1][x[:-1] == x[1:]] = 0
    best = int(np.argmax(f1))
    return float((x[best] + x[min(best + 1, len(x) - 1)]) / 2)


def _fit(texts: pa.Array, labels: np.ndarray, seed: int = 1) -> Classifier:
    """Fit vectors and softmax by Adam.

    A document's loss is that of its most toxic passage as the model stands, so
    the harmless passages of toxic documents don't blur the vectors.
    """
    share = float(np.mean(labels)) if len(labels) else 0.0
    found = all_bags(texts)
    if found is None or share in (0.0, 1.0):
        return Classifier(np.zeros(BUCKETS, np.float32), 1.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))), share)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 1, DIMENSIONS).astype(np.float32)
    bias = float(np.log(share / (1 - share)))
    sizes = np.diff(found.first_gram)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    toxic = labels[found.document] == 1
    # N-grams that few passages have tell little about other texts, unless toxic texts share them.
    spread = np.bincount(found.gram, np.bincount(found.word, minlength=len(sizes))[owner], BUCKETS)
    in_toxic = np.bincount(found.word, toxic[found.passage], len(sizes))
    in_toxic = np.bincount(found.gram, in_toxic[owner], BUCKETS)
    expected = spread * toxic.mean()
    telling = (in_toxic >= 3) & (in_toxic - expected > 4 * np.sqrt(expected))
    common = (spread >= RARE_PASSAGES) | telling
    vectors[~common] = 0
    kept = common[found.gram]
    owner, gram = owner[kept].astype(np.int64), found.gram[kept].astype(np.int64)
    del kept
    found.gram = found.gram[:0]
    moments = [np.zeros_like(vectors), np.zeros_like(vectors), np.zeros_like(softmax), np.zeros_like(softmax)]
    for step in range(1, STEPS + 1):
        # Averages and softmax are linear, so each n-gram's share of the logit is one number.
        by_word = np.bincount(owner, (vectors @ softmax)[gram], len(sizes)) / sizes
        logit = SCALE * np.bincount(found.passage, by_word[found.word] * found.share, len(toxic)) + bias
        top = _highest(logit, found.document, len(labels))
        chosen = ~toxic | (logit == top[found.document]) | (step <= WARM_STEPS)
        error = np.where(chosen, 1 / (1 + np.exp(-np.clip(logit, -50, 50))) - toxic, 0) / len(labels)
        bias -= 2.0 * float(error.sum())
        per_word = np.bincount(found.word, SCALE * error[found.passage] * found.share, len(sizes)) / sizes
        per_gram = np.bincount(gram, per_word[owner], BUCKETS).astype(np.float32)
        g_softmax = vectors.T @ per_gram
        g_vectors = per_gram[:, None] * softmax + DECAY * vectors
        for value, gradient, i, rate in ((vectors, g_vectors, 0, RATE), (softmax, g_softmax, 2, 0.05)):
            moments[i] += 0.1 * (gradient - moments[i])
            moments[i + 1] += 0.02 * (gradient**2 - moments[i + 1])
            change = moments[i] / (1 - 0.9**step) / (np.sqrt(moments[i + 1] / (1 - 0.98**step)) + 1e-6)
            value -= rate * change
    return Classifier((SCALE * vectors @ softmax).astype(np.float32), 1.0, bias, share)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Classifier:
    """Train on at most ``TRAINING_DOCUMENTS`` rows of ``docs`` that ``labels`` marks 0 or 1.

    Toxic and harmless rows are taken separately, so that rare toxic ones are not
    lost; what counts as toxic still follows their share of all labels.  Rows are taken by the
    hash of their key, so equal inputs give equal models.  A key with several labels
    counts as toxic if one of them says so.
    """
    marked = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
    marked = marked.agg(F.max(F.col(label).cast("int")).alias("label")).withColumn("order", F.xxhash64("key"))
    toxic = F.col("label") == 1
    n_toxic, n_clean = marked.agg(F.count_if(toxic), F.count_if(~toxic)).first()
    take_toxic = min(n_toxic, max(TRAINING_DOCUMENTS // 2, TRAINING_DOCUMENTS - n_clean))

    def lowest(rows: DataFrame, n: int) -> DataFrame:
        last = rows.orderBy("order").limit(n).agg(F.max("order")).first()[0]
        return rows.where(F.col("order") <= last) if last is not None else rows.limit(0)

    chosen = lowest(marked.where(toxic), take_toxic).union(lowest(marked.where(~toxic), TRAINING_DOCUMENTS - take_toxic))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    found = rows.select("order", "text", "label").toArrow().sort_by([("order", "ascending"), ("text", "ascending")])
    marks = found["label"].to_numpy()
    return train(found["text"].combine_chunks(), marks, n_toxic / (n_toxic + n_clean) if len(marks) else None)


def scored(docs: DataFrame, model: Classifier, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1 in place of any column of that name.

    Null and wordless texts get the share of toxic training documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shared.value.scores(batch[text]))], names=[*batch.schema.names, score]
            )

    return kept.mapInArrow(run, StructType([*kept.schema.fields]).add(score, DoubleType()))


def without_toxic(docs: DataFrame, model: Classifier, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with their columns."""
    score = unused(docs, "score")
    return scored(docs, model, score=score).where(F.col(score) < limit).select(*docs.columns)
