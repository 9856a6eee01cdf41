"""Log-bilinear language model of word classes, with exact word counts inside the classes.

The most frequent words are classes of their own; all others share a class with
the words of the same last two bytes.  A log-bilinear network predicts the next
class from the classes before it.  Noise-contrastive estimation trains it in
every partition at once from one starting point; the averaged weights are the
model.  Scoring normalises over all classes by one matrix product per batch.
A word's probability is that of its class times its smoothed share of the
class's training tokens, so words never seen have a probability as well.

Counts cover every training document.  Those of frequent words travel to the
tasks; those of the rest are joined, so no table has to fit into memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.hashing import text_chunks, words
from tierline.llm.storage import stored

FREQUENT = 128
ENDINGS = 128
CLASSES = FREQUENT + ENDINGS
CONTEXT = 4
DIMENSIONS = 16
NOISE = 64
BATCH = 4096
#: So many word counts travel to every task; rarer words are joined.
SENT_COUNTS = 1 << 17
#: Documents that give the starting point, the lowest by hash.
START_DOCUMENTS = 400

_END = np.uint64(0x5BF0363581E1B7A4 & ~(ENDINGS - 1))


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end after each text, and where each text begins.

    The lowest bits of a hash name the word's last two bytes.
    """
    found = words(data, offsets)
    texts = len(offsets) - 1
    ids = np.full(len(found.hashes) + texts, _END)
    at = np.arange(len(found.hashes)) + np.repeat(np.arange(texts), np.diff(found.first))
    if len(at):
        last = found.data[found.ends - 1].astype(np.uint64)
        before = np.where(found.ends - found.starts > 1, found.data[found.ends - 2], 0).astype(np.uint64)
        ending = (last * np.uint64(31) + before * np.uint64(17)) % np.uint64(ENDINGS)
        ids[at] = found.hashes & ~np.uint64(ENDINGS - 1) | ending
    return ids, found.first + np.arange(texts + 1)


@dataclass
class Counts:
    """Training counts of frequent words by hash, and those of whole classes."""

    hashes: np.ndarray  # sorted
    counts: np.ndarray
    rank: np.ndarray  # place by frequency
    total: int
    distinct: int
    class_tokens: np.ndarray
    class_words: np.ndarray

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's place in the table, and whether it is there."""
        at = np.minimum(np.searchsorted(self.hashes, ids), max(len(self.hashes) - 1, 0))
        return at, (self.hashes[at] == ids if len(self.hashes) else np.zeros(len(ids), bool))

    def classes(self, ids: np.ndarray, at: np.ndarray, known: np.ndarray) -> np.ndarray:
        ending = FREQUENT + (ids & np.uint64(ENDINGS - 1)).astype(np.int64)
        if not len(self.hashes):
            return ending
        return np.where(known & (self.rank[at] < FREQUENT), self.rank[at], ending)


@dataclass
class Network:
    """Vectors of context classes (the last stands for a text's start) and predicted classes."""

    context: np.ndarray
    places: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    @staticmethod
    def new(frequency: np.ndarray) -> Network:
        random = np.random.default_rng(5)
        draw = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
        places = np.ones((CONTEXT, DIMENSIONS), np.float32) / 2
        return Network(draw(CLASSES + 1, DIMENSIONS), places, draw(CLASSES, DIMENSIONS), np.log(frequency).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.context, self.places, self.target, self.bias)])

    @staticmethod
    def of(flat: np.ndarray) -> Network:
        shapes = ((CLASSES + 1, DIMENSIONS), (CONTEXT, DIMENSIONS), (CLASSES, DIMENSIONS), (CLASSES,))
        parts = np.split(flat.astype(np.float32), np.cumsum([np.prod(s) for s in shapes])[:-1])
        return Network(*[part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)])


def contexts(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The classes before each token, nearest first; ``CLASSES`` before a text's start."""
    place = np.arange(len(classes)) - np.repeat(first[:-1], np.diff(first))
    before = np.full((CONTEXT, len(classes)), CLASSES, np.int64)
    for j in range(CONTEXT):
        before[j, j + 1 :] = np.where(place[j + 1 :] > j, classes[: -j - 1], CLASSES)
    return before


def _sums(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the value rows by row number."""
    flat = (rows[:, None] * DIMENSIONS + np.arange(DIMENSIONS)).ravel()
    return np.bincount(flat, values.ravel(), size * DIMENSIONS).reshape(size, DIMENSIONS).astype(np.float32)


class Trainer:
    """Noise-contrastive estimation by Adagrad on batches of tokens."""

    def __init__(self, network: Network, frequency: np.ndarray, rate: float):
        self.network, self.rate = Network.of(network.flat()), rate
        self.log_noise = np.log(NOISE * frequency).astype(np.float32)
        self.cumulative = np.cumsum(frequency)
        self.random = np.random.default_rng(11)
        self.squares = [np.full_like(x, 0.01) for x in (network.context, network.places, network.target, network.bias)]

    def learn(self, classes: np.ndarray, before: np.ndarray) -> None:
        for at in range(0, len(classes), BATCH):
            self._step(classes[at : at + BATCH], before[:, at : at + BATCH])

    def _step(self, right: np.ndarray, before: np.ndarray) -> None:
        net, n = self.network, len(right)
        vectors = [net.context[b] for b in before]
        predicted = sum(v * p for v, p in zip(vectors, net.places, strict=True))
        noise = np.minimum(np.searchsorted(self.cumulative, self.random.random(NOISE)), CLASSES - 1)
        odds = np.einsum("ij,ij->i", predicted, net.target[right]) + net.bias[right] - self.log_noise[right]
        e_right = 1 / (1 + np.exp(-odds)) - 1
        e_noise = 1 / (1 + np.exp(-(predicted @ net.target[noise].T + net.bias[noise] - self.log_noise[noise])))
        back = e_right[:, None] * net.target[right] + e_noise @ net.target[noise]
        g_target = _sums(right, e_right[:, None] * predicted, CLASSES)
        np.add.at(g_target, noise, e_noise.T @ predicted)
        g_bias = np.bincount(right, e_right, CLASSES) + np.bincount(noise, e_noise.sum(0), CLASSES)
        g_context = sum(_sums(b, back * p, CLASSES + 1) for b, p in zip(before, net.places, strict=True))
        g_places = np.stack([(back * v).sum(0) for v in vectors])
        values = (net.context, net.places, net.target, net.bias)
        for value, gradient, square in zip(values, (g_context, g_places, g_target, g_bias), self.squares, strict=True):
            gradient = (gradient / n).astype(np.float32)
            square += gradient**2
            value -= self.rate * gradient / np.sqrt(square)


def log_probabilities(network: Network, classes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Natural logarithm of each class's probability after its context."""
    out = np.empty(len(classes), np.float32)
    tables = [network.context * p for p in network.places]
    target = np.ascontiguousarray(network.target.T)
    for at in range(0, len(classes), BATCH):
        part = slice(at, at + BATCH)
        scores = sum(t[b] for t, b in zip(tables, before[:, part], strict=True)) @ target
        scores += network.bias
        right = scores[np.arange(len(scores)), classes[part]]
        np.exp(scores, out=scores)
        out[part] = right - np.log(scores.sum(1))
    return out


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``hash`` and ``n`` of every distinct token; tasks add up their own counts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, pending = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

        def merge() -> None:
            nonlocal hashes, counts, pending
            every = np.concatenate([hashes, *[p[0] for p in pending]])
            weight = np.concatenate([counts, *[p[1] for p in pending]])
            hashes, where = np.unique(every, return_inverse=True)
            counts, pending = np.bincount(where, weight, len(hashes)).astype(np.int64), []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["hash", "n"])

        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"]):
                pending.append(np.unique(tokens(data, offsets)[0], return_counts=True))
                if sum(len(p[0]) for p in pending) > 1 << 19:
                    merge()
                    if len(hashes) > 1 << 20:
                        yield out()
                        hashes, counts = hashes[:0], counts[:0]
        if pending:
            merge()
        if len(hashes):
            yield out()

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "hash long, n long")
    return found.groupBy("hash").agg(F.sum("n").alias("n"))


def summarise(counts: DataFrame) -> Counts:
    """What every task needs of the counts: bounded in size, however many words there are."""
    top = counts.orderBy(F.desc("n"), "hash").limit(SENT_COUNTS).toArrow()
    hashes = top["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    n = top["n"].to_numpy()
    by_class = counts.groupBy(F.col("hash").bitwiseAND(ENDINGS - 1).alias("ending")).agg(F.sum("n"), F.count("*")).collect()
    tokens_, words_ = np.zeros(CLASSES), np.zeros(CLASSES)
    for ending, total, distinct in by_class:
        tokens_[FREQUENT + ending], words_[FREQUENT + ending] = total, distinct
    frequent = min(FREQUENT, len(n))
    total, distinct = int(tokens_.sum()), int(words_.sum())
    own = FREQUENT + (hashes[:frequent] & np.uint64(ENDINGS - 1)).astype(np.int64)
    np.subtract.at(tokens_, own, n[:frequent])
    np.subtract.at(words_, own, 1)
    tokens_[:frequent], words_[:frequent] = n[:frequent], 1
    return Counts(hashes[order], n[order], order, total, distinct, tokens_, words_)


def _prepared(texts: pa.Array, counts: Counts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, data, offsets in text_chunks(texts):
        ids, first = tokens(data, offsets)
        classes = counts.classes(ids, *counts.find(ids))
        yield classes, contexts(classes, first)


def train(docs: DataFrame, counts: Counts, text: str = "text") -> Network:
    """One pass of all partitions over their own documents, then the mean of their weights."""
    frequency = (counts.class_tokens + 1) / (counts.class_tokens + 1).sum()
    texts = docs.select(F.col(text).alias("text")).withColumn("order", F.xxhash64("text"))
    last = texts.select("order").orderBy("order").limit(START_DOCUMENTS).agg(F.max("order")).first()[0]
    start = Trainer(Network.new(frequency), frequency, 0.2)
    if last is not None:
        first = texts.where(F.col("order") <= last).dropDuplicates(["order"]).toArrow().sort_by("order")
        for _ in range(3):
            for classes, before in _prepared(first["text"].combine_chunks(), counts):
                start.learn(classes, before)
    shared = docs.sparkSession.sparkContext.broadcast((start.network, counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, known = shared.value
        trainer, seen = Trainer(network, frequency, 0.05), 0
        for batch in batches:
            for classes, before in _prepared(batch["text"], known):
                trainer.learn(classes, before)
                seen += len(classes)
        if seen:
            weights = pa.array([trainer.network.flat() * np.float32(seen)], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([weights, pa.array([seen], pa.int64())], names=["weights", "seen"])

    local = texts.select("text").mapInArrow(run, "weights array<float>, seen long")
    mean = local.select("seen", F.posexplode("weights")).groupBy("pos").agg((F.sum("col") / F.sum("seen")).alias("weight"))
    rows = mean.toArrow()
    if not rows.num_rows:
        return start.network
    flat = np.empty(rows.num_rows, np.float32)
    flat[rows["pos"].to_numpy()] = rows["weight"].to_numpy()
    return Network.of(flat)


def scored(docs: DataFrame, counts: DataFrame, known: Counts, network: Network, keep: list[str], text: str = "text") -> DataFrame:
    """Per row of ``docs``: the columns ``keep``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``base_score`` is the smoothed unigram log10 probability, ``score`` the model's.
    Null counts as empty text, which has the end as its only token.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, network))
    columns = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, network = shared.value
        share = np.log10(known.class_tokens + 0.5 * (known.class_words + 1))
        base = np.log10(known.total + 0.5 * (known.distinct + 1))
        own = np.log10(known.counts + 0.5)
        row = 0
        for batch in batches:
            for at, data, offsets in text_chunks(batch["text"]):
                ids, first = tokens(data, offsets)
                place, sent = known.find(ids)
                classes = known.classes(ids, place, sent)
                counted = np.where(sent, own[place], 0) if len(own) else np.zeros(len(ids))
                chain = log_probabilities(network, classes, contexts(classes, first)) / np.log(10) - share[classes]
                sums = [np.add.reduceat(x, first[:-1]) for x in (counted, chain, sent.astype(np.int64))]
                n = np.diff(first)
                rest = ids[~sent].view(np.int64)
                ends = np.cumsum(np.add.reduceat((~sent).astype(np.int32), first[:-1]), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row"].slice(at, len(n)),
                        pa.array(np.arange(row, row + len(n))),
                        pa.array(n),
                        pa.array(sums[2]),
                        pa.array(sums[0] - n * base),
                        pa.array(sums[0] + sums[1]),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(rest)),
                    ],
                    names=["row", "place", "n_tokens", "n_known", "base_score", "score", "rest"],
                )
                row += len(n)

    kind = columns.schema["row"].dataType.simpleString()
    schema = f"row {kind}, place long, n_tokens long, n_known long, base_score double, score double, rest array<long>"
    parts = columns.mapInArrow(run, schema).withColumn("place", F.struct(F.spark_partition_id().alias("task"), "place"))
    parts = stored(parts, "language-model")
    rest = parts.select("place", F.explode("rest").alias("hash"))
    joined = rest.join(counts, "hash", "left").groupBy("place").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("known")
    )
    more = F.coalesce("more", F.lit(0.0))
    return parts.join(joined, "place", "left").select(
        "row.*",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
