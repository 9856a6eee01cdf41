"""Document quality by the perplexity of a modified Kneser-Ney model of trusted text.

Word pairs of all trusted documents are counted by hash and joined with the counts
of their contexts and continuations, which gives the discounted probability of each
pair.  The model stays a table: every document's words and pairs are looked up in it
by a join on their hashes, and their logarithms are summed by document.  Pairs are valued
and documents looked up in parts, one after another, so that the disk holds the shuffled
terms of one part at a time.  A document passes if its perplexity lies between two quantiles of the trusted documents in its
language: text far above them is noise, text far below them repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.hashing import text_chunks, words
from tierline.llm.storage import scratch, stored

#: At most so many of the most frequent words and pairs are sent to every task, which
#: spares the join its hot keys; all others are joined.
SENT = 1 << 20
#: Parts in which pairs are valued, and in which documents are looked up.
PAIR_PARTS, DOCUMENT_PARTS = 4, 8
QUANTILES = (0.005, 0.98)

_START, _END = np.uint64(1), np.uint64(2)


def chains(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words between a start and an end mark, the pair that each begins, and where texts begin.

    Texts without words have no marks.  An end mark begins no pair; its place holds 0.
    """
    found = words(data, offsets)
    sizes = np.diff(found.first)
    first = np.concatenate([[0], np.cumsum(np.where(sizes > 0, sizes + 2, 0))])
    marked = np.full(first[-1], _END)
    marked[np.arange(len(found.hashes)) + np.repeat(first[:-1] - found.first[:-1] + 1, sizes)] = found.hashes
    marked[first[:-1][sizes > 0]] = _START
    pairs = np.zeros(len(marked), np.uint64)
    second = marked[1:]
    pairs[:-1] = marked[:-1] ^ (second << np.uint64(1) | second >> np.uint64(63))
    pairs[first[1:][sizes > 0] - 1] = 0
    return marked, pairs, first


def pair_hash(a: str, b: str) -> Column:
    """The hash that ``chains`` gives the pair of two words."""
    return F.col(a).bitwiseXOR(F.shiftleft(b, 1).bitwiseOR(F.shiftrightunsigned(b, 63)))


@dataclass
class Model:
    """Every trusted word and pair has a ``hash`` and a ``value``.

    ``sent`` holds both of the most frequent ones, by ascending hash, and ``joined`` is
    the table of the others.  A text's log10 probability is ``unknown`` for each word and
    the end, plus the values of all its words, marks and pairs that the model holds.
    """

    joined: DataFrame
    sent: Broadcast
    unknown: float


def model_of(terms: DataFrame, unknown: float) -> Model:
    """Split ``terms`` (``hash``, ``value`` and the frequency ``n``) at the frequency that leaves at most ``SENT`` above it."""
    left, cut = SENT, 0
    for n, times in sorted(terms.groupBy("n").count().collect(), reverse=True):
        left -= times
        if left < 0:
            cut = n
            break
    top = terms.where(F.col("n") > cut).select("hash", "value").toArrow()
    hashes = top["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    sent = terms.sparkSession.sparkContext.broadcast((hashes[order], top["value"].to_numpy()[order]))
    return Model(terms.where(F.col("n") <= cut).select("hash", "value"), sent, unknown)


def train(trusted: DataFrame, text: str = "text") -> Model:
    """Count all ``trusted`` documents and store their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"]):
                marked, pairs, _ = chains(data, offsets)
                at = np.flatnonzero(pairs)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (marked[at], marked[at + 1])], names=["a", "b"])

    pairs = trusted.select(F.col(text).alias("text")).mapInArrow(run, "a long, b long")
    with scratch(pairs.groupBy("a", "b").agg(F.count("*").alias("n")), "pair-counts") as counts:
        return _valued(counts)


def _valued(counts: DataFrame) -> Model:
    """The model of the pairs ``a``, ``b`` that occur ``n`` times."""
    continued = stored(counts.groupBy("b").agg(F.count("*").alias("n")), "continuation-counts")

    def discounts(frame: DataFrame) -> list[float]:
        """What is taken off a count of 1, of 2 and of 3 or more."""
        of = {r.n: r.times for r in frame.where("n <= 4").groupBy("n").agg(F.count("*").alias("times")).collect()}
        t = [of.get(i, 0) + 1 for i in range(1, 5)]
        y = t[0] / (t[0] + 2 * t[1])
        return [min(max(i + 1 - (i + 2) * y * t[i + 1] / t[i], 0.1), i + 0.9) for i in range(3)]

    def off(d: list[float]) -> Column:
        return F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])

    d1, d2 = discounts(continued), discounts(counts)
    total, distinct, rest = continued.agg(F.sum("n"), F.count("*"), F.sum(off(d1))).first()
    if not total:
        return model_of(counts.sparkSession.createDataFrame([], "hash long, value double, n long"), -6.0)
    floor = rest / total / (distinct + 1)
    after = continued.select("b", ((F.col("n") - off(d1)) / total + floor).alias("p"))
    before = counts.groupBy("a").agg(F.sum("n").alias("n"), F.sum(off(d2)).alias("taken"))
    # The start mark follows nothing, and nothing follows the end mark.
    both = before.join(after, F.col("a") == F.col("b"), "full")
    each = stored(both.select(F.coalesce("a", "b").alias("word"), F.coalesce("n", F.lit(total)).alias("n"), "taken", "p"), "word-probabilities")
    # A pair's own share of its context's probability, against what the context leaves to its second word.
    share = (F.col("n") - off(d2)) / F.col("taken")
    contexts, ends = each.select(F.col("word").alias("a"), "taken"), each.select(F.col("word").alias("b"), "p")
    terms = []
    for i in range(PAIR_PARTS):
        part = F.pmod("b", F.lit(PAIR_PARTS)) == i
        pairs = counts.where(part).join(contexts, "a").select("b", pair_hash("a", "b").alias("hash"), share.alias("share"), "n")
        pairs = pairs.join(ends.where(part), "b").select("hash", F.log10(1 + F.col("share") / F.col("p")).alias("value"), "n")
        terms.append(stored(pairs, "language-model"))
    weight = F.log10(F.col("taken") / F.col("n"))
    value = F.coalesce(F.log10(F.col("p") / floor), F.lit(0.0)) + F.coalesce(weight, F.lit(0.0))
    terms.append(each.select(F.col("word").alias("hash"), value.alias("value"), "n"))
    return model_of(reduce(DataFrame.union, terms), float(np.log10(floor)))


def perplexities(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by ``perplexity`` per word; null for texts without words.

    Rows are told apart by their place, so ``docs`` must keep its order when a part of it
    is computed again, as a stored table does.
    """
    shared = model.sent
    kept = [c for c in docs.columns if c not in (text, "perplexity")]
    columns = docs.select(F.struct(*kept).alias("row"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, values = shared.value
        row = 0
        for batch in batches:
            for at, data, offsets in text_chunks(batch["text"]):
                marked, pairs, first = chains(data, offsets)
                terms, first = np.stack([marked, pairs], 1).ravel(), 2 * first
                place = np.minimum(np.searchsorted(hashes, terms), max(len(hashes) - 1, 0))
                sent = hashes[place] == terms if len(hashes) else np.zeros(len(terms), bool)
                n, full = len(first) - 1, np.diff(first) > 0
                sums = np.zeros(n)
                if full.any():
                    sums[full] = np.add.reduceat(np.where(sent, values[place], 0.0) if len(hashes) else np.zeros(len(terms)), first[:-1][full])
                left = ~sent & (terms != 0)
                ends = np.concatenate([[0], np.cumsum(left)])[first].astype(np.int32)
                tokens = np.diff(first) // 2 - full
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row"].slice(at, n),
                        pa.array(np.arange(row, row + n)),
                        pa.array(tokens),
                        pa.array(sums),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(terms[left].view(np.int64))),
                    ],
                    names=["row", "place", "tokens", "sent", "rest"],
                )
                row += n

    kind = columns.schema["row"].dataType.simpleString()
    parts = columns.mapInArrow(run, f"row {kind}, place long, tokens long, sent double, rest array<long>")
    place = F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("place")
    each = parts.select(place.alias("place"), F.struct("row", "tokens", "sent").alias("doc"), F.posexplode_outer("rest").alias("at", "hash"))
    # A document's own columns travel with its first term; without terms, its place stands in for the hash.
    each = each.select("place", F.when(F.coalesce("at", F.lit(0)) == 0, F.col("doc")).alias("doc"), F.coalesce("hash", "place").alias("hash"))
    found = each.join(model.joined, "hash", "left").where("value is not null or doc is not null")
    summed = found.groupBy("place").agg(F.first("doc", ignorenulls=True).alias("doc"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("joined"))
    tokens = F.col("doc.tokens")
    mean = (F.col("doc.sent") + F.col("joined")) / F.when(tokens > 0, tokens) + model.unknown
    # Terms are summed in any order; rounding keeps the result of equal texts equal.
    return summed.select("doc.row.*", F.round(F.pow(F.lit(10.0), -mean), 6).alias("perplexity"))


def judged(docs: DataFrame, labels: DataFrame, key: str = "doc_id", language: str = "lang", text: str = "text", label: str = "quality") -> DataFrame:
    """``key``, ``language``, ``perplexity`` and ``keep`` of every row of ``docs``.

    ``labels`` marks trusted keys with 1.  Languages without trusted documents are
    held to the limits of all languages.  Texts without words are not kept.

    Half of the trusted keys train the model; the other half, which it has never
    seen, gives the limits.
    """
    trusted = labels.where(F.col(label) == 1).select(key).where(F.col(key).isNotNull()).distinct()
    seen = F.xxhash64(F.lit("half"), key) % 2 == 0
    # A key is little beside its text, which a join by key would shuffle.
    model = train(docs.select(key, text).join(F.broadcast(trusted.where(seen)), key))
    part = F.pmod(F.xxhash64(F.lit("part"), key), F.lit(DOCUMENT_PARTS))
    parts = [docs.where(part == i).select(key, language, text) for i in range(DOCUMENT_PARTS)]
    found = reduce(DataFrame.union, [stored(perplexities(p, model), "perplexities") for p in parts])
    low, high = (lambda q=q: F.percentile_approx("perplexity", q, 1000) for q in QUANTILES)
    known = found.join(trusted.where(~seen), key, "left_semi")
    limits = known.groupBy(F.col(language).alias("of")).agg(low().alias("low"), high().alias("high"))
    overall = known.agg(low().alias("all_low"), high().alias("all_high"))
    both = found.join(limits, F.col(language).eqNullSafe(F.col("of")), "left").join(F.broadcast(overall))
    inside = F.col("perplexity").between(F.coalesce("low", "all_low"), F.coalesce("high", "all_high"))
    return both.select(key, language, "perplexity", F.coalesce(inside, F.lit(False)).alias("keep"))
