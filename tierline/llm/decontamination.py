"""Passages of documents that nearly repeat a benchmark item.

A window as long as an item is laid wherever the document shares a word run with
it.  The window's SimHash is looked up among those of all items in a multi-index:
fingerprints are cut into blocks, and two within the radius agree in at least one
block up to three bits, so none is missed.  Texts of the least similarity that counts
differ in 39 of 256 bits on average and hardly ever in more than 63, unrelated ones in
about 128, so hardly any false one is left for the exact weighted similarity of the
word runs, which decides.

Windows without any common run would have a similarity of zero, so leaving them
out loses nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.hashing import NOT_ALPHANUMERIC, Words, mix, shingles, text_chunks, words

RUN_WORDS = 5
SIMILARITY = 0.8
RADIUS = 63
#: Items and characters that are held in memory at a time; larger benchmarks take several scans.
BLOCK_ITEMS, BLOCK_CHARS = 50_000, 1 << 24

_BLOCKS = 16  # of 16 bits
_SEEDS = mix(np.arange(1, _BLOCKS // 4 + 1, dtype=np.uint64))
# Every way to flip so many bits of a block that one block of two fingerprints within the radius must match.
_FLIPS = np.flatnonzero(np.bitwise_count(np.arange(1 << 16)) <= RADIUS // _BLOCKS)


def simhash(runs: np.ndarray) -> np.ndarray:
    """The majority of the bits of the runs' hashes, as blocks; repeated runs weigh more."""
    bits = np.unpackbits(mix(runs[:, None] ^ _SEEDS).view(np.uint8), axis=1)
    return np.packbits(2 * bits.sum(0) > len(runs)).view(np.uint16)


class Fingerprints:
    """A multi-index over fingerprints: for each block, their numbers sorted by its value."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints.reshape(-1, _BLOCKS)
        self.order = np.argsort(self.prints, axis=0, kind="stable").T.ravel()
        values = np.arange(1 << 16)
        starts = [np.searchsorted(np.sort(block), values) + i * len(block) for i, block in enumerate(self.prints.T)]
        self.starts = np.append(np.concatenate(starts), self.prints.size)

    def within_radius(self, fingerprint: np.ndarray) -> np.ndarray:
        """The numbers of all fingerprints that differ from this one in at most ``RADIUS`` bits."""
        at = ((fingerprint[:, None] ^ _FLIPS) + (np.arange(_BLOCKS) << 16)[:, None]).ravel()
        begin, counts = self.starts[at], self.starts[at + 1] - self.starts[at]
        begin, counts = begin[counts > 0], counts[counts > 0]
        found = self.order[np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        return np.unique(found[np.bitwise_count(self.prints[found] ^ fingerprint).sum(1) <= RADIUS])


def similarity(a: Counter, b: Counter) -> float:
    """Jaccard similarity of word runs weighted by how often they occur."""
    common = sum(min(n, b[run]) for run, n in a.items() if run in b)
    return common / (a.total() + b.total() - common)


@dataclass
class Items:
    """Benchmark items with their runs, and the multi-index over their fingerprints."""

    keys: list
    lengths: np.ndarray
    runs: list[Counter]
    prints: Fingerprints
    sizes: list[int]
    run: np.ndarray  # all runs of all items, sorted
    item: np.ndarray
    place: np.ndarray

    @staticmethod
    def of(keys: list, texts: pa.Array) -> Items:
        all_runs, lengths, sizes = [], [], []
        for _, data, offsets in text_chunks(texts):
            found = words(data, offsets, NOT_ALPHANUMERIC)
            for n, runs in zip(np.diff(found.first), _by_text(found, RUN_WORDS), strict=True):
                lengths.append(int(n))
                sizes.append(min(int(n), RUN_WORDS))
                all_runs.append(runs)
        # An item of fewer words is one run of its own length.
        for i, n in enumerate(lengths):
            if 0 < n < RUN_WORDS:
                _, data, offsets = next(text_chunks(texts.slice(i, 1)))
                all_runs[i] = shingles(words(data, offsets, NOT_ALPHANUMERIC), n)[0]
        prints = Fingerprints(np.array([simhash(r) for r in all_runs], np.uint16))
        counts = [len(r) for r in all_runs]
        run = np.concatenate([np.zeros(0, np.uint64), *all_runs])
        item, place = np.repeat(np.arange(len(counts)), counts), np.concatenate([np.zeros(0, int), *map(np.arange, counts)])
        order = np.argsort(run, kind="stable")
        return Items(keys, np.array(lengths), [Counter(r.tolist()) for r in all_runs], prints, sorted({s for s in sizes if s}), run[order], item[order], place[order])

    def matches(self, found: Words) -> Iterator[tuple[int, int, int, int, float]]:
        """Text, item, first word, number of words and similarity of every near copy's best window."""
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for size in self.sizes:
            runs, first = shingles(found, size)
            at = np.searchsorted(self.run, runs)
            hits = np.flatnonzero(self.run[np.minimum(at, len(self.run) - 1)] == runs)
            if not len(hits):
                continue
            counts = np.searchsorted(self.run, runs[hits], side="right") - at[hits]
            entry = np.repeat(at[hits], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            text = np.repeat(np.searchsorted(first, hits, side="right") - 1, counts)
            start = np.repeat(hits, counts) - first[text] - self.place[entry]
            for t, begin, length in {*zip(text.tolist(), start.tolist(), self.lengths[self.item[entry]].tolist(), strict=True)}:
                begin = max(begin, 0)
                window = runs[first[t] + begin : min(first[t] + begin + length - size + 1, first[t + 1])]
                if not len(window):
                    continue
                weighted = Counter(window.tolist())
                for i in self.prints.within_radius(simhash(window)).tolist():
                    score = similarity(weighted, self.runs[i])
                    if score >= SIMILARITY and score > best.get((t, i), (0.0,))[0]:
                        best[t, i] = score, begin, length
        for (t, i), (score, begin, length) in best.items():
            yield t, i, begin, length, score


def _by_text(found: Words, size: int) -> Iterator[np.ndarray]:
    runs, first = shingles(found, size)
    return (runs[a:b] for a, b in zip(first[:-1], first[1:], strict=True))


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """Every document and benchmark item of which it holds a near copy.

    Returns ``key``, ``item``, ``first_word``, ``n_words`` of the best window and its
    ``similarity``.  Words are runs of letters and digits in any case.  Null and
    wordless texts match nothing; repeated rows give repeated results.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    asked = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where(F.length("text") > 0)
    n, chars = asked.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-n // BLOCK_ITEMS), -(-chars // BLOCK_CHARS))
    kinds = [frame.schema[c].dataType.simpleString() for frame, c in ((rows, "key"), (asked, "item"))]
    schema = f"key {kinds[0]}, item {kinds[1]}, first_word long, n_words long, similarity double"

    def scan(block: int) -> DataFrame:
        part = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        item_type = part.schema.field("item").type
        shared = docs.sparkSession.sparkContext.broadcast(Items.of(part["item"].to_pylist(), part["text"].combine_chunks()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                for row, data, offsets in text_chunks(batch["text"]):
                    found = [*items.matches(words(data, offsets, NOT_ALPHANUMERIC))] if items.sizes else []
                    if found:
                        t, i, begin, length, score = zip(*found, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [batch["key"].take(pa.array([row + x for x in t])), pa.array([items.keys[x] for x in i], item_type), pa.array(begin), pa.array(length), pa.array(score)],
                            names=["key", "item", "first_word", "n_words", "similarity"],
                        )

        return rows.mapInArrow(run, schema)

    found = reduce(DataFrame.unionAll, map(scan, range(blocks)))
    return found.withColumnsRenamed({"key": key, "item": item})


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no near copy of a benchmark item, with all columns.

    Rows without a key go by a hash of their text.
    """
    named = docs.select(F.coalesce(key, F.xxhash64(text), F.lit(0)).alias("name"), F.struct("*").alias("row"))
    found = leaks(named.select("name", f"row.{text}"), benchmark, "name", text=text).select("name").distinct()
    return named.join(found, "name", "left_anti").select("row.*")
