"""Groups of documents whose sets of word n-grams overlap, by a size-aware exact join.

Small sets are joined by their subsets: two sets that overlap enough share one of
the few subsets of the size they must have in common.  For larger sets there
would be too many subsets, so they are joined by inverted lists.  A set is listed
only under its rarest members; enough of them that two similar sets meet in a
list.  The boundary between the two is the largest size at which subsets cost
less than lists.

A list may hold a large part of all documents, as near copies do.  So its members
are first compared with one of them only.  After that, just those pairs are left
whose documents aren't in one group yet.  Nothing is sampled or capped: any two
different texts that are similar enough end up in one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.columns import unused
from tierline.llm.components import components
from tierline.llm.hashing import mix, shingles, text_chunks, words
from tierline.llm.storage import stored

#: Members are counted, and ordered by rarity, in this part of all hash values; it
#: holds more members of a set than the set must be listed under.
COUNTED = 0.05
#: A list entry is shuffled, counted, joined back and sorted, a subset only shuffled.
ENTRY_COST = 4

_SIGN = np.uint64(1 << 63)


def needed(size: int, percent: int) -> int:
    """The fewest members a set of ``size`` shares with any set similar to it."""
    return -(-percent * size // 100)


def counted_part(percent: int) -> float:
    """The share of hash values whose members are counted."""
    return min(1.0, 1 - percent / 100 + COUNTED)


def boundary(percent: int) -> int:
    """The largest size at which a set's subsets cost no more than its list entries."""
    size = 1
    while True:
        n = size + 1
        subsets = sum(comb(n, k) for k in range(needed(n, percent), n + 1))
        if subsets > ENTRY_COST * max(1.0, n * counted_part(percent), n - needed(n, percent) + 1):
            return size
        size = n


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as sorted hashes."""
    for _, data, offsets in text_chunks(texts):
        found, first = shingles(words(data, offsets), size)
        for start, end in zip(first[:-1], first[1:], strict=True):
            yield np.unique(found[start:end])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *arrays])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array((values ^ _SIGN).view(np.int64)))


def _entries(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Per text: set size ``n``, how many members are ``counted``, list ``entries`` and ``subsets``."""
    most, part = boundary(percent), np.uint64(int(counted_part(percent) * 2.0**64) - 1)

    def subsets(members: np.ndarray) -> np.ndarray:
        of_size = lambda k: [np.sum(members[list(c)]) + np.uint64(k) for c in combinations(range(len(members)), k)]
        return mix(np.array([h for k in range(needed(len(members), percent), len(members) + 1) for h in of_size(k)], np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        none = np.zeros(0, np.uint64)
        for batch in batches:
            ids, rows = batch["id"].to_pylist(), []
            for i, members in zip(ids, _sets(batch["text"], size), strict=True):
                if i in seen:  # a copy of a text that this task has listed
                    continue
                seen.add(i)
                n = len(members)
                counted = int(np.searchsorted(members, part))
                listed = max(counted, n - needed(n, percent) + 1) if n >= needed(most + 1, percent) else 0
                rows.append((i, n, counted, members[:listed], subsets(members) if 0 < n <= most else none))
            if rows:
                i, n, counted, listed, small = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(i, pa.int64()), pa.array(n, pa.int32()), pa.array(counted, pa.int32()), _lists(listed), _lists(small)],
                    names=["id", "n", "counted", "entries", "subsets"],
                )

    return texts.mapInArrow(run, "id long, n int, counted int, entries array<long>, subsets array<long>")


def _rare_entries(found: DataFrame, percent: int, part: float) -> DataFrame:
    """List entries that two similar sets can't all lack: ``id``, set size ``n``, ``entry`` and its ``place``.

    Members in the counted ``part`` of all hash values come first, the rarest of them
    at the front; then the rest.  Entries of a single text are left out, but count
    for the place of the others.
    """
    listed = found.select("id", F.explode("entries").alias("entry"))
    repeated = listed.groupBy("entry").agg(F.count("*").alias("times")).where("times > 1")
    late = F.col("entry") >= int(part * 2.0**64) - (1 << 63) if part < 1 else F.lit(False)
    order = F.struct(late.alias("late"), F.when(late, 0).otherwise(F.col("times")).alias("times"), "entry")
    by_text = listed.join(repeated, "entry").groupBy("id").agg(F.array_sort(F.collect_set(order)).alias("found"))
    alone = F.col("counted") - F.size(F.filter("found", lambda e: ~e["late"]))
    sizes = found.select("id", "n", "counted").distinct()
    placed = by_text.join(sizes, "id").select("id", "n", alone.alias("alone"), "found")
    placed = placed.select("id", "n", "alone", F.posexplode("found").alias("at", "e"))
    placed = placed.select("id", "n", F.col("e.entry").alias("entry"), (F.col("alone") + F.col("at")).alias("place"))
    placed = placed.where(100 * (F.col("n") - F.col("place")) >= percent * F.col("n"))
    small = found.select("id", "n", F.explode("subsets").alias("entry"), F.lit(0).alias("place"))
    return placed.union(small.distinct())


def _members(texts: DataFrame, size: int) -> DataFrame:
    """The whole set of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            rows = [(i, s) for i, s in zip(batch["id"].to_pylist(), _sets(batch["text"], size), strict=True) if i not in seen and not seen.add(i)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows]), _lists([s for _, s in rows])], names=["id", "members"])

    return texts.mapInArrow(run, "id long, members array<long>").dropDuplicates(["id"])


def _may_link(percent: int, a: str, b: str) -> Column:
    """False if sizes or places show that two sets can't be similar.

    Before a member's place in a set there are so many members that the other set
    lacks, if this is the first one both have.
    """
    n_a, n_b = F.col(f"{a}n").cast("long"), F.col(f"{b}n").cast("long")
    common = F.least(n_a - F.col(f"{a}place"), n_b - F.col(f"{b}place"))
    return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & ((100 + percent) * common >= percent * (n_a + n_b))


def _linked(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a`` - ``b`` whose whole sets are similar."""
    side = lambda name: members.select(F.col("id").alias(name), F.col("members").alias(f"set_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs``: ``key``, ``n_shingles`` and ``component_id``.

    Documents are linked if their sets of ``size``-word runs have a Jaccard
    similarity of at least ``percent`` / 100.  ``component_id`` is the smallest key
    that links lead to.  A text with fewer words is one run.  Texts without words,
    and null, have an empty set and are linked with nothing.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    texts = rows.select(F.xxhash64("text").alias("id"), "text")
    found = stored(_entries(texts, size, percent), "set-entries")

    # Counting a part of all members tells which texts may be similar to another one.
    # For those few, all members are counted; then few lists hold texts that differ.
    rare = stored(_rare_entries(found, percent, counted_part(percent)), "rare-entries")
    shared = rare.groupBy("entry").agg(F.count("*").alias("times")).where("times > 1").select("entry")
    asked = rare.join(shared, "entry", "left_semi").select("id").distinct()
    members = stored(_members(texts.join(asked, "id", "left_semi"), size), "sets")
    subsets = found.where(F.size("subsets") > 0).select("id", "subsets")
    n = F.size("members")
    whole = members.join(subsets.dropDuplicates(["id"]), "id", "left").select("id", n.alias("n"), n.alias("counted"), F.col("members").alias("entries"), "subsets")
    entries = stored(_rare_entries(whole, percent, 1.0), "rarest-entries")

    # Near copies differ least from their original, which is likely the text with most exact copies.
    copies = texts.groupBy("id").agg(F.count("*").alias("copies"))
    head = F.max(F.struct("copies", "id", "n", "place")).alias("head")
    heads = entries.join(copies, "id").groupBy("entry").agg(F.count("*").alias("times"), head)
    lists = stored(entries.join(heads.where("times > 1").drop("times"), "entry"), "lists")

    first = lists.select("*", F.col("head.n").alias("head_n"), F.col("head.place").alias("head_place"))
    first = first.where((F.col("id") != F.col("head.id")) & _may_link(percent, "", "head_"))
    first = first.groupBy(F.col("id").alias("a"), F.col("head.id").alias("b")).count()
    first = first.groupBy("a").agg(F.max(F.struct("count", "b")).alias("most")).select("a", F.col("most.b").alias("b"))
    links = stored(_linked(first, members, percent), "links")

    group = components(links)
    grouped = lists.join(group, "id", "left").withColumn("component", F.coalesce("component", "id"))
    heads_group = group.select(F.col("id").alias("head_id"), F.col("component").alias("head_component"))
    grouped = grouped.withColumn("head_id", F.col("head.id")).join(heads_group, "head_id", "left")
    grouped = stored(grouped.select("entry", "id", "n", "place", "component", F.coalesce("head_component", "head_id").alias("head")), "grouped")
    apart = grouped.where("component != head").select("entry", *[F.col(c).alias(f"a_{c}") for c in ("id", "n", "place", "component")])
    pairs = apart.join(grouped.drop("head"), "entry").where((F.col("a_component") != F.col("component")) & _may_link(percent, "a_", ""))
    pairs = stored(pairs.select(F.least("a_id", "id").alias("a"), F.greatest("a_id", "id").alias("b")).distinct(), "pairs-left")
    more = stored(_linked(pairs, members, percent), "more-links")
    group = components(group.toDF("a", "b").union(more))

    ids = rows.select("key", F.xxhash64("text").alias("id"))
    own = ids.groupBy("id").agg(F.min("key").alias("key")).join(group, "id", "left")
    own = own.select("id", "key", F.coalesce("component", "id").alias("component"))
    lowest = own.groupBy("component").agg(F.min("key").alias("component_id"))
    sizes = found.select("id", "n").distinct()
    labels = own.join(lowest, "component").select("id", "component_id").join(sizes, "id")
    return ids.join(labels, "id").select(
        F.col("key").alias(key),
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The row with the smallest ``key`` of each group of similar documents, with all columns.

    Rows without a key go by a hash of their text; of repeated rows one stays.
    """
    name = unused(docs, "key")
    named = docs.withColumn(name, F.coalesce(key, F.xxhash64(text), F.lit(0)))
    groups = similar_groups(named, name, text, size, percent)
    first = groups.where(F.col(name) == F.col("component_id")).select(name).distinct()
    return named.join(first, name, "left_semi").dropDuplicates([name]).select(*docs.columns)
