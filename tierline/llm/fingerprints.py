"""SimHash fingerprints of documents, and a search for near ones, as plain DataFrame plans.

Terms are single words, so a changed word changes one term.  Each term's 128-bit
hash votes on the bits of the fingerprint with the term's weight, its length: short
words are common to most texts of a language.  Texts that share 80 % of their
five-word runs rarely differ in more than 11 bits, other texts hardly ever in fewer
than 20.

The search is exact: fingerprints are cut into four blocks, and a table for each
block lists them by it.  Two fingerprints within the radius differ in at most a
quarter of it in some block, so all of them turn up when each block of a query is
looked up with up to that many bits flipped.
"""

from __future__ import annotations

import math
from itertools import combinations
from operator import or_
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.storage import stored

BITS = 128
BLOCK_BITS = 32
RADIUS = 11
MAX_WEIGHT = 10
_WORD = r"[^\x20\x09-\x0D]++"
# Two 32-bit counters in one long: bits i and i + 32 of a hash.
_LANES = 0x0000000100000001


def _votes(name: str) -> list[Column]:
    h, weight = F.col(name), F.col("weight")
    return [
        F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_LANES)) * weight).alias(f"{name}_{i}") for i in range(32)
    ]


def _bits(name: str) -> Column:
    """The majority of the votes on each of 64 bits."""
    out = F.lit(0).cast("long")
    for i in range(32):
        votes = F.col(f"{name}_{i}")
        for place, ones in ((i, votes.bitwiseAND(0xFFFFFFFF)), (i + 32, F.shiftrightunsigned(votes, 32))):
            out = out.bitwiseOR(F.shiftleft((2 * ones > F.col("total")).cast("long"), place))
    return out


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` with ``high`` and ``low``, the halves of the text's fingerprint.

    The other columns should tell the rows apart: rows equal in all of them are
    taken as one text.  Null and wordless texts share the fingerprint of an empty
    term.
    """
    rest = [c for c in docs.columns if c != text]
    terms = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), F.lit(0))
    term = docs.select(*rest, F.explode(F.when(F.size(terms) > 0, terms).otherwise(F.array(F.lit("")))).alias("term"))
    hashed = term.select(
        *rest,
        F.xxhash64("term").alias("a"),
        F.xxhash64("term", F.lit(1)).alias("b"),
        F.greatest(F.lit(1), F.least(F.length("term"), F.lit(MAX_WEIGHT))).cast("long").alias("weight"),
    )
    summed = hashed.groupBy(*rest).agg(F.sum("weight").alias("total"), *_votes("a"), *_votes("b"))
    return summed.select(*rest, _bits("a").alias("high"), _bits("b").alias("low"))


def distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Bits in which two fingerprints differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def likeness(bits: Column) -> Column:
    """The cosine of the texts' weighted terms that a distance stands for, at least 0."""
    return F.greatest(F.lit(0.0), F.cos(bits * F.lit(math.pi / BITS)))


def _blocks(high: str = "high", low: str = "low") -> list[Column]:
    return [F.shiftrightunsigned(half, shift).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) for half in (high, low) for shift in (BLOCK_BITS, 0)]


def _flips(most: int) -> Column:
    """All ways to flip up to ``most`` bits of a block."""
    ways = (reduce(or_, (1 << bit for bit in bits), 0) for n in range(most + 1) for bits in combinations(range(BLOCK_BITS), n))
    return F.array(*[F.lit(way).cast("long") for way in ways])


def within_radius(queries: DataFrame, table: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of distinct fingerprints of ``queries`` and ``table`` that differ in at most ``radius`` bits.

    Both have the columns ``high`` and ``low``; the result adds ``near_high``,
    ``near_low`` and ``bits``.  Equal fingerprints count once, so copies make no pairs.
    """
    flipped = radius // len(_blocks())
    keyed = lambda df: df.select("high", "low").distinct().select("high", "low", F.posexplode(F.array(*_blocks())).alias("number", "block"))
    near = keyed(table).withColumnsRenamed({"high": "near_high", "low": "near_low"})
    asked = keyed(queries).withColumn("flip", F.explode(_flips(flipped)))
    asked = asked.select("high", "low", "number", F.col("block").bitwiseXOR(F.col("flip")).alias("block"))
    bits = distance((F.col("high"), F.col("low")), (F.col("near_high"), F.col("near_low")))
    # A pair that meets in several blocks counts in the first of them.
    apart = [F.bit_count(a.bitwiseXOR(b)) > flipped for a, b in zip(_blocks(), _blocks("near_high", "near_low"))]
    first = reduce(Column.__and__, [(F.col("number") <= i) | far for i, far in enumerate(apart)])
    # Spark does not foresee how many rows the flips make, and would send them to every task.
    return asked.hint("merge").join(near, ["number", "block"]).where((bits <= radius) & first).select("high", "low", "near_high", "near_low", bits.alias("bits"))


def following(keys: DataFrame) -> DataFrame:
    """Each distinct ``key`` with the ``next`` larger one; the largest is followed by the smallest."""
    ranges = keys.distinct().repartitionByRange("key").withColumn("part", F.spark_partition_id())
    ranges = stored(ranges, "key-ranges")
    firsts = ranges.groupBy("part").agg(F.min("key").alias("first"))
    # One row for each range, so this window stays small however many keys there are.
    after = firsts.select("part", F.lead("first").over(Window.orderBy("part")).alias("after"))
    inside = ranges.withColumn("next", F.lead("key").over(Window.partitionBy("part").orderBy("key")))
    smallest = firsts.agg(F.min("first").alias("smallest"))
    return inside.join(after, "part").join(F.broadcast(smallest)).select("key", F.coalesce("next", "after", "smallest").alias("next"))
