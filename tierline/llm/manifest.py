"""A Merkle tree over the rows of a dataset, with a proof for every row.

Every row becomes a leaf, the digest of its fields.  The leaves of one group
(say, a language) are numbered in order, and every eight consecutive nodes are
digested into their parent until one node, the group's root, is left.  The
groups' roots, in order, give the dataset's root in the same way.

A leaf's number in base 8 names its way through the tree.  The tree is built by
grouping these digits away one after another within blocks of 4096 leaves, each
parent holding its children as nested structs.  Unfolding a block then hands
every leaf the digests of its siblings; only whole blocks, never leaves, are
matched with the part of the tree above them.

Digests are SHA-256 in lower-case hexadecimal and are themselves digested as
that text.  A null group, like a null in the order, comes first.  Equal rows are
leaves of their own.  An empty table has no leaves, and no root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.storage import stored

FANOUT_BITS = 3
FANOUT = 1 << FANOUT_BITS
BLOCK_LEVELS = 4
_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these


def leaf(*fields: Column) -> Column:
    """Digest of a row's fields, each with its length in bytes, so that no two rows read alike."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def folded(start: Column, path: Column) -> Column:
    """The root that follows from the digest ``start`` and its siblings on the way up."""
    return F.aggregate(path, start, lambda h, level: F.sha2(F.concat(level["before"], h, level["after"]), 256))


def siblings(path: Column) -> Column:
    """All sibling digests of a path from the leaf up, left to right, as one text."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def _numbered(nodes: DataFrame) -> DataFrame:
    """Number the nodes of each group by ``order`` from 0 (``rank``), and count them (``size``).

    Tasks number slices of the sorted nodes; a table with the node count of each
    slice and group turns these numbers into ranks.
    """
    slices = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["group", "order", "hash"]
    cut = nodes.repartitionByRange(slices, *keys).sortWithinPartitions(*keys)
    cut = stored(cut.withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    cut = cut.withColumn("slice", F.shiftright("row", _ROW_BITS))
    counts = cut.groupBy("group", "slice").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    group = Window.partitionBy("group")
    earlier = group.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumns({"before": F.coalesce(F.sum("n").over(earlier), F.lit(0)), "size": F.sum("n").over(group)})
    return cut.join(counts.drop("n"), ["group", "slice"]).select(
        "group", (F.col("row") - F.col("first") + F.col("before")).alias("rank"), "size", "hash", "carried"
    )


def _tree(nodes: DataFrame, largest: int) -> DataFrame:
    """``group``, ``rank``, ``top`` and the blocks' nested nodes with the path above each block.

    ``nodes`` have ``group``, ``rank``, ``size``, ``hash`` and ``carried``;
    ``largest`` is the greatest ``size``.
    """
    digit = lambda level: F.shiftright("rank", FANOUT_BITS * level).bitwiseAND(F.lit(FANOUT - 1)).cast("int")
    block = ["group", "size", "block"]
    rows = nodes.select(
        "group", "size", F.shiftright("rank", FANOUT_BITS * BLOCK_LEVELS).alias("block"),
        *[digit(level).alias(f"digit{level}") for level in range(BLOCK_LEVELS)], "hash", F.col("carried").alias("inner"),
    ).repartition("group", "size", "block")
    for level in range(BLOCK_LEVELS):
        left = [f"digit{upper}" for upper in range(level + 1, BLOCK_LEVELS)]
        node = F.struct(F.col(f"digit{level}").alias("digit"), "hash", "inner")
        rows = rows.groupBy(*block, *left).agg(F.array_sort(F.collect_list(node)).alias("inner"))
        # A group that is down to one node has its root already.
        unfinished = F.col("size") > FANOUT**level
        joined = F.sha2(F.array_join(F.col("inner.hash"), ""), 256)
        rows = rows.withColumn("hash", F.when(unfinished, joined).otherwise(F.col("inner")[0]["hash"]))
    if largest <= FANOUT**BLOCK_LEVELS:
        nothing = F.array().cast("array<struct<before:string,after:string>>")
        return rows.select("group", "size", "inner", F.col("hash").alias("top"), nothing.alias("above"))
    rows = stored(rows, "manifest-blocks")
    blocks = F.ceil(F.col("size") / FANOUT**BLOCK_LEVELS).cast("long").alias("size")
    upper = rows.select("group", F.col("block").alias("rank"), blocks, "hash", F.struct("block").alias("carried"))
    upper = _paths(_tree(upper, -(-largest // FANOUT**BLOCK_LEVELS)))
    upper = upper.select("group", "carried.block", "top", F.col("path").alias("above"))
    return rows.drop("hash").join(upper, ["group", "block"]).select("group", "size", "inner", "top", "above")


def _paths(blocks: DataFrame) -> DataFrame:
    """Unfold nested blocks: ``group``, ``top``, ``hash``, ``carried`` and the ``path`` of each lowest node."""
    rows = blocks.withColumnRenamed("above", "path")
    others = [c for c in rows.columns if c not in ("inner", "path", "size")]
    for level in reversed(range(BLOCK_LEVELS)):
        rows = rows.select(*others, "size", "path", F.col("inner.hash").alias("run"), F.posexplode("inner").alias("at", "node"))
        step = F.struct(
            F.array_join(F.slice("run", F.lit(1), F.col("at")), "").alias("before"),
            F.array_join(F.slice("run", F.col("at") + 2, F.lit(FANOUT)), "").alias("after"),
        )
        path = F.when(F.col("size") > FANOUT**level, F.concat(F.array(step), "path")).otherwise(F.col("path"))
        rows = rows.select(*others, "size", path.alias("path"), F.col("node.hash").alias("hash"), F.col("node.inner").alias("inner"))
    return rows.select(*others, "hash", F.col("inner").alias("carried"), "path")


def manifest(rows: DataFrame, leaf: Column, group: Column, order: Column, carried: Sequence[str | Column]) -> DataFrame:
    """``leaf``, its group's ``subroot``, the ``root`` and the ``path`` between them for every row.

    ``path`` lists, from the leaf up, the digests ``before`` and ``after`` the node
    in its run of up to eight.  ``carried`` are columns of ``rows`` to return as well;
    they ride through the tree, so keep them short.
    """
    nodes = rows.select(F.struct(group.alias("g")).alias("group"), order.alias("order"), leaf.alias("hash"), F.struct(*carried).alias("carried"))
    leaves = _numbered(stored(nodes, "manifest-leaves"))
    largest = leaves.agg(F.max("size")).first()[0] or 0
    blocks = stored(_tree(leaves, largest), "manifest-groups")
    subroots = blocks.select("group", "top").distinct()
    subroots = subroots.select(
        F.struct(F.lit(0).alias("g")).alias("group"), F.col("group").alias("order"), F.col("top").alias("hash"), F.struct("group").alias("carried")
    )
    subroots = _numbered(subroots)
    groups = _paths(_tree(subroots, subroots.agg(F.max("size")).first()[0] or 0))
    groups = groups.select("carried.group", F.col("top").alias("root"), F.col("path").alias("upper"))
    blocks = blocks.join(groups, "group").withColumn("above", F.concat("above", "upper")).drop("upper")
    return _paths(blocks).select("carried.*", F.col("hash").alias("leaf"), F.col("top").alias("subroot"), "root", "path")
