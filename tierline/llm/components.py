"""Connected components of links between numbered texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.storage import stored


def _hung_lower(edges: DataFrame) -> DataFrame:
    """All neighbours of each id hung on the smallest of them, first the larger ones, then the smaller ones."""
    both = edges.union(edges.select("component", "id"))
    lowest = both.groupBy("id").agg(F.least(F.min("component"), F.col("id")).alias("low"))
    larger = both.join(lowest, "id").where("component > id").select(F.col("component").alias("id"), F.col("low").alias("component"))
    lowest = larger.groupBy("id").agg(F.min("component").alias("low"))
    smaller = larger.join(lowest, "id").where("component != low").select(F.col("component").alias("id"), "low")
    return smaller.union(lowest).toDF("id", "component").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every id hangs on one component, which hangs on nothing itself."""
    ends = edges.select("id", F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("component", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg((F.sum("up") + F.max("down")).alias("n")).where("n > 1").count() == 0


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every id in the links ``a`` - ``b``.

    The links are rehung until only stars around the smallest ids are left.  The
    number of passes grows with the logarithm of the longest chain; links that are
    such stars already need none.  The smallest ids, and ids without links, don't
    appear as ``id``.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
    edges = stored(edges.distinct(), "components")
    while not _all_stars(edges):
        edges = stored(_hung_lower(edges), "components")
    return edges
