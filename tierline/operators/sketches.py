"""Approximate distinct counting with mergeable HyperLogLog sketches.

Sketches are built per group with ``hll_sketch_agg``; they are small, merge
with ``hll_union_agg`` (so daily sketches roll up to months without rereading
orders) and estimate with a relative standard error of about 1.04 / sqrt(2^lgk).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 buckets: about 0.8% relative standard error, a few KB per group at most.
DEFAULT_LG_K = 14


def distinct_sketch(col: str | Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: an HLL sketch of the non-NULL values of ``col``."""
    return F.hll_sketch_agg(col, lg_k)


def sketch_estimate(sketch: str | Column) -> Column:
    """Estimated distinct count of a sketch, as a double (0 for an empty sketch)."""
    return F.coalesce(F.hll_sketch_estimate(sketch).cast("double"), F.lit(0.0))


def approx_distinct(col: str | Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: estimated number of distinct non-NULL values of ``col``."""
    return sketch_estimate(distinct_sketch(col, lg_k))
