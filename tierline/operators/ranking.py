"""Exact row numbering that never funnels a whole group through one task.

``row_number() OVER (PARTITION BY g ORDER BY o)`` puts every row of a group in
one task, and with no PARTITION BY every row of the table.  That is fine for a
few hundred dates but not for a catalog of billions of products, nor for a
category that holds a third of them.  Here the rows are instead range-partitioned
on ``(g, o)`` across many tasks, each task numbers its own contiguous slice, and
a small table of per-slice counts turns slice positions into exact row numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.session import ensure_checkpoint_dir

# monotonically_increasing_id() keeps the partition index above bit 33.
_POSITION_BITS = 33


def row_number_over(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "row_number",
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``name`` = row_number() over (partition by ``partition_by`` order by ``order_by``).

    ``order_by`` must make the order total within a group (end it with a unique
    key), so that numbering is deterministic.  NULL group values form one group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by)
    slices = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(slices, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ordered = ordered.withColumns(
        {
            "_slice": F.shiftrightunsigned("_rid", _POSITION_BITS),
            "_pos": F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    group = [F.col(c) for c in partition_by]
    counts = ordered.groupBy("_slice", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_slice").alias("_oslice"),
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(partition_by)],
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    # Without groups there is one row of numbers per slice, which is always small
    # enough to broadcast; with groups Spark chooses the join from measured sizes.
    if not partition_by:
        offsets = F.broadcast(offsets)
    condition = F.col("_slice") == F.col("_oslice")
    for i, c in enumerate(partition_by):
        condition = condition & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    numbered = ordered.join(offsets, condition, "inner").withColumn(
        name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    )
    return numbered.select(*df.columns, name)
