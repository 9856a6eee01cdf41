"""Physical layout of stored tables: file sizing, compaction and multi-column clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions import data_file_predicate
from tierline.operators.files import list_objects

TARGET_FILE_BYTES = 128 * 1024 * 1024
# So many rows of a table a task sorts in memory; more may have to be spilled to disk.
SORTED_ROWS = 2_000_000


def stored_bytes(spark: SparkSession, location: str) -> tuple[int, int]:
    """(data files, total bytes) of the Parquet data below ``location``; metadata only."""
    row = (
        list_objects(spark, location)
        .where(data_file_predicate(F.col("path")))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("b"))
        .first()
    )
    return int(row["n"]), int(row["b"] or 0)


def file_count_for(total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """How many files of about ``target_bytes`` hold ``total_bytes``: at least one."""
    return max(1, round(total_bytes / target_bytes))


def compacted(df: DataFrame, num_files: int, cluster_by: Sequence[str] = ()) -> DataFrame:
    """``df`` laid out as ``num_files`` partitions, keeping the clustering order if given.

    With clustering keys the rows are range-partitioned on them and sorted in
    each file, so files keep narrow key ranges; without, a plain round-robin
    repartition evens out the sizes.
    """
    if cluster_by:
        keys = [F.col(c).asc_nulls_first() for c in cluster_by]
        return df.repartitionByRange(num_files, *keys).sortWithinPartitions(*keys)
    return df.repartition(num_files)


def dealt_by_day(df: DataFrame, days: DataFrame, day: str, key: str, file_rows: int = SORTED_ROWS) -> DataFrame:
    """``df`` dealt over partitions of up to ``file_rows`` rows, each holding consecutive days.

    ``days`` has the column ``day`` of the same rows, or of a little more.  Counting it
    is all it takes to place the rows, while ranges would be drawn from a sample of
    ``df``, which computes it once more.  A busy day is split by a hash of ``key``.  Few
    rows make smaller partitions, so that all tasks have a share; many rows make more of
    them, none larger than a task can sort in memory.
    """
    sizes = days.groupBy(day).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1))
    # One row per calendar date, however large the table is.
    sizes = sizes.select(day, "n", F.coalesce(before, F.lit(0)).alias("before")).collect()
    if not sizes:
        return df.coalesce(1)
    spark, total = df.sparkSession, sizes[-1]["before"] + sizes[-1]["n"]
    rows = min(file_rows, max(file_rows // 20, total // spark.sparkContext.defaultParallelism))
    places = [(r[day], r["before"] // rows, (r["before"] + r["n"] - 1) // rows) for r in sizes]
    places = spark.createDataFrame(places, f"{day} {df.schema[day].dataType.simpleString()}, _first int, _last int")
    slot = F.col("_first") + F.pmod(F.xxhash64(key), F.col("_last") - F.col("_first") + 1)
    placed = df.join(F.broadcast(places), day, "left").select(*df.columns, slot.cast("int").alias("_slot"))
    return placed.repartitionById((total - 1) // rows + 1, "_slot").select(*df.columns)


def z_ordered(df: DataFrame, cols: Sequence[str], num_files: int, bits: int = 10) -> DataFrame:
    """``df`` range-partitioned into ``num_files`` files on the Z-order of ``cols``, sorted within each.

    Each numeric column is cut into 2^bits buckets of about as many rows, so a few
    far outliers don't squeeze all others into one; NULL has a bucket of its own.
    Interleaving the bits of the bucket numbers gives rows that are close in every
    column close keys, and ranges of them make files narrow in each column at once.
    """
    buckets = [f"_bucket{i}" for i in range(len(cols))]
    cut = QuantileDiscretizer(
        inputCols=list(cols), outputCols=buckets, numBuckets=1 << bits, relativeError=0.25 / (1 << bits), handleInvalid="keep"
    )
    if not df.take(1):
        return df.coalesce(1)
    cut = cut.fit(df)
    # A column of few values has fewer buckets: spread their numbers over all bits.
    steps = [(1 << bits) / (len(borders) - 1) for borders in cut.getSplitsArray()]
    z = F.lit(0).cast("long")
    for b in range(bits + 1):  # one more for the bucket of NULL
        for i, (bucket, step) in enumerate(zip(buckets, steps)):
            bit = F.shiftright((F.col(bucket) * step).cast("long"), b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * len(cols) + i))
    keyed = cut.transform(df).withColumn("_z", z)
    return keyed.repartitionByRange(num_files, "_z").sortWithinPartitions("_z").select(*df.columns)


def file_ranges(spark: SparkSession, location: str, cols: Sequence[str]) -> DataFrame:
    """Per data file, the min and max of ``cols``: what a reader's file skipping sees."""
    df = spark.read.parquet(location).withColumn("_file", F.col("_metadata.file_path"))
    aggs = [F.min(c).alias(f"{c}_min") for c in cols] + [F.max(c).alias(f"{c}_max") for c in cols]
    return df.groupBy("_file").agg(F.count(F.lit(1)).alias("rows"), *aggs)
