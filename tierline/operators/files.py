"""File audits over a storage listing and the lists of files tables read.

Inputs are two frames: ``objects`` (path, size_bytes, modified_at), one row per
stored object, and ``live`` (table_name, path), the files each table reads.  A
listing can come from a parquet inventory or from Spark's ``binaryFile`` source
(:func:`list_objects`); the live list from ``DataFrame.inputFiles``.  Paths
are compared after normalising ``file:///`` to ``file:/``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import data_file_predicate, lit_utc_timestamp, normalize_path, table_of_path


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """A storage listing of every file below ``root``: path, size_bytes, modified_at.

    Only file metadata is read (the content column is pruned away).
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return listing.select(
        "path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")
    )


def live_files_of(spark: SparkSession, table_name: str, df: DataFrame) -> DataFrame:
    """The files a table (as read through ``df``) currently reads."""
    return spark.createDataFrame([(table_name, p) for p in df.inputFiles()], "table_name string, path string")


def _normalized(live: DataFrame) -> DataFrame:
    return live.select("table_name", normalize_path(F.col("path")).alias("path")).dropDuplicates(
        ["table_name", "path"]
    )


def data_files(objects: DataFrame) -> DataFrame:
    return objects.where(data_file_predicate(F.col("path"))).withColumn("path", normalize_path(F.col("path")))


def table_detail(objects: DataFrame, live: DataFrame, warehouse: str = "file:/lake/warehouse/retail.db/") -> DataFrame:
    """Per table: format, location, distinct files read, their bytes and how many are missing."""
    files = _normalized(live)
    stored = objects.select(normalize_path(F.col("path")).alias("path"), "size_bytes").dropDuplicates(["path"])
    joined = files.join(stored, "path", "left")
    return joined.groupBy("table_name").agg(
        F.lit("parquet").alias("format"),
        F.concat(F.lit(warehouse), F.col("table_name")).alias("location"),
        F.count(F.lit(1)).alias("num_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("size_bytes"),
        F.count_if(F.col("size_bytes").isNull()).alias("missing_files"),
    )


def orphan_files(objects: DataFrame, live: DataFrame) -> DataFrame:
    """Data files in storage that no table reads."""
    referenced = live.select(normalize_path(F.col("path")).alias("path"))
    return data_files(objects).join(referenced, "path", "left_anti").select(
        "path", table_of_path(F.col("path")).alias("table_name"), "size_bytes", "modified_at"
    )


def missing_files(objects: DataFrame, live: DataFrame) -> DataFrame:
    """Files a table claims to read that storage does not hold."""
    stored = objects.select(normalize_path(F.col("path")).alias("path"))
    return _normalized(live).join(stored, "path", "left_anti").select("table_name", "path")


def vacuum_candidates(
    objects: DataFrame, live: DataFrame, as_of: dt.datetime, retention_hours: int = 168
) -> DataFrame:
    """Unreferenced data files last modified before ``as_of`` minus the retention window."""
    horizon = lit_utc_timestamp(as_of) - F.make_interval(hours=F.lit(retention_hours))
    return orphan_files(objects, live).where(F.col("modified_at") < horizon)


def compaction_plan(objects: DataFrame, live: DataFrame, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Per table with two or more live files below ``target_bytes``: how many target-size files replace them."""
    stored = objects.select(normalize_path(F.col("path")).alias("path"), "size_bytes").dropDuplicates(["path"])
    sized = _normalized(live).join(stored, "path", "inner").where(F.col("size_bytes") < target_bytes)
    return (
        sized.groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("small_files"), F.sum("size_bytes").cast("bigint").alias("small_bytes"))
        .where(F.col("small_files") >= 2)
        .withColumn(
            "planned_files",
            F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("small_bytes") / F.lit(target_bytes)).cast("bigint")),
        )
    )
