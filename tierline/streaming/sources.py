"""Reading a stored table as a stream of its files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierline.sources.tables import conform, read_delivered


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet data at ``path`` (a folder of files, or one file) under ``schema``.

    The file source tracks which files each micro-batch took in the query's
    checkpoint, so a restart neither loses nor repeats a file.  A single file
    is streamed by watching its folder with a name filter.  Values are
    conformed to the declared schema inside the stream.
    """
    delivered = read_delivered(spark, path)
    reader = spark.readStream.schema(delivered.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A row's file tells whether ``path`` is a file; without rows the few empty files are listed.
    row = delivered.select("_metadata.file_path").first()
    file = row[0] if row else next(iter(delivered.inputFiles()), "")
    if posixpath.basename(file) == posixpath.basename(path.rstrip("/")):
        folder, name = posixpath.split(path.rstrip("/"))
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(path)
    return conform(stream, schema)
