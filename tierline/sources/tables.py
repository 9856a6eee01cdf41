"""Reading inputs and publishing tables.

Publishing writes a table's new content to a fresh folder and only then points
the catalog entry at it.  Readers never see a half-written table, a failed write
leaves the previous content in place, and a table is never overwritten by a plan
that reads it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaMismatch(ValueError):
    """A source does not provide the declared columns or types."""


# Integer types by width, with the decimal digits each needs to hold any value.
_INTEGER_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}


def widens(source: DataType, target: DataType) -> bool:
    """Whether every value of ``source`` converts to ``target`` without loss."""
    src, dst = type(source), type(target)
    if src in _INTEGER_DIGITS:
        if dst in _INTEGER_DIGITS:
            return _INTEGER_DIGITS[src] <= _INTEGER_DIGITS[dst]
        if dst is DecimalType:
            return target.precision - target.scale >= _INTEGER_DIGITS[src]
        # A double holds every integer up to 2**53; wider longs would round.
        return (dst is DoubleType and src is not LongType) or (dst is FloatType and src in (ByteType, ShortType))
    if src is FloatType:
        return dst is DoubleType
    if src is DecimalType and dst is DecimalType:
        return target.scale >= source.scale and target.precision - target.scale >= source.precision - source.scale
    return False


def read_delivered(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet at ``path`` as it was delivered; timestamps written without a zone are UTC.

    Such timestamps are declared as instants to the reader itself, because a
    cast afterwards would read them in the session's time zone.
    """
    df = spark.read.parquet(path)
    if not any(isinstance(f.dataType, TimestampNTZType) for f in df.schema.fields):
        return df
    instants = [
        StructField(f.name, TimestampType() if isinstance(f.dataType, TimestampNTZType) else f.dataType, True)
        for f in df.schema.fields
    ]
    return spark.read.schema(StructType(instants)).parquet(path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns, by name, in the declared types.

    A missing column, or one whose type could lose values on the way to the
    declared type, raises :class:`SchemaMismatch` before anything is read.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"missing declared columns: {missing}")
    wrong = [
        f"{f.name} is {present[f.name].simpleString()}, declared {f.dataType.simpleString()}"
        for f in schema.fields
        if present[f.name] != f.dataType and not widens(present[f.name], f.dataType)
    ]
    if wrong:
        raise SchemaMismatch(f"columns of another type: {wrong}")
    return df.select(
        *[
            (F.col(f.name) if present[f.name] == f.dataType else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` and conform it to a declared schema."""
    return conform(read_delivered(spark, path), schema)


def read_in_ranges(df: DataFrame, column: str, ranges: int) -> DataFrame:
    """``df`` read in up to ``ranges`` parallel ranges of ``column``, each row once.

    Every range is a scan of its own with the borders as pushed filters, so each of its
    tasks yields rows of that range only and no shuffle is needed to keep ranges
    apart.  Where the rows come nearly in order, a range skips the row groups of the
    others.  NULL belongs to the first range.
    """
    shares = [i / ranges for i in range(1, ranges)]
    found = df.agg(F.percentile_approx(column, shares, 1000)).first()[0] if shares else None
    borders = sorted(set(found or ()))
    if not borders:
        return df
    value = F.col(column)
    scans = [df.where(value.isNull() | (value < borders[0]))]
    scans += [df.where((value >= low) & (value < high)) for low, high in zip(borders, borders[1:])]
    return reduce(DataFrame.unionAll, [*scans, df.where(value >= borders[-1])])


def clustered(df: DataFrame, cluster_by: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Lay rows out so each output file covers a narrow range of the clustering keys.

    Range partitioning samples the keys to pick balanced boundaries, then each
    task sorts its own range; files therefore carry tight min/max statistics on
    the keys and readers skip row groups on filters.
    """
    if not cluster_by:
        return df
    cols = [F.col(c).asc_nulls_first() for c in cluster_by]
    ranged = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Table properties that tell how rows are laid out; new ones replace all of them.
CLUSTER_BY = "tierline.clusterBy"
ZORDER_BY = "tierline.zorderBy"


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def _set_properties(spark: SparkSession, table: str, properties: dict[str, str]) -> None:
    if properties:
        assignments = ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({assignments})")


def _columns(schema: StructType) -> list[tuple[str, DataType]]:
    return [(f.name, f.dataType) for f in schema.fields]


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    root: str,
    comment: str | None = None,
    cluster_by: Sequence[str] = (),
    properties: dict[str, str] | None = None,
    laid_out: bool = False,
    check: Callable[[], None] | None = None,
) -> str:
    """Write ``df`` as the new content of external Parquet table ``table``.

    Data goes to ``<root>/<name>/v<stamp>``; the catalog entry is switched only
    after the write has committed and ``check``, if given, has not raised.  If the
    columns have changed, a new entry takes the old one's place and keeps its
    properties.  ``laid_out`` says that ``df`` is clustered already.  Returns the new location.
    """
    name = table.split(".")[-1]
    location = f"{root.rstrip('/')}/{name}/v{time.time_ns()}-{uuid.uuid4().hex[:6]}"
    rows = df if laid_out else clustered(df, cluster_by)
    rows.write.mode("errorifexists").parquet(location)
    if check:
        check()
    props = dict(properties or {})
    if comment is not None:
        props["comment"] = comment
    if cluster_by:
        props[CLUSTER_BY] = ",".join(cluster_by)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=location, source="parquet")
        _set_properties(spark, table, props)
        return location
    layout = {CLUSTER_BY, ZORDER_BY}
    stale = sorted(layout - props.keys()) if layout & props.keys() else []
    if _columns(spark.table(table).schema) == _columns(df.schema):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_sql_string(location)}")
        spark.catalog.refreshTable(table)
        if stale:
            spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ({', '.join(map(_sql_string, stale))})")
        _set_properties(spark, table, props)
        return location
    earlier = spark.catalog.getTable(table)
    if earlier.tableType != "EXTERNAL":
        raise ValueError(f"{table} is not an external table; replacing it would delete its files")
    # The new entry is complete before it gets the name.
    kept = {k: v for k, v in table_properties(spark, table).items() if k not in stale}
    if earlier.description:
        kept["comment"] = earlier.description
    successor = f"{table}_{uuid.uuid4().hex[:8]}"
    spark.catalog.createTable(successor, path=location, source="parquet")
    _set_properties(spark, successor, kept | props)
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"ALTER TABLE {successor} RENAME TO {table}")
    return location


def ensure_database(spark: SparkSession, database: str, root: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_string(root)}")
