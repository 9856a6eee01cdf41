"""Managed tables: declared first, filled by column position or name, and widened by explicit columns.

The catalog owns a managed table's files, so dropping the table deletes them.  A
table is therefore only replaced by the application that created it; one left by
another run has to be dropped by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierline.sources.tables import _sql_string, table_properties

CREATED_BY = "tierline.createdBy"


def _declared(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_managed(spark: SparkSession, table: str, schema: StructType, comment: str) -> None:
    """Declare an empty table; an earlier one of that name goes, with its files."""
    run = spark.sparkContext.applicationId
    if spark.catalog.tableExists(table):
        if table_properties(spark, table).get(CREATED_BY) != run:
            raise ValueError(f"{table} was created by another run; drop it before declaring it anew")
        spark.sql(f"DROP TABLE {table}")
    spark.sql(
        f"CREATE TABLE {table} ({_declared(schema)}) USING parquet COMMENT {_sql_string(comment)} "
        f"TBLPROPERTIES ({_sql_string(CREATED_BY)} = {_sql_string(run)})"
    )


def append_by_position(rows: DataFrame, table: str) -> None:
    """Append ``rows``, matching columns by their place and not by their name."""
    rows.write.insertInto(table)


def append_by_name(rows: DataFrame, table: str) -> None:
    """Append ``rows``, matching columns by name in whatever order they come."""
    rows.write.mode("append").saveAsTable(table)


def add_columns(spark: SparkSession, table: str, schema: StructType) -> None:
    """Add nullable columns to a populated table; its rows read NULL there."""
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_declared(schema)})")


def definition(spark: SparkSession, table: str) -> DataFrame:
    """The table's columns, location, comment and properties, one per row."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
