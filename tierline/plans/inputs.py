"""Load the raw tables a job reads, under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.sources import schemas
from tierline.sources.tables import read_declared, read_delivered

_DECLARED = {
    "bronze_customers": schemas.BRONZE_CUSTOMERS,
    "bronze_products": schemas.BRONZE_PRODUCTS,
    "bronze_orders": schemas.BRONZE_ORDERS,
    "product_deliveries": schemas.PRODUCT_DELIVERIES,
    "employee_changes": schemas.EMPLOYEE_CHANGES,
    "employee_batches": schemas.EMPLOYEE_BATCHES,
    "storage_objects": schemas.STORAGE_OBJECTS,
    "live_files": schemas.LIVE_FILES,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``source_dir`` conformed to its declared schema."""
    return read_declared(spark, table_path(source_dir, name), _DECLARED[name])


def raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` as delivered, without conforming it."""
    return read_delivered(spark, table_path(source_dir, name))
