"""Declared schemas of the raw (bronze) inputs and of the employee table."""

import re

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SIMPLE: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def _type(name: str) -> DataType:
    decimal = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if decimal:
        return DecimalType(int(decimal.group(1)), int(decimal.group(2)))
    return _SIMPLE[name]


def schema_of(ddl: str) -> StructType:
    """A StructType from ``"name type, ..."`` text, usable before any session exists."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl):
        name, type_name = part.split()
        fields.append(StructField(name, _type(type_name), True))
    return StructType(fields)


BRONZE_CUSTOMERS = schema_of(
    "customer_id bigint, email string, full_name string, country string, "
    "signup_date date, created_at timestamp"
)
BRONZE_PRODUCTS = schema_of(
    "product_id bigint, product_name string, category string, tier string, "
    "price decimal(10,2), created_at timestamp"
)
PRODUCT_DELIVERIES = BRONZE_PRODUCTS
BRONZE_ORDERS = schema_of(
    "order_id bigint, customer_id bigint, product_id bigint, quantity int, "
    "order_date date, status string, created_at timestamp"
)
EMPLOYEE_CHANGES = schema_of(
    "id bigint, name string, dept string, salary double, bonus double, _version bigint, "
    "_commit_ts timestamp, _operation string, _change_type string"
)
EMPLOYEE_BATCHES = schema_of(
    "batch_id bigint, batch_ts timestamp, id string, name string, dept string, salary double, bonus double"
)
STORAGE_OBJECTS = schema_of("path string, size_bytes bigint, modified_at timestamp")
LIVE_FILES = schema_of("table_name string, path string")
