"""Column-level helpers built from Spark's own SQL functions (no Python UDFs)."""

from tierline.functions.columns import (
    MONEY,
    lit_date,
    lit_utc_timestamp,
    money,
    ratio_money,
    utc_date,
)
from tierline.functions.text import name_piece, normalize_email, parse_long_id
from tierline.functions.paths import data_file_predicate, normalize_path, table_of_path

__all__ = [
    "MONEY",
    "lit_date",
    "lit_utc_timestamp",
    "money",
    "ratio_money",
    "utc_date",
    "name_piece",
    "normalize_email",
    "parse_long_id",
    "data_file_predicate",
    "normalize_path",
    "table_of_path",
]
