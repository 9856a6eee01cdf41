"""Typed column helpers: money, dates and UTC calendar days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The pipeline's money type for per-row amounts.
MONEY = "decimal(10,2)"


def money(col: Column, type_: str = MONEY) -> Column:
    """Cast to a money type; Spark rounds half up when it drops decimal places."""
    return col.cast(type_)


def ratio_money(numerator: Column, denominator: Column, type_: str = MONEY) -> Column:
    """numerator / denominator as money rounded half up, NULL when the divisor is 0 or NULL."""
    return F.when(denominator != 0, (numerator / denominator).cast(type_))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def lit_date(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def lit_utc_timestamp(value: dt.datetime | str) -> Column:
    """A timestamp literal read as UTC (naive values and strings are taken as UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
