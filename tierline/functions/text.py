"""Text normalisation used by the cleansing rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_email(email: Column) -> Column:
    """Strip surrounding space characters (tabs stay) and lower-case every letter."""
    return F.lower(F.trim(email))


def name_piece(full_name: Column, index: int) -> Column:
    """Zero-based piece of a name split at every single space; empty pieces are kept.

    A missing piece or a NULL name gives NULL (``get`` does not raise under ANSI).
    """
    return F.get(F.split(full_name, " ", -1), index)


# Text that is an optional sign and ASCII digits, after trimming spaces (``$`` would allow a final line break).
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def parse_long_id(raw: Column) -> Column:
    """Parse raw id text into a bigint, or NULL when it is not a valid 64-bit integer.

    Valid text is, without leading and trailing spaces, an optional sign followed
    by ASCII digits whose value fits in 64 bits.  Forms such as ``1e5``, ``0x1F``,
    ``12a`` or non-ASCII digits are rejected.
    """
    trimmed = F.trim(raw)
    return F.when(trimmed.rlike(_SIGNED_DIGITS), trimmed.try_cast("bigint"))
