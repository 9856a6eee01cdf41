"""Keeping the latest row per key, and auditing repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order_by`` (e.g. ``created_at`` descending).

    Written as ``row_number() = 1`` so Catalyst plans a partial group limit
    before the shuffle: each map task forwards only its own best row per key.
    Rows must be distinguishable by ``order_by`` or identical when tied.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def validity_intervals(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Type-2 history: one row per distinct (key, version) with valid_from, valid_to, is_current.

    Rows equal in key and version must be identical; repeats collapse.
    """
    distinct = df.dropDuplicates([*keys, version_col])
    w = Window.partitionBy(*keys).orderBy(version_col)
    nxt = F.lead(version_col).over(w)
    return distinct.withColumns(
        {"valid_from": F.col(version_col), "valid_to": nxt, "is_current": nxt.isNull()}
    )


def delivery_audit(df: DataFrame, key: str, version_col: str, watched: str) -> DataFrame:
    """Per key delivered in two or more rows: rows, distinct rows, versions, first and
    last version, and whether ``watched`` took two or more values (NULL being one).

    Keys delivered once are left out first, so only repeated rows go through the
    distinct counts, each of which multiplies its input."""
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select(key)
    all_cols = F.struct(*[F.col(c) for c in df.columns])
    distinct_watched = F.count_distinct(watched) + F.max(F.col(watched).isNull().cast("int"))
    return (
        df.join(repeated, key, "left_semi")
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(all_cols).alias("distinct_rows"),
            F.count_distinct(version_col).alias("versions"),
            F.min(version_col).alias("first_created_at"),
            F.max(version_col).alias("last_created_at"),
            (distinct_watched >= 2).alias("status_changed"),
        )
    )
