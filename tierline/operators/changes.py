"""Versioned data kept as a change table.

A change table holds the user's columns plus ``_version`` (the commit that made
the change), ``_commit_ts`` (its time, one per version), ``_operation`` (WRITE,
UPDATE, DELETE, MERGE, RESTORE, ...) and ``_change_type`` (insert, update or
delete; a delete row carries the values the row had).  Each version holds at
most one change per key; rows equal in key and version are identical, so exact
repeats are harmless everywhere below.

The snapshot at version ``v`` holds, for each key, its change row with the
greatest ``_version <= v``, unless that row is a delete.  All operators are
plain DataFrame plans: snapshots are one aggregation keyed by the table key,
with partial aggregation on the map side, so a key's history never has to sit
in one task with other keys' histories, and several snapshots come out of the
same single pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions import lit_utc_timestamp

VERSION = "_version"
COMMIT_TS = "_commit_ts"
OPERATION = "_operation"
CHANGE_TYPE = "_change_type"
META = (VERSION, COMMIT_TS, OPERATION, CHANGE_TYPE)

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


class VersionNotFound(LookupError):
    """A version or time outside the readable history was requested."""


def value_columns(changes: DataFrame, keys: Sequence[str]) -> list[str]:
    """The user's non-key columns, in table order."""
    return [c for c in changes.columns if c not in keys and c not in META]


def version_range(changes: DataFrame) -> tuple[int, int]:
    """Smallest and greatest version present; raises on an empty history."""
    row = changes.agg(F.min(VERSION).alias("lo"), F.max(VERSION).alias("hi")).first()
    if row["lo"] is None:
        raise VersionNotFound("the change table is empty")
    return int(row["lo"]), int(row["hi"])


def check_version(changes: DataFrame, version: int) -> int:
    """Return ``version`` if it lies in the readable history, else raise."""
    lo, hi = version_range(changes)
    if not lo <= version <= hi:
        raise VersionNotFound(f"version {version} is outside the readable history {lo}..{hi}")
    return version


def version_at(changes: DataFrame, timestamp: dt.datetime | str) -> int:
    """The greatest version committed at or before ``timestamp`` (a UTC time)."""
    row = changes.where(F.col(COMMIT_TS) <= lit_utc_timestamp(timestamp)).agg(F.max(VERSION).alias("v")).first()
    if row["v"] is None:
        raise VersionNotFound(f"no version was committed at or before {timestamp}")
    return int(row["v"])


def _row_struct(changes: DataFrame, keys: Sequence[str]) -> Column:
    # _version first: struct ordering then picks the newest change of a key.
    cols = [VERSION, *value_columns(changes, keys), COMMIT_TS, OPERATION, CHANGE_TYPE]
    return F.struct(*[F.col(c) for c in cols if c in changes.columns])


def latest_rows(changes: DataFrame, keys: Sequence[str], bounds: Mapping[str, int | None]) -> DataFrame:
    """Per key, its newest change row at or before each bound, in one aggregation.

    Returns the keys plus one struct column per bound name (NULL when the key
    has no change up to that version); ``None`` as a bound means no limit.
    Deletes are kept, so callers can tell "deleted" from "never present".
    """
    row = _row_struct(changes, keys)
    aggs = [
        F.max(row if bound is None else F.when(F.col(VERSION) <= bound, row)).alias(name)
        for name, bound in bounds.items()
    ]
    return changes.groupBy(*keys).agg(*aggs)


def _present(struct_col: str) -> Column:
    return F.col(struct_col).isNotNull() & (F.col(f"{struct_col}.{CHANGE_TYPE}") != DELETE)


def snapshot(changes: DataFrame, keys: Sequence[str], version: int | None = None) -> DataFrame:
    """The table as of ``version`` (the latest when ``None``): keys and values."""
    values = value_columns(changes, keys)
    if version is not None:
        changes = changes.where(F.col(VERSION) <= version)
    # The row with no later one.  Most keys change rarely, so an aggregation would sort every row
    # before the shuffle without sparing any.
    newest = Window.partitionBy(*keys).orderBy(VERSION, *values, CHANGE_TYPE)
    latest = changes.withColumn("_later", F.lead(F.lit(1)).over(newest)).where(F.col("_later").isNull())
    return latest.where(F.col(CHANGE_TYPE) != DELETE).select(*keys, *values)


def snapshot_checked(changes: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """Snapshot at ``version``, raising :class:`VersionNotFound` outside the history."""
    return snapshot(changes, keys, check_version(changes, version))


def snapshot_at_time(changes: DataFrame, keys: Sequence[str], timestamp: dt.datetime | str) -> DataFrame:
    """Snapshot at the last version committed at or before ``timestamp``."""
    return snapshot(changes, keys, version_at(changes, timestamp))


def history(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per version: commit time, operation and distinct inserted, updated, deleted rows.

    Repeats are collapsed by a first aggregation on (version, key), which also
    spreads a version holding most of the rows over many tasks; the second
    aggregation then sees at most one row per key and version.
    """
    per_key = changes.groupBy(VERSION, *keys).agg(
        F.first(COMMIT_TS).alias(COMMIT_TS), F.first(OPERATION).alias(OPERATION), F.first(CHANGE_TYPE).alias("t")
    )
    return per_key.groupBy(VERSION).agg(
        F.min(COMMIT_TS).alias("commit_ts"),
        F.min(OPERATION).alias("operation"),
        F.count_if(F.col("t") == INSERT).alias("inserted"),
        F.count_if(F.col("t") == UPDATE).alias("updated"),
        F.count_if(F.col("t") == DELETE).alias("deleted"),
    ).select(F.col(VERSION).alias("version"), "commit_ts", "operation", "inserted", "updated", "deleted")


def rows_per_version(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count of the snapshot at every version from the first to the last.

    Each non-delete change row makes its key present from its version until the
    key's next change; that interval contributes +1 at its start and -1 at its
    end.  Summing the deltas per version and taking a running sum over the
    versions gives every snapshot's size in one pass over the changes.  A repeat
    ends at its own version, so it contributes nothing.  The last window runs
    over one row per version, i.e. per commit, not per data row.
    """
    per_key = Window.partitionBy(*keys).orderBy(VERSION)
    starts = changes.select(
        F.col(VERSION).alias("v"),
        F.lead(VERSION).over(per_key).alias("next_v"),
        (F.col(CHANGE_TYPE) != DELETE).alias("present"),
    ).where(F.col("present") & (F.col("next_v").isNull() | (F.col("next_v") != F.col("v"))))
    deltas = (
        starts.select(F.explode(F.array(F.struct(F.col("v").alias("at"), F.lit(1).alias("d")),
                                        F.struct(F.col("next_v").alias("at"), F.lit(-1).alias("d")))).alias("e"))
        .where(F.col("e.at").isNotNull())
        .groupBy(F.col("e.at").alias("version"))
        .agg(F.sum("e.d").alias("delta"))
    )
    commits = changes.groupBy(F.col(VERSION).alias("version")).agg(F.min(COMMIT_TS).alias("commit_ts"))
    lo, hi = version_range(changes)
    spark = changes.sparkSession
    versions = spark.range(lo, hi + 1).select(F.col("id").alias("version"))
    running = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        versions.join(commits, "version", "left")
        .join(deltas, "version", "left")
        .select(
            "version",
            "commit_ts",
            F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("bigint").alias("rows"),
        )
    )


def version_diff(
    changes: DataFrame,
    keys: Sequence[str],
    old: int,
    new: int,
    column: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Keys present in both snapshots whose ``column`` differs, with before and after values.

    This is the before-and-after inner join of two snapshots: inserted and
    deleted keys, and changes to or from NULL, are not reported.  ``carry``
    columns come from the new snapshot.  Both snapshots come from one pass.
    """
    check_version(changes, old)
    check_version(changes, new)
    both = latest_rows(changes.where(F.col(VERSION) <= max(old, new)), keys, {"o": old, "n": new})
    return both.where(_present("o") & _present("n") & (F.col(f"o.{column}") != F.col(f"n.{column}"))).select(
        *keys,
        *[F.col(f"n.{c}").alias(c) for c in carry],
        F.col(f"o.{column}").alias(f"{column}_before"),
        F.col(f"n.{column}").alias(f"{column}_now"),
    )


def _stamped(df: DataFrame, version: int, commit_ts: Column | None, operation: str) -> DataFrame:
    out = df.withColumn(VERSION, F.lit(version).cast("bigint"))
    if commit_ts is not None:
        out = out.withColumn(COMMIT_TS, commit_ts.cast("timestamp"))
    return out.withColumn(OPERATION, F.lit(operation))


def restore_changes(
    changes: DataFrame, keys: Sequence[str], target: int, commit_ts: Column | None = None
) -> DataFrame:
    """Compensating change rows that make version g + 1 equal the snapshot at ``target``.

    insert for keys only in the target snapshot (target values), delete for keys
    only in the current one (current values), update for keys in both whose
    values differ, NULL equal to NULL (target values).  No history is erased.
    """
    check_version(changes, target)
    _, latest = version_range(changes)
    values = value_columns(changes, keys)
    both = latest_rows(changes, keys, {"t": target, "c": None})
    in_t, in_c = _present("t"), _present("c")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"t.{c}").eqNullSafe(F.col(f"c.{c}"))
    change_type = (
        F.when(in_t & ~in_c, F.lit(INSERT))
        .when(~in_t & in_c, F.lit(DELETE))
        .when(in_t & in_c & ~same, F.lit(UPDATE))
    )
    source = F.when(in_t, F.col("t")).otherwise(F.col("c"))
    rows = both.select(*keys, source.alias("s"), change_type.alias(CHANGE_TYPE)).where(
        F.col(CHANGE_TYPE).isNotNull()
    )
    rows = rows.select(*keys, *[F.col(f"s.{c}").alias(c) for c in values], CHANGE_TYPE)
    stamped = _stamped(rows, latest + 1, commit_ts, "RESTORE")
    return stamped.select(*keys, *values, *[c for c in META if c in stamped.columns])


def change_feed(changes: DataFrame, keys: Sequence[str], start: int, end: int) -> DataFrame:
    """Row-level changes of versions ``start..end``: inserts, deletes and update pre/post images.

    The pre-image of an update is the key's row in the snapshot at the version
    before it: the newest earlier change of the key, found with a range frame
    over the key's versions in the same pass that drops repeats.
    """
    values = value_columns(changes, keys)
    per_key = Window.partitionBy(*keys).orderBy(VERSION)
    before = per_key.rangeBetween(Window.unboundedPreceding, -1)
    row = F.struct(F.col(VERSION), *[F.col(c) for c in values], F.col(CHANGE_TYPE))
    scoped = changes.where(F.col(VERSION) <= end).select(
        *keys,
        *values,
        *META,
        F.max(row).over(before).alias("_prev"),
        F.coalesce(F.lag(VERSION).over(per_key) == F.col(VERSION), F.lit(False)).alias("_repeat"),
    ).where(~F.col("_repeat") & (F.col(VERSION) >= start))
    prev_present = F.col("_prev").isNotNull() & (F.col(f"_prev.{CHANGE_TYPE}") != DELETE)
    images = F.when(
        F.col(CHANGE_TYPE) == UPDATE,
        F.array(
            F.struct(
                F.lit("update_preimage").alias("k"),
                *[F.when(prev_present, F.col(f"_prev.{c}")).alias(c) for c in values],
            ),
            F.struct(F.lit("update_postimage").alias("k"), *[F.col(c) for c in values]),
        ),
    ).otherwise(F.array(F.struct(F.col(CHANGE_TYPE).alias("k"), *[F.col(c) for c in values])))
    return scoped.select(*keys, VERSION, COMMIT_TS, F.explode(images).alias("img")).select(
        *keys, VERSION, COMMIT_TS, F.col("img.k").alias(CHANGE_TYPE), *[F.col(f"img.{c}").alias(c) for c in values]
    )


def expire_history(changes: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """A change table whose oldest version is ``horizon``.

    The snapshot at the horizon becomes that version's insert rows (stamped with
    its commit time and operation), and every later change is kept as it is.
    Snapshots from the horizon on are unchanged; older versions are gone.
    """
    values = value_columns(changes, keys)
    commit = changes.where(F.col(VERSION) == horizon).agg(
        F.unix_micros(F.min(COMMIT_TS)).alias("ts"), F.min(OPERATION).alias("op")
    ).first()
    base = snapshot(changes, keys, horizon).select(
        *keys, *values, F.lit(horizon).cast("bigint").alias(VERSION), F.timestamp_micros(F.lit(commit["ts"])).alias(COMMIT_TS),
        F.lit(commit["op"]).alias(OPERATION), F.lit(INSERT).alias(CHANGE_TYPE),
    )
    later = changes.where(F.col(VERSION) > horizon).dropDuplicates([*keys, VERSION])
    return base.unionByName(later.select(*keys, *values, *META))


def horizon_version(changes: DataFrame, retention: dt.timedelta) -> int | None:
    """Greatest version committed at or before (last commit - retention); None if none is."""
    last = changes.agg(F.unix_micros(F.max(COMMIT_TS)).alias("m")).first()["m"]
    if last is None:
        return None
    limit = F.timestamp_micros(F.lit(last - retention // dt.timedelta(microseconds=1)))
    row = changes.where(F.col(COMMIT_TS) <= limit).agg(F.max(VERSION).alias("h")).first()
    return None if row["h"] is None else int(row["h"])


def update_changes(
    changes: DataFrame,
    keys: Sequence[str],
    condition: Column,
    assignments: Mapping[str, Column],
    commit_ts: Column | None = None,
) -> DataFrame:
    """Update rows of the current snapshot matching ``condition``; the update change rows.

    Assignment expressions see the old values and are cast back to the
    column's type.  A NULL condition leaves the row untouched.
    """
    _, latest = version_range(changes)
    current = snapshot(changes, keys)
    types = dict(current.dtypes)
    matched = current.where(F.coalesce(condition, F.lit(False)))
    updated = matched.withColumns({c: e.cast(types[c]) for c, e in assignments.items()})
    rows = _stamped(updated.withColumn(CHANGE_TYPE, F.lit(UPDATE)), latest + 1, commit_ts, "UPDATE")
    return rows.select(*current.columns, *[c for c in META if c in rows.columns])


def delete_changes(
    changes: DataFrame, keys: Sequence[str], condition: Column | None = None, commit_ts: Column | None = None
) -> DataFrame:
    """Delete rows of the current snapshot matching ``condition`` (all rows when None).

    The delete rows carry the values the rows had, so every earlier version
    stays readable and a restore can bring them back.
    """
    _, latest = version_range(changes)
    current = snapshot(changes, keys)
    matched = current if condition is None else current.where(F.coalesce(condition, F.lit(False)))
    rows = _stamped(matched.withColumn(CHANGE_TYPE, F.lit(DELETE)), latest + 1, commit_ts, "DELETE")
    return rows.select(*current.columns, *[c for c in META if c in rows.columns])


def dept_payroll(snap: DataFrame, group: str = "dept") -> DataFrame:
    """Headcount, total, mean salary and total bonus per group of a snapshot."""
    return snap.groupBy(group).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("salary").alias("total_salary"),
        (F.sum("salary") / F.count(F.lit(1))).alias("avg_salary"),
        F.sum("bonus").alias("total_bonus"),
    )
