"""The employee table: a versioned table kept as a change log, and the writes around it.

Reads (history, snapshots, diffs, change feeds, payroll as of a version) are
plans over the change log.  Writes (restore, raise, delete, clone, expiry,
guarded appends, merges) commit new versions to a :class:`ChangeTable` stored
below the shared work folder, and return what they committed, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tierline.functions.text import parse_long_id
from tierline.operators import changes as ops
from tierline.operators.ranking import row_number_over
from tierline.sources import schemas
from tierline.sources.managed import add_columns, append_by_name, append_by_position, create_managed
from tierline.sources.tables import SchemaMismatch
from tierline.sources.versioned import ChangeTable, ConstraintViolation, set_constraints
from tierline.session import work_path

KEYS = ["id"]
VALUES = ["name", "dept", "salary", "bonus"]
COLUMNS = [*KEYS, *VALUES]
# Checks on arriving rows: a 64-bit integer id and a positive salary.
SALARY_POSITIVE = ("salary_positive", "salary > 0")
INVALID_ID = "invalid_id"
SALARY_NOT_POSITIVE = "salary_not_positive"
REPEATED_ID = "repeated_id"
SCHEMA_MISMATCH = "schema_mismatch"


def import_changes(spark: SparkSession, changes: DataFrame, name: str = "employees") -> ChangeTable:
    """Store a delivered change log as a new versioned table below the shared folder."""
    return ChangeTable.create(spark, changes.select(*COLUMNS, *ops.META), work_path(spark, name), KEYS)


def _committed(table: ChangeTable, version: int | None, columns: list[str]) -> DataFrame:
    log = table.changes()
    if version is None:
        return log.where(F.lit(False)).select(*columns)
    return log.where(F.col(ops.VERSION) == version).select(*columns)


# ---------------------------------------------------------------- reads

def rows_per_version(changes: DataFrame) -> DataFrame:
    return ops.rows_per_version(changes, KEYS)


def history(changes: DataFrame) -> DataFrame:
    return ops.history(changes, KEYS)


def snapshot_at_version(changes: DataFrame, version: int) -> DataFrame:
    return ops.snapshot_checked(changes, KEYS, version)


def snapshot_at_time(changes: DataFrame, timestamp: dt.datetime | str) -> DataFrame:
    return ops.snapshot_at_time(changes, KEYS, timestamp)


def salary_diff(changes: DataFrame, old: int, new: int) -> DataFrame:
    return ops.version_diff(changes, KEYS, old, new, "salary", carry=["name", "dept"])


def change_feed(changes: DataFrame, start: int, end: int) -> DataFrame:
    ops.check_version(changes, start)
    ops.check_version(changes, end)
    return ops.change_feed(changes, KEYS, start, end)


def dept_payroll_as_of(changes: DataFrame, version: int) -> DataFrame:
    return ops.dept_payroll(ops.snapshot_checked(changes, KEYS, version))


# ---------------------------------------------------------------- version-making writes

def restore(table: ChangeTable, target: int) -> DataFrame:
    """Restore ``target`` as a new RESTORE version; the compensating rows it committed."""
    rows = ops.restore_changes(table.changes(), KEYS, target).select(*COLUMNS, ops.CHANGE_TYPE)
    version = table.append_version(rows, "RESTORE")
    return _committed(table, version, [*COLUMNS, *ops.META])


def raise_salaries(table: ChangeTable, dept: str, factor: float) -> DataFrame:
    """Multiply the salary of one department's current rows as a new UPDATE version."""
    rows = ops.update_changes(
        table.changes(), KEYS, F.col("dept") == F.lit(dept), {"salary": F.col("salary") * F.lit(factor)}
    ).select(*COLUMNS, ops.CHANGE_TYPE)
    version = table.append_version(rows, "UPDATE")
    return _committed(table, version, [*COLUMNS, ops.VERSION, ops.OPERATION, ops.CHANGE_TYPE])


def delete_all(table: ChangeTable) -> DataFrame:
    """Delete every current row as a new DELETE version; the delete rows committed."""
    rows = ops.delete_changes(table.changes(), KEYS).select(*COLUMNS, ops.CHANGE_TYPE)
    version = table.append_version(rows, "DELETE")
    return _committed(table, version, [*COLUMNS, ops.VERSION, ops.OPERATION, ops.CHANGE_TYPE])


def expire(table: ChangeTable, retention: dt.timedelta, location: str) -> DataFrame:
    """Drop history older than ``retention`` before the last commit, as one replacing write."""
    log = table.changes()
    horizon = ops.horizon_version(log, retention)
    kept = log.dropDuplicates([*KEYS, ops.VERSION]) if horizon is None else ops.expire_history(log, KEYS, horizon)
    table.replace(kept.select(*COLUMNS, *ops.META), location)
    return table.changes()


def clone(table: ChangeTable, version: int, location: str) -> ChangeTable:
    """An independent table holding the snapshot at ``version`` as its version 1."""
    return ChangeTable.from_snapshot(table.spark, table.snapshot(version), location, KEYS, version=1)


# ---------------------------------------------------------------- arriving batches

def source_schema_ok(batches: DataFrame) -> bool:
    """Whether arriving batches carry exactly the declared columns with their declared types."""
    return {f.name: f.dataType for f in batches.schema.fields} == {
        f.name: f.dataType for f in schemas.EMPLOYEE_BATCHES.fields
    }


def aligned(batches: DataFrame) -> DataFrame:
    """The declared columns of batches that do not match the declared schema.

    Such batches are only reported and rejected, so a missing column or a value
    of another type reads NULL here instead of stopping the job.
    """
    return batches.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in batches.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schemas.EMPLOYEE_BATCHES.fields
        ]
    )


def batch_verdicts(batches: DataFrame, schema_ok: bool = True) -> DataFrame:
    """Per batch: batch_ts, rows, accepted, reason and whether an id value repeats.

    Two aggregations: first per (batch, parsed id), which also finds repeated
    ids without a distinct count, then per batch.
    """
    pid = parse_long_id(F.col("id"))
    per_id = batches.groupBy("batch_id", pid.alias("_pid")).agg(
        F.min("batch_ts").alias("batch_ts"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(pid.isNull()).alias("_bad_id"),
        F.count_if(~F.coalesce(F.col("salary") > 0, F.lit(False))).alias("_bad_salary"),
    )
    per_batch = per_id.groupBy("batch_id").agg(
        F.min("batch_ts").alias("batch_ts"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum("_bad_id").alias("_bad_id"),
        F.sum("_bad_salary").alias("_bad_salary"),
        F.max(F.when(F.col("_pid").isNotNull(), F.col("_n"))).alias("_max_per_id"),
    )
    reason = (
        F.when(F.lit(not schema_ok), F.lit(SCHEMA_MISMATCH))
        .when(F.col("_bad_id") > 0, F.lit(INVALID_ID))
        .when(F.col("_bad_salary") > 0, F.lit(SALARY_NOT_POSITIVE))
    )
    return per_batch.select(
        "batch_id",
        "batch_ts",
        "rows",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.coalesce(F.col("_max_per_id") > 1, F.lit(False)).alias("repeated_id"),
    )


def _numbered_batches(verdicts: DataFrame, first_version: int) -> DataFrame:
    """Applied batches numbered in (batch_ts, batch_id) order as versions from ``first_version``."""
    numbered = row_number_over(verdicts, [F.col("batch_ts").asc(), F.col("batch_id").asc()], name="_seq")
    return numbered.select("batch_id", (F.col("_seq") + F.lit(first_version - 1)).cast("bigint").alias(ops.VERSION))


def _typed_batch_rows(batches: DataFrame) -> DataFrame:
    return batches.select(
        "batch_id", parse_long_id(F.col("id")).alias("id"), "name", "dept", "salary", "bonus"
    )


def guarded_append(table: ChangeTable, batches: DataFrame, schema_ok: bool = True) -> DataFrame:
    """Append every accepted batch, each as one new version; the table after all of them.

    A batch is accepted only when all of its rows have a valid id and a positive
    salary.  Verdicts, version numbers and the rows are computed in one
    distributed pass and committed by one write, a partition folder per version.
    """
    first, stamp = table.next_commit()
    verdicts = batch_verdicts(batches, schema_ok).where("accepted")
    versions = _numbered_batches(verdicts, first)
    rows = _typed_batch_rows(batches).join(versions, "batch_id").select(
        *COLUMNS,
        ops.VERSION,
        F.timestamp_micros(F.unix_micros(F.lit(stamp)) + F.col(ops.VERSION) - F.lit(first)).alias(ops.COMMIT_TS),
        F.lit("WRITE").alias(ops.OPERATION),
        F.lit(ops.INSERT).alias(ops.CHANGE_TYPE),
    )
    table.append_versions(rows, first)
    return table.snapshot()


def upsert_merge(table: ChangeTable, batches: DataFrame, schema_ok: bool = True) -> DataFrame:
    """Merge applied batches by id, each as one version of update and insert rows.

    A batch applies when it passes the append checks and repeats no id.  A row
    is an insert when its id is neither in the current table nor in an earlier
    applied batch, else an update that replaces the whole row.
    """
    first, stamp = table.next_commit()
    verdicts = batch_verdicts(batches, schema_ok).where("accepted AND NOT repeated_id")
    versions = _numbered_batches(verdicts, first)
    current = table.snapshot().select(F.col("id").alias("_cur"))
    rows = _typed_batch_rows(batches).join(versions, "batch_id")
    rows = rows.join(current, rows["id"] == current["_cur"], "left")
    first_seen = F.row_number().over(Window.partitionBy("id").orderBy(ops.VERSION)) == 1
    change_type = F.when(first_seen & F.col("_cur").isNull(), F.lit(ops.INSERT)).otherwise(F.lit(ops.UPDATE))
    staged = rows.select(
        *COLUMNS,
        ops.VERSION,
        F.timestamp_micros(F.unix_micros(F.lit(stamp)) + F.col(ops.VERSION) - F.lit(first)).alias(ops.COMMIT_TS),
        F.lit("MERGE").alias(ops.OPERATION),
        change_type.alias(ops.CHANGE_TYPE),
    )
    table.append_versions(staged, first)
    return table.snapshot()


def rebuild_with_added_column(
    changes: DataFrame, location: str, column: str = "bonus"
) -> tuple[ChangeTable, bool]:
    """Rebuild the table at ``location`` so that ``column`` arrives by schema evolution.

    The versions before the first one that carries a value in ``column`` are
    written without it, as the table was before the column existed.  The
    later versions are then appended: without schema merging the write is
    refused and stores nothing; with it the column is added and reads NULL in
    the earlier versions.  Returns the table and whether the plain append was
    refused.  Its latest snapshot equals that of ``changes``.
    """
    spark = changes.sparkSession
    log = changes.select(*COLUMNS, *ops.META)
    first_with = log.where(F.col(column).isNotNull()).agg(F.min(ops.VERSION)).first()[0]
    oldest = log.agg(F.min(ops.VERSION)).first()[0]
    if first_with is None or oldest is None or first_with <= oldest:
        return ChangeTable.create(spark, log, location, KEYS), False
    table = ChangeTable.create(spark, log.where(F.col(ops.VERSION) < first_with).drop(column), location, KEYS)
    later = log.where(F.col(ops.VERSION) >= first_with)
    refused = False
    try:
        table.append_versions(later, int(first_with))
    except SchemaMismatch:
        refused = True
    if refused:
        table.append_versions(later, int(first_with), merge_schema=True)
    return table, refused


def schema_evolution(changes: DataFrame, location: str, column: str = "bonus") -> DataFrame:
    """The current table after :func:`rebuild_with_added_column`, in the table's columns."""
    table, _ = rebuild_with_added_column(changes, location, column)
    current = table.snapshot()
    if column not in current.columns:
        current = current.withColumn(column, F.lit(None).cast(changes.schema[column].dataType))
    return current.select(*COLUMNS)


LOAD_STAGES = "stage string, succeeded boolean, table_rows bigint, table_version bigint"
_BAD_ID = "not an employee id"


def load_with_retry(table: ChangeTable, batches: DataFrame, version: int) -> DataFrame:
    """Append all arriving rows in one write; if a bad id breaks it, again without such rows.

    Ids become numbers while the rows are written, and a task that meets one that is
    none stops the write.  Such a write leaves the table as it was: same rows, no new
    version.  ``table`` is append-only and at ``version``.  One row per stage: the state
    before, the first write and, if that failed, the retry.
    """
    pid = parse_long_id(F.col("id"))

    def append(rows: DataFrame) -> None:
        first, stamp = table.next_commit()
        first = max(first, version + 1)  # an emptied table has no row to tell its version
        checked = F.coalesce(pid, F.raise_error(F.concat(F.lit(f"{_BAD_ID}: "), F.coalesce("id", F.lit("NULL")))).cast("bigint"))
        stamped = rows.select(
            checked.alias("id"), *VALUES,
            F.lit(first).cast("bigint").alias(ops.VERSION), F.lit(stamp).alias(ops.COMMIT_TS),
            F.lit("WRITE").alias(ops.OPERATION), F.lit(ops.INSERT).alias(ops.CHANGE_TYPE),
        )
        table.append_versions(stamped, first)

    def state(stage: str, succeeded: bool | None) -> tuple:
        return stage, succeeded, table.snapshot().count(), max(table.last_version() or 0, version)

    stages = [state("before", None)]
    try:
        append(batches)
        stages.append(state("first_write", True))
    except Exception as error:  # Spark reports failed writes by several classes
        if _BAD_ID not in str(error):
            raise
        stages.append(state("first_write", False))
        append(batches.where(pid.isNotNull()))
        stages.append(state("retry", True))
    return table.spark.createDataFrame(stages, LOAD_STAGES)


# ---------------------------------------------------------------- catalog

def managed_table(changes: DataFrame, name: str) -> DataFrame:
    """Set up the current employees as managed table ``name``; the table opened by its name.

    It is declared without a bonus and loaded with the employees who have none.  Then
    the column is added, and those with a bonus follow.
    """
    spark = changes.sparkSession
    current = ops.snapshot(changes, KEYS).select(*COLUMNS).persist()
    try:
        create_managed(spark, name, current.drop("bonus").schema, "Current employees.")
        append_by_position(current.where("bonus IS NULL").drop("bonus"), name)
        add_columns(spark, name, current.select("bonus").schema)
        append_by_name(current.where("bonus IS NOT NULL"), name)
    finally:
        current.unpersist()
    return spark.table(name)


CONSTRAINT_RESULT = StructType(
    [
        StructField("constraint_name", StringType()),
        StructField("rows_checked", LongType()),
        StructField("violating_rows", LongType()),
        StructField("added", BooleanType()),
    ]
)


def table_name(prefix: str = "employees") -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def add_constraint_report(table: ChangeTable, constraint: str, predicate: str) -> DataFrame:
    """Add a CHECK constraint if the table satisfies it; one row reporting the check."""
    checked, bad, added = table.add_constraint(constraint, predicate)
    return table.spark.createDataFrame([(constraint, checked, bad, added)], CONSTRAINT_RESULT)


def reregister(table: ChangeTable, name: str, constraints: dict[str, str]) -> ChangeTable:
    """Drop the catalog entry (files stay) and register the location again.

    The schema, added columns included, is recovered from the files; the
    constraints, which lived in the dropped entry, are given again and re-checked.
    If a row breaks one, the entry is dropped again and the job fails: a table is
    never left open to writes without the constraints asked for.
    """
    location = table.location
    table.drop_registration()
    again = ChangeTable(table.spark, location, KEYS)
    again.register(name)
    broken = {n: bad for n, (_, bad, added) in set_constraints(again, constraints).items() if not added}
    if broken:
        again.drop_registration()
        raise ConstraintViolation(f"stored rows break constraints {broken}; {name} was not registered")
    return again
