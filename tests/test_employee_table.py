"""Laws of the versioned employee table, on small change logs built here and on the test tables."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tierline.operators import changes as ops
from tierline.plans import employees, jobs
from tierline.plans.inputs import load
from tierline.session import work_path
from tierline.sources import schemas

from conftest import data_root
from helpers import assert_same_bag

SCHEMA = (
    "id bigint, name string, dept string, salary double, bonus double, "
    "_version bigint, _commit_ts timestamp, _operation string, _change_type string"
)


def ts(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, 12, 0, 0)


@pytest.fixture(scope="module")
def small_log(spark):
    # Made up for the test: ids 1..4 over five versions, with a repeated row,
    # a delete and re-insert of id 2, a NULL bonus turning into a value, and
    # no row at all for version 4.
    rows = [
        (1, "Ann", "Eng", 100.0, None, 1, ts(1), "WRITE", "insert"),
        (2, "Bob", "Ops", 80.0, None, 1, ts(1), "WRITE", "insert"),
        (2, "Bob", "Ops", 80.0, None, 1, ts(1), "WRITE", "insert"),
        (3, "Cid", "Eng", 90.0, None, 1, ts(1), "WRITE", "insert"),
        (1, "Ann", "Eng", 110.0, 5.0, 2, ts(2), "UPDATE", "update"),
        (2, "Bob", "Ops", 80.0, None, 3, ts(3), "DELETE", "delete"),
        (2, "Bob", "Ops", 85.0, None, 5, ts(5), "MERGE", "insert"),
        (4, "Dee", "Ops", 70.0, 1.0, 5, ts(5), "MERGE", "insert"),
        (3, "Cid", "Eng", 95.0, None, 5, ts(5), "MERGE", "update"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def brute_snapshot(log_rows, version):
    best = {}
    for r in set(log_rows):
        if r[5] <= version and (r[0] not in best or r[5] > best[r[0]][5]):
            best[r[0]] = r
    return sorted(r[:5] for r in best.values() if r[8] != "delete")


def test_snapshots_match_brute_force(small_log):
    log_rows = [tuple(r) for r in small_log.collect()]
    for v in range(1, 6):
        got = sorted(tuple(r) for r in ops.snapshot(small_log, ["id"], v).collect())
        assert got == brute_snapshot(log_rows, v), v


def test_rows_per_version_follows_the_law(small_log):
    counts = {r["version"]: (r["rows"], r["commit_ts"]) for r in ops.rows_per_version(small_log, ["id"]).collect()}
    assert sorted(counts) == [1, 2, 3, 4, 5]
    assert [counts[v][0] for v in range(1, 6)] == [3, 3, 2, 2, 4]
    assert counts[4][1] is None
    hist = {r["version"]: r for r in ops.history(small_log, ["id"]).collect()}
    for v in (2, 3, 5):
        assert counts[v][0] == counts[v - 1][0] + hist[v]["inserted"] - hist[v]["deleted"]
    assert hist[1]["inserted"] == 3


def test_out_of_range_versions_raise(small_log):
    with pytest.raises(ops.VersionNotFound):
        ops.snapshot_checked(small_log, ["id"], 6)
    with pytest.raises(ops.VersionNotFound):
        ops.snapshot_checked(small_log, ["id"], 0)
    with pytest.raises(ops.VersionNotFound):
        ops.snapshot_at_time(small_log, ["id"], dt.datetime(2024, 12, 31))
    assert ops.version_at(small_log, ts(4)) == 3
    assert ops.version_at(small_log, ts(5)) == 5


def test_change_feed_applied_to_the_start_gives_the_end(small_log):
    log_rows = [tuple(r) for r in small_log.collect()]
    feed = ops.change_feed(small_log, ["id"], 2, 5).collect()
    state = {r[0]: r for r in brute_snapshot(log_rows, 1)}
    step = {"delete": 0, "update_preimage": 1, "update_postimage": 2, "insert": 3}
    for r in sorted(feed, key=lambda r: (r["_version"], step[r["_change_type"]])):
        values = (r["id"], r["name"], r["dept"], r["salary"], r["bonus"])
        if r["_change_type"] == "delete":
            assert state.pop(r["id"]) == values
        elif r["_change_type"] == "update_preimage":
            assert state[r["id"]] == values
        else:
            state[r["id"]] = values
    assert sorted(state.values()) == brute_snapshot(log_rows, 5)


def test_restore_job_law_on_the_test_tables(spark):
    source = os.path.join(data_root(), "sf0.01")
    committed = jobs.employee_restore_changes(spark, source, 29)
    log = load(spark, source, "employee_changes")
    applied = log.unionByName(committed)
    g = ops.version_range(log)[1]
    assert_same_bag(ops.snapshot(applied, ["id"], g + 1).collect(), ops.snapshot(log, ["id"], 29).collect())


ROW_SCHEMA = "id bigint, name string, dept string, salary double, bonus double, _change_type string"


def test_rebuild_adds_the_column_by_schema_merging_only(spark, sf001):
    changes = load(spark, sf001, "employee_changes")
    first_with = changes.where("bonus IS NOT NULL").agg(F.min("_version")).first()[0]
    table, refused = employees.rebuild_with_added_column(changes, work_path(spark, "evolve-rebuild"))
    assert refused
    assert "bonus" in table.changes().columns
    earlier = table.changes().where(F.col("_version") < first_with)
    assert earlier.count() == changes.where(F.col("_version") < first_with).count()
    assert earlier.where("bonus IS NOT NULL").count() == 0
    assert table.version_range() == ops.version_range(changes)
    got = sorted(tuple(r) for r in table.snapshot().select(*employees.COLUMNS).collect())
    want = sorted(tuple(r) for r in ops.snapshot(changes, employees.KEYS).select(*employees.COLUMNS).collect())
    assert got == want


def test_rebuild_without_a_late_column_needs_no_merge(spark):
    # Made-up change log whose bonus is filled from the first version on.
    log = spark.createDataFrame(
        [(1, "Ann", "Eng", 10.0, 1.0, 1, "2025-01-01 00:00:00", "WRITE", "insert"),
         (1, "Ann", "Eng", 12.0, None, 2, "2025-01-02 00:00:00", "UPDATE", "update")],
        "id bigint, name string, dept string, salary double, bonus double, _version bigint, "
        "_commit_ts string, _operation string, _change_type string",
    ).withColumn("_commit_ts", F.to_timestamp("_commit_ts"))
    table, refused = employees.rebuild_with_added_column(log, work_path(spark, "evolve-none"))
    assert not refused
    assert [tuple(r) for r in table.snapshot().select(*employees.COLUMNS).collect()] == [(1, "Ann", "Eng", 12.0, None)]


def test_batches_with_other_columns_are_rejected_and_ids_take_no_line_break(spark):
    # Made-up arriving rows.
    batches = spark.createDataFrame([(1, dt.datetime(2025, 7, 1), "12", "Ann", "Sales", 5.0, None)], schemas.EMPLOYEE_BATCHES)
    assert employees.source_schema_ok(batches)
    for other in (batches.drop("bonus"), batches.withColumn("grade", F.lit(1))):
        assert not employees.source_schema_ok(other)
        verdict = employees.batch_verdicts(employees.aligned(other), False).first()
        assert not verdict["accepted"] and verdict["reason"] == employees.SCHEMA_MISMATCH
    broken = batches.withColumn("id", F.lit("12\n"))
    assert employees.batch_verdicts(broken).first()["reason"] == employees.INVALID_ID


# Made-up arriving rows; "nine" is no id.
ARRIVING = [(1, dt.datetime(2025, 7, 1), i, "Ann", "Sales", 5.0, None) for i in ("7", " 8 ", "7", "nine", None)]


def test_retention_does_not_depend_on_the_local_time_zone(spark, monkeypatch):
    # Clocks in Berlin change between the horizon and the last commit.
    times = ["2025-03-11 11:30:00", "2025-03-11 12:30:00", "2025-04-10 12:00:00"]
    log = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(times)], "id long, _version long, t string")
    log = log.select("id", "_version", F.to_timestamp("t").alias("_commit_ts"), F.lit("WRITE").alias("_operation"), F.lit("update").alias("_change_type"))
    try:
        for zone in ("UTC", "Europe/Berlin"):
            monkeypatch.setenv("TZ", zone)
            time.tzset()
            assert ops.horizon_version(log, dt.timedelta(days=30)) == 1
            kept = ops.expire_history(log, ["id"], 1).select(F.min("_commit_ts").cast("string"))
            assert kept.first()[0] == times[0]
    finally:
        monkeypatch.undo()
        time.tzset()
