"""Jobs over raw tables without rows end with an empty result or a report, not with an error."""

from __future__ import annotations

import os

import pytest

from tierline.operators.changes import VersionNotFound
from tierline.plans import jobs
from tierline.session import work_path

from conftest import RAW_TABLES, data_root

# These go by a version of the employee table, which an empty log does not have.
NEED_A_VERSION = {
    "employee_rows_per_version", "employee_snapshot_at_version", "employee_snapshot_at_time", "employee_version_diff",
    "employee_change_feed", "employee_dept_payroll_as_of", "employee_clone", "employee_restore_changes",
    "employee_salary_raise", "employee_delete_all", "employees_guarded_append",
    "employee_load_retry",
}


@pytest.fixture(scope="module")
def empty(spark):
    folder = work_path(spark, "empty-tables")
    for name in RAW_TABLES:
        rows = spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{name}.parquet"))
        rows.limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(NEED_A_VERSION))
def test_no_version(spark, empty, name):
    with pytest.raises(VersionNotFound):
        getattr(jobs, name)(spark, empty)
