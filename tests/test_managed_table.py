"""The managed employee table: declared, widened, replaced only by the run that made it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierline.plans import employees, jobs
from tierline.sources.managed import CREATED_BY, append_by_name, append_by_position, create_managed, definition


@pytest.fixture()
def name(spark):
    return jobs._warehouse(spark).name(employees.table_name("managed"))


def test_definition_can_be_read_back_and_an_earlier_table_is_replaced(spark, sf001, name):
    first = jobs.employee_managed_table(spark, sf001, name).count()
    again = jobs.employee_managed_table(spark, sf001, name)
    assert first == again.count() == spark.table(name).count()
    lines = {r["col_name"]: r["data_type"] for r in definition(spark, name).collect()}
    assert {c: lines[c] for c in employees.COLUMNS} == {"id": "bigint", "name": "string", "dept": "string", "salary": "double", "bonus": "double"}
    assert lines["Type"] == "MANAGED" and lines["Comment"] == "Current employees." and CREATED_BY in lines["Table Properties"]
    assert name.split(".")[1] in lines["Location"]


def test_rows_go_by_position_or_by_name(spark, name):
    schema = spark.createDataFrame([], "a int, b int").schema
    create_managed(spark, name, schema, "")
    rows = spark.createDataFrame([(1, 2)], "b int, a int")
    append_by_position(rows, name)
    append_by_name(rows, name)
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, 2), (2, 1)]


def test_a_table_of_another_run_stays(spark, name):
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError):
        create_managed(spark, name, spark.range(1).schema, "")
    assert spark.table(name).agg(F.count("*")).first()[0] == 3
