"""Distributed row numbering equals the plain window function."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tierline.operators.ranking import row_number_over


def _frame(spark):
    # Made up for the test: one group holds most rows, one group is NULL,
    # revenues repeat so the key must break ties.
    rows = [(i, "hot" if i % 10 < 7 else ("cold" if i % 10 < 9 else None), float(i % 13)) for i in range(1, 401)]
    return spark.createDataFrame(rows, "k bigint, g string, v double")


def _numbers(df, name):
    return sorted((r["k"], r[name]) for r in df.select("k", name).collect())


def test_overall_numbering_matches_the_window(spark):
    df = _frame(spark)
    order = [F.col("v").desc(), F.col("k").asc()]
    got = row_number_over(df, order, name="n", num_slices=7)
    want = df.withColumn("n", F.row_number().over(Window.orderBy(*order)))
    assert _numbers(got, "n") == _numbers(want, "n")
    assert got.columns == ["k", "g", "v", "n"]


def test_grouped_numbering_matches_the_window(spark):
    df = _frame(spark)
    order = [F.col("v").desc(), F.col("k").asc()]
    got = row_number_over(df, order, partition_by=["g"], name="n", num_slices=9)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert _numbers(got, "n") == _numbers(want, "n")


def test_empty_input_gives_no_rows(spark):
    df = _frame(spark).where("k < 0")
    assert row_number_over(df, [F.col("k").asc()], name="n").count() == 0
