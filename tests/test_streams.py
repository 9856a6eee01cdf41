"""Streams stopped and restarted over input that arrives in several files end equal to the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tierline.plans import jobs
from tierline.session import work_path
from tierline.streaming.pipelines import StreamPaths, rule_counts_per_batch
from tierline.streaming.sinks import BatchFolders

from conftest import data_root
from helpers import assert_same_bag

PARTS = 4


@pytest.fixture(scope="module")
def staged(spark):
    """The sf0.01 order feed and change log split into parts by arrival.

    Parts are appended in arrival order, so a stream that takes one file per
    micro-batch sees orders arrive late, corrections after originals, and
    several versions of the change log in one batch.
    """
    source = os.path.join(data_root(), "sf0.01")
    parts = {}
    for table, order_col in (("bronze_orders", "created_at"), ("employee_changes", "_version")):
        df = spark.read.parquet(f"{source}/{table}.parquet")
        ranked = df.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(order_col)))
        parts[table] = [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(PARTS)]
    return source, parts


def _feed(parts, inputs, table, start, stop):
    """Append parts start..stop-1 of ``table`` as new files of the stream's folder."""
    for i in range(start, stop):
        parts[table][i].coalesce(1).write.mode("append").parquet(f"{inputs}/{table}.parquet")


STREAMS = [
    ("orders_stream_to_silver", "silver_orders_clean", "bronze_orders"),
    ("orders_stream_dedup", "orders_latest_per_order", "bronze_orders"),
    ("daily_sales_stream", None, "bronze_orders"),
    ("customer_revenue_stream", None, "bronze_orders"),
    ("employee_snapshot_stream", None, "employee_changes"),
]


def _batch_equivalent(spark, name, source):
    if name == "daily_sales_stream":
        return jobs.gold_daily_sales(spark, source).select(
            "order_date", "total_orders", "total_revenue", "total_units_sold", "unique_customers", "unique_products"
        )
    if name == "customer_revenue_stream":
        orders = jobs.silver_orders_clean(spark, source).where("is_completed = 1 AND customer_id IS NOT NULL")
        return orders.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("order_amount").alias("total_revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("product_id").alias("unique_products"),
        )
    if name == "employee_snapshot_stream":
        return jobs.employee_snapshot_at_version(spark, source, 48)
    return getattr(jobs, {"orders_stream_to_silver": "silver_orders_clean", "orders_stream_dedup": "orders_latest_per_order"}[name])(spark, source)


@pytest.mark.parametrize("name,_,table", STREAMS)
def test_stream_restarted_midway_equals_batch(spark, staged, name, _, table):
    source, parts = staged
    run_root = work_path(spark, f"restart-{name}")
    inputs = f"{run_root}/in"
    spark.read.parquet(f"{source}/bronze_products.parquet").write.parquet(f"{inputs}/bronze_products.parquet")
    paths = StreamPaths(f"{run_root}/checkpoint", f"{run_root}/sink")
    _feed(parts, inputs, table, 0, 2)
    first = getattr(jobs, name)(spark, inputs, paths=paths, max_files_per_trigger=1).count()
    assert first > 0
    # The job stops; more files arrive; it starts again from the same checkpoint.
    _feed(parts, inputs, table, 2, PARTS)
    final = getattr(jobs, name)(spark, inputs, paths=paths, max_files_per_trigger=1)
    assert_same_bag(final.collect(), _batch_equivalent(spark, name, source).select(*final.columns).collect())


def test_stream_run_again_with_nothing_new_changes_nothing(spark):
    source = os.path.join(data_root(), "sf0.01")
    paths = StreamPaths.fresh(spark, "idle-restart")
    once = sorted(tuple(r) for r in jobs.orders_stream_dedup(spark, source, paths=paths).collect())
    twice = sorted(tuple(r) for r in jobs.orders_stream_dedup(spark, source, paths=paths).collect())
    assert once == twice


def test_replayed_batch_overwrites_its_own_folder(spark):
    sink = BatchFolders(work_path(spark, "replay"))
    rows = spark.range(5).withColumnRenamed("id", "x")
    sink.write(rows, 0)
    sink.write(rows, 1)
    sink.write(rows, 1)  # the same batch replayed after a failure
    assert sink.read(spark).count() == 10


def test_rule_counts_are_recorded_per_micro_batch(spark):
    source = os.path.join(data_root(), "sf0.01")
    paths = StreamPaths.fresh(spark, "rule-counts")
    jobs.orders_stream_to_silver(spark, source, paths=paths)
    counts = rule_counts_per_batch(spark, paths)
    assert {r["rule"] for r in counts.collect()} == {"valid_quantity", "valid_status", "completed_orders"}
    total = counts.where("rule = 'valid_quantity'").agg(F.sum("checked_rows")).first()[0]
    assert total == jobs.expectation_report(spark, source).where("rule = 'valid_quantity'").first()["checked_rows"]


def test_a_keys_latest_row_counts(spark):
    sink = BatchFolders(work_path(spark, "latest"))
    for batch_id, rows in enumerate([[("a", 1), ("b", None)], [("a", None)], [("c", 3)]]):
        sink.write(spark.createDataFrame(rows, "k string, n int"), batch_id)
    assert sorted(map(tuple, sink.latest(spark, ["k"]).collect())) == [("a", None), ("b", None), ("c", 3)]
