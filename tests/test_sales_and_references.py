"""Sales by every subtotal, and orders without a known customer or product, where one account has most orders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierline.plans import audits


@pytest.fixture()
def plain_joins(spark):
    """Joins that shuffle both sides, with partitions left as they are."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_orders_of_one_large_account_are_looked_up_in_many_tasks(spark, plain_joins):
    # Made-up orders: most of one customer that nobody knows, some without any, the rest of a known one.
    customer = F.when(F.col("id") < 150_000, 7).when(F.col("id") < 190_000, None).otherwise(1).cast("long")
    orders = spark.range(200_000).select(
        F.col("id").alias("order_id"), F.current_timestamp().alias("created_at"), customer.alias("customer_id"),
        F.lit(5).cast("long").alias("product_id"), F.current_date().alias("order_date"),
    )
    customers, products = spark.createDataFrame([(1,), (1,), (2,)], "customer_id long"), spark.createDataFrame([(5,)], "product_id long")
    found = audits.orphan_order_references(orders, customers, products)
    per_task = found.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.count_if("missing_product").alias("p")).collect()
    assert sum(r["n"] for r in per_task) == 190_000 and sum(r["p"] for r in per_task) == 0
    assert max(r["n"] for r in per_task) < 100_000
