"""Distinct-count estimates stay within 5% of the exact counts, group by group."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tierline.plans import jobs

from conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,key", [("approx_daily_unique_customers", "order_date"), ("approx_product_buyers", "product_id")])
def test_estimates_are_within_five_percent(spark, folder, name, key):
    source = os.path.join(data_root(), folder)
    est = getattr(jobs, name)(spark, source)
    exact = (
        jobs.silver_orders_clean(spark, source)
        .where("is_completed = 1")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("exact"))
    )
    rows = est.join(exact, key, "full").collect()
    assert rows, "no groups"
    for r in rows:
        assert r["total_orders"] == r["n"], r
        if r["exact"] == 0:
            assert r["unique_customers_est"] == 0, r
        else:
            assert abs(r["unique_customers_est"] - r["exact"]) <= 0.05 * r["exact"], r
    assert [f.dataType.simpleString() for f in est.schema.fields] == [
        est.schema[key].dataType.simpleString(), "bigint", "double"
    ]
