"""Guarantees of stored tables: failed writes keep the previous content, layouts keep the rows."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tierline.operators import changes as ops
from tierline.operators import layout
from tierline.operators.quality import ExpectationFailed
from tierline.plans import audits, jobs, refresh
from tierline.plans.inputs import load, raw_table
from tierline.session import work_path
from tierline.sources import schemas
from tierline.sources.tables import SchemaMismatch, publish_table, read_in_ranges, table_properties

from conftest import data_root
from helpers import assert_same_bag


@pytest.fixture()
def wh(spark):
    return refresh.Warehouse(spark, database=f"t_{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="module")
def source():
    return os.path.join(data_root(), "sf0.01")


def test_ingest_keeps_every_row_and_sets_a_comment(spark, wh, source):
    stored = refresh.ingest(wh, raw_table(spark, source, "bronze_orders"), "bronze_orders")
    assert_same_bag(stored.collect(), load(spark, source, "bronze_orders").collect())
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {wh.name('bronze_orders')}").collect()}
    assert "comment" in props or spark.catalog.getTable(wh.name("bronze_orders")).description


def test_ingest_with_a_missing_column_fails_and_keeps_the_previous_table(spark, wh, source):
    raw = raw_table(spark, source, "bronze_products")
    refresh.ingest(wh, raw, "bronze_products")
    with pytest.raises(SchemaMismatch):
        refresh.ingest(wh, raw.drop("tier"), "bronze_products")
    assert spark.table(wh.name("bronze_products")).count() == raw.count()


def test_ingest_with_a_value_of_the_wrong_type_fails_and_keeps_the_previous_table(spark, wh, source):
    raw = raw_table(spark, source, "bronze_customers")
    refresh.ingest(wh, raw, "bronze_customers")
    # Made up for the test: a signup date that is not a date.
    broken = raw.withColumn("signup_date", F.when(F.col("customer_id") % 7 == 0, F.lit("soon")).otherwise(F.col("signup_date").cast("string")))
    with pytest.raises(Exception):
        refresh.ingest(wh, broken, "bronze_customers")
    assert_same_bag(spark.table(wh.name("bronze_customers")).collect(), load(spark, source, "bronze_customers").collect())


def test_refresh_stops_when_a_product_has_no_id(spark, wh, source):
    raw = jobs._raw_retail(spark, source)
    first, rules = refresh.full_refresh(wh, raw)
    assert rules.count() == 9
    checked = {r["dataset"]: r["checked_rows"] for r in rules.collect()}
    assert checked["customers"] == raw["bronze_customers"].count()
    assert checked["products"] == raw["bronze_products"].count()
    before = spark.table(wh.name("silver_products_clean")).count()
    # Made up for the test: one catalog row loses its product id.
    raw["bronze_products"] = raw["bronze_products"].withColumn(
        "product_id", F.when(F.col("product_id") == F.lit(raw["bronze_products"].agg(F.min("product_id")).first()[0]), None).otherwise(F.col("product_id"))
    )
    with pytest.raises(ExpectationFailed):
        refresh.full_refresh(wh, raw)
    assert spark.table(wh.name("silver_products_clean")).count() == before


def test_compaction_makes_about_total_over_target_files(spark, wh, source):
    wh.publish(jobs.silver_orders_clean(spark, source).repartition(20), "silver_orders_clean")
    files_before, total = layout.stored_bytes(spark, wh.location("silver_orders_clean"))
    target = max(1, total // 3)
    out = refresh.compact(wh, "silver_orders_clean", target)
    files_after, _ = layout.stored_bytes(spark, wh.location("silver_orders_clean"))
    assert files_after == layout.file_count_for(total, target) == 3
    assert_same_bag(out.collect(), jobs.silver_orders_clean(spark, source).collect())
    dates = layout.file_ranges(spark, wh.location("silver_orders_clean"), ["order_date"]).collect()
    spans = sorted((r["order_date_min"], r["order_date_max"]) for r in dates)
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_zorder_narrows_both_columns_per_file(spark, wh, source):
    wh.publish(jobs.silver_orders_clean(spark, source).repartition(16), "silver_orders_clean")
    total = layout.stored_bytes(spark, wh.location("silver_orders_clean"))[1]

    def mean_spans():
        ranges = layout.file_ranges(spark, wh.location("silver_orders_clean"), ["customer_id", "product_id"])
        return ranges.agg(
            F.avg(F.col("customer_id_max") - F.col("customer_id_min")).alias("c"),
            F.avg(F.col("product_id_max") - F.col("product_id_min")).alias("p"),
        ).first()

    before = mean_spans()
    out = refresh.zorder(wh, "silver_orders_clean", ["customer_id", "product_id"], max(1, total // 16))
    after = mean_spans()
    assert after["c"] < before["c"] and after["p"] < before["p"]
    assert_same_bag(out.collect(), jobs.silver_orders_clean(spark, source).collect())


def test_the_newest_rows_are_found_without_sorting_before_the_shuffle(spark):
    # Made-up change log: order 1 is corrected, order 2 removed, order 3 written twice.
    log = [(1, "a", 1, "insert"), (1, "b", 2, "update"), (2, "c", 1, "insert"), (2, "c", 3, "delete"), (3, "d", 1, "insert"), (3, "d", 1, "insert")]
    rows = spark.createDataFrame(log, "k int, v string, _version long, _change_type string")
    current = ops.snapshot(rows, ["k"])
    assert sorted(map(tuple, current.collect())) == [(1, "b"), (3, "d")]
    assert "Aggregate" not in current._jdf.queryExecution().executedPlan().toString()


def test_rule_report_counts_a_missing_product_id_instead_of_failing(spark, source):
    from tierline.plans import silver

    products = load(spark, source, "bronze_products")
    first_id = products.agg(F.min("product_id")).first()[0]
    # Made up for the test: one catalog row loses its product id.
    broken = products.withColumn(
        "product_id", F.when(F.col("product_id") == F.lit(first_id), None).otherwise(F.col("product_id"))
    )
    report = silver.expectation_report(
        load(spark, source, "bronze_customers"), broken, load(spark, source, "bronze_orders")
    )
    got = {(r["dataset"], r["rule"]): (r["checked_rows"], r["violations"]) for r in report.collect()}
    assert len(got) == 9
    assert got[("products", "required_product_id")] == (products.count(), 1)
    plain = {(r["dataset"], r["rule"]): r["violations"] for r in jobs.expectation_report(spark, source).collect()}
    assert plain[("products", "required_product_id")] == 0


def test_cleansed_table_has_comment_layout_and_rule_counts(spark, wh):
    # Made-up customers: two valid, one without "@", one from a country not served, one without an email.
    rows = [
        (1, "a@x.org", "Ann Lee", "US", dt.date(2025, 10, 3), None),
        (2, " Customer_7 ", "Bo", "CA", dt.date(2025, 10, 2), None),
        (3, "nobody", "Cy Fox", "UK", dt.date(2025, 1, 1), None),
        (4, "d@x.org", None, "DE", dt.date(2024, 12, 31), None),
        (5, None, "Di Ray Poe", "AU", None, None),
    ]
    stored = refresh.store_customers(wh, spark.createDataFrame(rows, schemas.BRONZE_CUSTOMERS))
    got = {r["customer_id"]: (r["email_normalized"], r["last_name"], r["customer_tenure_days"], r["customer_segment"]) for r in stored.collect()}
    assert got == {1: ("a@x.org", "Lee", 90, "new"), 2: ("customer_7", None, 91, "active")}
    counts = spark.table(wh.name("silver_customers_clean_rule_counts")).collect()
    assert {r["rule"]: (r["checked_rows"], r["violations"]) for r in counts} == {
        "valid_email": (5, 2), "valid_country": (5, 1), "recent_signup": (5, 1)
    }
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {wh.name('silver_customers_clean')}").collect()}
    assert props["tierline.clusterBy"] == "country,customer_id"
    assert props.get("comment") or spark.catalog.getTable(wh.name("silver_customers_clean")).description


def test_one_busy_day_is_split_over_files(spark, wh):
    day = dt.date(2025, 5, 5)
    orders = spark.range(4000).select(F.col("id").alias("order_id"), F.lit(day).alias("order_date"))
    wh.publish(orders, "silver_orders_clean")
    _, total = layout.stored_bytes(spark, wh.location("silver_orders_clean"))
    refresh.compact(wh, "silver_orders_clean", total // 4)
    assert layout.stored_bytes(spark, wh.location("silver_orders_clean"))[0] == 4


def test_ingest_refuses_a_type_that_could_lose_values(spark, wh, source):
    raw = raw_table(spark, source, "bronze_orders")
    with pytest.raises(SchemaMismatch):
        refresh.ingest(wh, raw.withColumn("quantity", F.col("quantity") + F.lit(0.7)), "bronze_orders")


def test_zone_less_times_are_utc_in_any_session(spark, source):
    first = lambda: load(spark, source, "bronze_orders").agg(F.unix_micros(F.min("created_at"))).first()[0]
    expected, zone = first(), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert first() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_republishing_brings_new_changed_and_fewer_columns(spark, wh):
    name = wh.name("changing")
    publish_table(spark, spark.createDataFrame([(1, "a", 2)], "id int, gone string, kind int"), name, wh.root, "Kept.", ["id"], {"team": "sales"})
    before = spark.table(name)
    rows = spark.createDataFrame([(5, "x", 1.5)], "id int, kind string, added double")
    publish_table(spark, rows, name, wh.root)
    assert spark.table(name).schema == rows.schema and spark.table(name).collect() == rows.collect()
    properties = table_properties(spark, name)
    assert properties["team"] == "sales" and properties["tierline.clusterBy"] == "id"
    assert spark.catalog.getTable(name).description == "Kept."
    assert tuple(before.first()) == (1, "a", 2)  # readers that opened the earlier version finish on it
    assert [t.name for t in spark.catalog.listTables(wh.database)] == ["changing"]


def test_a_managed_table_is_not_replaced(spark, wh):
    spark.sql(f"CREATE TABLE {wh.name('owned')} (a int) USING parquet")
    with pytest.raises(ValueError):
        publish_table(spark, spark.range(1), wh.name("owned"), wh.root)


def test_zorder_stands_far_outliers_and_nulls(spark):
    # A grid of ids with one far off and rows without one.
    rows = spark.range(4096).select((F.col("id") % 64).alias("a"), F.shiftright("id", 6).alias("b"))
    rows = rows.unionByName(spark.createDataFrame([(10**15, 1), (None, 2), (3, None)], "a long, b long"))
    location = work_path(spark, "zorder")
    layout.z_ordered(rows, ["a", "b"], 16).write.parquet(location)
    assert_same_bag(spark.read.parquet(location).collect(), rows.collect())
    ranges = layout.file_ranges(spark, location, ["a", "b"]).collect()
    narrow = [r for r in ranges if r["a_max"] - r["a_min"] < 40 and r["b_max"] - r["b_min"] < 40]
    assert len(ranges) == 16 and len(narrow) >= 12


def test_compaction_keeps_a_z_order(spark, wh, source):
    wh.publish(jobs.silver_orders_clean(spark, source), "silver_orders_clean")
    total = layout.stored_bytes(spark, wh.location("silver_orders_clean"))[1]
    refresh.zorder(wh, "silver_orders_clean", ["customer_id", "product_id"], total // 16)
    assert "tierline.clusterBy" not in table_properties(spark, wh.name("silver_orders_clean"))
    refresh.compact(wh, "silver_orders_clean", total // 8)
    products = layout.file_ranges(spark, wh.location("silver_orders_clean"), ["product_id"])
    whole = spark.table(wh.name("silver_orders_clean")).agg(F.max("product_id") - F.min("product_id")).first()[0]
    assert products.agg(F.avg(F.col("product_id_max") - F.col("product_id_min"))).first()[0] < whole / 2


def test_orders_are_joined_once_and_counted_while_written(spark, wh, source):
    bronze, products = load(spark, source, "bronze_orders"), jobs._silver_products(spark, source)
    refresh.store_orders(wh, bronze, products)
    counts = spark.table(wh.name("silver_orders_clean_rule_counts"))
    separate = jobs.expectation_report(spark, source).where("dataset = 'orders'")
    assert_same_bag(counts.collect(), separate.select(*counts.columns).collect())


@pytest.mark.parametrize("sent", [0, 2_000_000])
def test_orders_are_dealt_before_they_meet_a_catalog_that_tasks_can_hold(spark, wh, source, monkeypatch, sent):
    dealt, deal = [], layout.dealt_by_day
    monkeypatch.setattr(refresh, "SENT_PRODUCTS", sent)
    monkeypatch.setattr(layout, "dealt_by_day", lambda df, *rest: dealt.append(df.columns) or deal(df, *rest))
    bronze, products = load(spark, source, "bronze_orders"), jobs._silver_products(spark, source)
    stored = refresh.store_orders(wh, bronze, products)
    assert [("product_name" in columns) for columns in dealt] == [not sent]
    assert_same_bag(stored.collect(), jobs._silver_orders(spark, source, products).collect())


def test_zorder_writes_no_more_rows_a_file_than_a_task_can_sort(spark, wh, source, monkeypatch):
    stored = wh.publish(jobs._silver_orders(spark, source), "silver_orders_clean")
    rows = stored.count()
    monkeypatch.setattr(layout, "SORTED_ROWS", rows // 8)
    refresh.zorder(wh, "silver_orders_clean", ["customer_id", "product_id"])
    files = layout.file_ranges(spark, wh.location("silver_orders_clean"), ["product_id"]).collect()
    assert sum(f["rows"] for f in files) == rows and max(f["rows"] for f in files) < rows / 4


def test_days_are_dealt_over_files_and_a_busy_one_is_split(spark):
    # Two quiet days around one that has most rows, and orders without a date.
    day = F.when(F.col("id") < 50, "2025-01-01").when(F.col("id") < 950, "2025-01-02").when(F.col("id") < 990, "2025-01-03")
    rows = spark.range(1000).select(F.col("id").alias("k"), day.cast("date").alias("d"), F.lit("clash").alias("n"))
    parts = layout.dealt_by_day(rows, rows, "d", "k", file_rows=100).withColumn("part", F.spark_partition_id())
    found = parts.groupBy("part").agg(F.count("*").alias("n"), F.min("d").alias("first"), F.max("d").alias("last")).collect()
    assert sum(r["n"] for r in found) == 1000 and len(found) == 10 and max(r["n"] for r in found) < 250
    assert all(r["first"] == r["last"] or r["n"] < 250 for r in found)


def test_partitions_of_days_stay_small_enough_to_sort_however_many_rows_there_are(spark):
    day = F.lit("2025-01-01").cast("date").alias("d")
    days, rows = spark.range(24_000_000).select(day), spark.range(1).select(F.col("id").alias("k"), day)
    assert layout.dealt_by_day(rows, days, "d", "k").rdd.getNumPartitions() == 12


@pytest.fixture()
def quarantined(spark, wh):
    # Made-up orders: two copies and one more with a miswritten status, one beyond repair, one without units, one fine.
    at = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    status = {1: " Completed", 2: "PENDING ", 3: "refunded", 4: "Completed", 5: "completed", 6: "\tcompleted"}
    rows = [(i, 7, 1, 0 if i == 4 else 2, dt.date(2025, 3, 1), status[i], at) for i in (1, 1, 2, 3, 4, 5, 6)]
    bronze = spark.createDataFrame(rows, schemas.BRONZE_ORDERS)
    product = spark.createDataFrame([(1, "Lamp", "Home", "5.00")], "product_id long, product_name_clean string, category string, price string")
    product = product.withColumn("price", F.col("price").cast("decimal(10,2)"))
    refresh.store_orders(wh, bronze, product)
    wh.publish(audits.orders_quarantine(bronze, product), "orders_quarantine")
    return product


def _ids(spark, wh, table):
    return sorted(r["order_id"] for r in spark.table(wh.name(table)).collect())


def test_repaired_orders_move_once(spark, wh, quarantined):
    moved = refresh.replay_quarantine(wh, quarantined)
    assert sorted((r["order_id"], r["status"], float(r["order_amount"])) for r in moved.collect()) == [
        (1, "completed", 10.0), (1, "completed", 10.0), (2, "pending", 10.0)
    ]
    for _ in range(2):
        assert _ids(spark, wh, "silver_orders_clean") == [1, 1, 2, 5] and _ids(spark, wh, "orders_quarantine") == [3, 4, 6]
        assert refresh.replay_quarantine(wh, quarantined).count() == 0


def test_a_replay_that_stopped_halfway_is_completed(spark, wh, quarantined, monkeypatch):
    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(refresh.Warehouse, "publish", stop)
        with pytest.raises(InterruptedError):
            refresh.replay_quarantine(wh, quarantined)
    assert _ids(spark, wh, "silver_orders_clean") == [1, 1, 2, 5] and _ids(spark, wh, "orders_quarantine") == [1, 1, 2, 3, 4, 6]
    refresh.replay_quarantine(wh, quarantined)
    assert _ids(spark, wh, "silver_orders_clean") == [1, 1, 2, 5] and _ids(spark, wh, "orders_quarantine") == [3, 4, 6]


@pytest.mark.parametrize("ranges", [1, 3, 50])
def test_a_read_in_ranges_brings_every_row_once(spark, ranges):
    # Repeated, extreme and missing ids.
    ids = [None, None, -(1 << 63), 0, 0, 0, 5, 5, 7, (1 << 63) - 1] + list(range(20, 60))
    rows = spark.createDataFrame([(i, "x") for i in ids], "k long, n string")
    assert_same_bag(read_in_ranges(rows, "k", ranges).collect(), rows.collect())
    assert read_in_ranges(rows.limit(0), "k", ranges).count() == 0


def test_ingested_files_hold_one_range_each_without_a_shuffle(spark, wh, source):
    refresh.ingest_in_ranges(wh, raw_table(spark, source, "bronze_orders"), "bronze_orders", "order_id", ranges=5)
    found = layout.file_ranges(spark, wh.location("bronze_orders"), ["order_id"]).collect()
    spans = sorted((r["order_id_min"], r["order_id_max"]) for r in found)
    assert len(spans) == 5 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_files_of_a_replaced_table_are_told_apart(spark, source):
    found = {r["state"]: r for r in jobs.orders_table_replacement(spark, source).collect()}
    assert set(found) == {"read", "orphan"} and all(r["files"] > 0 and r["size_bytes"] > 0 for r in found.values())
    assert found["read"]["total_rows"] == jobs.silver_orders_clean(spark, source).count()
    assert found["orphan"]["total_rows"] == load(spark, source, "bronze_orders").count()
