"""Runnable jobs: each reads the raw tables in ``source_dir`` and returns a DataFrame.

These are the entry points a scheduler calls.  Every job takes the session and
the folder holding ``<table>.parquet`` inputs; parameters default to the
values the retail lakehouse runs with (``as_of`` 2026-01-01).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import files
from tierline.operators import changes as ops
from tierline.functions import lit_utc_timestamp
from tierline.plans import audits, employees, gold, marts, order_history, refresh, silver
from tierline.plans.inputs import load, raw_table, table_path
from tierline.sources import schemas
from tierline.streaming import pipelines
from tierline.streaming.pipelines import StreamPaths
from tierline.streaming.sinks import BatchFolders
from tierline.streaming.sources import parquet_stream
from tierline.session import work_path


def _silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_products_clean(load(spark, source_dir, "bronze_products"))


def _silver_orders(spark: SparkSession, source_dir: str, products: DataFrame | None = None) -> DataFrame:
    """Silver orders priced against ``products`` (the cleansed catalog, built here when not given)."""
    if products is None:
        products = _silver_products(spark, source_dir)
    return silver.silver_orders_clean(load(spark, source_dir, "bronze_orders"), products)


def _customer_summary(spark: SparkSession, source_dir: str, as_of: dt.date) -> DataFrame:
    customers = silver.silver_customers_clean(load(spark, source_dir, "bronze_customers"), as_of)
    return gold.gold_customer_summary(customers, _silver_orders(spark, source_dir), as_of)


def _warehouse(spark: SparkSession) -> refresh.Warehouse:
    return refresh.Warehouse(spark)


def silver_customers_clean(spark: SparkSession, source_dir: str, as_of: dt.date = silver.AS_OF) -> DataFrame:
    """Store the cleansed customers and their rule counts; the table read back."""
    return refresh.store_customers(_warehouse(spark), load(spark, source_dir, "bronze_customers"), as_of)


def silver_products_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the cleansed catalog and its rule counts; the table read back."""
    return refresh.store_products(_warehouse(spark), load(spark, source_dir, "bronze_products"))


def silver_orders_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the cleansed, priced orders and their rule counts; the table read back."""
    return refresh.store_orders(
        _warehouse(spark), load(spark, source_dir, "bronze_orders"), _silver_products(spark, source_dir)
    )


def gold_customer_summary(spark: SparkSession, source_dir: str, as_of: dt.date = silver.AS_OF) -> DataFrame:
    """Store the customer summary; the table read back."""
    return _warehouse(spark).publish(_customer_summary(spark, source_dir, as_of), "gold_customer_summary")


def gold_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily sales mart; the table read back, in date order."""
    daily = gold.daily_sales(_silver_orders(spark, source_dir))
    return _warehouse(spark).publish(daily, "gold_daily_sales").orderBy("order_date")


def gold_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the product performance mart; the table read back."""
    products = _silver_products(spark, source_dir)
    performance = gold.gold_product_performance(_silver_orders(spark, source_dir, products), products)
    return _warehouse(spark).publish(performance, "gold_product_performance")


def expectation_report(spark: SparkSession, source_dir: str, as_of: dt.date = silver.AS_OF) -> DataFrame:
    """Checked rows and violations of the nine silver rules, each counted over all rows."""
    return silver.expectation_report(
        load(spark, source_dir, "bronze_customers"),
        load(spark, source_dir, "bronze_products"),
        load(spark, source_dir, "bronze_orders"),
        as_of,
    )


# ---------------------------------------------------------------- further marts

def daily_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.daily_sales_growth(gold.daily_sales(_silver_orders(spark, source_dir)))


def category_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.category_daily_sales(_silver_orders(spark, source_dir))


def _product_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    products = _silver_products(spark, source_dir)
    return gold.product_performance_measures(_silver_orders(spark, source_dir, products), products)


def category_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.category_sales_share(_product_measures(spark, source_dir))


def customer_status_counts(spark: SparkSession, source_dir: str, as_of: dt.date = silver.AS_OF) -> DataFrame:
    return marts.customer_status_counts(_customer_summary(spark, source_dir, as_of))


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return marts.top_products_per_category(_product_measures(spark, source_dir), k)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.monthly_revenue(_silver_orders(spark, source_dir))


def price_band_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    products = _silver_products(spark, source_dir)
    return marts.price_band_sales(_silver_orders(spark, source_dir, products), products)


def approx_daily_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.approx_daily_unique_customers(_silver_orders(spark, source_dir))


def approx_product_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.approx_product_buyers(_silver_orders(spark, source_dir))


def unique_buyers_by_period(
    spark: SparkSession, source_dir: str, since: dt.date = dt.date(2025, 12, 1), location: str | None = None
) -> DataFrame:
    """Store the buyers of each day, those from ``since`` on as a later load; buyers per day, month and year."""
    buyers = BatchFolders(location or work_path(spark, "daily-buyers"))
    completed, new = silver.completed_orders(_silver_orders(spark, source_dir)), F.col("order_date") >= F.lit(since)
    for number, rows in enumerate((completed.where(~new), completed.where(new))):
        marts.add_daily_buyers(buyers, rows, number)
    return marts.unique_buyers_by_period(buyers.read(spark))


# ---------------------------------------------------------------- feed audits

def orders_latest_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.latest_orders(load(spark, source_dir, "bronze_orders"))


def customers_latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.latest_customers(load(spark, source_dir, "bronze_customers"))


def order_duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.order_duplicate_audit(load(spark, source_dir, "bronze_orders"))


def orphan_order_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.orphan_order_references(
        load(spark, source_dir, "bronze_orders"),
        load(spark, source_dir, "bronze_customers"),
        load(spark, source_dir, "bronze_products"),
    )


def late_order_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.late_order_arrivals(load(spark, source_dir, "bronze_orders"))


def customer_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.customer_change_history(load(spark, source_dir, "bronze_customers"))


def orders_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the silver orders and, next to them, the rows their rules removed; the latter read back."""
    wh, bronze, products = _warehouse(spark), load(spark, source_dir, "bronze_orders"), _silver_products(spark, source_dir)
    refresh.store_orders(wh, bronze, products)
    return wh.publish(audits.orders_quarantine(bronze, products), "orders_quarantine")


def orders_quarantine_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store silver and quarantined orders, then move those with a miswritten status to the silver ones; the rows moved."""
    orders_quarantine(spark, source_dir)
    return refresh.replay_quarantine(_warehouse(spark), _silver_products(spark, source_dir))


def customer_quality_flags(spark: SparkSession, source_dir: str, as_of: dt.date = silver.AS_OF) -> DataFrame:
    return audits.customer_quality_flags(load(spark, source_dir, "bronze_customers"), as_of)


def order_quality_by_arrival_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.order_quality_by_arrival_day(
        load(spark, source_dir, "bronze_orders"), _silver_products(spark, source_dir)
    )


def gold_customer_summary_latest(spark: SparkSession, source_dir: str, as_of: dt.date = silver.AS_OF) -> DataFrame:
    """Customer summary over each customer's latest extracted record only."""
    latest = audits.latest_customers(load(spark, source_dir, "bronze_customers"))
    return gold.gold_customer_summary(
        silver.silver_customers_clean(latest, as_of), _silver_orders(spark, source_dir), as_of
    )


def customer_signup_cohorts(spark: SparkSession, source_dir: str, as_of: dt.date = silver.AS_OF) -> DataFrame:
    """Monthly signup cohorts (latest record per customer) and their buyers in each later month."""
    latest = audits.latest_customers(load(spark, source_dir, "bronze_customers"))
    return marts.customer_signup_cohorts(silver.silver_customers_clean(latest, as_of), _silver_orders(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str, as_of: dt.date = silver.AS_OF) -> DataFrame:
    """Completed sales by country (latest record per customer), category and month, with all subtotals."""
    latest = audits.latest_customers(load(spark, source_dir, "bronze_customers"))
    return marts.sales_cube(_silver_orders(spark, source_dir), silver.silver_customers_clean(latest, as_of))


# ---------------------------------------------------------------- orders over time

def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order at the catalog price in force on its order date."""
    return order_history.orders_at_placed_price(
        load(spark, source_dir, "bronze_orders"), load(spark, source_dir, "product_deliveries")
    )


def monthly_repricing_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_history.monthly_repricing_effect(
        _silver_orders(spark, source_dir), load(spark, source_dir, "product_deliveries")
    )


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_history.status_transitions(load(spark, source_dir, "bronze_orders"))


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_history.month_close_restatement(
        load(spark, source_dir, "bronze_orders"), _silver_products(spark, source_dir)
    )


def mart_revenue_reconciliation(spark: SparkSession, source_dir: str, as_of: dt.date = silver.AS_OF) -> DataFrame:
    return order_history.revenue_reconciliation(
        _silver_orders(spark, source_dir), load(spark, source_dir, "bronze_customers"), as_of
    )


# ---------------------------------------------------------------- file audits

def _files(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, source_dir, "storage_objects"), load(spark, source_dir, "live_files")


def table_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return files.table_detail(*_files(spark, source_dir))


def orphan_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return files.orphan_files(*_files(spark, source_dir))


def missing_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return files.missing_files(*_files(spark, source_dir))


def vacuum_candidates(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = dt.datetime(2026, 1, 1), retention_hours: int = 168
) -> DataFrame:
    return files.vacuum_candidates(*_files(spark, source_dir), as_of, retention_hours)


def compaction_plan(spark: SparkSession, source_dir: str, target_bytes: int = 134_217_728) -> DataFrame:
    return files.compaction_plan(*_files(spark, source_dir), target_bytes)


# ---------------------------------------------------------------- the employee table

def _employee_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "employee_changes")


def _employee_table(spark: SparkSession, source_dir: str, name: str) -> employees.ChangeTable:
    return employees.import_changes(spark, _employee_changes(spark, source_dir), name)


def employee_rows_per_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return employees.rows_per_version(_employee_changes(spark, source_dir))


def employee_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return employees.history(_employee_changes(spark, source_dir))


def employee_snapshot_at_version(spark: SparkSession, source_dir: str, version: int = 29) -> DataFrame:
    return employees.snapshot_at_version(_employee_changes(spark, source_dir), version)


def employee_snapshot_at_time(
    spark: SparkSession, source_dir: str, timestamp: dt.datetime = dt.datetime(2025, 4, 1)
) -> DataFrame:
    return employees.snapshot_at_time(_employee_changes(spark, source_dir), timestamp)


def employee_version_diff(spark: SparkSession, source_dir: str, old: int = 43, new: int = 44) -> DataFrame:
    return employees.salary_diff(_employee_changes(spark, source_dir), old, new)


def employee_change_feed(spark: SparkSession, source_dir: str, start: int = 20, end: int = 32) -> DataFrame:
    return employees.change_feed(_employee_changes(spark, source_dir), start, end)


def employee_dept_payroll_as_of(spark: SparkSession, source_dir: str, version: int = 29) -> DataFrame:
    return employees.dept_payroll_as_of(_employee_changes(spark, source_dir), version)


def employee_restore_changes(spark: SparkSession, source_dir: str, target: int = 29) -> DataFrame:
    """Restore the stored employee table to ``target``; the compensating rows committed."""
    return employees.restore(_employee_table(spark, source_dir, "employees-restore"), target)


def employee_salary_raise(
    spark: SparkSession, source_dir: str, dept: str = "Engineering", factor: float = 1.10
) -> DataFrame:
    return employees.raise_salaries(_employee_table(spark, source_dir, "employees-raise"), dept, factor)


def employee_delete_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return employees.delete_all(_employee_table(spark, source_dir, "employees-delete"))


def employee_expire_history(
    spark: SparkSession, source_dir: str, retention: dt.timedelta = dt.timedelta(days=30)
) -> DataFrame:
    table = _employee_table(spark, source_dir, "employees-expire")
    return employees.expire(table, retention, work_path(spark, "employees-expired"))


def employee_clone(spark: SparkSession, source_dir: str, version: int = 40, location: str | None = None) -> DataFrame:
    """Clone the table at ``version`` into its own storage; the clone read back."""
    table = _employee_table(spark, source_dir, "employees-source")
    copy = employees.clone(table, version, location or work_path(spark, "employees-clone"))
    return copy.snapshot()


def _batches(spark: SparkSession, source_dir: str) -> tuple[DataFrame, bool]:
    """Arriving batches under the declared schema, and whether the delivered schema matched it."""
    delivered = raw_table(spark, source_dir, "employee_batches")
    schema_ok = employees.source_schema_ok(delivered)
    return (delivered if schema_ok else employees.aligned(delivered)), schema_ok


def _append_only_employees(spark: SparkSession, source_dir: str, name: str) -> tuple[employees.ChangeTable, int]:
    """The current employees as a table that only takes appends, and its version."""
    changes = _employee_changes(spark, source_dir)
    version = ops.version_range(changes)[1]
    rows = ops.snapshot(changes, employees.KEYS)
    return employees.ChangeTable.from_snapshot(spark, rows, work_path(spark, name), keys=(), version=version), version


def employees_guarded_append(spark: SparkSession, source_dir: str) -> DataFrame:
    table, _ = _append_only_employees(spark, source_dir, "employees-append")
    return employees.guarded_append(table, *_batches(spark, source_dir))


def employee_load_retry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append all arriving rows at once, and again without bad ids if one broke the write; the table after each stage."""
    table, version = _append_only_employees(spark, source_dir, "employees-load")
    return employees.load_with_retry(table, _batches(spark, source_dir)[0], version)


def employee_managed_table(spark: SparkSession, source_dir: str, name: str | None = None) -> DataFrame:
    """Set up the current employees as a managed table of the warehouse; the table read back."""
    name = name or _warehouse(spark).name(employees.table_name("employees_managed"))
    return employees.managed_table(_employee_changes(spark, source_dir), name)


def employee_batch_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return employees.batch_verdicts(*_batches(spark, source_dir)).drop("repeated_id")


def employees_upsert_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    table = _employee_table(spark, source_dir, "employees-merge")
    return employees.upsert_merge(table, *_batches(spark, source_dir))


def employee_schema_evolution(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Rebuild the employee table with ``bonus`` added by schema merging; the current table."""
    return employees.schema_evolution(
        _employee_changes(spark, source_dir), location or work_path(spark, "employees-evolving")
    )


def add_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    table = _employee_table(spark, source_dir, "employees-constrained")
    table.register(employees.table_name())
    return employees.add_constraint_report(table, *employees.SALARY_POSITIVE)


def reregister_external_table(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Store at ``location``, drop the name, register it again; the table read back."""
    changes = _employee_changes(spark, source_dir).select(*employees.COLUMNS, *ops.META)
    name = employees.table_name()
    table = employees.ChangeTable.create(
        spark, changes, location or work_path(spark, "employees-external"), employees.KEYS, name=name
    )
    constraints = dict([employees.SALARY_POSITIVE])
    again = employees.reregister(table, name, constraints)
    return employees.ChangeTable.open(spark, name, employees.KEYS).snapshot()


# ---------------------------------------------------------------- stored tables

def ingest_bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.ingest(_warehouse(spark), raw_table(spark, source_dir, "bronze_customers"), "bronze_customers")


def ingest_bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.ingest(_warehouse(spark), raw_table(spark, source_dir, "bronze_products"), "bronze_products")


def ingest_bronze_orders(spark: SparkSession, source_dir: str, ranges: int = 8) -> DataFrame:
    """Store the order feed, read in parallel ranges of order_id."""
    raw = raw_table(spark, source_dir, "bronze_orders")
    return refresh.ingest_in_ranges(_warehouse(spark), raw, "bronze_orders", "order_id", ranges)


def orders_table_replacement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the raw orders and then, under the same name, the silver ones; the files read and those left behind."""
    wh, table = _warehouse(spark), employees.table_name("orders")
    for rows in (load(spark, source_dir, "bronze_orders"), _silver_orders(spark, source_dir)):
        wh.publish(rows, table)
    return refresh.file_states(wh, table)


def _raw_retail(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: raw_table(spark, source_dir, t) for t in ("bronze_customers", "bronze_products", "bronze_orders")}


def full_refresh(spark: SparkSession, source_dir: str, as_of: dt.date = silver.AS_OF) -> DataFrame:
    """Write all nine tables in order; rows written per table.  Rule counts are stored too."""
    wh = _warehouse(spark)
    counts, rules = refresh.full_refresh(wh, _raw_retail(spark, source_dir), as_of)
    wh.publish(rules, "refresh_rule_counts")
    return counts


def _stored_silver_orders(spark: SparkSession, source_dir: str) -> refresh.Warehouse:
    silver_orders_clean(spark, source_dir)
    return _warehouse(spark)


def compact_silver_orders(spark: SparkSession, source_dir: str, target_bytes: int = 134_217_728) -> DataFrame:
    return refresh.compact(_stored_silver_orders(spark, source_dir), "silver_orders_clean", target_bytes)


def zorder_orders_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the stored silver orders clustered on customer_id and product_id together."""
    return refresh.zorder(_stored_silver_orders(spark, source_dir), "silver_orders_clean", ["customer_id", "product_id"])


def gold_daily_sales_incremental(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = dt.datetime(2025, 12, 1)
) -> DataFrame:
    """Build the daily mart from arrivals before ``cutoff``, then refresh it with the rest."""
    wh = _warehouse(spark)
    bronze = load(spark, source_dir, "bronze_orders")
    products = _silver_products(spark, source_dir)
    arrived_late = F.col("created_at") >= lit_utc_timestamp(cutoff)
    first = silver.silver_orders_clean(bronze.where(~arrived_late), products)
    wh.publish(gold.daily_sales(first), "gold_daily_sales_incremental")
    refreshed = refresh.refresh_daily_sales(
        wh,
        "gold_daily_sales_incremental",
        silver.silver_orders_clean(bronze, products),
        silver.silver_orders_clean(bronze.where(arrived_late), products),
    )
    return refreshed.orderBy("order_date")


def silver_orders_upsert(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Merge the order feed into a keyed silver table in daily arrival batches; the current table."""
    table = employees.ChangeTable(spark, location or work_path(spark, "silver-orders-current"), ["order_id"])
    refresh.upsert_daily_batches(table, load(spark, source_dir, "bronze_orders"), _silver_products(spark, source_dir))
    return table.snapshot().select(*silver.ORDER_COLUMNS)


# ---------------------------------------------------------------- streams

def _order_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return parquet_stream(spark, table_path(source_dir, "bronze_orders"), schemas.BRONZE_ORDERS, max_files_per_trigger)


def orders_stream_to_silver(
    spark: SparkSession, source_dir: str, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    paths = paths or StreamPaths.fresh(spark, "orders-to-silver")
    stream = _order_stream(spark, source_dir, max_files_per_trigger)
    return pipelines.orders_to_silver(stream, _silver_products(spark, source_dir), paths)


def daily_sales_stream(
    spark: SparkSession, source_dir: str, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    paths = paths or StreamPaths.fresh(spark, "daily-sales-stream")
    stream = _order_stream(spark, source_dir, max_files_per_trigger)
    return pipelines.daily_sales(stream, _silver_products(spark, source_dir), paths)


def customer_revenue_stream(
    spark: SparkSession, source_dir: str, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    paths = paths or StreamPaths.fresh(spark, "customer-revenue-stream")
    stream = _order_stream(spark, source_dir, max_files_per_trigger)
    return pipelines.customer_revenue(stream, _silver_products(spark, source_dir), paths)


def orders_stream_dedup(
    spark: SparkSession, source_dir: str, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    paths = paths or StreamPaths.fresh(spark, "orders-dedup-stream")
    return pipelines.latest_orders(_order_stream(spark, source_dir, max_files_per_trigger), paths)


def employee_snapshot_stream(
    spark: SparkSession, source_dir: str, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    paths = paths or StreamPaths.fresh(spark, "employee-snapshot-stream")
    stream = parquet_stream(
        spark, table_path(source_dir, "employee_changes"), schemas.EMPLOYEE_CHANGES, max_files_per_trigger
    )
    return pipelines.employee_snapshot(stream, paths)
