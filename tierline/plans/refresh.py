"""Stored tables: bronze ingest, the full refresh, layout rewrites and incremental maintenance.

Every write publishes a table's new content to a fresh folder and only then
switches the catalog entry (:func:`tierline.sources.tables.publish_table`), so a
failed step leaves the previous version readable and nothing is overwritten by
a plan that reads it.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tierline.functions import lit_utc_timestamp, normalize_path, ratio_money
from tierline.operators import changes as ops
from tierline.operators import files, layout
from tierline.operators.quality import DROP, Rule, RuleCounter, keep_passing, raise_on_counts, rules_with
from tierline.plans import gold, silver
from tierline.session import shared_dir, work_path
from tierline.sources import schemas
from tierline.sources.tables import CLUSTER_BY as CLUSTERED_BY
from tierline.sources.tables import ZORDER_BY, conform, ensure_database, publish_table, read_in_ranges, table_properties
from tierline.sources.versioned import ChangeTable

DATABASE = "retail"

COMMENTS = {
    "bronze_customers": "Raw customer extract as delivered, under the declared schema.",
    "bronze_products": "Raw product catalog as delivered, under the declared schema.",
    "bronze_orders": "Raw order feed as delivered, every arrival kept, under the declared schema.",
    "silver_customers_clean": "Customers with a valid email and country, with name parts, tenure and segment.",
    "silver_products_clean": "Catalog entries with a positive price, with price band, estimated cost and margin.",
    "silver_orders_clean": "Orders with a valid quantity and status, priced from the cleansed catalog.",
    "orders_quarantine": "Orders kept out of the silver table, with the rules they broke.",
    "gold_customer_summary": "Lifetime value, order counts, recency and churn status of each silver customer row.",
    "gold_daily_sales": "Completed-order sales per day with running totals and a seven-row moving average.",
    "gold_product_performance": "Revenue, profit, buyers and ranks of each sold product.",
}
# Clustering keys each stored table is laid out by.  A row key follows each key of
# few values, so that one popular country, category or date still splits over files.
CLUSTER_BY = {
    "bronze_customers": ["customer_id"],
    "bronze_products": ["product_id"],
    "bronze_orders": ["order_id"],
    "silver_customers_clean": ["country", "customer_id"],
    "silver_products_clean": ["category", "product_id"],
    "silver_orders_clean": ["order_date", "order_id"],
    "orders_quarantine": ["order_date", "order_id"],
    "gold_customer_summary": ["customer_segment", "customer_id"],
    "gold_daily_sales": ["order_year", "order_month", "order_date"],
    "gold_product_performance": ["category", "product_id"],
}
BRONZE_SCHEMAS = {
    "bronze_customers": schemas.BRONZE_CUSTOMERS,
    "bronze_products": schemas.BRONZE_PRODUCTS,
    "bronze_orders": schemas.BRONZE_ORDERS,
}


@dataclass
class Warehouse:
    """Where a database's tables are stored, below the shared folder by default."""

    spark: SparkSession
    database: str = DATABASE
    root: str | None = None

    def __post_init__(self):
        self.root = (self.root or f"{shared_dir(self.spark)}/warehouse/{self.database}.db").rstrip("/")
        ensure_database(self.spark, self.database, self.root)

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def publish(
        self, df: DataFrame, table: str, laid_out: bool = False, check: Callable[[], None] | None = None
    ) -> DataFrame:
        """Store ``df`` as ``table`` with its comment and layout; the table read back."""
        keys = CLUSTER_BY.get(table, ())
        publish_table(self.spark, df, self.name(table), self.root, COMMENTS.get(table), keys, None, laid_out, check)
        return self.spark.table(self.name(table))

    def location(self, table: str) -> str:
        detail = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
        return detail.where(F.col("col_name") == "Location").first()["data_type"]


# ---------------------------------------------------------------- bronze

def ingest(wh: Warehouse, raw: DataFrame, table: str) -> DataFrame:
    """Store ``raw`` as bronze table ``table`` under its declared schema, every row kept.

    A missing column, or one whose type could lose values, fails before anything
    is written, and the previous content stays published.
    """
    return wh.publish(conform(raw, BRONZE_SCHEMAS[table]), table)


def ingest_in_ranges(wh: Warehouse, raw: DataFrame, table: str, key: str, ranges: int) -> DataFrame:
    """Like :func:`ingest`, but read in parallel ranges of ``key``; every file holds rows of one range."""
    rows = read_in_ranges(conform(raw, BRONZE_SCHEMAS[table]), key, ranges)
    return wh.publish(rows.sortWithinPartitions(F.col(key).asc_nulls_first()), table, laid_out=True)


# ---------------------------------------------------------------- silver

def _sort_keys(table: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in CLUSTER_BY[table]]


RULE_COUNTS = "dataset string, rule string, action string, checked_rows bigint, violations bigint"


def store_cleansed(
    wh: Warehouse, table: str, derived: DataFrame, rules: Sequence[Rule], dataset: str, laid_out: bool = False
) -> DataFrame:
    """Store the rows of ``derived`` that pass the drop rules as ``table``; the table read back.

    The rules are counted over all rows in the pass that writes the table.  If a fail
    rule turns out broken, the table keeps its previous content; otherwise the counts
    are stored next to it as ``<table>_rule_counts``.  ``laid_out`` says that ``derived`` is
    dealt over the files to write and sorted already.
    """
    counter = RuleCounter(rules, dataset)
    if laid_out:
        rows = keep_passing(counter.attached(derived), rules)
    else:
        keys = _sort_keys(table)
        rows = keep_passing(counter.attached(derived.repartitionByRange(*keys)), rules).sortWithinPartitions(*keys)
    stored = wh.publish(rows, table, laid_out=True, check=lambda: raise_on_counts(counter.counts(), dataset))
    wh.publish(wh.spark.createDataFrame(counter.counts(), RULE_COUNTS), f"{table}_rule_counts")
    return stored


def store_customers(wh: Warehouse, bronze_customers: DataFrame, as_of: dt.date = silver.AS_OF) -> DataFrame:
    derived = silver.derive_customers(bronze_customers, as_of)
    return store_cleansed(wh, "silver_customers_clean", derived, silver.customer_rules(as_of), "customers")


def store_products(wh: Warehouse, bronze_products: DataFrame) -> DataFrame:
    derived = silver.derive_products(bronze_products)
    return store_cleansed(wh, "silver_products_clean", derived, silver.product_rules(), "products")


# A catalog of up to so many products is sent to every task that prices orders.
SENT_PRODUCTS = 2_000_000


def store_orders(wh: Warehouse, bronze_orders: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Store the priced orders; they are read once, after a scan of their dates.

    Orders are dealt over the files to write before they meet their product, so neither
    names and prices nor what derives from them is shuffled.  A catalog too large to be
    sent to every task is joined first, because that join deals the orders by product.
    """
    def dealt(rows: DataFrame) -> DataFrame:
        return layout.dealt_by_day(rows, bronze_orders, "order_date", "order_id")

    if clean_products.count() <= SENT_PRODUCTS:
        paired = silver.pair_orders(dealt(bronze_orders), F.broadcast(clean_products))
    else:
        paired = dealt(silver.pair_orders(bronze_orders, clean_products))
    priced = silver.derive_orders(paired.sortWithinPartitions(*_sort_keys("silver_orders_clean")))
    return store_cleansed(wh, "silver_orders_clean", priced, silver.order_rules(), "orders", laid_out=True)


# ---------------------------------------------------------------- quarantined orders

def replay_quarantine(wh: Warehouse, clean_products: DataFrame) -> DataFrame:
    """Move quarantined orders whose status is only miswritten into the silver orders; the rows moved.

    Their status is put in lower case without spaces around it and priced like any
    other order's.  They are appended first and leave the quarantine after that.  A
    run that stops in between is made good by the next one: it leaves out orders that
    the silver table has already, told by order_id and created_at, which only copies share.
    """
    spark, key = wh.spark, ["order_id", "created_at"]
    quarantine, orders = spark.table(wh.name("orders_quarantine")), spark.table(wh.name("silver_orders_clean"))
    status = F.lower(F.trim("status"))
    repairable = F.coalesce((F.col("quantity") > 0) & status.isin(silver.VALID_STATUSES), F.lit(False))
    repaired = silver.price_orders(quarantine.where(repairable).withColumn("status", status), clean_products)
    # Copies of one order share a file, so that they become visible together.
    location = work_path(spark, "replayed-orders")
    repaired.repartition(*key).write.parquet(location)
    moved = spark.read.schema(repaired.schema).parquet(location)
    present = orders.join(moved.select(*key).distinct(), key, "left_semi").select(*key).distinct()
    missing = moved.join(present, key, "left_anti").select(*orders.columns)
    missing.repartition(*key).sortWithinPartitions(*CLUSTER_BY["silver_orders_clean"]).write.insertInto(wh.name("silver_orders_clean"))
    wh.publish(quarantine.where(~repairable), "orders_quarantine")
    return moved


# ---------------------------------------------------------------- the full refresh

REFRESH_RESULT = StructType(
    [StructField("dataset", StringType()), StructField("layer", StringType()), StructField("rows_written", LongType())]
)


def full_refresh(
    wh: Warehouse, raw: dict[str, DataFrame], as_of: dt.date = silver.AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Write the nine tables in dependency order; (rows written per table, rule counts).

    Silver steps read the bronze tables just written, gold steps the silver
    ones.  The product fail rule is checked before anything that depends on
    the catalog is written.
    """
    bronze = {t: ingest(wh, raw[t], t) for t in ("bronze_customers", "bronze_products", "bronze_orders")}
    customers = store_customers(wh, bronze["bronze_customers"], as_of)
    products = store_products(wh, bronze["bronze_products"])
    orders = store_orders(wh, bronze["bronze_orders"], products)
    written = bronze | {
        "silver_customers_clean": customers,
        "silver_products_clean": products,
        "silver_orders_clean": orders,
        "gold_customer_summary": wh.publish(gold.gold_customer_summary(customers, orders, as_of), "gold_customer_summary"),
        "gold_daily_sales": wh.publish(gold.daily_sales(orders), "gold_daily_sales"),
        "gold_product_performance": wh.publish(gold.gold_product_performance(orders, products), "gold_product_performance"),
    }
    counts = [(name, name.split("_")[0], table.count()) for name, table in written.items()]
    silver_tables = [name for name in written if name.startswith("silver")]
    rules = [r for name in silver_tables for r in wh.spark.table(wh.name(f"{name}_rule_counts")).collect()]
    return wh.spark.createDataFrame(counts, REFRESH_RESULT), wh.spark.createDataFrame(rules, RULE_COUNTS)


# ---------------------------------------------------------------- stored files

def file_states(wh: Warehouse, table: str) -> DataFrame:
    """Files, bytes and rows in the storage of ``table``: those that it reads, and orphans left by earlier versions."""
    spark, folder = wh.spark, f"{wh.root}/{table}"
    stored = files.data_files(files.list_objects(spark, folder)).select("path", "size_bytes")
    live = files.live_files_of(spark, table, spark.table(wh.name(table))).select(normalize_path(F.col("path")).alias("path"))
    # Versions may have no column in common: count rows without reading any.
    every = spark.read.schema("none int").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").parquet(folder)
    rows = every.groupBy(normalize_path(F.col("_metadata.file_path")).alias("path")).agg(F.count(F.lit(1)).alias("n"))
    found = stored.join(live.withColumn("live", F.lit(True)), "path", "left").join(rows, "path", "left")
    found = found.groupBy(F.when(F.col("live"), "read").otherwise("orphan").alias("state")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("size_bytes"), F.sum("n").alias("total_rows")
    )
    states = spark.createDataFrame([("read",), ("orphan",)], "state string")
    return states.join(found, "state", "left").fillna(0)


# ---------------------------------------------------------------- layout rewrites

def compact(wh: Warehouse, table: str, target_bytes: int = layout.TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite ``table`` into about total bytes / target files in the layout it has.

    The new files go to a fresh folder; readers switch only after the write
    has committed.  Returns the table read back.
    """
    spark, name = wh.spark, wh.name(table)
    _, total = layout.stored_bytes(spark, wh.location(table))
    num_files, properties = layout.file_count_for(total, target_bytes), table_properties(spark, name)
    if ZORDER_BY in properties:
        rewritten = layout.z_ordered(spark.table(name), properties[ZORDER_BY].split(","), num_files)
    else:
        keys = properties.get(CLUSTERED_BY)
        rewritten = layout.compacted(spark.table(name), num_files, keys.split(",") if keys else ())
    publish_table(spark, rewritten, name, wh.root)
    return spark.table(name)


def zorder(
    wh: Warehouse, table: str, cols: Sequence[str], target_bytes: int = layout.TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite ``table`` clustered on ``cols`` together (Z-order), as one new version.

    Files have about ``target_bytes``, or less where so many bytes hold more rows than
    one task can sort in memory.
    """
    spark = wh.spark
    _, total = layout.stored_bytes(spark, wh.location(table))
    current = spark.table(wh.name(table))
    num_files = max(layout.file_count_for(total, target_bytes), math.ceil(current.count() / layout.SORTED_ROWS))
    laid_out = layout.z_ordered(current, cols, num_files)
    publish_table(spark, laid_out, wh.name(table), wh.root, properties={ZORDER_BY: ",".join(cols)})
    return spark.table(wh.name(table))


# ---------------------------------------------------------------- incremental daily sales

DAILY_COLUMNS = [
    "order_date", "total_orders", "total_revenue", "avg_order_value", "total_units_sold",
    "unique_customers", "unique_products",
]


def refresh_daily_sales(
    wh: Warehouse, table: str, all_silver_orders: DataFrame, arrived_silver_orders: DataFrame
) -> DataFrame:
    """Bring a stored daily sales mart up to date after new arrivals.

    Only dates that received new completed orders are re-aggregated (from all
    of their rows, since distinct counts do not add up); running totals and
    the moving average are recomputed from the earliest such date on, seeded
    with the stored rows just before it.  The result is published as one write.
    """
    spark = wh.spark
    touched = silver.completed_orders(arrived_silver_orders).select("order_date").distinct()
    dates = sorted(r[0] for r in touched.collect())  # calendar dates: a few hundred a year
    if not dates:
        return spark.table(wh.name(table))
    earliest = dates[0]
    stored = spark.table(wh.name(table)).persist()
    # The dates reach the scan of the orders as a filter, so other dates' files are skipped.
    recomputed = gold.daily_aggregates(
        silver.completed_orders(all_silver_orders).where(F.col("order_date").isin(dates))
    )
    kept = stored.select(*DAILY_COLUMNS).where(~F.col("order_date").isin(dates))
    tail = kept.where(F.col("order_date") >= F.lit(earliest)).unionByName(recomputed).withColumn("_tail", F.lit(True))
    head = stored.where(F.col("order_date") < F.lit(earliest))
    seed_rows = head.orderBy(F.col("order_date").desc()).limit(6)  # the moving average looks back six rows
    base = seed_rows.agg(F.max_by("cumulative_revenue", "order_date").alias("r"), F.max_by("cumulative_orders", "order_date").alias("o")).first()
    base_revenue = base["r"] if base["r"] is not None else 0
    base_orders = base["o"] if base["o"] is not None else 0
    seeded = seed_rows.select(*DAILY_COLUMNS).withColumn("_tail", F.lit(False)).unionByName(tail)
    by_date = Window.orderBy("order_date")
    running = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tail_revenue = F.when(F.col("_tail"), F.col("total_revenue"))
    tail_orders = F.when(F.col("_tail"), F.col("total_orders"))
    redone = seeded.select(
        "order_date",
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        F.quarter("order_date").alias("order_quarter"),
        *DAILY_COLUMNS[1:],
        (F.lit(base_revenue).cast("decimal(30,2)") + F.coalesce(F.sum(tail_revenue).over(running), F.lit(0)))
        .cast("decimal(30,2)")
        .alias("cumulative_revenue"),
        (F.lit(base_orders).cast("bigint") + F.coalesce(F.sum(tail_orders).over(running), F.lit(0)))
        .cast("bigint")
        .alias("cumulative_orders"),
        F.avg("total_revenue").over(by_date.rowsBetween(-6, Window.currentRow)).alias("revenue_7day_moving_avg"),
        ratio_money(F.col("total_revenue"), F.col("unique_customers")).alias("revenue_per_customer"),
        ratio_money(F.col("total_revenue"), F.col("total_orders")).alias("revenue_per_order"),
        "_tail",
    ).where("_tail").drop("_tail")
    try:
        return wh.publish(head.unionByName(redone), table)
    finally:
        stored.unpersist()


# ---------------------------------------------------------------- daily-batch upsert

# Table versions left for one arrival day: a run that stops during a day is
# followed by another that commits the rest of that day as its next version.
VERSIONS_PER_DAY = 1000
DAY_MICROS = 86_400_000_000


def _arrival_day(at: Column | str) -> Column:
    return F.floor(F.unix_micros(at) / F.lit(DAY_MICROS)).cast("bigint")


def upsert_daily_batches(
    table: ChangeTable, bronze_orders: DataFrame, clean_products: DataFrame, stamp: dt.datetime | None = None
) -> ChangeTable:
    """Merge arrivals into a keyed silver order table, one batch per arrival day (UTC).

    In each batch the latest row of an order wins; if it survives cleansing it
    replaces the order's row (insert or update), otherwise the order is
    removed (delete).  All pending batches are computed in one distributed
    pass and committed by one write, one version per batch.

    The last version tells the last committed day.  A rerun takes that day up
    again, because more of it may have arrived since, and commits only what
    differs from the stored rows.
    """
    last = table.last_version()
    arrivals = bronze_orders
    if last is not None:
        last_day = last // VERSIONS_PER_DAY
        arrivals = bronze_orders.where(F.col("created_at") >= F.timestamp_micros(F.lit(last_day * DAY_MICROS)))
    # Priced before they are dealt by order: one shuffle and sort then serve both windows and the write.
    by_arrival = Window.partitionBy("order_id").orderBy("created_at")
    paired = silver.pair_orders(arrivals, clean_products, how="left").withColumns(
        {"_later": F.lead(F.lit(1)).over(by_arrival), "_next": F.lead("created_at").over(by_arrival)}
    )
    is_latest = F.col("_later").isNull() | ~_arrival_day("_next").eqNullSafe(_arrival_day("created_at"))
    latest = paired.where(is_latest).withColumn("_day", _arrival_day("created_at"))
    priced = silver.derive_orders(latest, ["_day"])
    values = [c for c in silver.ORDER_COLUMNS if c != "order_id"]
    row = F.struct(*[F.col(c) for c in values])
    survives = F.col("unit_price").isNotNull()  # no price: no cleansed product
    for rule in rules_with(silver.order_rules(), DROP):
        survives = survives & rule.passes()
    events = priced.select("order_id", "created_at", "_day", F.when(survives, row).alias("_row"))
    if last is None:
        events = events.withColumn("_stored", F.lit(None).cast(events.schema["_row"].dataType))
    else:
        events = events.join(table.snapshot().select("order_id", row.alias("_stored")), "order_id", "left")
    # What the table holds before the batch: the order's row of the batch before, else the stored one.
    is_first = F.row_number().over(by_arrival) == 1
    before = F.when(is_first, F.col("_stored")).otherwise(F.lag("_row").over(by_arrival))
    change = (
        F.when(F.col("_row").eqNullSafe(F.col("_before")), None)
        .when(F.col("_row").isNull(), F.lit(ops.DELETE))
        .when(F.col("_before").isNull(), F.lit(ops.INSERT))
        .otherwise(F.lit(ops.UPDATE))
    )
    staged = events.withColumn("_before", before).select(
        "order_id", "_day", change.alias(ops.CHANGE_TYPE), F.coalesce("_row", "_before").alias("_v")
    ).where(F.col(ops.CHANGE_TYPE).isNotNull())
    version = F.col("_day") * VERSIONS_PER_DAY
    if last is not None:
        version = F.when(F.col("_day") == last_day, F.lit(last + 1)).otherwise(version)
    start = stamp or dt.datetime.now(dt.timezone.utc)
    rows = staged.select(
        "order_id",
        *[F.col(f"_v.{c}").alias(c) for c in values],
        version.cast("bigint").alias(ops.VERSION),
        F.timestamp_micros(F.unix_micros(lit_utc_timestamp(start)) + F.col("_day")).alias(ops.COMMIT_TS),
        F.lit("MERGE").alias(ops.OPERATION),
        ops.CHANGE_TYPE,
    )
    table.append_versions(rows, 0 if last is None else last + 1, dealt=True)
    return table
