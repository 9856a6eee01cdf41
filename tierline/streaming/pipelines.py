"""The order and employee streams.

Every job reads its input as one file stream, processes what is available in
micro-batches and stops.  Its checkpoint holds which files were taken and, as
Spark's streaming state, the totals and latest rows so far.  A micro-batch reads
only its own input and the state of the keys in it, and appends the new rows of
those keys to the sink; a key's latest row there is its current one.  Running a job
again with the same checkpoint and sink picks up only new input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import changes as ops
from tierline.operators.quality import keep_passing, violation_counts
from tierline.plans import silver
from tierline.session import work_path
from tierline.streaming.sinks import BATCH, BatchFolders, run_available


@dataclass
class StreamPaths:
    """Checkpoint and sink folders of one streaming job; pass the same ones to resume."""

    checkpoint: str
    sink: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> StreamPaths:
        root = work_path(spark, name)
        return cls(f"{root}/checkpoint", f"{root}/sink")


# ---------------------------------------------------------------- orders to silver

def orders_to_silver(orders: DataFrame, clean_products: DataFrame, paths: StreamPaths) -> DataFrame:
    """Append cleansed, priced order rows per micro-batch, with that batch's rule counts.

    The catalog is a static frame joined inside each micro-batch (Spark
    broadcasts it when small).  Returns the sink read as a batch table: the
    rows of ``silver_orders_clean`` over all consumed input, repeats kept.
    """
    data = BatchFolders(f"{paths.sink}/data")
    rules = BatchFolders(f"{paths.sink}/rule_counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        priced = silver.price_orders(batch, clean_products).persist()
        try:
            rules.write(violation_counts(priced, silver.order_rules(), "orders"), batch_id)
            data.write(keep_passing(priced, silver.order_rules()), batch_id)
        finally:
            priced.unpersist()

    run_available(orders, handle, paths.checkpoint)
    return data.read(orders.sparkSession).drop(BATCH)


def rule_counts_per_batch(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The order rule counts recorded by each micro-batch of :func:`orders_to_silver`."""
    return BatchFolders(f"{paths.sink}/rule_counts").read(spark)


# ---------------------------------------------------------------- state per key

def _keep_updated(state: DataFrame, keys: Sequence[str], paths: StreamPaths) -> DataFrame:
    """Run a streaming aggregation by ``keys``; its result after all available input."""
    sink = BatchFolders(paths.sink)
    run_available(state, lambda batch, batch_id: sink.write(batch.hint("rebalance"), batch_id), paths.checkpoint, "update")
    return sink.latest(state.sparkSession, keys).select(*state.columns)


def _totals(rows: DataFrame, key: str, totals: Sequence[Column], members: dict[str, str]) -> DataFrame:
    """Orders, revenue and ``totals`` of the streamed order ``rows`` by ``key``, with exact distinct counts.

    ``members`` names, for each count, the column whose values it counts.  Every
    value of a key is let through once, by a state that knows all before it and is
    dealt over the tasks by key and value; from there on it is a row to be counted.
    Neither state expires, so no row is too late.
    """
    values = F.array(*[F.struct(F.lit(name).alias("kind"), F.col(c).alias("member")) for name, c in members.items()])
    found = rows.select(key, F.inline(values)).where("member IS NOT NULL").dropDuplicates([key, "kind", "member"])
    both = rows.unionByName(found.select(key, "kind"), allowMissingColumns=True)
    counts = [F.count_if(F.col("kind") == name).alias(name) for name in members]
    orders = F.count_if(F.col("kind").isNull()).alias("total_orders")
    revenue = F.sum("order_amount").cast("decimal(20,2)").alias("total_revenue")
    return both.groupBy(key).agg(orders, revenue, *totals, *counts)


def _completed(orders: DataFrame, clean_products: DataFrame) -> DataFrame:
    return silver.completed_orders(keep_passing(silver.price_orders(orders, clean_products), silver.order_rules()))


def daily_sales(orders: DataFrame, clean_products: DataFrame, paths: StreamPaths) -> DataFrame:
    """Daily completed-order totals maintained from the order stream; no arrival is too late."""
    totals = [F.sum("quantity").alias("total_units_sold")]
    members = {"unique_customers": "customer_id", "unique_products": "product_id"}
    return _keep_updated(_totals(_completed(orders, clean_products), "order_date", totals, members), ["order_date"], paths)


def customer_revenue(orders: DataFrame, clean_products: DataFrame, paths: StreamPaths) -> DataFrame:
    """Per-customer completed-order totals maintained from the order stream.

    Each micro-batch aggregates per customer before shuffling, so an account
    holding a large share of the rows sends one partial row per task.
    """
    rows = _completed(orders, clean_products).where(F.col("customer_id").isNotNull())
    dates = [F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")]
    totals = _totals(rows, "customer_id", dates, {"unique_products": "product_id"})
    return _keep_updated(totals, ["customer_id"], paths)


def _latest_rows(rows: DataFrame, key: str, order_col: str, paths: StreamPaths) -> DataFrame:
    """Each key's row with the greatest ``order_col`` seen, in whatever batch it came."""
    others = [c for c in rows.columns if c not in (key, order_col)]
    latest = rows.groupBy(key).agg(F.max(F.struct(order_col, *others)).alias("latest"))
    return _keep_updated(latest, [key], paths).select(key, "latest.*").select(*rows.columns)


def latest_orders(orders: DataFrame, paths: StreamPaths) -> DataFrame:
    """The keyed order table: per order_id the row with the greatest created_at seen."""
    return _latest_rows(orders, "order_id", "created_at", paths)


def employee_snapshot(changes: DataFrame, paths: StreamPaths) -> DataFrame:
    """The current employee table kept from the change stream.

    Each key's change with the greatest version wins whatever batch it came in.
    Deleted employees stay in the state as their delete row, which keeps an older
    change that comes later from bringing them back.
    """
    return ops.snapshot(_latest_rows(changes, "id", ops.VERSION, paths), ["id"])
