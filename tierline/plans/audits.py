"""Audits of the raw order and customer feeds, and rule-level views of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions import utc_date
from tierline.operators.dedup import delivery_audit, latest_per_key, validity_intervals
from tierline.operators.quality import flag_violations, rules_with, DROP
from tierline.plans.silver import AS_OF, customer_rules, derive_customers, order_rules, price_orders

ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "order_date", "status", "created_at"]


def latest_orders(bronze_orders: DataFrame) -> DataFrame:
    """The most recently arrived row of each order_id."""
    return latest_per_key(bronze_orders, ["order_id"], [F.col("created_at").desc()])


def latest_customers(bronze_customers: DataFrame) -> DataFrame:
    """The most recently extracted row of each customer_id."""
    return latest_per_key(bronze_customers, ["customer_id"], [F.col("created_at").desc()])


def order_duplicate_audit(bronze_orders: DataFrame) -> DataFrame:
    return delivery_audit(bronze_orders, "order_id", "created_at", "status")


# Orders of one customer or product beyond which they are spread, and over how many parts.
BUSY_ROWS, BUSY_PARTS = 100_000, 64


def with_presence(rows: DataFrame, orders: DataFrame, known: DataFrame, key: str, flag: str) -> DataFrame:
    """``rows`` of ``orders`` with column ``flag``: TRUE if ``known`` has their ``key``, else NULL.

    The orders of one large account, or of none, would all meet in one task.  They are
    spread over parts, and each part gets the key.  There is at most one such key for
    every ``BUSY_ROWS`` orders, so the list of them is small.
    """
    busy = orders.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    busy = F.broadcast(busy.where(F.col("_n") > BUSY_ROWS).select(key, F.lit(BUSY_PARTS).alias("_parts")))
    parts = F.when(F.col(key).isNull(), BUSY_PARTS).otherwise(F.coalesce("_parts", F.lit(1)))
    spread = rows.join(busy, key, "left").withColumn("_part", F.pmod(F.xxhash64("order_id"), parts).cast("int"))
    keys = known.select(key).where(F.col(key).isNotNull()).distinct().join(busy, key, "left")
    part = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    return spread.drop("_parts").join(keys.select(key, part.alias("_part"), F.lit(True).alias(flag)), [key, "_part"], "left").drop("_part")


def orphan_order_references(
    bronze_orders: DataFrame, bronze_customers: DataFrame, bronze_products: DataFrame
) -> DataFrame:
    """Order rows whose customer or product is NULL or absent from the raw dimension."""
    found = with_presence(bronze_orders, bronze_orders, bronze_customers, "customer_id", "_c")
    found = with_presence(found, bronze_orders, bronze_products, "product_id", "_p")
    flagged = found.select(
        "order_id",
        "created_at",
        "customer_id",
        "product_id",
        "order_date",
        F.col("_c").isNull().alias("missing_customer"),
        F.col("_p").isNull().alias("missing_product"),
    )
    return flagged.where(F.col("missing_customer") | F.col("missing_product"))


def late_order_arrivals(bronze_orders: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per order date: rows, rows arriving ``late_after_days`` or more days later, worst delay."""
    delay = F.datediff(utc_date(F.col("created_at")), F.col("order_date"))
    return (
        bronze_orders.withColumn("_delay", delay)
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("_delay") >= late_after_days).alias("late_rows"),
            F.max("_delay").alias("max_delay_days"),
        )
        .withColumn("late_share", (F.col("late_rows") / F.col("total_rows")).cast("double"))
    )


def customer_change_history(bronze_customers: DataFrame) -> DataFrame:
    """Validity intervals of each customer's distinct extracted versions."""
    return validity_intervals(bronze_customers, ["customer_id"], "created_at").select(
        "customer_id", "email", "full_name", "country", "signup_date", "valid_from", "valid_to", "is_current"
    )


def orders_quarantine(bronze_orders: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Priced order rows removed by the drop rules, each with the rules it broke."""
    drop = rules_with(order_rules(), DROP)
    candidates = price_orders(bronze_orders, clean_products)
    flagged = flag_violations(candidates, drop, "failed_rules")
    return flagged.where(F.size("failed_rules") > 0).select(*ORDER_COLUMNS, "failed_rules")


def customer_quality_flags(bronze_customers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Every customer row with the names of the customer rules it breaks."""
    derived = derive_customers(bronze_customers, as_of)
    return flag_violations(derived, customer_rules(as_of), "flags").select(
        "customer_id", "created_at", "email_normalized", "country", "flags"
    )


def order_quality_by_arrival_day(bronze_orders: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Per UTC arrival day: priced candidates, their rule breaks, and rows with no cleansed product."""
    products = clean_products.select("product_id", F.lit(True).alias("_matched"))
    rules = {r.name: r for r in order_rules()}
    matched = F.col("_matched").isNotNull()
    return (
        bronze_orders.join(products, "product_id", "left")
        .withColumn("arrival_date", utc_date(F.col("created_at")))
        .groupBy("arrival_date")
        .agg(
            F.count_if(matched).alias("candidates"),
            F.count_if(matched & rules["valid_quantity"].broken()).alias("bad_quantity"),
            F.count_if(matched & rules["valid_status"].broken()).alias("bad_status"),
            F.count_if(matched & rules["completed_orders"].broken()).alias("not_completed"),
            F.count_if(~matched).alias("unmatched"),
        )
        .where(F.col("candidates") > 0)
    )
