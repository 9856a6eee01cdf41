"""Orders over time: prices when placed, status changes, restated months, and where marts differ."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions import utc_date
from tierline.operators.quality import DROP, rules_with
from tierline.plans import silver

TOTAL = "decimal(20,2)"


def _total(col) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(TOTAL)


def placed_prices(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The catalog price in force for each (product_id, order_date) among ``orders``.

    The last delivery with a positive price up to and including the date counts.
    Orders are reduced to their distinct product and date pairs first, so a
    popular product brings one row per date to the window, not one per order.
    """
    day = utc_date(F.col("created_at"))
    newest = F.max(F.struct(F.col("created_at").alias("delivered_at"), "price")).alias("delivery")
    by_day = deliveries.where("price > 0").groupBy("product_id", day.alias("order_date")).agg(newest)
    asked = orders.select("product_id", "order_date").where("product_id IS NOT NULL").distinct()
    both = by_day.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("product_id").orderBy("order_date", "asked").rowsBetween(Window.unboundedPreceding, 0)
    in_force = both.withColumn("delivery", F.last("delivery", ignorenulls=True).over(so_far))
    return in_force.where(F.col("asked") & F.col("delivery").isNotNull()).select(
        "product_id",
        "order_date",
        F.col("delivery.price").alias("placed_price"),
        F.col("delivery.delivered_at").alias("price_delivered_at"),
    )


def orders_at_placed_price(bronze_orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every order row with the price in force on its date; NULL where none was delivered yet."""
    priced = bronze_orders.join(placed_prices(bronze_orders, deliveries), ["product_id", "order_date"], "left")
    return priced.select(
        *bronze_orders.columns,
        F.col("placed_price").alias("unit_price"),
        "price_delivered_at",
        (F.col("quantity") * F.col("placed_price")).cast("decimal(21,2)").alias("order_amount"),
    )


def monthly_repricing_effect(silver_orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per month, completed revenue at today's catalog prices against prices when placed.

    Orders are summed per product and date before the prices are joined.
    """
    sums = silver.completed_orders(silver_orders).groupBy("product_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("amount"), F.sum("quantity").alias("units")
    )
    priced = sums.join(placed_prices(sums, deliveries), ["product_id", "order_date"], "left")
    known = F.col("placed_price").isNotNull()
    months = priced.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")).agg(
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.coalesce(F.sum(F.when(~known, F.col("orders"))), F.lit(0)).cast("bigint").alias("unpriced_orders"),
        _total(F.when(known, F.col("amount"))).alias("catalog_revenue"),
        _total(F.col("units") * F.col("placed_price")).alias("placed_revenue"),
    )
    effect = F.col("catalog_revenue") - F.col("placed_revenue")
    return months.withColumn("repricing_effect", effect.cast("decimal(21,2)"))


def status_transitions(bronze_orders: DataFrame) -> DataFrame:
    """How often orders move from one status to the next, and the hours they stay before.

    Deliveries that repeat the status before prolong the stay; NULL is a status of its own.
    """
    versions = bronze_orders.select("order_id", "created_at", "status").dropDuplicates(["order_id", "created_at"])
    by_time = Window.partitionBy("order_id").orderBy("created_at")
    same = F.lag("created_at").over(by_time).isNotNull() & F.lag("status").over(by_time).eqNullSafe(F.col("status"))
    stays = versions.withColumn("same", same).where("NOT same")
    hours = (F.unix_micros("created_at") - F.unix_micros(F.lag("created_at").over(by_time))) / F.lit(3.6e9)
    moves = stays.select(F.lag("status").over(by_time).alias("from_status"), F.col("status").alias("to_status"), hours.alias("hours"))
    return moves.where("hours IS NOT NULL").groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.avg("hours").alias("avg_hours"), F.max("hours").alias("max_hours")
    )


def month_close_restatement(bronze_orders: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Each month's completed revenue as known at its close and as known now.

    A version of an order was the known one at its month's close if it arrived
    before the close and the next version did not.
    """
    versions = bronze_orders.dropDuplicates(["order_id", "created_at"])
    following = F.lead("created_at").over(Window.partitionBy("order_id").orderBy("created_at"))
    close = F.add_months(F.trunc("order_date", "month"), 1)
    marked = versions.withColumn("following", following).select(
        *bronze_orders.columns,
        F.col("following").isNull().alias("current"),
        ((utc_date(F.col("created_at")) < close) & F.coalesce(utc_date(F.col("following")) >= close, F.lit(True))).alias("closed"),
    )
    counted = silver.silver_orders_clean(marked.where("current OR closed"), clean_products, carry=["current", "closed"])
    months = silver.completed_orders(counted).groupBy("order_year", "order_month").agg(
        F.count_if("closed").alias("closed_orders"),
        _total(F.when(F.col("closed"), F.col("order_amount"))).alias("closed_revenue"),
        F.count_if("current").alias("current_orders"),
        _total(F.when(F.col("current"), F.col("order_amount"))).alias("current_revenue"),
    )
    change = F.col("current_revenue") - F.col("closed_revenue")
    return months.withColumn("revenue_change", change.cast("decimal(21,2)"))


def revenue_reconciliation(silver_orders: DataFrame, bronze_customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Completed revenue in the daily mart and in the customer summary, by what became of the customer.

    The summary repeats an order's revenue for every silver row of its customer
    and misses customers without one.  Both sides are one row per customer
    before they are joined, so a very large account does not weigh on one task.
    """
    passes = F.lit(True)
    for rule in rules_with(silver.customer_rules(as_of), DROP):
        passes = passes & rule.passes()
    customers = silver.derive_customers(bronze_customers, as_of).groupBy("customer_id").agg(F.count_if(passes).alias("copies"))
    per_customer = silver.completed_orders(silver_orders).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("revenue")
    )
    reason = (
        F.when(F.col("customer_id").isNull(), "no_customer")
        .when(F.col("copies").isNull(), "unknown_customer")
        .when(F.col("copies") == 0, "dropped_customer")
        .when(F.col("copies") == 1, "counted_once")
        .otherwise("counted_repeatedly")
    )
    return per_customer.join(customers, "customer_id", "left").groupBy(reason.alias("reason")).agg(
        F.sum("orders").cast("bigint").alias("total_orders"),
        _total("revenue").alias("daily_sales_revenue"),
        _total(F.col("revenue") * F.col("copies")).alias("customer_summary_revenue"),
    )
