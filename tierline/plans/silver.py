"""Silver layer: cleansed and enriched customers, products and orders.

Each step is a pure function from bronze frames to a silver frame plus the
rules that guard it.  Rules are evaluated against the step's output columns
(``valid_email`` reads the normalised email the step itself derives).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions import lit_date, money, name_piece, normalize_email
from tierline.operators.quality import DROP, FAIL, WARN, Rule, keep_passing, raise_on_failures, violation_counts

AS_OF = dt.date(2026, 1, 1)

# Countries a customer row may carry, exactly as written.
VALID_COUNTRIES = ["US", "CA", "UK", "AU"]
# Order statuses a silver order row may carry, exactly as written.
VALID_STATUSES = ["completed", "pending", "cancelled"]

ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "product_name", "category", "quantity",
    "unit_price", "order_amount", "order_date", "order_year", "order_month",
    "order_quarter", "status", "is_completed", "created_at",
]


# ---------------------------------------------------------------- customers

def customer_rules(as_of: dt.date = AS_OF) -> list[Rule]:
    email = F.col("email_normalized")
    return [
        Rule("valid_email", DROP, email.isNotNull() & (email.like("%@%") | email.like("customer_%"))),
        Rule("valid_country", DROP, F.col("country").isin(VALID_COUNTRIES)),
        Rule("recent_signup", WARN, F.col("signup_date") >= F.date_sub(lit_date(as_of), 730)),
    ]


def derive_customers(bronze_customers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Every bronze customer row with the silver columns derived (nothing dropped)."""
    tenure = F.datediff(lit_date(as_of), F.col("signup_date"))
    return bronze_customers.select(
        "customer_id",
        normalize_email(F.col("email")).alias("email_normalized"),
        name_piece(F.col("full_name"), 0).alias("first_name"),
        name_piece(F.col("full_name"), 1).alias("last_name"),
        "country",
        "signup_date",
        tenure.alias("customer_tenure_days"),
        F.when(tenure > 365, "loyal").when(tenure > 90, "active").otherwise("new").alias("customer_segment"),
        "created_at",
    )


def silver_customers_clean(bronze_customers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Cleansed customers: one row per bronze row passing valid_email and valid_country."""
    return keep_passing(derive_customers(bronze_customers, as_of), customer_rules(as_of))


# ---------------------------------------------------------------- products

def product_rules() -> list[Rule]:
    price = F.col("price")
    return [
        Rule("valid_price", DROP, price > 0),
        Rule("required_product_id", FAIL, F.col("product_id").isNotNull()),
        Rule("reasonable_price", WARN, price < 10000),
    ]


def derive_products(bronze_products: DataFrame) -> DataFrame:
    """Every bronze product row with the silver columns derived (nothing dropped)."""
    price = F.col("price")
    cost = money(price * F.lit(0.6).cast("decimal(2,1)"))
    margin = money(price - cost)
    margin_pct = F.round(F.try_divide(margin, price) * F.lit(100), 2).cast("decimal(17,2)")
    return bronze_products.select(
        "product_id",
        F.trim(F.col("product_name")).alias("product_name_clean"),
        "category",
        "tier",
        "price",
        F.when(price >= 1000, "high").when(price >= 500, "medium").otherwise("low").alias("price_tier_flag"),
        cost.alias("estimated_cost"),
        margin.alias("estimated_margin"),
        margin_pct.alias("margin_percent"),
        "created_at",
    )


def silver_products_clean(bronze_products: DataFrame, check_fail_rules: bool = True) -> DataFrame:
    """Enriched catalog without non-positive or NULL prices.

    Raises :class:`~tierline.operators.quality.ExpectationFailed` when any row
    lacks a product id; the check is one cheap aggregate over the raw catalog.
    """
    derived = derive_products(bronze_products)
    if check_fail_rules:
        raise_on_failures(derived, product_rules(), "products")
    return keep_passing(derived, product_rules())


# ---------------------------------------------------------------- orders

def order_rules() -> list[Rule]:
    status = F.col("status")
    return [
        Rule("valid_quantity", DROP, F.col("quantity") > 0),
        Rule("valid_status", DROP, status.isin(VALID_STATUSES)),
        Rule("completed_orders", WARN, status == "completed"),
    ]


def pair_orders(
    bronze_orders: DataFrame, clean_products: DataFrame, carry: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Order rows with the name, category and price of their cleansed product; nothing derived yet.

    Rows whose product is unknown, NULL or was dropped from the catalog vanish
    here; with ``how="left"`` they stay, without a ``unit_price``.  The catalog is the
    small side: Spark broadcasts it when its size estimate is below the broadcast
    threshold and otherwise shuffles both sides, with adaptive execution splitting the
    partitions of popular products.
    """
    products = clean_products.select(
        "product_id",
        F.col("product_name_clean").alias("product_name"),
        "category",
        F.col("price").alias("unit_price"),
    )
    paired = bronze_orders.join(products, "product_id", how)
    return paired.select(
        "order_id", "customer_id", "product_id", "product_name", "category", "quantity",
        "unit_price", "order_date", "status", "created_at", *carry,
    )


def derive_orders(paired: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The silver columns of paired orders (:func:`pair_orders`).

    They need no other row, so they are best derived behind shuffles and sorts, which
    then move a third fewer columns.
    """
    return paired.select(
        "order_id",
        "customer_id",
        "product_id",
        "product_name",
        "category",
        "quantity",
        "unit_price",
        money(F.col("quantity") * F.col("unit_price")).alias("order_amount"),
        "order_date",
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        F.quarter("order_date").alias("order_quarter"),
        "status",
        F.when(F.col("status") == "completed", 1).otherwise(0).alias("is_completed"),
        "created_at",
        *carry,
    )


def price_orders(bronze_orders: DataFrame, clean_products: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Order rows paired with their cleansed product, with the silver columns derived."""
    return derive_orders(pair_orders(bronze_orders, clean_products, carry), carry)


def silver_orders_clean(bronze_orders: DataFrame, clean_products: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Priced orders passing valid_quantity and valid_status (``carry`` columns pass through)."""
    return keep_passing(price_orders(bronze_orders, clean_products, carry), order_rules())


def completed_orders(silver_orders: DataFrame) -> DataFrame:
    """Completed silver orders.

    Filters on ``status`` (from which ``is_completed`` is derived) so that the
    condition reaches the scan of the orders as a pushed filter.
    """
    return silver_orders.where(F.col("status") == "completed")


# ---------------------------------------------------------------- rule report

def expectation_report(
    bronze_customers: DataFrame, bronze_products: DataFrame, bronze_orders: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """Checked rows and violations of the nine silver rules, each counted over all rows.

    The report counts fail-rule violations instead of raising on them; orders
    are checked as they pair with the catalog after its drop rules.
    """
    customers = derive_customers(bronze_customers, as_of)
    products = derive_products(bronze_products)
    candidates = price_orders(bronze_orders, silver_products_clean(bronze_products, check_fail_rules=False))
    return (
        violation_counts(customers, customer_rules(as_of), "customers")
        .unionByName(violation_counts(products, product_rules(), "products"))
        .unionByName(violation_counts(candidates, order_rules(), "orders"))
    )
