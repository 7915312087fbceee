"""Buying habits: customers who come back, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.money import as_double, exact_sum, money


def customer_cohorts(stg_orders: DataFrame) -> DataFrame:
    """Customers by the week (from Monday, UTC) of their first order: who orders again in which later
    week, and for how much. Orders without a user or a time are left out."""
    day = F.col("created_at").cast("date")
    weekly = (
        stg_orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("user_id", F.date_sub(day, F.weekday(day)).alias("_week"))
        .agg(F.count(F.lit(1)).alias("_orders"), exact_sum(money("total_amount")).alias("_revenue"))
    )
    # One row per user and week: the window sees a user's weeks, not their orders.
    first = F.min("_week").over(Window.partitionBy("user_id"))
    cohorts = (
        weekly.withColumn("cohort_week", first)
        .groupBy("cohort_week", (F.date_diff("_week", "cohort_week") / 7).cast("int").alias("week_number"))
        .agg(F.count(F.lit(1)).alias("active_users"), F.sum("_orders").alias("order_count"),
             exact_sum(F.col("_revenue")).alias("_revenue"))
    )
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_week", "week_number", "cohort_size", "active_users", "order_count",
        as_double(F.col("_revenue")).alias("revenue"),
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def bought_together(stg_order_items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance (lift).

    Orders with the same products are counted first and paired once, so frequent combinations cost
    no more than rare ones.
    """
    baskets = (
        stg_order_items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("_items"))
        .groupBy("_items").agg(F.count(F.lit(1)).alias("_orders"))
    )
    per_product = baskets.select(F.explode("_items").alias("_product"), "_orders").groupBy("_product").agg(
        F.sum("_orders").alias("_orders")
    )
    pairs = (
        baskets.select("_orders", "_items", F.posexplode("_items").alias("_at", "product_a"))
        .select("_orders", "product_a", F.explode(F.slice("_items", F.col("_at") + 2, F.size("_items"))).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.sum("_orders").alias("orders_together"))
    )
    total = baskets.agg(F.sum("_orders").cast("double").alias("_total"))
    a = per_product.select(F.col("_product").alias("product_a"), F.col("_orders").alias("orders_a"))
    b = per_product.select(F.col("_product").alias("product_b"), F.col("_orders").alias("orders_b"))
    # `total` has one row.
    return pairs.join(a, "product_a").join(b, "product_b").crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * F.col("_total") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
