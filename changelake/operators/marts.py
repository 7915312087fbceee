"""The three marts, rebuilt in full from the staged tables.

Money is summed exactly (DECIMAL) and returned as double. Aggregations run
before joins wherever keys are unique, so joins see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.money import as_double, exact_sum, line_amount, money, round_cents_div


def fct_daily_sales(stg_orders: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per UTC day of creation, every status included.

    Columns: order_date (midnight TIMESTAMP_NTZ; null created_at is its own
    group), order_count, revenue, avg_order_value (cents, halves away from zero).
    """
    daily = stg_orders.groupBy(F.date_trunc("day", "created_at").cast("timestamp_ntz").alias("order_date")).agg(
        F.count_distinct("order_id").alias("order_count"),
        exact_sum(money("total_amount")).alias("_revenue"),
    )
    return daily.select(
        "order_date",
        F.col("order_count").cast("bigint").alias("order_count"),
        as_double(F.col("_revenue")).alias("revenue"),
        round_cents_div(F.col("_revenue"), F.col("order_count")).alias("avg_order_value"),
    )


def fct_product_sales(stg_order_items: DataFrame, stg_products: DataFrame, stg_inventory: DataFrame) -> DataFrame:
    """Per sold product: distinct orders, units and revenue at the lines' prices, plus current stock.

    Lines are aggregated per product first (map-side partial aggregation), then
    joined to products (inner: only staged products count) and inventory (left:
    stock may be null). Columns: product_id, sku, product_name, category,
    order_count, units_sold, revenue, current_stock.
    """
    sold = stg_order_items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units_sold"),
        exact_sum(line_amount("quantity", "unit_price")).alias("_revenue"),
    )
    products = stg_products.select("product_id", "sku", F.col("name").alias("product_name"), "category")
    stock = stg_inventory.select("product_id", F.col("quantity").alias("current_stock"))
    return (
        sold.join(products, "product_id")
        .join(stock, "product_id", "left")
        .select(
            "product_id",
            "sku",
            "product_name",
            "category",
            F.col("order_count").cast("bigint").alias("order_count"),
            F.col("units_sold").cast("bigint").alias("units_sold"),
            as_double(F.col("_revenue")).alias("revenue"),
            F.col("current_stock").cast("bigint").alias("current_stock"),
        )
    )


def mart_user_purchase_summary(stg_users: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per staged user: order count, lifetime value (0 if none), first/last order time, repeat flag.

    Orders are aggregated per user before the left join, so users without orders
    keep a row and the join sees one row per user.
    """
    per_user = stg_orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        exact_sum(money("total_amount")).alias("_value"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    joined = stg_users.select("user_id", "full_name", "email").join(per_user, "user_id", "left")
    total_orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint")
    return joined.select(
        "user_id",
        "full_name",
        "email",
        total_orders.alias("total_orders"),
        as_double(F.coalesce(F.col("_value"), F.lit(0).cast("decimal(38,2)"))).alias("lifetime_value"),
        "first_order_at",
        "last_order_at",
        (total_orders > 1).alias("is_repeat_customer"),
    )
