"""The shop's order and stock rules as set-based table updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.money import SUM_MONEY, as_double, line_amount
from changelake.specs import ORDER_STEPS


def open_orders(stg_orders: DataFrame) -> DataFrame:
    """Orders whose status is set and is neither DELIVERED nor CANCELLED (exact comparison)."""
    return stg_orders.where(F.col("status").isNotNull() & ~F.col("status").isin("DELIVERED", "CANCELLED")).select(
        "order_id", "user_id", "status", "created_at", "updated_at"
    )


def order_totals(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price cart lines at the products' current prices and total each order.

    Lines whose product is unknown are dropped. Columns: order_id, line_count,
    total (exact, rounded to cents halves away from zero).
    """
    prices = products.select("product_id", "price")
    priced = cart_lines.select("order_id", "product_id", "quantity").join(prices, "product_id")
    return priced.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        as_double(F.round(F.sum(line_amount("quantity", "price")).cast(SUM_MONEY), 2)).alias("total"),
    )


def inventory_drawdown(stock: DataFrame, lines: DataFrame, sold_on) -> DataFrame:
    """Draw each product's stock down by units sold on `sold_on` (UTC day), never below zero.

    One row per stock row: product_id, stock_before, units_sold (0 if none),
    stock_after = greatest(stock_before - units_sold, 0); a null stock stays null.
    Sales are summed per product before the join.
    """
    sold = (
        lines.where(F.to_date("created_at") == F.lit(sold_on))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_sold"))
    )
    joined = stock.select("product_id", F.col("quantity").alias("stock_before")).join(sold, "product_id", "left")
    units = F.coalesce(F.col("_sold"), F.lit(0)).cast("bigint")
    return joined.select(
        "product_id",
        F.col("stock_before").cast("bigint").alias("stock_before"),
        units.alias("units_sold"),
        # greatest() skips nulls, so an unknown stock is kept null explicitly.
        F.when(F.col("stock_before").isNotNull(), F.greatest(F.col("stock_before") - units, F.lit(0)))
        .cast("bigint")
        .alias("stock_after"),
    )


def advance_order_status(orders: DataFrame) -> DataFrame:
    """Move each order one lifecycle step; terminal and unknown statuses stay (exact match).

    Columns: order_id, status_before, status_after, advanced.
    """
    steps = F.create_map(*[F.lit(x) for pair in ORDER_STEPS.items() for x in pair])
    after = F.coalesce(steps[F.col("status")], F.col("status"))
    return orders.select(
        "order_id",
        F.col("status").alias("status_before"),
        after.alias("status_after"),
        (~after.eqNullSafe(F.col("status"))).alias("advanced"),
    )
