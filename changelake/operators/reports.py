"""Dashboard reports over the marts: scorecard, category split, trend line and top-n tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.money import SUM_MONEY, as_double, exact_sum


def sales_scorecard(daily_sales: DataFrame, user_summary: DataFrame) -> DataFrame:
    """One row: total_revenue, total_orders and repeat_purchase_rate (repeat users / all users)."""
    totals = daily_sales.agg(
        exact_sum(F.col("revenue").cast(SUM_MONEY)).alias("_revenue"),
        F.sum("order_count").cast("bigint").alias("total_orders"),
    )
    users = user_summary.agg(
        F.count(F.lit(1)).alias("_users"),
        F.count_if(F.col("is_repeat_customer")).alias("_repeat"),
    )
    return totals.crossJoin(users).select(
        as_double(F.col("_revenue")).alias("total_revenue"),
        "total_orders",
        F.when(F.col("_users") > 0, F.col("_repeat") / F.col("_users")).cast("double").alias("repeat_purchase_rate"),
    )


def category_sales(product_sales: DataFrame) -> DataFrame:
    """Per category exactly as stored: product_count, units_sold, revenue."""
    return product_sales.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("product_count"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        as_double(exact_sum(F.col("revenue").cast(SUM_MONEY))).alias("revenue"),
    )


def revenue_trend(daily_sales: DataFrame) -> DataFrame:
    """(order_date, revenue) ascending by date, a null date last; no gap filling."""
    return daily_sales.select("order_date", "revenue").orderBy(F.col("order_date").asc_nulls_last())


def top_products(product_sales: DataFrame, n: int = 10, category: str | None = None) -> DataFrame:
    """Top `n` products by revenue (ties by product_id), then one 'others' row summing the rest.

    The top rows come from a global top-n (per-partition top-n, then a merge of
    at most n rows per partition); the 'others' revenue is the exact total minus
    the top rows' sum, so no task ever sees more than the top rows.
    """
    products = product_sales if category is None else product_sales.where(F.col("category") == F.lit(category))
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    top = products.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "product_id", "product_name", "category", "revenue"
    )
    amount = F.col("revenue").cast(SUM_MONEY)
    everything = products.agg(
        F.count(F.lit(1)).alias("_n_all"), F.count("revenue").alias("_v_all"), exact_sum(amount).alias("_rev_all")
    )
    shown = top.agg(
        F.count(F.lit(1)).alias("_n_top"), F.count("revenue").alias("_v_top"), exact_sum(amount).alias("_rev_top")
    )
    rest = (F.coalesce(F.col("_rev_all"), F.lit(0)) - F.coalesce(F.col("_rev_top"), F.lit(0))).cast(SUM_MONEY)
    others = everything.crossJoin(shown).where(F.col("_n_all") > F.col("_n_top")).select(
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("bigint").alias("product_id"),
        F.lit("others").alias("product_name"),
        F.lit(None).cast("string").alias("category"),
        # Null, like a SQL sum, when every remaining revenue is null.
        as_double(F.when(F.col("_v_all") > F.col("_v_top"), rest)).alias("revenue"),
    )
    return ranked.unionByName(others)


def top_repeat_customers(user_summary: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` repeat customers by lifetime value (ties by user_id), ranked 1..n."""
    order = [F.col("lifetime_value").desc(), F.col("user_id").asc()]
    repeat = user_summary.where(F.col("is_repeat_customer"))
    top = repeat.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "user_id", "full_name", "email", "total_orders", "lifetime_value"
    )
