"""Mart and dashboard jobs over the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.operators import marts, reports
from changelake.plans.shop import ShopData, StateSource
from changelake.workspace import checkpoint_dir


def daily_sales(data: StateSource) -> DataFrame:
    return marts.fct_daily_sales(data.staged("orders"))


def product_sales(data: StateSource) -> DataFrame:
    return marts.fct_product_sales(data.staged("order_items"), data.staged("products"), data.staged("inventory"))


def user_summary(data: StateSource) -> DataFrame:
    return marts.mart_user_purchase_summary(data.staged("users"), data.staged("orders"))


def build_marts(data: StateSource) -> dict[str, DataFrame]:
    """The three marts as lazy plans over `data`'s staged tables."""
    return {
        "fct_daily_sales": daily_sales(data),
        "fct_product_sales": product_sales(data),
        "mart_user_purchase_summary": user_summary(data),
    }


def fct_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, revenue and average order value per UTC day of order creation."""
    return daily_sales(ShopData(spark, base_dir))


def fct_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, units and revenue per sold product, with current stock."""
    return product_sales(ShopData(spark, base_dir))


def mart_user_purchase_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count, lifetime value and first/last order per staged user."""
    return user_summary(ShopData(spark, base_dir))


def sales_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total revenue, total orders and repeat-purchase rate in one row."""
    data = ShopData(spark, base_dir)
    return reports.sales_scorecard(daily_sales(data), user_summary(data))


def category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product revenue per category."""
    return reports.category_sales(fct_product_sales(spark, base_dir))


def revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue ascending by date."""
    return reports.revenue_trend(fct_daily_sales(spark, base_dir))


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 products by revenue plus an 'others' bar."""
    # The report reads the mart three times; the mart is one row per product, so cut it once.
    checkpoint_dir(spark)
    return reports.top_products(fct_product_sales(spark, base_dir).checkpoint(eager=True), n=10)


def top_repeat_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 repeat customers by lifetime value."""
    return reports.top_repeat_customers(mart_user_purchase_summary(spark, base_dir), n=10)
