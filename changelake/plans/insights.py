"""Jobs that look back over the change log: histories, customers, and what the source sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.operators import arrivals, customers, drift, history
from changelake.operators.decode import decoded_records
from changelake.plans.shop import ShopData


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each order was paid, shipped, delivered or cancelled."""
    data = ShopData(spark, base_dir)
    return history.order_lifecycle(data.staged("orders"), data.changes("orders"))


def product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each product with the time it was valid."""
    data = ShopData(spark, base_dir)
    return history.product_history(data.changes("products"), seq=data.arrival_column)


def lost_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order versions whose own change never arrived."""
    data = ShopData(spark, base_dir)
    return history.lost_changes(
        decoded_records(data.objects, data.messages, ("orders",), dedupe=False, both_images=True)
    )


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers by the week of their first order, and how many come back."""
    return customers.customer_cohorts(ShopData(spark, base_dir).staged("orders"))


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that are bought in the same order."""
    return customers.bought_together(ShopData(spark, base_dir).staged("order_items"))


def lake_broker_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes that arrived both in lake files and from the broker."""
    data = ShopData(spark, base_dir)
    return arrivals.lake_broker_overlap(data.objects, data.messages)


def schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row fields that the source sends, against the columns of the change logs."""
    data = ShopData(spark, base_dir)
    return drift.schema_drift(decoded_records(data.objects, data.messages))
