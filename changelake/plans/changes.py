"""Jobs over raw change data: scanning, routing, decoding, sequencing, raw logs and table state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators import arrivals, decode
from changelake.operators.rules import open_orders as open_orders_op
from changelake.operators.sequence import with_dense_seq
from changelake.plans.shop import ShopData
from changelake.sources import broker, lake
from changelake.workspace import new_work_dir


def lake_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-blank lines of the shop tables' lake files."""
    return lake.lake_scan(ShopData(spark, base_dir).objects)


def pending_lake_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop-table lake files that no earlier load took in."""
    data = ShopData(spark, base_dir)
    return lake.pending_objects(data.objects, data.table("ingest_ledger"))


def topic_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broker messages routed to lake tables by topic."""
    return broker.route_topics(ShopData(spark, base_dir).messages)


def cdc_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loadable lake line and broker message as one decoded change record."""
    data = ShopData(spark, base_dir)
    return decode.cdc_decode(data.objects, data.messages)


def bad_change_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change candidates that cannot be loaded, with the reason, written to their own table."""
    data = ShopData(spark, base_dir)
    folder = f"{new_work_dir(spark, 'quarantine')}/bad_change_lines"
    decode.bad_change_lines(data.objects, data.messages).write.parquet(folder)
    return spark.read.parquet(folder)


def arrival_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense 1..n load sequence over all decoded records of the five tables."""
    data = ShopData(spark, base_dir)
    records = decode.decoded_records(data.objects, data.messages).select(*decode.POSITION_COLUMNS)
    return with_dense_seq(records, "seq")


def _raw(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return ShopData(spark, base_dir).raw(name)

    job.__name__ = f"raw_{name}"
    job.__doc__ = f"Typed append-only change log of {name}, from lake and broker records."
    return job


def _staged(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return ShopData(spark, base_dir).staged(name)

    job.__name__ = f"stg_{name}"
    job.__doc__ = f"Staged {name}: newest non-delete version per key."
    return job


def _live(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return ShopData(spark, base_dir).live(name)

    job.__name__ = f"live_{name}"
    job.__doc__ = f"Live {name}: newest change per key, deletes honored."
    return job


raw_users, raw_products, raw_inventory, raw_orders, raw_order_items = (
    _raw(n) for n in ("users", "products", "inventory", "orders", "order_items")
)
stg_users, stg_products, stg_inventory, stg_orders, stg_order_items = (
    _staged(n) for n in ("users", "products", "inventory", "orders", "order_items")
)
live_users, live_products, live_inventory, live_orders, live_order_items = (
    _live(n) for n in ("users", "products", "inventory", "orders", "order_items")
)


def open_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged orders that can still advance (status neither DELIVERED nor CANCELLED)."""
    return open_orders_op(ShopData(spark, base_dir).staged("orders"))


def redelivery_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broker messages delivered more than once, per topic and partition."""
    return arrivals.redelivery_stats(ShopData(spark, base_dir).messages)


def late_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broker changes per table and arrival day that arrived more than 600 s after their change time."""
    return arrivals.late_changes(ShopData(spark, base_dir).messages, 600.0)
