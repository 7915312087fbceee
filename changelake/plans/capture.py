"""Jobs that emit change events from tables and apply them back, plus the shop's business rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.time import epoch_millis
from changelake.operators import adjustments, capture, rules
from changelake.operators.state import live
from changelake.plans.shop import ShopData
from changelake.specs import ORDERS, PRODUCTS

# Snapshot time of the snapshot-read job and the cut-off of the older orders snapshot (UTC).
SNAPSHOT_AT = dt.datetime(2026, 5, 4, 0, 0, 0)
OLD_SNAPSHOT_BEFORE = dt.datetime(2026, 4, 27, 0, 0, 0)
# The sales day the stock drawdown job applies.
DRAWDOWN_DAY = dt.date(2026, 5, 3)


def cdc_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot-read events (op 'r') for every staged product."""
    return capture.cdc_snapshot(ShopData(spark, base_dir).staged("products"), PRODUCTS, epoch_millis(SNAPSHOT_AT))


def order_snapshots(data: ShopData) -> tuple[DataFrame, DataFrame]:
    """(old, new) live orders: the log's changes before the cut-off, and all of them."""
    changes = data.changes("orders")
    cutoff = epoch_millis(OLD_SNAPSHOT_BEFORE)
    old = live(changes.where(F.col("__ts_ms") < F.lit(cutoff)), ORDERS, seq="_arrival")
    return old, data.live("orders")


def cdc_capture_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert/update/delete events between two order snapshots a week apart."""
    old, new = order_snapshots(ShopData(spark, base_dir))
    return capture.capture_changes(old, new, ORDERS)


def apply_change_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """The older order snapshot with the captured changes applied (equals the live orders)."""
    old, new = order_snapshots(ShopData(spark, base_dir, materialize=True))
    return capture.apply_changes(old, capture.capture_changes(old, new, ORDERS), ORDERS)


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged order lines priced at current product prices, totalled per order."""
    data = ShopData(spark, base_dir)
    return rules.order_totals(data.staged("order_items"), data.staged("products"))


def inventory_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged stock drawn down by one day's sold units, never below zero."""
    data = ShopData(spark, base_dir)
    return rules.inventory_drawdown(data.staged("inventory"), data.staged("order_items"), DRAWDOWN_DAY)


def advance_order_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged order moved one lifecycle step."""
    return rules.advance_order_status(ShopData(spark, base_dir).staged("orders"))


def restock_and_reprice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending restock and price-change requests applied to staged stock and prices."""
    data = ShopData(spark, base_dir, materialize=True)
    data.prepare("staged", ["products", "inventory"])
    return adjustments.restock_and_reprice(
        data.table("stock_adjustments"), data.staged("products"), data.staged("inventory")
    )
