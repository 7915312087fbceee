"""Stream jobs run to completion over the stored tables (each file of a table is one arrival)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.plans.ingest import ingest_new_files
from changelake.specs import ORDERS, TABLE_NAMES
from changelake.streaming import landing, latest_state, orphans, raw_append
from changelake.streaming.sources import lake_files, stream_table
from changelake.plans.warehouse import Warehouse
from changelake.sources.tables import read_table
from changelake.workspace import new_work_dir

ONCE = {"availableNow": True}
LOAD_TS = dt.datetime(2026, 5, 5)


def _table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def stream_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the broker's messages in a new lake folder; returns table_name, line per landed line."""
    work = new_work_dir(spark, "landing")
    messages = stream_table(spark, _table_path(base_dir, "cdc_messages"))
    query = landing.start_landing(messages, f"{work}/lake", f"{work}/checkpoint", trigger=ONCE)
    query.awaitTermination()
    return landing.landed_lines(spark, f"{work}/lake").select("table_name", "line")


def land_and_load(spark: SparkSession, base_dir: str, run_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Land the broker's messages beside the stored lake files and load both into a new warehouse.

    Returns table_name, lines_landed, events_loaded and lines_rejected for the shop tables and for
    every other table that received a message; those are landed, but not loaded.
    """
    work = new_work_dir(spark, "land-and-load")
    lake = f"{work}/lake"
    messages = stream_table(spark, _table_path(base_dir, "cdc_messages"))
    landing.start_landing(messages, lake, f"{work}/checkpoint", trigger=ONCE).awaitTermination()
    objects = read_table(spark, base_dir, "lake_objects").select("object_name", "content")
    landed = landing.landed_lines(spark, lake)
    if not landed.isEmpty():
        objects = objects.unionByName(lake_files(spark, lake))
    loaded = ingest_new_files(Warehouse(spark, f"{work}/warehouse"), objects, run_ts)
    shop = spark.createDataFrame([(name,) for name in TABLE_NAMES], "table_name string")
    lines = shop.join(landed.groupBy("table_name").agg(F.count(F.lit(1)).alias("lines_landed")), "table_name", "full")
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("lines_landed", "events_loaded", "lines_rejected")]
    return lines.join(loaded, "table_name", "left").select("table_name", *counts)


def stream_raw_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the lake objects as a file stream into a new warehouse; returns events per table."""
    work = new_work_dir(spark, "raw-append")
    wh = Warehouse(spark, f"{work}/warehouse")
    objects = stream_table(spark, _table_path(base_dir, "lake_objects"))
    query = raw_append.start_raw_append(objects, wh, f"{work}/checkpoint", trigger=ONCE)
    query.awaitTermination()
    return raw_append.loaded_events(wh)


def stream_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live orders kept from the broker stream; returns the final state."""
    work = new_work_dir(spark, "latest-state")
    messages = stream_table(spark, _table_path(base_dir, "cdc_messages"))
    query = latest_state.start_latest_state(messages, ORDERS, f"{work}/state", f"{work}/checkpoint", trigger=ONCE)
    query.awaitTermination()
    return latest_state.current_state(spark, f"{work}/state", ORDERS)


def late_parent_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per five-minute load batch: order lines orphaned, cleared and still open."""
    return orphans.orphan_report(read_table(spark, base_dir, "cdc_messages"))
