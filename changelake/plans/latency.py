"""Latency jobs: measuring a load run's change-to-load delay and judging it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from changelake.operators import latency
from changelake.operators.decode import decoded_records
from changelake.plans.shop import ShopData
from changelake.sources.lake import pending_objects
from changelake.workspace import checkpoint_dir

# The load run the monitoring jobs measure by default (UTC).
DEFAULT_RUN_TS = dt.datetime(2026, 4, 16, 0, 5, 0)


def pending_records(data: ShopData) -> DataFrame:
    """Decoded lake records of the files the ledger does not list yet."""
    pending = pending_objects(data.objects, data.table("ingest_ledger")).select("object_name")
    objects = data.objects.join(pending, "object_name", "left_semi")
    return decoded_records(objects, None)


def run_latencies(data: ShopData, run_ts: dt.datetime) -> DataFrame:
    return latency.event_latency(pending_records(data), run_ts)


def event_latency(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Seconds from change time to the load run's start, per pending change with a ts_ms."""
    return run_latencies(ShopData(spark, base_dir), run_ts).select(
        "table_name", "object_name", "line_no", "ts_ms", "latency_seconds"
    )


def latency_stats(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per-table count, mean, max and exact p95 of a load run's latencies."""
    # The exact p95 reads the latencies three times: decode them once.
    checkpoint_dir(spark)
    latencies = run_latencies(ShopData(spark, base_dir), run_ts).select("table_name", "latency_seconds")
    return latency.latency_stats(latencies.checkpoint(eager=True), run_ts)


def approx_latency_p95(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per-table p95 latency from a quantile sketch, with exact count and maximum."""
    return latency.approx_latency_p95(run_latencies(ShopData(spark, base_dir), run_ts))


def latency_sla(spark: SparkSession, base_dir: str, limit_seconds: float = 600.0) -> DataFrame:
    """The newest logged load run judged against the latency limit."""
    return latency.latency_sla(ShopData(spark, base_dir).table("latency_log"), limit_seconds)


def latency_incidents(spark: SparkSession, base_dir: str, limit_seconds: float = 600.0) -> DataFrame:
    """Logged load runs over the latency limit, grouped into incidents."""
    return latency.latency_incidents(ShopData(spark, base_dir).table("latency_log"), limit_seconds)
