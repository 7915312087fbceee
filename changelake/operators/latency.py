"""Change-to-load latency: per-change measurement, per-run statistics and the latency gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.time import ts_literal, ts_to_micros

P95 = 0.95
# Band around the 95th percentile that is sorted exactly (see `exact_p95`).
_BAND = 0.001
_SKETCH_ACCURACY = 100_000


def event_latency(records: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Seconds from each change's ts_ms to the load run's start; changes without ts_ms are skipped.

    Adds `latency_seconds` = (run_ts in epoch microseconds - ts_ms * 1000) / 1e6;
    negative when the change is newer than the run.
    """
    run_us = ts_to_micros(ts_literal(run_ts))
    return records.where(F.col("ts_ms").isNotNull()).withColumn(
        "latency_seconds", ((run_us - F.col("ts_ms") * 1000) / F.lit(1_000_000.0)).cast("double")
    )


def p95_position(n: Column) -> Column:
    """Zero-based position of the project's p95 among n sorted values: min(n - 1, floor(0.95 n))."""
    return F.least(n - 1, F.floor(n.cast("double") * F.lit(P95)).cast("bigint"))


def exact_p95(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact p95 (value at `p95_position`) per `group`, without sorting whole groups in one task.

    A quantile sketch (rank error far below the band) brackets the target rank
    between the values at fractions 0.95 - 0.001 and 0.95 + 0.001. Equal values are counted before
    they are shuffled, and so are all values below the bracket; running counts over the
    distinct values inside it lead to the rank. Returns group, n, p95.
    """
    sketch = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [P95 - _BAND, min(1.0, P95 + _BAND)], _SKETCH_ACCURACY).alias("_q"),
    ).select(group, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    # One row per group: small by construction.
    near = values.join(F.broadcast(sketch), group).where(F.col(value) <= F.col("_hi"))
    below_is_null = F.when(F.col(value) >= F.col("_lo"), F.col(value)).alias("_value")
    counts = near.groupBy(group, "_n", below_is_null).agg(F.count(F.lit(1)).alias("_rows"))
    reached = F.sum("_rows").over(Window.partitionBy(group).orderBy("_value"))
    ranked = counts.withColumn("_reached", reached).where(F.col("_reached") > p95_position(F.col("_n")))
    return ranked.groupBy(group, F.col("_n").alias("n")).agg(F.min("_value").alias("p95"))


def latency_stats(latencies: DataFrame, run_ts: dt.datetime, group: str = "table_name") -> DataFrame:
    """Per table: run_ts, table_name, event_count, avg/max latency and the exact project p95."""
    basic = latencies.groupBy(group).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.avg("latency_seconds").alias("avg_latency_seconds"),
        F.max("latency_seconds").alias("max_latency_seconds"),
    )
    p95 = exact_p95(latencies.select(group, "latency_seconds"), group, "latency_seconds")
    return basic.join(p95, group).select(
        ts_literal(run_ts).alias("run_ts"),
        F.col(group).alias("table_name"),
        F.col("event_count").cast("bigint").alias("event_count"),
        F.col("avg_latency_seconds").cast("double").alias("avg_latency_seconds"),
        F.col("max_latency_seconds").cast("double").alias("max_latency_seconds"),
        F.col("p95").cast("double").alias("p95_latency_seconds"),
    )


def approx_latency_p95(latencies: DataFrame, accuracy: int = 10_000, group: str = "table_name") -> DataFrame:
    """Per table: exact count and maximum, p95 from a quantile sketch (rank error <= n / accuracy)."""
    return latencies.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("event_count"),
        F.max("latency_seconds").cast("double").alias("max_latency_seconds"),
        F.percentile_approx("latency_seconds", P95, accuracy).cast("double").alias("p95_latency_seconds"),
    ).withColumnRenamed(group, "table_name")


def latency_sla(latency_log: DataFrame, limit_seconds: float = 600.0) -> DataFrame:
    """Judge the newest logged run: FAIL if some table's max latency is strictly above the limit.

    One row: run_ts (null for an empty log), status, breached_tables (sorted),
    worst_latency_seconds. An empty log passes.
    """
    newest = latency_log.agg(F.max("run_ts").alias("run_ts"))
    # The newest run has one row per table, so the collected list is bounded by the table count.
    run = latency_log.join(newest, "run_ts", "left_semi")
    breach = F.col("max_latency_seconds") > F.lit(limit_seconds)
    judged = run.agg(
        F.max("run_ts").alias("run_ts"),
        F.count_if(breach).alias("_breaches"),
        F.array_sort(F.collect_list(F.when(breach, F.col("table_name")))).alias("breached_tables"),
        F.max("max_latency_seconds").cast("double").alias("worst_latency_seconds"),
    )
    return judged.select(
        "run_ts",
        F.when(F.col("_breaches") > 0, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("status"),
        "breached_tables",
        "worst_latency_seconds",
    )


def latency_incidents(latency_log: DataFrame, limit_seconds: float = 600.0) -> DataFrame:
    """Unbroken series of load runs with a latency strictly above the limit, and the run that cleared each.

    The series are found over one row per scheduled run (about 100,000 a year), not over changes.
    """
    breach = F.coalesce(F.col("max_latency_seconds") > F.lit(limit_seconds), F.lit(False))
    runs = latency_log.groupBy("run_ts").agg(
        F.max(breach).alias("_breach"),
        F.collect_set(F.when(breach, F.col("table_name"))).alias("_tables"),
        F.max(F.when(breach, F.col("max_latency_seconds"))).alias("_worst"),
    )
    in_time = Window.orderBy("run_ts")
    series = runs.select(
        "*",
        F.count_if(~F.col("_breach")).over(in_time).alias("_series"),
        F.lead("run_ts").over(in_time).alias("_next"),
    )
    return series.where("_breach").groupBy("_series").agg(
        F.min("run_ts").alias("started_at"),
        F.max_by("_next", "run_ts").alias("cleared_at"),
        F.count(F.lit(1)).alias("run_count"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_tables")))).alias("breached_tables"),
        F.max("_worst").alias("worst_latency_seconds"),
        (F.count(F.lit(1)) > 1).alias("lasting"),
    ).drop("_series")
