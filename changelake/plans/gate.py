"""The quality gate and the scheduled batch run.

The gate logs PASS/FAIL for the latency limit and for the data tests to the
check log, then fails the run if either failed. It runs even when an earlier
stage failed. The batch run composes ingest, model build with tests, CSV
export and the gate, with one run time passed to every stage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.commits import hadoop_path
from changelake.functions.time import ts_literal
from changelake.operators import latency, suite
from changelake.plans.export import export_marts
from changelake.plans.ingest import ingest_new_files, replay_lake
from changelake.plans.models import build_models
from changelake.plans.quality import models as models_by_name
from changelake.plans.shop import ShopData, StateSource
from changelake.plans.table_state import StoredTables
from changelake.plans.warehouse import Warehouse, new_load_id
from changelake.sources.tables import read_table
from changelake.specs import TABLE_NAMES
from changelake.workspace import new_work_dir

log = logging.getLogger(__name__)

CHECK_LOG_SCHEMA = "run_ts timestamp_ntz, check_name string, status string, detail string"
GATE_TS = dt.datetime(2026, 4, 16, 0, 10, 0)
RUN_TS = dt.datetime(2026, 4, 16, 0, 5, 0)
RUN_STATUS_SCHEMA = "run_ts timestamp_ntz, stage string, status string"
SERIES = (dt.datetime(2026, 4, 15, 23, 50), dt.datetime(2026, 4, 15, 23, 55), RUN_TS)


class BatchRunFailed(RuntimeError):
    """A scheduled run had a failed stage; `stages` are its (stage, status) pairs."""

    def __init__(self, stages: list[tuple[str, str]]):
        failed = ", ".join(name for name, status in stages if status == "failed")
        super().__init__(f"run failed in: {failed}")
        self.stages = stages


class QualityGateFailed(RuntimeError):
    """The gate logged at least one FAIL; `rows` are the logged check rows."""

    def __init__(self, message: str, rows: DataFrame):
        super().__init__(message)
        self.rows = rows


def gate_rows(latency_log: DataFrame, test_results: DataFrame | None, gate_ts: dt.datetime,
              limit_seconds: float = 600.0) -> DataFrame:
    """The two check rows: latency_sla and data_tests (missing test results count as FAIL)."""
    sla = latency.latency_sla(latency_log, limit_seconds).select(
        F.lit("latency_sla").alias("check_name"),
        "status",
        F.when(F.col("status") == "PASS",
               F.format_string("newest run %s within %s s", F.col("run_ts").cast("string"), F.lit(limit_seconds)))
        .otherwise(F.format_string("worst %.3f s above %s s in: %s", F.col("worst_latency_seconds"),
                                   F.lit(limit_seconds), F.array_join("breached_tables", ", ")))
        .alias("detail"),
    )
    results = test_results if test_results is not None else latency_log.sparkSession.createDataFrame(
        [], "test_name string, failures bigint, status string"
    )
    tests = suite.suite_summary(results).select(
        F.lit("data_tests").alias("check_name"),
        F.when(F.col("ok"), "PASS").otherwise("FAIL").alias("status"),
        "detail",
    )
    return sla.unionByName(tests).select(ts_literal(gate_ts).alias("run_ts"), "check_name", "status", "detail")


def _append_once(rows: DataFrame, folder: str, schema: str, run_ts: dt.datetime) -> DataFrame:
    """Append a run's `rows` to the log in `folder` unless the run has some there; returns the run's rows."""
    spark = rows.sparkSession

    def logged() -> DataFrame:
        return spark.read.schema(schema).parquet(folder).where(F.col("run_ts") == ts_literal(run_ts))

    fs, path = hadoop_path(spark, folder)
    if not fs.exists(path) or logged().isEmpty():
        rows.write.mode("append").parquet(folder)
    return logged()


def run_quality_gate(latency_log: DataFrame, test_results: DataFrame | None, check_log_dir: str,
                     gate_ts: dt.datetime, limit_seconds: float = 600.0) -> DataFrame:
    """Append both check rows to the check log under `check_log_dir`, then raise if any is FAIL.

    A run that is repeated after a crash keeps the rows it has already logged.
    """
    rows = gate_rows(latency_log, test_results, gate_ts, limit_seconds)
    logged = _append_once(rows, check_log_dir, CHECK_LOG_SCHEMA, gate_ts)
    failed = logged.where(F.col("status") == "FAIL").select("check_name").collect()
    if failed:
        names = ", ".join(sorted(r["check_name"] for r in failed))
        raise QualityGateFailed(f"quality gate failed: {names}", logged)
    return logged


def quality_gate(spark: SparkSession, base_dir: str, gate_ts: dt.datetime = GATE_TS) -> DataFrame:
    """Gate over the stored latency log and this build's data tests; returns the logged rows."""
    data = ShopData(spark, base_dir, materialize=True)
    data.prepare("staged")
    results = suite.suite_results(models_by_name(data))
    try:
        return run_quality_gate(data.table("latency_log"), results, new_work_dir(spark, "check-log"), gate_ts)
    except QualityGateFailed as failure:
        return failure.rows


def batch_run(data: StateSource, wh: Warehouse, objects: DataFrame, run_ts: dt.datetime, folder: str,
              latency_log: DataFrame | None = None, raise_on_failure: bool = False,
              check_log: str | None = None) -> DataFrame:
    """One scheduled run: ingest, build and test (only after a complete load), export (only after a clean build), gate.

    `data` supplies the staged tables the models are built from (usually the
    warehouse's own, `StoredTables(wh)`). Returns stage, status in stage
    order. A failing stage is logged and does not stop the gate, which always
    runs; its failure is reported as the gate stage's status. With
    `raise_on_failure`, a run with any failed stage raises `BatchRunFailed`
    after all stages ran. The warehouse keeps the current marts, the outcome of
    every run's stages and, unless `check_log` names another place, the check log.
    """
    spark = data.spark
    stages = []
    try:
        ingest_new_files(wh, objects, run_ts)
        stages.append(("ingest", "success"))
    except Exception:
        log.exception("ingest stage failed")
        stages.append(("ingest", "failed"))
    build = None
    try:
        if stages[0][1] == "success":
            version = new_load_id(run_ts)
            data.refresh(version)
            build = build_models(data, wh.path("builds", version))
            wh.publish_marts(version)
            stages.append(("build_and_test", "success" if build.ok else "failed"))
        else:  # models of half a load would not fit together; the last ones stay current
            stages.append(("build_and_test", "skipped"))
    except Exception:
        log.exception("build stage failed")
        stages.append(("build_and_test", "failed"))
    if build is not None and build.ok:
        try:
            export_marts(build.marts, f"{folder}/export")
            stages.append(("export", "success"))
        except Exception:
            log.exception("export stage failed")
            stages.append(("export", "failed"))
    else:
        stages.append(("export", "skipped"))
    latencies = wh.latency_log() if latency_log is None else latency_log.unionByName(wh.latency_log())
    try:
        run_quality_gate(latencies, build.test_results if build else None, check_log or wh.path("check_log"), run_ts)
        stages.append(("quality_gate", "success"))
    except QualityGateFailed:
        stages.append(("quality_gate", "failed"))
    outcome = spark.createDataFrame(stages, "stage string, status string")
    _append_once(outcome.select(ts_literal(run_ts).alias("run_ts"), "stage", "status"), wh.path("run_status"),
                 RUN_STATUS_SCHEMA, run_ts)
    if raise_on_failure and any(status == "failed" for _, status in stages):
        raise BatchRunFailed(stages)
    return outcome


def shop_batch_run(spark: SparkSession, base_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """One run of the five-minute schedule over the stored tables."""
    folder = new_work_dir(spark, "batch-run")
    wh = Warehouse(spark, f"{folder}/warehouse")
    wh.seed_ledger(read_table(spark, base_dir, "ingest_ledger"))
    data = ShopData(spark, base_dir, materialize=True)
    return batch_run(data, wh, read_table(spark, base_dir, "lake_objects"), run_ts, folder,
                     latency_log=read_table(spark, base_dir, "latency_log"))


def run_series(wh: Warehouse, objects: DataFrame, run_times: tuple[dt.datetime, ...], folder: str) -> DataFrame:
    """Scheduled runs at `run_times` over one warehouse, then a rebuild of its logs from the whole lake.

    Each run sees the lake files uploaded before it. One row per step with what it loaded and what the
    warehouse holds afterwards.
    """
    def held() -> tuple[int, int]:
        return wh.ledger().count(), sum(wh.raw(t).count() for t in TABLE_NAMES)

    steps = []
    files, rows = held()
    for step, run_ts in enumerate((*run_times, None), start=1):
        if run_ts is None:
            replay_lake(wh, objects, run_times[-1])
            files, rows, status = 0, 0, None
        else:
            arrived = objects.where(F.col("uploaded_at") < ts_literal(run_ts))
            batch_run(StoredTables(wh), wh, arrived, run_ts, f"{folder}/step-{step}")
            status = latency.latency_sla(wh.latency_log()).first()["status"]
        files_now, rows_now = held()
        orders = wh.mart("fct_daily_sales").agg(F.sum("order_count")).first()[0]
        checks = wh.spark.read.schema(CHECK_LOG_SCHEMA).parquet(wh.path("check_log")).count()
        steps.append((step, run_ts, files_now - files, rows_now - rows, rows_now, orders or 0, status, checks))
        files, rows = files_now, rows_now
    return wh.spark.createDataFrame(
        steps, "step int, run_ts timestamp_ntz, files_loaded bigint, events_loaded bigint, log_rows bigint, "
               "mart_orders bigint, latency_status string, check_rows bigint")


def shop_run_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three scheduled runs and a rebuild over one new warehouse."""
    folder = new_work_dir(spark, "run-series")
    return run_series(Warehouse(spark, f"{folder}/warehouse"), read_table(spark, base_dir, "lake_objects"), SERIES, folder)
