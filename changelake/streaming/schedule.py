"""The five-minute schedule as a Structured Streaming query.

New lake files form the micro-batches of a file stream with a five-minute
processing-time trigger; Spark runs one micro-batch at a time, so two runs
never overlap. A micro-batch only starts a run (ingest, build and test, export, gate): the run
looks for files that no load has taken in through the whole lake, so it also
takes in what an earlier run failed to load. A batch that is replayed keeps its run time and logs
nothing twice. A trigger with no new files runs nothing.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import SparkSession

from changelake.commits import publish, published
from changelake.plans.gate import batch_run
from changelake.plans.ingest import pending_names
from changelake.plans.table_state import StoredTables
from changelake.plans.warehouse import Warehouse
from changelake.streaming.sources import lake_file_names, lake_file_stream, lake_files, stream_id

SCHEDULE = "5 minutes"


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _run_time(spark: SparkSession, runs_dir: str, batch_id: int, clock: Callable[[], dt.datetime]) -> dt.datetime:
    """The time at which a batch was first run."""
    batch = f"{stream_id(spark)}-{batch_id:012d}~"
    started = [mark for mark in published(spark, f"{runs_dir}/_started") if mark.startswith(batch)]
    if not started:
        started = [f"{batch}{clock():%Y%m%dT%H%M%S.%f}"]
        publish(spark, f"{runs_dir}/_started", started[0])
    return dt.datetime.strptime(started[0].removeprefix(batch), "%Y%m%dT%H%M%S.%f")


def start_schedule(wh: Warehouse, lake_dir: str, runs_dir: str, checkpoint: str, trigger: dict | None = None,
                   clock: Callable[[], dt.datetime] = _utc_now, on_run=None):
    """Start the scheduled runs over the lake folder; `on_run(batch_id, stages)` sees each run's stages."""
    spark = wh.spark

    def run(_, batch_id):
        run_ts = _run_time(spark, runs_dir, batch_id, clock)
        # The lake is listed without reading it; then only the pending files are read.
        pending = pending_names(wh, lake_file_names(spark, lake_dir))
        objects = lake_files(spark, lake_dir, [r["object_name"] for r in pending.collect()])
        stages = batch_run(StoredTables(wh), wh, objects, run_ts, runs_dir, check_log=f"{runs_dir}/check_log")
        if on_run is not None:
            on_run(batch_id, stages.collect())

    return (
        lake_file_stream(spark, lake_dir)
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": SCHEDULE}))
        .start()
    )
