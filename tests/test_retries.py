"""Loads that fail are made up for by the next run, and a repeated run logs nothing twice."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from changelake.plans import gate, ingest
from changelake.plans.ingest import LoadFailed, ingest_new_files, load_report, pending_names
from changelake.plans.shop import WarehouseData
from changelake.plans.warehouse import Warehouse
from changelake.streaming.schedule import start_schedule
from tests.helpers import envelope, objects, order

RUNS = [dt.datetime(2026, 4, 16, 0, 5 * i) for i in range(3)]
SECOND = 1_776_297_600_000  # 2026-04-16 00:00:00 UTC


def _line(table, i):
    return envelope(order(i) if table == "orders" else {"user_id": i, "email": f"{i}@x.example"}, ts_ms=SECOND)


def _lake(spark, *numbers):
    return objects(spark, {f"raw/{t}/dt=2026-04-16/{i}.jsonl": [_line(t, i)] for t in ("orders", "users") for i in numbers})


def _unreadable(lake, table):
    """A lake whose files of one table can't be read (a made-up fault)."""
    fails = F.col("object_name").startswith(f"raw/{table}/")
    return lake.withColumn("content", F.when(fails, F.raise_error(F.lit("unreadable"))).otherwise(F.col("content")))


def test_tables_that_can_be_read_are_loaded_and_the_rest_later(spark, scratch):
    wh = Warehouse(spark, scratch)
    ingest_new_files(wh, _lake(spark, 1), RUNS[0])
    more = _lake(spark, 1, 2)
    with pytest.raises(LoadFailed) as failure:
        ingest_new_files(wh, _unreadable(more, "orders"), RUNS[1])
    assert failure.value.tables == ["orders"]
    found = {r["table_name"]: tuple(r)[2:] for r in load_report(wh, more, RUNS[1]).collect()}
    assert found["orders"] == (1, 0, 0, 0, 1, None) and found["users"] == (1, 1, 1, 0, 2, 300.0)
    loaded = ingest_new_files(wh, more, RUNS[2]).collect()
    assert [tuple(r) for r in loaded] == [("orders", 1, 1, 0)]
    assert sorted(r["order_id"] for r in wh.raw("orders").collect()) == [1, 2]
    # Its latency still counts from the time of the change.
    assert load_report(wh, more, RUNS[2]).where("table_name = 'orders'").first()["max_latency_seconds"] == 600.0


def test_a_failed_load_builds_nothing_but_is_judged(spark, scratch):
    wh = Warehouse(spark, scratch)
    run = lambda lake, run_ts: {r["stage"]: r["status"] for r in gate.batch_run(WarehouseData(wh), wh, lake, run_ts, scratch).collect()}
    run(_lake(spark, 1), RUNS[0])
    marts = wh.mart("fct_daily_sales").inputFiles()
    stages = run(_unreadable(_lake(spark, 1, 2), "users"), RUNS[1])
    assert stages == {"ingest": "failed", "build_and_test": "skipped", "export": "skipped", "quality_gate": "failed"}
    assert wh.mart("fct_daily_sales").inputFiles() == marts
    checks = spark.read.parquet(wh.path("check_log")).groupBy("run_ts").count().collect()
    assert sorted(tuple(r) for r in checks) == [(RUNS[0], 2), (RUNS[1], 2)]


def test_the_schedule_loads_what_an_earlier_run_missed(spark, scratch, monkeypatch):
    def flush(i):
        path = f"{scratch}/lake/raw/orders/dt=2026-04-16/{i}.jsonl"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            file.write(_line("orders", i))

    wh, times, runs = Warehouse(spark, f"{scratch}/wh"), iter(RUNS), []

    def trigger(on_run=lambda *_: None):
        query = start_schedule(wh, f"{scratch}/lake", f"{scratch}/runs", f"{scratch}/checkpoint", {"availableNow": True},
                               clock=lambda: next(times), on_run=on_run)
        query.awaitTermination()

    def unreadable(*_, **__):
        raise OSError("made-up fault")

    flush(1)
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "load_files", unreadable)
        trigger()
    assert wh.raw("orders").count() == 0
    flush(2)

    def dies(*_):
        raise OSError("made-up crash after the run, before the batch is marked done")

    with pytest.raises(Exception, match="made-up crash"):
        trigger(dies)
    trigger(lambda batch, stages: runs.append(batch))
    assert sorted(r["order_id"] for r in wh.raw("orders").collect()) == [1, 2] and runs == [1]
    logged = spark.read.parquet(f"{scratch}/runs/check_log").groupBy("run_ts").count().collect()
    assert sorted(tuple(r) for r in logged) == [(RUNS[0], 2), (RUNS[1], 2)]


def test_files_are_chosen_by_name_alone(spark, scratch):
    _lake(spark, 1, 2).write.parquet(f"{scratch}/lake")
    plan = pending_names(Warehouse(spark, f"{scratch}/wh"), spark.read.parquet(f"{scratch}/lake"))
    assert "content" not in plan._jdf.queryExecution().executedPlan().toString()
