"""Writes that stop half-way and run again, and exports that replace earlier ones."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from changelake.operators.decode import bad_change_lines
from changelake.plans.export import MART_SCHEMAS, export_marts, read_mart_csv
from changelake.plans.gate import run_series
from changelake.plans.ingest import ingest_new_files
from changelake.plans.warehouse import Warehouse
from changelake.streaming import orphans
from changelake.streaming.landing import land_batch, landed_lines

NOW = dt.datetime(2026, 4, 16)


def _messages(spark, *rows):
    """Made-up broker messages: (table, offset, row image)."""
    values = [(f"shop.public.{t}", 0, o, bytearray(json.dumps({"after": image, "op": "c", "ts_ms": 1}).encode()), NOW)
              for t, o, image in rows]
    return spark.createDataFrame(values, "topic string, partition int, offset bigint, value binary, timestamp timestamp")


def test_only_one_strict_json_object_counts_as_a_record(spark):
    good = '{"after": {"order_id": 1}, "op": "c"}'
    lines = [good, good + " trailing", good.replace('"', "'"), good + good, good + "," + good, good + " ] trailing",
             good + "],[1"]  # made-up faults
    objects = spark.createDataFrame([("raw/orders/dt=2026-04-16/1.jsonl", "\n".join(lines))], "object_name string, content string")
    bad = {(r["line_no"], r["reason"]) for r in bad_change_lines(objects, None).collect()}
    assert bad == {(n, "not_json") for n in (2, 3, 4, 5, 6, 7)}


def test_second_export_replaces_the_first_and_keeps_outer_spaces(spark, scratch):
    mart, found = "mart_user_purchase_summary", []
    for name in (" Ada ", "Bo\n"):
        row = (1, name, "a@b.example", 2, 3.5, dt.datetime(2026, 3, 8, 2, 30, 0, 120000), None, True)
        export_marts({mart: spark.createDataFrame([row], MART_SCHEMAS[mart])}, scratch)
        found.append(read_mart_csv(spark, f"{scratch}/{mart}.csv", mart).collect() == [row])
    assert found == [True, True]


def test_a_half_written_ledger_counts_for_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    names = spark.createDataFrame([("raw/orders/a",)], "object_name string")
    wh._append(names.withColumn("loaded_at", F.lit(NOW).cast("timestamp_ntz")), "ledger", "died")
    assert wh.ledger().count() == 0
    wh.commit(names, NOW, "finished")
    assert [r["load_id"] for r in wh.ledger().collect()] == ["finished"]


def test_landed_files_lie_where_the_load_looks(spark, scratch):
    land_batch(_messages(spark, ("orders", 1, {"order_id": 1}), ("users", 2, {"user_id": 2})), scratch)
    assert sorted(r["table_name"] for r in landed_lines(spark, scratch).collect()) == ["orders", "users"]
    files = spark.read.option("recursiveFileLookup", "true").text(scratch + "/raw").select("_metadata.file_path")
    assert all("/raw/orders/dt=2026-04-16/" in r[0] or "/raw/users/dt=2026-04-16/" in r[0] for r in files.collect())


def test_orphan_watch_survives_a_batch_that_died_before_its_end(spark, scratch, monkeypatch):
    early = _messages(spark, ("order_items", 1, {"order_item_id": 5, "order_id": 9}))
    with monkeypatch.context() as patch:
        patch.setattr(orphans, "publish", lambda *a: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            orphans.watch_batch(early, 0, scratch)
    for batch_id, batch in enumerate([early, _messages(spark, ("orders", 1, {"order_id": 9}))]):
        orphans.watch_batch(batch, batch_id, scratch)
    report = {r["batch_id"]: (r["new_orphans"], r["cleared"], r["open_after"]) for r in orphans.watch_report(spark, scratch).collect()}
    assert report == {0: (1, 0, 1), 1: (0, 1, 0)}


def test_a_repeated_run_and_a_rebuild_leave_each_record_once(spark, scratch):
    line = json.dumps({"after": {"order_id": 1, "total_amount": 2.5}, "op": "c", "ts_ms": 1776297600000})  # made up
    objects = spark.createDataFrame(
        [("raw/orders/dt=2026-04-15/1.jsonl", line, NOW - dt.timedelta(hours=1)),
         ("raw/orders/dt=2026-04-16/2.jsonl", "{broken", NOW + dt.timedelta(hours=1))],
        "object_name string, content string, uploaded_at timestamp_ntz")
    wh = Warehouse(spark, f"{scratch}/warehouse")
    steps = run_series(wh, objects, (NOW, NOW), scratch).collect()
    found = [(r["files_loaded"], r["events_loaded"], r["log_rows"], r["mart_orders"], r["check_rows"]) for r in steps]
    assert found == [(1, 1, 1, 1, 2), (0, 0, 1, 1, 2), (2, 1, 1, 1, 2)]
    assert wh.quarantine().count() == 1
    assert ingest_new_files(wh, objects, NOW).isEmpty()


def test_a_load_that_a_rebuild_overtook_is_loaded_again(spark, scratch):
    wh = Warehouse(spark, scratch)
    names = spark.createDataFrame([("raw/orders/a",)], "object_name string")
    wh.commit(names, NOW, "rebuild", generation=1)
    wh.commit(names.select(F.lit("raw/orders/b").alias("object_name")), NOW, "overtaken", generation=0)
    assert [r["object_name"] for r in wh.ledger().collect()] == ["raw/orders/a"]
