import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from changelake.plans import ingest
from changelake.plans.ingest import ingest_new_files, load_files
from changelake.plans.warehouse import Warehouse
from changelake.specs import ORDERS
from changelake.streaming import landing, latest_state, raw_append
from changelake.streaming.sources import stream_table
from tests.helpers import envelope, messages, objects, order

RUN = dt.datetime(2026, 4, 16, 0, 5)


def _lake(spark):
    return objects(spark, {
        "raw/orders/dt=2026-04-12/a.jsonl": [envelope(order(1), ts_ms=1_776_297_600_000), "not json"],
        "raw/orders/dt=2026-04-12/b.jsonl": [envelope(order(2), drop_ts=True)],
        "raw/users/dt=2026-04-12/a.jsonl": [envelope({"user_id": 1}, ts_ms=1_776_297_900_000)],
        "raw/orders_archive/dt=2026-04-12/a.jsonl": [envelope(order(3), ts_ms=1)],
    })


def test_rerun_loads_nothing_and_logs_no_latency(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    lake = _lake(spark)
    first = {r.table_name: r for r in ingest_new_files(wh, lake, RUN).collect()}
    assert (first["orders"].files_loaded, first["orders"].events_loaded, first["orders"].lines_rejected) == (2, 2, 1)
    assert (first["users"].files_loaded, first["users"].events_loaded) == (1, 1)
    assert ingest_new_files(wh, lake, RUN + dt.timedelta(minutes=5)).count() == 0
    assert wh.raw("orders").count() == 2 and wh.latency_log().count() == 2
    stats = {r.table_name: r for r in wh.latency_log().collect()}
    assert stats["users"].max_latency_seconds == 0.0 and stats["orders"].event_count == 1


def test_lines_are_numbered_before_they_are_parsed(spark, scratch, monkeypatch):
    numbered = []
    with_seq = ingest.with_rising_seq
    monkeypatch.setattr(ingest, "with_rising_seq", lambda df, *rest: numbered.append(df.columns) or with_seq(df, *rest))
    wh = Warehouse(spark, f"{scratch}/wh")
    ingest_new_files(wh, _lake(spark), RUN)
    assert len(numbered) == 1 and "text" in numbered[0] and "is_record" not in numbered[0]
    assert [r.order_id for r in wh.raw("orders").orderBy("__seq").collect()] == [1, 2]


def test_uncommitted_load_is_invisible_and_retried_once(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    lake = _lake(spark)
    # Simulate a load that wrote rows and then died before its ledger commit.
    raw_rows = spark.createDataFrame([(99, 1, "PAID", 1.0, None, None, "c", 1, 5, False)],
                                     "order_id bigint, user_id bigint, status string, total_amount double, "
                                     "created_at timestamp_ntz, updated_at timestamp_ntz, __op string, "
                                     "__ts_ms bigint, __seq bigint, __deleted boolean")
    wh.append_raw("orders", raw_rows, "20260416T000000000000-dead")
    assert wh.raw("orders").count() == 0
    ingest_new_files(wh, lake, RUN)
    assert sorted(r.order_id for r in wh.raw("orders").collect()) == [1, 2]
    seqs = [r["__seq"] for r in wh.raw("orders").orderBy("__seq").collect()]
    assert seqs == sorted(set(seqs))


def test_new_loads_get_higher_sequence_numbers(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    lake = _lake(spark)
    first = lake.where(F.col("object_name").endswith("a.jsonl"))
    ingest_new_files(wh, first, RUN)
    top = wh.raw("orders").agg(F.max("__seq")).first()[0]
    ingest_new_files(wh, lake, RUN + dt.timedelta(minutes=5))
    later = wh.raw("orders").where(F.col("order_id") == 2).first()["__seq"]
    assert later > top


def _split_messages(spark, scratch, msgs, parts):
    """Write the messages as several files so a file stream sees several batches."""
    folder = f"{scratch}/broker"
    ordered = msgs.orderBy("offset").collect()
    size = (len(ordered) + parts - 1) // parts
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, msgs.schema).coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return folder


def _order_stream_messages(spark):
    t = "shop.public.orders"
    return messages(spark, [
        (t, 0, 1, envelope(order(1, status="CREATED"), op="c", ts_ms=100)),
        (t, 0, 2, envelope(order(1, status="PAID"), op="u", ts_ms=300)),
        (t, 0, 3, envelope(order(1, status="SHIPPED"), op="u", ts_ms=200)),  # late and older: loses
        (t, 1, 1, envelope(order(2), op="c", ts_ms=100)),
        (t, 1, 2, envelope(None, before=order(2), op="d", ts_ms=400)),
        (t, 1, 3, envelope(order(2, status="PAID"), op="u", ts_ms=350)),  # older than the delete
        (t, 1, 4, envelope(order(3), op="c", ts_ms=100)),
        (t, 1, 4, envelope(order(3), op="c", ts_ms=100)),  # redelivered copy
        (t, 0, 4, "   "),
        ("shop.public.users", 0, 5, envelope({"user_id": 1}, ts_ms=1)),
    ])


def _rows(df):
    return sorted((r.order_id, r.status) for r in df.collect())


def test_latest_state_same_for_any_batching_and_restart(spark, scratch):
    msgs = _order_stream_messages(spark)
    expected = [(1, "PAID"), (3, "CREATED")]
    for parts in (1, 4):
        folder = _split_messages(spark, f"{scratch}/{parts}", msgs, parts)
        out, ckpt = f"{scratch}/{parts}/state", f"{scratch}/{parts}/ckpt"
        stream = stream_table(spark, folder, max_files_per_trigger=1)
        q = latest_state.start_latest_state(stream, ORDERS, out, ckpt, trigger={"availableNow": True})
        q.awaitTermination()
        assert _rows(latest_state.current_state(spark, out, ORDERS)) == expected
    # Restart from the checkpoint after more messages arrive.
    more = messages(spark, [("shop.public.orders", 1, 9, envelope(order(2, status="CREATED"), op="c", ts_ms=900))])
    more.coalesce(1).write.parquet(f"{scratch}/4/broker/part=999")
    stream = stream_table(spark, f"{scratch}/4/broker", max_files_per_trigger=1)
    q = latest_state.start_latest_state(stream, ORDERS, f"{scratch}/4/state", f"{scratch}/4/ckpt",
                                        trigger={"availableNow": True})
    q.awaitTermination()
    assert _rows(latest_state.current_state(spark, f"{scratch}/4/state", ORDERS)) == [(1, "PAID"), (2, "CREATED"),
                                                                                   (3, "CREATED")]
    # Compaction folds the batches into a snapshot without changing the state.
    assert latest_state.compact(spark, f"{scratch}/4/state", ORDERS) is not None
    assert _rows(latest_state.current_state(spark, f"{scratch}/4/state", ORDERS)) == [(1, "PAID"), (2, "CREATED"),
                                                                                   (3, "CREATED")]
    assert latest_state.compact(spark, f"{scratch}/4/state", ORDERS) is None


def test_landing_lines_survive_batching_and_restart(spark, scratch):
    msgs = _order_stream_messages(spark)
    folder = _split_messages(spark, scratch, msgs, 3)
    lake, ckpt = f"{scratch}/lake", f"{scratch}/ckpt"
    q = landing.start_landing(stream_table(spark, folder, max_files_per_trigger=1), lake, ckpt,
                              trigger={"availableNow": True})
    q.awaitTermination()
    q = landing.start_landing(stream_table(spark, folder, max_files_per_trigger=1), lake, ckpt,
                              trigger={"availableNow": True})
    q.awaitTermination()
    landed = sorted((r.table_name, r.line) for r in landing.landed_lines(spark, lake).collect())
    expected = sorted((r.topic.split(".")[-1], r.value.decode()) for r in msgs.dropDuplicates(["topic", "partition", "offset"]).collect())
    assert landed == expected
    for root, _, files in os.walk(lake):
        for name in files:
            if name.endswith(".jsonl"):
                assert os.path.getsize(os.path.join(root, name)) > 0


def test_raw_append_stream_loads_each_file_once(spark, scratch):
    lake = _lake(spark)
    folder = f"{scratch}/objects"
    for i, row in enumerate(lake.collect()):
        spark.createDataFrame([row], lake.schema).coalesce(1).write.parquet(f"{folder}/f={i}")
    wh = Warehouse(spark, f"{scratch}/wh")
    for _ in range(2):
        q = raw_append.start_raw_append(stream_table(spark, folder, max_files_per_trigger=2), wh,
                                        f"{scratch}/ckpt", trigger={"availableNow": True},
                                        clock=lambda: RUN)
        q.awaitTermination()
    counts = {r.table_name: r.events_loaded for r in raw_append.loaded_events(wh).collect()}
    assert counts == {"users": 1, "products": 0, "inventory": 0, "orders": 2, "order_items": 0}
    seqs = [r["__seq"] for r in wh.raw("orders").collect()]
    assert len(seqs) == len(set(seqs))


def test_schedule_runs_the_batch_over_new_lake_files(spark, scratch):
    from changelake.streaming.schedule import start_schedule

    lake_dir = f"{scratch}/lake"
    for name, content in [(r.object_name, r.content) for r in _lake(spark).collect()]:
        os.makedirs(os.path.dirname(f"{lake_dir}/{name}"), exist_ok=True)
        with open(f"{lake_dir}/{name}", "w", encoding="utf-8") as fh:
            fh.write(content)
    wh = Warehouse(spark, f"{scratch}/wh")
    runs = []
    q = start_schedule(wh, lake_dir, f"{scratch}/runs", f"{scratch}/ckpt", trigger={"availableNow": True},
                       clock=lambda: RUN, on_run=lambda bid, stages: runs.append(dict((r.stage, r.status) for r in stages)))
    q.awaitTermination()
    assert len(runs) == 1
    assert runs[0]["ingest"] == "success" and runs[0]["export"] in ("success", "skipped")
    assert sorted(r.order_id for r in wh.raw("orders").collect()) == [1, 2]


@pytest.mark.parametrize("dies_in", ["publish", "finish_landing"])
def test_landing_after_a_crash_or_with_a_new_checkpoint_keeps_each_line_once(spark, scratch, monkeypatch, dies_in):
    msgs = _order_stream_messages(spark)
    lake = f"{scratch}/lake"
    first, rest = msgs.where("offset < 2"), msgs.where("offset >= 2")
    landing.land_batch(first, lake)
    calls = []
    real = getattr(landing, dies_in)

    def dies(*args):
        calls.append(args)
        if dies_in == "publish" or len(calls) == 2:  # the second move follows the mark
            raise OSError("made-up crash")
        return real(*args)

    with monkeypatch.context() as patch:
        patch.setattr(landing, dies_in, dies)
        with pytest.raises(OSError):
            landing.land_batch(rest, lake)
    # The batch is replayed; then a stream without memory reads everything from the start.
    landing.land_batch(rest, lake)
    landing.land_batch(msgs, lake)
    lines = sorted((r.table_name, r.line) for r in landing.landed_lines(spark, lake).collect())
    wanted = msgs.where("topic LIKE 'shop.%' AND value IS NOT NULL").dropDuplicates(["topic", "partition", "offset"])
    assert lines == sorted((r.topic.split(".")[-1], r.value.decode()) for r in wanted.collect())


def test_landed_offsets_are_kept_as_ranges(spark):
    offsets = lambda *found: spark.createDataFrame([("t", 0, o) for o in found], "topic string, partition int, offset bigint")
    held = spark.createDataFrame([], landing.RANGES)
    for batch, new, ranges in [
        ([5, 6, 7, 7, 9], [5, 6, 7, 9], [(5, 7), (9, 9)]),
        ([8, 7, 6, 250_000], [8, 250_000], [(5, 9), (250_000, 250_000)]),
        ([*range(99_990, 100_010), 9, 10], [10, *range(99_990, 100_010)], [(5, 10), (99_990, 100_009), (250_000, 250_000)]),
        ([99_989, 99_999, 100_000, 100_010], [99_989, 100_010], [(5, 10), (99_989, 100_010), (250_000, 250_000)]),
    ]:
        found = landing.not_landed(offsets(*batch), held)
        assert sorted(r["offset"] for r in found.collect()) == new
        held = spark.createDataFrame(landing.with_offsets(held, found).collect(), landing.RANGES)
        assert sorted((r["first"], r["last"]) for r in held.collect()) == ranges


def test_orphan_watch_reports_lines_waiting_for_their_order(spark, scratch):
    from changelake.streaming import orphans

    t_items, t_orders = "shop.public.order_items", "shop.public.orders"
    item = lambda i, o: envelope({"order_item_id": i, "order_id": o, "product_id": 1, "quantity": 1,
                                   "unit_price": 1.0, "created_at": 1}, ts_ms=1)
    batches = [
        [(t_items, 0, 1, item(1, 10)), (t_items, 0, 2, item(2, 10)), (t_orders, 0, 3, envelope(order(11), ts_ms=1)),
         (t_items, 0, 4, item(3, 11))],
        [(t_orders, 0, 5, envelope(order(10), ts_ms=1)), (t_items, 0, 6, item(4, 12))],
        [(t_items, 0, 7, item(4, 12))],
    ]
    folder = f"{scratch}/broker"
    for n, items in enumerate(batches):
        messages(spark, items).coalesce(1).write.parquet(f"{folder}/part={n:03d}")
    q = orphans.start_orphan_watch(stream_table(spark, folder, max_files_per_trigger=1), f"{scratch}/watch",
                                   f"{scratch}/ckpt", trigger={"availableNow": True})
    q.awaitTermination()
    report = [(r.batch_id, r.new_orphans, r.cleared, r.open_after)
              for r in orphans.watch_report(spark, f"{scratch}/watch").orderBy("batch_id").collect()]
    assert report == [(0, 2, 0, 2), (1, 1, 2, 1), (2, 0, 0, 1)]


def test_state_and_orphans_go_on_after_a_new_checkpoint(spark, scratch):
    from changelake.streaming import orphans

    change = lambda o, image, table="orders": (f"shop.public.{table}", 0, o, envelope(image, ts_ms=o))
    line = {"order_item_id": 1, "order_id": 2}
    batches = [[change(1, order(1)), change(2, line, "order_items")], [change(3, order(1, status="PAID")), change(4, order(2))]]
    for i, batch in enumerate(batches):
        messages(spark, batch).write.parquet(f"{scratch}/in/run={i}")
        stream = lambda: stream_table(spark, f"{scratch}/in/run={i}")
        once = {"availableNow": True}
        latest_state.start_latest_state(stream(), ORDERS, f"{scratch}/state", f"{scratch}/state-{i}", once).awaitTermination()
        orphans.start_orphan_watch(stream(), f"{scratch}/orphans", f"{scratch}/orphans-{i}", once).awaitTermination()
    state = latest_state.current_state(spark, f"{scratch}/state", ORDERS).collect()
    assert sorted((r.order_id, r.status) for r in state) == [(1, "PAID"), (2, "CREATED")]
    report = {r.batch_id: (r.new_orphans, r.cleared) for r in orphans.watch_report(spark, f"{scratch}/orphans").collect()}
    assert report == {0: (1, 0), 1: (0, 1)}
