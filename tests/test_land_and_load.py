"""Messages that land beside older lake files and are loaded with them."""

import datetime as dt

from pyspark.sql import functions as F

from changelake.plans.ingest import ingest_new_files
from changelake.plans.shop import ShopData
from changelake.plans.streams import land_and_load
from changelake.plans.warehouse import Warehouse
from changelake.streaming.landing import land_batch, landed_lines
from changelake.streaming.sources import lake_files
from tests.helpers import envelope, messages, objects, order

NOW = dt.datetime(2026, 4, 17)


def test_values_with_line_breaks_stay_whole(spark, scratch):
    change = lambda i: envelope(order(i), ts_ms=i)
    spread = change(2).replace(", ", ",\n")
    in_text = change(3).replace("CREATED", "CRE\nATED")  # made-up fault: no JSON
    topic = "shop.public.orders"
    batch = messages(spark, [(topic, 0, 0, change(1)), (topic, 0, 1, spread), (topic, 0, 2, in_text), (topic, 0, 3, ""), (topic, 1, 4, "\n")])
    land_batch(batch, f"{scratch}/lake")
    assert sorted(r["line"] for r in landed_lines(spark, f"{scratch}/lake").collect()) == sorted([change(1), spread, in_text, "", "\n"])
    old = objects(spark, {"raw/orders/dt=2026-04-16/235959_999999.jsonl": [change(9)]}).select("object_name", "content")
    wh = Warehouse(spark, f"{scratch}/warehouse")
    loaded = ingest_new_files(wh, old.unionByName(lake_files(spark, f"{scratch}/lake")), NOW).first()
    assert (loaded["events_loaded"], loaded["lines_rejected"]) == (3, 1)
    assert [r["order_id"] for r in wh.raw("orders").orderBy("__seq").collect()] == [9, 1, 2]


def test_stored_messages_reach_the_logs(spark, data_root):
    base = f"{data_root}/sf0.001"
    found = {r["table_name"]: r for r in land_and_load(spark, base).collect()}
    data = ShopData(spark, base)
    routed = data.messages.where("topic rlike '^shop[.]' and value is not null").dropDuplicates(["topic", "partition", "offset"])
    landed = routed.groupBy(F.substring_index("topic", ".", -1).alias("t")).count().collect()
    assert {t: r["lines_landed"] for t, r in found.items()} == {r["t"]: r["count"] for r in landed}
    for table in ("users", "products", "inventory", "orders", "order_items"):
        assert found[table]["events_loaded"] == data.raw(table).count()
    assert found["audit_log"]["events_loaded"] == found["audit_log"]["lines_rejected"] == 0
