from pyspark.sql import functions as F

from changelake.functions.text import strip_ws
from changelake.operators.decode import bad_change_lines, cdc_decode
from changelake.operators.sequence import with_dense_seq
from changelake.sources.broker import route_topics
from changelake.sources.lake import lake_scan
from tests.helpers import envelope, messages, objects, order


def _lake(spark):
    return objects(
        spark,
        {
            "raw/orders/dt=2026-04-12/000010_000000.jsonl": [
                envelope(order(1), op="c", ts_ms=10),
                "",
                "   ",
                envelope(order(2), op=None, ts_ms=11),
                envelope(order(3), drop_ts=True),
                '{"before":null,"after":{"order_id":4',  # made up: truncated JSON
                envelope(None, None, op="u", ts_ms=12),
                "  " + envelope(None, before=order(5), op="d", ts_ms=13) + "  ",
            ],
            "raw/orders_archive/dt=2026-04-12/000010_000000.jsonl": [envelope(order(9), ts_ms=1)],
            "raw/audit_log/dt=2026-04-12/000010_000000.jsonl": [envelope(order(9), ts_ms=1)],
        },
    )


def test_only_text_with_something_around_an_object_is_trimmed(spark):
    cases = {'{"a": " b "}': '{"a": " b "}', ' {"a": 1}\u3000': '{"a": 1}', '{"a": 1}\r': '{"a": 1}', "\x1c{": "{", "} ": "}", " ": "", "": ""}
    rows = spark.createDataFrame([(t, w) for t, w in [*cases.items(), (None, None)]], "text string, wanted string")
    assert all(r[0] == r[1] for r in rows.select(strip_ws("text"), "wanted").collect())
    plan = rows.select(strip_ws("text").alias("t"))._jdf.queryExecution().analyzed().toString().lower()
    assert plan.index("startswith") < plan.index("trim")


def test_lake_lines_numbered_counting_blank_lines(spark):
    rows = {(r.line_no, r.table_name) for r in lake_scan(_lake(spark)).collect()}
    assert rows == {(1, "orders"), (4, "orders"), (5, "orders"), (6, "orders"), (7, "orders"), (8, "orders")}


def test_decode_records_and_quarantine_partition_the_candidates(spark):
    lake = _lake(spark)
    decoded = {r.line_no: r for r in cdc_decode(lake, None).collect()}
    bad = {r.line_no: r for r in bad_change_lines(lake, None).collect()}
    assert set(decoded) == {1, 4, 5, 8}
    assert set(bad) == {6, 7}
    assert bad[6].reason == "not_json" and bad[7].reason == "no_image"
    assert bad[6].raw_text.startswith('{"before"')
    assert decoded[4].op is None and decoded[4].is_deleted is False
    assert decoded[5].ts_ms is None
    assert decoded[8].is_deleted is True and decoded[8].row_key == 5


def test_broker_copies_count_once_and_other_topics_are_skipped(spark):
    v = envelope(order(7), ts_ms=5)
    msgs = messages(
        spark,
        [
            ("shop.public.orders", 0, 1, v),
            ("shop.public.orders", 0, 1, v),
            ("shop.public.orders", 0, 2, None),
            ("shop_legacy.public.orders", 0, 3, v),
            ("__debezium-heartbeat.shop", 0, 4, "{}"),
            ("shop.public.audit_log", 0, 5, v),
        ],
    )
    decoded = cdc_decode(None, msgs).collect()
    assert [(r.origin, r.offset, r.row_key) for r in decoded] == [("broker", 1, 7)]
    routed = {(r.topic, r.table_name) for r in route_topics(msgs).collect()}
    assert routed == {("shop.public.orders", "orders"), ("shop.public.audit_log", "audit_log")}


def test_dense_sequence_follows_arrival_order(spark):
    lake = objects(
        spark,
        {
            "raw/users/dt=2026-04-12/b.jsonl": [envelope({"user_id": 2}, ts_ms=1)] * 3,
            "raw/users/dt=2026-04-12/a.jsonl": [envelope({"user_id": 1}, ts_ms=1)] * 2,
            "raw/orders/dt=2026-04-12/a.jsonl": [envelope(order(1), ts_ms=1)],
        },
    )
    msgs = messages(spark, [("shop.public.users", 1, 5, envelope({"user_id": 3}, ts_ms=1)),
                            ("shop.public.users", 0, 9, envelope({"user_id": 4}, ts_ms=1))])
    records = cdc_decode(lake, msgs)
    seq = with_dense_seq(records, "seq").orderBy("seq").collect()
    order_keys = [(r.table_name, r.origin, r.object_name, r.line_no, r.partition, r.offset) for r in seq]
    assert [r.seq for r in seq] == list(range(1, 9))
    assert order_keys == [
        ("users", "lake", "raw/users/dt=2026-04-12/a.jsonl", 1, None, None),
        ("users", "lake", "raw/users/dt=2026-04-12/a.jsonl", 2, None, None),
        ("users", "lake", "raw/users/dt=2026-04-12/b.jsonl", 1, None, None),
        ("users", "lake", "raw/users/dt=2026-04-12/b.jsonl", 2, None, None),
        ("users", "lake", "raw/users/dt=2026-04-12/b.jsonl", 3, None, None),
        ("users", "broker", None, None, 0, 9),
        ("users", "broker", None, None, 1, 5),
        ("orders", "lake", "raw/orders/dt=2026-04-12/a.jsonl", 1, None, None),
    ]


def test_lake_scan_date_is_null_for_a_name_without_one(spark):
    lake = objects(spark, {"raw/users/odd-name.jsonl": [envelope({"user_id": 1}, ts_ms=1)],
                           "raw/users/dt=2026-04-31/x.jsonl": [envelope({"user_id": 2}, ts_ms=1)],
                           "raw/users/dt=2026-04-12/y.jsonl": [envelope({"user_id": 3}, ts_ms=1)]})
    dates = {r.object_name: r.dt for r in lake_scan(lake).collect()}
    assert dates["raw/users/odd-name.jsonl"] is None and dates["raw/users/dt=2026-04-31/x.jsonl"] is None
    assert str(dates["raw/users/dt=2026-04-12/y.jsonl"]) == "2026-04-12"


def test_dense_sequence_over_many_partitions(spark):
    # Positions in scrambled order: lake lines of many objects, then broker offsets, five tables.
    n = 60_000
    ids = spark.range(n).select(((F.col("id") * 104729) % n).alias("k"))
    tables = F.array(*[F.lit(t) for t in ("users", "products", "inventory", "orders", "order_items")])
    lake = (F.col("k") % 3) != 0
    records = ids.select(
        F.element_at(tables, (F.col("k") % 5 + 1).cast("int")).alias("table_name"),
        F.when(lake, F.lit("lake")).otherwise(F.lit("broker")).alias("origin"),
        F.when(lake, F.format_string("raw/x/dt=2026-04-12/%06d.jsonl", (F.col("k") / 7).cast("int"))).alias("object_name"),
        F.when(lake, (F.col("k") % 7 + 1)).cast("bigint").alias("line_no"),
        F.when(~lake, (F.col("k") % 4)).cast("int").alias("partition"),
        F.when(~lake, F.col("k")).cast("bigint").alias("offset"),
    ).repartition(13)
    got = with_dense_seq(records, "seq").collect()
    order = ["users", "products", "inventory", "orders", "order_items"]

    def key(r):
        return (order.index(r.table_name), r.origin != "lake", r.object_name or "", r.line_no or 0,
                r.partition if r.partition is not None else -1, r.offset if r.offset is not None else -1)

    assert [r.seq for r in sorted(got, key=key)] == list(range(1, n + 1))
