"""Jobs compared with their reference SQL (DuckDB) over the smallest stored tables."""

import math

import duckdb
import pytest
from pyspark.sql import Row

from changelake.plans import capture, changes, compaction, ingest, insights, latency, marts, quality, streams, table_state
from changelake.plans import reference_sql as sql
from changelake.plans.shop import ShopData

TABLES = ("lake_objects", "cdc_messages", "ingest_ledger", "latency_log", "stock_adjustments")

CASES = {
    "lake_scan": (changes.lake_scan, sql.LAKE_SCAN),
    "pending_lake_objects": (changes.pending_lake_objects, sql.PENDING_LAKE_OBJECTS),
    "topic_routing": (changes.topic_routing, sql.TOPIC_ROUTING),
    "cdc_decode": (changes.cdc_decode, sql.CDC_DECODE),
    "bad_change_lines": (changes.bad_change_lines, sql.BAD_CHANGE_LINES),
    "arrival_sequence": (changes.arrival_sequence, sql.ARRIVAL_SEQUENCE),
    **{f"stg_{t}": (getattr(changes, f"stg_{t}"), sql.STAGED[f"stg_{t}"])
       for t in ("users", "products", "inventory", "orders", "order_items")},
    **{f"live_{t}": (getattr(changes, f"live_{t}"), sql.LIVE[f"live_{t}"])
       for t in ("users", "products", "inventory", "orders", "order_items")},
    "open_orders": (changes.open_orders, sql.OPEN_ORDERS),
    "fct_daily_sales": (marts.fct_daily_sales, sql.FCT_DAILY_SALES),
    "fct_product_sales": (marts.fct_product_sales, sql.FCT_PRODUCT_SALES),
    "mart_user_purchase_summary": (marts.mart_user_purchase_summary, sql.MART_USER_PURCHASE_SUMMARY),
    "sales_scorecard": (marts.sales_scorecard, sql.SALES_SCORECARD),
    "category_sales": (marts.category_sales, sql.CATEGORY_SALES),
    "revenue_trend": (marts.revenue_trend, sql.REVENUE_TREND),
    "top_products": (marts.top_products, sql.TOP_PRODUCTS),
    "top_repeat_customers": (marts.top_repeat_customers, sql.TOP_REPEAT_CUSTOMERS),
    "check_unique": (quality.check_unique, sql.CHECK_UNIQUE),
    "check_not_null": (quality.check_not_null, sql.CHECK_NOT_NULL),
    "check_accepted_values": (quality.check_accepted_values, sql.CHECK_ACCEPTED_VALUES),
    "check_relationships": (quality.check_relationships, sql.CHECK_RELATIONSHIPS),
    "check_order_totals": (quality.check_order_totals, sql.CHECK_ORDER_TOTALS),
    "data_test_results": (quality.data_test_results, sql.DATA_TEST_RESULTS),
    "check_source_constraints": (quality.check_source_constraints, sql.CHECK_SOURCE_CONSTRAINTS),
    "event_latency": (latency.event_latency, sql.EVENT_LATENCY),
    "latency_stats": (latency.latency_stats, sql.LATENCY_STATS),
    "latency_sla": (latency.latency_sla, sql.LATENCY_SLA),
    "cdc_capture_changes": (capture.cdc_capture_changes, sql.CDC_CAPTURE_CHANGES),
    "apply_change_diff": (capture.apply_change_diff, sql.APPLY_CHANGE_DIFF),
    "order_totals": (capture.order_totals, sql.ORDER_TOTALS),
    "inventory_drawdown": (capture.inventory_drawdown, sql.INVENTORY_DRAWDOWN),
    "advance_order_status": (capture.advance_order_status, sql.ADVANCE_ORDER_STATUS),
    "incremental_ingest": (ingest.incremental_ingest, sql.INCREMENTAL_INGEST),
    "lake_replay": (ingest.lake_replay, sql.LAKE_REPLAY),
    "stream_landing": (streams.stream_landing, sql.STREAM_LANDING),
    "stream_raw_append": (streams.stream_raw_append, sql.STREAM_RAW_APPEND),
    "stream_latest_state": (streams.stream_latest_state, sql.STREAM_LATEST_STATE),
    "lake_compaction": (compaction.lake_compaction, sql.LAKE_COMPACTION),
    "land_and_load": (streams.land_and_load, sql.LAND_AND_LOAD),
    "mart_refresh": (table_state.mart_refresh, sql.MART_REFRESH),
    "redelivery_stats": (changes.redelivery_stats, sql.REDELIVERY_STATS),
    "late_change_report": (changes.late_change_report, sql.LATE_CHANGE_REPORT),
    "order_lifecycle": (insights.order_lifecycle, sql.ORDER_LIFECYCLE),
    "product_history": (insights.product_history, sql.PRODUCT_HISTORY),
    "lost_changes": (insights.lost_changes, sql.LOST_CHANGES),
    "customer_cohorts": (insights.customer_cohorts, sql.CUSTOMER_COHORTS),
    "bought_together": (insights.bought_together, sql.BOUGHT_TOGETHER),
    "lake_broker_overlap": (insights.lake_broker_overlap, sql.LAKE_BROKER_OVERLAP),
    "schema_drift": (insights.schema_drift, sql.SCHEMA_DRIFT),
    "latency_incidents": (latency.latency_incidents, sql.LATENCY_INCIDENTS),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, small_dir, name):
    job, query = CASES[name]
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, small_dir).collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in duck.sql(query).fetchall()), key=repr)
    assert got == want


def test_raw_logs_follow_the_arrival_sequence(spark, duck, small_dir):
    """__seq values are free but must rank records exactly as the dense arrival sequence does."""
    data = ShopData(spark, small_dir)
    seq = {(r.table_name, r.origin, r.object_name, r.line_no, r.partition, r.offset): r.seq
           for r in changes.arrival_sequence(spark, small_dir).collect()}
    cols = ["table_name", "origin", "object_name", "line_no", "partition", "offset", "__seq"]
    rows = data.records.select(*cols).collect()
    per_table = [r for t in ("users", "products", "inventory", "orders", "order_items")
                 for r in data.table_records(t).select(*cols).collect()]
    assert sorted(per_table, key=lambda r: r["__seq"]) == sorted(per_table, key=lambda r: seq[tuple(r[:6])])
    ranked = sorted(rows, key=lambda r: r["__seq"])
    assert [seq[tuple(r[:6])] for r in ranked] == list(range(1, len(rows) + 1))


def test_reprice_matches_a_sequential_fold(spark, data_root):
    from decimal import ROUND_HALF_UP, Decimal

    base = f"{data_root}/sf0.01"
    got = {r.product_id: r for r in capture.restock_and_reprice(spark, base).collect()}
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    products = {r[0]: r[4] for r in con.sql(sql.STAGED["stg_products"]).fetchall()}
    stock = {r[0]: r[1] for r in con.sql(sql.STAGED["stg_inventory"]).fetchall()}
    requests = sorted(set(con.sql("SELECT * FROM stock_adjustments").fetchall()), key=lambda r: (r[5], r[0]))
    want = {}
    for adj_id, pid, kind, added, factor, _, _ in requests:
        kind = kind.strip().lower()
        if pid is None or pid not in products or kind not in ("restock", "reprice"):
            continue
        w = want.setdefault(pid, {"price": Decimal(repr(products[pid])), "added": 0, "restocks": 0, "reprices": 0})
        if kind == "restock":
            w["restocks"] += 1
            w["added"] += added or 0
        else:
            w["reprices"] += 1
            if factor is not None:  # a request without a factor changes nothing
                w["price"] = (w["price"] * Decimal(repr(factor))).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert set(got) == set(want)
    for pid, w in want.items():
        row = got[pid]
        new_stock = None if stock.get(pid) is None else stock[pid] + w["added"]
        assert (row.new_price, row.new_stock, row.restocks, row.reprices) == (
            float(w["price"]), new_stock, w["restocks"], w["reprices"])


def test_snapshot_events_decode_to_the_staged_products(spark, small_dir):
    from changelake.operators.rawlog import raw_log, sequenced_records
    from changelake.specs import PRODUCTS
    from tests.helpers import messages

    events = capture.cdc_snapshot(spark, small_dir).collect()
    msgs = messages(spark, [(e.topic, 0, i, e.value) for i, e in enumerate(events)])
    back = raw_log(sequenced_records(None, msgs), PRODUCTS).select(*PRODUCTS.columns)
    staged = ShopData(spark, small_dir).staged("products")
    assert sorted(back.collect()) == sorted(staged.collect())


def test_orphan_report_matches_a_batch_by_batch_replay(spark, data_root):
    """Replay the broker in five-minute batches in plain Python and track orphaned order lines."""
    from collections import defaultdict

    from changelake.streaming import orphans

    base = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rows = con.sql(
        "WITH " + sql.DECODED_CTE + """,
        arrived AS (SELECT DISTINCT regexp_extract(topic, '[^.]*$', 0) AS table_name, "partition", "offset",
                           epoch_us("timestamp") // 300000000 AS batch_id FROM cdc_messages)
        SELECT d.table_name, d.row_key, CAST(d.image ->> 'order_id' AS BIGINT), a.batch_id
        FROM decoded d JOIN arrived a USING (table_name, "partition", "offset")
        WHERE d.origin = 'broker' AND d.table_name IN ('orders', 'order_items')"""
    ).fetchall()
    by_batch = defaultdict(list)
    for table, key, order_id, batch in rows:
        by_batch[batch].append((table, key, order_id))
    seen_orders, open_lines, report = set(), {}, {}
    for batch in sorted(by_batch):
        new = cleared = 0
        for table, key, order_id in by_batch[batch]:
            if table == "orders":
                seen_orders.add(key)
        for table, key, order_id in by_batch[batch]:
            if table == "order_items" and order_id is not None and order_id not in seen_orders:
                if (key, order_id) not in open_lines:
                    open_lines[(key, order_id)] = batch
                    new += 1
        for line, since in list(open_lines.items()):
            if line[1] in seen_orders:
                del open_lines[line]
                cleared += 1
        if new or cleared:
            report[batch] = (new, cleared, len(open_lines))
    got = {r.batch_id: (r.new_orphans, r.cleared, r.open_after)
           for r in orphans.orphan_report(spark.read.parquet(f"{base}/cdc_messages.parquet")).collect()}
    assert got == report


def test_approx_p95_within_one_percent_of_rank(spark, duck, small_dir):
    exact = {r[0]: sorted(x for x in r[1]) for r in duck.sql(
        "WITH " + sql.LATENCY_CTE.removeprefix("\n") + " SELECT table_name, list(latency_seconds) FROM event_latency "
        "GROUP BY table_name").fetchall()}
    got = {r.table_name: r for r in latency.approx_latency_p95(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for table, values in exact.items():
        n = len(values)
        row = got[table]
        assert (row.event_count, row.max_latency_seconds) == (n, values[-1])
        ranks = [i for i, v in enumerate(values) if v == row.p95_latency_seconds]
        assert any(max(0, int(0.94 * n)) <= r <= min(n - 1, int(0.96 * n)) for r in ranks)


def test_suite_summary_lists_the_failed_tests(spark, duck, small_dir):
    row = quality.check_suite_summary(spark, small_dir).first()
    want = duck.sql(sql.CHECK_SUITE_SUMMARY).fetchall()[0]
    assert (row.ok, row.failed_tests) == (want[0], list(want[1]))


@pytest.mark.parametrize("table", ["users", "products", "inventory", "orders", "order_items"])
def test_raw_log_rows_match_reference_sql_apart_from_seq(spark, duck, small_dir, table):
    job = getattr(changes, f"raw_{table}")(spark, small_dir).drop("__seq")
    got = sorted((tuple(_norm(x) for x in r) for r in job.collect()), key=repr)
    query = "WITH " + sql.STATE_CTE + f" SELECT * EXCLUDE (__seq) FROM raw_{table}"
    want = sorted((tuple(_norm(x) for x in r) for r in duck.sql(query).fetchall()), key=repr)
    assert got == want
