import datetime as dt
import decimal
import os

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from changelake.operators import adjustments, capture, marts, reports, rules
from changelake.operators.state import live
from changelake.plans.export import export_marts, read_mart_csv, write_single_csv
from changelake.plans import reference_sql as sql
from changelake.specs import ORDERS

TS = dt.datetime(2026, 4, 20, 10, 0, 0)
USERS = "user_id bigint, email string, full_name string, signup_at timestamp_ntz, updated_at timestamp_ntz"
ORD = "order_id bigint, user_id bigint, status string, total_amount double, created_at timestamp_ntz, " \
      "updated_at timestamp_ntz"
ITEMS = "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price double, " \
        "created_at timestamp_ntz"
PRODUCTS = "product_id bigint, sku string, name string, category string, price double, created_at timestamp_ntz, " \
           "updated_at timestamp_ntz"
INVENTORY = "product_id bigint, quantity bigint, updated_at timestamp_ntz"


def test_daily_sales_rounds_halves_away_from_zero_and_keeps_null_day(spark):
    orders = spark.createDataFrame(
        [(1, 1, "PAID", 0.05, TS, TS), (2, 1, "CANCELLED", 0.0, TS, TS), (3, 2, "PAID", None, None, TS)], ORD
    )
    rows = {r.order_date: r for r in marts.fct_daily_sales(orders).collect()}
    day = rows[dt.datetime(2026, 4, 20)]
    assert (day.order_count, day.revenue, day.avg_order_value) == (2, 0.05, 0.03)
    assert (rows[None].order_count, rows[None].revenue, rows[None].avg_order_value) == (1, None, None)


def test_user_summary_keeps_non_buyers(spark):
    users = spark.createDataFrame([(1, "a@x", "A", TS, TS), (2, "b@x", "B", TS, TS)], USERS)
    orders = spark.createDataFrame(
        [(1, 1, "PAID", 10.1, TS, TS), (2, 1, "PAID", 0.2, TS + dt.timedelta(days=1), TS),
         (3, None, "PAID", 5.0, TS, TS), (4, 9, "PAID", 5.0, TS, TS)], ORD
    )
    rows = {r.user_id: r for r in marts.mart_user_purchase_summary(users, orders).collect()}
    assert (rows[1].total_orders, rows[1].lifetime_value, rows[1].is_repeat_customer) == (2, 10.3, True)
    assert (rows[2].total_orders, rows[2].lifetime_value, rows[2].first_order_at, rows[2].is_repeat_customer) == (
        0, 0.0, None, False)


def test_product_sales_gaps(spark):
    products = spark.createDataFrame(
        [(1, "s1", "n1", " cat", 1.0, TS, TS), (2, "s2", "n2", "cat", 2.0, TS, TS), (3, "s3", "n3", "cat", 3.0, TS, TS)],
        PRODUCTS,
    )
    stock = spark.createDataFrame([(1, 5, TS)], INVENTORY)
    items = spark.createDataFrame(
        [(1, 1, 1, 2, 0.5, TS), (2, 2, 1, 1, 0.7, TS), (3, 2, 2, 1, 2.0, TS), (4, 3, 99, 1, 1.0, TS)], ITEMS
    )
    rows = {r.product_id: r for r in marts.fct_product_sales(items, products, stock).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].order_count, rows[1].units_sold, rows[1].revenue, rows[1].current_stock) == (2, 3, 1.7, 5)
    assert rows[2].current_stock is None
    cats = {r.category: r.product_count for r in reports.category_sales(marts.fct_product_sales(items, products, stock)).collect()}
    assert cats == {" cat": 1, "cat": 1}


def test_top_products_others_bar(spark):
    sales = spark.createDataFrame([(i, f"p{i}", "c", float(i % 4)) for i in range(1, 8)],
                                  "product_id bigint, product_name string, category string, revenue double")
    top = reports.top_products(sales, n=3).collect()
    assert [(r.rank, r.product_id) for r in top[:3]] == [(1, 3), (2, 7), (3, 2)]
    assert (top[3].rank, top[3].product_name, top[3].revenue) == (None, "others", 4.0)
    assert len(reports.top_products(sales, n=10).collect()) == 7


def test_stock_floor_and_status_steps(spark):
    stock = spark.createDataFrame([(1, 2, TS), (2, None, TS), (3, 9, TS)], INVENTORY)
    day = dt.datetime(2026, 5, 3, 12)
    items = spark.createDataFrame([(1, 1, 1, 3, 1.0, day), (2, 1, 2, 1, 1.0, day), (3, 1, 3, 1, 1.0, TS),
                                   (4, 1, 7, 1, 1.0, day)], ITEMS)
    rows = {r.product_id: r for r in rules.inventory_drawdown(stock, items, dt.date(2026, 5, 3)).collect()}
    assert (rows[1].units_sold, rows[1].stock_after) == (3, 0)
    assert rows[2].stock_after is None and (rows[3].units_sold, rows[3].stock_after) == (0, 9)
    orders = spark.createDataFrame(
        [(i, 1, s, 1.0, TS, TS) for i, s in enumerate(["CREATED", "PAID", "SHIPPED", "DELIVERED", "CANCELLED",
                                                      "Paid", "REFUNDED", None])], ORD)
    steps = [(r.status_before, r.status_after, r.advanced) for r in rules.advance_order_status(orders).orderBy("order_id").collect()]
    assert steps == [("CREATED", "PAID", True), ("PAID", "SHIPPED", True), ("SHIPPED", "DELIVERED", True),
                     ("DELIVERED", "DELIVERED", False), ("CANCELLED", "CANCELLED", False), ("Paid", "Paid", False),
                     ("REFUNDED", "REFUNDED", False), (None, None, False)]


def test_reprice_folds_in_request_order_with_rounding(spark):
    products = spark.createDataFrame([(1, "s", "n", "c", 10.05, TS, TS), (2, "s", "n", "c", 3.0, TS, TS)], PRODUCTS)
    stock = spark.createDataFrame([(1, 5, TS)], INVENTORY)
    req = spark.createDataFrame(
        [(1, 1, " Reprice", None, 0.95, TS + dt.timedelta(hours=2), None),
         (2, 1, "reprice", None, 1.15, TS + dt.timedelta(hours=1), None),
         (2, 1, "reprice", None, 1.15, TS + dt.timedelta(hours=1), None),  # an identical repeat counts once
         (3, 1, "RESTOCK", 7, None, TS, "x" * 300),
         (4, 2, "restock", 4, None, TS, None),
         (5, None, "restock", 4, None, TS, None),
         (6, 42, "restock", 4, None, TS, None),
         (7, 2, "discard", 4, None, TS, None)],
        "adjustment_id bigint, product_id bigint, kind string, quantity_added bigint, price_factor double, "
        "requested_at timestamp_ntz, note string",
    )
    rows = {r.product_id: r for r in adjustments.restock_and_reprice(req, products, stock).collect()}
    # 10.05 * 1.15 = 11.5575 -> 11.56; 11.56 * 0.95 = 10.982 -> 10.98
    assert (rows[1].new_price, rows[1].new_stock, rows[1].restocks, rows[1].reprices) == (10.98, 12, 1, 2)
    assert (rows[2].new_price, rows[2].old_stock, rows[2].new_stock, rows[2].restocks) == (3.0, None, None, 1)
    assert set(rows) == {1, 2}


def test_capture_then_apply_gives_the_new_snapshot(spark):
    old = spark.createDataFrame([(1, 1, "PAID", 1.0, TS, TS), (2, 1, "PAID", 2.0, TS, TS), (3, None, None, None, None, None)], ORD)
    new = spark.createDataFrame([(1, 1, "SHIPPED", 1.0, TS, TS), (3, None, None, None, None, None), (4, 2, "CREATED", 0.0, TS, TS)], ORD)
    changes = capture.capture_changes(old, new, ORDERS)
    assert {(r.order_id, r.op) for r in changes.collect()} == {(1, "u"), (2, "d"), (4, "c")}
    applied = capture.apply_changes(old, changes, ORDERS)
    assert sorted(applied.collect()) == sorted(new.collect())


def test_snapshot_events_decode_back(spark):
    from changelake.operators.rawlog import raw_log, sequenced_records
    from changelake.specs import PRODUCTS as SPEC
    from tests.helpers import messages

    products = spark.createDataFrame([(1, "s", "이름, \"따옴표\"", " cat", 1234.5, TS, TS + dt.timedelta(microseconds=7))], PRODUCTS)
    events = capture.cdc_snapshot(products, SPEC, 1777852800000).collect()
    msgs = messages(spark, [(e.topic, 0, i, e.value) for i, e in enumerate(events)])
    back = raw_log(sequenced_records(None, msgs), SPEC).select(*SPEC.columns).collect()
    assert back == products.collect()


def test_csv_round_trip_with_korean_commas_quotes_and_booleans(spark, scratch):
    # Made-up customer rows with awkward text for the CSV writer.
    rows = [(1, '김, "철수"', "a@x", 2, 10.5, TS, TS + dt.timedelta(microseconds=120), True),
            (2, "줄\n바꿈", None, 0, 0.0, None, None, False)]
    mart = spark.createDataFrame(
        rows, "user_id bigint, full_name string, email string, total_orders bigint, lifetime_value double, "
              "first_order_at timestamp_ntz, last_order_at timestamp_ntz, is_repeat_customer boolean")
    summary = export_marts({"mart_user_purchase_summary": mart}, f"{scratch}/export").collect()
    assert [(r.file_name, r.row_count) for r in summary] == [("mart_user_purchase_summary.csv", 2)]
    with open(f"{scratch}/export/mart_user_purchase_summary.csv", encoding="utf-8") as fh:
        text = fh.read()
    assert text.startswith("user_id,full_name,email,total_orders,lifetime_value,first_order_at,last_order_at,"
                           "is_repeat_customer\n")
    assert '"김, ""철수"""' in text and ",True\n" in text and "2026-04-20 10:00:00.000120" in text
    back = read_mart_csv(spark, f"{scratch}/export/mart_user_purchase_summary.csv", "mart_user_purchase_summary")
    assert sorted(back.collect()) == sorted(mart.collect())


def test_a_single_csv_file_leaves_the_work_before_it_to_many_tasks(spark, scratch):
    def task(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"task": [TaskContext.get().partitionId()]})

    write_single_csv(spark.range(0, 4, 1, 4).mapInArrow(task, "task bigint"), f"{scratch}/out.csv", f"{scratch}/part")
    with open(f"{scratch}/out.csv", encoding="utf-8") as fh:
        assert sorted(fh.read().split()) == ["0", "1", "2", "3", "task"]


def test_others_bar_is_null_when_the_rest_has_no_revenue(spark):
    sales = spark.createDataFrame([(1, "a", "c", 5.0), (2, "b", "c", None), (3, "c", "c", None)],
                                  "product_id bigint, product_name string, category string, revenue double")
    rows = reports.top_products(sales, n=1).collect()
    assert [(r.rank, r.product_id) for r in rows[:1]] == [(1, 1)]
    assert (rows[1].product_name, rows[1].revenue) == ("others", None)
