"""Tables kept between runs against tables and marts built from the whole log."""

import datetime as dt
import os
import random

import pytest

from changelake.plans.ingest import ingest_new_files, replay_lake
from changelake.plans.marts import build_marts
from changelake.plans.shop import WarehouseData
from changelake.plans.table_state import MARTS, StoredTables, mart_changes, refresh_marts
from changelake.plans.warehouse import Warehouse
from changelake.specs import TABLE_NAMES
from tests.helpers import envelope, objects, order

DAY = 86_400_000_000


def _at(run):
    return dt.datetime(2026, 4, 16) + dt.timedelta(minutes=5 * run)


def _files(run):
    """Made-up changes of one run: new orders and lines, late and repeated changes of old ones, and deletes."""
    rng = random.Random(run)
    lines = {t: [] for t in TABLE_NAMES}
    for i in range(run * 10, run * 10 + 10):
        for order_id in (i, rng.randrange(i + 1)):
            row = order(order_id, rng.randrange(8), total=rng.randrange(100) / 4, created=1_776_000_000_000_000 + order_id * DAY // 9)
            gone = rng.random() < 0.2
            lines["orders"].append(envelope(None if gone else row, row if gone else None, "d" if gone else "u", rng.randrange(1000) or None))
        item = {"order_item_id": i, "order_id": i, "product_id": i % 5, "quantity": 2, "unit_price": 1.25, "created_at": 1}
        lines["order_items"].append(envelope(item, ts_ms=i))
    for i in range(8):
        lines["users"].append(envelope({"user_id": i, "email": f"{run}@x.example", "full_name": "N"}, ts_ms=rng.randrange(1000)))
        lines["products"].append(envelope({"product_id": i, "sku": "s", "name": str(run), "price": 1.0}, ts_ms=run))
    lines["products"].append(envelope({"product_id": None, "name": "no key"}, ts_ms=run))
    return {f"raw/{t}/dt=2026-04-16/{run}.jsonl": found for t, found in lines.items() if found}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _equals_full_build(wh):
    full, kept = WarehouseData(wh, materialize=False), StoredTables(wh, 7)
    assert all(_rows(kept.staged(t)) == _rows(full.staged(t)) for t in TABLE_NAMES)
    assert all(_rows(wh.mart(name)) == _rows(df) for name, df in build_marts(full).items())


def test_several_runs_equal_a_full_build(spark, scratch):
    wh, files = Warehouse(spark, scratch), {}
    for run in range(3):
        files |= _files(run)
        ingest_new_files(wh, objects(spark, files), _at(run))
        assert refresh_marts(wh, _at(run), bucket_keys=7)
        _equals_full_build(wh)
    builds, exported = sorted(os.listdir(f"{scratch}/builds")), sorted(os.listdir(f"{scratch}/export"))
    assert not refresh_marts(wh, _at(9), bucket_keys=7)
    assert sorted(os.listdir(f"{scratch}/builds")) == builds
    assert [f for f in exported if f.endswith(".csv") and not f.startswith(".")] == [f"{name}.csv" for name in sorted(MARTS)]
    # After a rebuild of the logs nothing of the stored tables can be used again.
    replay_lake(wh, objects(spark, files), _at(4))
    refresh_marts(wh, _at(5), bucket_keys=7)
    _equals_full_build(wh)


def test_a_run_writes_only_the_buckets_it_touches(spark, scratch):
    wh, first = Warehouse(spark, scratch), _files(0) | _files(1)
    ingest_new_files(wh, objects(spark, first), _at(0))
    refresh_marts(wh, _at(0), bucket_keys=7)
    before = StoredTables(wh, 7)
    change = {"raw/orders/dt=2026-04-16/late.jsonl": [envelope(order(8), ts_ms=5000)]}
    ingest_new_files(wh, objects(spark, first | change), _at(1))
    read = []
    after = StoredTables(wh, 7)
    buckets = after._buckets
    after._buckets = lambda table, held: read.append((table, sorted(held))) or buckets(table, held)
    after.refresh("next")
    assert read == [("orders", [1])]
    changed = {(t, b) for t in TABLE_NAMES for b, v in after.index[t].items() if before.index[t].get(b) != v}
    assert changed == {("orders", 1)}


@pytest.mark.parametrize("dies_in", ["publish_marts", "mark_exported"])
def test_a_crash_leaves_tables_and_marts_of_one_run(spark, scratch, monkeypatch, dies_in):
    wh = Warehouse(spark, scratch)
    ingest_new_files(wh, objects(spark, _files(0)), _at(0))
    refresh_marts(wh, _at(0), bucket_keys=7)
    old = _rows(wh.mart("fct_daily_sales")), _rows(StoredTables(wh, 7).staged("orders"))
    ingest_new_files(wh, objects(spark, _files(0) | _files(1)), _at(1))

    def dies(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(wh, dies_in, dies)
        with pytest.raises(OSError):
            refresh_marts(wh, _at(1), bucket_keys=7)
    if dies_in == "publish_marts":
        assert (_rows(wh.mart("fct_daily_sales")), _rows(StoredTables(wh, 7).staged("orders"))) == old
    refresh_marts(wh, _at(2), bucket_keys=7)
    _equals_full_build(wh)


def test_changes_between_two_marts(spark):
    schema = "order_date timestamp_ntz, order_count bigint, revenue double, avg_order_value double"
    day = lambda i: dt.datetime(2026, 4, i)
    before = spark.createDataFrame([(day(1), 1, 0.1, None), (day(2), 1, 0.2, 1.0), (None, 1, 0.3, None), (day(4), 1, None, None)], schema)
    after = spark.createDataFrame([(day(1), 1, 0.1, None), (day(2), 1, 0.2, 1.5), (None, 2, 0.3, None), (day(5), 1, 0.1, None)], schema)
    assert tuple(mart_changes("fct_daily_sales", before, after).first()) == ("fct_daily_sales", 4, 4, 1, 1, 2, 0.6, 0.7)
    assert tuple(mart_changes("fct_daily_sales", before.limit(0), after.limit(0)).first())[1:] == (0, 0, 0, 0, 0, 0.0, 0.0)
