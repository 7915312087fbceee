"""Erasing deleted accounts from the log, the lake, later loads and the customer mart."""

import datetime as dt
import json

from pyspark.sql import functions as F

from changelake.plans.erasure import erase_deleted_users, erase_users, rebuild_customer_mart
from changelake.plans.export import read_mart_csv
from changelake.plans.ingest import ingest_new_files, replay_lake
from changelake.plans.shop import ShopData, WarehouseData
from changelake.plans.warehouse import Warehouse
from tests.helpers import envelope, objects

NOW = dt.datetime(2026, 4, 16)


def _user(user_id, email, name="N\\ \"q\" e"):
    return {"user_id": user_id, "email": email, "full_name": name, "signup_at": 1, "updated_at": 2}


def _change(user, op, ts_ms, before=None):
    return envelope(None if op == "d" else user, user if op == "d" else before, op, ts_ms)


# Made-up accounts: 1 is deleted, 2 takes over its e-mail, 3 is deleted and opened again, 4 is deleted without ever being changed.
LINES = [
    _change(_user(1, "a@x.example"), "c", 10),
    _change(_user(1, "b@x.example"), "u", 20, before=_user(1, "a@x.example")),
    _change(_user(1, "b@x.example"), "d", 30),
    _change(_user(2, "b@x.example"), "c", 40),
    _change(_user(3, "c@x.example"), "d", 50),
    _change(_user(3, "c@x.example"), "c", 60),
    "",
    '{"after": {"user_id": 1, "email": "b@x.exam',
    _change(_user(4, "d@x.example"), "d", None),
]
LATER = [_change(_user(1, "old@x.example"), "u", 15), _change(_user(4, "new@x.example"), "c", 70), _change(_user(1, "again@x.example"), "c", 90)]


def _emails(wh):
    return sorted((r["user_id"], r["__ts_ms"] or 0, r["email"], r["full_name"] is None) for r in wh.raw("users").collect())


def test_erased_values_do_not_come_back(spark, scratch):
    lake = objects(spark, {"raw/users/dt=2026-04-10/1.jsonl": LINES, "raw/users/dt=2026-04-10/2.jsonl": [LINES[3]]})
    wh = Warehouse(spark, scratch)
    ingest_new_files(wh, lake, NOW)
    live = sorted(map(tuple, WarehouseData(wh).live("users").collect()), key=str)
    assert erase_users(wh, lake, NOW)
    gone = [(1, 10, None, True), (1, 20, None, True), (1, 30, None, True)]
    kept = [(2, 40, "b@x.example", False)] * 2 + [(3, 50, "c@x.example", False), (3, 60, "c@x.example", False)]
    assert _emails(wh) == sorted([*gone, *kept, (4, 0, None, True)], key=lambda r: r[:2])
    assert sorted(map(tuple, WarehouseData(wh).live("users").collect()), key=str) == live

    # Other lines of the lake are as they were, and so is the rest of the erased ones.
    text = {r["object_name"][:27] + "2" * ("/2" in r["object_name"]): r["content"] for r in wh.lake(lake).collect()}
    first, second = sorted(text.values(), key=len, reverse=True)
    assert second == LINES[3] and "a@x" not in first and first.count("b@x") == 1
    for old, new in zip(LINES, first.split("\n"), strict=True):
        if old.startswith('{"b'):
            images = [json.loads(old), json.loads(new)]
            for image in (i for envelope in images for i in (envelope["before"], envelope["after"]) if i and i["user_id"] in (1, 4)):
                image.update(email=0, full_name=0)
            assert images[0] == images[1]

    assert not erase_users(wh, lake, NOW)
    assert ingest_new_files(wh, lake, NOW).count() == 0
    before = _emails(wh)
    replay_lake(wh, lake, NOW)
    assert _emails(wh) == before
    # Versions older than the delete are erased when they arrive; an account opened again is not.
    more = lake.unionByName(objects(spark, {"raw/users/dt=2026-04-16/3.jsonl": LATER}))
    ingest_new_files(wh, more, NOW)
    assert set(_emails(wh)) - set(before) == {(1, 15, None, True), (4, 70, "new@x.example", False), (1, 90, "again@x.example", False)}


def test_customer_mart_and_export_follow(spark, scratch):
    lake = objects(spark, {"raw/users/dt=2026-04-10/1.jsonl": LINES})
    wh = Warehouse(spark, scratch)
    ingest_new_files(wh, lake, NOW)
    for erase in (False, True):
        if erase:
            erase_users(wh, lake, NOW)
        rebuild_customer_mart(wh, NOW + dt.timedelta(seconds=erase))
        exported = read_mart_csv(spark, wh.path("export", "mart_user_purchase_summary.csv"), "mart_user_purchase_summary")
        assert exported.where("email is null").count() == (1 if erase else 0)


def test_stored_tables(spark, data_root):
    base = f"{data_root}/sf0.001"
    found, raw = erase_deleted_users(spark, base), ShopData(spark, base).raw("users")
    assert found.count() == raw.count()
    facts = ["user_id", "signup_at", "updated_at", "__op", "__ts_ms", "__deleted"]
    assert found.select(facts).exceptAll(raw.select(facts)).isEmpty()
    newest = F.max_by("__deleted", F.struct("__ts_ms", "__seq")).alias("gone")
    erased = {r["user_id"] for r in raw.groupBy("user_id").agg(newest).where("gone").collect()}
    assert erased and {r["user_id"] for r in found.where("email is null and full_name is null").collect()} >= erased
    kept = found.where(~F.col("user_id").isin(list(erased)))
    assert kept.select("user_id", "email", "full_name").exceptAll(raw.select("user_id", "email", "full_name")).isEmpty()
