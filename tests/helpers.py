"""Builders for small invented change data used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)
OBJECT_SCHEMA = "object_name string, content string, size_bytes bigint, uploaded_at timestamp_ntz"

BASE_US = 1_776_000_000_000_000  # 2026-04-12 13:20:00 UTC in epoch microseconds


def order(order_id, user_id=1, status="CREATED", total=0.0, created=BASE_US, updated=BASE_US):
    return {"order_id": order_id, "user_id": user_id, "status": status, "total_amount": total,
            "created_at": created, "updated_at": updated}


def envelope(after=None, before=None, op="c", ts_ms=None, drop_ts=False):
    env = {"before": before, "after": after, "source": {"connector": "test"}, "op": op, "transaction": None}
    if not drop_ts:
        env["ts_ms"] = ts_ms
    return json.dumps(env, ensure_ascii=False)


def objects(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = [
        (name, "\n".join(lines), len("\n".join(lines).encode()), dt.datetime(2026, 4, 12))
        for name, lines in files.items()
    ]
    return spark.createDataFrame(rows, OBJECT_SCHEMA)


def messages(spark: SparkSession, items: list[tuple]) -> DataFrame:
    """items: (topic, partition, offset, value text or None)."""
    rows = [
        (None, None if v is None else bytearray(v.encode()), t, p, o,
         dt.datetime(2026, 4, 16, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=o), 0)
        for t, p, o, v in items
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
