"""Loading lake files into the warehouse's raw logs as a file stream.

The stream's checkpoint records which files each micro-batch took; each batch
is loaded as one warehouse load (see ``changelake.plans.warehouse``) whose
ledger entry is its commit. A batch replayed after a crash first drops the
files its earlier attempt already committed, so no file is loaded twice, and
an attempt that died before committing is invisible to readers.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.plans.ingest import load_files
from changelake.plans.warehouse import Warehouse


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def append_batch(objects: DataFrame, batch_id: int, wh: Warehouse,
                 clock: Callable[[], dt.datetime] = _utc_now) -> None:
    """Load one micro-batch of lake objects (object_name, content) unless already committed."""
    new = objects.join(wh.ledger().select("object_name"), "object_name", "left_anti")
    if new.isEmpty():
        return
    run_ts = clock()
    load_files(wh, new, run_ts, load_id=f"stream-{batch_id:012d}-{uuid.uuid4().hex[:8]}")


def start_raw_append(objects: DataFrame, wh: Warehouse, checkpoint: str, trigger: dict | None = None,
                     clock: Callable[[], dt.datetime] = _utc_now):
    """Start the stream of lake objects (a streaming DataFrame of object_name, content) into `wh`."""
    return (
        objects.select("object_name", "content")
        .writeStream.foreachBatch(lambda df, bid: append_batch(df, bid, wh, clock))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 minutes"}))
        .start()
    )


def loaded_events(wh: Warehouse) -> DataFrame:
    """table_name, events_loaded over the warehouse's committed raw logs."""
    from changelake.specs import SHOP_TABLES

    parts = [
        wh.raw(s.name).agg(F.count(F.lit(1)).cast("bigint").alias("events_loaded"))
        .select(F.lit(s.name).alias("table_name"), "events_loaded")
        for s in SHOP_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
