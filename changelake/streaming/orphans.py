"""Order lines that arrive before their order.

Changes of one order land in the lake with its lines, but nothing orders
topics against each other: a line can arrive one micro-batch before its order.
The relationship test then fails for that batch and clears in a later one.

Given each change's batch (here: its broker arrival time cut into fixed
intervals, the way the scheduled loads see it), a line is an orphan from the
batch it first arrives in until the batch its order first arrives in. The
report per batch counts lines newly orphaned, orphans cleared and orphans
still open, with one aggregation per side and a join on order_id; no batch
loop runs on the driver.

``start_orphan_watch`` produces the same report live, one row per micro-batch
of a broker stream, keeping the seen order ids and the open lines as
versioned state folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.commits import publish, published
from changelake.functions.time import micros_to_ts

from changelake.operators.decode import broker_candidates, parse_candidates
from changelake.streaming.sources import lasting_number

BATCH_SECONDS = 300


def arrival_batches(messages: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Decoded broker records with batch_id = arrival time // batch_seconds."""
    records = parse_candidates(broker_candidates(messages, keep_arrival=True)).where("is_record")
    return records.withColumn(
        "batch_id",
        F.floor(F.unix_micros("timestamp") / F.lit(batch_seconds * 1_000_000)).cast("bigint"),
    )


def orphan_lines(messages: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per order line that arrived before its order: order_item_id, order_id, orphaned_batch, cleared_batch.

    cleared_batch is null when the order never arrived.
    """
    batches = arrival_batches(messages, batch_seconds)
    lines = batches.where(F.col("table_name") == "order_items").select(
        F.col("row_key").alias("order_item_id"),
        F.col("image_order_items.order_id").alias("order_id"),
        "batch_id",
    ).where(F.col("order_id").isNotNull())
    first_line = lines.groupBy("order_item_id", "order_id").agg(F.min("batch_id").alias("orphaned_batch"))
    first_order = (
        batches.where(F.col("table_name") == "orders")
        .groupBy(F.col("row_key").alias("order_id"))
        .agg(F.min("batch_id").alias("cleared_batch"))
    )
    joined = first_line.join(first_order, "order_id", "left")
    return joined.where(
        F.col("cleared_batch").isNull() | (F.col("cleared_batch") > F.col("orphaned_batch"))
    ).select("order_item_id", "order_id", "orphaned_batch", "cleared_batch")


def orphan_report(messages: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per batch with any orphan activity: batch_start, new_orphans, cleared, open_after."""
    orphans = orphan_lines(messages, batch_seconds)
    opened = orphans.groupBy(F.col("orphaned_batch").alias("batch_id")).agg(F.count(F.lit(1)).alias("new_orphans"))
    cleared = orphans.where(F.col("cleared_batch").isNotNull()).groupBy(
        F.col("cleared_batch").alias("batch_id")
    ).agg(F.count(F.lit(1)).alias("cleared"))
    per_batch = opened.join(cleared, "batch_id", "full").na.fill(0, ["new_orphans", "cleared"])
    # One row per batch with orphan activity (one batch per interval): a running sum over that table.
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        "batch_id",
        micros_to_ts(F.col("batch_id") * F.lit(batch_seconds * 1_000_000)).alias("batch_start"),
        "new_orphans",
        "cleared",
        (F.sum("new_orphans").over(running) - F.sum("cleared").over(running)).alias("open_after"),
    )


def watch_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Update the orphan state with one micro-batch of broker messages and append its report row.

    Each attempt at a batch writes folders of its own (the order ids and open lines
    it adds, its report row) and is published last. A batch that died before that
    starts afresh; one that was published is skipped.
    """
    spark = batch.sparkSession
    done = {int(name.split("-")[0]): name for name in published(spark, f"{out_dir}/done")}
    if batch_id in done:
        return
    attempt = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    earlier = [done[i] for i in sorted(done) if i < batch_id]
    records = parse_candidates(broker_candidates(batch, tables=("orders", "order_items"))).where("is_record")
    orders_now = records.where(F.col("table_name") == "orders").select(F.col("row_key").alias("order_id")).distinct()
    lines_now = records.where(F.col("table_name") == "order_items").select(
        F.col("row_key").alias("order_item_id"), F.col("image_order_items.order_id").alias("order_id")
    ).where(F.col("order_id").isNotNull())

    def state(kind: str, schema: str, attempts: list[str]) -> DataFrame:
        folders = [f"{out_dir}/{kind}/{name}" for name in attempts]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    known = state("orders", "order_id bigint", earlier)
    orders_now.join(known, "order_id", "left_anti").write.parquet(f"{out_dir}/orders/{attempt}")
    seen = state("orders", "order_id bigint", [*earlier, attempt])
    open_before = state("open", "order_item_id bigint, order_id bigint", earlier[-1:])
    new_lines = lines_now.distinct().join(open_before.select("order_item_id"), "order_item_id", "left_anti")
    new_orphans = new_lines.join(seen, "order_id", "left_anti")
    cleared = open_before.join(seen, "order_id", "left_semi")
    still_open = open_before.join(seen, "order_id", "left_anti").unionByName(new_orphans)
    still_open.write.parquet(f"{out_dir}/open/{attempt}")
    opened = state("open", "order_item_id bigint, order_id bigint", [attempt])
    report = new_orphans.agg(F.count(F.lit(1)).alias("new_orphans")).crossJoin(
        cleared.agg(F.count(F.lit(1)).alias("cleared"))
    ).crossJoin(opened.agg(F.count(F.lit(1)).alias("open_after")))
    report.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "new_orphans", "cleared", "open_after") \
        .write.parquet(f"{out_dir}/report/{attempt}")
    publish(spark, f"{out_dir}/done", attempt)


def start_orphan_watch(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start reporting, per micro-batch of a broker stream, order lines waiting for their order."""
    return (
        messages.writeStream.foreachBatch(lambda df, bid: watch_batch(df, lasting_number(df.sparkSession, out_dir, bid), out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 minutes"}))
        .start()
    )


def watch_report(spark, out_dir: str) -> DataFrame:
    """batch_id, new_orphans, cleared, open_after for every finished micro-batch."""
    return spark.read.parquet(*[f"{out_dir}/report/{name}" for name in published(spark, f"{out_dir}/done")])
